"""Align two word sequences using the patience diff algorithm."""

from __future__ import annotations

import bisect
import itertools
from collections.abc import Hashable, Sequence


def align(
    text: Sequence[Hashable], template: Sequence[Hashable]
) -> list[tuple[int, int]]:
    """Align matching words and return their (text position, template position) pairs in order.

    Anchors are the longest increasing subsequence of the words that occur exactly once in each sequence. The process
    repeats for each gap between anchors, since more words are unique within a smaller range. If a gap has no shared
    unique word, the longer of its common prefix and common suffix is matched instead.
    """
    pairs = []
    gaps = [((-1, -1), (len(text), len(template)))]
    while gaps:
        left, right = gaps.pop()
        text_range, template_range = range(left[0] + 1, right[0]), range(
            left[1] + 1, right[1]
        )
        if not text_range or not template_range:
            continue
        template_positions = _unique_word_positions(template, template_range)
        anchors = longest_increasing_subsequence(
            [
                (pos, template_positions[word])
                for word, pos in _unique_word_positions(text, text_range).items()
                if word in template_positions
            ]
        )
        if not anchors:
            scans = zip(text_range, template_range, strict=False), zip(
                reversed(text_range), reversed(template_range), strict=False
            )
            runs = (
                itertools.takewhile(
                    lambda pair: text[pair[0]] == template[pair[1]], scan
                )
                for scan in scans
            )
            anchors = max(map(sorted, runs), key=len)
        if anchors:
            pairs += anchors
            gaps += itertools.pairwise([left, *anchors, right])
    return sorted(pairs)


def longest_increasing_subsequence(
    pairs: Sequence[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return a longest subsequence of pairs with strictly increasing second elements, using patience sorting."""
    pile_tops, pile_nodes = [], []
    for pair in pairs:
        pile = bisect.bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        pile_nodes[pile : pile + 1] = [(pair, pile_nodes[pile - 1] if pile else None)]
    subsequence = []
    node = pile_nodes[-1] if pile_nodes else None
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]


def _unique_word_positions(
    words: Sequence[Hashable], positions: range
) -> dict[Hashable, int]:
    seen = {}
    for position in positions:
        seen[words[position]] = None if words[position] in seen else position
    return {word: position for word, position in seen.items() if position is not None}
