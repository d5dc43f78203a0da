"""Parse HTML pages into block-level DOM trees and compute features for node classification.

A node is a block-level element or a run of inline text. The nodes in a batch of pages are indexed in document order,
so each subtree is a contiguous index range and can be aggregated with prefix sums.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np

from eventgate.llm.arrays import lengths_to_offsets, run_start_mask

# Block-level elements by kind.
TAG_KINDS = {
    "box": "div section nav aside header footer form fieldset dialog details summary figure address center menu",
    "article": "article",
    "main": "main",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6 hgroup legend caption figcaption",
    "paragraph": "p pre blockquote",
    "list": "ul ol dl li dt dd",
    "table": "table thead tbody tfoot tr td th",
}
# Tag names and attribute tokens that hint at an element's role. Every category but the first indicates boilerplate.
HINT_KEYWORDS = {
    "content": "article main content post entry story text prose body",
    "menu": "nav navigation navbar menu breadcrumb breadcrumbs crumbs pagination pager toolbar skip",
    "header": "header masthead topbar banner logo brand",
    "footer": "footer foot copyright legal colophon contentinfo imprint",
    "sidebar": "aside sidebar side widget related recommended popular trending complementary rail share social tags",
    "notice": "cookie cookies consent notice gdpr popup modal alert dialog overlay paywall disclaimer",
    "advert": "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion",
    "form": "form search login signup subscribe newsletter",
    "comment": "comment comments reply replies discussion respond responses feedback",
}
_TAG_TO_KIND = {
    tag: kind for kind, tags in enumerate(TAG_KINDS.values()) for tag in tags.split()
}
_TOKEN_TO_HINT = {
    token: 1 << bit
    for bit, tokens in enumerate(HINT_KEYWORDS.values())
    for token in tokens.split()
}
_HINT_ATTRIBUTES = frozenset(["class", "id", "role", "itemprop", "aria-label"])
_SKIPPED_TAGS = frozenset(
    "script style title noscript template svg iframe object canvas select textarea button".split()
)
_CHILDLESS_TAGS = frozenset(
    "html head body area base col embed img input link meta source track wbr".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ["li"],
    "dt": ["dd", "dt"],
    "dd": ["dd", "dt"],
    "td": ["td", "th"],
    "th": ["td", "th"],
}
_IMPLIED_END_TAGS["tr"] = ["td", "th", "tr"]
_TOKEN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class DomForest(NamedTuple):
    """The DOM nodes of a batch of pages. Each root is its own parent, and only text nodes have non-empty text."""

    texts: list[str]
    pages: np.ndarray
    parents: np.ndarray
    ends: np.ndarray
    kinds: np.ndarray
    hints: np.ndarray
    link_chars: np.ndarray

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's subtree."""
        prefix_sums = lengths_to_offsets(values)
        return prefix_sums[self.ends] - prefix_sums[:-1]

    def nearest(self, is_marked: np.ndarray) -> np.ndarray:
        """Return each node's nearest marked ancestor-or-self, falling back to its root."""
        ancestors = np.where(is_marked, np.arange(len(is_marked)), self.parents)
        while ((next_ancestors := ancestors[ancestors]) != ancestors).any():
            ancestors = next_ancestors
        return ancestors

    def inside(self, is_marked: np.ndarray) -> np.ndarray:
        """Return a mask of nodes that are marked or have a marked ancestor."""
        return is_marked[self.nearest(is_marked)]

    def of_kind(self, kind: str) -> np.ndarray:
        """Return a mask of elements of the given kind and their direct text children."""
        return self.kinds == list(TAG_KINDS).index(kind)

    def lengths(self) -> np.ndarray:
        """Return each node's text length in characters, excluding descendants."""
        return np.fromiter(map(len, self.texts), np.int64)


def parse_pages(pages: Iterable[bytes]) -> DomForest:
    """Parse UTF-8 pages leniently. Character references are decoded and whitespace is collapsed."""
    nodes, texts = [], []
    for page_index, page in enumerate(pages):
        builder = _TreeBuilder(page_index, nodes, texts)
        # Treat marked sections as comments, as browsers do. Some versions of HTMLParser reject them.
        builder.feed(page.decode("utf-8-sig", errors="replace").replace("<![", "<!?["))
        builder.close()
    return DomForest(
        texts,
        *np.array(nodes, np.int64).reshape(-1, len(DomForest._fields) - 1).T.copy(),
    )


def features(forest: DomForest) -> np.ndarray:
    """Build a feature matrix from each node's subtree, attribute tokens, depth, siblings and page landmarks."""
    node_indices = np.arange(len(forest.texts))
    parents = forest.parents
    lengths = forest.lengths()
    is_text = lengths > 0
    roots = forest.nearest(parents == node_indices)
    chars = forest.below(lengths)
    link_chars = forest.below(forest.link_chars)
    n_blocks = forest.below(is_text)
    non_link_chars = chars - link_chars
    link_density = link_chars / np.maximum(chars, 1)
    text_fraction = non_link_chars / np.maximum(non_link_chars[roots], 1)
    containers = forest.nearest(n_blocks > 1)
    subtree_features = [
        is_text,
        chars,
        n_blocks,
        chars / (forest.ends - node_indices),
        link_density,
        text_fraction,
    ]
    subtree_features += [
        link_density[containers],
        text_fraction[containers],
        (non_link_chars / np.maximum(n_blocks, 1))[containers],
    ]

    # Depth counts only branching ancestors, since single-child wrappers carry no signal.
    is_branch = n_blocks[parents] > n_blocks
    depths = np.cumsum(
        is_branch - np.bincount(forest.ends[is_branch], minlength=len(parents) + 1)[:-1]
    )
    branches = forest.nearest(is_branch)
    n_siblings = np.bincount(parents, chars > 0, len(parents))[parents[branches]]
    same_kind_siblings = np.unique(
        parents * len(TAG_KINDS) + forest.kinds, return_inverse=True, return_counts=True
    )
    n_blocks_before = lengths_to_offsets(is_text)
    sibling_features = [
        depths,
        n_siblings,
        same_kind_siblings[2][same_kind_siblings[1]][branches],
        n_blocks_before[branches] - n_blocks_before[parents[branches]],
    ]
    sibling_features += [
        non_link_chars / np.maximum(non_link_chars[parents[branches]], 1),
        n_blocks_before[forest.ends[roots]] - n_blocks_before[forest.ends],
    ]

    is_boilerplate = forest.hints > 1
    is_article = (forest.of_kind("article") | forest.of_kind("main")) & ~is_text
    is_title = forest.of_kind("title") & is_text & (link_chars == 0)
    contains_title = forest.below(is_title) > 0
    contains_article = forest.below(is_article & ~is_boilerplate) > 0
    is_page_wrapper = contains_title & (contains_article | (text_fraction > 0.5))
    nearest_boilerplate = forest.nearest(is_boilerplate)
    in_boilerplate = forest.inside(is_boilerplate & ~is_page_wrapper)
    hint_features = [
        forest.inside(forest.hints >> bit & 1 == 1) for bit in range(len(HINT_KEYWORDS))
    ]
    hint_features += [
        in_boilerplate,
        text_fraction[nearest_boilerplate],
        forest.inside(is_article),
        forest.below(forest.hints == 1) > 0,
    ]
    hint_features += [
        forest.below(lengths * ~in_boilerplate) / np.maximum(chars, 1),
        contains_article,
        contains_article[roots],
    ]

    is_main_title = _best_node_per_page(
        forest, is_title * (1 + ~in_boilerplate + 2 * forest.inside(is_article))
    )
    is_title_container = np.isin(
        node_indices,
        forest.nearest((n_blocks > 1) & ~in_boilerplate | is_article)[is_main_title],
    )
    paragraph_chars = np.bincount(
        parents[parents], (lengths - forest.link_chars) * ~in_boilerplate, len(parents)
    )
    landmark_features = []
    for is_landmark in (
        is_title_container,
        _best_node_per_page(forest, paragraph_chars),
        forest.of_kind("article") & ~in_boilerplate,
    ):
        contains_landmark = forest.below(is_landmark) > 0
        in_landmark = forest.inside(is_landmark)
        landmark_features += [
            contains_landmark | in_landmark,
            contains_landmark[roots],
            depths - depths[forest.nearest(contains_landmark)],
        ]
    kind_features = [forest.of_kind(kind) for kind in TAG_KINDS]
    return np.array(
        [
            *subtree_features,
            *sibling_features,
            *hint_features,
            *landmark_features,
            forest.below(is_main_title),
            *kind_features,
        ],
        np.float32,
    ).T


def _best_node_per_page(forest: DomForest, scores: np.ndarray) -> np.ndarray:
    """Return a mask of the node with the highest positive score on each page, breaking ties by document order."""
    order = np.lexsort([-scores, forest.pages])
    is_best = np.zeros(len(scores), bool)
    is_best[order[run_start_mask(forest.pages[order])]] = True
    return is_best & (scores > 0)


class _OpenElement(NamedTuple):
    """An element on the parser stack, with its nearest block node and the state inherited by its text."""

    tag: str
    block: int
    in_link: bool
    is_unseen: bool
    inline_hints: int


class _TreeBuilder(HTMLParser):
    """An HTML parser that appends each node of one page as a row of numeric ``DomForest`` fields."""

    _END, _KIND = 2, 3

    def __init__(
        self, page_index: int, nodes: list[list[int]], texts: list[str]
    ) -> None:
        super().__init__()
        self._page = page_index
        self._nodes = nodes
        self._texts = texts
        self._stack = [_OpenElement("", len(nodes), False, False, 0)]
        self._places = defaultdict(list, {"": [0]})
        self._parts = []
        self._link_chars = 0
        self._run_hints = -1
        self._after_break = False
        nodes.append([page_index, len(nodes), 0, 0, 0, 0])
        texts.append("")

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("br", "hr"):
            if tag == "hr" or self._after_break:
                self._end_run()
            self._parts.append(" ")
            self._after_break = True
        elif tag not in _CHILDLESS_TAGS:
            self._open(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if stack_indices := self._places[tag]:
            element = self._stack[stack_indices[-1]]
            if (
                tag in _TAG_TO_KIND
                or element.block == self._stack[-1].block
                or tag == "a"
                or element.is_unseen
            ):
                self._close_from(stack_indices[-1])

    def handle_data(self, data: str) -> None:
        current = self._stack[-1]
        if not current.is_unseen:
            self._parts.append(data)
            if not data.isspace():
                self._link_chars += len(data) * current.in_link
                self._run_hints &= current.inline_hints
                self._after_break = False

    def close(self) -> None:
        super().close()
        self._end_run()
        self._close_from(0)

    def _open(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        hints = _TOKEN_TO_HINT.get(tag, 0)
        is_hidden = tag in _SKIPPED_TAGS
        for name, value in attrs:
            if name in _HINT_ATTRIBUTES:
                for token in _TOKEN.findall(value or ""):
                    hints |= _TOKEN_TO_HINT.get(token.lower(), 0)
            elif name == "hidden" or (
                name == "style" and _HIDDEN_STYLE.search(value or "")
            ):
                is_hidden = True
        is_block = tag in _TAG_TO_KIND
        for implied_end_tag in (
            ("p", *_IMPLIED_END_TAGS.get(tag, ())) if is_block else ()
        ):
            if (stack_indices := self._places[implied_end_tag]) and self._stack[
                stack_indices[-1]
            ].block == self._stack[-1].block:
                self._close_from(stack_indices[-1])
        _, block, in_link, in_hidden, inline_hints = self._stack[-1]
        hints |= inline_hints
        if is_block:
            self._end_run()
            block = self._add("", _TAG_TO_KIND[tag], hints, 0)
            hints = 0
        self._places[tag].append(len(self._stack))
        self._stack.append(
            _OpenElement(
                tag, block, in_link or tag == "a", in_hidden or is_hidden, hints
            )
        )

    def _close_from(self, stack_index: int) -> None:
        while len(self._stack) > stack_index:
            element = self._stack[-1]
            if element.tag in _TAG_TO_KIND or not element.tag:
                self._end_run()
                self._nodes[element.block][self._END] = len(self._nodes)
            self._places[self._stack.pop().tag].pop()

    def _end_run(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                kind = self._nodes[self._stack[-1].block][self._KIND]
                self._add(text, kind, self._run_hints, min(self._link_chars, len(text)))
            self._parts, self._link_chars, self._run_hints = [], 0, -1

    def _add(self, text: str, kind: int, hints: int, link_chars: int) -> int:
        parent = self._stack[-1].block
        node_index = len(self._nodes)
        self._nodes.append(
            [self._page, parent, node_index + 1, kind, hints, link_chars]
        )
        self._texts.append(text)
        return node_index
