"""Fuzzy matching of words against a lexicon.

Each word defines a Levenshtein automaton, stored as one bit vector per edit count (Wu and Manber, 1992). The automata
for a batch of words traverse the lexicon's trie together, and each prunes a branch once it has no active states.
Transposing two adjacent letters, a common typo, counts as one edit (Hyyrö, 2003).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from eventgate.llm.arrays import (
    lengths_to_offsets,
    run_start_mask,
    pack_strings,
    concat_ranges,
)

STEM_WILDCARD = "*"
MAX_EDITS = 2
MAX_TERM_LENGTH = 28
# Each automaton state is one bit of a uint32. Longer words exceed the edit budget of every non-stem term.
_MAX_WORD_LENGTH = 31
_MASK_BATCH_SIZE = 1 << 17
# Digits commonly substituted for letters.
_LEETSPEAK_DIGITS = dict(zip("013457", "oieast", strict=True))


def edit_budget(term: str) -> int:
    """Return the allowed edit distance: 1 for five to eight letters, 2 for nine or more. Stems must match exactly."""
    return 0 if term.endswith(STEM_WILDCARD) else min((len(term) - 1) // 4, MAX_EDITS)


class Lexicon:
    """A trie of lowercase terms, with nodes in breadth-first order. A term ending in ``*`` is a stem (prefix match)."""

    def __init__(self, terms: Sequence[str]) -> None:
        spellings = [term.removesuffix(STEM_WILDCARD) for term in terms]
        if not all(0 < len(spelling) <= MAX_TERM_LENGTH for spelling in spellings):
            raise ValueError(
                f"A term must have between 1 and {MAX_TERM_LENGTH} letters."
            )
        spellings = [
            spelling.translate(str.maketrans(_LEETSPEAK_DIGITS))
            for spelling in spellings
        ]
        prefixes = {
            "",
            *(
                spelling[: end + 1]
                for spelling in spellings
                for end in range(len(spelling))
            ),
        }
        nodes = {
            prefix: node
            for node, prefix in enumerate(
                sorted(prefixes, key=lambda path: (len(path), path))
            )
        }
        alphabet = {
            letter: letter_id
            for letter_id, letter in enumerate(sorted(set("".join(spellings))), 1)
        }
        self._n_letters = len(alphabet) + 1
        self._letters = np.array([alphabet.get(prefix[-1:], 0) for prefix in nodes])
        self._n_children = np.bincount(
            [nodes[prefix[:-1]] for prefix in nodes][1:], minlength=len(nodes)
        )
        self._first_children = lengths_to_offsets(self._n_children) + 1

        alphabet |= {
            digit: alphabet.get(letter, 0)
            for digit, letter in _LEETSPEAK_DIGITS.items()
        }
        self._letter_of_code = np.zeros(max(map(ord, alphabet)) + 2, np.int64)
        self._letter_of_code[list(map(ord, alphabet))] = list(alphabet.values())

        # Per node: the term and stem that end there, plus the subtree's maximum edit budget and matchable word lengths.
        self._terms, self._stems = np.full((2, len(nodes)), -1)
        self._edits = np.zeros(len(nodes), np.uint8)
        self._lengths = np.zeros(len(nodes), np.uint32)
        self._budgets = np.array([*map(edit_budget, terms), -1])
        for term_id, (term, spelling) in enumerate(zip(terms, spellings, strict=True)):
            path, budget = [
                nodes[spelling[: end + 1]] for end in range(len(spelling))
            ], edit_budget(term)
            max_length = (
                _MAX_WORD_LENGTH
                if term.endswith(STEM_WILDCARD)
                else len(spelling) + budget
            )
            (self._stems if term.endswith(STEM_WILDCARD) else self._terms)[
                path[-1]
            ] = term_id
            self._edits[path] = np.maximum(self._edits[path], budget)
            self._lengths[path] |= np.uint32(
                (2 << max_length) - (1 << len(spelling) - budget)
            )

    def match(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each word's closest term within its edit budget (-1 if none) and the edit distance.

        Ties are broken by the lowest term index.
        """
        term_ids = np.full(len(words), -1)
        distances = np.zeros(len(words), np.int64)
        batch_size = _MASK_BATCH_SIZE // self._n_letters + 1
        for start in range(0, len(words), batch_size):
            matches = np.concatenate(
                [
                    np.empty((3, 0), np.int64),
                    *self._walk(words.slice(start, batch_size)),
                ],
                axis=1,
            )
            matches = matches[:, np.lexsort(matches)]
            best_term_ids, best_distances, word_ids = matches[
                :, run_start_mask(matches[2])
            ]
            term_ids[start + word_ids], distances[start + word_ids] = (
                best_term_ids,
                best_distances,
            )
        return term_ids, distances

    def _walk(self, words: pa.Array) -> Iterator[np.ndarray]:
        """Traverse the trie and yield match arrays whose rows are term indices, edit distances and word indices.

        Bit i of ``states[k]`` is set if the first i letters match with at most k edits. Bit i of ``swaps[k]`` is set if
        letter i occurred one position early after at most k edits, which is a transposition if letter i - 1 comes next.
        """
        masks, final_bits = self._letter_masks(words)
        word_ids, nodes = np.arange(len(words)), np.zeros(len(words), np.int64)
        states = [
            np.full(len(words), (2 << edits) - 1, np.uint32)
            for edits in range(MAX_EDITS + 1)
        ]
        swaps = [np.zeros(len(words), np.uint32)] * MAX_EDITS
        while word_ids.size:
            parents = np.repeat(np.arange(len(word_ids)), self._n_children[nodes])
            nodes = concat_ranges(self._first_children[nodes], self._n_children[nodes])
            length_matches = np.flatnonzero(
                self._lengths[nodes] & final_bits[word_ids][parents]
            )
            parents, nodes = parents[length_matches], nodes[length_matches]
            word_ids = word_ids[parents]
            match_masks = masks[word_ids * self._n_letters + self._letters[nodes]]
            prev_states = [state[parents] for state in states]
            states = [prev_states[0] << 1 & match_masks]
            for edits in range(1, MAX_EDITS + 1):
                edit_states = (
                    prev_states[edits - 1]
                    | (prev_states[edits - 1] | states[-1]) << 1
                    | swaps[edits - 1][parents] & match_masks << 1
                )
                states.append(prev_states[edits] << 1 & match_masks | edit_states)
            active = np.flatnonzero(
                sum((state == 0).view(np.uint8) for state in states)
                <= self._edits[nodes]
            )
            word_ids, nodes, states = (
                word_ids[active],
                nodes[active],
                [state[active] for state in states],
            )
            swaps = [
                state[active] << 2 & match_masks[active] for state in prev_states[:-1]
            ]

            terminals = np.flatnonzero(self._terms[nodes] >= 0)
            distances = sum(
                state[terminals] & final_bits[word_ids[terminals]] == 0
                for state in states
            )
            candidates = np.stack(
                [self._terms[nodes[terminals]], distances, word_ids[terminals]]
            )
            yield candidates[:, distances <= self._budgets[candidates[0]]]
            terminals = np.flatnonzero((self._stems[nodes] >= 0) & (states[0] != 0))
            yield np.stack(
                [
                    self._stems[nodes[terminals]],
                    np.zeros_like(terminals),
                    word_ids[terminals],
                ]
            )

    def _letter_masks(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the transition bitmask for each (word, letter) pair and each word's final-state bit."""
        code_points = np.frombuffer(
            pack_strings(words)[0].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        full_lengths = pc.utf8_length(words).to_numpy()
        lengths = np.minimum(full_lengths, _MAX_WORD_LENGTH)
        letter_ids = self._letter_of_code.take(
            code_points[concat_ranges(lengths_to_offsets(full_lengths)[:-1], lengths)],
            mode="clip",
        )
        mask_indices = (
            np.repeat(np.arange(len(words)) * self._n_letters, lengths) + letter_ids
        )
        masks = np.zeros(len(words) * self._n_letters, np.uint32)
        np.add.at(
            masks,
            mask_indices,
            (1 << concat_ranges(np.ones_like(lengths), lengths)).astype(np.uint32),
        )
        return masks, np.uint32(1) << lengths.astype(np.uint32)
