"""An FM-index over integer symbols (Ferragina and Manzini, 2000) with vectorized multi-pattern search."""

from __future__ import annotations

import numpy as np

from eventgate.llm.arrays import RankBitVector, lengths_to_offsets, run_start_mask

SAMPLE_RATE = 8


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling on tied suffixes. The text must end in a unique 0 sentinel."""
    size = len(symbols)
    bits_per_symbol = max(int(symbols.max()).bit_length(), 1)
    prefix_length = min(63 // bits_per_symbol, size)
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys <<= bits_per_symbol
        keys[: size - offset] |= symbols[offset:]
    suffix_array = np.arange(size)
    ranks = np.empty(size, np.int64)
    tied = np.arange(size)
    while tied.size:
        sort_order = np.argsort(keys)
        suffixes = suffix_array[tied][sort_order]
        is_run_start = run_start_mask(keys[sort_order])
        suffix_array[tied] = suffixes
        ranks[suffixes] = np.maximum.accumulate(np.where(is_run_start, tied, 0))
        still_tied = np.flatnonzero(~(is_run_start & np.roll(is_run_start, -1)))
        tied = tied[still_tied]
        suffixes = suffixes[still_tied]
        keys = ranks[suffixes] * size + ranks[suffixes + prefix_length]
        prefix_length *= 2
    return suffix_array


class WaveletTree:
    """A level-wise wavelet tree: one bit vector per symbol bit, with the nodes of each level concatenated.

    Traversing from a position to its leaf gives the count of smaller symbols plus the count of earlier equal symbols.
    """

    def __init__(self, symbols: np.ndarray, alphabet_size: int) -> None:
        height = max(alphabet_size - 1, 1).bit_length()
        self._smaller = lengths_to_offsets(np.bincount(symbols, minlength=1 << height))
        symbols = symbols.astype(np.min_scalar_type(alphabet_size))
        self._levels = []
        for shift in reversed(range(height)):
            bits = RankBitVector.of(symbols >> shift & 1 != 0)
            self._levels.append((shift, bits, bits.rank(self._smaller[:: 2 << shift])))
            prefixes = (symbols >> shift).astype(
                np.min_scalar_type(alphabet_size >> shift)
            )
            symbols = symbols[np.argsort(prefixes, kind="stable")] if shift else symbols

    def sorted_places(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the stable-sort index (LF mapping) of a symbol at each position. Defaults to the stored symbols."""
        nodes = np.zeros(positions.shape, np.int64)
        for shift, bits, ones_before_node in self._levels:
            goes_right = (
                bits.at(positions) if symbols is None else symbols >> shift & 1 != 0
            )
            ones = bits.rank(positions) - ones_before_node[nodes]
            nodes = 2 * nodes + goes_right
            positions = np.where(
                goes_right, self._smaller[nodes << shift] + ones, positions - ones
            )
        return positions


class FmIndex:
    """The Burrows-Wheeler transform and sampled suffix array of a text with symbols below ``alphabet_size``."""

    def __init__(
        self, text: np.ndarray, alphabet_size: int, sample_rate: int = SAMPLE_RATE
    ) -> None:
        text = np.append(text + 1, 0)
        suffix_array = build_suffix_array(text)
        is_sampled = suffix_array % sample_rate == 0
        self._size = len(text)
        self._transform = WaveletTree(text[suffix_array - 1], alphabet_size + 1)
        self._sampled = RankBitVector.of(is_sampled)
        self._samples = suffix_array[is_sampled]

    def search(
        self, symbols: np.ndarray, ends: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Run backward search for the slices of ``symbols`` ending at ``ends``. Return their [low, high) row ranges."""
        ranges = np.zeros((2, len(ends)), np.int64)
        ranges[1] = self._size
        active = np.arange(len(ends))
        for step in range(1, int(lengths.max(initial=0)) + 1):
            active = active[
                (lengths[active] >= step) & (ranges[0, active] < ranges[1, active])
            ]
            ranges[:, active] = self._transform.sorted_places(
                ranges[:, active], symbols[ends[active] - step] + 1
            )
        return ranges

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each row by following the LF mapping to a sampled suffix."""
        positions = np.empty(len(rows), np.int64)
        active = np.arange(len(rows))
        steps = 0
        while active.size:
            is_sampled = self._sampled.at(rows)
            positions[active[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            active = active[~is_sampled]
            rows = self._transform.sorted_places(rows[~is_sampled])
            steps = steps + 1
        return positions
