"""Merge sort for selected suffixes of a byte string, using polynomial hashes for comparisons.

The hash of any substring can be computed from two prefix hashes (Karp and Rabin, 1987). Binary search therefore finds
the longest common prefix (LCP) of two suffixes in O(log n) steps, and the next byte determines their order.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

from eventgate.llm.arrays import run_start_mask, concat_ranges

_MODULUS = 1 << 64
# Odd multiples of the 64-bit golden ratio constant. On a hash collision, the sort is retried with the next base.
HASH_BASES = tuple(
    0x9E3779B97F4A7C15 * multiplier % _MODULUS for multiplier in range(1, 32, 2)
)


class PolynomialHash:
    """Precomputed powers of an odd base and its inverse, modulo 2**64, for hashing up to ``size`` bytes."""

    def __init__(self, base: int, size: int) -> None:
        self._powers = np.cumprod(np.full(size + 1, base, np.uint64))[1:]
        self.inverse_powers = np.cumprod(
            np.full(size + 1, pow(base, -1, _MODULUS), np.uint64)
        )

    def prefix_hashes(self, data: np.ndarray) -> np.ndarray:
        """Hash each prefix. The hash of ``data[i:j]`` is then ``(hashes[j] - hashes[i]) * inverse_powers[i]``."""
        hashes = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * self._powers[: len(data)], out=hashes[1:])
        return hashes


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    groups: np.ndarray,
    bases: Iterable[int] = HASH_BASES,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes, truncated to ``lengths``, within each run of equal ``groups`` values.

    Return the sort order and the LCP array, which holds each sorted suffix's common prefix length with its
    predecessor, or -1 for the first in a group. The result is verified against the raw bytes, so hash collisions
    affect run time but not correctness.
    """
    non_first_indices = np.flatnonzero(~run_start_mask(groups))
    for base in bases:
        suffixes = _Suffixes(data, starts, lengths, base)
        order = suffixes.mergesort(groups)
        previous = order[non_first_indices - 1]
        current = order[non_first_indices]
        lcp = np.full(len(order), -1)
        lcp[non_first_indices] = suffixes.common_extension(previous, current)
        if suffixes.confirms(previous, current, lcp[non_first_indices]):
            return order, lcp
    raise ArithmeticError("The hashes of some suffixes collided under every base.")


class _Suffixes:
    """Suffixes addressed by index. All methods are vectorized over arrays of suffix indices."""

    def __init__(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, base: int
    ) -> None:
        hasher = PolynomialHash(base, len(data))
        self._data = data
        self._begins = starts
        self._lengths = lengths
        self._prefix_hashes = hasher.prefix_hashes(data)
        self._origins = self._prefix_hashes[starts]
        self._scales = hasher.inverse_powers[starts]

    def common_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the LCP length of each suffix pair, using binary search on prefix hashes."""
        pairs = np.stack([left, right])
        starts = self._begins[pairs]
        start_hashes = self._origins[pairs]
        scales = self._scales[pairs]
        max_lcp = self._lengths[pairs].min(axis=0)
        lcp = np.zeros(len(left), np.int64)
        for bit in reversed(range(int(max_lcp.max(initial=0)).bit_length())):
            candidate_lcp = np.minimum(lcp + (1 << bit), max_lcp)
            hashes = (
                self._prefix_hashes[starts + candidate_lcp] - start_hashes
            ) * scales
            lcp = np.where(hashes[0] == hashes[1], candidate_lcp, lcp)
        return lcp

    def mergesort(self, groups: np.ndarray) -> np.ndarray:
        """Merge sort bottom-up, merging all runs of a level at once by inserting each right run into its left run."""
        positions = np.arange(len(groups))
        index_in_group = positions - np.maximum.accumulate(
            np.where(run_start_mask(groups), positions, 0)
        )
        order = positions
        for level in range(int(index_in_group.max(initial=0)).bit_length()):
            width = 1 << level
            is_right = index_in_group & width != 0
            index_in_run = index_in_group[is_right] & (width - 1)
            left_starts = positions[is_right] - index_in_run - width
            targets = (
                self._insertion_points(order[is_right], order, left_starts, width)
                + index_in_run
            )
            merged = np.full(len(order), -1)
            merged[targets] = order[is_right]
            merged[merged < 0] = order[~is_right]
            order = merged
        return order

    def confirms(
        self, previous: np.ndarray, current: np.ndarray, lcp: np.ndarray
    ) -> bool:
        """Check against the raw bytes that adjacent suffixes are sorted and have exactly the given LCP lengths."""
        previous_prefixes, current_prefixes = (
            self._data[concat_ranges(self._begins[indices], lcp)]
            for indices in (previous, current)
        )
        low = self._byte_after(previous, lcp)
        high = self._byte_after(current, lcp)
        return np.array_equal(previous_prefixes, current_prefixes) and bool(
            np.all((low < high) | (low < 0))
        )

    def _insertion_points(
        self, suffixes: np.ndarray, order: np.ndarray, low: np.ndarray, width: int
    ) -> np.ndarray:
        high = low + width
        while (active := np.flatnonzero(low < high)).size:
            middle = (low[active] + high[active]) >> 1
            queries, pivots = suffixes[active], order[middle]
            lcp = self.common_extension(queries, pivots)
            precedes = self._byte_after(queries, lcp) < self._byte_after(pivots, lcp)
            high[active[precedes]] = middle[precedes]
            low[active[~precedes]] = middle[~precedes] + 1
        # Hash collisions can put insertion points out of order. Make them monotonic so that the merge still produces
        # a valid permutation, which verification can then reject.
        return np.maximum.accumulate(low)

    def _byte_after(self, suffixes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the byte at the given offset in each suffix, or -1 if the offset is past its end."""
        byte_values = self._data.take(
            self._begins[suffixes] + offsets, mode="clip"
        ).astype(np.int16)
        return np.where(offsets < self._lengths[suffixes], byte_values, -1)
