"""A hierarchical index that finds 64-bit fingerprints within a given Hamming distance of each other.

See Tang et al., "Efficient Processing of Hamming-Distance-Based Similarity-Search Queries Over MapReduce", EDBT 2015.
Neighbours in Gray order share many bits. Each node stores the bits common to all fingerprints in its subtree, excluding
those covered by its ancestors. A search accumulates the distance as it descends and prunes nodes that exceed the limit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from eventgate.llm.arrays import run_start_mask

_FAN_OUT = 4
# Maximum number of (query, node) pairs processed at a time, to bound search memory.
_MAX_FRONTIER_SIZE = 1 << 15


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the rank of each unsigned code in the reflected Gray code sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> np.uint64(shift))
    return codes


class GrayIndex:
    """An index of unsigned fingerprints, sorted by shard id and then by Gray rank."""

    def __init__(self, fingerprints: np.ndarray, shard_ids: np.ndarray) -> None:
        order = np.lexsort([gray_rank(fingerprints), shard_ids])
        self.fingerprints = fingerprints[order]
        self._shard_begins = np.maximum.accumulate(
            np.where(run_start_mask(shard_ids[order]), np.arange(len(order)), 0)
        )
        self._levels = []
        ones, zeros = self.fingerprints, ~self.fingerprints
        while len(ones) > 1:
            first_children = np.arange(0, len(ones), _FAN_OUT)
            parent_ones, parent_zeros = (
                np.bitwise_and.reduceat(bits, first_children) for bits in (ones, zeros)
            )
            masks = (ones | zeros) & ~np.repeat(parent_ones | parent_zeros, _FAN_OUT)[
                : len(ones)
            ]
            self._levels.append((masks, ones & masks))
            ones, zeros = parent_ones, parent_zeros
        self._levels.append((ones | zeros, ones))

    def close_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of (query, earlier match) indices for same-shard pairs within ``max_distance``."""
        queries = np.flatnonzero(self._shard_begins < np.arange(len(self.fingerprints)))
        stack = [
            (
                len(self._levels) - 1,
                queries,
                np.zeros_like(queries),
                np.zeros(len(queries), np.uint8),
            )
        ]
        while stack:
            level, *frontier = stack.pop()
            if len(frontier[0]) > _MAX_FRONTIER_SIZE:
                stack.append(
                    (level, *(column[_MAX_FRONTIER_SIZE:] for column in frontier))
                )
            queries, nodes, distances = (
                column[:_MAX_FRONTIER_SIZE] for column in frontier
            )
            masks, patterns = self._levels[level]
            distances = distances + np.bitwise_count(
                (self.fingerprints[queries] ^ patterns[nodes]) & masks[nodes]
            )
            in_range = np.flatnonzero(distances <= max_distance)
            if level == 0:
                yield queries[in_range], nodes[in_range]
            elif in_range.size:
                stack.append(
                    (
                        level - 1,
                        *self._children(
                            level - 1,
                            queries[in_range],
                            nodes[in_range],
                            distances[in_range],
                        ),
                    )
                )

    def _children(
        self, level: int, queries: np.ndarray, nodes: np.ndarray, distances: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Expand the frontier to the child nodes that contain earlier fingerprints from the query's shard."""
        children = nodes[:, None] * _FAN_OUT + np.arange(_FAN_OUT)
        subtree_size = _FAN_OUT**level
        is_candidate = (children * subtree_size < queries[:, None]) & (
            (children + 1) * subtree_size > self._shard_begins[queries, None]
        )
        parents = np.nonzero(is_candidate)[0]
        return queries[parents], children[is_candidate], distances[parents]
