"""A count table indexed by a minimal perfect hash function that uses about three bits per key.

See Limasset et al., "Fast and Scalable Minimal Perfect Hashing for Massive Key Sets", 2017. Keys are hashed into a bit
vector. Non-colliding keys set their bit; the rest are rehashed into a smaller vector. A key's slot is its bit's rank.
"""

from __future__ import annotations

import numpy as np

from eventgate.llm.arrays import RankBitVector

SCHEMA = "level_sizes array<bigint>, bits binary, fingerprints binary, counts binary"
_BITS_PER_KEY = 2


class CountTable:
    """A mapping from 128-bit (hash, fingerprint) keys to counts. Only the fingerprint half of each key is stored."""

    def __init__(
        self, level_sizes: list[int], bits: bytes, fingerprints: bytes, counts: bytes
    ) -> None:
        self._level_sizes = level_sizes
        self._bits = RankBitVector(np.frombuffer(bits, "<u8"))
        self._fingerprints = np.frombuffer(fingerprints, "<i8")
        self._counts = np.frombuffer(
            counts, f"<u{len(counts) // len(self._fingerprints)}"
        )

    def counts(self, hashes: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        """Return the count for each key, or 0 if the key is missing (no slot or a fingerprint mismatch)."""
        slots = _lookup_slots(self._level_sizes, self._bits, hashes, fingerprints)
        return np.where(
            (slots >= 0) & (self._fingerprints[slots] == fingerprints),
            self._counts[slots],
            0,
        )


def build_table(
    hashes: np.ndarray, fingerprints: np.ndarray, counts: np.ndarray
) -> dict:
    """Build the ``CountTable`` constructor arguments as plain values matching ``SCHEMA``. Requires at least one key."""
    levels, pending = [], np.arange(len(hashes))
    while pending.size:
        size = _BITS_PER_KEY * len(pending) + 1
        positions = _positions(
            len(levels), size, hashes[pending], fingerprints[pending]
        )
        levels.append(np.bincount(positions, minlength=size) == 1)
        pending = pending[~levels[-1][positions]]
    level_sizes = [len(level) for level in levels]
    bits = RankBitVector.of(np.concatenate(levels))
    slot_order = np.argsort(_lookup_slots(level_sizes, bits, hashes, fingerprints))
    return {
        "level_sizes": level_sizes,
        "bits": bits.words.tobytes(),
        "fingerprints": fingerprints[slot_order].astype("<i8").tobytes(),
        "counts": counts[slot_order]
        .astype(np.min_scalar_type(counts.max()).newbyteorder("<"))
        .tobytes(),
    }


def _lookup_slots(
    level_sizes: list[int],
    bits: RankBitVector,
    hashes: np.ndarray,
    fingerprints: np.ndarray,
) -> np.ndarray:
    slots = np.full(len(hashes), -1)
    pending = np.arange(len(hashes))
    level_offset = 0
    for level, size in enumerate(level_sizes):
        if not pending.size:
            break
        positions = level_offset + _positions(
            level, size, hashes[pending], fingerprints[pending]
        )
        is_set = bits.at(positions)
        slots[pending[is_set]] = bits.rank(positions[is_set])
        pending = pending[~is_set]
        level_offset = level_offset + size
    return slots


def _positions(
    level: int, size: int, hashes: np.ndarray, fingerprints: np.ndarray
) -> np.ndarray:
    mixed = _mix64(
        _mix64(hashes.view(np.uint64) + np.uint64(level)) ^ fingerprints.view(np.uint64)
    )
    return (mixed % np.uint64(size)).astype(np.int64)


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)
