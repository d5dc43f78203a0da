"""Vectorized NumPy and Arrow helpers for processing batches of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

SPANS_TYPE = "array<struct<begin: bigint, end: bigint>>"


class RankBitVector:
    """A bit vector with constant-time rank queries."""

    def __init__(self, words: np.ndarray) -> None:
        self.words = words
        self._ones_before = lengths_to_offsets(np.bitwise_count(words))

    @classmethod
    def of(cls, bits: np.ndarray) -> RankBitVector:
        """Pack a boolean array into a bit vector, padded so that the rank at ``len(bits)`` is valid."""
        words = np.zeros(len(bits) // 64 + 1, "<u8")
        packed_bytes = np.packbits(bits, bitorder="little")
        words.view(np.uint8)[: len(packed_bytes)] = packed_bytes
        return cls(words)

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (
            self.words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        word_indices = positions >> 6
        low_bits_mask = (
            np.uint64(1) << (positions & 63).astype(np.uint64)
        ) - np.uint64(1)
        return self._ones_before[word_indices] + np.bitwise_count(
            self.words[word_indices] & low_bits_mask
        )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to Arrow-style offsets: the start of each item, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(begins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[begin, begin + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(begins - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask selecting the first row of each run of equal rows."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return is_run_start


def find_parent_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the item that contains each position in the flattened array."""
    return np.searchsorted(offsets, positions, side="right") - 1


def pack_strings(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous byte buffer and offsets of an array of non-null texts."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unpack_strings(data: np.ndarray | bytes, lengths: np.ndarray) -> pa.Array:
    """Split a byte buffer into an Arrow binary array with the given value lengths."""
    offsets = pa.array(lengths_to_offsets(lengths), pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, offsets, pa.py_buffer(data)]
    )


def build_list_array(
    parent_indices: np.ndarray, n_lists: int, values: pa.Array
) -> pa.Array:
    """Group values into one list per parent index. The values must already be sorted by parent index."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(parent_indices, minlength=n_lists)).astype(
            np.int32
        ),
        values,
    )


def merge_spans(
    parent_indices: np.ndarray, begins: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Sort spans over a flattened array and merge overlapping or adjacent spans with the same parent."""
    order = np.argsort(begins)
    parent_indices = parent_indices[order]
    begins = begins[order]
    ends = np.maximum.accumulate(ends[order])
    is_span_start = run_start_mask(parent_indices)
    is_span_start[1:] |= begins[1:] > ends[:-1]
    return (
        parent_indices[is_span_start],
        begins[is_span_start],
        ends[np.roll(is_span_start, -1)],
    )


def remove_spans(
    texts: pa.Array, parent_indices: np.ndarray, begins: np.ndarray, ends: np.ndarray
) -> tuple[pa.Array, pa.Array]:
    """Remove merged spans from packed texts. Return each text's spans, relative to its start, and remaining bytes."""
    data, offsets = pack_strings(texts)
    boundaries = np.concatenate(
        [[0], np.column_stack([begins, ends]).ravel(), [len(data)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    lengths = np.diff(offsets) - np.bincount(
        parent_indices, ends - begins, len(texts)
    ).astype(np.int64)
    spans = pa.record_batch(
        {
            "begin": begins - offsets[parent_indices],
            "end": ends - offsets[parent_indices],
        }
    ).to_struct_array()
    return build_list_array(parent_indices, len(texts), spans), unpack_strings(
        data[keep_mask], lengths
    )
