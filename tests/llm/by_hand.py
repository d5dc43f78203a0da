"""Simple, unoptimized reference implementations of the corpus operators."""

from __future__ import annotations

import base64
import re
from collections import defaultdict
from pathlib import Path

import tiktoken
import xxhash

from eventgate.llm.bpe import SPLIT_PATTERN


def remove_repeated_bytes(
    rows: list[tuple], min_length: int
) -> dict[tuple, tuple[list, bytes]]:
    """Deduplicate repeated byte sequences and map each row to its removed spans and remaining bytes."""
    seen, result = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        data = (text or "").encode()
        removed_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if data[start : start + min_length] in seen:
                removed_mask[start : start + min_length] = b"\1" * min_length
            seen.add(data[start : start + min_length])
        remaining_bytes = bytes(
            byte
            for byte, is_removed in zip(data, removed_mask, strict=True)
            if not is_removed
        )
        result[doc_id, text] = [
            match.span() for match in re.finditer(b"\1+", removed_mask)
        ], remaining_bytes
    return result


def load_tokenizer(rank_file: str) -> tiktoken.Encoding:
    """Load a BPE rank file as a tiktoken encoding."""
    entries = map(bytes.split, Path(rank_file).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def simhash(text: str | None) -> int:
    """Return the unsigned SimHash fingerprint over three-word shingles."""
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(shingle), seed=42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def group_near_duplicates(
    fingerprints: set[int], max_distance: int
) -> set[frozenset[int]]:
    """Group unsigned fingerprints into connected components by pairwise Hamming distance."""
    groups = set()
    for fp in fingerprints:
        matching_groups = {
            group
            for group in groups
            if any((fp ^ other).bit_count() <= max_distance for other in group)
        }
        groups = groups - matching_groups | {frozenset([fp]).union(*matching_groups)}
    return groups


def compute_overlap(
    texts: list[str | None], items: list[tuple], ngram_size: int = 10
) -> dict[str | None, tuple[int, int, list]]:
    """Map each text to its word count, the number of words covered by item n-grams, and the matching item IDs."""

    def tokenize(text: str | None) -> tuple:
        return tuple(
            re.findall(
                rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
            )
        )

    ngram_index, result = defaultdict(set), {}
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - ngram_size + 1, 1) if words else 0):
            ngram_index[words[start : start + ngram_size]].add(item_id)
    lengths = {len(ngram) for ngram in ngram_index}
    for text in texts:
        words = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if words[start : start + length] in ngram_index:
                    matched_positions.update(range(start, start + length))
                    matched_ids |= ngram_index[words[start : start + length]]
        result[text] = (
            len(words),
            len(matched_positions),
            sorted(map(str, matched_ids - {None})),
        )
    return result
