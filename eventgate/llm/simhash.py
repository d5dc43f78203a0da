"""Near-duplicate detection with SimHash (Charikar, 2002).

Fingerprints are deduplicated first, so exact duplicates cost one row. Two fingerprints within Hamming distance ``k``
must match on at least one of any ``k + 1`` disjoint bit masks. This defines the top level of the index: a *shard* holds
the fingerprints with the same bit pattern under one mask. Oversized shards are split recursively on their remaining
bits. Each shard is then searched in Gray code order, and each task emits one edge from every member to its component
root instead of all matching pairs. The search has no false negatives.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventgate.llm.arrays import run_start_mask
from eventgate.llm.frames import (
    document_key,
    map_groups,
    isolate_columns,
    stored,
    utf8_bytes,
    with_arrow_columns,
    lookup_join,
)
from eventgate.llm.gray_index import GrayIndex
from eventgate.operators.components import connected_components, union_components
from eventgate.operators.groups import with_group_aggregate
from eventgate.operators.joins import split_by_prefilter

MAX_SHARD_SIZE = 4096
_SEED = 42
_CHUNK_BYTES = 1 << 20
_SHINGLE_BATCH_SIZE = 1 << 15
_WHITESPACE = re.compile(rb"\s")


def with_simhash(
    documents: DataFrame, text: str = "text", shingle_words: int = 3
) -> DataFrame:
    """Add a ``fingerprint`` column: the bitwise strict majority of the XXH64 hashes of each text's shingles.

    Text is split on ASCII whitespace and A-Z is lowercased. Every occurrence of a shingle is counted. A text with
    fewer than ``shingle_words`` words forms a single shingle. Null and blank texts get fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive.")
    return with_arrow_columns(
        documents,
        partial(_fingerprints, shingle_words),
        "fingerprint bigint",
        utf8_bytes(text),
    )


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    For each row, return only its id, ``fingerprint``, ``component_id`` (the group's smallest id, or null if all are
    null) and ``leader``, the key of the group's first document. Null and blank texts are linked like any other text.
    """
    leader = F.coalesce("leader", F.struct("document", "id"))
    return _assign_groups(
        documents, shingle_words, max_distance, id_column, text
    ).select(
        F.col("id").alias(id_column),
        "fingerprint",
        leader["id"].alias("component_id"),
        leader["document"].alias("leader"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one unmodified row per near-duplicate group, choosing the smallest id (nulls last).

    Most documents have no duplicates. A Bloom filter of those that do lets the rest skip the shuffle.
    """
    grouped = _assign_groups(
        documents, shingle_words, max_distance, id_column, text
    ).filter(F.col("leader").isNotNull())
    grouped = stored(
        grouped.select(
            "document.*",
            (F.col("document") != F.col("leader.document")).alias("follows"),
        )
    )
    # Use flat join keys instead of a struct so that the join reuses the shuffle from dropDuplicates.
    doc_key = document_key(id_column, text)
    join_keys = ["rank", "key"]
    keyed, original_columns = isolate_columns(
        documents, {field: doc_key[field] for field in join_keys}
    )
    candidates, singletons = split_by_prefilter(keyed, grouped, "key")
    duplicate_keys = grouped.filter("follows").select(join_keys).distinct()
    return singletons.unionByName(
        candidates.dropDuplicates(join_keys).join(
            duplicate_keys, join_keys, "left_anti"
        )
    ).select(original_columns)


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int = 3, max_shard_size: int = MAX_SHARD_SIZE
) -> DataFrame:
    """Return each distinct ``fingerprint`` that has a near neighbour, with the id of its connected ``component``.

    Each shard holds at most ``max_shard_size`` or ``2 ** max_distance`` fingerprints, whichever is larger.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be between 0 and 63.")
    n_parts = max_distance + 1
    shard_key = F.struct("mask", "pattern")
    rows = _split_shards(fingerprints.withColumn("mask", F.lit(0)), [0], n_parts)
    completed_shards = []
    while True:
        shard_sizes = rows.groupBy(shard_key.alias("shard")).count()
        oversized_shards = stored(
            shard_sizes.filter(
                F.col("count") > max(max_shard_size, 2 ** min(max_distance, 62))
            )
        )
        masks = [
            row.mask
            for row in oversized_shards.select("shard.mask").distinct().collect()
        ]
        if not masks:
            break
        with_counts = lookup_join(rows, shard_key, oversized_shards)
        completed_shards.append(
            with_counts.filter(F.col("count").isNull()).drop("count")
        )
        rows = stored(
            _split_shards(
                with_counts.filter(F.col("count").isNotNull()), masks, n_parts
            ).distinct()
        )
    for shard_rows in completed_shards:
        rows = rows.unionByName(shard_rows)
    edges = map_groups(
        rows,
        ["pattern", "mask"],
        partial(_link_shards, max_distance),
        "member bigint, centre bigint",
    )
    return connected_components(edges).withColumnRenamed("node", "fingerprint")


def _assign_groups(
    documents: DataFrame,
    shingle_words: int,
    max_distance: int,
    id_column: str,
    text: str,
) -> DataFrame:
    """Return each row's id, document key, fingerprint and group ``leader`` (null for single-row groups)."""
    texts = documents.select(
        F.col(id_column).alias("id"),
        document_key(id_column, text).alias("document"),
        F.col(text).alias("text"),
    )
    fingerprinted = stored(with_simhash(texts, "text", shingle_words).drop("text"))
    first_document = F.min(F.struct("document", "id")).alias("first")
    by_fingerprint = stored(
        fingerprinted.groupBy("fingerprint").agg(
            first_document, F.count("*").alias("n_rows")
        )
    )
    with_components = by_fingerprint.join(
        link_fingerprints(by_fingerprint, max_distance), "fingerprint", "left"
    )
    duplicates = with_components.filter(
        F.col("component").isNotNull() | (F.col("n_rows") > 1)
    )
    duplicates = duplicates.withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    leaders = with_group_aggregate(
        duplicates, "component", F.min("first").alias("leader"), "fingerprint"
    )
    return lookup_join(
        fingerprinted,
        F.col("fingerprint"),
        stored(leaders.select("fingerprint", "leader")),
    )


def _split_shards(rows: DataFrame, masks: list[int], n_parts: int) -> DataFrame:
    """Replicate each fingerprint into ``n_parts`` sub-shards. Each level has ``n_parts`` times as many masks."""
    child_masks = F.create_map(
        *itertools.chain.from_iterable(
            (_signed_long_literal(mask), _refine_mask(mask, n_parts)) for mask in masks
        )
    )
    exploded = rows.select(
        "fingerprint",
        F.explode(child_masks[F.col("mask").cast("bigint")]).alias("mask"),
    )
    return exploded.withColumn(
        "pattern", F.col("fingerprint").bitwiseAND(F.col("mask"))
    )


def _refine_mask(mask: int, n_parts: int) -> Column:
    unset_bits = [1 << bit for bit in range(64) if not mask >> bit & 1]
    return F.array(
        *(
            _signed_long_literal(mask | sum(unset_bits[part::n_parts]))
            for part in range(n_parts)
        )
    )


def _signed_long_literal(bits: int) -> Column:
    return F.lit((bits + 2**63) % 2**64 - 2**63).cast("bigint")


def _link_shards(max_distance: int, batch: pa.RecordBatch) -> dict:
    shard_ids = np.cumsum(
        run_start_mask(batch["pattern"].to_numpy(), batch["mask"].to_numpy())
    )
    index = GrayIndex(batch["fingerprint"].to_numpy().view(np.uint64), shard_ids)
    fingerprints, node_ids = np.unique(
        index.fingerprints.view(np.int64), return_inverse=True
    )
    roots = np.arange(len(fingerprints))
    for left, right in index.close_pairs(max_distance):
        roots = union_components(roots, node_ids[left], node_ids[right])
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return {"member": fingerprints[non_roots], "centre": fingerprints[roots[non_roots]]}


def _fingerprints(shingle_words: int, texts: pa.Array) -> dict:
    fingerprint_bytes = b"".join(
        _simhash(text, shingle_words) for text in texts.to_pylist()
    )
    return {"fingerprint": np.frombuffer(fingerprint_bytes, np.int64)}


def _simhash(text: bytes, shingle_words: int) -> bytes:
    hashes = map(
        xxhash.xxh64_intdigest, _shingles(text, shingle_words), itertools.repeat(_SEED)
    )
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while (
        hash_batch := np.fromiter(
            itertools.islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64
        )
    ).size:
        bit_counts += (
            np.unpackbits(hash_batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(hash_batch)
    return np.packbits(2 * bit_counts > n_shingles).tobytes()


def _shingles(text: bytes, size: int) -> Iterator[bytes]:
    words = itertools.chain.from_iterable(
        chunk.lower().split() for chunk in _iter_text_chunks(text)
    )
    head = list(itertools.islice(words, size))
    iterators = itertools.tee(itertools.chain(head, words), len(head))
    return map(
        b" ".join,
        zip(
            *(
                itertools.islice(it, offset, None)
                for offset, it in enumerate(iterators)
            ),
            strict=False,
        ),
    )


def _iter_text_chunks(text: bytes) -> Iterator[bytes]:
    """Yield chunks split at word boundaries, to avoid holding all words of a long text in memory at once."""
    start = 0
    while boundary := _WHITESPACE.search(text, start + _CHUNK_BYTES):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]
