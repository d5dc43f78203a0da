"""Remove boilerplate lines that appear in many documents, such as menus and legal notices.

Lines are counted by a 128-bit hash, so their text is never shuffled. The counts are stored in a sharded index of about
ten bytes per line, where a minimal perfect hash function maps each line to a fingerprint and a count. The index is
broadcast for map-side lookups. Lookup keys are shuffled to its shards only when it is too large to broadcast.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventgate.llm import perfect_hash
from eventgate.llm.arrays import run_start_mask
from eventgate.llm.frames import (
    map_batches,
    temp_column_name,
    stored,
    utf8_bytes,
    with_arrow_columns,
    lookup_join,
)

SHARD_LINES = 1 << 18
MAX_BROADCAST_BYTES = 128 << 20
_PROBES_PER_TASK = 1 << 20
_RESULT_SCHEMA = "n_lines bigint, n_dropped bigint, kept_text binary"
_KEY_COLUMNS = ("hash", "fingerprint")


class LineIndex(NamedTuple):
    """A materialized table with the arrays of each non-empty shard. Lines are sharded by hash modulo ``n_shards``."""

    shards: DataFrame
    n_shards: int


def build_line_index(
    documents: DataFrame,
    text: str = "text",
    min_documents: int = 2,
    shard_lines: int = SHARD_LINES,
) -> LineIndex:
    """Build a document frequency index of non-blank lines, with up to roughly ``shard_lines`` lines per shard.

    Lines found in fewer than ``min_documents`` rows are omitted and return a count of 0. Most lines occur once, so
    the default makes the index much smaller while still supporting any threshold above one.
    """
    line_hashes = _distinct_lines(documents, text)
    counts = stored(
        line_hashes.groupBy(*_KEY_COLUMNS)
        .count()
        .filter(F.col("count") >= min_documents)
    )
    n_shards = max(
        counts.count() // shard_lines + 1,
        documents.sparkSession.sparkContext.defaultParallelism,
    )
    by_shard = counts.withColumn("shard", F.pmod("hash", F.lit(n_shards))).groupBy(
        "shard"
    )
    return LineIndex(
        stored(
            by_shard.applyInArrow(_build_shard, f"shard bigint, {perfect_hash.SCHEMA}")
        ),
        n_shards,
    )


def drop_repeated_lines(
    documents: DataFrame,
    min_documents: int = 10,
    text: str = "text",
    index: LineIndex | None = None,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Drop all occurrences of lines that appear in at least ``min_documents`` documents.

    Lines are split on ``\\n`` and compared after trimming ASCII whitespace and lowercasing A-Z. Blank lines are kept.
    Adds the columns ``n_lines``, ``n_dropped`` and ``kept_text``. Frequencies are computed from ``documents`` unless
    an ``index`` built from another corpus is provided.

    Null or empty text counts as one blank line. Every row counts as a separate document regardless of its ID,
    including duplicate rows. All other columns are preserved.
    """
    if min_documents < 1:
        raise ValueError("min_documents must be positive.")
    index = index or build_line_index(documents, text, min(min_documents, 2))
    index_bytes = F.sum(
        F.octet_length("bits")
        + F.octet_length("fingerprints")
        + F.octet_length("counts")
    )
    if index.shards.agg(F.zeroifnull(index_bytes)).first()[0] <= max_broadcast_bytes:
        arrays = {row.pop("shard"): row for row in index.shards.toArrow().to_pylist()}
        local_index = _LocalIndex(
            documents.sparkSession.sparkContext.broadcast(arrays),
            index.n_shards,
            min_documents,
        )
        result = with_arrow_columns(
            documents,
            partial(_drop_lines, local_index.is_frequent),
            _RESULT_SCHEMA,
            utf8_bytes(text),
        )
    else:
        frequent_column = temp_column_name()
        frequent_lines = stored(
            _probe_shards(_distinct_lines(documents, text), index, min_documents).toDF(
                "holder", frequent_column
            )
        )
        joined = lookup_join(documents, _text_hash(text), frequent_lines)
        result = with_arrow_columns(
            joined,
            _drop_listed_lines,
            _RESULT_SCHEMA,
            utf8_bytes(text),
            F.col(frequent_column),
        ).drop(frequent_column)
    return result.withColumn("kept_text", F.col("kept_text").cast("string"))


def _text_hash(text: str) -> Column:
    """Hash the text into a join key. Collisions are harmless: they only attach frequent lines absent from the text."""
    return F.xxhash64(utf8_bytes(text))


def _distinct_lines(documents: DataFrame, text: str) -> DataFrame:
    texts = documents.select(
        _text_hash(text).alias("holder"), utf8_bytes(text).alias("text")
    )
    return map_batches(
        texts, _hash_distinct_lines, "holder bigint, hash bigint, fingerprint bigint"
    )


def _probe_shards(probes: DataFrame, index: LineIndex, min_documents: int) -> DataFrame:
    """Look up each text's frequent lines. Probes are salted and shards replicated to bound the probes per task."""
    probes = stored(probes).withColumn("shard", F.pmod("hash", F.lit(index.n_shards)))
    replica_counts = stored(
        probes.groupBy("shard").agg(
            F.ceil(F.count("*") / _PROBES_PER_TASK).alias("n_copies")
        )
    )
    salt_hash = F.xxhash64("_metadata.file_name", "_metadata.row_index")
    salted = lookup_join(
        probes.withColumn("place", salt_hash), F.col("shard"), replica_counts
    )
    salted = salted.select(
        "shard", F.pmod("place", "n_copies").alias("copy"), "holder", *_KEY_COLUMNS
    )
    replica_ids = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("n_copies") - 1))
    shards = (
        index.shards.join(replica_counts, "shard")
        .withColumn("copy", replica_ids)
        .drop("n_copies")
    )

    def filter_frequent(shard_probes: pa.Table, shard: pa.Table) -> pa.Table:
        counts = np.zeros(len(shard_probes))
        for arrays in shard.drop_columns(["shard", "copy"]).to_pylist():
            counts = perfect_hash.CountTable(**arrays).counts(
                *(shard_probes[name].to_numpy() for name in _KEY_COLUMNS)
            )
        return shard_probes.filter(counts >= min_documents)

    cogrouped = salted.groupBy("shard", "copy").cogroup(shards.groupBy("shard", "copy"))
    return (
        cogrouped.applyInArrow(filter_frequent, salted.schema)
        .groupBy("holder")
        .agg(F.collect_set("fingerprint"))
    )


def _build_shard(counts: pa.Table) -> pa.Table:
    arrays = perfect_hash.build_table(
        *(counts[name].to_numpy() for name in (*_KEY_COLUMNS, "count"))
    )
    return pa.Table.from_pylist([{"shard": counts["shard"][0].as_py(), **arrays}])


class _LocalIndex:
    """A broadcast line index whose shards are loaded once per task."""

    def __init__(self, arrays: Broadcast, n_shards: int, min_documents: int) -> None:
        self._arrays = arrays
        self._n_shards = n_shards
        self._min_documents = min_documents

    @cached_property
    def _tables(self) -> dict[int, perfect_hash.CountTable]:
        return {
            shard: perfect_hash.CountTable(**arrays)
            for shard, arrays in self._arrays.value.items()
        }

    def is_frequent(self, hashes: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        shard_ids = hashes % self._n_shards
        counts = np.zeros(len(hashes), np.uint64)
        order = np.argsort(shard_ids)
        for indices in np.split(
            order, np.flatnonzero(run_start_mask(shard_ids[order]))
        )[1:]:
            if table := self._tables.get(shard_ids[indices[0]]):
                counts[indices] = table.counts(hashes[indices], fingerprints[indices])
        return counts >= self._min_documents


def _hash_line_keys(keys: list[bytes]) -> np.ndarray:
    """Hash normalized lines into a two-row array of hashes and fingerprints."""
    return (
        np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, keys)), "<i8")
        .reshape(-1, 2)
        .T.copy()
    )


def _hash_distinct_lines(batch: pa.RecordBatch) -> dict:
    keys_by_doc = [
        set(map(bytes.strip, text.lower().split(b"\n"))) - {b""}
        for text in batch["text"].to_pylist()
    ]
    hashes, fingerprints = _hash_line_keys(
        list(itertools.chain.from_iterable(keys_by_doc))
    )
    text_hashes = np.repeat(
        batch["holder"].to_numpy(), [len(keys) for keys in keys_by_doc]
    )
    return {"holder": text_hashes, "hash": hashes, "fingerprint": fingerprints}


def _drop_lines(
    is_frequent: Callable[[np.ndarray, np.ndarray], np.ndarray], texts: pa.Array
) -> dict:
    documents = [text.split(b"\n") for text in texts.to_pylist()]
    keep_flags = iter(
        (
            ~is_frequent(
                *_hash_line_keys(
                    [line.strip().lower() for lines in documents for line in lines]
                )
            )
        ).tolist()
    )
    filtered_docs = [list(itertools.compress(lines, keep_flags)) for lines in documents]
    n_lines, n_kept = (
        np.array([len(lines) for lines in docs], np.int64)
        for docs in (documents, filtered_docs)
    )
    kept_texts = pa.array([b"\n".join(lines) for lines in filtered_docs], pa.binary())
    return {"n_lines": n_lines, "n_dropped": n_lines - n_kept, "kept_text": kept_texts}


def _drop_listed_lines(texts: pa.Array, frequent: pa.Array) -> dict:
    return _drop_lines(
        lambda _, fingerprints: np.isin(fingerprints, frequent.flatten().to_numpy()),
        texts,
    )
