"""Shared DataFrame helpers for corpus operators: Arrow batch functions, materialization and temporary columns."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventgate.operators.joins import lookup
from eventgate.session import materialize, session_settings
from eventgate.sources.storage import HadoopPath

BATCH_BYTES = 4 << 20
MAX_BROADCAST_BYTES = 16 << 20
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_MAX_RANK = 2**63 - 1
_SAMPLING_BUCKETS = 1 << 48


def utf8_bytes(text: str | Column) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(column.cast("binary"), F.lit(b""))


def document_key(id_column: str, text_column: str) -> Column:
    """Return a struct key that identifies documents and sorts them by id, with null ids last.

    A hash breaks ties between different texts with the same id. Rows with the same id and text get the same key.
    """
    rank = F.coalesce(F.col(id_column).cast("bigint"), F.lit(_MAX_RANK))
    return F.struct(
        rank.alias("rank"), F.xxhash64(rank, utf8_bytes(text_column)).alias("key")
    )


def temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def isolate_columns(
    df: DataFrame, working_cols: dict[str, Column]
) -> tuple[DataFrame, list[Column]]:
    """Add working columns and give existing ones temporary names. Also return expressions that restore their names.

    Unlike packing the columns into a struct, this lets Spark prune unused columns from scans and shuffles.
    """
    temp_names = [temp_column_name() for _ in df.columns]
    restore_exprs = [
        F.col(name).alias(original)
        for name, original in zip(temp_names, df.columns, strict=True)
    ]
    return (
        df.select("*", *working_cols.values()).toDF(*temp_names, *working_cols),
        restore_exprs,
    )


def stored(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the shared directory and let Spark clean up its upstream shuffle files."""
    with session_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df)


def materialize_once(
    base_dir: HadoopPath, source: str, compute: Callable[[], DataFrame]
) -> str:
    """Return the path under ``base_dir`` of the Parquet result for the input at ``source``, computing it if missing.

    Each attempt writes to its own directory, so nothing is overwritten. Only those with a _SUCCESS marker are reused.
    """
    attempts_dir = base_dir / hashlib.sha256(source.encode()).hexdigest()[:16]
    if success_markers := attempts_dir.matches("*/_SUCCESS"):
        return str(success_markers[0].parent)
    df = compute()
    path = str(attempts_dir / uuid.uuid4().hex)
    with session_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        df.write.parquet(path)
    return path


def bounded_sample(df: DataFrame, key: Column, max_rows: int) -> DataFrame:
    """Materialize a hash sample of at most ``max_rows`` rows with distinct keys, prefiltered to limit the shuffle."""
    bucket_col = temp_column_name()
    bucketed_df = df.withColumn(
        bucket_col, F.pmod(F.xxhash64(key), F.lit(_SAMPLING_BUCKETS))
    )
    sampled_df = bucketed_df.filter(
        F.col(bucket_col)
        < _SAMPLING_BUCKETS * min(1.25 * max_rows / max(df.count(), 1), 1)
    )
    return stored(
        sampled_df.dropDuplicates([bucket_col])
        .orderBy(bucket_col)
        .limit(max_rows)
        .drop(bucket_col)
    )


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Evaluate a struct once per row and add its fields as columns."""
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {field: F.col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def with_arrow_columns(
    df: DataFrame, func: Callable[..., dict], schema: str, *input_cols: Column
) -> DataFrame:
    """Add the columns in ``schema``. ``func`` takes one Arrow array per input column and returns the outputs by name.

    Only the input columns are sent to Python. The UDF is marked nondeterministic so that the optimizer does not
    inline it into a downstream filter and evaluate it twice.
    """
    _limit_arrow_batch_size(df.sparkSession)

    def compute(*arrays: pa.Array) -> pa.Array:
        return pa.record_batch(func(*arrays)).to_struct_array()

    return expand_struct(
        df, F.arrow_udf(compute, schema).asNondeterministic()(*input_cols)
    )


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Transform each Arrow batch with ``func``, which returns a dict of output columns."""
    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(
        lambda batches: (pa.record_batch(func(batch)) for batch in batches), schema
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], dict],
    schema: str,
) -> DataFrame:
    """Like ``map_batches``, but batches are sorted by non-null integer keys and contain only complete groups.

    Groups are batched because the overhead of one call per group would dominate. The caller must bound the group size.
    """
    _limit_arrow_batch_size(df.sparkSession)
    sorted_df = df.repartition(*keys).sortWithinPartitions(*keys)
    return sorted_df.mapInArrow(
        lambda batches: (
            pa.record_batch(func(batch))
            for batch in _align_batches_to_groups(batches, keys)
        ),
        schema,
    )


def lookup_join(df: DataFrame, join_key: Column, lookup_df: DataFrame) -> DataFrame:
    """Left join ``lookup_df`` by matching ``join_key`` to its first column. Unmatched rows get nulls.

    The measured size of the lookup table decides between a broadcast join and a join that salts skewed keys.
    """
    key_name, *value_cols = lookup_df.columns
    keyed_df, restore_exprs = isolate_columns(df, {key_name: join_key})
    joined_df = lookup(keyed_df, lookup_df, key_name, MAX_BROADCAST_BYTES)
    match_col = temp_column_name()
    return expand_struct(
        joined_df.select(*restore_exprs, F.struct(*value_cols).alias(match_col)),
        F.col(match_col),
    ).drop(match_col)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batch size, since intermediate arrays are many times larger. An existing session limit is kept."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)


def _align_batches_to_groups(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Carry the last group of each batch over to the next, so that no group is split across batches."""
    pending_group = []
    for batch in batches:
        combined = pa.concat_batches([*pending_group, batch])
        key_columns = [combined[key].to_numpy() for key in keys]
        last_group_start = int(
            np.argmax(np.all([column == column[-1] for column in key_columns], axis=0))
        )
        if last_group_start:
            yield combined.slice(0, last_group_start)
        pending_group = [combined.slice(last_group_start)]
    yield from pending_group
