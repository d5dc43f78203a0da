"""Streaming sources for raw producer records, before any contract is applied."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructField, StructType, TimestampNTZType, TimestampType

from eventgate.functions.schemas import drop_columns
from eventgate.functions.times import to_utc_ntz
from eventgate.operators.conform import RECORD_COLUMN, pack_records
from eventgate.session import map_concurrently
from eventgate.sources.columnar_files import files_that_fail, scan_files

logger = logging.getLogger(__name__)

LANDED_AT = "landed_at"
MAX_FILES_PER_BATCH = 10_000

_FILE_LISTING_DDL = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


class LandingBatch(NamedTuple):
    """A micro-batch with one DataFrame per schema and a mapping of unreadable file paths to errors."""

    records: list[DataFrame]
    damaged: Mapping[str, str]


@dataclass(frozen=True)
class LandingSource:
    """A streaming source of raw records.

    ``unpack`` reads a micro-batch of ``arrivals``, given the known corrupt files. Records contain ``RECORD_COLUMN``
    and the ``metadata`` columns, which describe ingestion and never count as schema drift. If corrupt files caused
    a batch to fail, ``blame`` returns their paths and errors.
    """

    arrivals: DataFrame
    unpack: Callable[[DataFrame, Mapping[str, str]], LandingBatch]
    metadata: StructType
    blame: Callable[[Exception, DataFrame], Mapping[str, str]] | None = None


def file_stream_reader(
    spark: SparkSession, max_files: int | None = None
) -> DataStreamReader:
    """Create a stream reader for files of any age. By default, Spark skips those a week older than the newest."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    return reader.option("maxFilesPerTrigger", max_files) if max_files else reader


def columnar_landing(
    spark: SparkSession,
    path: str,
    max_files: int = MAX_FILES_PER_BATCH,
    file_format: str = "parquet",
) -> LandingSource:
    """Watch a directory or glob for Parquet or ORC files of any schema. The stream contains only file paths."""
    files = (
        _recursive_stream_reader(spark, max_files)
        .format("binaryFile")
        .schema(_FILE_LISTING_DDL)
        .load(path)
    )
    metadata_schema = StructType([StructField(LANDED_AT, TimestampNTZType())])
    read_batch, find_corrupt_files = (
        partial(func, file_format=file_format)
        for func in (_read_file_batch, files_that_fail)
    )
    return LandingSource(
        files.select("path"), read_batch, metadata_schema, find_corrupt_files
    )


def json_landing(
    spark: SparkSession, path: str, max_files: int = MAX_FILES_PER_BATCH
) -> LandingSource:
    """Watch a directory or glob for JSON Lines files."""
    lines_df = _recursive_stream_reader(spark, max_files).text(path)
    return json_message_landing(
        lines_df.select("value", _landed_at(lines_df).alias(LANDED_AT)), "value"
    )


def json_message_landing(messages: DataFrame, text_column: str) -> LandingSource:
    """Read JSON records from a column of any stream, skipping blank values. The other columns become metadata."""
    records_df = messages.withColumnRenamed(text_column, RECORD_COLUMN).filter(
        F.col(RECORD_COLUMN).rlike(r"(?U)\S")
    )
    return LandingSource(
        records_df,
        lambda batch_df, _: LandingBatch([batch_df], {}),
        drop_columns(records_df.schema, RECORD_COLUMN),
    )


LANDING_FORMATS = {
    "parquet": columnar_landing,
    "orc": partial(columnar_landing, file_format="orc"),
    "json": json_landing,
}


def _recursive_stream_reader(spark: SparkSession, max_files: int) -> DataStreamReader:
    return file_stream_reader(spark, max_files).option("recursiveFileLookup", True)


def _read_file_batch(
    files: DataFrame, damaged: Mapping[str, str], file_format: str
) -> LandingBatch:
    def pack_with_landed_at(df: DataFrame) -> DataFrame:
        return pack_records(df.withColumn(LANDED_AT, _landed_at(df)), [LANDED_AT])

    scans = scan_files(
        files.filter(~F.col("path").isin(*damaged)) if damaged else files, file_format
    )
    record_dfs = map_concurrently(
        files.sparkSession, pack_with_landed_at, scans.by_schema
    )
    if errors := {**damaged, **scans.unreadable}:
        logger.warning(
            "%d landed files are unreadable, among them %s.", len(errors), min(errors)
        )
    return LandingBatch(record_dfs, errors)


def _landed_at(df: DataFrame) -> Column:
    """Return the arrival timestamp set by the receiver, falling back to the file modification time."""
    modified_at = to_utc_ntz(df.metadataColumn("_metadata")["file_modification_time"])
    if LANDED_AT not in df.columns:
        return modified_at
    is_tz_aware = isinstance(df.schema[LANDED_AT].dataType, TimestampType)
    received_at = (
        to_utc_ntz(F.col(LANDED_AT))
        if is_tz_aware
        else F.col(LANDED_AT).cast("string").try_cast("timestamp_ntz")
    )
    return F.coalesce(received_at, modified_at)
