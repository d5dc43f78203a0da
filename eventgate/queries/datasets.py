"""Read datasets (``<name>.parquet`` files or directories) from a data directory, and create output warehouses."""

from __future__ import annotations

import uuid
from collections.abc import Collection, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventgate.operators.conform import conform
from eventgate.operators.stacking import count_by_label
from eventgate.plans.deployment import Deployment
from eventgate.retail import CONTRACT, landed_between
from eventgate.session import new_scratch_path, map_concurrently
from eventgate.sources.catalog import Namespace
from eventgate.sources.landing import LANDED_AT, MAX_FILES_PER_BATCH, file_stream_reader
from eventgate.sources.warehouse import Warehouse

DRIFTING_FEEDS = ("feed_legacy", "feed_extended", "feed_retyped", "feed_renamed")
ALL_FEEDS = ("retail_events", *DRIFTING_FEEDS)
# Events that landed before this date are historical: they are used for model training and as the first of two loads.
HISTORY_CUTOFF = date(2025, 4, 1)


def build_dataset_glob(data_dir: str, *names: str) -> str:
    """Return a glob for the named datasets, so a stream can read them in place as a single landing directory."""
    return f"{data_dir}/{{{','.join(names)}}}.parquet"


def read(spark: SparkSession, data_dir: str, name: str = "retail_events") -> DataFrame:
    """Read a raw dataset."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_each(spark: SparkSession, data_dir: str, *names: str) -> dict[str, DataFrame]:
    """Read multiple raw datasets and return them keyed by name."""
    return dict(
        map_concurrently(spark, lambda name: (name, read(spark, data_dir, name)), names)
    )


def read_conformed(
    spark: SparkSession, data_dir: str, name: str, paths: Collection[str] | None = None
) -> DataFrame:
    """Read a feed and conform it to the event contract, optionally limited to the given field ``paths``."""
    return conform(read(spark, data_dir, name), CONTRACT, keep=[LANDED_AT], only=paths)


def stream(
    spark: SparkSession,
    data_dir: str,
    name: str = "retail_events",
    max_files: int | None = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Read a dataset as a stream, with at most ``max_files`` files per micro-batch."""
    schema = read(spark, data_dir, name).schema
    return (
        file_stream_reader(spark, max_files)
        .schema(schema)
        .parquet(build_dataset_glob(data_dir, name))
    )


def is_historical() -> Column:
    """Return a predicate for rows that landed before ``HISTORY_CUTOFF``."""
    return landed_between(before=HISTORY_CUTOFF)


def create_warehouse(
    spark: SparkSession,
    prefix: str = "eventgate",
    names: Mapping[str, str] | None = None,
) -> Warehouse:
    """Create an empty warehouse with its own schema and directory. ``names`` overrides table names in the catalog."""
    namespace = Namespace(
        spark.catalog.currentCatalog(), f"{prefix}_{uuid.uuid4().hex[:12]}"
    )
    return Warehouse(spark, new_scratch_path(spark), namespace, names)


def count_table_rows(deployment: Deployment) -> DataFrame:
    """Count the rows in each table as of this call, even if the result is evaluated later."""
    warehouse = deployment.warehouse
    tables = map_concurrently(
        warehouse.spark,
        lambda name: warehouse.table(name).snapshot().select(),
        deployment.tables,
    )
    return count_by_label(
        dict(zip(deployment.tables, tables, strict=True)),
        "table_name",
        n_rows=F.count("*"),
    )
