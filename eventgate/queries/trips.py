"""Batch jobs over the trips dataset as a catalog table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventgate.operators.stacking import count_by_label
from eventgate.plans.daily import run_daily
from eventgate.plans.deployment import Deployment
from eventgate.queries.datasets import (
    ALL_FEEDS,
    build_dataset_glob,
    create_warehouse,
    read_each,
)
from eventgate.queries.sql_parts import IS_GOOD, TABLE_NAMES, stored_rows_sql
from eventgate.sources.catalog import (
    Namespace,
    check_row_count,
    current_namespace,
    preview,
)
from eventgate.sources.storage import HadoopPath

_TRIPS_DATASET = "taxi_trips"


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the trips table by its fully qualified name."""
    return spark.read.table(_register_trips(spark, data_dir).qualify(_TRIPS_DATASET))


def namespace_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the trips table by its unqualified name after setting the current catalog and schema."""
    with current_namespace(spark, _register_trips(spark, data_dir)):
        return spark.read.table(_TRIPS_DATASET)


TABLE_SCAN_SQL = NAMESPACE_SCAN_SQL = "SELECT * FROM taxi_trips"


def trips_preview_main(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print five trips from a table outside the current schema, as ``eventgate preview`` does."""
    return preview(
        spark,
        create_warehouse(spark).namespace,
        _register_trips(spark, data_dir).qualify(_TRIPS_DATASET),
        5,
    )


def preview_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print ten trips, as the first task of the daily run does."""
    return preview(spark, _register_trips(spark, data_dir), _TRIPS_DATASET, 10)


def trips_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the trips table has more than five rows."""
    return check_row_count(
        spark, _register_trips(spark, data_dir).qualify(_TRIPS_DATASET), more_than=5
    )


TRIPS_ROW_COUNT_SQL = (
    "SELECT count(*) AS n_rows, count(*) > 5 AS passed FROM taxi_trips"
)


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the trips dataset and each feed in a single job, without reading any columns."""
    datasets = {
        name: df.select()
        for name, df in read_each(spark, data_dir, _TRIPS_DATASET, *ALL_FEEDS).items()
    }
    return count_by_label(datasets, "dataset", n_rows=F.count("*"))


ROW_COUNT_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS dataset, count(*) AS n_rows FROM {name}"
    for name in (_TRIPS_DATASET, *ALL_FEEDS)
)


def daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full daily job and count the rows in its two previews and nine tables."""
    deployment = Deployment(
        create_warehouse(spark), build_dataset_glob(data_dir, "retail_events")
    )
    outputs = run_daily(
        deployment, _register_trips(spark, data_dir).qualify(_TRIPS_DATASET)
    )
    return count_by_label(
        {name: df.select() for name, df in outputs.items()},
        "output_name",
        n_rows=F.count("*"),
    )


DAILY_JOB_SQL = f"""
SELECT table_name AS output_name, count(landed_at) AS n_rows
FROM {TABLE_NAMES} LEFT JOIN {stored_rows_sql("retail_events", IS_GOOD)} USING (table_name) GROUP BY ALL
UNION ALL SELECT 'preview_10', least(count(*), 10) FROM taxi_trips
UNION ALL SELECT 'preview_5', least(count(*), 5) FROM taxi_trips"""


def _register_trips(spark: SparkSession, data_dir: str) -> Namespace:
    """Register the trips dataset as an external table in a new schema and return its namespace."""
    namespace = create_warehouse(spark, "samples").namespace
    location = HadoopPath(spark, f"{data_dir}/{_TRIPS_DATASET}.parquet")
    spark.catalog.createTable(
        namespace.qualify(_TRIPS_DATASET), str(location), "parquet"
    )
    return namespace
