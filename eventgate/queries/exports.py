"""Load order records from the small JSON and CSV files exported by stores."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, LongType, StructType

from eventgate.operators.conform import conform
from eventgate.queries.datasets import create_warehouse, read
from eventgate.sources import record_files
from eventgate.sources.warehouse import save

logger = logging.getLogger(__name__)

_ORDER_RECORD_DDL = """order_id string, store_id string, status string, line_count bigint, gift boolean,
    totals struct<grand_total: double>, notes string"""
# JSON has one numeric type: without hints, a single 2.5 widens all counts to double, and whole totals infer as long.
_NUMERIC_SCHEMA_HINTS = {"line_count": LongType(), "totals.grand_total": DoubleType()}


def read_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ``.json`` exports with schema inference, and select the order fields that have the expected types."""
    schema = StructType.fromDDL(_ORDER_RECORD_DDL)
    files = record_files.parse_json_files(read(spark, data_dir, "export_files"))
    _report_rejected_files(record_files.find_rejected_files(files))
    records = record_files.json_records(
        files.withColumnRenamed("file_id", "_file_id"),
        _NUMERIC_SCHEMA_HINTS,
        schema.names,
    )
    orders = conform(records, schema, keep=["_file_id"], rescue=False)
    return orders.selectExpr(
        "_file_id AS file_id",
        "order_id",
        "store_id",
        "status",
        "line_count",
        "gift",
        "totals.grand_total",
        "notes",
    )


def read_csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ``.csv`` exports using each file's own header, with all columns as strings."""
    columns = ("order_id", "store_id", "status", "grand_total", "notes")
    files = read(spark, data_dir, "export_files")
    _report_rejected_files(record_files.find_unsupported_files(files))
    return record_files.csv_records(files, columns).select("file_id", *columns)


def _report_rejected_files(rejected_df: DataFrame) -> None:
    """Record the rejected export files in a table and log a warning per rejection reason."""
    table = create_warehouse(rejected_df.sparkSession).table("rejected_exports")
    saved_df = save(table, rejected_df, "Export files that were not loaded, and why.")
    for reason, n_files in saved_df.groupBy("problem").count().collect():
        logger.warning(
            "Skipped %d export files (%s); see %s.",
            n_files,
            reason,
            table.qualified_name,
        )
