"""Tracking table for landed files that could not be read and have not yet been ingested."""

from __future__ import annotations

from collections.abc import Collection, Mapping

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from eventgate.sources.warehouse import Table, Warehouse

DAMAGED_FILES_TABLE = "damaged_files"

_SCHEMA = StructType(
    [StructField(name, StringType()) for name in ("path", "error", "batch")]
)


def table(warehouse: Warehouse) -> Table:
    """Declare the table, which stores each file's ``path``, its first ``error`` and the ``batch`` that skipped it."""
    return warehouse.table(DAMAGED_FILES_TABLE).declare(
        _SCHEMA, "Landed files that could not be read."
    )


def record_damaged_files(
    warehouse: Warehouse, errors: Mapping[str, str], batch_label: str
) -> None:
    """Record the files skipped by a batch, replacing entries from any previous attempt of that batch.

    This ensures that a file repaired between attempts is ingested by the batch only, and not again by a retry.
    """
    if errors or warehouse.table(DAMAGED_FILES_TABLE).was_written():
        target = table(warehouse)
        is_previous_attempt = F.col("batch") == batch_label
        if errors or not target.snapshot().filter(is_previous_attempt).isEmpty():
            columns = [list(errors), list(errors.values()), [batch_label] * len(errors)]
            new_rows = pa.table(
                [pa.array(column, pa.string()) for column in columns], _SCHEMA.names
            )
            retained_df = target.snapshot().filter(~is_previous_attempt)
            target.replace(
                retained_df.union(
                    warehouse.spark.createDataFrame(new_rows, _SCHEMA)
                ).coalesce(1),
                "listed",
            )


def remove_entries(warehouse: Warehouse, paths: Collection[str]) -> None:
    """Delete the entries for the given file paths."""
    if paths:
        target = table(warehouse)
        target.replace(target.snapshot().filter(~F.col("path").isin(*paths)), "listed")
