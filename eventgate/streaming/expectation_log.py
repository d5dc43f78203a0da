"""Persistent log of expectation pass and fail counts for each stored batch."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventgate.operators.expectations import Enforced, Expectations, ExpectationCounts
from eventgate.sources.warehouse import Table, Warehouse

_FOLDER = "expectation-log"
_SCHEMA = "table_name string, batch string, expectation string, n_passed bigint, n_failed bigint"


def log_batch_counts(
    table: Table, label: str, batch_counts: Iterable[ExpectationCounts]
) -> None:
    """Log the counts for one batch. The file is named after the batch, which makes replays idempotent."""
    log_file = table.warehouse.folder / f"{_FOLDER}/{table.name}.{label}.json"
    if not log_file.exists():
        name = table.warehouse.catalog_name(table.name)
        lines = (
            json.dumps({"table_name": name, "batch": label, **counts._asdict()})
            for counts in batch_counts
        )
        log_file.write_text("\n".join(lines))


def read(warehouse: Warehouse) -> DataFrame:
    """Return one row per table, batch and expectation. Tables are identified by their catalog name at write time."""
    log_dir = warehouse.folder / _FOLDER
    log_dir.make_folder()
    return warehouse.spark.read.schema(_SCHEMA).json(str(log_dir))


def totals(
    warehouse: Warehouse, table_names: Sequence[str], expectation_names: Sequence[str]
) -> DataFrame:
    """Sum the counts for each of the given tables and expectations, with zeros for tables that have no rows yet."""
    table_names = list(map(warehouse.catalog_name, table_names))
    zero_counts_df = (
        warehouse.spark.range(1, numPartitions=1)
        .select(F.explode(F.lit(table_names)).alias("table_name"))
        .select(
            "table_name", F.explode(F.lit(list(expectation_names))).alias("expectation")
        )
        .withColumns({"n_passed": F.lit(0), "n_failed": F.lit(0)})
    )
    is_requested = F.col("table_name").isin(*table_names) & F.col("expectation").isin(
        *expectation_names
    )
    return (
        zero_counts_df.unionByName(read(warehouse).filter(is_requested).drop("batch"))
        .groupBy("table_name", "expectation")
        .agg(F.sum("n_passed").alias("n_passed"), F.sum("n_failed").alias("n_failed"))
    )


def summarize(
    warehouse: Warehouse, expectations_by_table: Mapping[str, Expectations]
) -> DataFrame:
    """Sum the counts for the expectations configured on each table, and flag those that are enforced."""
    structs = (
        F.struct(
            F.lit(warehouse.catalog_name(table)),
            F.lit(name),
            F.lit(isinstance(sql, Enforced)),
        )
        for table, expectations in expectations_by_table.items()
        for name, sql in expectations.items()
    )
    specs = F.array(*structs).cast(
        "array<struct<table_name: string, expectation: string, enforced: boolean>>"
    )
    join_keys = ["table_name", "expectation"]
    totals_df = (
        read(warehouse)
        .groupBy(*join_keys)
        .agg(*(F.sum(col).alias(col) for col in ("n_passed", "n_failed")))
    )
    return (
        warehouse.spark.range(1, numPartitions=1)
        .select(F.inline(specs))
        .join(totals_df, join_keys, "left")
        .fillna(0)
    )
