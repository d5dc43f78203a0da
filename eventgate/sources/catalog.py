"""Catalog namespaces and helpers for batch table reads."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventgate.functions.sql import identifier


class Namespace(NamedTuple):
    """A schema within a catalog."""

    catalog: str
    schema: str

    def qualify(self, name: str) -> str:
        """Return the quoted three-part name of a table or view."""
        return identifier(self.catalog, self.schema, name)


@contextmanager
def current_namespace(spark: SparkSession, namespace: Namespace) -> Iterator[None]:
    """Resolve unqualified names in ``namespace`` for the duration of a ``with`` block."""
    previous = Namespace(
        spark.catalog.currentCatalog(), spark.catalog.currentDatabase()
    )
    try:
        spark.catalog.setCurrentCatalog(namespace.catalog)
        spark.catalog.setCurrentDatabase(identifier(namespace.schema))
        yield
    finally:
        spark.catalog.setCurrentCatalog(previous.catalog)
        spark.catalog.setCurrentDatabase(previous.schema)


def preview(
    spark: SparkSession, namespace: Namespace, table_name: str, n_rows: int
) -> DataFrame:
    """Show and return up to ``n_rows`` arbitrary rows of a table. A fully qualified name overrides ``namespace``."""
    with current_namespace(spark, namespace):
        df = spark.read.table(table_name).limit(n_rows)
        df.show(n_rows, truncate=False)
    return df


def check_row_count(spark: SparkSession, table_name: str, more_than: int) -> DataFrame:
    """Return one row with a table's row count and whether it exceeds ``more_than``."""
    count_df = spark.read.table(table_name).agg(F.count("*").alias("n_rows"))
    return count_df.withColumn("passed", F.col("n_rows") > more_than)
