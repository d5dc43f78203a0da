"""Test corpora with edge-case rows, and shared test helpers."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Null, empty and blank texts, null and extreme IDs, a duplicate ID, a duplicate row, and mixed Unicode scripts.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c"),
    (None, "A text without an id"),
    (None, None),
    (9004, "one id"),
    (9004, "with two texts"),
    (9005, "The same row twice"),
    (9005, "The same row twice"),
    (-(2**63), "ÉCOLE École école İß 数据处理。\U0001f600 a\x00b\x1fc d"),
    (2**63 - 2, "x"),
]
# Column names that could collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = (
    "key",
    "rank",
    "count",
    "hash",
    "shard",
    "anchor",
    "holder",
    "document",
    "id",
    "_salt",
    "_n_rows",
    "a.b",
)


def documents(
    spark: SparkSession, rows: list[tuple], n_partitions: int = 3
) -> DataFrame:
    """Build a (doc_id, text) DataFrame, adding each of CONFLICTING_COLUMNS with its own name as the value."""
    df = spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(
        n_partitions
    )
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def collect_and_check_passthrough(result: DataFrame, n_rows: int) -> list:
    """Collect the result, asserting that the row count matches and the passthrough columns are unchanged."""
    rows = result.collect()
    assert len(rows) == n_rows
    assert set(CONFLICTING_COLUMNS) <= set(result.columns)
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
    return rows


def random_text(
    rng: random.Random, n_words: int, alphabet: str = "bcdfghjkmpqvwxz"
) -> str:
    """Generate random space-separated words. The default alphabet has no vowels, to avoid real words."""
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n_words)
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
