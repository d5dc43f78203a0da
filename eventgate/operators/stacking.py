"""Union and aggregate multiple named tables or feeds in a single job."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_with_label(dfs: Mapping[str, DataFrame], label: str) -> DataFrame:
    """Union DataFrames with the same columns, prepending a ``label`` column that holds each one's name."""
    return union([df.select(F.lit(name).alias(label), "*") for name, df in dfs.items()])


def count_by_label(
    dfs: Mapping[str, DataFrame], label: str, **counts: Column
) -> DataFrame:
    """Compute the named counts for each DataFrame in one aggregation. An empty DataFrame yields a row of zeros."""
    counts_df = (
        union_with_label(dfs, label)
        .groupBy(label)
        .agg(*(count.alias(name) for name, count in counts.items()))
    )
    labels_df = counts_df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(dfs))).alias(label)
    )
    return labels_df.join(counts_df, label, "left").fillna(0)


def union(dfs: list[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. Uses a balanced tree because Spark reanalyzes the whole plan at each step."""
    if len(dfs) == 1:
        return dfs[0]
    if not dfs:
        raise ValueError("There is nothing to stack.")
    midpoint = len(dfs) // 2
    return union(dfs[:midpoint]).unionByName(union(dfs[midpoint:]))
