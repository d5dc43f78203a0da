"""Data quality expectations defined as named SQL predicates. A predicate that evaluates to null counts as a failure."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

Expectations = Mapping[str, str]


class Enforced(str):
    """A SQL predicate whose failing rows are dropped from the table. Plain string predicates are only counted."""


class ExpectationCounts(NamedTuple):
    """Passed and failed row counts for one expectation."""

    expectation: str
    n_passed: int
    n_failed: int


def enforce_all(expectations: Expectations) -> Expectations:
    """Mark every expectation as enforced."""
    return {name: Enforced(sql) for name, sql in expectations.items()}


def filter_enforced(expectations: Expectations) -> Expectations:
    """Return only the enforced expectations."""
    return {
        name: sql for name, sql in expectations.items() if isinstance(sql, Enforced)
    }


def meets_all(expectations: Expectations) -> Column:
    """Return a non-null boolean column indicating whether a row meets every expectation."""
    return reduce(
        operator.and_,
        (F.expr(sql).eqNullSafe(True) for sql in expectations.values()),
        F.lit(True),
    )


def enforce(df: DataFrame, expectations: Expectations) -> DataFrame:
    """Keep the rows that meet every expectation."""
    return df.filter(meets_all(expectations))


def count_expectation_results(
    df: DataFrame, expectations: Expectations, by: Sequence[str] = ()
) -> DataFrame:
    """Count passes and failures in one aggregation. Returns one row per group and expectation."""
    pass_counts = (
        F.struct(F.lit(name), F.col(f"passed_{index}").alias("n"))
        for index, name in enumerate(expectations)
    )
    entries = F.array(*pass_counts).cast(
        "array<struct<expectation: string, n_passed: bigint>>"
    )
    return (
        df.groupBy(*by)
        .agg(*_build_count_exprs(expectations))
        .select(*by, "n_rows", F.inline(entries))
        .withColumn("n_failed", F.col("n_rows") - F.col("n_passed"))
        .drop("n_rows")
    )


class ExpectationObserver:
    """Counts passes and failures during a write, without a second scan of the data."""

    def __init__(self, expectations: Expectations) -> None:
        self._expectations = expectations
        self._observation = Observation()

    def attach(self, df: DataFrame) -> DataFrame:
        """Return ``df`` with an observation that collects the counts during its first action.

        Attach after the last shuffle: Spark only avoids double-counting retried tasks in a job's final stage.
        """
        return df.observe(self._observation, *_build_count_exprs(self._expectations))

    def tallies(self) -> list[ExpectationCounts]:
        """Return the counts for each expectation, blocking until the observed action has finished."""
        counts = self._observation.get
        return [
            ExpectationCounts(
                name,
                counts[f"passed_{index}"],
                counts["n_rows"] - counts[f"passed_{index}"],
            )
            for index, name in enumerate(self._expectations)
        ]


def _build_count_exprs(expectations: Expectations) -> list[Column]:
    pass_counts = (
        F.count_if(F.expr(sql)).alias(f"passed_{index}")
        for index, sql in enumerate(expectations.values())
    )
    return [F.count("*").alias("n_rows"), *pass_counts]
