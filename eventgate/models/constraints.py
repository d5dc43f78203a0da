"""Expectations inferred from historical events: ranges for numeric fields and allowed values for text fields.

Based on constraint suggestion in Schelter et al., "Automating Large-Scale Data Quality Verification",
VLDB 2018. The model is a table of names and SQL predicates, which can be edited and then passed to a deployment.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from eventgate.functions.paths import (
    EACH,
    Path,
    parse_path,
    path_sql,
    path_value_pairs,
    type_at,
)
from eventgate.functions.sql import literal
from eventgate.functions.values import is_finite
from eventgate.operators.expectations import Expectations, count_expectation_results
from eventgate.session import materialize

MODEL_TABLE = "suggested_expectations"


def fit(
    rows: DataFrame,
    paths: Sequence[str],
    rare_fraction: float = 0.001,
    min_coverage: float = 0.98,
) -> DataFrame:
    """Suggest an ``expectation`` and its ``predicate`` for each path. Nulls always pass.

    Numeric ranges exclude ``rare_fraction`` of the observed values from each tail. Allowed values must each have a
    relative frequency of at least ``rare_fraction``, and are suggested only if their total reaches ``min_coverage``.
    """
    parsed_paths = list(map(parse_path, paths))
    numeric_paths = [
        path
        for path in parsed_paths
        if isinstance(type_at(rows.schema, path), NumericType)
    ]
    text_paths = [path for path in parsed_paths if path not in numeric_paths]
    # Safe to collect: both results have at most one row per path.
    ranges = _numeric_ranges(rows, numeric_paths, rare_fraction).collect()
    allowed_values = _frequent_values(
        rows, text_paths, rare_fraction, min_coverage
    ).collect()
    suggestions = [
        *(
            _build_expectation(
                path, "in usual range", f"BETWEEN {low!r}D AND {high!r}D"
            )
            for path, (low, high) in ranges
        ),
        *(
            _build_expectation(
                path, "is known", f"IN ({', '.join(map(literal, values))})"
            )
            for path, values in allowed_values
        ),
    ]
    return rows.sparkSession.createDataFrame(
        suggestions, "expectation string, predicate string"
    )


def as_expectations(model: DataFrame) -> Expectations:
    """Convert a model to expectations that can be evaluated or enforced."""
    return dict(sorted(model.select("expectation", "predicate").collect()))


def score(rows: DataFrame, model: DataFrame) -> DataFrame:
    """Count the rows that pass and fail each suggested expectation."""
    return model.join(
        count_expectation_results(rows, as_expectations(model)), "expectation"
    )


def _numeric_ranges(
    rows: DataFrame, paths: list[Path], rare_fraction: float
) -> DataFrame:
    return (
        rows.select(F.inline(path_value_pairs(paths, "double")))
        .filter(is_finite(F.col("value")))
        .groupBy("path")
        .agg(
            F.percentile_approx(
                "value",
                [rare_fraction, 1 - rare_fraction],
                math.ceil(10 / rare_fraction),
            )
        )
    )


def _frequent_values(
    rows: DataFrame, paths: list[Path], rare_fraction: float, min_coverage: float
) -> DataFrame:
    """Return the frequent values for each path. There are at most ``1 / rare_fraction`` per path."""
    counts = materialize(
        rows.select(F.inline(path_value_pairs(paths)))
        .dropna()
        .groupBy("path", "value")
        .count()
    )
    totals = counts.groupBy("path").agg(F.sum("count").alias("n_values"))
    # Safe to broadcast: totals has one row per path.
    return (
        counts.join(F.broadcast(totals), "path")
        .withColumn("share", F.col("count") / F.col("n_values"))
        .filter(F.col("share") >= rare_fraction)
        .groupBy("path")
        .agg(F.sort_array(F.collect_list("value")), F.sum("share").alias("coverage"))
        .filter(F.col("coverage") >= min_coverage)
        .drop("coverage")
    )


def _build_expectation(
    path_name: str, description: str, condition: str
) -> tuple[str, str]:
    path = parse_path(path_name)
    predicate = (
        f"forall({path_sql(path)}, value -> value {condition})"
        if EACH in path
        else f"({path_sql(path)} {condition})"
    )
    return f"{path_name} {description}", f"{predicate} IS NOT FALSE"
