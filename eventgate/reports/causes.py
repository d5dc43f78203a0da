"""Root cause analysis: find the data slices, such as one producer version, that explain each rejection reason.

Implements the DIFF operator of Abuzaid et al., "DIFF: A Relational Interface for Large-Scale Data Explanation",
VLDB 2019, over single attributes and attribute pairs.
"""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventgate.operators.validation import DEFAULT_RULES, Rules
from eventgate.session import materialize


def find_rejection_causes(
    events: DataFrame,
    attributes: Mapping[str, str],
    rules: Rules = DEFAULT_RULES,
    min_support: float = 0.02,
    min_risk_ratio: float = 3.0,
) -> DataFrame:
    """Find the slices that meet ``min_support`` and ``min_risk_ratio`` for each rejection reason.

    ``attributes`` maps names to SQL expressions, and a slice is a JSON object of attribute values. ``support`` is the
    fraction of a reason's rejected rows that fall in the slice. ``risk_ratio`` is the reason's rate inside the slice
    divided by its rate outside, with add-one smoothing on the outside rate to keep the ratio finite.
    The events are scanned once, and only the counts per value combination are exploded into slices.
    """
    attribute_columns = [
        F.expr(sql).cast("string").alias(name) for name, sql in attributes.items()
    ]
    combination_counts = materialize(
        events.groupBy(
            rules.reason(events.schema).alias("reason"), *attribute_columns
        ).count()
    )
    reason_counts = combination_counts.groupBy("reason").agg(
        F.sum("count").alias("n_with_reason")
    )
    n_events = combination_counts.agg(F.sum("count")).scalar()
    rate_outside = (F.col("n_with_reason") - F.col("n_rejected") + 1) / (
        n_events - F.col("n_rows") + 1
    )
    # There is one reason per rule, which bounds the size of both the window partitions and the broadcast.
    return (
        combination_counts.select(
            "reason",
            "count",
            F.explode(_build_slice_keys(list(attributes))).alias("slice"),
        )
        .groupBy("reason", "slice")
        .agg(F.sum("count").alias("n_rejected"))
        .withColumn("n_rows", F.sum("n_rejected").over(Window.partitionBy("slice")))
        .join(F.broadcast(reason_counts), "reason")
        .withColumn("support", F.col("n_rejected") / F.col("n_with_reason"))
        .withColumn("risk_ratio", F.col("n_rejected") / F.col("n_rows") / rate_outside)
        .filter(
            (F.col("support") >= min_support) & (F.col("risk_ratio") >= min_risk_ratio)
        )
        .drop("n_with_reason")
    )


def _build_slice_keys(names: Sequence[str]) -> Column:
    subsets = (*itertools.combinations(names, 1), *itertools.combinations(names, 2))
    return F.array(
        *(
            F.to_json(F.struct(*subset), {"ignoreNullFields": "false"})
            for subset in subsets
        )
    )
