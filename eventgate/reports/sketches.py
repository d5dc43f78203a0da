"""Approximate aggregations using mergeable sketches. Tasks shuffle only fixed-size sketches at any event volume."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventgate.functions.values import is_finite
from eventgate.operators.validation import DEFAULT_RULES, Rules
from eventgate.retail import EVENT_TYPES, landing_day, order_field, filter_routed_events

# 2 ** 14 registers give a standard error of 0.8%, in sketches of at most 16 KB.
_REGISTER_BITS = 14
# Per-task frequent-items sketches are first merged in this many groups, so that no single task receives them all.
_MERGE_GROUPS = 256


def build_daily_key_sketches(
    events: DataFrame, key_paths: Mapping[str, str]
) -> DataFrame:
    """Build a HyperLogLog sketch per landing day and key. ``key_paths`` maps key names to field paths."""
    # Hash the values first, because the sketch ignores empty strings.
    key_hash = F.when(F.col("key_value").isNotNull(), F.xxhash64("key_value"))
    return (
        _unpivot_keys(
            events.withColumn("landing_day", landing_day()), key_paths, "landing_day"
        )
        .groupBy("landing_day", "key_name")
        .agg(
            F.count("key_value").alias("n_values"),
            F.hll_sketch_agg(key_hash, _REGISTER_BITS).alias("sketch"),
        )
    )


def estimate_key_cardinality(sketches: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct counts per key. Multiple sketches for the same day are merged."""
    cumulative_window = Window.partitionBy("key_name").orderBy("landing_day")
    return (
        sketches.groupBy("landing_day", "key_name")
        .agg(
            F.sum("n_values").alias("n_values"),
            F.hll_union_agg("sketch").alias("sketch"),
        )
        .withColumn("distinct_day", F.hll_sketch_estimate("sketch"))
        .withColumn(
            "distinct_to_date",
            F.hll_sketch_estimate(F.hll_union_agg("sketch").over(cumulative_window)),
        )
        .drop("sketch")
    )


def estimate_distinct_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate each key's distinct count over an inclusive date range from daily sketches."""
    return (
        sketches.filter(F.col("landing_day").between(start_date, end_date))
        .groupBy("key_name")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_distinct"))
    )


def estimate_order_value_quantiles(
    events: DataFrame,
    rank_error: float = 0.0005,
    rules: Rules = DEFAULT_RULES,
    types: Sequence[str] = EVENT_TYPES,
) -> DataFrame:
    """Return the exact min and max and approximate p1, p50 and p99 of finite order totals per type and currency."""
    total = order_field("totals.grand_total")
    return (
        filter_routed_events(events, *types, rules=rules)
        .filter(is_finite(total))
        .groupBy("event_type", order_field("currency"))
        .agg(
            F.count("*").alias("n_values"),
            F.min(total).alias("min_total"),
            F.max(total).alias("max_total"),
            F.percentile_approx(
                total, [0.01, 0.5, 0.99], math.ceil(1 / rank_error)
            ).alias("quantiles"),
        )
        .withColumns(
            {
                name: F.col("quantiles")[index]
                for index, name in enumerate(("p01", "p50", "p99"))
            }
        )
        .drop("quantiles")
    )


def find_hot_keys(
    events: DataFrame, key_paths: Mapping[str, str], min_share: float = 0.002
) -> DataFrame:
    """Return every key value that occurs in at least ``min_share`` of the rows, and none below half that share.

    A frequent-items sketch tracking ``n`` values has a count error of at most ``3.5 / n`` of the rows. It is sized to
    keep the error under a quarter of ``min_share``, and the reporting threshold is three quarters of ``min_share``.
    """
    capacity = math.ceil(16 / min_share)
    top_k = math.ceil(2 / min_share)
    return (
        _unpivot_keys(events, key_paths)
        .withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("key_name", "merge_group")
        .agg(
            F.count("*").alias("n_rows"),
            F.expr(f"approx_top_k_accumulate(key_value, {capacity})").alias("sketch"),
        )
        .groupBy("key_name")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.expr(f"approx_top_k_combine(sketch, {capacity})").alias("sketch"),
        )
        .select(
            "key_name",
            "n_rows",
            F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})")),
        )
        .filter(
            F.col("item").isNotNull()
            & (F.col("count") >= 0.75 * min_share * F.col("n_rows"))
        )
        .select(
            "key_name",
            F.col("item").alias("key_value"),
            F.col("count").alias("est_rows"),
        )
    )


def _unpivot_keys(
    events: DataFrame, key_paths: Mapping[str, str], *id_columns: str
) -> DataFrame:
    keys_df = events.select(
        *id_columns, *(F.col(path).alias(name) for name, path in key_paths.items())
    )
    return keys_df.unpivot(list(id_columns), list(key_paths), "key_name", "key_value")
