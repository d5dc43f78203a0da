"""Skew-resistant group operations that never shuffle all rows of a large group into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NUM_SALT_BUCKETS = 1024
MEDIAN_BUCKET_WIDTH = 65_536


def with_group_aggregate(
    df: DataFrame, key: str, agg_expr: Column, spread_by: str
) -> DataFrame:
    """Return each row that has a non-null key, with its group's aliased aggregate added.

    A window over the key would process each group in a single task. Instead, the aggregate is combined map-side,
    replicated once per salt in its group, and joined back on key and salt. This distributes large groups by the
    ``spread_by`` column, while a small group needs no more copies than it has rows.
    """
    salted_df = df.withColumn(
        "_salt", F.pmod(F.xxhash64(spread_by), F.lit(NUM_SALT_BUCKETS))
    )
    aggregated_df = salted_df.groupBy(key).agg(
        agg_expr, F.collect_set("_salt").alias("_salt")
    )
    return salted_df.join(
        aggregated_df.withColumn("_salt", F.explode("_salt")), [key, "_salt"]
    ).drop("_salt")


def select_median_rows(
    histogram_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    rank: Column | None = None,
) -> DataFrame:
    """Select the histogram row containing each group's lower median, or the item at ``rank`` if given.

    The histogram must have a ``count`` column and a bounded number of rows per group. The result has an additional
    ``rank`` column with the item's one-based position within the selected bucket.
    """
    group_window = Window.partitionBy(*keys)
    if rank is None:
        rank = F.shiftright(F.sum("count").over(group_window) + 1, 1)
    preceding_count = F.sum("count").over(group_window.orderBy(value_col)) - F.col(
        "count"
    )
    return histogram_df.withColumn("rank", rank - preceding_count).filter(
        F.col("rank").between(1, F.col("count"))
    )


def compute_lower_medians(
    histogram_df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute each group's exact lower median from the ``count`` of each integer value, regardless of cardinality.

    The first pass finds the bucket that contains the median, and the second searches only that bucket.
    """
    bucketed_df = histogram_df.select(
        F.struct(*keys).alias("_group"),
        F.floor(F.col(value_col) / MEDIAN_BUCKET_WIDTH).alias("_band"),
        value_col,
        "count",
    )
    bucket_counts_df = bucketed_df.groupBy("_group", "_band").agg(
        F.sum("count").alias("count")
    )
    median_bucket_df = bucketed_df.join(
        select_median_rows(bucket_counts_df, ["_group"], "_band").drop("count"),
        ["_group", "_band"],
    )
    return select_median_rows(
        median_bucket_df, ["_group", "_band"], value_col, F.col("rank")
    ).select("_group.*", value_col)


def build_scd2_history(
    snapshots_df: DataFrame, key: str, time_col: str, value_col: str
) -> DataFrame:
    """Build SCD Type 2 history with one row per run of consecutive snapshots that have the same non-null value.

    Snapshots must be unique by key and time. ``valid_to`` is the next run's ``valid_from``, or null for a key's last
    run. Runs are first detected within each day. Only a day's first and last runs can cross a day boundary, so only
    those share a window partition across the whole key.
    """
    day_window = Window.partitionBy(key, "_day").orderBy(time_col)
    is_first_of_day = F.col("_previous").isNull()
    daily_runs_df = (
        snapshots_df.withColumn("_day", F.col(time_col).cast("date"))
        .withColumn("_previous", F.lag(value_col).over(day_window))
        .filter(is_first_of_day | (F.col("_previous") != F.col(value_col)))
        .withColumn("_until", F.lead(time_col).over(day_window))
        .withColumn(
            "_inner_day",
            F.when(~is_first_of_day & F.col("_until").isNotNull(), F.col("_day")),
        )
    )
    run_window = Window.partitionBy(key, "_inner_day").orderBy(time_col)
    is_continuation = is_first_of_day & F.col(value_col).eqNullSafe(
        F.lag(value_col).over(run_window)
    )
    return (
        daily_runs_df.withColumn("_start", F.when(~is_continuation, F.col(time_col)))
        .withColumn("_until", F.coalesce("_until", F.lead(time_col).over(run_window)))
        .withColumn("valid_from", F.max("_start").over(run_window))
        .groupBy(key, "_inner_day", "valid_from", value_col)
        .agg(F.max_by("_until", time_col).alias("valid_to"))
        .select(key, "valid_from", "valid_to", value_col)
    )
