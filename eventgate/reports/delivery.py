"""Delivery reliability reports: duplicate and late-arriving events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventgate.functions.paths import leaf_types, path_text, values_at
from eventgate.functions.schemas import drop_columns
from eventgate.functions.times import SECONDS_PER_HOUR, epoch_seconds
from eventgate.functions.values import fingerprint
from eventgate.operators.groups import compute_lower_medians
from eventgate.operators.joins import prefilter_by_key
from eventgate.retail import event_time, landing_time_range
from eventgate.session import materialize


def find_duplicate_events(events: DataFrame) -> DataFrame:
    """Find non-empty event ids that occur more than once and flag those whose duplicates differ in content.

    Content is compared by hash. The distinct counts group by id and value first, which reduces skew from a hot id.
    """
    return (
        _filter_duplicate_candidates(events)
        .select(
            "event_id",
            "landed_at",
            fingerprint(events.drop("landed_at").columns).alias("content"),
        )
        .groupBy("event_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("landed_at").alias("n_deliveries"),
            F.count_distinct("content").alias("n_variants"),
            *landing_time_range(),
        )
        .filter(F.col("n_rows") > 1)
        .withColumn("conflicting", F.col("n_variants") > 1)
    )


def count_field_conflicts(events: DataFrame) -> DataFrame:
    """Count, per leaf field, the event ids whose duplicates conflict on it and those where it is the only conflict.

    Fields are compared by hash, and a field nested in arrays is hashed as the sequence of its values. Each distinct
    version of an event becomes one row of hashes, and only ids with multiple versions are exploded.
    """
    paths = list(leaf_types(drop_columns(events.schema, "event_id", "landed_at")))
    digests = F.array(
        *(
            F.xxhash64(F.to_json(F.coalesce(values_at(path), F.array())))
            for path in paths
        )
    )
    versions = materialize(
        _filter_duplicate_candidates(events)
        .select("event_id", digests.alias("digests"))
        .distinct()
    )
    return (
        versions.join(
            versions.groupBy("event_id").count().filter(F.col("count") > 1),
            "event_id",
            "left_semi",
        )
        .select("event_id", F.posexplode("digests").alias("leaf", "digest"))
        .groupBy("event_id", "leaf")
        .agg((F.min("digest") != F.max("digest")).alias("differs"))
        .filter("differs")
        .withColumn("is_sole", F.count("*").over(Window.partitionBy("event_id")) == 1)
        .groupBy(
            F.lit([path_text(path) for path in paths])[F.col("leaf")].alias("path")
        )
        .agg(
            F.count("*").alias("n_event_ids"),
            F.count_if("is_sole").alias("n_sole_conflict"),
        )
    )


def summarize_arrival_delays(
    events: DataFrame, on_time_hours: int = 2, late_hours: int = 24
) -> DataFrame:
    """Count each source's events by arrival delay bucket and compute the exact median delay in seconds.

    The events are scanned once to build a delay histogram. The median excludes future-dated events.
    """
    delay_seconds = epoch_seconds(F.col("landed_at")) - epoch_seconds(event_time())
    histogram = materialize(
        events.groupBy("source", delay_seconds.alias("delay")).count()
    )
    delay = F.col("delay")
    buckets = {
        "n_rows": F.lit(True),
        "n_no_time": delay.isNull(),
        "n_future": delay < 0,
        "n_prompt": delay.between(0, on_time_hours * SECONDS_PER_HOUR),
        "n_late": delay.between(
            on_time_hours * SECONDS_PER_HOUR + 1, late_hours * SECONDS_PER_HOUR
        ),
        "n_very_late": delay > late_hours * SECONDS_PER_HOUR,
    }
    counts = histogram.groupBy("source").agg(
        *(
            F.sum(F.when(condition, F.col("count")).otherwise(0)).alias(name)
            for name, condition in buckets.items()
        )
    )
    medians = compute_lower_medians(
        histogram.filter(delay >= 0), ["source"], "delay"
    ).toDF("of_source", "median_delay_s")
    return counts.join(
        medians, F.col("source").eqNullSafe(F.col("of_source")), "left"
    ).drop("of_source")


def _filter_duplicate_candidates(events: DataFrame) -> DataFrame:
    """Drop events with a null or empty id, then use an id-only scan to filter out most non-duplicates."""
    events_with_id = events.filter(F.col("event_id") != "")
    return prefilter_by_key(
        events_with_id,
        events_with_id.groupBy("event_id").count().filter(F.col("count") > 1),
        "event_id",
    )
