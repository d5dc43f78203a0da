"""Data quality reports on rejection reasons, rejections by source and the impact of rule changes.

Validation needs only the envelope and one leaf field of the payload, so these reports scan a few narrow columns.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventgate.functions.paths import parse_path
from eventgate.functions.schemas import prune_schema
from eventgate.functions.values import ascii_lower
from eventgate.operators.conform import RESCUE_COLUMN, conform
from eventgate.operators.routing import TYPE_COLUMN, configured_route
from eventgate.operators.stacking import union_with_label
from eventgate.operators.validation import DEFAULT_RULES, Rules, filter_valid_rows
from eventgate.reports.drift import drifting_fields
from eventgate.retail import EVENT_TYPES, landing_day, landing_time_range, order_field


def count_dispositions(
    feeds: Mapping[str, DataFrame],
    contract: StructType,
    rules: Rules = DEFAULT_RULES,
    event_types: Sequence[str] = EVENT_TYPES,
) -> DataFrame:
    """Count each raw feed's events by outcome: a rejection reason, a target event table, or ``unrouted``.

    This is a dry run. Only fields used by the rules are conformed, and schema mismatches are flagged but not rescued.
    """
    envelope = prune_schema(
        contract,
        [parse_path(name) for name in (*rules.required, TYPE_COLUMN, RESCUE_COLUMN)],
    )
    outcome = F.when(
        rules.is_valid(envelope),
        F.coalesce(configured_route(event_types), F.lit("unrouted")),
    )

    def classify_events(df: DataFrame) -> DataFrame:
        flagged_df = df.withColumn(
            "_drifts", F.array_size(drifting_fields(df.schema, contract)) > 0
        )
        return (
            conform(flagged_df, envelope, keep=["_drifts"], rescue=False)
            .withColumn(
                RESCUE_COLUMN,
                F.when(F.col("_drifts"), "").otherwise(F.col(RESCUE_COLUMN)),
            )
            .select(outcome.otherwise(rules.reason(envelope)).alias("outcome"))
        )

    return (
        union_with_label(
            {name: classify_events(df) for name, df in feeds.items()}, "feed"
        )
        .groupBy("feed", "outcome")
        .agg(F.count("*").alias("n_rows"))
        .withColumn(
            "share", F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy("feed"))
        )
    )


def count_daily_rejections(
    events: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count rejected events by landing day, source and reason, along with the source's total events for that day."""
    validation_columns = rules.is_valid(events.schema).alias("is_valid"), rules.reason(
        events.schema
    ).alias("reason")
    return (
        events.groupBy(landing_day(), "source", *validation_columns)
        .agg(
            F.count("*").alias("n_rejected"),
            F.count_distinct("version").alias("n_versions"),
        )
        .withColumn(
            "n_received",
            F.sum("n_rejected").over(Window.partitionBy("landing_day", "source")),
        )
        .filter(~F.col("is_valid"))
        .withColumn("share", F.col("n_rejected") / F.col("n_received"))
        .select(
            "landing_day",
            "source",
            "reason",
            "n_rejected",
            "n_received",
            "share",
            "n_versions",
        )
    )


def detect_quality_regressions(
    events: DataFrame,
    rules: Rules = DEFAULT_RULES,
    baseline_days: int = 7,
    factor: int = 2,
    min_invalid: int = 3,
) -> DataFrame:
    """Compare each source's daily rejection rate with its rate over the preceding ``baseline_days`` calendar days.

    A day is flagged if it has at least ``min_invalid`` invalid events and a rate above ``factor`` times the baseline.
    """
    baseline_window = (
        Window.partitionBy("source")
        .orderBy(F.unix_date("landing_day"))
        .rangeBetween(-baseline_days, -1)
    )
    baseline_total = F.sum("n_rows").over(baseline_window)
    baseline_invalid = F.sum("n_bad").over(baseline_window)
    # Cross-multiply as decimals so that a rate exactly at the threshold never alerts, regardless of row count.
    exceeds_threshold = baseline_total.cast("decimal(19,0)") * F.col("n_bad") > (
        baseline_invalid.cast("decimal(19,0)") * F.col("n_rows") * factor
    )
    return (
        events.groupBy("source", landing_day())
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(~rules.is_valid(events.schema)).alias("n_bad"),
        )
        .withColumns(
            {
                "bad_share": F.col("n_bad") / F.col("n_rows"),
                "baseline_share": baseline_invalid / baseline_total,
                "alert": (F.col("n_bad") >= min_invalid)
                & exceeds_threshold.eqNullSafe(True),
            }
        )
    )


def get_latest_rejects(
    events: DataFrame, rules: Rules = DEFAULT_RULES, max_per_group: int = 3
) -> DataFrame:
    """Return the most recently landed rejects per source and reason. Each task shuffles only its local top N rows."""
    tiebreakers = (
        F.col(name).asc_nulls_last()
        for name in ("event_id", "order_id", rules.rescued_in)
    )
    recency_window = Window.partitionBy("source", "reason").orderBy(
        F.desc("landed_at"), *tiebreakers
    )
    return (
        events.withColumns(
            {"reason": rules.reason(events.schema), "order_id": order_field("order_id")}
        )
        .filter(~rules.is_valid(events.schema))
        .withColumn("example_no", F.row_number().over(recency_window))
        .filter(F.col("example_no") <= max_per_group)
        .select(
            "source",
            "reason",
            "example_no",
            "landed_at",
            "event_id",
            "order_id",
            rules.rescued_in,
        )
    )


def compare_rules(
    events: DataFrame, current_rules: Rules, proposed_rules: Rules
) -> DataFrame:
    """Count events by outcome (a rejection reason or ``good``) under the current and proposed rules."""
    outcomes = [
        F.when(rules.is_valid(events.schema), "good")
        .otherwise(rules.reason(events.schema))
        .alias(name)
        for name, rules in {
            "current_outcome": current_rules,
            "proposed_outcome": proposed_rules,
        }.items()
    ]
    return events.groupBy(*outcomes).agg(
        F.count("*").alias("n_rows"), F.count_distinct("source").alias("n_sources")
    )


def find_unrouted_types(
    events: DataFrame,
    rules: Rules = DEFAULT_RULES,
    event_types: Sequence[str] = EVENT_TYPES,
) -> DataFrame:
    """Summarize valid but unrouted events by type, suggesting any known type that matches once normalized."""
    normalized_type = ascii_lower(F.trim("event_type"))
    return (
        filter_valid_rows(events, rules)
        .filter(~F.col("event_type").isin(*event_types))
        .groupBy("event_type")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("source").alias("n_sources"),
            *landing_time_range(),
        )
        .withColumn(
            "likely_type", F.when(normalized_type.isin(*event_types), normalized_type)
        )
    )
