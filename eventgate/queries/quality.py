"""Data quality reports on rejected, duplicate and late-arriving events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventgate.operators.validation import DEFAULT_RULES, Rules
from eventgate.queries.datasets import ALL_FEEDS, read, read_each
from eventgate.queries.sql_parts import (
    DRIFT_REASON_SQL,
    EVENT_TIME,
    IS_GOOD,
    KNOWN_TYPES_SQL,
    ingested_rows_sql,
    null_reason_sql,
    reason,
)
from eventgate.reports import causes, delivery, quality
from eventgate.retail import CONTRACT, DELIVERY_ATTRIBUTES


def event_disposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each feed's events by outcome: target table, rejection reason or unrouted."""
    return quality.count_dispositions(read_each(spark, data_dir, *ALL_FEEDS), CONTRACT)


EVENT_DISPOSITION_SQL = f"""
SELECT feed, outcome, count(*) AS n_rows, count(*) / sum(count(*)) OVER (PARTITION BY feed) AS share
FROM (
    SELECT feed, coalesce(IF(rescued, {DRIFT_REASON_SQL}, missing),
        IF(event_type IN ({KNOWN_TYPES_SQL}), 'silver_event_' || event_type, 'unrouted')) AS outcome
    FROM {ingested_rows_sql(*ALL_FEEDS)})
GROUP BY feed, outcome"""


def quarantine_reasons_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected events by day, producer and reason to show each producer what to fix."""
    return quality.count_daily_rejections(read(spark, data_dir))


QUARANTINE_REASONS_DAILY_SQL = f"""
SELECT landing_day, source, reason, count(*) AS n_rejected, n_received, count(*) / n_received AS share,
    count(DISTINCT version) AS n_versions
FROM (
    SELECT landed_at::DATE AS landing_day, source, version, {reason()} AS reason,
        count(*) OVER (PARTITION BY landed_at::DATE, source) AS n_received
    FROM retail_events)
WHERE reason IS NOT NULL GROUP BY landing_day, source, reason, n_received"""


def quality_regression_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days when a producer's rejection rate is more than twice its rate over the previous seven days."""
    return quality.detect_quality_regressions(read(spark, data_dir))


QUALITY_REGRESSION_ALERTS_SQL = f"""
WITH days AS (
    SELECT source, landed_at::DATE AS landing_day, count(*) AS n_rows, count(*) FILTER (NOT {IS_GOOD}) AS n_bad
    FROM retail_events GROUP BY ALL)
SELECT d.source, d.landing_day, d.n_rows, d.n_bad, d.n_bad / d.n_rows AS bad_share,
    sum(week.n_bad) / sum(week.n_rows) AS baseline_share,
    (d.n_bad >= 3 AND d.n_bad * sum(week.n_rows) > 2 * sum(week.n_bad) * d.n_rows) IS TRUE AS alert
FROM days AS d LEFT JOIN days AS week
    ON week.source IS NOT DISTINCT FROM d.source AND d.landing_day - week.landing_day BETWEEN 1 AND 7
GROUP BY d.source, d.landing_day, d.n_rows, d.n_bad"""


def quarantine_latest_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three latest rejected events per producer and reason for triage."""
    return quality.get_latest_rejects(read(spark, data_dir))


QUARANTINE_LATEST_EXAMPLES_SQL = f"""
SELECT source, {reason()} AS reason,
    row_number() OVER (PARTITION BY source, reason ORDER BY landed_at DESC, event_id NULLS LAST,
        payload.order.order_id NULLS LAST, _rescued_data NULLS LAST)::INT AS example_no,
    landed_at, event_id, payload.order.order_id, _rescued_data
FROM retail_events WHERE NOT {IS_GOOD} QUALIFY example_no <= 3"""


def quarantine_root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the slices (producer, version, day or any pair) in which each rejection reason is overrepresented."""
    return causes.find_rejection_causes(read(spark, data_dir), DELIVERY_ATTRIBUTES)


QUARANTINE_ROOT_CAUSES_SQL = f"""
WITH judged AS (SELECT {reason()} AS reason, source, version, landed_at::DATE::VARCHAR AS day FROM retail_events),
sliced AS (
    SELECT reason, unnest([
        json_object('source', source), json_object('version', version), json_object('landing_day', day),
        json_object('source', source, 'version', version), json_object('source', source, 'landing_day', day),
        json_object('version', version, 'landing_day', day)])::VARCHAR AS slice
    FROM judged)
SELECT reason, slice, n_rejected, n_rows, n_rejected / n_with_reason AS support,
    n_rejected / n_rows / ((n_with_reason - n_rejected + 1) / ((SELECT count(*) FROM judged) - n_rows + 1))
        AS risk_ratio
FROM (SELECT reason, slice, count(*) AS n_rejected FROM sliced GROUP BY ALL)
JOIN (SELECT slice, count(*) AS n_rows FROM sliced GROUP BY ALL) USING (slice)
JOIN (SELECT reason, count(*) AS n_with_reason FROM judged GROUP BY ALL) USING (reason)
WHERE support >= 0.02::DOUBLE AND risk_ratio >= 3"""

_PROPOSED_RULES = Rules(
    required_columns=("event_id", "event_type", "source", "payload"),
    required_paths=("payload.order.order_id", "payload.order.totals"),
)


def rule_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare current validation outcomes with rules that require source, order ID and totals but no timestamp."""
    return quality.compare_rules(read(spark, data_dir), DEFAULT_RULES, _PROPOSED_RULES)


RULE_CHANGE_IMPACT_SQL = f"""
SELECT coalesce({reason()}, 'good') AS current_outcome,
    coalesce({null_reason_sql(*_PROPOSED_RULES.required)}, 'good') AS proposed_outcome,
    count(*) AS n_rows, count(DISTINCT source) AS n_sources
FROM retail_events GROUP BY ALL"""


def unrouted_type_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List event types that pass validation but are not routed, and identify misspellings of known types."""
    return quality.find_unrouted_types(read(spark, data_dir))


UNROUTED_TYPE_REPORT_SQL = f"""
SELECT event_type, count(*) AS n_rows, count(DISTINCT source) AS n_sources, min(landed_at) AS first_landed,
    max(landed_at) AS last_landed,
    CASE WHEN event_type SIMILAR TO '[ A-Za-z]*' AND lower(trim(event_type)) IN ({KNOWN_TYPES_SQL})
        THEN lower(trim(event_type)) END AS likely_type
FROM retail_events WHERE {IS_GOOD} AND event_type NOT IN ({KNOWN_TYPES_SQL}) GROUP BY event_type"""


def duplicate_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate event IDs and distinguish exact duplicates from conflicting versions."""
    return delivery.find_duplicate_events(read(spark, data_dir))


DUPLICATE_EVENT_REPORT_SQL = """
SELECT event_id, count(*) AS n_rows, count(DISTINCT landed_at) AS n_deliveries,
    count(DISTINCT (event_timestamp, event_type, payload, source, version, _rescued_data)) AS n_variants,
    min(landed_at) AS first_landed, max(landed_at) AS last_landed, n_variants > 1 AS conflicting
FROM retail_events WHERE event_id <> '' GROUP BY event_id HAVING count(*) > 1"""


def conflicting_field_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count conflicts per field among duplicate events to help distinguish corrections from reused IDs."""
    return delivery.count_field_conflicts(read(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize arrival delays per producer, including counts of unusable and future timestamps."""
    return delivery.summarize_arrival_delays(read(spark, data_dir))


LATE_ARRIVAL_REPORT_SQL = f"""
SELECT source, count(*) AS n_rows,
    count(*) FILTER (delay IS NULL) AS n_no_time, count(*) FILTER (delay < 0) AS n_future,
    count(*) FILTER (delay BETWEEN 0 AND 7200) AS n_prompt, count(*) FILTER (delay BETWEEN 7201 AND 86400) AS n_late,
    count(*) FILTER (delay > 86400) AS n_very_late, quantile_disc(delay, 0.5) FILTER (delay >= 0) AS median_delay_s
FROM (SELECT source, date_diff('second', {EVENT_TIME}, date_trunc('second', landed_at)) AS delay FROM retail_events)
GROUP BY source"""
