"""Queries that validate rows against required fields and named expectations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventgate.operators import expectations
from eventgate.operators.stacking import union_with_label
from eventgate.operators.validation import (
    ERROR_COLUMN,
    Rules,
    quarantine,
    with_validation_result,
)
from eventgate.queries.datasets import read, read_conformed
from eventgate.queries.sql_parts import (
    GOOD_EVENTS,
    HAS_ENVELOPE,
    IS_GOOD,
    KNOWN_TYPES_SQL,
    null_reason_sql,
    reason,
)
from eventgate.retail import (
    CONTRACT,
    PAYLOAD_EXPECTATIONS,
    order_field,
    filter_routed_events,
)


def validate_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's validity flag, all its failed checks and its single quarantine reason."""
    return with_validation_result(read(spark, data_dir)).select(
        "event_id",
        "event_timestamp",
        "event_type",
        "is_valid",
        "failed_checks",
        ERROR_COLUMN,
    )


VALIDATE_SPLIT_SQL = f"""
SELECT event_id, event_timestamp, event_type, {IS_GOOD} AS is_valid,
    concat_ws(',', IF(event_id IS NULL, 'event_id', NULL), IF(event_type IS NULL, 'event_type', NULL),
        IF(event_timestamp IS NULL, 'event_timestamp', NULL), IF(payload IS NULL, 'payload', NULL),
        IF(payload.order IS NULL, 'payload.order', NULL), IF(_rescued_data IS NULL, NULL, '_rescued_data')
    ) AS failed_checks,
    {reason()} AS _validation_error
FROM retail_events"""


def check_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each source's events by whether all required top-level columns are non-null."""
    return _count_validity_by_source(
        read(spark, data_dir), Rules(required_paths=(), rescue_column=None)
    )


CHECK_REQUIRED_COLUMNS_SQL = f"""
SELECT source, {HAS_ENVELOPE} AND payload IS NOT NULL AS is_valid, count(*) AS n_rows FROM retail_events GROUP BY ALL"""


def check_required_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each source's events by whether ``payload.order`` is non-null."""
    return _count_validity_by_source(
        read(spark, data_dir), Rules(required_columns=(), rescue_column=None)
    )


CHECK_REQUIRED_NESTED_SQL = """
SELECT source, payload.order IS NOT NULL AS is_valid, count(*) AS n_rows FROM retail_events GROUP BY ALL"""


def check_no_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each source's events by whether they are free of rescued data."""
    return _count_validity_by_source(
        read(spark, data_dir), Rules(required_columns=(), required_paths=())
    )


CHECK_NO_DRIFT_SQL = """
SELECT source, _rescued_data IS NULL AS is_valid, count(*) AS n_rows FROM retail_events GROUP BY ALL"""


def validity_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each source's events by whether they pass all checks."""
    return _count_validity_by_source(read(spark, data_dir), Rules())


VALIDITY_FLAG_SQL = f"SELECT source, {IS_GOOD} AS is_valid, count(*) AS n_rows FROM retail_events GROUP BY ALL"


def validation_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quarantined events by rejection reason."""
    return (
        quarantine(read(spark, data_dir))
        .groupBy(ERROR_COLUMN)
        .agg(F.count("*").alias("n_rows"))
    )


VALIDATION_REASON_SQL = f"""
SELECT {reason()} AS _validation_error, count(*) AS n_rows FROM retail_events WHERE NOT {IS_GOOD} GROUP BY ALL"""


def check_missing_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate two raw feeds. One lacks a required column, which invalidates its rows without failing the job."""
    rules = Rules(required_columns=("event_id", "source", "event_type"))

    def validate_feed(df: DataFrame) -> DataFrame:
        missing_columns = (
            F.lit(",".join(rules.absent(df.schema)) or None)
            .cast("string")
            .alias("absent_columns")
        )
        return with_validation_result(df, rules).select(
            "event_id", "event_type", "is_valid", missing_columns, ERROR_COLUMN
        )

    return union_with_label(
        {
            name: validate_feed(read(spark, data_dir, name))
            for name in ("feed_legacy", "feed_renamed")
        },
        "feed",
    )


CHECK_MISSING_COLUMN_SQL = f"""
SELECT feed, event_id, event_type, absent_columns IS NULL AND _validation_error IS NULL AS is_valid, absent_columns,
    _validation_error
FROM (
    SELECT 'feed_legacy' AS feed, event_id, event_type, NULL::VARCHAR AS absent_columns,
        {null_reason_sql("event_id", "source", "event_type", "payload.order", rescue_column="NULL")} AS _validation_error
    FROM feed_legacy
    UNION ALL
    SELECT 'feed_renamed', event_id, event_type, 'source',
        {null_reason_sql("event_id", "event_type", "payload.order", rescue_column="NULL")}
    FROM feed_renamed)"""

_REQUIRED_ORDER_RULES = Rules(
    required_columns=("event_id", "source"),
    required_paths=(
        "payload.order.order_id",
        "payload.order.customer.customer_id",
        "payload.order.products",
        "payload.order.totals.grand_total",
    ),
)


def validate_custom_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine events using custom rules that require a source and the core order fields."""
    quarantined = quarantine(read(spark, data_dir), _REQUIRED_ORDER_RULES)
    return quarantined.select(
        "event_id", "event_type", "source", order_field("order_id"), ERROR_COLUMN
    )


VALIDATE_CUSTOM_RULES_SQL = f"""
SELECT event_id, event_type, source, payload.order.order_id,
    {null_reason_sql(*_REQUIRED_ORDER_RULES.required)} AS _validation_error
FROM retail_events WHERE _validation_error IS NOT NULL"""


def validate_contract_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine events with a null in any top-level contract column, including source and version."""
    rules = Rules.from_contract(CONTRACT)
    retail_events, legacy_events = (
        read_conformed(spark, data_dir, name, rules.required)
        for name in ("retail_events", "feed_legacy")
    )
    quarantined = quarantine(retail_events.union(legacy_events), rules)
    return quarantined.select(
        "event_id", "event_timestamp", "event_type", "source", "version", ERROR_COLUMN
    )


VALIDATE_CONTRACT_COLUMNS_SQL = f"""
SELECT event_id, event_timestamp, event_type, source, version,
    {null_reason_sql("event_id", "event_timestamp", "event_type", "source", "version", "payload.order")} AS _validation_error
FROM (FROM retail_events UNION ALL BY NAME FROM feed_legacy) WHERE _validation_error IS NOT NULL"""


def validate_flat_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the same validator to the trips table, which has neither a payload nor a rescue column."""
    rules = Rules(
        required_columns=("pickup_at", "dropoff_at", "pickup_zone", "fare"),
        required_paths=(),
    )
    return with_validation_result(read(spark, data_dir, "taxi_trips"), rules).drop(
        "failed_checks"
    )


VALIDATE_FLAT_TABLE_SQL = f"""
SELECT * EXCLUDE (error), error IS NULL AS is_valid, error AS _validation_error
FROM (SELECT *, {null_reason_sql("pickup_at", "dropoff_at", "pickup_zone", "fare", rescue_column="NULL")} AS error
    FROM taxi_trips)"""


def payload_expectations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid events that pass and fail each payload expectation, per known event type."""
    return expectations.count_expectation_results(
        filter_routed_events(read(spark, data_dir)),
        PAYLOAD_EXPECTATIONS,
        by=["event_type"],
    )


PAYLOAD_EXPECTATIONS_SQL = f"""
SELECT event_type, expectation, count(*) FILTER (met) AS n_passed, count(*) FILTER (met IS NOT TRUE) AS n_failed
FROM (
    SELECT event_type,
        unnest(['has_products', 'positive_quantities', 'payment_currency_matches', 'totals_add_up']) AS expectation,
        unnest([
            len(o.products) > 0,
            len([p FOR p IN o.products IF p.quantity > 0]) = len(o.products),
            len([p FOR p IN o.payments IF p.currency = o.currency]) = len(o.payments),
            abs(o.totals.subtotal - o.totals.discount_total + o.totals.tax_total + o.totals.shipping_cost
                - o.totals.grand_total) <= 0.005]) AS met
    FROM {GOOD_EVENTS} WHERE event_type IN ({KNOWN_TYPES_SQL}))
GROUP BY ALL"""


def _count_validity_by_source(events: DataFrame, rules: Rules) -> DataFrame:
    return events.groupBy(
        "source", rules.is_valid(events.schema).alias("is_valid")
    ).agg(F.count("*").alias("n_rows"))
