"""End-to-end queries that refresh or rebuild a deployment's nine tables and replay quarantined events."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType

from eventgate.functions.schemas import add_fields
from eventgate.functions.values import exact_sum
from eventgate.operators import repair
from eventgate.operators.conform import RESCUE_COLUMN, parse_rescued_data
from eventgate.operators.expectations import Enforced, enforce_all
from eventgate.operators.routing import TABLE_PREFIX, event_table
from eventgate.operators.stacking import count_by_label, union_with_label
from eventgate.operators.validation import ERROR_COLUMN, Rules
from eventgate.plans.deployment import Deployment
from eventgate.plans.replay import replay
from eventgate.queries.datasets import (
    ALL_FEEDS,
    DRIFTING_FEEDS,
    build_dataset_glob,
    create_warehouse,
    count_table_rows,
)
from eventgate.queries.sql_parts import (
    DRIFT_REASON_SQL,
    GOOD_EVENTS,
    IS_GOOD,
    TABLE_NAMES,
    ingested_rows_sql,
    stored_rows_sql,
)
from eventgate.retail import CONTRACT, ENVELOPE_EXPECTATIONS, EVENT_TYPES, order_field
from eventgate.streaming import expectation_log
from eventgate.streaming.bronze import BRONZE_TABLE
from eventgate.streaming.silver import BAD_TABLE, GOOD_TABLE

# The contract after adopting two of the extended feed's four new fields.
CONTRACT_WITH_CAMPAIGNS = add_fields(
    CONTRACT, {"campaign": StringType(), "payload.order.gift": BooleanType()}
)
IS_GOOD_WITH_CAMPAIGNS = """missing IS NULL AND incoming IS NULL
    AND len([misfit FOR misfit IN misfits IF misfit[1] NOT IN ('campaign', 'payload.order.gift')]) = 0"""


def refresh_all_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest, validate and route all five feeds in one run, and return summary counts for the nine tables."""
    deployment = Deployment(
        create_warehouse(spark), build_dataset_glob(data_dir, *ALL_FEEDS)
    )
    deployment.refresh()
    columns = (
        "event_id",
        RESCUE_COLUMN,
        F.array_size(order_field("products.quantity")).alias("n_lines"),
    )
    return count_by_label(
        deployment.warehouse.read_each(deployment.tables, *columns),
        "table_name",
        n_rows=F.count("*"),
        n_event_ids=F.count_distinct("event_id"),
        n_rescued=F.count(RESCUE_COLUMN),
        n_lines=F.sum("n_lines"),
    )


REFRESH_ALL_TABLES_SQL = f"""
SELECT table_name, count(feed) AS n_rows, count(DISTINCT event_id) AS n_event_ids,
    count(*) FILTER (rescued) AS n_rescued, coalesce(sum(n_lines), 0)::BIGINT AS n_lines
FROM {TABLE_NAMES} LEFT JOIN {stored_rows_sql(ingested_rows_sql(*ALL_FEEDS))} USING (table_name) GROUP BY ALL"""


def pipeline_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the nine tables twice from the same files and count their rows. The refresh must be idempotent."""
    deployment = Deployment(
        create_warehouse(spark), build_dataset_glob(data_dir, "retail_events")
    )
    deployment.refresh()
    deployment.refresh()
    return count_table_rows(deployment)


PIPELINE_REFRESH_SQL = f"""
SELECT table_name, count(landed_at) AS n_rows
FROM {TABLE_NAMES} LEFT JOIN {stored_rows_sql("retail_events", IS_GOOD)} USING (table_name) GROUP BY ALL"""


def refresh_full_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh, extend the contract, rebuild from the same files and compare row counts before and after."""
    deployment = Deployment(
        create_warehouse(spark),
        build_dataset_glob(data_dir, "retail_events", "feed_extended"),
    )
    deployment.refresh()
    counts_before = count_table_rows(deployment).withColumnRenamed(
        "n_rows", "rows_before"
    )
    extended_deployment = replace(deployment, contract=CONTRACT_WITH_CAMPAIGNS)
    extended_deployment.rebuild()
    return counts_before.join(
        count_table_rows(extended_deployment).withColumnRenamed("n_rows", "rows_after"),
        "table_name",
    )


REFRESH_FULL_REBUILD_SQL = f"""
WITH events AS {ingested_rows_sql("retail_events", "feed_extended")}
SELECT table_name,
    (SELECT count(*) FROM {stored_rows_sql("events")} WHERE table_name = names.table_name) AS rows_before,
    (SELECT count(*) FROM {stored_rows_sql("events", IS_GOOD_WITH_CAMPAIGNS)} WHERE table_name = names.table_name) AS rows_after
FROM {TABLE_NAMES} AS names"""


def expect_all_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate the bronze, good-records and event tables, and sum the expectation counts logged on write."""
    deployment = Deployment(
        create_warehouse(spark), build_dataset_glob(data_dir, "retail_events")
    )
    table_names = [name for name in deployment.tables if name != BAD_TABLE]
    deployment.refresh(table_names)
    return expectation_log.totals(
        deployment.warehouse,
        table_names,
        list(deployment.expectations_of(table_names[0])),
    )


EXPECT_ALL_METRICS_SQL = f"""
SELECT table_name, expectation, count(landed_at) FILTER (met) AS n_passed, count(landed_at) FILTER (NOT met) AS n_failed
FROM (
    SELECT table_name, landed_at,
        unnest(['valid_event_id', 'valid_event_type', 'valid_event_timestamp', 'valid_payload', 'no_schema_drift'])
            AS expectation,
        unnest([event_id IS NOT NULL, event_type IS NOT NULL, event_timestamp IS NOT NULL, payload IS NOT NULL,
            _rescued_data IS NULL]) AS met
    FROM {TABLE_NAMES} LEFT JOIN {stored_rows_sql("retail_events", IS_GOOD)} USING (table_name)
    WHERE table_name <> 'silver_bad_records')
GROUP BY ALL"""


def refresh_enforced_expectations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh with per-table expectations, most of them enforced, and return pass, fail and stored row counts."""
    total_path = "payload.order.totals.grand_total"
    extra_expectations = {
        GOOD_TABLE: {"has_order_id": Enforced("payload.order.order_id IS NOT NULL")},
        event_table("purchase"): {
            "has_payments": Enforced("array_size(payload.order.payments) > 0"),
            "positive_total": Enforced(
                f"{total_path} > 0 AND {total_path} < double('infinity')"
            ),
        },
        event_table("shipment"): {
            "has_shipments": "array_size(payload.order.shipments) > 0"
        },
    }
    table_names = [GOOD_TABLE, *map(event_table, EVENT_TYPES)]
    expectations = {
        name: {**enforce_all(ENVELOPE_EXPECTATIONS), **extra_expectations.get(name, {})}
        for name in table_names
    }
    deployment = Deployment(
        create_warehouse(spark),
        build_dataset_glob(data_dir, "retail_events"),
        table_expectations=expectations,
    )
    deployment.refresh()
    row_counts = count_table_rows(deployment).withColumnRenamed("n_rows", "n_stored")
    return deployment.expectation_counts(table_names).join(row_counts, "table_name")


REFRESH_ENFORCED_EXPECTATIONS_SQL = f"""
WITH offered AS (
    SELECT o.order_id IS NOT NULL AS has_order_id, coalesce(len(o.payments) > 0, false) AS has_payments,
        coalesce(isfinite(o.totals.grand_total) AND o.totals.grand_total > 0, false) AS positive_total,
        coalesce(len(o.shipments) > 0, false) AS has_shipments,
        unnest(['silver_good_records', IF(o.order_id IS NULL, NULL, 'silver_event_' || event_type)]) AS table_name
    FROM {GOOD_EVENTS}),
expected AS (
    SELECT table_name,
        unnest(['valid_event_id', 'valid_event_type', 'valid_event_timestamp', 'valid_payload', 'no_schema_drift']
            || CASE table_name WHEN 'silver_good_records' THEN ['has_order_id']
                WHEN 'silver_event_purchase' THEN ['has_payments', 'positive_total']
                WHEN 'silver_event_shipment' THEN ['has_shipments'] ELSE [] END) AS expectation
    FROM {TABLE_NAMES} WHERE table_name NOT IN ('bronze_raw_events', 'silver_bad_records'))
SELECT table_name, expectation, expectation <> 'has_shipments' AS enforced,
    count(has_order_id) FILTER (met) AS n_passed, count(has_order_id) FILTER (NOT met) AS n_failed,
    count(*) FILTER (has_order_id AND (table_name <> 'silver_event_purchase' OR has_payments AND positive_total))
        AS n_stored
FROM (
    SELECT *, CASE expectation WHEN 'has_order_id' THEN has_order_id WHEN 'has_payments' THEN has_payments
        WHEN 'positive_total' THEN positive_total WHEN 'has_shipments' THEN has_shipments ELSE true END AS met
    FROM expected LEFT JOIN offered USING (table_name))
GROUP BY ALL"""


def refresh_custom_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh drifting feeds with custom table names, event types, rules and rescue column; count by table and error."""
    name_overrides = {
        BRONZE_TABLE: "landed_events",
        GOOD_TABLE: "accepted_events",
        BAD_TABLE: "rejected_events",
        TABLE_PREFIX: "topic_",
    }
    warehouse = create_warehouse(spark, names=name_overrides)
    deployment = Deployment(
        warehouse,
        build_dataset_glob(data_dir, *DRIFTING_FEEDS),
        rules=Rules(
            ("event_id", "event_type", "source"),
            ("payload.order.order_id",),
            rescue_column="_drift",
        ),
        event_types=("order", "purchase", "cancellation"),
    )
    deployment.refresh()
    columns = ("_drift", "event_timestamp")
    tables = warehouse.read_each(
        deployment.tables, *columns, F.lit(None).cast("string").alias(ERROR_COLUMN)
    )
    tables[BAD_TABLE] = warehouse.read(BAD_TABLE).select(*columns, ERROR_COLUMN)
    return (
        union_with_label(
            {warehouse.catalog_name(name): df for name, df in tables.items()},
            "table_name",
        )
        .groupBy("table_name", ERROR_COLUMN)
        .agg(
            F.count("*").alias("n_rows"),
            F.count("_drift").alias("n_rescued"),
            F.count_if(F.col("event_timestamp").isNull()).alias("n_no_time"),
        )
    )


REFRESH_CUSTOM_SETTINGS_SQL = f"""
SELECT table_name, IF(table_name = 'rejected_events', reason, NULL) AS _validation_error, count(*) AS n_rows,
    count(*) FILTER (rescued) AS n_rescued, count(*) FILTER (event_timestamp IS NULL) AS n_no_time
FROM (
    SELECT *, unnest(['landed_events'] || CASE
        WHEN reason IS NOT NULL THEN ['rejected_events']
        WHEN event_type IN ('order', 'purchase', 'cancellation') THEN ['accepted_events', 'topic_' || event_type]
        ELSE ['accepted_events'] END) AS table_name
    FROM (
        SELECT *, CASE WHEN rescued THEN {DRIFT_REASON_SQL} WHEN order_id IS NULL THEN 'payload.order.order_id is null'
            WHEN source IS NULL THEN 'source is null' WHEN event_type IS NULL THEN 'event_type is null'
            WHEN event_id IS NULL THEN 'event_id is null' END AS reason
        FROM {ingested_rows_sql(*DRIFTING_FEEDS)}))
GROUP BY ALL"""


def replay_renamed_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revert two field renames in the renamed feed's quarantined events and release those that pass validation."""
    renames = [
        repair.rename("origin", "source"),
        repair.rename(
            "payload.order.customer.contact_mail", "payload.order.customer.email"
        ),
    ]
    return replay(_run_validation(spark, data_dir, "feed_renamed"), renames).select(
        "event_id",
        order_field("order_id"),
        "source",
        order_field("customer.email"),
        "released",
        ERROR_COLUMN,
    )


REPLAY_RENAMED_FIELDS_SQL = f"""
SELECT event_id, order_id, [m[2] FOR m IN misfits IF m[1] = 'origin'][1] AS source,
    [m[2] FOR m IN misfits IF m[1] LIKE '%contact_mail'][1] AS email,
    missing IS NULL AND NOT still_drifts AS released, IF(still_drifts, {DRIFT_REASON_SQL}, missing) AS _validation_error
FROM (
    SELECT *, len([m FOR m IN misfits IF m[1] LIKE '%Promo_Code']) > 0 AS still_drifts
    FROM {ingested_rows_sql("feed_renamed")})
WHERE NOT is_good"""


def replay_retyped_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast unambiguous quantity and total strings to numbers and release the events that pass validation."""
    conversions = [
        repair.convert("payload.order.products[].quantity", repair.INTEGER_PATTERN),
        repair.convert("payload.order.totals.grand_total", repair.DECIMAL_PATTERN),
    ]
    return replay(_run_validation(spark, data_dir, "feed_retyped"), conversions).select(
        "event_id",
        order_field("order_id"),
        order_field("totals.grand_total"),
        exact_sum(order_field("products.quantity")).alias("total_quantity"),
        F.array_size(repair.RESTORED_COLUMN).alias("n_restored"),
        F.zeroifnull(F.array_size(F.map_keys(parse_rescued_data()))).alias(
            "n_remaining"
        ),
        "released",
    )


REPLAY_RETYPED_VALUES_SQL = rf"""
SELECT event_id, order_id, totals[1] AS grand_total, list_sum(quantities)::BIGINT AS total_quantity,
    (len(totals) + len(quantities))::INT AS n_restored, (len(misfits) - n_restored)::INT AS n_remaining,
    n_remaining = 0 AND missing IS NULL AS released
FROM (
    SELECT *,
        [m[2]::BIGINT FOR m IN misfits IF m[1] LIKE '%quantity' AND m[2] SIMILAR TO '-?[0-9]{{1,9}}'] AS quantities,
        [m[2]::DOUBLE FOR m IN misfits IF m[1] LIKE '%total' AND m[2] SIMILAR TO '-?[0-9]{{1,9}}(\.[0-9]+)?'] AS totals
    FROM {ingested_rows_sql("feed_retyped")} WHERE NOT is_good)"""


def replay_new_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend the contract and release events quarantined only because of the new fields, without a rebuild."""
    extended_deployment = replace(
        _run_validation(spark, data_dir, "feed_extended"),
        contract=CONTRACT_WITH_CAMPAIGNS,
    )
    return replay(
        extended_deployment,
        [repair.convert("campaign"), repair.convert("payload.order.gift")],
    ).select(
        "event_id",
        order_field("order_id"),
        "campaign",
        order_field("gift"),
        "released",
        ERROR_COLUMN,
    )


REPLAY_NEW_FIELDS_SQL = f"""
SELECT event_id, order_id, [m[2] FOR m IN misfits IF m[1] = 'campaign'][1] AS campaign,
    [m[2] FOR m IN misfits IF m[1] = 'payload.order.gift'][1]::BOOLEAN AS gift,
    missing IS NULL AND NOT still_drifts AS released, IF(still_drifts, {DRIFT_REASON_SQL}, missing) AS _validation_error
FROM (
    SELECT *, len([m FOR m IN misfits IF m[1] NOT IN ('campaign', 'payload.order.gift')]) > 0 AS still_drifts
    FROM {ingested_rows_sql("feed_extended")})
WHERE NOT is_good"""


def _run_validation(spark: SparkSession, data_dir: str, feed: str) -> Deployment:
    deployment = Deployment(create_warehouse(spark), build_dataset_glob(data_dir, feed))
    deployment.refresh([BRONZE_TABLE, GOOD_TABLE, BAD_TABLE])
    return deployment
