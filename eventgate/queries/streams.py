"""Queries over tables that are updated incrementally from event streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventgate.queries.datasets import create_warehouse, stream
from eventgate.queries.silver import fill_event_tables
from eventgate.queries.sql_parts import (
    TIME_PATTERN,
    DATE_PATTERN,
    EVENT_TIME,
    GOOD_EVENTS,
    IS_GOOD,
)
from eventgate.retail import order_field
from eventgate.streaming import dedup, derived, flows, shipment_match
from eventgate.streaming.flows import Flow
from eventgate.streaming.quality_windows import quality_windows_flow
from eventgate.streaming.source_gaps import source_gaps_flow


def event_time_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the timestamp strings of valid events to UTC and store the events by date."""
    warehouse = create_warehouse(spark)
    derived.store_by_event_date(stream(spark, data_dir), warehouse)
    events_by_date = warehouse.read(derived.EVENTS_BY_DATE_TABLE)
    return events_by_date.select(
        "event_id", "event_type", "event_timestamp", "event_time", "event_date"
    )


EVENT_TIME_TABLE_SQL = f"""
SELECT event_id, event_type, event_timestamp,
    CASE WHEN text SIMILAR TO '[0-9]{{13}}' THEN epoch_ms(text::BIGINT)
        WHEN text LIKE '0000%' THEN NULL
        WHEN text SIMILAR TO '{DATE_PATTERN}(T{TIME_PATTERN}Z| {TIME_PATTERN})' THEN TRY_CAST(text[:19] AS TIMESTAMP)
        WHEN text SIMILAR TO '{DATE_PATTERN}T{TIME_PATTERN}[+-]((0[0-9]|1[0-7]):[0-5][0-9]|18:00)'
            THEN TRY_CAST(text[:19] AS TIMESTAMP)
                - to_minutes(IF(text[20] = '-', -1, 1) * (text[21:22]::INT * 60 + text[24:25]::INT))
    END AS event_time,
    event_time::DATE AS event_date
FROM (SELECT *, trim(event_timestamp, ' ') AS text FROM retail_events WHERE {IS_GOOD})"""


def order_lines_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the products of order and purchase events into an order lines table."""
    return _run_and_read(
        derived.order_lines_flow(stream(spark, data_dir), create_warehouse(spark))
    )


ORDER_LINES_TABLE_SQL = f"""
SELECT event_id, event_type, o.order_id, o.currency, line_no::INT AS line_no, line.product_id, line.category,
    line.attributes.brand, line.quantity, line.unit_price, len(line.attributes.tags)::INT AS n_tags,
    line.quantity * line.unit_price - coalesce(line.discount, 0) + coalesce(line.tax, 0) AS line_total
FROM (
    SELECT event_id, event_type, o, unnest(o.products) AS line, generate_subscripts(o.products, 1) AS line_no
    FROM {GOOD_EVENTS} WHERE event_type IN ('order', 'purchase'))
WHERE line IS NOT NULL"""


def shipment_packages_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the nested shipment and package arrays of shipment events into a packages table."""
    return _run_and_read(
        derived.shipment_packages_flow(stream(spark, data_dir), create_warehouse(spark))
    )


SHIPMENT_PACKAGES_TABLE_SQL = f"""
WITH shipments AS (
    SELECT event_id, o.order_id, unnest(o.shipments) AS s, generate_subscripts(o.shipments, 1) AS shipment_no
    FROM {GOOD_EVENTS} WHERE event_type = 'shipment'),
numbered AS (
    SELECT *, unnest(IF(len(positions) > 0, positions, [NULL])) AS package_no
    FROM (SELECT *, [i FOR i IN range(1, len(s.packages) + 1) IF s.packages[i] IS NOT NULL] AS positions FROM shipments)
    WHERE s IS NOT NULL)
SELECT event_id, order_id, shipment_no::INT AS shipment_no, s.shipment_id, s.carrier, s.shipping_address.country,
    package_no::INT AS package_no, p.package_id, p.weight_kg,
    TRY((p.dimensions.height_cm::HUGEINT * p.dimensions.length_cm * p.dimensions.width_cm)::BIGINT) AS volume_cm3,
    len(p.items)::INT AS n_items
FROM (SELECT *, s.packages[package_no] AS p FROM numbered)"""


def stream_dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate valid events, keeping the first delivery of each."""
    warehouse = create_warehouse(spark)
    flows.run(*dedup.dedup_flows(stream(spark, data_dir), warehouse))
    return warehouse.read(dedup.UNIQUE_TABLE).select(
        "event_id",
        "event_timestamp",
        "event_type",
        *map(order_field, ("order_id", "totals.grand_total")),
        "landed_at",
    )


STREAM_DEDUP_EVENTS_SQL = f"""
SELECT event_id, event_timestamp, event_type, o.order_id, o.totals.grand_total, landed_at
FROM {GOOD_EVENTS} WHERE event_id <> ''
QUALIFY row_number() OVER (PARTITION BY event_id
    ORDER BY landed_at, event_timestamp, event_type, o.order_id NULLS FIRST, o.totals.grand_total NULLS FIRST) = 1"""


def stream_quality_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid and drifted events in six-hour event-time windows with a one-hour slide."""
    return _run_and_read(
        quality_windows_flow(stream(spark, data_dir), create_warehouse(spark))
    )


STREAM_QUALITY_WINDOWS_SQL = f"""
SELECT date_trunc('hour', event_time) - to_hours(age) AS window_start, count(*) AS n_rows,
    count(*) FILTER (NOT is_good) AS n_bad, count(_rescued_data) AS n_drift, n_bad / n_rows AS bad_share
FROM (
    SELECT *, unnest(range(IF(event_time IS NULL, 1, 6))) AS age
    FROM (SELECT {EVENT_TIME} AS event_time, {IS_GOOD} AS is_good, _rescued_data FROM retail_events))
GROUP BY window_start"""


def stream_purchase_shipment_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the purchase and shipment table streams to show which paid orders ship within three days."""
    warehouse = fill_event_tables(spark, data_dir, "purchase", "shipment")
    flows.run(shipment_match.shipment_match_flow(warehouse))
    return warehouse.read(shipment_match.MATCHES_TABLE)


STREAM_PURCHASE_SHIPMENT_MATCH_SQL = f"""
WITH timed AS (
    SELECT o.order_id, event_type, event_time
    FROM {GOOD_EVENTS} WHERE o.order_id IS NOT NULL AND event_time IS NOT NULL)
SELECT p.order_id, purchased_at, min(s.event_time) AS shipped_at,
    date_diff('second', purchased_at, shipped_at) AS lead_seconds
FROM (SELECT order_id, min(event_time) AS purchased_at FROM timed WHERE event_type = 'purchase' GROUP BY ALL) AS p
LEFT JOIN (FROM timed WHERE event_type = 'shipment') AS s
    ON s.order_id = p.order_id AND s.event_time BETWEEN purchased_at AND purchased_at + INTERVAL 72 HOURS
GROUP BY p.order_id, purchased_at"""


def stream_source_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find delivery gaps of over twelve hours per source, with the size of the delivery that ended each gap."""
    return _run_and_read(
        source_gaps_flow(stream(spark, data_dir), create_warehouse(spark))
    )


STREAM_SOURCE_GAPS_SQL = """
SELECT source, landed_at AS silent_from, lead(landed_at) OVER in_order AS resumed_at,
    lead(count(*)) OVER in_order AS n_backlog
FROM retail_events WHERE source IS NOT NULL GROUP BY source, landed_at
WINDOW in_order AS (PARTITION BY source ORDER BY landed_at)
QUALIFY coalesce(resumed_at, (SELECT max(landed_at) FROM retail_events)) > silent_from + INTERVAL 12 HOURS"""


def _run_and_read(flow: Flow) -> DataFrame:
    flows.run(flow)
    return flow.table.read()
