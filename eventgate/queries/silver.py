"""Queries that stream the events dataset, used as the bronze source, into the silver tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventgate.operators.conform import RESCUE_COLUMN
from eventgate.operators.routing import event_table, route_table_name
from eventgate.operators.stacking import union_with_label
from eventgate.operators.validation import ERROR_COLUMN
from eventgate.queries.datasets import create_warehouse, read, stream
from eventgate.queries.sql_parts import (
    GOOD_EVENTS,
    HAS_ENVELOPE,
    IS_GOOD,
    KNOWN_TYPES_SQL,
    reason,
)
from eventgate.retail import (
    ENVELOPE_EXPECTATIONS,
    EVENT_TYPES,
    order_field,
    filter_routed_events,
)
from eventgate.session import map_concurrently
from eventgate.sources.warehouse import Warehouse
from eventgate.streaming import expectation_log, flows, silver

logger = logging.getLogger(__name__)


def silver_good_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write events that pass validation to the good-records table and read it back."""
    flow = silver.good_flow(stream(spark, data_dir), create_warehouse(spark))
    flows.run(flow)
    return flow.table.read().select(
        "event_id",
        "event_timestamp",
        "event_type",
        "source",
        "version",
        *map(order_field, ("order_id", "customer.customer_id", "totals.grand_total")),
        F.array_size(order_field("products.quantity")).alias("n_products"),
    )


SILVER_GOOD_RECORDS_SQL = f"""
SELECT event_id, event_timestamp, event_type, source, version, o.order_id, o.customer.customer_id,
    o.totals.grand_total, len(o.products)::INT AS n_products
FROM {GOOD_EVENTS}"""


def silver_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate the quarantine table and return each rejected event with its validation error."""
    flow = silver.bad_flow(stream(spark, data_dir), create_warehouse(spark))
    flows.run(flow)
    envelope_columns = (
        "event_id",
        "event_timestamp",
        "event_type",
        "source",
        "version",
    )
    return flow.table.read().select(
        *envelope_columns, order_field("order_id"), RESCUE_COLUMN, ERROR_COLUMN
    )


SILVER_BAD_RECORDS_SQL = f"""
SELECT event_id, event_timestamp, event_type, source, version, payload.order.order_id, _rescued_data,
    {reason()} AS _validation_error
FROM retail_events WHERE NOT {IS_GOOD}"""


def route_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target table for each valid event of a known type, without writing anything."""
    return filter_routed_events(read(spark, data_dir)).select(
        "event_id", "event_type", route_table_name().alias("table_name")
    )


ROUTE_BY_TYPE_SQL = f"""
SELECT event_id, event_type, 'silver_event_' || event_type AS table_name
FROM {GOOD_EVENTS} WHERE event_type IN ({KNOWN_TYPES_SQL})"""


def silver_event_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate and read the tables for all six known event types."""
    return _read_event_tables(spark, data_dir, *EVENT_TYPES)


def silver_event_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate and read only the order event table."""
    return _read_event_tables(spark, data_dir, "order")


def silver_event_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate and read only the purchase event table."""
    return _read_event_tables(spark, data_dir, "purchase")


def silver_event_refund(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate and read only the refund event table."""
    return _read_event_tables(spark, data_dir, "refund")


def silver_event_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate and read only the product event table."""
    return _read_event_tables(spark, data_dir, "product")


def silver_event_shipment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate and read only the shipment event table."""
    return _read_event_tables(spark, data_dir, "shipment")


def silver_event_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate and read only the return event table."""
    return _read_event_tables(spark, data_dir, "return")


SILVER_EVENT_TABLES_SQL = f"""
SELECT 'silver_event_' || event_type AS table_name, event_id, event_timestamp, event_type, source, o.order_id,
    o.status, o.totals.grand_total
FROM {GOOD_EVENTS} WHERE event_type IN ({KNOWN_TYPES_SQL})"""
SILVER_EVENT_ORDER_SQL = f"{SILVER_EVENT_TABLES_SQL} AND event_type = 'order'"
SILVER_EVENT_PURCHASE_SQL = f"{SILVER_EVENT_TABLES_SQL} AND event_type = 'purchase'"
SILVER_EVENT_REFUND_SQL = f"{SILVER_EVENT_TABLES_SQL} AND event_type = 'refund'"
SILVER_EVENT_PRODUCT_SQL = f"{SILVER_EVENT_TABLES_SQL} AND event_type = 'product'"
SILVER_EVENT_SHIPMENT_SQL = f"{SILVER_EVENT_TABLES_SQL} AND event_type = 'shipment'"
SILVER_EVENT_RETURN_SQL = f"{SILVER_EVENT_TABLES_SQL} AND event_type = 'return'"


def route_dynamic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover event types from the data, create a view for each and count its rows."""
    warehouse = create_warehouse(spark)
    flows.run(silver.good_flow(stream(spark, data_dir), warehouse, routed_types=None))
    flows.run(silver.route_discovery_flow(warehouse))
    routes = warehouse.read(silver.ROUTES_TABLE)
    views = warehouse.read_each(
        [route.table_name for route in routes.toLocalIterator()],
        "event_type",
        "event_id",
    )
    routed_df = (
        union_with_label(views, "table_name")
        if views
        else routes.withColumn("event_id", F.lit(None))
    )
    return routed_df.groupBy("event_type", "table_name").agg(
        F.count("*").alias("n_rows"), F.count_distinct("event_id").alias("n_event_ids")
    )


ROUTE_DYNAMIC_SQL = f"""
SELECT event_type,
    IF(regexp_full_match(event_type, '[a-z0-9_]{{1,64}}'), 'silver_event_' || event_type,
        'silver_events_' || lower(regexp_replace(event_type, '[^A-Za-z0-9]+', '_', 'g'))[:24]
            || '_' || sha256(event_type)[:32]) AS table_name,
    count(*) AS n_rows, count(DISTINCT event_id) AS n_event_ids
FROM {GOOD_EVENTS} GROUP BY ALL"""


def expect_all_enforce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write only the events that meet all five expectations and log each expectation's failure count."""
    table = create_warehouse(spark).table("expected_events")
    flows.run(
        silver.enforcing_flow(stream(spark, data_dir), table, ENVELOPE_EXPECTATIONS)
    )
    for row in expectation_log.totals(
        table.warehouse, [table.name], list(ENVELOPE_EXPECTATIONS)
    ).collect():
        level = logging.WARNING if row.n_failed else logging.INFO
        logger.log(level, "%d rows failed %s.", row.n_failed, row.expectation)
    envelope_columns = ("event_id", "event_timestamp", "event_type", "source")
    has_order = F.col("payload.order").isNotNull().alias("has_order")
    return table.read().select(*envelope_columns, has_order, order_field("order_id"))


EXPECT_ALL_ENFORCE_SQL = f"""
SELECT event_id, event_timestamp, event_type, source, payload.order IS NOT NULL AS has_order, payload.order.order_id
FROM retail_events WHERE {HAS_ENVELOPE} AND payload IS NOT NULL AND _rescued_data IS NULL"""


def fill_event_tables(
    spark: SparkSession, data_dir: str, *event_types: str
) -> Warehouse:
    """Stream valid events into a new good-records table, then route them to the tables for the given event types."""
    warehouse = create_warehouse(spark)
    flows.run(
        silver.good_flow(stream(spark, data_dir), warehouse, routed_types=event_types)
    )
    flows.run(
        *map_concurrently(
            spark,
            lambda event_type: silver.route_flow(warehouse, event_type),
            event_types,
        )
    )
    return warehouse


def _read_event_tables(
    spark: SparkSession, data_dir: str, *event_types: str
) -> DataFrame:
    warehouse = fill_event_tables(spark, data_dir, *event_types)
    envelope_columns = ("event_id", "event_timestamp", "event_type", "source")
    columns = (
        *envelope_columns,
        *map(order_field, ("order_id", "status", "totals.grand_total")),
    )
    return union_with_label(
        warehouse.read_each(list(map(event_table, event_types)), *columns), "table_name"
    )
