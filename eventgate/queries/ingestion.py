"""Queries that ingest feeds with varying schemas and conform them to the event contract."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventgate.functions.values import exact_sum
from eventgate.operators.conform import RESCUE_COLUMN, conform_paths, parse_rescued_data
from eventgate.operators.validation import DEFAULT_RULES
from eventgate.queries.datasets import (
    ALL_FEEDS,
    build_dataset_glob,
    create_warehouse,
    read,
    read_conformed,
    stream,
)
from eventgate.queries.sql_parts import ingested_rows_sql
from eventgate.retail import CONTRACT, landing_day, order_field
from eventgate.sources.landing import (
    LANDED_AT,
    LandingSource,
    columnar_landing,
    json_message_landing,
)
from eventgate.sources.warehouse import Table
from eventgate.streaming import flows
from eventgate.streaming.bronze import Evolution, bronze_flow


def bronze_raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all five feeds into the bronze table and flag rows with rescued data."""
    bronze = _ingest(columnar_landing(spark, build_dataset_glob(data_dir, *ALL_FEEDS)))
    return bronze.read().select(
        "event_id",
        "event_timestamp",
        "event_type",
        "source",
        "version",
        order_field("order_id"),
        order_field("totals.grand_total"),
        F.col("payload.order").isNotNull().alias("has_order"),
        F.col(RESCUE_COLUMN).isNotNull().alias("rescued"),
    )


BRONZE_RAW_EVENTS_SQL = f"""
SELECT event_id, event_timestamp, event_type, source, version, order_id, grand_total, has_order, rescued
FROM {ingested_rows_sql(*ALL_FEEDS)}"""


def ingest_file_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the current and legacy feeds as one file stream and count rows by landing day and version."""
    bronze = _ingest(
        columnar_landing(
            spark, build_dataset_glob(data_dir, "retail_events", "feed_legacy")
        )
    )
    return (
        bronze.read()
        .groupBy(landing_day(), "version")
        .agg(F.count("*").alias("n_rows"))
    )


INGEST_FILE_STREAM_SQL = f"""
SELECT landed_at::DATE AS landing_day, version, count(*) AS n_rows
FROM {ingested_rows_sql("retail_events", "feed_legacy")} GROUP BY ALL"""


def table_stream_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the bronze table into a narrow index table with each event's source and landing time."""
    bronze = _ingest(
        columnar_landing(spark, build_dataset_glob(data_dir, "retail_events"))
    )
    index_table = bronze.warehouse.table("event_index")
    index_df = bronze.stream().select(
        "event_id", order_field("order_id"), "source", "landed_at"
    )
    flows.run(
        flows.append_flow(
            index_df, index_table, "The origin and time of arrival of every event."
        )
    )
    return index_table.read()


TABLE_STREAM_READ_SQL = (
    "SELECT event_id, payload.order.order_id, source, landed_at FROM retail_events"
)


def evolve_none(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest three feeds with schema drift, dropping nonconforming values so drift alone invalidates no rows."""
    landing = columnar_landing(
        spark,
        build_dataset_glob(data_dir, "feed_extended", "feed_retyped", "feed_renamed"),
    )
    events = _ingest(landing, Evolution.NONE).read()
    return events.select(
        "event_id",
        "event_type",
        "source",
        *map(
            order_field,
            ("order_id", "store_id", "customer.email", "totals.grand_total"),
        ),
        RESCUE_COLUMN,
        DEFAULT_RULES.is_valid(events.schema).alias("is_valid"),
    )


EVOLVE_NONE_SQL = f"""
SELECT event_id, event_type, source, order_id, store_id, email, grand_total, NULL::VARCHAR AS _rescued_data,
    missing IS NULL AS is_valid
FROM {ingested_rows_sql("feed_extended", "feed_retyped", "feed_renamed")}"""


def ingest_json_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a stream of JSON lines, any of which may be malformed or have schema drift."""
    bronze = _ingest(
        json_message_landing(stream(spark, data_dir, "feed_json_lines"), "json_text")
    )
    return bronze.read().select(
        "line_id",
        "event_id",
        "event_timestamp",
        "event_type",
        "version",
        order_field("order_id"),
        order_field("totals.shipping_cost"),
        exact_sum(order_field("products.quantity")).alias("total_quantity"),
        F.col(RESCUE_COLUMN).isNotNull().alias("rescued"),
    )


def contract_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the legacy feed, which has missing fields, a different field order and narrower numeric types."""
    envelope_paths = {
        name: name for name in ("event_id", "event_type", "source", "version")
    }
    presence_paths = {
        "has_payload": "payload",
        "has_order": "payload.order",
        "has_customer": "payload.order.customer",
    }
    value_paths = _order_paths(
        quantities="products[].quantity",
        promotions="promotions[].promo_id",
        lengths="shipments[].packages[].dimensions.length_cm",
        weights="shipments[].packages[].weight_kg",
        shipping_cost="totals.shipping_cost",
        grand_total="totals.grand_total",
    )
    return conform_paths(
        _read_events(spark, data_dir, "feed_legacy"),
        CONTRACT,
        envelope_paths | value_paths,
        presence_paths,
    ).select(
        *envelope_paths,
        *presence_paths,
        "order_id",
        F.array_size("quantities").alias("n_products"),
        F.array_size("promotions").alias("n_promotions"),
        F.get("quantities", 0).alias("first_quantity"),
        F.get(F.get("lengths", 0), 0).alias("first_length_cm"),
        F.get(F.get("weights", 0), 0).alias("first_weight_kg"),
        "shipping_cost",
        "grand_total",
        RESCUE_COLUMN,
    )


CONTRACT_CONFORM_SQL = """
SELECT event_id, event_type, source, NULL::VARCHAR AS version, payload IS NOT NULL AS has_payload,
    o IS NOT NULL AS has_order, o.customer IS NOT NULL AS has_customer, o.order_id, len(o.products)::INT AS n_products,
    NULL::INT AS n_promotions, o.products[1].quantity::BIGINT AS first_quantity,
    o.shipments[1].packages[1].dimensions.length_cm::BIGINT AS first_length_cm,
    o.shipments[1].packages[1].weight_kg::DOUBLE AS first_weight_kg, NULL::DOUBLE AS shipping_cost,
    o.totals.grand_total, NULL::VARCHAR AS _rescued_data
FROM (SELECT *, payload.order AS o FROM feed_legacy)"""


def rescue_new_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rescued values from a feed with fields that are not in the contract."""
    return read_conformed(spark, data_dir, "feed_extended").select(
        "event_id", order_field("order_id"), _explode_rescued_values()
    )


RESCUE_NEW_COLUMNS_SQL = f"""
SELECT event_id, order_id, misfit[1] AS path, misfit[2] AS value
FROM (SELECT *, unnest(IF(rescued, misfits, [NULL])) AS misfit FROM {ingested_rows_sql("feed_extended")})"""


def rescue_type_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the values that are rescued rather than coerced because their types do not match the contract."""
    value_paths = _order_paths(
        store_id="store_id",
        grand_total="totals.grand_total",
        months="products[].attributes.warranty_months",
    )
    return conform_paths(
        _read_events(spark, data_dir, "feed_retyped"), CONTRACT, value_paths
    ).select(
        "event_id",
        "order_id",
        "store_id",
        "grand_total",
        F.get("months", 0).alias("warranty_months"),
        _explode_rescued_values(),
    )


RESCUE_TYPE_MISMATCH_SQL = f"""
SELECT event_id, order_id, store_id, grand_total, warranty_months, misfit[1] AS path, misfit[2] AS value
FROM (SELECT *, unnest(IF(rescued, misfits, [NULL])) AS misfit FROM {ingested_rows_sql("feed_retyped")})"""


def rescue_renamed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rescued values from a feed with renamed fields, alongside the contract fields left null."""
    value_paths = {
        "source": "source",
        **_order_paths(email="customer.email", codes="promotions[].promo_code"),
    }
    return conform_paths(
        _read_events(spark, data_dir, "feed_renamed"), CONTRACT, value_paths
    ).select(
        "event_id",
        "order_id",
        "source",
        "email",
        F.get("codes", 0).alias("promo_code"),
        _explode_rescued_values(),
    )


RESCUE_RENAMED_COLUMNS_SQL = f"""
SELECT event_id, order_id, source, email, NULL::VARCHAR AS promo_code, misfit[1] AS path, misfit[2] AS value
FROM (SELECT *, unnest(IF(rescued, misfits, [NULL])) AS misfit FROM {ingested_rows_sql("feed_renamed")})"""


def _ingest(landing: LandingSource, evolution: Evolution = Evolution.RESCUE) -> Table:
    flow = bronze_flow(
        landing, create_warehouse(landing.arrivals.sparkSession), CONTRACT, evolution
    )
    flows.run(flow)
    return flow.table


def _read_events(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    return read(spark, data_dir, feed).drop(LANDED_AT)


def _order_paths(**paths: str) -> dict[str, str]:
    """Map aliases to full paths for the event ID, the order ID and the given paths relative to `payload.order`."""
    relative_paths = {"order_id": "order_id", **paths}
    return {"event_id": "event_id"} | {
        name: f"payload.order.{path}" for name, path in relative_paths.items()
    }


def _explode_rescued_values() -> Column:
    return F.explode_outer(parse_rescued_data()).alias("path", "value")
