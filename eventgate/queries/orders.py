"""Order and customer tables and reports built from valid events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventgate.queries.datasets import is_historical, create_warehouse, read
from eventgate.queries.sql_parts import GOOD_EVENTS
from eventgate.reports import customers, orders
from eventgate.sources.warehouse import save
from eventgate.streaming.order_state import ORDER_STATE_TABLE, merge_load


def order_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert historical events, then later events, into the current order state table."""
    events = read(spark, data_dir)
    warehouse = create_warehouse(spark)
    merge_load(events.filter(is_historical()), warehouse, "history")
    merge_load(events.filter(~is_historical()), warehouse, "later")
    return warehouse.read(ORDER_STATE_TABLE).drop("landed_at")


ORDER_STATE_UPSERT_SQL = f"""
SELECT o.order_id, event_id, event_type, event_time, o.status, o.totals.grand_total,
    count(*) OVER (PARTITION BY o.order_id) AS n_events
FROM {GOOD_EVENTS} WHERE event_time IS NOT NULL AND o.order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY o.order_id ORDER BY event_time DESC, landed_at DESC, event_id DESC,
    event_type DESC, o.status DESC NULLS LAST, o.totals.grand_total DESC NULLS LAST) = 1"""


def customer_tier_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save each customer's loyalty tier history as an SCD Type 2 table."""
    history = customers.build_tier_history(read(spark, data_dir))
    return save(
        create_warehouse(spark).table("customer_tiers"),
        history,
        "Loyalty tiers with their periods of validity.",
    )


CUSTOMER_TIER_HISTORY_SQL = f"""
WITH snapshots AS (
    SELECT o.customer.customer_id, event_time AS valid_from, max(o.customer.loyalty_tier) AS loyalty_tier
    FROM {GOOD_EVENTS}
    WHERE event_time IS NOT NULL AND o.customer.customer_id IS NOT NULL AND o.customer.loyalty_tier IS NOT NULL
    GROUP BY ALL),
changes AS (
    FROM snapshots
    QUALIFY loyalty_tier IS DISTINCT FROM lag(loyalty_tier) OVER (PARTITION BY customer_id ORDER BY valid_from))
SELECT customer_id, valid_from, lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS valid_to,
    loyalty_tier, valid_to IS NULL AS is_current
FROM changes"""


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer accounts connected by shared email addresses or phone numbers."""
    return customers.build_identity_clusters(read(spark, data_dir))


CUSTOMER_IDENTITY_CLUSTERS_SQL = f"""
WITH RECURSIVE accounts AS (
    SELECT DISTINCT o.customer.customer_id, nullif(trim(o.customer.phone, ' '), '') AS phone,
        nullif(translate(trim(o.customer.email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '')
            AS email
    FROM {GOOD_EVENTS} WHERE o.customer.customer_id IS NOT NULL),
links AS (
    SELECT a.customer_id AS one, b.customer_id AS other
    FROM accounts AS a JOIN accounts AS b USING (email) WHERE email NOT LIKE '%.invalid'
    UNION
    SELECT a.customer_id, b.customer_id FROM accounts AS a JOIN accounts AS b USING (phone)),
reachable AS (
    SELECT customer_id, customer_id AS reached FROM accounts
    UNION
    SELECT customer_id, other FROM reachable JOIN links ON reached = one)
SELECT customer_id, min(reached) AS cluster_id, count(*) AS cluster_size FROM reachable GROUP BY customer_id"""


def order_lifecycle_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each order's lifecycle and flag missing prerequisite stages and out-of-order stages."""
    return orders.build_order_lifecycles(read(spark, data_dir))


ORDER_LIFECYCLE_CHECK_SQL = f"""
SELECT o.order_id,
    min(event_time) FILTER (event_type = 'order') AS ordered_at,
    min(event_time) FILTER (event_type = 'purchase') AS purchased_at,
    min(event_time) FILTER (event_type = 'shipment') AS shipped_at,
    min(event_time) FILTER (event_type = 'return') AS returned_at,
    min(event_time) FILTER (event_type = 'refund') AS refunded_at,
    (purchased_at IS NOT NULL AND ordered_at IS NULL) OR (returned_at IS NOT NULL AND shipped_at IS NULL)
        OR (coalesce(shipped_at, refunded_at) IS NOT NULL AND purchased_at IS NULL) AS missing_step,
    (purchased_at < ordered_at OR shipped_at < purchased_at OR refunded_at < purchased_at OR returned_at < shipped_at)
        IS TRUE AS out_of_order
FROM {GOOD_EVENTS}
WHERE event_time IS NOT NULL AND o.order_id IS NOT NULL
    AND event_type IN ('order', 'purchase', 'shipment', 'return', 'refund')
GROUP BY o.order_id"""


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the purchases whose captured payments do not match the order's total."""
    return orders.find_unreconciled_purchases(read(spark, data_dir))


PAYMENT_RECONCILIATION_SQL = f"""
SELECT event_id, o.order_id, o.currency, IF(isfinite(o.totals.grand_total), o.totals.grand_total, NULL) AS grand_total,
    coalesce(list_sum(amounts), 0) AS paid, coalesce(len(amounts), 0)::INT AS n_payments,
    CASE WHEN grand_total IS NULL THEN 'no_total' WHEN grand_total - paid > 0.005 THEN 'underpaid'
        WHEN paid - grand_total > 0.005 THEN 'overpaid' END AS verdict
FROM (
    SELECT *, [p.amount FOR p IN o.payments
        IF p.status = 'captured' AND isfinite(p.amount) AND p.currency = o.currency] AS amounts
    FROM {GOOD_EVENTS} WHERE event_type = 'purchase')
WHERE verdict IS NOT NULL"""


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum purchases and refunds by event day, channel and currency after deduplicating by event ID."""
    return orders.compute_daily_revenue(read(spark, data_dir))


DAILY_REVENUE_SQL = f"""
SELECT event_time::DATE AS event_day, channel, currency,
    count(*) FILTER (event_type = 'purchase') AS n_purchases, count(*) FILTER (event_type = 'refund') AS n_refunds,
    sum(IF(event_type = 'purchase', grand_total, 0)) AS purchase_total,
    sum(IF(event_type = 'refund', grand_total, 0)) AS refund_total
FROM (
    SELECT event_time, event_type, o.channel, o.currency, o.totals.grand_total
    FROM {GOOD_EVENTS}
    WHERE event_type IN ('purchase', 'refund') AND event_time IS NOT NULL AND isfinite(o.totals.grand_total)
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY landed_at DESC, o.totals.grand_total DESC,
        event_time DESC, event_type DESC, o.channel DESC NULLS LAST, o.currency DESC NULLS LAST) = 1)
GROUP BY ALL"""


def product_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match returns to purchases to compute each product's return rate."""
    return orders.compute_return_rates(read(spark, data_dir))


PRODUCT_RETURN_RATES_SQL = f"""
WITH listed AS (
    SELECT DISTINCT event_type, order_id, line.product_id
    FROM (SELECT event_type, o.order_id, unnest(o.products) AS line FROM {GOOD_EVENTS})
    WHERE order_id IS NOT NULL AND line.product_id IS NOT NULL)
SELECT product_id, count(bought.event_type) AS n_bought, count(bought.event_type || returned.event_type) AS n_returned,
    count(*) - n_bought AS n_unmatched, n_returned / nullif(n_bought, 0) AS return_rate
FROM (FROM listed WHERE event_type = 'purchase') AS bought
FULL JOIN (FROM listed WHERE event_type = 'return') AS returned USING (order_id, product_id)
GROUP BY product_id"""
