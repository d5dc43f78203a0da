"""Order reports over valid events: lifecycle stages, payment reconciliation, revenue and returns.

All per-order logic uses aggregations with map-side combine, so a hot placeholder order id does not cause skew.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventgate.functions.values import is_finite
from eventgate.operators.validation import DEFAULT_RULES, Rules
from eventgate.retail import event_time, order_field, filter_routed_events

# Timestamp column for each order stage.
_STAGE_TIME_COLUMNS = {
    "order": "ordered_at",
    "purchase": "purchased_at",
    "shipment": "shipped_at",
    "return": "returned_at",
    "refund": "refunded_at",
}
# Maps each stage to the stage that must precede it.
_PREDECESSORS = {
    "purchase": "order",
    "shipment": "purchase",
    "refund": "purchase",
    "return": "shipment",
}


def build_order_lifecycles(
    events: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the earliest time of each stage per order, flagging orders with missing or out-of-order stages."""
    transitions = [
        (F.col(_STAGE_TIME_COLUMNS[stage]), F.col(_STAGE_TIME_COLUMNS[prev_stage]))
        for stage, prev_stage in _PREDECESSORS.items()
    ]
    missing_step = reduce(
        operator.or_,
        (time.isNotNull() & prev_time.isNull() for time, prev_time in transitions),
    )
    out_of_order = reduce(
        operator.or_, (time < prev_time for time, prev_time in transitions)
    ).eqNullSafe(True)
    return (
        filter_routed_events(events, *_STAGE_TIME_COLUMNS, rules=rules)
        .select(order_field("order_id"), "event_type", event_time().alias("time"))
        .dropna()
        .groupBy("order_id")
        .agg(
            *(
                F.min(F.when(_is_event_type(stage), F.col("time"))).alias(name)
                for stage, name in _STAGE_TIME_COLUMNS.items()
            )
        )
        .withColumns({"missing_step": missing_step, "out_of_order": out_of_order})
    )


def find_unreconciled_purchases(
    events: DataFrame, tolerance: float = 0.005, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find purchases whose total is null, non-finite or differs from the captured payments in the order's currency."""
    payments = F.arrays_zip(
        *(
            order_field(f"payments.{name}").alias(name)
            for name in ("status", "amount", "currency")
        )
    )

    def is_eligible_payment(payment: Column) -> Column:
        is_captured = (payment["status"] == "captured") & is_finite(payment["amount"])
        return is_captured & (payment["currency"] == order_field("currency"))

    total = order_field("totals.grand_total")
    amounts = F.filter(payments, is_eligible_payment)["amount"]
    payment_diff = F.col("paid") - F.col("grand_total")
    reconciliation_status = (
        F.when(F.col("grand_total").isNull(), "no_total")
        .when(payment_diff < -tolerance, "underpaid")
        .when(payment_diff > tolerance, "overpaid")
    )
    return (
        filter_routed_events(events, "purchase", rules=rules)
        .select(
            "event_id",
            order_field("order_id"),
            order_field("currency"),
            F.when(is_finite(total), total).alias("grand_total"),
            F.zeroifnull(
                F.aggregate(amounts, F.lit(0.0), lambda acc, amount: acc + amount)
            ).alias("paid"),
            F.zeroifnull(F.array_size(amounts)).alias("n_payments"),
        )
        .withColumn("verdict", reconciliation_status)
        .filter(F.col("verdict").isNotNull())
    )


def compute_daily_revenue(events: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Sum purchases and refunds by event day, channel and currency, deduplicated to each event's latest delivery."""
    record = F.struct(
        "landed_at",
        order_field("totals.grand_total"),
        "time",
        "event_type",
        order_field("channel"),
        order_field("currency"),
    )

    def sum_grand_total(event_type: str) -> Column:
        return F.sum(
            F.when(_is_event_type(event_type), F.col("grand_total")).otherwise(0.0)
        )

    return (
        filter_routed_events(events, "purchase", "refund", rules=rules)
        .withColumn("time", event_time())
        .filter(
            F.col("time").isNotNull() & is_finite(order_field("totals.grand_total"))
        )
        .groupBy("event_id")
        .agg(F.max(record).alias("kept"))
        .select("kept.*")
        .groupBy(F.col("time").cast("date").alias("event_day"), "channel", "currency")
        .agg(
            F.count_if(_is_event_type("purchase")).alias("n_purchases"),
            F.count_if(_is_event_type("refund")).alias("n_refunds"),
            sum_grand_total("purchase").alias("purchase_total"),
            sum_grand_total("refund").alias("refund_total"),
        )
    )


def compute_return_rates(events: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute each product's return rate, counting orders with a purchase, a matched return or an unmatched return.

    Purchases and returns are matched by grouping on order and product instead of joining, so duplicates cannot fan out.
    """
    bought = F.col("bought")
    returned = F.col("returned")
    return (
        filter_routed_events(events, "purchase", "return", rules=rules)
        .select(
            order_field("order_id"), "event_type", order_field("products.product_id")
        )
        .withColumn("product_id", F.explode("product_id"))
        .dropna()
        .groupBy("order_id", "product_id")
        .agg(
            F.bool_or(_is_event_type("purchase")).alias("bought"),
            F.bool_or(_is_event_type("return")).alias("returned"),
        )
        .groupBy("product_id")
        .agg(
            F.count_if(bought).alias("n_bought"),
            F.count_if(bought & returned).alias("n_returned"),
            F.count_if(~bought).alias("n_unmatched"),
        )
        .withColumn("return_rate", F.try_divide("n_returned", "n_bought"))
    )


def _is_event_type(event_type: str) -> Column:
    return F.col("event_type") == event_type
