"""Check tie-breaking and boundary cases in the order and quality reports against hand-computed results."""

from datetime import date, datetime

from eventgate.models.event_type import accuracy_by_type
from eventgate.reports import orders, quality
from tests.building import make_event, make_events_df


def order_with_total(amount, **fields):
    return {"totals": {"grand_total": amount}, "currency": "EUR", **fields}


def test_revenue_deduplicates_by_latest_then_highest_total_and_uses_event_date(spark):
    events_df = make_events_df(
        spark,
        make_event("resent", "purchase", order_with_total(90.0)),
        make_event(
            "resent", "purchase", order_with_total(10.0), landed_at=datetime(2025, 3, 9)
        ),
        make_event(
            "resent",
            "purchase",
            order_with_total(float("nan")),
            landed_at=datetime(2025, 3, 10),
        ),
        make_event("tied", "purchase", order_with_total(-3.0)),
        make_event("tied", "purchase", order_with_total(-2.0)),
        make_event("", "purchase", order_with_total(5.0)),
        make_event("", "refund", order_with_total(5.0)),
        make_event(
            "midnight",
            "refund",
            order_with_total(1.0),
            event_timestamp="2025-03-02T00:00:00Z",
        ),
    )
    assert sorted(orders.compute_daily_revenue(events_df).collect()) == [
        (date(2025, 3, 1), None, "EUR", 2, 1, 8.0, 5.0),
        (date(2025, 3, 2), None, "EUR", 0, 1, 0.0, 1.0),
    ]


def test_payments_reconcile_within_half_cent_tolerance(spark):
    def make_purchase(event_id, total, *amounts, status="captured", currency="EUR"):
        payments = [
            {"amount": amount, "status": status, "currency": currency}
            for amount in amounts
        ]
        return make_event(
            event_id, "purchase", order_with_total(total, payments=[*payments, None])
        )

    events_df = make_events_df(
        spark,
        make_purchase("at the limit", 0.0, 0.005),
        make_purchase("over", 0.0, 0.0051),
        make_purchase("in parts", 3.0, 1.0, 2.0, float("inf")),
        make_purchase("pending", 3.0, 3.0, status="pending"),
        make_purchase("foreign", 3.0, 3.0, currency="eur"),
        make_purchase("endless", float("inf"), 3.0),
    )
    assert sorted(
        orders.find_unreconciled_purchases(events_df)
        .drop("order_id", "currency")
        .collect()
    ) == [
        ("endless", None, 3.0, 1, "no_total"),
        ("foreign", 3.0, 0.0, 0, "underpaid"),
        ("over", 0.0, 0.0051, 1, "overpaid"),
        ("pending", 3.0, 0.0, 0, "underpaid"),
    ]


def test_lifecycle_allows_timestamp_ties_but_flags_out_of_order_stages(spark):
    steps = [
        ("tie", "order", 1),
        ("tie", "purchase", 1),
        ("gap", "order", 1),
        ("gap", "shipment", 0),
    ]
    steps += [("early", "order", 1), ("early", "purchase", 0), ("early", "purchase", 2)]
    events = (
        make_event(
            "e",
            stage,
            {"order_id": order_id},
            event_timestamp=f"2025-03-01T00:00:0{second}Z",
        )
        for order_id, stage, second in steps
    )
    flags_df = orders.build_order_lifecycles(make_events_df(spark, *events)).select(
        "order_id", "missing_step", "out_of_order"
    )
    assert sorted(flags_df.collect()) == [
        ("early", False, True),
        ("gap", True, False),
        ("tie", False, False),
    ]


def test_return_rates_count_distinct_orders(spark):
    lines = [
        ("o1", "purchase", "aa"),
        ("o1", "purchase", "a"),
        ("o2", "purchase", "a"),
        ("o1", "return", "ab"),
    ]
    lines += [("o3", "return", "a"), (None, "purchase", "b")]
    events = (
        make_event(
            "e",
            event_type,
            {
                "order_id": order_id,
                "products": [{"product_id": product} for product in products],
            },
        )
        for order_id, event_type, products in lines
    )
    assert sorted(
        orders.compute_return_rates(make_events_df(spark, *events)).collect()
    ) == [("a", 2, 1, 1, 0.5), ("b", 0, 0, 1, None)]


def test_alert_requires_three_rejects_and_over_twice_the_seven_day_baseline_rate(spark):
    # Each tuple is (source, day of month, total rows, rejected rows).
    daily_counts = [
        ("twice", 1, 6, 1),
        ("twice", 2, 9, 3),
        ("over", 1, 6, 1),
        ("over", 8, 8, 3),
    ]
    daily_counts += [
        ("few", 1, 6, 0),
        ("few", 2, 2, 2),
        ("stale", 1, 6, 0),
        ("stale", 9, 3, 3),
    ]
    events = (
        make_event(
            None if index < n_bad else "e",
            source=source,
            landed_at=datetime(2025, 3, day),
        )
        for source, day, n_rows, n_bad in daily_counts
        for index in range(n_rows)
    )
    alerts_df = quality.detect_quality_regressions(
        make_events_df(spark, *events)
    ).filter("alert")
    assert alerts_df.select("source", "bad_share", "baseline_share").collect() == [
        ("over", 3 / 8, 1 / 6)
    ]


def test_accuracy_is_computed_per_true_event_type(spark):
    pairs = [
        ("order", "order"),
        *[("order", "refund")] * 3,
        ("refund", "refund"),
        (None, "order"),
    ]
    predictions_df = spark.createDataFrame(
        pairs, "event_type string, predicted_type string"
    )
    assert sorted(accuracy_by_type(predictions_df).collect()) == [
        ("order", 4, 0.25),
        ("refund", 1, 1.0),
    ]
