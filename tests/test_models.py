"""Models score the expected rows and are competitive with simple baselines on held-out events."""

import math
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from statistics import mean, median, pstdev

import pytest

from eventgate.models import constraints, event_type, renames, volume
from eventgate.queries import drift, estimates
from eventgate.reports.causes import find_rejection_causes
from eventgate.retail import DELIVERY_ATTRIBUTES, EVENT_TYPES, NUMERIC_PATHS
from tests.awkward import EDGE_CASE_STRINGS
from tests.building import (
    dataset,
    get_nested_value,
    make_event,
    make_events_df,
    is_good,
    is_history,
)


def test_volume_baseline(spark, data_dir):
    events = dataset(data_dir)
    counts = Counter((row["source"], row["landed_at"].date()) for row in events)
    first_day = min(day for _, day in counts)
    last_day = max(day for _, day in counts)
    days = [
        first_day + timedelta(offset)
        for offset in range((last_day - first_day).days + 1)
    ]
    sources = {row["source"] for row in events if is_history(row)} - {None}
    actual = estimates.learn_volume_baseline(spark, data_dir).collect()
    assert sorted(row[:3] for row in actual) == sorted(
        (s, day, counts[s, day]) for s in sources for day in days
    )
    for row in actual:
        assert 0 <= row.lower_rows <= row.expected_rows <= row.upper_rows < math.inf
        assert row.is_anomaly != (row.lower_rows <= row.n_rows <= row.upper_rows)

    training = [row for row in actual if row.is_training]
    holdout = [row for row in actual if not row.is_training]
    training_counts = {
        source: [row.n_rows for row in training if row.source == source]
        for source in sources
    }
    assert mean(row.is_anomaly for row in training) <= 0.1
    assert mean(row.upper_rows - row.lower_rows for row in actual) <= 8 * mean(
        map(pstdev, training_counts.values())
    )
    baseline_error = sum(
        abs(row.n_rows - mean(training_counts[row.source])) for row in holdout
    )
    assert (
        sum(abs(row.n_rows - row.expected_rows) for row in holdout)
        <= 1.2 * baseline_error
    )


def test_source_with_no_events_on_any_scored_day_is_flagged(spark):
    history = [
        make_event(source=name, landed_at=datetime(2025, 3, day))
        for name in ("web", "pos")
        for day in range(1, 15)
    ]
    model = volume.fit(volume.daily_volumes(make_events_df(spark, *history)))
    current_df = volume.daily_volumes(
        make_events_df(spark, make_event(source="web", landed_at=datetime(2025, 3, 20)))
    )
    anomalies_df = (
        volume.score(current_df, model)
        .filter("is_anomaly")
        .select("source", "landing_day", "n_rows")
    )
    assert anomalies_df.collect() == [("pos", date(2025, 3, 20), 0)]


def test_event_type_accuracy_meets_status_baseline(spark, sample_dir):
    def get_most_common_label(label_counts):
        return min(label_counts, key=lambda label: (-label_counts[label], label))

    labeled_events = [
        row
        for row in dataset(sample_dir)
        if is_good(row) and row["event_type"] in EVENT_TYPES
    ]
    counts_by_status = defaultdict(Counter)
    for row in filter(is_history, labeled_events):
        counts_by_status[get_nested_value(row, "payload.order.status")][
            row["event_type"]
        ] += 1
    overall_counts = sum(counts_by_status.values(), Counter())
    baseline_accuracy = mean(
        get_most_common_label(
            counts_by_status.get(
                get_nested_value(row, "payload.order.status"), overall_counts
            )
        )
        == row["event_type"]
        for row in labeled_events
        if not is_history(row)
    )
    actual = (
        estimates.learn_missing_event_type(spark, sample_dir)
        .filter("event_type IS NOT NULL")
        .collect()
    )
    assert (
        mean(row.predicted_type == row.event_type for row in actual)
        >= baseline_accuracy
    )


def test_every_untyped_or_held_out_event_gets_a_prediction(spark, data_dir):
    expected = Counter(
        (
            row["event_id"],
            get_nested_value(row, "payload.order.order_id"),
            row["event_type"],
        )
        for row in dataset(data_dir)
        if is_good(row | {"event_type": ""})
        and (
            row["event_type"] is None
            or (row["event_type"] in EVENT_TYPES and not is_history(row))
        )
    )
    actual = estimates.learn_missing_event_type(spark, data_dir).collect()
    assert Counter(row[:3] for row in actual) == expected
    assert all(
        row.predicted_type in EVENT_TYPES and 0 <= row.confidence <= 1 for row in actual
    )


def test_unseen_status_falls_back_to_most_common_type(spark):
    history = [make_event("a", "refund", {"status": "refunded"})] * 5 + [
        make_event("b", "shipment", {"status": None})
    ] * 3
    model = event_type.fit(make_events_df(spark, *history))
    events_df = make_events_df(
        spark, make_event("unseen", None, {"status": "lost"}), make_event("null", None)
    )
    predictions_df = event_type.predict(events_df, model).select(
        "event_id", "predicted_type"
    )
    assert dict(predictions_df.collect()) == {"unseen": "refund", "null": "shipment"}


def test_expected_price_error_is_within_tolerance_of_median_baseline(spark, data_dir):
    training_prices, holdout = defaultdict(list), []
    for row in filter(is_good, dataset(data_dir)):
        for line_no, line in enumerate(
            get_nested_value(row, "payload.order.products") or [], start=1
        ):
            if 0 < (get_nested_value(line, "unit_price") or 0) < math.inf:
                keys = [
                    (name, line[name])
                    for name in ("product_id", "category")
                    if line[name] is not None
                ] + [()]
                for key in keys if is_history(row) else []:
                    training_prices[key].append(line["unit_price"])
                if not is_history(row):
                    holdout.append(
                        (
                            (
                                row["event_id"],
                                line_no,
                                line["product_id"],
                                line["unit_price"],
                            ),
                            keys,
                        )
                    )
    actual = estimates.learn_price_outliers(spark, data_dir).collect()
    assert Counter(row[:4] for row in actual) == Counter(line for line, _ in holdout)
    for row in actual:
        assert row.is_outlier != (
            row.expected_price / 10 <= row.unit_price <= row.expected_price * 10
        )

    medians = {key: median(prices) for key, prices in training_prices.items()}
    baseline_error = mean(
        abs(math.log(line[3] / next(filter(None, map(medians.get, keys)))))
        for line, keys in holdout
    )
    assert (
        mean(abs(math.log(row.unit_price / row.expected_price)) for row in actual)
        <= baseline_error + 0.05
    )


def test_suggested_expectations_pass_for_nearly_all_held_out_events(spark, sample_dir):
    actual = estimates.suggest_expectations(spark, sample_dir).collect()
    n_holdout = sum(is_good(row) and not is_history(row) for row in dataset(sample_dir))
    assert {row.expectation for row in actual} >= {
        f"{path} in usual range" for path in NUMERIC_PATHS
    }
    assert {row.n_passed + row.n_failed for row in actual} == {n_holdout}
    assert median(row.n_failed for row in actual) < 0.01 * n_holdout


def test_suggested_expectations_flag_unseen_values_and_allow_nulls(spark):
    def make_order_event(channel, *prices):
        return make_event(
            order={
                "channel": channel,
                "products": [{"unit_price": price} for price in prices],
            }
        )

    history_df = make_events_df(
        spark,
        *(make_order_event(text, 1e-7, 5.0, math.nan) for text in EDGE_CASE_STRINGS),
    )
    model = constraints.fit(
        history_df,
        ["payload.order.channel", "payload.order.products[].unit_price", "version"],
    )
    valid_events = [
        *(make_order_event(text, 5.0, None) for text in EDGE_CASE_STRINGS),
        make_order_event(None),
        make_event(),
        make_event(payload=None),
    ]
    holdout_df = make_events_df(
        spark,
        *valid_events,
        make_order_event("fax", None, 5.5),
        make_order_event("a", math.nan),
    )
    assert dict(
        constraints.score(holdout_df, model).select("expectation", "n_failed").collect()
    ) == {
        "payload.order.channel is known": 1,
        "payload.order.products[].unit_price in usual range": 2,
    }


def test_allowed_values_are_not_suggested_for_id_columns(spark):
    assert constraints.fit(
        spark.range(5000).selectExpr("CAST(id AS string) AS id"), ["id"]
    ).isEmpty()


@pytest.mark.parametrize(
    "query",
    [
        estimates.learn_volume_baseline,
        estimates.learn_missing_event_type,
        estimates.learn_price_outliers,
        estimates.suggest_expectations,
    ],
)
def test_models_handle_empty_input(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_suggested_renames_match_known_renames(spark, sample_dir):
    actual = drift.suggest_field_renames(spark, sample_dir).collect()
    assert {
        (row.feed, row.new_path, row.missing_path) for row in actual if row.suggested
    } == {
        ("feed_renamed", "origin", "source"),
        (
            "feed_renamed",
            "payload.order.customer.contact_mail",
            "payload.order.customer.email",
        ),
        (
            "feed_renamed",
            "payload.order.promotions[].Promo_Code",
            "payload.order.promotions[].promo_code",
        ),
    }
    assert {row.missing_path for row in actual if row.feed == "feed_extended"} == {None}


def test_rename_suggestions_prefer_matching_values_over_similar_names(spark):
    history_df = spark.createDataFrame(
        [("web", "1.0"), ("pos", "2.0"), (None, "")] * 3,
        "source string, version string",
    )
    rows = [("2.0", "web", 7, None), (None, "pos", None, None), ("1.0", None, 7, None)]
    feed_df = spark.createDataFrame(
        rows, "source_code string, revision string, sources int, unused string"
    )
    suggestions_df = renames.suggest_renames(
        {"odd": feed_df, "same": history_df}, history_df, history_df.schema
    ).filter("suggested")
    assert dict(suggestions_df.select("new_path", "missing_path").collect()) == {
        "source_code": "version",
        "revision": "source",
    }


def test_rejections_are_attributed_to_faulty_source_and_version(spark):
    valid_events = [
        make_event(source=source, version=version)
        for source, version in [("web", "1"), ("web", "2"), ("pos", "1")]
    ]
    events_df = make_events_df(
        spark,
        *valid_events * 100,
        *[make_event(None, source="pos", version="2")] * 10,
        make_event(None, version="1"),
    )
    top_cause = (
        find_rejection_causes(events_df, DELIVERY_ATTRIBUTES)
        .orderBy("risk_ratio", ascending=False)
        .first()
    )
    assert top_cause[:4] == (
        "event_id is null",
        '{"source":"pos","version":"2"}',
        10,
        10,
    )
