"""Sketch estimates match the exact results within their stated error bounds."""

from collections import Counter, defaultdict
from datetime import date
from math import isfinite

import pytest

from eventgate.queries import estimates
from eventgate.reports import sketches
from eventgate.retail import EVENT_TYPES, HIGH_CARDINALITY_KEYS
from tests.building import dataset, get_nested_value, is_good


def test_daily_and_cumulative_distinct_counts_are_within_tolerance(spark, data_dir):
    daily_values = defaultdict(list)
    seen_values = defaultdict(set)
    for row in dataset(data_dir):
        for name, path in HIGH_CARDINALITY_KEYS.items():
            daily_values[row["landed_at"].date(), name].append(
                get_nested_value(row, path)
            )
    actual = sorted(estimates.approx_key_cardinality(spark, data_dir).collect())
    assert [row[:2] for row in actual] == sorted(daily_values)
    for day, name, n_values, distinct_day, distinct_to_date in actual:
        non_null_values = [
            value for value in daily_values[day, name] if value is not None
        ]
        seen_values[name].update(non_null_values)
        assert n_values == len(non_null_values)
        assert (distinct_day, distinct_to_date) == pytest.approx(
            (len(set(non_null_values)), len(seen_values[name])), rel=0.05
        )


def test_daily_sketches_estimate_distinct_count_over_date_range(spark):
    landed_at_expr = (
        "make_timestamp_ntz(2025, 3, 1 + id DIV 100000, 0, 0, 0) AS landed_at"
    )
    events_df = spark.range(400_000).selectExpr(
        landed_at_expr, "CAST(id % 150000 AS string) AS visitor"
    )
    sketches_df = sketches.build_daily_key_sketches(events_df, {"visitor": "visitor"})
    estimate = (
        sketches.estimate_distinct_between(
            sketches_df, date(2025, 3, 2), date(2025, 3, 3)
        )
        .first()
        .n_distinct
    )
    assert estimate == pytest.approx(150_000, rel=0.03)


def test_order_total_quantiles_are_within_rank_error(spark, data_dir):
    groups = defaultdict(list)
    for row in filter(is_good, dataset(data_dir)):
        total = get_nested_value(row, "payload.order.totals.grand_total")
        if row["event_type"] in EVENT_TYPES and total is not None and isfinite(total):
            groups[
                row["event_type"], get_nested_value(row, "payload.order.currency")
            ].append(total)
    actual = estimates.approx_order_value_quantiles(spark, data_dir).collect()
    assert Counter(row[:2] for row in actual) == Counter(groups.keys())
    for row in actual:
        totals = groups[row[:2]]
        assert (row.n_values, row.min_total, row.max_total) == (
            len(totals),
            min(totals),
            max(totals),
        )
        for quantile, estimate in ((0.01, row.p01), (0.5, row.p50), (0.99, row.p99)):
            assert estimate in totals
            assert sum(total < estimate for total in totals) <= (
                quantile + 0.005
            ) * len(totals)
            assert sum(total <= estimate for total in totals) >= (
                quantile - 0.005
            ) * len(totals)


def assert_hot_keys(hot_keys_df, frequencies, n_rows):
    estimated_counts = {
        (name, value): estimate for name, value, estimate in hot_keys_df.collect()
    }
    assert estimated_counts.keys() >= {
        key for key, count in frequencies.items() if count >= 0.002 * n_rows
    }
    for key, estimate in estimated_counts.items():
        assert frequencies[key] >= 0.001 * n_rows
        assert abs(estimate - frequencies[key]) <= 0.001 * n_rows


def test_hot_keys(spark, data_dir):
    events = dataset(data_dir)
    keys = HIGH_CARDINALITY_KEYS | {"store_id": "payload.order.store_id"}
    values = (
        (name, get_nested_value(row, path))
        for row in events
        for name, path in keys.items()
    )
    frequencies = Counter((name, value) for name, value in values if value is not None)
    assert_hot_keys(
        estimates.approx_hot_keys(spark, data_dir), frequencies, len(events)
    )


def test_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = """CASE WHEN id % 500 = 1 THEN 'just hot' WHEN id % 1200 = 2 THEN 'not hot' WHEN id % 3 = 0 THEN 'guest'
        ELSE CAST(id AS string) END AS key"""
    df = spark.range(600_000, numPartitions=12).selectExpr(
        key_expr, "CAST(NULL AS string) AS unused"
    )
    frequencies = Counter(
        {
            ("key", value): n
            for value, n in df.groupBy("key").count().filter("count > 1").collect()
        }
    )
    assert_hot_keys(
        sketches.find_hot_keys(df, {"key": "key", "unused": "unused"}),
        frequencies,
        600_000,
    )


@pytest.mark.parametrize(
    "query",
    [
        estimates.approx_key_cardinality,
        estimates.approx_order_value_quantiles,
        estimates.approx_hot_keys,
    ],
)
def test_empty_input_returns_no_estimates(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
