"""Skew-aware operators match naive implementations and distribute rows across partitions."""

import itertools
import random
import statistics
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from eventgate.operators.components import connected_components
from eventgate.operators.groups import (
    MEDIAN_BUCKET_WIDTH,
    compute_lower_medians,
    build_scd2_history,
    with_group_aggregate,
)
from eventgate.operators.joins import lookup, prefilter_by_key
from eventgate.session import session_settings
from tests.building import column

# Simulate a large cluster: no automatic broadcast joins and no partition coalescing.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


def largest_task_share(df):
    partition_sizes = Counter(
        partition_id
        for partition_id, *_ in df.select(F.spark_partition_id(), "*").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which half of the rows have key 0 and a quarter have a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 4 = 1 THEN id END AS key"
    return spark.range(8000, numPartitions=64).selectExpr("id", key_expr)


def test_group_aggregate_is_added_to_every_group_row_without_skew(spark, skewed):
    with session_settings(spark, LARGE_SCALE_CONF):
        result_df = with_group_aggregate(
            skewed, "key", F.count("*").alias("size"), spread_by="id"
        )
        assert Counter(column(result_df, "size")) == {4000: 4000, 1: 2000}
        assert largest_task_share(result_df) < 0.2


@pytest.mark.parametrize("max_broadcast_bytes", [0, 10**6])
def test_lookup_matches_left_join_without_skew(spark, skewed, max_broadcast_bytes):
    lookup_df = spark.range(0, 100).selectExpr("id AS key", "id + 1 AS answer")
    with session_settings(spark, LARGE_SCALE_CONF):
        result_df = lookup(skewed, lookup_df, "key", max_broadcast_bytes)
        assert Counter(result_df.collect()) == Counter(
            skewed.join(lookup_df, "key", "left").collect()
        )
        assert largest_task_share(result_df) < 0.25


def test_key_prefilter_keeps_all_matches_with_few_false_positives(spark):
    history_df = spark.range(200_000).selectExpr("CAST(id AS string) AS key")
    keys_df = spark.range(0, 200_000, 20).selectExpr("CAST(id AS string) AS key")
    retained_keys = set(column(prefilter_by_key(history_df, keys_df, "key"), "key"))
    assert retained_keys >= set(column(keys_df, "key"))
    assert len(retained_keys) < 10_100
    assert prefilter_by_key(history_df, keys_df.limit(0), "key").isEmpty()


def test_lower_medians_are_exact(spark):
    rng = random.Random(1)
    population = [
        -1,
        0,
        MEDIAN_BUCKET_WIDTH - 1,
        MEDIAN_BUCKET_WIDTH,
        *(rng.randrange(-(10**6), 10**6) for _ in range(40)),
    ]
    groups = {
        name: rng.choices(population, k=size)
        for name, size in {"one": 1, "two": 2, None: 51, "many": 900}.items()
    }
    df = spark.createDataFrame(
        [(name, n) for name, values in groups.items() for n in values],
        "name string, n long",
    )
    medians_df = compute_lower_medians(df.groupBy("name", "n").count(), ["name"], "n")
    assert dict(medians_df.collect()) == {
        name: statistics.median_low(values) for name, values in groups.items()
    }


def test_scd2_history_merges_unchanged_values_across_days(spark):
    rng = random.Random(2)
    snapshots = []
    expected = []
    for key, weights in {"steady": (1, 0), "calm": (20, 1), "restless": (1, 1)}.items():
        times = [
            datetime(2025, 3, 1) + timedelta(hours=hour)
            for hour in sorted(rng.sample(range(900), 120))
        ]
        key_snapshots = [(key, time, *rng.choices("ab", weights)) for time in times]
        changes = [
            next(run)
            for _, run in itertools.groupby(
                key_snapshots, key=lambda snapshot: snapshot[2]
            )
        ]
        end_times = [time for _, time, _ in changes[1:]]
        expected += [
            (key, start, end, value)
            for (_, start, value), end in itertools.zip_longest(changes, end_times)
        ]
        snapshots += key_snapshots
    df = spark.createDataFrame(
        snapshots, "key string, time timestamp_ntz, value string"
    )
    assert sorted(build_scd2_history(df, "key", "time", "value").collect()) == sorted(
        expected
    )


@pytest.mark.parametrize(
    "settings", [{}, LARGE_SCALE_CONF], ids=["few tasks", "many tasks"]
)
def test_connected_components_of_long_chain_star_and_random_edges(spark, settings):
    rng = random.Random(3)
    nodes = [f"n{number}" for number in rng.sample(range(1000), 1000)]
    edges = [
        *itertools.pairwise(nodes[:300]),
        *((nodes[300], dst) for dst in nodes[301:700]),
    ]
    edges += [
        ("é", "\U0001f600"),
        ("Ａ", "é"),
        *(tuple(rng.sample(nodes[700:], 2)) for _ in range(120)),
    ]
    components = defaultdict(frozenset)
    for src, dst in edges:
        merged = components[src] | components[dst] | {src, dst}
        components.update(dict.fromkeys(merged, merged))
    with session_settings(spark, settings):
        edges_df = spark.createDataFrame(
            [*edges, *edges[:5], ("alone", "alone"), ("half", None)],
            "a string, b string",
        )
        for edges_per_task in (100, 10_000):
            actual = connected_components(edges_df, edges_per_task).collect()
            assert sorted(actual) == sorted(
                (node, min(component)) for node, component in components.items()
            )
