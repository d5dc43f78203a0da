"""Data profiling and drift reports for the input feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventgate.models import renames
from eventgate.operators.validation import filter_valid_rows
from eventgate.queries.datasets import (
    ALL_FEEDS,
    DRIFTING_FEEDS,
    build_dataset_glob,
    is_historical,
    read,
    read_each,
)
from eventgate.queries.sql_parts import GOOD_EVENTS, IS_HISTORY, ingested_rows_sql
from eventgate.reports import drift, profiles
from eventgate.retail import (
    CATEGORICAL_PATHS,
    CONTRACT,
    FUNCTIONAL_DEPENDENCIES,
    filter_routed_events,
)
from eventgate.sources.landing import LANDED_AT


def schema_diff_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the schema of every file in the five feeds against the contract before ingestion."""
    return drift.diff_file_schemas(
        spark,
        {name: build_dataset_glob(data_dir, name) for name in ALL_FEEDS},
        CONTRACT,
    )


def drift_path_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of quarantined events per drifted field, and when the drift was first seen."""
    return drift.summarize_drift_by_path(
        read_each(spark, data_dir, *DRIFTING_FEEDS), CONTRACT
    )


DRIFT_PATH_REPORT_SQL = rf"""
SELECT feed, path, IF(feed = 'feed_retyped', 'retyped', 'new') AS change,
    sum(len([other FOR other IN paths IF other = path]))::BIGINT AS n_values, count(*) AS n_rows,
    count(*) FILTER (list_unique(paths) = 1) AS n_sole_cause, min(landed_at) AS first_landed,
    max(landed_at) AS last_landed
FROM (
    SELECT *, unnest(list_distinct(paths)) AS path
    FROM (SELECT feed, landed_at, [regexp_replace(m[1], '\[[0-9]+\]', '[]', 'g') FOR m IN misfits] AS paths
        FROM {ingested_rows_sql(*DRIFTING_FEEDS)}))
GROUP BY feed, path"""


def rescued_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the rescue column of stored events and count the rows and distinct producers per rescued field."""
    return drift.count_rescued_keys(read(spark, data_dir))


RESCUED_KEY_REPORT_SQL = r"""
SELECT path, count(*) AS n_rows, count(DISTINCT source) AS n_sources, min(landed_at) AS first_landed,
    max(landed_at) AS last_landed
FROM (
    SELECT source, landed_at,
        unnest(IF(len(keys) > 0, list_distinct([regexp_replace(k, '\[[0-9]+\]', '[]', 'g') FOR k IN keys]), [NULL]))
            AS path
    FROM (SELECT *, CASE WHEN json_valid(_rescued_data) THEN json_keys(_rescued_data) END AS keys FROM retail_events)
    WHERE _rescued_data IS NOT NULL)
GROUP BY path"""


def value_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift in the categorical fields of valid events against the historical baseline."""
    return drift.measure_value_drift(
        filter_valid_rows(read(spark, data_dir)),
        CATEGORICAL_PATHS,
        is_history=is_historical(),
    )


VALUE_DRIFT_REPORT_SQL = f"""
WITH counts AS (
    SELECT path, value, count(*) FILTER (is_history) AS before, count(*) FILTER (NOT is_history) AS after
    FROM (
        SELECT is_history, path, unnest(found) AS value
        FROM (
            SELECT {IS_HISTORY} AS is_history, unnest({list(CATEGORICAL_PATHS)}) AS path,
                unnest([[event_type], [version], [o.channel], [o.currency], [o.status], [o.customer.loyalty_tier],
                    [p.method FOR p IN o.payments], [p.category FOR p IN o.products], [s.carrier FOR s IN o.shipments]
                ]) AS found
            FROM {GOOD_EVENTS}))
    GROUP BY ALL),
changes AS (
    SELECT *, sum(before) OVER field AS n_history, sum(after) OVER field AS n_later,
        after / n_later - before / n_history AS change
    FROM counts WINDOW field AS (PARTITION BY path))
SELECT path, n_history::BIGINT AS n_history, n_later::BIGINT AS n_later, sum(abs(change)) / 2 AS distance,
    count(*) FILTER (before = 0) AS n_new_values,
    first(value ORDER BY abs(change) DESC, value DESC NULLS LAST) AS top_value,
    first(change ORDER BY abs(change) DESC, value DESC NULLS LAST) AS top_change
FROM changes WHERE n_history > 0 AND n_later > 0 GROUP BY path, n_history, n_later"""


def json_schema_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile all paths and value types in the raw JSON feed to guide extensions to its contract."""
    return profiles.profile_json_paths(
        read(spark, data_dir, "feed_json_lines"), "json_text"
    )


def field_completeness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and empty strings in every leaf field of the events, including fields in nested arrays."""
    return profiles.profile_field_completeness(read(spark, data_dir).drop(LANDED_AT))


def field_dependency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count functional dependency violations in valid events for orders, customers, products and shipments."""
    return profiles.count_dependency_violations(
        filter_valid_rows(read(spark, data_dir)), FUNCTIONAL_DEPENDENCIES
    )


FIELD_DEPENDENCY_REPORT_SQL = f"""
WITH pairs AS (
    SELECT paths[1] AS key_path, paths[2] AS field_path, unnest(found) AS pair
    FROM (
        SELECT unnest({list(map(list, FUNCTIONAL_DEPENDENCIES))}) AS paths,
            unnest([[[o.order_id, o.customer.customer_id]], [[o.order_id, o.currency]],
                [[o.customer.customer_id, o.customer.email]], [[p.product_id, p.sku] FOR p IN o.products],
                [[p.product_id, p.category] FOR p IN o.products], [[s.shipment_id, s.carrier] FOR s IN o.shipments]
            ]) AS found
        FROM {GOOD_EVENTS})),
judged AS (
    SELECT *, pair[2] <> mode(pair[2]) OVER (PARTITION BY key_path, field_path, pair[1]) AS dissents
    FROM pairs WHERE pair[1] IS NOT NULL AND pair[2] IS NOT NULL)
SELECT key_path, field_path, count(DISTINCT pair[1]) AS n_keys,
    count(DISTINCT pair[1]) FILTER (dissents) AS n_conflicting_keys, count(*) AS n_values,
    count(*) FILTER (dissents) AS n_dissenting
FROM judged GROUP BY ALL"""


def suggest_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest required order fields per event type from historical data, and count later events each would reject."""
    events = filter_routed_events(read(spark, data_dir))
    return profiles.find_required_field_candidates(
        events, "payload.order", by="event_type", is_history=is_historical()
    )


def suggest_field_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest mappings from unknown fields to missing contract fields for three feeds."""
    feeds = read_each(spark, data_dir, "feed_renamed", "feed_extended", "feed_legacy")
    return renames.suggest_renames(feeds, read(spark, data_dir), CONTRACT)
