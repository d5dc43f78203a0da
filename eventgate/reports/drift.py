"""Reports on schema drift from the contract, value drift from historical data, and their impact."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from eventgate.functions import variants
from eventgate.functions.paths import (
    parse_path,
    path_text,
    path_value_pairs,
    values_at,
    without_positions,
)
from eventgate.functions.schemas import (
    ChangeType,
    FieldDiff,
    diff_schemas,
    drop_columns,
)
from eventgate.operators.conform import RESCUE_COLUMN
from eventgate.operators.stacking import union_with_label
from eventgate.retail import landing_time_range
from eventgate.session import materialize, map_concurrently
from eventgate.sources.columnar_files import list_files, scan_one_file_per_schema
from eventgate.sources.landing import LANDED_AT

logger = logging.getLogger(__name__)


def diff_feed_schema(feed_schema: StructType, contract: StructType) -> list[FieldDiff]:
    """Compare a feed's schema with the contract, ignoring the landing time and rescue columns."""
    actual, expected = (
        drop_columns(schema, LANDED_AT, RESCUE_COLUMN)
        for schema in (feed_schema, contract)
    )
    return list(diff_schemas(actual, expected))


def drifting_fields(feed_schema: StructType, contract: StructType) -> Column:
    """Return the ``path``, ``change`` and ``n_values`` of each new or retyped field with non-null values in a raw row.

    Only the fields that differ from the contract are read.
    """
    counts = [
        F.struct(
            F.lit(path_text(path)),
            F.lit(change.value),
            F.array_size(F.array_compact(values_at(path))),
        )
        for path, change, _, _ in diff_feed_schema(feed_schema, contract)
        if change in (ChangeType.NEW, ChangeType.RETYPED)
    ]
    fields = F.array(*counts).cast(
        "array<struct<path:string,change:string,n_values:int>>"
    )
    return F.filter(fields, lambda field: field["n_values"] > 0)


def diff_file_schemas(
    spark: SparkSession,
    feed_paths: Mapping[str, str],
    contract: StructType,
    file_format: str = "parquet",
) -> DataFrame:
    """List the outermost fields in which any file of a feed differs from the contract. Reads only file footers."""

    def diff_feed(feed: str) -> set[tuple]:
        scans = scan_one_file_per_schema(
            list_files(spark, feed_paths[feed]), file_format
        )
        for unreadable_file in scans.unreadable:
            logger.warning(
                "%s cannot be read as %s and has no schema to compare.",
                unreadable_file,
                file_format,
            )
        return {
            (
                feed,
                path_text(field.path),
                field.change.value,
                _type_name(field.expected),
                _type_name(field.actual),
            )
            for df in scans.by_schema
            for field in diff_feed_schema(df.schema, contract)
        }

    diffs = set().union(*map_concurrently(spark, diff_feed, feed_paths))
    schema = "feed string, path string, change string, contract_type string, feed_type string"
    return spark.createDataFrame(sorted(diffs, key=str), schema)


def summarize_drift_by_path(
    feeds: Mapping[str, DataFrame], contract: StructType
) -> DataFrame:
    """Count, for each raw feed and drifting field, the values and rows that ingestion would rescue.

    ``n_sole_cause`` counts the rows where this is the only drifting field, so fixing it would leave them drift-free.
    """
    drift_by_feed = {
        name: df.select(LANDED_AT, drifting_fields(df.schema, contract).alias("drift"))
        for name, df in feeds.items()
    }
    return (
        union_with_label(drift_by_feed, "feed")
        .select(
            "feed",
            LANDED_AT,
            (F.array_size("drift") == 1).alias("is_sole_cause"),
            F.inline_outer("drift"),
        )
        .filter(F.col("path").isNotNull())
        .groupBy("feed", "path", "change")
        .agg(
            F.sum("n_values").alias("n_values"),
            F.count("*").alias("n_rows"),
            F.count_if("is_sole_cause").alias("n_sole_cause"),
            *landing_time_range(),
        )
    )


def count_rescued_keys(
    events: DataFrame, rescue_column: str = RESCUE_COLUMN
) -> DataFrame:
    """Count stored events by the field paths in their rescue column.

    Rescued data that is not a JSON object with at least one key is counted under a null path.
    """
    rescued = F.col(rescue_column)
    return (
        variants.with_json_map(events.filter(rescued.isNotNull()), "path", rescued)
        .withColumn(
            "path",
            F.explode_outer(
                F.array_distinct(F.transform(F.map_keys("path"), without_positions))
            ),
        )
        .groupBy("path")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("source").alias("n_sources"),
            *landing_time_range(),
        )
    )


def measure_value_drift(
    df: DataFrame, paths: Sequence[str], is_history: Column
) -> DataFrame:
    """Measure distribution drift in categorical fields against a historical baseline, which schema checks miss.

    ``distance`` is the total variation distance: the fraction of later values that would have to change to match the
    baseline distribution. ``n_new_values`` counts the distinct values absent from the baseline. ``top_value`` is the
    value whose relative frequency changed most, and ``top_change`` is that change. Null is treated as its own
    category. Fields without values in both periods are omitted.
    """
    counts = materialize(
        df.select(
            is_history.alias("is_history"),
            path_value_pairs(map(parse_path, paths)).alias("found"),
        )
        .select("is_history", F.inline("found"))
        .groupBy("path", "value")
        .agg(
            F.count_if("is_history").alias("before"),
            F.count_if(~F.col("is_history")).alias("after"),
        )
    )
    totals = counts.groupBy("path").agg(
        F.sum("before").alias("n_history"), F.sum("after").alias("n_later")
    )
    frequency_change = F.try_divide("after", "n_later") - F.try_divide(
        "before", "n_history"
    )
    # The totals have one row per requested path, so they are small enough to broadcast.
    return (
        counts.join(F.broadcast(totals), "path")
        .withColumn("top_change", frequency_change)
        .filter(F.col("top_change").isNotNull())
        .groupBy("path", "n_history", "n_later")
        .agg(
            (F.sum(F.abs("top_change")) / 2).alias("distance"),
            F.count_if(F.col("before") == 0).alias("n_new_values"),
            F.max(
                F.struct(
                    F.abs("top_change"), F.col("value").alias("top_value"), "top_change"
                )
            ).alias("top"),
        )
        .select(
            "path",
            "n_history",
            "n_later",
            "distance",
            "n_new_values",
            "top.top_value",
            "top.top_change",
        )
    )


def _type_name(data_type: DataType | None) -> str | None:
    """Return the type name without its nested types, e.g. ``struct``, ``array`` or ``bigint``."""
    return None if data_type is None else data_type.simpleString().partition("<")[0]
