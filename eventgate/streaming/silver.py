"""Validation and routing: split bronze events into valid and quarantined records, and route valid ones by type."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from eventgate.functions.sql import identifier
from eventgate.operators import routing, validation
from eventgate.operators.expectations import Expectations, enforce_all
from eventgate.operators.validation import DEFAULT_RULES, Rules
from eventgate.retail import ENVELOPE_EXPECTATIONS, EVENT_TYPES
from eventgate.session import map_concurrently
from eventgate.sources.warehouse import Table, Warehouse
from eventgate.streaming.flows import Flow, append_batch, append_flow

GOOD_TABLE = "silver_good_records"
BAD_TABLE = "silver_bad_records"
ROUTES_TABLE = "event_routes"


def good_flow(
    events: DataFrame,
    warehouse: Warehouse,
    rules: Rules = DEFAULT_RULES,
    expectations: Expectations = ENVELOPE_EXPECTATIONS,
    routed_types: Sequence[str] | None = EVENT_TYPES,
) -> Flow:
    """Build a flow that appends valid events to the good records table, with one partition per routed type.

    ``routed_types=None`` gives every type its own partition. Neither case requires a shuffle.
    """
    valid_df = validation.filter_valid_rows(events, rules)
    table = warehouse.table(GOOD_TABLE).declare(
        valid_df.schema, "Events that pass every validation check."
    )
    write_batch = partial(
        append_good, table, expectations=expectations, routed_types=routed_types
    )
    return Flow(table, valid_df, write_batch, short_tasks=True)


def append_good(
    table: Table,
    events: DataFrame,
    label: str,
    expectations: Expectations,
    routed_types: Sequence[str] | None,
) -> None:
    """Append one batch of valid events, partitioned by route."""
    routed_df = events.withColumn(
        routing.PARTITION_COLUMN, routing.route_partition(routed_types)
    )
    append_batch(
        routed_df,
        table,
        label,
        expectations,
        partition_by=[routing.PARTITION_COLUMN],
        dated=True,
    )


def bad_flow(
    events: DataFrame, warehouse: Warehouse, rules: Rules = DEFAULT_RULES
) -> Flow:
    """Build a flow that appends invalid events to the quarantine table with all columns and a rejection reason."""
    comment = "Quarantined events, each with the reason for its rejection."
    return append_flow(
        validation.quarantine(events, rules), warehouse.table(BAD_TABLE), comment
    )


def route_flow(
    warehouse: Warehouse,
    event_type: str,
    expectations: Expectations = ENVELOPE_EXPECTATIONS,
    max_files: int | None = None,
) -> Flow:
    """Build a flow that streams one type from the good records table to its own table. New routes are backfilled."""
    name = routing.event_table(event_type)
    valid_df = warehouse.table(GOOD_TABLE).stream(
        max_files, routing.route_partition_glob(name), reader=name
    )
    events = valid_df.filter(F.col(routing.TYPE_COLUMN) == event_type)
    return append_flow(
        events,
        warehouse.table(name),
        f"Good events of the type {event_type}.",
        expectations,
    )


def route_discovery_flow(warehouse: Warehouse) -> Flow:
    """Build a flow that creates a view of valid events for each type without a table, when the type first appears.

    The flow reads only the type column, and each view scans only its type's partition, so no events are copied. The
    ``event_routes`` table maps every type to the name of its table or view.
    """
    source = warehouse.table(GOOD_TABLE)
    types_df = (
        source.stream(reader=ROUTES_TABLE)
        .select(routing.TYPE_COLUMN)
        .filter(F.col(routing.TYPE_COLUMN).isNotNull())
    )
    with_table_name = partial(
        DataFrame.withColumn, colName="table_name", col=routing.route_table_name()
    )
    routes = warehouse.table(ROUTES_TABLE).declare(
        with_table_name(types_df).schema, "Where each event type can be read."
    )

    def declare_view(route: Row) -> None:
        condition = routing.route_condition(route.event_type, route.table_name)
        query = f"SELECT * FROM {source.qualified_name} WHERE {condition}"
        warehouse.declare_view(route.table_name, query, "Good events of one type.")

    def write_batch(batch_df: DataFrame, label: str) -> None:
        routes.append(
            with_table_name(
                batch_df.distinct().join(
                    routes.read(), routing.TYPE_COLUMN, "left_anti"
                )
            ),
            label,
        )
        map_concurrently(
            warehouse.spark, declare_view, routes.snapshot(label).toLocalIterator()
        )

    # Recreate missing views: a catalog without a metastore does not persist them across sessions.
    if routes.was_written():
        catalog_df = warehouse.spark.sql(
            f"SHOW TABLES IN {identifier(*warehouse.namespace)}"
        )
        missing_views_df = routes.read().join(
            catalog_df, F.col("table_name") == F.col("tableName"), "left_anti"
        )
        map_concurrently(
            warehouse.spark, declare_view, missing_views_df.toLocalIterator()
        )
    return Flow(routes, types_df, write_batch)


def enforcing_flow(df: DataFrame, table: Table, expectations: Expectations) -> Flow:
    """Build a flow that appends only rows that meet every expectation. Dropped rows are still counted in the log."""
    return append_flow(
        df, table, "Rows that meet every expectation.", enforce_all(expectations)
    )
