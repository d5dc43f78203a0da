"""Tests for incremental, selective and continuous deployment refreshes, including crash recovery."""

from dataclasses import replace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.types import LongType, StringType

from eventgate.functions.schemas import add_fields
from eventgate.operators.validation import Rules
from eventgate.plans.daily import run_daily
from eventgate.plans.reconciliation import ORPHANS_TABLE, reconcile
from eventgate.queries.datasets import create_warehouse
from eventgate.retail import CONTRACT
from eventgate.streaming import expectation_log
from eventgate.streaming.bronze import BRONZE_TABLE
from eventgate.streaming.silver import BAD_TABLE, GOOD_TABLE, ROUTES_TABLE
from tests.awkward import EDGE_CASE_EVENT_TYPES
from tests.building import (
    SimulatedCrash,
    column,
    crash_after,
    make_event,
    make_events_df,
)

ORDERS_TABLE = "silver_event_order"


def collect_ids_per_table(deployment):
    """Return each table's concatenated one-letter event IDs, in the order bronze, good, bad, orders, refunds."""
    return [
        "".join(column(deployment.warehouse.read(table_name)))
        for table_name in deployment.tables
    ]


def get_expectation_counts(deployment, table_name):
    totals_df = expectation_log.totals(
        deployment.warehouse, [table_name], ["valid_event_type"]
    )
    return totals_df.select("n_passed", "n_failed").first()


def test_refresh_appends_only_new_files(deployment, inbox):
    inbox.land(
        make_event("a"),
        make_event("a"),
        make_event("b", None),
        make_event("c", "ORDER"),
    )
    deployment.refresh()
    initial_files = set(deployment.warehouse.read(ORDERS_TABLE).inputFiles())
    deployment.refresh()
    assert collect_ids_per_table(deployment) == ["aabc", "aac", "b", "aa", ""]
    inbox.land(make_event("d"), make_event("e", "refund"))
    deployment.refresh()
    assert collect_ids_per_table(deployment) == ["aabcde", "aacde", "b", "aad", "e"]
    assert initial_files < set(deployment.warehouse.read(ORDERS_TABLE).inputFiles())


def test_tables_store_complete_events_and_have_comments(spark, deployment, inbox):
    event = make_event(
        order={
            "products": [None, {"attributes": {"tags": ["x", None]}}],
            "totals": {},
            "payments": [],
        }
    )
    inbox.land(event)
    deployment.refresh()
    assert (
        deployment.warehouse.read(ORDERS_TABLE).collect()
        == make_events_df(spark, event).collect()
    )
    tables = spark.catalog.listTables(deployment.warehouse.namespace.schema)
    assert {table.name for table in tables if table.description} == set(
        deployment.tables
    )


def test_rows_and_counts_are_written_exactly_once_after_crash_at_any_layer(
    deployment, inbox
):
    inbox.land(make_event("a"), make_event("b", None), make_event("c", "refund"))
    for table_name in (BRONZE_TABLE, GOOD_TABLE, ORDERS_TABLE):
        with pytest.raises(SimulatedCrash):
            deployment.refresh(on_stored=crash_after(table_name))
    deployment.refresh()
    assert collect_ids_per_table(deployment) == ["abc", "ac", "b", "a", "c"]
    counts = [
        get_expectation_counts(deployment, table_name)
        for table_name in (BRONZE_TABLE, GOOD_TABLE, ORDERS_TABLE)
    ]
    assert counts == [(2, 1), (2, 0), (1, 0)]


def test_selective_refresh_reads_only_existing_upstream_rows(deployment, inbox):
    deployment.declare()
    inbox.land(make_event("a"), make_event("b", None))
    deployment.refresh([BRONZE_TABLE, ORDERS_TABLE])
    assert collect_ids_per_table(deployment) == ["ab", "", "", "", ""]
    deployment.refresh([GOOD_TABLE])
    assert collect_ids_per_table(deployment) == ["ab", "a", "", "", ""]
    with pytest.raises(ValueError, match="Unknown tables"):
        deployment.refresh(["silver_event_gift"])


def test_new_event_type_is_backfilled(deployment, inbox):
    inbox.land(make_event("a"), make_event("b", "exchange"))
    deployment.refresh()
    extended_deployment = replace(
        deployment, event_types=(*deployment.event_types, "exchange")
    )
    inbox.land(make_event("c", "exchange"))
    extended_deployment.refresh()
    assert collect_ids_per_table(extended_deployment)[3:] == ["a", "", "bc"]
    assert get_expectation_counts(extended_deployment, "silver_event_exchange") == (
        2,
        0,
    )


def test_dynamic_routing_assigns_unique_stable_names(deployment, inbox):
    read_table = deployment.warehouse.read
    inbox.land(make_event("early", EDGE_CASE_EVENT_TYPES[0]))
    deployment.refresh()
    dynamic_deployment = replace(deployment, route_new_types=True)
    dynamic_deployment.refresh()
    initial_routes = dict(read_table(ROUTES_TABLE).collect())
    inbox.land(
        make_event("late"),
        *(make_event("late", event_type) for event_type in EDGE_CASE_EVENT_TYPES)
    )
    dynamic_deployment.refresh()

    routes = dict(read_table(ROUTES_TABLE).collect())
    assert initial_routes.items() < routes.items()
    assert (
        len({name.lower() for name in routes.values()})
        == read_table(ROUTES_TABLE).count()
        == len(EDGE_CASE_EVENT_TYPES) + 1
    )
    for event_type, name in routes.items():
        assert column(read_table(name), "event_type") == [event_type] * (
            2 if event_type in initial_routes else 1
        )


def test_streaming_job_creates_view_for_new_type_that_can_be_promoted_to_table(
    spark, deployment, inbox
):
    table_name = deployment.warehouse.namespace.qualify("silver_event_gift")
    with replace(deployment, route_new_types=True).start(
        interval="100 milliseconds"
    ) as job:
        inbox.land(make_event("a", "gift"))
        job.catch_up()
        assert column(spark.table(table_name)) == ["a"]
    replace(deployment, event_types=["gift"], route_new_types=True).refresh()
    assert (
        spark.catalog.getTable(table_name).tableType,
        column(spark.table(table_name)),
    ) == ("EXTERNAL", ["a"])


def test_namespaces_isolate_data_and_checkpoints(spark, deployment, inbox):
    other_deployment = replace(deployment, warehouse=create_warehouse(spark))
    inbox.land(make_event("a"))
    deployment.refresh()
    inbox.land(make_event("b"))
    other_deployment.refresh()
    assert (
        collect_ids_per_table(deployment)[3],
        collect_ids_per_table(other_deployment)[3],
    ) == ("a", "ab")


def test_extended_contract_applies_to_existing_events_only_after_rebuild(
    deployment, inbox
):
    inbox.land_as_is(make_event("a", campaign="spring"))
    deployment.refresh()
    extended_deployment = replace(
        deployment, contract=add_fields(CONTRACT, {"campaign": StringType()})
    )
    inbox.land_as_is(make_event("b", campaign="summer"))
    extended_deployment.refresh()
    assert collect_ids_per_table(extended_deployment) == ["ab", "b", "a", "b", ""]
    extended_deployment.rebuild()
    inbox.land(make_event("c"))
    extended_deployment.refresh()
    assert collect_ids_per_table(extended_deployment) == ["abc", "abc", "", "abc", ""]
    assert column(extended_deployment.warehouse.read(ORDERS_TABLE), "campaign") == [
        "spring",
        "summer",
        None,
    ]


def test_changing_stored_field_type_requires_rebuild(deployment, inbox):
    inbox.land_as_is(make_event("a", points=7))
    replace(
        deployment, contract=add_fields(CONTRACT, {"points": StringType()})
    ).refresh([BRONZE_TABLE])
    corrected_deployment = replace(
        deployment, contract=add_fields(CONTRACT, {"points": LongType()})
    )
    with pytest.raises(ValueError, match="type of points"):
        corrected_deployment.refresh()
    corrected_deployment.rebuild()
    assert column(corrected_deployment.warehouse.read(ORDERS_TABLE), "points") == [7]


def test_missing_required_column_quarantines_all_events(deployment, inbox):
    inbox.land(make_event("a"))
    replace(deployment, rules=Rules(required_columns=["region"])).refresh()
    assert collect_ids_per_table(deployment) == ["a", "", "a", "", ""]


def test_streaming_job_processes_new_files_and_checkpoints_progress(
    spark, deployment, inbox
):
    with deployment.start(interval="100 milliseconds") as job:
        for event_id in "ab":
            inbox.land(make_event(event_id))
            job.catch_up()
            assert event_id in column(deployment.warehouse.read(ORDERS_TABLE))
    assert spark.streams.active == []
    deployment.refresh()
    assert collect_ids_per_table(deployment) == ["ab", "ab", "", "ab", ""]


def test_reconciliation_reports_backlog_and_orphans(spark, deployment, inbox, caplog):
    inbox.land(
        make_event("a"),
        make_event("a"),
        make_event("b", None),
        make_event("c", "gift"),
        make_event("d", "refund"),
    )
    deployment.refresh([BRONZE_TABLE, GOOD_TABLE, BAD_TABLE, ORDERS_TABLE])
    inbox.land(make_event("a"))
    deployment.refresh([BRONZE_TABLE])
    deployment.warehouse.table(ORDERS_TABLE).append(
        make_events_df(spark, make_event("stray")), "by-hand"
    )
    assert reconcile(deployment).collect() == [("web", 6, 4, 1, 3, 1, 1, 1)]
    assert column(deployment.warehouse.read(ORPHANS_TABLE)) == ["stray"]
    assert ORPHANS_TABLE in caplog.text


def test_daily_run_skips_refresh_when_first_preview_fails(spark, deployment, inbox):
    inbox.land(make_event())
    with pytest.raises(AnalysisException):
        run_daily(deployment, "no_such_table")
    assert not spark.catalog.tableExists(
        deployment.warehouse.namespace.qualify(BRONZE_TABLE)
    )
