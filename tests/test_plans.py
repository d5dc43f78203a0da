"""Physical plans prune columns, push down filters and avoid unnecessary shuffles so that they scale."""

import re

import pytest

from eventgate.operators.conform import RECORD_COLUMN, conform_records
from eventgate.queries import ingestion, orders, quality, validation
from eventgate.queries.datasets import read
from eventgate.retail import CONTRACT
from tests.building import make_event


@pytest.fixture
def plan(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        ingestion.rescue_type_mismatch,
        validation.validate_split,
        validation.validate_contract_columns,
        orders.payment_reconciliation,
        lambda spark, data_dir: conform_records(
            read(spark, data_dir, "feed_json_lines").withColumnRenamed(
                "json_text", RECORD_COLUMN
            ),
            CONTRACT,
        ),
    ],
)
def test_row_level_queries_avoid_shuffles_and_python_udfs(
    spark, sample_dir, plan, query
):
    assert not re.search("Exchange|Python|Arrow|Pandas", plan(query(spark, sample_dir)))


@pytest.mark.parametrize(
    "query",
    [
        validation.validate_split,
        validation.validate_custom_rules,
        validation.validate_contract_columns,
        validation.check_missing_column,
        validation.payload_expectations,
        ingestion.rescue_new_columns,
        ingestion.contract_conform,
        ingestion.rescue_type_mismatch,
        ingestion.rescue_renamed_columns,
        quality.event_disposition,
        quality.quarantine_reasons_daily,
        quality.quarantine_latest_examples,
        quality.rule_change_impact,
        orders.order_lifecycle_check,
        orders.payment_reconciliation,
        orders.daily_revenue,
        orders.product_return_rates,
    ],
)
def test_unused_payload_fields_are_pruned_from_scan(spark, sample_dir, plan, query):
    read_schemas = re.findall("ReadSchema: .*", plan(query(spark, sample_dir)))
    assert read_schemas
    assert not any(
        "notes" in schema or "card_details" in schema for schema in read_schemas
    )


def test_envelope_filters_are_pushed_down(spark, sample_dir, plan):
    pushed_filters = re.search(
        "PushedFilters: .*", plan(orders.payment_reconciliation(spark, sample_dir))
    )[0]
    assert "EqualTo(event_type,purchase)" in pushed_filters
    assert "IsNull(_rescued_data)" in pushed_filters


def test_route_checkpoint_tracks_only_own_and_shared_partitions(deployment, inbox):
    inbox.land(make_event("a"), make_event("b", "refund"), make_event("c", "gift"))
    deployment.refresh()
    file_log = (
        deployment.warehouse.table("silver_event_order").checkpoint / "sources/0/0"
    ).read_text()
    assert set(re.findall(r"route=(\w+)", file_log)) == {"silver_event_order", "shared"}
