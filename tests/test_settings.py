"""Deployment settings are applied to all tables and reports."""

import uuid
from dataclasses import replace
from datetime import date

import pytest

from eventgate.cli import main
from eventgate.operators.expectations import Enforced
from eventgate.operators.repair import rename
from eventgate.streaming.bronze import BRONZE_TABLE
from eventgate.streaming.silver import BAD_TABLE, GOOD_TABLE
from tests.building import column, make_event


def test_cli_applies_per_table_names_and_enforced_expectations(spark, inbox, tmp_path):
    inbox.land(
        make_event("a"),
        make_event("b", source="pos"),
        make_event("c", "refund", source="pos"),
    )
    schema = f"named_{uuid.uuid4().hex}"
    location_args = [
        "--catalog=spark_catalog",
        f"--schema={schema}",
        f"--landing={inbox.path}",
        f"--storage={tmp_path}/t",
    ]
    naming_args = [
        "--table-name",
        GOOD_TABLE,
        "accepted",
        "--event-table-prefix",
        "of_",
        "--event-types",
        "order",
        "refund",
    ]
    expectation_args = [
        "--expect-on",
        "silver_event_order",
        "online",
        "source = 'web'",
        "--enforce",
        "silver_event_order",
    ]
    main(["refresh", *location_args, *naming_args, *expectation_args])
    contents = [
        column(spark.table(f"{schema}.{name}"))
        for name in ("accepted", "of_order", "of_refund")
    ]
    assert contents == [["a", "b", "c"], ["a"], ["c"]]


@pytest.mark.parametrize("table", [BRONZE_TABLE, BAD_TABLE, "unknown"])
def test_enforcement_is_rejected_for_unsupported_tables(deployment, table):
    with pytest.raises(ValueError, match="cannot be set or enforced"):
        replace(deployment, enforced=[table])


def test_bronze_rejects_individually_enforced_expectation(deployment):
    with pytest.raises(ValueError, match="keeps every row"):
        replace(deployment, expectations={"online": Enforced("source = 'web'")})
