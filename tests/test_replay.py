"""Tests for repairing quarantined events and replaying them exactly once."""

import json

import pytest

from eventgate.operators.repair import (
    RESTORED_COLUMN,
    INTEGER_PATTERN,
    convert,
    rename,
    apply_repairs,
)
from tests.building import column, make_event, make_events_df

RENAMES = [rename("release", "version")]


@pytest.fixture
def quarantined(deployment, inbox):
    inbox.land(make_event("good"))
    inbox.land_as_is(
        make_event("renamed", release="2"), make_event("hopeless", None, release="3")
    )
    deployment.refresh()
    return deployment


def test_rescued_values_are_restored_at_original_array_indexes(spark):
    rescued = {
        f"payload.order.products[{index}].quantity": text
        for index, text in enumerate(["x", "2", "3", "4"])
    }
    df = make_events_df(
        spark,
        make_event(
            order={"products": [{}, {}, None, {"quantity": 9}]},
            _rescued_data=json.dumps(rescued),
        ),
    )
    row = apply_repairs(
        df, [convert("payload.order.products[].quantity", INTEGER_PATTERN)]
    ).first()
    assert [line and line.quantity for line in row.payload.order.products] == [
        None,
        2,
        None,
        9,
    ]
    assert row[RESTORED_COLUMN] == ["payload.order.products[1].quantity"]
    assert sorted(json.loads(row["_rescued_data"]).values()) == ["3", "4", "x"]


def test_rescued_data_is_unchanged_when_no_repair_applies(spark):
    rescued_values = [None, "", "{}", '{"release":', '{ "other" : 1 }']
    repaired_df = apply_repairs(
        make_events_df(
            spark, *(make_event(_rescued_data=text) for text in rescued_values)
        ),
        RENAMES,
    )
    assert [row["_rescued_data"] for row in repaired_df.collect()] == rescued_values


@pytest.mark.parametrize(
    "repairs",
    [
        [rename("a", "payload")],
        [rename("a", "payload.order.products[].sku")],
        RENAMES * 2,
    ],
)
def test_invalid_repairs_are_rejected(spark, repairs):
    with pytest.raises(ValueError):
        apply_repairs(make_events_df(spark, make_event()), repairs)
