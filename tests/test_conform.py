"""Tests for conforming rows to the contract schema and rescuing mismatched values."""

import json

import pytest
from pyspark.sql.types import StructType

from eventgate.operators.conform import conform
from eventgate.queries.datasets import DRIFTING_FEEDS, read
from eventgate.retail import CONTRACT

BOX = {"n": 2, "w": None}


@pytest.fixture
def conformed(spark):
    """Return a function that conforms one row, given as a SQL select list, to a small contract."""
    contract = StructType.fromDDL(
        "id string, box struct<n: bigint, w: double>, lines array<struct<n: bigint>>"
    )

    def conform_row(columns, **options):
        row = (
            conform(spark.sql(f"SELECT {columns}"), contract, **options)
            .first()
            .asDict(recursive=True)
        )
        return {name: value for name, value in row.items() if value is not None}

    return conform_row


@pytest.mark.parametrize(
    ("columns", "expected"),
    [
        ("'a' AS id", {"id": "a"}),
        ("struct(0.5F AS w, 2S AS n) AS box", {"box": {"n": 2, "w": 0.5}}),
        ("CAST(NULL AS struct<n: int>) AS box", {}),
        ("struct(CAST(NULL AS string) AS n) AS box", {"box": {"n": None, "w": None}}),
        ("array(NULL, struct(1 AS n)) AS lines", {"lines": [None, {"n": 1}]}),
        ("CAST(array() AS array<struct<x: int>>) AS lines", {"lines": []}),
        ("CAST(NULL AS string) AS extra", {}),
    ],
)
def test_missing_reordered_and_narrower_fields_are_not_drift(
    conformed, columns, expected
):
    assert conformed(columns) == expected


@pytest.mark.parametrize(
    ("columns", "kept", "rescued"),
    [
        ("'' AS extra, false AS flag", {}, {"extra": "", "flag": "false"}),
        ("'a' AS ID", {}, {"ID": "a"}),
        (
            "'a' AS id, 'b' AS ID, struct(1 AS N, 2 AS n) AS box",
            {"id": "a", "box": BOX},
            {"ID": "b", "box.N": "1"},
        ),
        ("7 AS id", {}, {"id": "7"}),
        ("'x' AS box", {}, {"box": "x"}),
        (
            "struct(1.5D AS n, 2L AS w) AS box",
            {"box": {"n": None, "w": None}},
            {"box.n": "1.5", "box.w": "2"},
        ),
        (
            "array(NULL, struct('2' AS n)) AS lines",
            {"lines": [None, {"n": None}]},
            {"lines[1].n": "2"},
        ),
        ("array('a') AS lines", {"lines": [None]}, {"lines[0]": "a"}),
        (
            "struct('é' AS a, CAST(NULL AS int) AS b) AS extra",
            {},
            {"extra": '{"a":"é"}'},
        ),
        (
            "map('k', 1) AS m, X'00FF' AS b, 1.50BD AS d",
            {},
            {"m": '{"k":1}', "b": "00FF", "d": "1.50"},
        ),
        (
            "1 AS `box.n`, struct('2' AS n) AS box",
            {"box": {"n": None, "w": None}},
            {"`box.n`": "1", "box.n": "2"},
        ),
        (
            "1 AS extra, 'old' AS _rescued_data",
            {},
            {"extra": "1", "_rescued_data": "old"},
        ),
    ],
)
def test_mismatched_values_are_rescued_without_coercion(
    conformed, columns, kept, rescued
):
    row = conformed(columns)
    assert json.loads(row.pop("_rescued_data")) == rescued
    assert row == kept


def test_preserves_existing_rescued_data(conformed):
    assert conformed("'' AS _rescued_data, CAST(NULL AS int) AS extra") == {
        "_rescued_data": ""
    }


def test_rescue_can_be_disabled_or_use_custom_column(conformed):
    assert conformed("7 AS id, 1 AS extra", rescue=False) == {}
    assert conformed("7 AS id", rescue_column="odd") == {"odd": '{"id":"7"}'}


def test_path_projection_still_rescues_unselected_fields(conformed):
    row = conformed("7 AS id, struct(2 AS n, 0.5D AS w) AS box", only=["box.n"])
    assert row == {"box": {"n": 2}, "_rescued_data": '{"id":"7"}'}


def test_passthrough_columns_are_not_drift(conformed):
    assert conformed("'a' AS id, 7 AS batch", keep=["batch"]) == {"id": "a", "batch": 7}


@pytest.mark.parametrize("feed", DRIFTING_FEEDS)
def test_conform_produces_contract_schema_and_is_idempotent(spark, awkward_dir, feed):
    source_df = read(spark, awkward_dir, feed).drop("landed_at")
    conformed_df = conform(source_df, CONTRACT)
    assert conformed_df.schema.simpleString() == CONTRACT.simpleString()
    assert conformed_df.count() == source_df.count()
    assert repr(conform(conformed_df, CONTRACT).collect()) == repr(
        conformed_df.collect()
    )
