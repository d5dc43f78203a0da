"""Tests for conforming JSON Lines to the contract, using a Python reference. All malformed lines are synthetic."""

import json
from dataclasses import replace

import pytest
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructType,
)

from eventgate.operators.conform import RECORD_COLUMN, conform_records
from eventgate.queries.datasets import read
from eventgate.queries.ingestion import ingest_json_stream
from eventgate.retail import CONTRACT
from eventgate.streaming.bronze import BRONZE_TABLE, Evolution
from eventgate.streaming.silver import BAD_TABLE
from tests.awkward import MALFORMED_JSON
from tests.building import column, dataset, get_nested_value, parse_strict_json
from tests.comparing import assert_same_rows

PYTHON_TYPES = {
    StringType: (str,),
    BooleanType: (bool,),
    LongType: (int,),
    DoubleType: (int, float),
}


def fit(value, data_type, mismatched_paths, path=""):
    """Conform a JSON value to ``data_type``, appending the paths of non-conforming values to ``mismatched_paths``."""
    if value is None:
        return None
    if isinstance(data_type, StructType) and isinstance(value, dict):
        mismatched_paths.extend(
            f"{path}.{key}"
            for key in value
            if key not in data_type.names and value[key] is not None
        )
        return {
            f.name: fit(
                value.get(f.name), f.dataType, mismatched_paths, f"{path}.{f.name}"
            )
            for f in data_type
        }
    if isinstance(data_type, ArrayType) and isinstance(value, list):
        return [
            fit(item, data_type.elementType, mismatched_paths, f"{path}[{index}]")
            for index, item in enumerate(value)
        ]
    if type(value) in PYTHON_TYPES.get(type(data_type), ()) and (
        data_type != LongType() or -(2**63) <= value < 2**63
    ):
        return float(value) if data_type == DoubleType() else value
    mismatched_paths.append(path)
    return None


def expected_ingestion_result(json_text):
    record = parse_strict_json(json_text)
    mismatched_paths = []
    if not isinstance(record, dict):
        record = {"_corrupt_record": json_text}
    return fit(record, CONTRACT, mismatched_paths), mismatched_paths


def conform_lines(spark, *lines):
    return conform_records(
        spark.createDataFrame([(line,) for line in lines], f"{RECORD_COLUMN} string"),
        CONTRACT,
    )


def test_json_stream_matches_python_reference(spark, data_dir):
    expected = []
    for line in dataset(data_dir, "feed_json_lines"):
        if line["json_text"].strip():
            row, mismatched_paths = expected_ingestion_result(line["json_text"])
            order = get_nested_value(row, "payload.order")
            quantities = [
                get_nested_value(product, "quantity")
                for product in get_nested_value(order, "products") or []
            ]
            non_null_quantities = [
                quantity for quantity in quantities if quantity is not None
            ]
            envelope = (
                row[name]
                for name in ("event_id", "event_timestamp", "event_type", "version")
            )
            order_values = (
                get_nested_value(order, "order_id"),
                get_nested_value(order, "totals.shipping_cost"),
                sum(non_null_quantities) if non_null_quantities else None,
            )
            expected.append(
                (
                    line["line_id"],
                    *envelope,
                    *order_values,
                    bool(mismatched_paths) or row["_rescued_data"] is not None,
                )
            )
    assert_same_rows(ingest_json_stream(spark, data_dir).collect(), expected)


def test_all_fields_and_rescued_paths_match_python_reference(spark, awkward_dir):
    lines_df = read(spark, awkward_dir, "feed_json_lines").selectExpr(
        "json_text", f"json_text AS {RECORD_COLUMN}"
    )
    for row in conform_records(lines_df, CONTRACT).collect():
        actual = row.asDict(recursive=True)
        expected, mismatched_paths = expected_ingestion_result(actual.pop("json_text"))
        if mismatched_paths:
            rescued_paths = json.loads(actual["_rescued_data"]).keys() - {
                "_rescued_data"
            }
            assert {"." + path.replace("`", "") for path in rescued_paths} == set(
                mismatched_paths
            ) - {"._rescued_data"}
            actual["_rescued_data"] = expected["_rescued_data"]
        assert actual == expected


def test_malformed_line_is_preserved_as_corrupt_record(spark):
    rescued_rows = (
        conform_lines(spark, *MALFORMED_JSON).select("_rescued_data").collect()
    )
    assert [json.loads(rescued_json) for (rescued_json,) in rescued_rows] == [
        {"_corrupt_record": line} for line in MALFORMED_JSON
    ]


@pytest.mark.parametrize("extra", [{}, {"campaign": "spring"}])
def test_large_strings_and_arrays_are_not_truncated(spark, extra):
    order = {"notes": 'a "b"\né' * 100_000, "products": [{"quantity": 1}] * 20_000}
    row = conform_lines(
        spark, json.dumps({"payload": {"order": order}, **extra})
    ).first()
    assert (row.payload.order.notes, len(row.payload.order.products)) == (
        order["notes"],
        20_000,
    )
    assert json.loads(row["_rescued_data"] or "{}") == extra


def test_deployment_processes_json_files_with_schema_evolution(deployment, inbox):
    valid_event = {
        "event_id": "a",
        "event_type": "order",
        "event_timestamp": "now",
        "payload": {"order": {}},
    }
    extended_event = {**valid_event, "event_id": "b", "pickup": {"slot": 3}}
    (inbox.folder / "lines.json").write_text(
        f"{json.dumps(valid_event)}\n\n{json.dumps(extended_event)}\nplain words\n"
    )
    evolving_deployment = replace(
        deployment, source_format="json", evolution=Evolution.ADD_NEW_COLUMNS
    )
    evolving_deployment.refresh_with_restarts()
    evolving_deployment.refresh()
    orders_df = evolving_deployment.warehouse.read("silver_event_order")
    assert sorted(orders_df.select("event_id", "pickup.slot").collect()) == [
        ("a", None),
        ("b", 3),
    ]
    assert column(evolving_deployment.warehouse.read(BAD_TABLE), "_rescued_data") == [
        '{"_corrupt_record":"plain words"}'
    ]
    assert evolving_deployment.warehouse.read(BRONZE_TABLE).count() == 3
