"""Compare export file parsing with Python's standard JSON and CSV readers."""

import csv
import io
import json

import pytest

from eventgate.queries.exports import read_csv_records, read_json_records
from eventgate.sources import record_files
from tests.building import dataset, get_nested_value, parse_strict_json
from tests.comparing import assert_same_rows


def files_ending_in(data_dir, suffix):
    return [
        file
        for file in dataset(data_dir, "export_files")
        if file["file_name"].lower().endswith(suffix)
    ]


def of_kind(value, expected_type):
    if expected_type is float and type(value) is int:
        return float(value)
    return (
        value
        if type(value) is expected_type
        and (expected_type is not int or -(2**63) <= value < 2**63)
        else None
    )


def test_json_records_match_plain_python(spark, data_dir):
    field_types = dict.fromkeys(("order_id", "store_id", "status"), str)
    field_types |= {
        "line_count": int,
        "gift": bool,
        "totals.grand_total": float,
        "notes": str,
    }
    expected = []
    for file in files_ending_in(data_dir, ".json"):
        records = parse_strict_json(file["file_text"])
        if isinstance(records, list) and all(
            isinstance(record, dict) for record in records
        ):
            for record in records:
                expected.append(
                    (
                        file["file_id"],
                        *(
                            of_kind(get_nested_value(record, path), field_type)
                            for path, field_type in field_types.items()
                        ),
                    )
                )
    assert_same_rows(read_json_records(spark, data_dir).collect(), expected)


def test_csv_records_match_plain_python(spark, data_dir):
    columns = ("order_id", "store_id", "status", "grand_total", "notes")
    expected = []
    for file in files_ending_in(data_dir, ".csv"):
        buffer = io.StringIO(file["file_text"].lstrip("\r\n"), newline="")
        expected.extend(
            (file["file_id"], *map(record.get, columns))
            for record in csv.DictReader(buffer)
        )
    assert_same_rows(read_csv_records(spark, data_dir).collect(), expected)


@pytest.mark.parametrize("query", [read_json_records, read_csv_records])
def test_empty_input_returns_no_records(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_format_is_inferred_from_file_extension(spark, tmp_path):
    (tmp_path / "a.json").write_text(
        '[{"n": 1, "box": {"w": 2.5}}, {"tags": ["x"], "ok": true}]'
    )
    (tmp_path / "a.csv").write_text("x,y\n1,\n")
    (tmp_path / "b.csv").write_text('z,x\r\n"a,""b""\nc",2')
    json_df = record_files.load_records(spark, f"{tmp_path}/a.json")
    assert dict(json_df.dtypes) == {
        "box": "struct<w:double>",
        "n": "bigint",
        "ok": "boolean",
        "tags": "array<string>",
    }
    csv_df = record_files.load_records(spark, f"{tmp_path}/*.csv").select("x", "y", "z")
    assert sorted(csv_df.collect()) == [("1", "", None), ("2", None, 'a,"b"\nc')]
    with pytest.raises(ValueError, match="unsupported suffix"):
        record_files.load_records(spark, f"{tmp_path}/a.txt")


def test_special_json_keys_are_preserved_as_column_names(spark):
    record = dict.fromkeys(
        ["", "a.b", "a`b", "A`B", "OBJECT", "${env:HOME}", "_record", "_rescued_data"],
        1,
    )
    files_df = spark.createDataFrame(
        [("a.json", json.dumps([record]))], "file_name string, file_text string"
    )
    assert record_files.json_records(files_df).first().asDict() == record


def test_files_that_cannot_be_loaded_are_reported(spark):
    file_contents = {
        "a.JSON": "[]",
        "b.json": "[{}",
        "c.json": "[{}, 1]",
        "d.json.tmp": "[]",
        "e.csv": "",
    }
    files_df = spark.createDataFrame(
        file_contents.items(), "file_name string, file_text string"
    )
    assert dict(record_files.find_rejected_files(files_df).collect()) == {
        "b.json": record_files.NOT_A_JSON_ARRAY,
        "c.json": record_files.NOT_A_JSON_ARRAY,
        "d.json.tmp": record_files.UNSUPPORTED_SUFFIX,
    }


def test_long_csv_field_is_not_truncated(spark):
    notes = 'a,"b"\n' * 100_000
    escaped = notes.replace('"', '""')
    files_df = spark.createDataFrame(
        [("a.csv", f'notes\n"{escaped}"\n')], "file_name string, file_text string"
    )
    assert record_files.csv_records(files_df).collect() == [(notes,)]
