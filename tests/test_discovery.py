"""Tests that schema discovery rejects high-cardinality field names (such as IDs) and suggests a usable workaround."""

import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventgate.operators.conform import (
    RECORD_COLUMN,
    RESCUE_COLUMN,
    conform_records,
    find_new_fields,
)
from eventgate.operators.discovery import MAX_FIELDS, TooManyFieldsError, collect_fields
from eventgate.sources.record_files import csv_records


def test_collects_all_fields_up_to_limit(spark):
    assert len(collect_fields(spark.range(MAX_FIELDS), "")) == MAX_FIELDS


def test_too_many_json_keys_fail_discovery_but_can_be_rescued(spark):
    contract = StructType.fromDDL("event_id string")
    lines_df = spark.range(MAX_FIELDS + 1).select(
        F.format_string('{"event_id":"e","k%d":1}', "id").alias(RECORD_COLUMN)
    )
    with pytest.raises(TooManyFieldsError, match="rescue"):
        find_new_fields(lines_df, contract)
    rescued_rows = conform_records(lines_df, contract).select(RESCUE_COLUMN).collect()
    assert (
        len(
            {
                key
                for (rescued_json,) in rescued_rows
                for key in json.loads(rescued_json)
            }
        )
        == MAX_FIELDS + 1
    )


def test_too_many_csv_headers_require_explicit_columns(spark):
    csv_text = F.format_string("status,k%d\nnew,1", "id")
    files_df = spark.range(MAX_FIELDS + 1).select(
        F.lit("a.csv").alias("file_name"), csv_text.alias("file_text")
    )
    with pytest.raises(TooManyFieldsError, match="Name the columns"):
        csv_records(files_df)
    assert (
        csv_records(files_df, ["status"]).filter("status = 'new'").count()
        == MAX_FIELDS + 1
    )
