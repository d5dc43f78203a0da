"""Valid JSON that exceeds Spark's parser limits is read without data loss. All unusual and malformed inputs are synthetic."""

import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventgate.functions import outsize_json
from eventgate.operators.conform import RECORD_COLUMN, conform_records
from eventgate.operators.repair import rename, apply_repairs
from eventgate.reports.drift import count_rescued_keys
from eventgate.reports.profiles import profile_json_paths
from eventgate.retail import CONTRACT
from eventgate.sources import record_files
from tests.building import column, make_event, make_events_df

# Pairs of object key and raw JSON value.
OVERSIZED_MEMBERS = [
    ("deep", "[" * 1100 + "]" * 1100),
    ("digits", "7" * 1100),
    ("k" * 60_000, "true"),
]


def with_member(key, value, **fields):
    return f'{json.dumps(fields)[:-1]}, "{key}": {value}}}'


@settings(max_examples=30, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [*"[]{},: 1", '"a"', '"a":', "null", '{"a":[1, 2.0],"a":{}}', "NaN"]
        ),
        max_size=5,
    )
)
def test_deeply_nested_json_is_parsed_as_strictly_as_shallow_json(tokens):
    def round_trip(depth):
        try:
            return outsize_json.dumps(
                outsize_json.loads('{"k":' * depth + "".join(tokens) + "}" * depth)
            )
        except ValueError:
            return None

    shallow_json = round_trip(6)
    assert round_trip(20_006) == (
        shallow_json and '{"k":' * 20_000 + shallow_json + "}" * 20_000
    )


def test_oversized_lines_keep_conforming_fields_and_rescue_mismatches_intact(spark):
    payload = {
        "order": {
            "totals": {"subtotal": 2},
            "products": [{"quantity": 3}, {"quantity": 1.0}],
        }
    }
    lines = [
        with_member(*member, event_id="e", payload=payload, _rescued_data="earlier")
        for member in OVERSIZED_MEMBERS
    ]
    lines_df = spark.createDataFrame(
        [(line,) for line in [*lines, lines[0][:-1]]], f"{RECORD_COLUMN} string"
    )
    *valid_rows, truncated_row = conform_records(lines_df, CONTRACT).collect()
    for row, member in zip(valid_rows, OVERSIZED_MEMBERS, strict=True):
        assert (
            row.event_id,
            row.payload.order.totals.subtotal,
            row.payload.order.products[0].quantity,
        ) == ("e", 2, 3)
        other_rescued = {
            "payload.order.products[1].quantity": "1.0",
            "_rescued_data": "earlier",
        }
        assert json.loads(row["_rescued_data"]) == dict([member]) | other_rescued
    assert json.loads(truncated_row["_rescued_data"]) == {
        "_corrupt_record": lines[0][:-1]
    }


def test_parses_line_with_multi_megabyte_string(spark):
    line = F.concat(
        F.lit('{"source": "'),
        F.repeat(F.lit("x"), 21_000_000),
        F.col("id"),
        F.lit('"}'),
    )
    conformed_df = conform_records(
        spark.range(1).select(line.alias(RECORD_COLUMN)), CONTRACT
    )
    assert conformed_df.select(F.length("source"), "_rescued_data").collect() == [
        (21_000_001, None)
    ]


def test_exports_with_oversized_members_keep_all_records(spark):
    texts = [
        f' [{with_member(*member, n=1)} , {{"n": 2}}] ' for member in OVERSIZED_MEMBERS
    ]
    rows = [
        *(("a.json", text) for text in texts),
        ("cut.json", texts[0][:-2]),
        ("more.json", f"{texts[1]}[]"),
    ]
    files_df = record_files.parse_json_files(
        spark.createDataFrame(rows, "file_name string, file_text string")
    )
    assert column(record_files.json_records(files_df), "n") == [1, 1, 1, 2, 2, 2]
    assert record_files.json_records(files_df, columns=["n", "absent"]).dtypes == [
        ("n", "bigint")
    ]
    assert column(record_files.find_rejected_files(files_df), "file_name") == [
        "cut.json",
        "more.json",
    ]


def test_reads_export_exceeding_variant_size_limit(spark):
    records = F.repeat(
        F.format_string(f'{{"n": %d, "notes": "{"x" * 10_000}"}},', "id"), 14_000
    )
    text = F.concat(F.lit("["), records, F.lit("{}]"))
    files_df = spark.range(1).select(
        F.lit("a.json").alias("file_name"), text.alias("file_text")
    )
    assert record_files.json_records(files_df).agg(
        F.count("*"), F.sum(F.length("notes"))
    ).first() == (14_001, 140_000_000)


def test_schema_discovery_handles_deep_nesting(spark):
    lines_df = spark.createDataFrame(
        [(with_member("a", "[" * 11_000 + "]" * 11_000, top=2.0),)], "text string"
    )
    assert dict(
        profile_json_paths(lines_df, "text").groupBy("kind").count().collect()
    ) == {"array": 11_000, "decimal": 1}


def test_oversized_rescued_data_is_reported_and_repaired(spark):
    events_df = make_events_df(
        spark, make_event(_rescued_data=with_member(*OVERSIZED_MEMBERS[0], release="2"))
    )
    assert column(count_rescued_keys(events_df), "path") == ["deep", "release"]
    assert column(
        apply_repairs(events_df, [rename("release", "version")]), "version"
    ) == ["2"]
