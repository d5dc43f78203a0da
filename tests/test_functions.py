"""Tests for the field path, schema, SQL quoting, timestamp and fingerprint helpers."""

import math
from datetime import datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructType

from eventgate.functions.paths import (
    EACH,
    is_present,
    leaf_types,
    parse_path,
    path_text,
    type_at,
)
from eventgate.functions.schemas import diff_schemas, add_fields
from eventgate.functions.sql import literal
from eventgate.functions.times import parse_timestamp_lenient, parse_timestamp_strict
from eventgate.functions.values import exact_sum, fingerprint
from eventgate.retail import CONTRACT, CONTRACT_DDL
from tests.awkward import EDGE_CASE_EVENT_TYPES, EDGE_CASE_STRINGS
from tests.building import make_event, make_events_df


@given(st.text(), st.lists(st.text() | st.just(EACH), max_size=4))
def test_path_round_trips_through_text(root, segments):
    assert parse_path(path_text((root, *segments))) == (root, *segments)


def test_contract_has_92_leaf_fields_and_matches_ddl(spark):
    assert len(leaf_types(CONTRACT)) == 92
    assert StructType.fromDDL(CONTRACT_DDL) == CONTRACT


def test_diff_schemas_reports_only_outermost_changed_field(spark):
    expected = StructType.fromDDL(
        "id bigint, gone struct<a: int>, lines array<struct<n: bigint, w: double>>, t string"
    )
    actual = StructType.fromDDL(
        "t string, lines array<struct<w: float, n: double>>, ID struct<b: int>, id int"
    )
    assert {
        path_text(diff.path): diff.change for diff in diff_schemas(actual, expected)
    } == {
        "id": "widened",
        "ID": "new",
        "gone": "missing",
        "lines[].n": "retyped",
        "lines[].w": "widened",
    }


def test_add_fields_supports_nested_arrays():
    path = "payload.order.shipments[].packages[].fragile"
    assert (
        type_at(add_fields(CONTRACT, {path: BooleanType()}), parse_path(path))
        == BooleanType()
    )
    assert type_at(CONTRACT, parse_path(path)) is None


@pytest.mark.parametrize(
    "path", ["Event_Id", "source.name", "payload.nothing.name", "${env:HOME}"]
)
def test_add_fields_rejects_invalid_table_fields(path):
    with pytest.raises(ValueError, match="Cannot add"):
        add_fields(CONTRACT, {path: StringType()})


def test_sql_literals_round_trip(spark):
    values = [
        *EDGE_CASE_STRINGS,
        *EDGE_CASE_EVENT_TYPES,
        "\\u0041",
        "'; DROP TABLE x; --",
    ]
    assert (
        list(spark.sql(f"SELECT {', '.join(map(literal, values))}").first()) == values
    )


@pytest.mark.parametrize(
    ("text", "is_strict", "expected"),
    [
        ("2025-03-09T02:30:00Z", True, datetime(2025, 3, 9, 2, 30)),
        (" 2025-03-01T09:30:00Z ", False, datetime(2025, 3, 1, 9, 30)),
        ("2025-03-01T01:30:00+02:00", False, datetime(2025, 2, 28, 23, 30)),
        ("2025-03-09 02:30:00", False, datetime(2025, 3, 9, 2, 30)),
        ("1741487400123", False, datetime(2025, 3, 9, 2, 30, 0, 123000)),
        ("2025-02-30T10:00:00Z", False, None),
        ("2025-03-01T09:30:00+18:01", False, None),
        ("2025-03-01T09:30:00Z\n", False, None),
    ],
)
def test_timestamps_are_parsed_to_utc(spark, text, is_strict, expected):
    strict_ts, lenient_ts = (
        spark.range(1)
        .select(
            parse_timestamp_strict(F.lit(text)), parse_timestamp_lenient(F.lit(text))
        )
        .first()
    )
    assert (strict_ts, lenient_ts) == (expected if is_strict else None, expected)


def test_exact_sum_handles_intermediate_overflow(spark):
    max_long = 2**63 - 1
    arrays_df = spark.createDataFrame(
        [([max_long, 1, -2],), ([max_long, 1],), ([None],), (None,)],
        "numbers array<bigint>",
    )
    assert [
        total for (total,) in arrays_df.select(exact_sum(F.col("numbers"))).collect()
    ] == [max_long - 1, None, None, None]


def test_fingerprint_distinguishes_null_from_empty_and_normalizes_negative_zero(spark):
    def collect_digests(*orders):
        events_df = make_events_df(
            spark, *(make_event(order=order) for order in orders)
        )
        return {
            bytes(digest)
            for (digest,) in events_df.select(fingerprint(CONTRACT.names)).collect()
        }

    product_lists = [
        None,
        [],
        [None],
        [{}],
        [{"sku": "a"}, {"sku": "b"}],
        [{"sku": "b"}, {"sku": "a"}],
        [{"name": "a"}],
    ]
    assert (
        len(
            collect_digests(
                {"totals": {}}, *({"products": products} for products in product_lists)
            )
        )
        == len(product_lists) + 1
    )
    assert (
        len(
            collect_digests(
                *(
                    {"totals": {"subtotal": subtotal}}
                    for subtotal in (0.0, -0.0, math.nan, -math.nan)
                )
            )
        )
        == 2
    )
    assert (
        len(
            collect_digests(
                *({"totals": {"subtotal": subtotal}} for subtotal in (0.05, -0.05))
            )
        )
        == 2
    )
    assert len(collect_digests({"notes": '\\":-0.0,'}, {"notes": '\\":0.0,'})) == 2


def test_is_present_is_true_for_struct_of_nulls_and_empty_array(spark):
    events_df = make_events_df(
        spark,
        make_event(order={"totals": {}, "products": []}),
        make_event(),
        make_event(payload=None),
    )
    presence_checks = [
        is_present(events_df.schema, parse_path(f"payload.order.{name}"))
        for name in ("totals", "products")
    ]
    assert events_df.select(*presence_checks).collect() == [
        (True, True),
        (False, False),
        (False, False),
    ]
