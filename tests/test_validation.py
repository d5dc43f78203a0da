"""Tests for required-field validation and named expectations."""

import pytest

from eventgate.operators import expectations
from eventgate.operators.validation import (
    DRIFT_REASON,
    ERROR_COLUMN,
    Rules,
    quarantine,
    split,
    with_validation_result,
)
from tests.building import column, make_event, make_events_df


def collect_validation_errors(df, rules=Rules()):
    return [
        row[ERROR_COLUMN]
        for row in with_validation_result(df, rules).select(ERROR_COLUMN).collect()
    ]


def test_required_fields_are_only_checked_for_nulls(spark):
    valid_events = [
        make_event(""),
        make_event(event_type=""),
        make_event(event_timestamp="soon"),
        make_event(payload={"order": {}}),
    ]
    assert (
        collect_validation_errors(
            make_events_df(spark, *valid_events, make_event(source=None))
        )
        == [None] * 5
    )


def test_last_failing_check_sets_error_reason(spark):
    cases = [
        (make_event(None), "event_id is null"),
        (make_event(None, None), "event_type is null"),
        (make_event(None, None, event_timestamp=None), "event_timestamp is null"),
        (make_event(None, payload={}), "payload.order is null"),
        (make_event(payload=None), "payload.order is null"),
        (make_event(_rescued_data=""), DRIFT_REASON),
        (make_event(None, payload=None, _rescued_data="{}"), DRIFT_REASON),
    ]
    assert collect_validation_errors(
        make_events_df(spark, *(row for row, _ in cases))
    ) == [reason for _, reason in cases]


def test_split_preserves_rows_and_schema(spark):
    df = make_events_df(
        spark,
        make_event("a"),
        make_event("a"),
        make_event("b", None),
        make_event("b", None),
    )
    valid_df, invalid_df = split(df)
    assert valid_df.schema == invalid_df.schema == df.schema
    assert (column(valid_df), column(invalid_df)) == (["a", "a"], ["b", "b"])
    assert quarantine(df).columns == [*df.columns, ERROR_COLUMN]


@pytest.mark.parametrize(
    "name", ["region", "Event_Id", "payload.order.region", "source.name"]
)
def test_missing_required_column_fails_all_rows_and_logs_warning(spark, caplog, name):
    valid_df, invalid_df = split(
        make_events_df(spark, make_event()), Rules(required_columns=[name])
    )
    assert (valid_df.count(), invalid_df.count()) == (0, 1)
    assert name in caplog.text


def test_rules_can_be_overridden_or_disabled_independently(spark):
    df = make_events_df(
        spark,
        make_event(None),
        make_event(payload={}),
        make_event(_rescued_data="x"),
        make_event(version="1"),
    )
    assert collect_validation_errors(df, Rules(required_paths=())) == [
        "event_id is null",
        None,
        DRIFT_REASON,
        None,
    ]
    assert collect_validation_errors(df, Rules(rescue_column="version"))[2:] == [
        None,
        DRIFT_REASON,
    ]
    assert split(df, Rules((), (), None))[0].count() == 4


def test_required_path_inside_array_is_rejected():
    with pytest.raises(ValueError, match="inside a list"):
        Rules(required_paths=["payload.order.products[].sku"])


def test_null_predicate_fails_expectation(spark):
    df = spark.createDataFrame([(1,), (-1,), (None,)], "n int")
    predicates = {"positive": "n > 0", "known": "n IS NOT NULL"}
    assert column(expectations.enforce(df, predicates), "n") == [1]
    assert expectations.count_expectation_results(df, predicates).collect() == [
        ("positive", 1, 2),
        ("known", 2, 1),
    ]


def test_observer_counts_results_without_dropping_rows(spark):
    observer = expectations.ExpectationObserver({"small": "id < 3"})
    assert len(observer.attach(spark.range(10)).collect()) == 10
    assert observer.tallies() == [("small", 3, 7)]
