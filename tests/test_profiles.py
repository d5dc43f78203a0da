"""Compare feed data profiles with plain Python reference implementations."""

from collections import Counter, defaultdict

import pytest

from eventgate.functions.paths import EACH, leaf_types, path_text, walk
from eventgate.queries import drift, quality
from eventgate.retail import CONTRACT, EVENT_TYPES
from tests.building import (
    dataset,
    get_nested_value,
    is_good,
    is_history,
    parse_strict_json,
)
from tests.comparing import assert_same_rows


def explode_path(value, path):
    """Return the values at a path, one per element of the innermost array on that path."""
    if not path:
        return [value]
    if path[0] is EACH:
        return [
            leaf for element in value or [] for leaf in explode_path(element, path[1:])
        ]
    return explode_path(get_nested_value(value, path[0]), path[1:])


def json_values(value, path):
    json_types = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        int: "integer",
        float: "decimal",
    }
    yield path, json_types.get(type(value), "null")
    if isinstance(value, dict):
        for key, member in value.items():
            yield from json_values(member, f"{path}.{key}")
    elif isinstance(value, list):
        for element in value:
            yield from json_values(element, f"{path}[]")


def test_completeness_profile_covers_every_leaf_field(spark, data_dir):
    events, expected = dataset(data_dir), []
    for path in leaf_types(CONTRACT):
        values = [value for row in events for value in explode_path(row, path)]
        n_null = values.count(None)
        expected.append(
            (
                path_text(path),
                len(values),
                n_null,
                values.count(""),
                1 - n_null / len(values),
            )
        )
    assert_same_rows(
        drift.field_completeness_profile(spark, data_dir).collect(), expected
    )


def test_completeness_profile_lists_every_leaf_field_for_empty_input(spark, empty_dir):
    expected = [(path_text(path), 0, 0, 0, None) for path in leaf_types(CONTRACT)]
    assert_same_rows(
        drift.field_completeness_profile(spark, empty_dir).collect(), expected
    )


def test_suggests_rarely_null_fields_as_required(spark, data_dir):
    valid_events = list(filter(is_good, dataset(data_dir)))
    expected = []
    paths = [
        path_text(path)
        for path, _ in walk(CONTRACT)
        if len(path) > 2 and EACH not in path
    ]
    for event_type in EVENT_TYPES:
        history = [
            row
            for row in valid_events
            if row["event_type"] == event_type and is_history(row)
        ]
        holdout = [
            row
            for row in valid_events
            if row["event_type"] == event_type and not is_history(row)
        ]
        for path in paths:
            n_null, n_holdout_null = (
                sum(get_nested_value(row, path) is None for row in rows)
                for rows in (history, holdout)
            )
            if history and 20 * n_null <= len(history):
                expected.append(
                    (
                        event_type,
                        path,
                        len(history),
                        n_null,
                        len(holdout),
                        n_holdout_null,
                    )
                )
    assert_same_rows(drift.suggest_required_fields(spark, data_dir).collect(), expected)


def test_schema_discovery_counts_json_paths_and_types(spark, data_dir):
    n_values, n_lines = Counter(), Counter()
    for line in dataset(data_dir, "feed_json_lines"):
        if isinstance(record := parse_strict_json(line["json_text"]), dict):
            path_types = [
                entry
                for key, member in record.items()
                for entry in json_values(member, key)
            ]
            n_values.update(path_types)
            n_lines.update(set(path_types))
    expected = [(*entry, count, n_lines[entry]) for entry, count in n_values.items()]
    assert_same_rows(drift.json_schema_discovery(spark, data_dir).collect(), expected)


def test_reports_conflicting_fields_across_duplicate_events(spark, data_dir):
    rows_by_event_id = defaultdict(list)
    n_event_ids = Counter()
    n_sole_conflicts = Counter()
    for row in dataset(data_dir):
        rows_by_event_id[row["event_id"]].append(row)
    for rows in (
        rows
        for event_id, rows in rows_by_event_id.items()
        if event_id and len(rows) > 1
    ):
        paths = [
            path
            for path in leaf_types(CONTRACT)
            if len({repr(explode_path(row, path)) for row in rows}) > 1
        ]
        n_event_ids.update(paths)
        n_sole_conflicts.update(paths if len(paths) == 1 else [])
    expected = [
        (path_text(path), count, n_sole_conflicts[path])
        for path, count in n_event_ids.items()
    ]
    assert_same_rows(
        quality.conflicting_field_report(spark, data_dir).collect(), expected
    )


@pytest.fixture(scope="module")
def schema_changes(spark, sample_dir):
    changes = defaultdict(dict)
    for feed, path, *change in drift.schema_diff_report(spark, sample_dir).collect():
        changes[feed][path.removeprefix("payload.order.")] = tuple(change)
    return changes


def test_schema_diff_omits_feed_matching_contract(schema_changes):
    assert "retail_events" not in schema_changes


def test_schema_diff_omits_children_of_new_or_missing_fields(schema_changes):
    assert schema_changes["feed_extended"] == {
        "campaign": ("new", None, "string"),
        "gift": ("new", None, "boolean"),
        "customer.rewards": ("new", None, "struct"),
        "shipments[].packages[].fragile": ("new", None, "boolean"),
    }
    assert [
        path for path in schema_changes["feed_legacy"] if path.startswith("metadata")
    ] == ["metadata"]


def test_schema_diff_distinguishes_widening_from_type_changes_and_renames(
    schema_changes,
):
    retyped = schema_changes["feed_retyped"]
    renamed = schema_changes["feed_renamed"]
    assert retyped["products[].attributes.warranty_months"] == (
        "widened",
        "bigint",
        "int",
    )
    assert retyped["products[].attributes.tags"] == ("retyped", "array", "string")
    assert renamed["promotions[].Promo_Code"] == ("new", None, "string")
    assert renamed["promotions[].promo_code"] == ("missing", "string", None)
