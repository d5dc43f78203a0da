"""Data profiling reports that inform schema contracts and validation rules."""

from __future__ import annotations

import itertools
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from eventgate.functions import outsize_json
from eventgate.functions.paths import (
    EACH,
    Path,
    is_present,
    leaf_types,
    parse_path,
    path_text,
    type_at,
    value_at,
    values_at,
    walk,
)
from eventgate.functions.sql import literal
from eventgate.operators.stacking import union_with_label

# JSON type name for each Python type the parser returns, except numbers.
_JSON_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    type(None): "null",
}
# Deeply nested records produce long paths, so limit the number of paths per output batch.
_PATHS_PER_BATCH = 1000


def profile_field_completeness(df: DataFrame) -> DataFrame:
    """Count nulls and empty strings for every leaf field.

    ``n_slots`` counts rows for fields outside arrays, and elements of the innermost array otherwise. Each array
    gets its own pruned scan and a map-side aggregation, so only one row of counts per task is shuffled.
    """
    by_array = defaultdict(dict)
    for path, data_type in leaf_types(df.schema).items():
        split_index = len(path) - path[::-1].index(EACH) if EACH in path else 0
        by_array[path[:split_index]][path[split_index:]] = isinstance(
            data_type, StringType
        )
    profiles = {
        path_text(prefix): _profile_leaf_fields(df, prefix, fields)
        for prefix, fields in by_array.items()
    }
    fill_rate = F.try_divide(F.col("n_slots") - F.col("n_null"), F.col("n_slots"))
    return (
        union_with_label(profiles, "list")
        .drop("list")
        .withColumn("filled_share", fill_rate)
    )


def find_required_field_candidates(
    df: DataFrame,
    root_path: str,
    by: str,
    is_history: Column,
    min_fill_rate: Fraction = Fraction(95, 100),
) -> DataFrame:
    """Find fields under ``root_path``, outside arrays, whose historical fill rate per group meets ``min_fill_rate``.

    The counts for non-historical rows show how many would be rejected if the field were required.
    """
    root = parse_path(root_path)
    paths = [
        path for path, _ in walk(type_at(df.schema, root), root) if EACH not in path
    ]
    null_counts = F.array(*(F.count_if(~is_present(df.schema, path)) for path in paths))
    nulls_by_path = F.map_from_arrays(
        F.lit([path_text(path) for path in paths]), null_counts
    )

    def sum_for_period(name: str, historical: bool) -> Column:
        return F.sum(
            F.when(F.col("is_history") == historical, F.col(name)).otherwise(0)
        )

    n_rows = F.col("n_history")
    meets_threshold = (
        n_rows - F.col("n_history_null")
    ) * min_fill_rate.denominator >= n_rows * min_fill_rate.numerator
    return (
        df.groupBy(by, is_history.alias("is_history"))
        .agg(F.count("*").alias("n_rows"), nulls_by_path.alias("nulls"))
        .select(by, "is_history", "n_rows", F.explode("nulls").alias("path", "n_null"))
        .groupBy(by, "path")
        .agg(
            sum_for_period("n_rows", historical=True).alias("n_history"),
            sum_for_period("n_null", historical=True).alias("n_history_null"),
            sum_for_period("n_rows", historical=False).alias("n_later"),
            sum_for_period("n_null", historical=False).alias("n_later_null"),
        )
        .filter((n_rows > 0) & meets_threshold)
    )


def count_dependency_violations(
    df: DataFrame, dependencies: Sequence[tuple[str, str]]
) -> DataFrame:
    """Count functional dependency violations. Both paths of a (key, field) pair must be in the same array, or in none.

    ``n_dissenting`` counts values that differ from the most frequent value for their key, which is the minimum number
    of changes needed for the dependency to hold. Pairs with a null key or value are ignored.
    """

    def key_value_pairs(index: int, key: str, field: str) -> Column:
        keys, values = (
            values_at(parse_path(path)).cast("array<string>") for path in (key, field)
        )
        return F.coalesce(
            F.zip_with(keys, values, lambda k, v: F.struct(F.lit(index), k, v)),
            F.array(),
        )

    pairs_type = "array<struct<number: int, key: string, value: string>>"
    all_pairs = F.concat(
        *(
            key_value_pairs(index, *pair).cast(pairs_type)
            for index, pair in enumerate(dependencies)
        )
    )
    key_path, field_path = (
        F.lit(list(paths))[F.col("number")] for paths in zip(*dependencies, strict=True)
    )
    return (
        df.select(F.inline(all_pairs))
        .dropna()
        .groupBy("number", "key", "value")
        .count()
        .groupBy("number", "key")
        .agg(
            F.sum("count").alias("n_values"),
            (F.sum("count") - F.max("count")).alias("n_dissenting"),
        )
        .groupBy(key_path.alias("key_path"), field_path.alias("field_path"))
        .agg(
            F.count("*").alias("n_keys"),
            F.count_if(F.col("n_dissenting") > 0).alias("n_conflicting_keys"),
            F.sum("n_values").alias("n_values"),
            F.sum("n_dissenting").alias("n_dissenting"),
        )
    )


def profile_json_paths(df: DataFrame, json_column: str) -> DataFrame:
    """Count values, and the lines containing them, per path and JSON type across a column's valid JSON objects.

    This runs in Python because no built-in function handles arbitrary nesting or distinguishes ``2.0`` from ``2``.
    Each Arrow batch is pre-aggregated within the task.
    """
    return (
        df.select(json_column)
        .dropna()
        .mapInArrow(
            _count_json_paths,
            "path string, kind string, n_values bigint, n_lines bigint",
        )
        .groupBy("path", "kind")
        .agg(F.sum("n_values").alias("n_values"), F.sum("n_lines").alias("n_lines"))
    )


def _profile_leaf_fields(
    df: DataFrame, array_path: Path, is_string_by_path: dict[Path, bool]
) -> DataFrame:
    """Profile leaf fields, given relative to an element of ``array_path``, or to the row if that path is empty."""
    element = F.explode(value_at(array_path)) if array_path else F.struct("*")
    count_exprs = []
    for path, is_string in is_string_by_path.items():
        leaf = "slot" + "".join(f"[{literal(name)}]" for name in path)
        n_empty = f"count_if({leaf} = '')" if is_string else "0L"
        count_exprs.append(
            f"{literal(path_text(array_path + path))}, count(*), count(*) - count({leaf}), {n_empty}"
        )
    stack_expr = f"stack({len(count_exprs)}, {', '.join(count_exprs)}) AS (path, n_slots, n_null, n_empty)"
    return df.select(element.alias("slot")).selectExpr(stack_expr)


def _count_json_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        value_counts, line_counts = Counter(), Counter()
        for line in batch.column(0).to_pylist():
            try:
                record = outsize_json.loads(line)
            except ValueError:
                continue
            if isinstance(record, dict):
                path_types = _extract_paths_and_types(record)
                value_counts.update(path_types)
                line_counts.update(set(path_types))
        for keys in itertools.batched(value_counts, _PATHS_PER_BATCH):
            yield pa.RecordBatch.from_pydict(
                {
                    "path": [
                        path.encode(errors="replace").decode() for path, _ in keys
                    ],
                    "kind": [json_type for _, json_type in keys],
                    "n_values": [value_counts[key] for key in keys],
                    "n_lines": [line_counts[key] for key in keys],
                }
            )


def _json_type_name(value: object) -> str:
    """Return a value's JSON type name. Numbers with a decimal point or an exponent are reported as ``decimal``."""
    return _JSON_TYPE_NAMES.get(type(value)) or (
        "integer" if value.removeprefix("-").isdigit() else "decimal"
    )


def _extract_paths_and_types(record: dict) -> list[tuple[str, str]]:
    path_types, stack = [], list(record.items())
    while stack:
        path, value = stack.pop()
        path_types.append((path, _json_type_name(value)))
        if isinstance(value, dict):
            stack.extend((f"{path}.{key}", child) for key, child in value.items())
        elif isinstance(value, list):
            stack.extend((f"{path}[]", element) for element in value)
    return path_types
