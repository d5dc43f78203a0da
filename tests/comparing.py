"""Test helpers for comparing Spark results with DuckDB queries over the same datasets."""

from __future__ import annotations

import importlib
import math
import pkgutil
from pathlib import Path
from types import ModuleType

import duckdb
import pytest
from pyspark.sql import DataFrame

# Maps DuckDB type names to Spark type names.
_SPARK_TYPES = {
    "VARCHAR": "string",
    "BOOLEAN": "boolean",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def queries_with_sql(package: ModuleType) -> list:
    """Return pytest parameters that pair each ``_SQL`` constant in a package with the query of the same name."""
    module_infos = pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    modules = [importlib.import_module(info.name) for info in module_infos]
    return [
        pytest.param(
            getattr(module, name.removesuffix("_SQL").lower()),
            sql,
            id=name.removesuffix("_SQL").lower(),
        )
        for module in modules
        for name, sql in vars(module).items()
        if name.endswith("_SQL")
    ]


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each dataset."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the DuckDB result, ignoring row order."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        expected_types = [
            _SPARK_TYPES[str(duckdb_type)] for duckdb_type in expected.types
        ]
        assert actual_df.dtypes == list(
            zip(expected.columns, expected_types, strict=True)
        )
        assert_same_rows(actual_df.collect(), expected.fetchall())


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that two multisets of flat rows are equal. Doubles get a tolerance because summation order may differ."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key), strict=True
    ):
        if tuple(actual_row) != tuple(expected_row):
            assert tuple(actual_row) == tuple(map(_tolerant, expected_row))


def _tolerant(value: object) -> object:
    return (
        pytest.approx(value, rel=1e-9, abs=1e-9, nan_ok=True)
        if isinstance(value, float)
        else value
    )


def _sort_key(row: tuple) -> tuple:
    exact_key = ["double" if isinstance(value, float) else repr(value) for value in row]
    float_key = [
        (math.isnan(value), 0.0 if math.isnan(value) else value)
        for value in row
        if isinstance(value, float)
    ]
    return exact_key, float_key
