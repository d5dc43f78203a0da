"""Schema comparison and evolution helpers."""

from __future__ import annotations

import enum
from collections.abc import Collection, Iterator, Mapping
from typing import NamedTuple

from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    NullType,
    ShortType,
    StructField,
    StructType,
)

from eventgate.functions.paths import EACH, Path, parse_path, path_text, type_at, walk

# Numeric type families, each ordered narrowest to widest. Widening within a family is lossless.
_NUMERIC_TYPE_FAMILIES = (
    (ByteType(), ShortType(), IntegerType(), LongType()),
    (FloatType(), DoubleType()),
)


class ChangeType(enum.StrEnum):
    """The ways in which a field can differ from the contract."""

    NEW = "new"
    MISSING = "missing"
    WIDENED = "widened"
    RETYPED = "retyped"


class FieldDiff(NamedTuple):
    """A field-level schema difference. ``expected`` or ``actual`` is None if that schema lacks the field."""

    path: Path
    change: ChangeType
    expected: DataType | None
    actual: DataType | None


def can_widen(actual: DataType, expected: DataType) -> bool:
    """Return whether ``actual`` is a narrower numeric type in the same family as ``expected``."""
    return any(
        expected in family and actual in family[: family.index(expected)]
        for family in _NUMERIC_TYPE_FAMILIES
    )


def diff_schemas(
    actual: DataType, expected: DataType, path: Path = ()
) -> Iterator[FieldDiff]:
    """Yield the outermost fields that differ between two types, ignoring field order and nullability."""
    if isinstance(actual, StructType) and isinstance(expected, StructType):
        for field in actual:
            if field.name in expected.names:
                yield from diff_schemas(
                    field.dataType, expected[field.name].dataType, (*path, field.name)
                )
            else:
                yield FieldDiff(
                    (*path, field.name), ChangeType.NEW, None, field.dataType
                )
        for field in expected:
            if field.name not in actual.names:
                yield FieldDiff(
                    (*path, field.name), ChangeType.MISSING, field.dataType, None
                )
    elif isinstance(actual, ArrayType) and isinstance(expected, ArrayType):
        yield from diff_schemas(actual.elementType, expected.elementType, (*path, EACH))
    elif actual.simpleString() != expected.simpleString():
        yield FieldDiff(
            path,
            ChangeType.WIDENED if can_widen(actual, expected) else ChangeType.RETYPED,
            expected,
            actual,
        )


def add_fields(schema: StructType, fields: Mapping[str, DataType]) -> StructType:
    """Return ``schema`` with each given field appended to its parent struct. Existing paths are skipped."""
    for path_str, data_type in fields.items():
        path = parse_path(path_str)
        if type_at(schema, path) is not None:
            continue
        if len(path) > 1 and not isinstance(type_at(schema, path[:-1]), StructType):
            raise ValueError(
                f"Cannot add {path_str}: its parent is not a struct of the schema."
            )
        if not can_add_field(schema, path, data_type):
            raise ValueError(
                f"Cannot add {path_str}: a table could not hold one of its names or types."
            )
        schema = _add_field(schema, path, data_type)
    return schema


def can_add_field(schema: StructType, path: Path, data_type: DataType) -> bool:
    """Return whether a field, including its nested fields, can be added to a table.

    Names must not collide case-insensitively with their siblings or contain ``${``, which triggers Spark SQL variable
    substitution. Types must not be ``NullType``, which writers infer for all-null columns.
    """
    new_fields = {path: data_type, **dict(walk(data_type, path))}
    new_names = {path_text(field_path).lower() for field_path in new_fields} - {
        path_text(field_path).lower() for field_path, _ in walk(schema)
    }
    return (
        len(new_names) == len(new_fields)
        and not any("${" in name for name in new_names)
        and NullType() not in new_fields.values()
    )


def _add_field(parent: DataType, path: Path, data_type: DataType) -> DataType:
    step, rest = path[0], path[1:]
    if step is EACH:
        return ArrayType(_add_field(parent.elementType, rest, data_type))
    if not rest:
        return StructType([*parent, StructField(step, data_type)])
    child = StructField(step, _add_field(parent[step].dataType, rest, data_type))
    return StructType([child if field.name == step else field for field in parent])


def prune_schema(schema: StructType, paths: Collection[Path]) -> StructType:
    """Prune ``schema`` to the fields needed to null-check ``paths``. Each struct keeps at least one field."""
    selected_fields = [
        field for field in schema if any(path[:1] == (field.name,) for path in paths)
    ]
    pruned_fields = []
    for field in selected_fields or schema.fields[:1]:
        subpaths = [path[1:] for path in paths if path[:1] == (field.name,)]
        is_struct = isinstance(field.dataType, StructType)
        pruned_fields.append(
            StructField(field.name, prune_schema(field.dataType, subpaths))
            if is_struct
            else field
        )
    return StructType(pruned_fields)


def drop_columns(schema: StructType, *names: str) -> StructType:
    """Return ``schema`` without the named top-level columns."""
    return StructType([field for field in schema if field.name not in names])
