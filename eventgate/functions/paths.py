"""Paths into nested rows, written like ``payload.order.products[].sku``.

``[]`` stands for every element of a list. A name that is empty or holds a dot, a bracket or a backtick is written
between backticks, so that two different fields never share a path. Names always match by exact case.
"""

from __future__ import annotations

import enum
import re
from collections.abc import Callable, Iterable, Iterator, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, AtomicType, DataType, StructType, VariantType

from eventgate.functions.sql import identifier, literal


class PathStep(enum.Enum):
    """A path step other than a field name."""

    EACH = "[]"


EACH = PathStep.EACH
Path = tuple[str | PathStep, ...]
# A value's zero-based index in each enclosing array, outermost first.
Positions = tuple[Column, ...]
LeafTransform = Callable[[Column, Positions], Column]

PLAIN_NAME = r"[^.\[\]`]+"
_QUOTED_NAME = r"`(?:[^`]|``)*`"


def parse_path(text: str) -> Path:
    """Parse a path string into its steps."""
    tokens = re.findall(rf"{_QUOTED_NAME}|\[\]|{PLAIN_NAME}", text)
    return tuple(EACH if token == EACH.value else _unquote(token) for token in tokens)


def _unquote(name: str) -> str:
    return name[1:-1].replace("``", "`") if name.startswith("`") else name


def format_field_name(name: str) -> str:
    """Format a field name for use in a path, quoting it if needed."""
    return name if re.fullmatch(PLAIN_NAME, name) else identifier(name)


def path_text(path: Path) -> str:
    """Format a path as a string; the inverse of :func:`parse_path`."""
    return "".join(
        EACH.value if step is EACH else f".{format_field_name(step)}" for step in path
    ).removeprefix(".")


def without_positions(path: Column) -> Column:
    """Strip array indices from a path, e.g. ``products[3].sku`` becomes ``products[].sku``."""
    return F.regexp_replace(path, r"\[[0-9]+\]", EACH.value)


def walk(data_type: DataType, parent: Path = ()) -> Iterator[tuple[Path, DataType]]:
    """Yield the path and type of every field and array element nested in ``data_type``, in pre-order."""
    if isinstance(data_type, StructType):
        children = [(field.name, field.dataType) for field in data_type]
    elif isinstance(data_type, ArrayType):
        children = [(EACH, data_type.elementType)]
    else:
        children = []
    for step, child in children:
        yield (*parent, step), child
        yield from walk(child, (*parent, step))


def leaf_types(data_type: DataType) -> dict[Path, DataType]:
    """Map each leaf path (neither a struct nor an array) to its type, in schema order."""
    return {
        path: field_type
        for path, field_type in walk(data_type)
        if not isinstance(field_type, (StructType, ArrayType))
    }


def type_at(data_type: DataType, path: Path) -> DataType | None:
    """Return the type at ``path``, or None if there is no such path."""
    return next(
        (field_type for candidate, field_type in walk(data_type) if candidate == path),
        None,
    )


def path_sql(path: Path) -> str:
    """Build the SQL for a path. Paths through arrays produce a flattened array with one entry per innermost element."""
    expr, inside_array = identifier(path[0]), False
    for step in path[1:]:
        if step is not EACH:
            expr = f"{expr}[{literal(step)}]"
        elif inside_array:
            expr = f"flatten(array_compact({expr}))"
        else:
            inside_array = True
    return expr


def value_at(path: Path) -> Column:
    """Return the column expression for a path; see :func:`path_sql`."""
    return F.expr(path_sql(path))


def values_at(path: Path) -> Column:
    """Select all of a row's values at ``path`` as an array, whether or not the path traverses an array."""
    return value_at(path) if EACH in path else F.array(value_at(path))


def path_value_pairs(paths: Iterable[Path], value_type: str = "string") -> Column:
    """Build an array of ``(path, value)`` structs for ``paths``, casting values to ``value_type`` and keeping nulls."""

    def entry_sql(path: Path, value_sql: str) -> str:
        return f"named_struct('path', {literal(path_text(path))}, 'value', CAST({value_sql} AS {value_type}))"

    def entries_sql(path: Path) -> str:
        if EACH in path:
            return f"coalesce(transform({path_sql(path)}, element -> {entry_sql(path, 'element')}), array())"
        return f"array({entry_sql(path, path_sql(path))})"

    empty_array_sql = (
        f"CAST(array() AS array<struct<path: string, value: {value_type}>>)"
    )
    return F.expr(f"concat({', '.join([empty_array_sql, *map(entries_sql, paths)])})")


def is_present(schema: StructType, path: Path) -> Column:
    """Check that a field outside any array is not null, scanning as little data as possible.

    A plain null check on a struct or array makes Spark scan all of its leaf columns. Referencing a single leaf enables
    nested column pruning, because Parquet records in each leaf which of its ancestors are null.
    """
    is_not_null = value_at(path).isNotNull()
    scalar_paths = [
        subpath
        for subpath, leaf_type in leaf_types(type_at(schema, path)).items()
        if isinstance(leaf_type, AtomicType)
        and not isinstance(leaf_type, VariantType)
        and EACH not in subpath[1:]
    ]
    if not scalar_paths:
        return is_not_null
    shortest_path = min(scalar_paths, key=len)
    leaf = value_at(path + shortest_path)
    return (
        leaf.isNotNull()
        if shortest_path[0] is EACH
        else F.coalesce(leaf == leaf, is_not_null)
    )


def rewrite(
    schema: StructType, transforms: Mapping[Path, LeafTransform]
) -> dict[str, Column]:
    """Apply ``transform(value, array_positions)`` at each path and return the affected top-level columns.

    Null structs, arrays and elements along a path stay null. Each struct is rebuilt once, because chaining
    ``withField`` calls on nested fields makes the query plan grow exponentially.
    """
    affected_columns = dict.fromkeys(path[0] for path in transforms)
    return {
        name: _apply_transforms(
            value_at((name,)),
            schema[name].dataType,
            _child_transforms(transforms, name),
            (),
        )
        for name in affected_columns
    }


def _apply_transforms(
    value: Column,
    data_type: DataType,
    transforms: Mapping[Path, LeafTransform],
    positions: Positions,
) -> Column:
    if not transforms:
        return value
    if () in transforms:
        return transforms[()](value, positions)
    if isinstance(data_type, ArrayType):
        element_type = data_type.elementType
        element_transforms = _child_transforms(transforms, EACH)
        return F.transform(
            value,
            lambda element, index: _apply_transforms(
                element, element_type, element_transforms, (*positions, index)
            ),
        )
    fields = (
        _apply_transforms(
            value[field.name],
            field.dataType,
            _child_transforms(transforms, field.name),
            positions,
        ).alias(field.name)
        for field in data_type
    )
    return F.when(value.isNotNull(), F.struct(*fields))


def _child_transforms(
    transforms: Mapping[Path, LeafTransform], step: str | PathStep
) -> dict[Path, LeafTransform]:
    return {
        path[1:]: transform for path, transform in transforms.items() if path[0] == step
    }
