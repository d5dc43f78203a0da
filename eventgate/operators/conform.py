"""Conform rows to a contract schema and preserve non-conforming values in a rescue column.

Fields match by exact name at any depth. Missing fields become null and narrower numeric types are widened; neither
counts as schema drift. A non-null value in an unknown field, or of any other type, is a *mismatch*: it is never
coerced, its contract field is set to null, and it goes to the rescue column, a JSON object from path to original text::

    {"campaign":"spring","payload.order.products[0].quantity":"three"}

The two schemas are compared once to build a single projection, in which matching subtrees pass through unchanged.
The projection is generated as a SQL string because it is rebuilt for every schema of every micro-batch, and one JVM
call is much cheaper than one per field.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from eventgate.functions import outsize_json, variants
from eventgate.functions.paths import (
    EACH,
    Path,
    is_present,
    format_field_name,
    parse_path,
    path_text,
    type_at,
    without_positions,
)
from eventgate.functions.schemas import (
    ChangeType,
    diff_schemas,
    prune_schema,
    can_widen,
    add_fields,
)
from eventgate.functions.sql import identifier, literal, type_ddl
from eventgate.operators import conform_json
from eventgate.operators.discovery import collect_fields

RESCUE_COLUMN = "_rescued_data"
RECORD_COLUMN = "_record"
# The path used to rescue an entire record that is not an object.
CORRUPT_RECORD_COLUMN = "_corrupt_record"

_CLEAN_COLUMN = "_clean"
_PICKED_COLUMN = "_picked"
_UNLIMITED_STRING_OPTIONS = {"maxStringLen": str(2**31 - 1)}
# Strips the leading dot from a mismatch path. An empty path refers to the record itself.
_ROOT_RELATIVE_PATH_SQL = f"IF(path = '', '{CORRUPT_RECORD_COLUMN}', substr(path, 2))"


def conform(
    rows: DataFrame,
    contract: StructType,
    *,
    keep: Collection[str] = (),
    only: Collection[str] | None = None,
    rescue: bool = True,
    rescue_column: str = RESCUE_COLUMN,
) -> DataFrame:
    """Return ``rows`` with the contract's columns, followed by the ``keep`` columns, which never count as drift.

    With ``rescue=False``, mismatched values are dropped. Supports both batch and streaming DataFrames.

    Spark scans every field of a rebuilt struct if a query references it more than once. A query that only null-checks
    a few paths or reads a few scalars can list them in ``only``; mismatches are still rescued from the whole row.
    """
    return conform_records(
        pack_records(rows, keep),
        contract,
        only=only,
        rescue=rescue,
        rescue_column=rescue_column,
    )


def conform_paths(
    rows: DataFrame,
    contract: StructType,
    value_paths: Mapping[str, str],
    presence_paths: Mapping[str, str] | None = None,
) -> DataFrame:
    """Select paths from the conformed rows under the given aliases, plus the rescue column for the whole row.

    ``value_paths`` maps aliases to paths to read, with one level of nesting per array in the path. ``presence_paths``
    maps aliases to paths to null-check. Each path is resolved directly against the source, so Spark scans only those
    leaf fields and the ones that may contain drift.
    """
    schema = rows.schema
    projections = {
        name: F.expr(_conform_path_sql(None, schema, contract, parse_path(path)))
        for name, path in value_paths.items()
    }
    for name, path in (
        (name, parse_path(text)) for name, text in (presence_paths or {}).items()
    ):
        is_same_kind = type(type_at(schema, path)) is type(type_at(contract, path))
        conformed = F.expr(_conform_path_sql(None, schema, contract, path))
        projections[name] = (
            is_present(schema, path) if is_same_kind else conformed.isNotNull()
        )
    projected_df = rows.withColumn(
        _PICKED_COLUMN,
        F.struct(*(column.alias(name) for name, column in projections.items())),
    )
    return conform(projected_df, contract, keep=[_PICKED_COLUMN], only=[]).select(
        f"{_PICKED_COLUMN}.*", RESCUE_COLUMN
    )


def pack_records(rows: DataFrame, keep: Collection[str]) -> DataFrame:
    """Pack all columns except those in ``keep`` into the ``RECORD_COLUMN`` struct."""
    # Positional names disambiguate columns whose names differ only in case.
    positional_names = _with_positional_names(rows.schema).names
    aliases = dict(zip(rows.columns, positional_names, strict=True))
    fields = ", ".join(
        f"{literal(name)}, {column}"
        for name, column in aliases.items()
        if name not in keep
    )
    passthrough_cols = (f"{aliases[name]} AS {identifier(name)}" for name in keep)
    return rows.toDF(*positional_names).selectExpr(
        f"named_struct({fields}) AS {RECORD_COLUMN}", *passthrough_cols
    )


def conform_records(
    records_df: DataFrame,
    contract: StructType,
    *,
    only: Collection[str] | None = None,
    rescue: bool = True,
    rescue_column: str = RESCUE_COLUMN,
) -> DataFrame:
    """Replace ``RECORD_COLUMN``, which holds a struct, a VARIANT or a JSON string, with the contract's columns.

    Existing rescued data is preserved as is. If the record also has new mismatches, the existing data is stored
    alongside them under the rescue column's name.
    """
    contract = add_fields(contract, {format_field_name(rescue_column): StringType()})
    actual = records_df.schema[RECORD_COLUMN].dataType
    passthrough_cols = [
        identifier(name) for name in records_df.columns if name != RECORD_COLUMN
    ]
    if is_json_string := isinstance(actual, StringType):
        records_df, actual = (
            _parse_json_records(
                records_df, contract, rescue_column if rescue else None
            ),
            VariantType(),
        )

    output_schema = (
        contract
        if only is None
        else prune_schema(contract, [(rescue_column,), *map(parse_path, only)])
    )
    field_exprs = _conform_fields_sql(RECORD_COLUMN, actual, output_schema)
    if rescue and (
        mismatches := _mismatches_sql(RECORD_COLUMN, actual, contract, "''")
    ):
        field_exprs[rescue_column] = _rescued_data_sql(
            mismatches, field_exprs[rescue_column], rescue_column
        )
    if is_json_string:
        field_exprs = {
            name: f"IF({RECORD_COLUMN} IS NULL, {_CLEAN_COLUMN}[{literal(name)}], {expr})"
            for name, expr in field_exprs.items()
        }
    return records_df.selectExpr(
        *(f"{expr} AS {identifier(name)}" for name, expr in field_exprs.items()),
        *passthrough_cols,
    )


def find_new_fields(records_df: DataFrame, contract: StructType) -> dict[str, DataType]:
    """Return the types of the outermost ``RECORD_COLUMN`` fields that are not in the contract, keyed by path.

    Structs only need a schema comparison. JSON has no schema, so this runs a job to infer types from non-null values.
    """
    actual = records_df.schema[RECORD_COLUMN].dataType
    if isinstance(actual, StructType):
        return {
            path_text(d.path): d.actual
            for d in diff_schemas(actual, contract)
            if d.change is ChangeType.NEW
        }
    parsed_df = (
        _parse_json_records(records_df, contract, None)
        if isinstance(actual, StringType)
        else records_df
    )
    field_types_df = (
        parsed_df.select(
            F.inline(F.expr(conform_json.misfits(RECORD_COLUMN, contract, "''")))
        )
        .filter(F.col("path") != "")
        .groupBy(without_positions(F.expr(_ROOT_RELATIVE_PATH_SQL)))
        .agg(F.schema_of_variant_agg("value"))
    )
    return {
        path: variants.infer_column_type(variant_type)
        for path, variant_type in sorted(
            collect_fields(
                field_types_df, "The evolution mode rescue keeps any number of them."
            )
        )
        if type_at(contract, parse_path(path)) is None
    }


def parse_rescued_data(rescue_column: str = RESCUE_COLUMN) -> Column:
    """Parse the rescue column into a map from path to original text."""
    return F.from_json(F.col(identifier(rescue_column)), "map<string,string>")


def _parse_json_records(
    records_df: DataFrame, contract: StructType, rescue_column: str | None
) -> DataFrame:
    """Parse JSON that is known to conform into ``_CLEAN_COLUMN``, and the rest into a VARIANT ``RECORD_COLUMN``.

    Text that is not a single valid JSON object becomes a JSON string, which makes the whole record a mismatch. The
    Python UDF receives only records that may have exceeded Spark's parser limits, and conforms the valid ones. Batch
    input is checked for such records first, so a typical batch needs no Python workers.
    """
    text = F.col(RECORD_COLUMN)
    is_clean = F.col("_is_clean")
    parsed_object = F.when(
        text.rlike(r"\A\s*\{"), variants.parse_json(records_df.sparkSession, text)
    )
    may_exceed_limits = outsize_json.may_exceed_parser_limits(text)
    cleaned_json = F.lit(None).cast("string")
    if records_df.isStreaming or records_df.filter(may_exceed_limits).count():
        clean_record = partial(
            conform_json.cleaned, contract=contract, rescue_column=rescue_column
        )
        cleaned_json = outsize_json.apply_json_udf(
            clean_record,
            StringType(),
            F.when(may_exceed_limits & parsed_object.isNull(), text),
        )
    return (
        records_df.withColumn("_cleaned", cleaned_json)
        .withColumn(
            "_is_clean",
            F.col("_cleaned").isNotNull()
            | text.rlike(conform_json.build_conforming_pattern(contract)),
        )
        .withColumn(
            _CLEAN_COLUMN,
            F.when(
                is_clean,
                F.from_json(
                    F.coalesce("_cleaned", text), contract, _UNLIMITED_STRING_OPTIONS
                ),
            ),
        )
        .withColumn(
            RECORD_COLUMN,
            F.when(~is_clean, F.coalesce(parsed_object, text.cast("variant"))),
        )
    )


def _conform_sql(value: str, actual: DataType | None, expected: DataType) -> str:
    """Build SQL that conforms ``value`` to the expected type, replacing mismatches with null."""
    if actual is not None and type_ddl(actual) == type_ddl(expected):
        return value
    if isinstance(actual, VariantType):
        return conform_json.conform_sql(value, expected)
    if isinstance(actual, StructType) and isinstance(expected, StructType):
        fields = ", ".join(
            f"{literal(name)}, {sql}"
            for name, sql in _conform_fields_sql(value, actual, expected).items()
        )
        return f"IF({value} IS NULL, NULL, named_struct({fields}))"
    if isinstance(actual, ArrayType) and isinstance(expected, ArrayType):
        return f"transform({value}, element -> {_conform_sql('element', actual.elementType, expected.elementType)})"
    return f"CAST({value if can_widen(actual, expected) else 'NULL'} AS {type_ddl(expected)})"


def _conform_path_sql(
    value: str | None, actual: DataType | None, expected: DataType, path: Path
) -> str:
    """Build SQL for the conformed value at ``path`` within ``value``, or within the row if ``value`` is None."""
    if not path:
        return _conform_sql(value, actual, expected)
    if path[0] is not EACH:
        if not isinstance(actual, StructType) or path[0] not in actual.names:
            return _conform_path_sql("NULL", None, expected[path[0]].dataType, path[1:])
        field = _fields(value, actual)[path[0]][0] if value else identifier(path[0])
        return _conform_path_sql(
            field, actual[path[0]].dataType, expected[path[0]].dataType, path[1:]
        )
    if not isinstance(actual, ArrayType):
        value = _conform_sql("NULL", None, expected)
        actual = expected
    actual = actual.elementType
    expected = expected.elementType
    path = path[1:]
    # Nested column pruning applies to fields extracted directly from the array, but not to those accessed in a lambda.
    while path and isinstance(actual, StructType) and path[0] in actual.names:
        actual = actual[path[0]].dataType
        expected = expected[path[0]].dataType
        value = f"{value}[{literal(path[0])}]"
        path = path[1:]
    return f"transform({value}, element -> {_conform_path_sql('element', actual, expected, path)})"


def _conform_fields_sql(
    value: str, actual: DataType, expected: StructType
) -> dict[str, str]:
    """Build a SQL expression for each field of the expected struct."""
    if isinstance(actual, VariantType):
        return conform_json.conform_fields_sql(value, expected)
    actual_fields = _fields(value, actual) if isinstance(actual, StructType) else {}
    return {
        field.name: _conform_sql(
            *actual_fields.get(field.name, ("NULL", None)), field.dataType
        )
        for field in expected
    }


def _fields(value: str, struct: StructType) -> dict[str, tuple[str, DataType]]:
    """Return each struct field's SQL expression and type. Uses positional access if names differ only in case."""
    names = struct.names
    if len({name.lower() for name in names}) < len(names):
        value, names = (
            f"CAST({value} AS {type_ddl(_with_positional_names(struct))})",
            _with_positional_names(struct).names,
        )
    return {
        field.name: (f"{value}[{literal(names[index])}]", field.dataType)
        for index, field in enumerate(struct)
    }


def _with_positional_names(struct: StructType) -> StructType:
    return StructType(
        [StructField(f"_{index}", field.dataType) for index, field in enumerate(struct)]
    )


def _mismatches_sql(
    value: str, actual: DataType, expected: DataType | None, path: str, depth: int = 0
) -> str | None:
    """Build SQL for the array of (path, text) mismatches in ``value``, or return None if the types rule them out.

    ``path`` is also a SQL expression, since it depends on array indices. ``depth`` gives each nested array its own
    index variable.
    """
    if expected is not None and (
        type_ddl(actual) == type_ddl(expected) or can_widen(actual, expected)
    ):
        return None
    if isinstance(actual, VariantType) and expected is not None:
        return f"CAST({conform_json.misfits(value, expected, path, depth)} AS array<struct<path:string,value:string>>)"
    if isinstance(actual, StructType) and isinstance(expected, StructType):
        expected_types = {field.name: field.dataType for field in expected}
        mismatch_exprs = []
        for name, (field_value, field_type) in _fields(value, actual).items():
            field_path = f"{path} || {literal('.' + format_field_name(name))}"
            if nested_sql := _mismatches_sql(
                field_value, field_type, expected_types.get(name), field_path, depth
            ):
                mismatch_exprs.append(nested_sql)
        return f"concat({', '.join(mismatch_exprs)})" if mismatch_exprs else None
    if isinstance(actual, ArrayType) and isinstance(expected, ArrayType):
        element_path = f"{path} || '[' || position_{depth} || ']'"
        nested_sql = _mismatches_sql(
            "element", actual.elementType, expected.elementType, element_path, depth + 1
        )
        return (
            nested_sql
            and f"coalesce(flatten(transform({value}, (element, position_{depth}) -> {nested_sql})), array())"
        )
    return f"IF({value} IS NULL, array(), array(named_struct('path', {path}, 'value', {_cast_to_string_sql(value, actual)})))"


def _cast_to_string_sql(value: str, data_type: DataType) -> str:
    if isinstance(data_type, (StructType, ArrayType, MapType)):
        return f"to_json({value}, map('ignoreNullFields', 'true'))"
    if isinstance(data_type, BinaryType):
        return f"hex({value})"
    return f"CAST({value} AS string)"


def _rescued_data_sql(mismatches: str, existing_data: str, rescue_column: str) -> str:
    """Build SQL for the rescue column. A one-element array binds the mismatches to a name so they are evaluated once."""
    mismatch_map = f"transform_keys(map_from_entries(misfits), (path, text) -> {_ROOT_RELATIVE_PATH_SQL})"
    existing_map = f"IF({existing_data} IS NULL, map(), map({literal(rescue_column)}, {existing_data}))"
    rescued_json = f"IF(array_size(misfits) > 0, to_json(map_concat({mismatch_map}, {existing_map})), {existing_data})"
    return f"transform(array({mismatches}), misfits -> {rescued_json})[0]"
