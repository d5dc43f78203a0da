"""Conform JSON values, whose types can vary from row to row, to a contract schema.

A value conforms if its JSON type is compatible with the expected type. JSON nulls and missing keys become null and do
not count as schema drift. Like their counterparts in :mod:`eventgate.operators.conform`, the functions that operate on
VARIANT values take and return SQL strings.
"""

from __future__ import annotations

import json
import re

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructType,
    VariantType,
)

from eventgate.functions import outsize_json
from eventgate.functions.outsize_json import JsonNumber
from eventgate.functions.paths import PLAIN_NAME, format_field_name
from eventgate.functions.sql import identifier, literal, type_ddl

# The VARIANT types accepted for each scalar type, as named by ``schema_of_variant``.
_ACCEPTED_VARIANT_TYPES = {
    StringType: ("STRING",),
    BooleanType: ("BOOLEAN",),
    LongType: ("BIGINT",),
    DoubleType: ("BIGINT", "DECIMAL", "DOUBLE"),
}

# Patterns for the common JSON literals of those types. Eighteen digits always fit in a bigint.
_INTEGER_PATTERN = r"-?(?:0|[1-9][0-9]{0,17})"
_LITERAL_PATTERNS = {
    StringType: r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"',
    BooleanType: "true|false",
    LongType: _INTEGER_PATTERN,
    DoubleType: rf"{_INTEGER_PATTERN}(?:\.[0-9]{{1,20}})?",
}
_WHITESPACE_PATTERN = r"[ \t\r\n]*+"


def build_conforming_pattern(contract: StructType) -> str:
    """Build a regex that matches only valid, conforming JSON objects, in one pass without backtracking.

    Matching text is safe to parse with ``from_json``, which is about ten times faster than checking each value but
    would silently coerce or drop mismatches. Text that does not match may still conform.
    """
    return rf"\A{_WHITESPACE_PATTERN}(?=\{{){_build_value_pattern(contract)}{_WHITESPACE_PATTERN}\z"


def _build_value_pattern(expected: DataType) -> str:
    if isinstance(expected, StructType):
        member_pattern = "|".join(
            f"{re.escape(json.dumps(field.name))}{_WHITESPACE_PATTERN}:{_WHITESPACE_PATTERN}{_build_value_pattern(field.dataType)}"
            for field in expected
        )
        return rf'(?:null|\{{{_WHITESPACE_PATTERN}(?:(?:{member_pattern}){_WHITESPACE_PATTERN}(?:,{_WHITESPACE_PATTERN}(?=")|(?=\}})))*+\}})'
    if isinstance(expected, ArrayType):
        element_pattern = _build_value_pattern(expected.elementType)
        return rf"(?:null|\[{_WHITESPACE_PATTERN}(?:{element_pattern}{_WHITESPACE_PATTERN}(?:,{_WHITESPACE_PATTERN}(?!\])|(?=\])))*+\])"
    return f"(?:null|{_LITERAL_PATTERNS.get(type(expected), 'null')})"


def conform_sql(value: str, expected: DataType) -> str:
    """Build SQL that conforms a JSON value to the expected type, replacing mismatches with null."""
    if isinstance(expected, StructType):
        fields = ", ".join(
            f"{literal(field.name)}, {conform_sql(f'members[{literal(field.name)}]', field.dataType)}"
            for field in expected
        )
        return _with_members(
            value, f"IF(members IS NULL, NULL, named_struct({fields}))"
        )
    if isinstance(expected, ArrayType):
        return f"transform(try_cast({value} AS array<variant>), element -> {conform_sql('element', expected.elementType)})"
    return f"IF({_matches_type_sql(value, expected)}, try_cast({value} AS {type_ddl(expected)}), NULL)"


def conform_fields_sql(value: str, expected: StructType) -> dict[str, str]:
    """Build a SQL expression for each field of the expected struct. All are null if ``value`` is not an object."""
    return {
        field.name: conform_sql(
            f"try_cast({value} AS struct<{identifier(field.name)}: variant>)[{literal(field.name)}]",
            field.dataType,
        )
        for field in expected
    }


def misfits(value: str, expected: DataType, path: str, depth: int = 0) -> str:
    """Build SQL for the array of (path, JSON value) mismatches in a JSON value."""
    value_mismatch = _single_mismatch_sql(value, path)
    if isinstance(expected, StructType):
        when_clauses = " ".join(
            f"WHEN {literal(field.name)} THEN "
            + misfits(
                "member.value",
                field.dataType,
                f"{path} || {literal('.' + format_field_name(field.name))}",
                depth,
            )
            for field in expected
        )
        unknown_field_mismatch = _single_mismatch_sql(
            "member.value", f"{path} || '.' || {_format_key_sql('member.key')}"
        )
        entries = f"map_entries(try_cast({value} AS map<string,variant>))"
        return f"coalesce(flatten(transform({entries}, member -> CASE member.key {when_clauses} ELSE {unknown_field_mismatch} END)), {value_mismatch})"
    if isinstance(expected, ArrayType):
        nested_sql = misfits(
            "element",
            expected.elementType,
            f"{path} || '[' || position_{depth} || ']'",
            depth + 1,
        )
        elements = f"try_cast({value} AS array<variant>)"
        return f"coalesce(flatten(transform({elements}, (element, position_{depth}) -> {nested_sql})), {value_mismatch})"
    return f"IF({_matches_type_sql(value, expected)}, array(), {value_mismatch})"


def cleaned(text: str, contract: StructType, rescue_column: str | None) -> str | None:
    """Conform a JSON object that Spark's parser rejects, moving its mismatches to the rescue column."""
    record, mismatches = outsize_json.loads(text), {}
    if not isinstance(record, dict):
        return None
    conformed = _conform_parsed_value(record, contract, "", mismatches)
    if mismatches and rescue_column:
        existing_data = (
            {}
            if conformed.get(rescue_column) is None
            else {rescue_column: conformed[rescue_column]}
        )
        conformed[rescue_column] = outsize_json.dumps(mismatches | existing_data)
    return outsize_json.dumps(conformed)


def _conform_parsed_value(
    value: object, expected: DataType | None, path: str, mismatches: dict[str, str]
) -> object:
    """Return a parsed value with mismatches replaced by null, recording their text in ``mismatches`` by path."""
    if isinstance(expected, StructType) and isinstance(value, dict):
        expected_types = {field.name: field.dataType for field in expected}
        conformed = {
            key: _conform_parsed_value(
                value[key],
                expected_types.get(key),
                f"{path}.{format_field_name(key)}",
                mismatches,
            )
            for key in value
        }
        return {
            key: field_value
            for key, field_value in conformed.items()
            if key in expected_types
        }
    if isinstance(expected, ArrayType) and isinstance(value, list):
        return [
            _conform_parsed_value(
                item, expected.elementType, f"{path}[{index}]", mismatches
            )
            for index, item in enumerate(value)
        ]
    if isinstance(expected, VariantType):
        return JsonNumber(outsize_json.reduced(outsize_json.dumps(value)))
    if isinstance(expected, DoubleType) and isinstance(value, JsonNumber):
        return outsize_json.round_to_double(value)
    is_long = (
        isinstance(value, JsonNumber)
        and re.fullmatch("-?[0-9]{1,19}", value)
        and -(2**63) <= int(value) < 2**63
    )
    inferred_type = (
        LongType if is_long else {str: StringType, bool: BooleanType}.get(type(value))
    )
    if value is None or type(expected) is inferred_type:
        return value
    mismatches[path[1:]] = (
        str(value) if isinstance(value, str) else outsize_json.dumps(value)
    )
    return None


def _with_members(value: str, body: str) -> str:
    """Build SQL that evaluates ``body`` with ``value`` cast once to the map ``members``, which is null for non-objects."""
    return f"transform(array(try_cast({value} AS map<string,variant>)), members -> {body})[0]"


def _matches_type_sql(value: str, expected: DataType) -> str:
    if isinstance(expected, VariantType):
        return f"NOT is_variant_null({value})"
    if type(expected) not in _ACCEPTED_VARIANT_TYPES:
        raise ValueError(
            f"JSON has no kind that corresponds to the type {expected.simpleString()}."
        )
    accepted_types = ", ".join(map(literal, _ACCEPTED_VARIANT_TYPES[type(expected)]))
    return f"substring_index(schema_of_variant({value}), '(', 1) IN ({accepted_types})"


def _single_mismatch_sql(value: str, path: str) -> str:
    """Build SQL for an array containing the value as a single mismatch, or an empty array if the value is null."""
    mismatch = f"array(named_struct('path', {path}, 'value', {value}))"
    return f"IF({value} IS NULL OR is_variant_null({value}), array(), {mismatch})"


def _format_key_sql(key: str) -> str:
    """Build SQL that formats a key the same way as :func:`eventgate.functions.paths.format_field_name`."""
    plain_name_pattern = literal(rf"\A{PLAIN_NAME}\z")
    return f"IF({key} RLIKE {plain_name_pattern}, {key}, '`' || replace({key}, '`', '``') || '`')"
