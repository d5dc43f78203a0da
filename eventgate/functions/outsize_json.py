"""Strict fallback parser for the rare JSON that exceeds Spark's depth or length limits.

Spark rejects valid JSON with over 1,000 nesting levels, numbers over 1,000 digits or keys over 50,000 characters.
These helpers only receive input flagged by :func:`may_exceed_parser_limits`.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Conservative thresholds, safely below Spark's parser limits.
_MAX_DEPTH = 900
_MAX_DIGITS = 400
_MAX_KEY = 40_000
# Cap the nesting depth of reduced JSON so that a column type can be inferred from it.
_MAX_REDUCED_DEPTH = 16
_WHITESPACE = re.compile(r"[ \t\r\n]*")


class JsonNumber(str):
    """A JSON number stored as its original text."""


def may_exceed_parser_limits(text: Column) -> Column:
    """Cheaply check whether JSON text might exceed Spark's parser limits."""
    n_bytes = F.octet_length(text)
    n_open_brackets = n_bytes - F.octet_length(
        F.replace(F.replace(text, F.lit("[")), F.lit("{"))
    )
    return (
        (n_bytes > _MAX_KEY)
        | (n_open_brackets > _MAX_DEPTH)
        | text.rlike(f"[0-9]{{{_MAX_DIGITS}}}")
    )


def apply_json_udf(
    func: Callable[[str], object], return_type: DataType, text: Column
) -> Column:
    """Apply ``func`` to non-null strings as an Arrow UDF, returning null where it raises ``ValueError``."""

    def try_apply(value: bytes | None) -> object:
        try:
            return value and func(value.decode(errors="replace"))
        except ValueError:
            return None

    def apply_batch(batch: pa.Array) -> pa.Array:
        return pa.array(map(try_apply, batch.to_pylist()), to_arrow_type(return_type))

    return F.arrow_udf(apply_batch, return_type)(text.cast("binary"))


def loads(text: str) -> object:
    """Parse exactly one JSON value of any depth, representing numbers as ``JsonNumber``."""
    value, end = _parse_value(text, 0)
    _expect(text, end, "")
    return value


def dumps(value: object) -> str:
    """Serialize a parsed value of any depth to compact JSON."""
    parts, stack = [], [value]
    while stack:
        item = stack.pop()
        if isinstance(item, (dict, list)):
            is_object = isinstance(item, dict)
            keys = (
                [f"{json.dumps(key)}:" for key in item]
                if is_object
                else [""] * len(item)
            )
            parts.append("{" if is_object else "[")
            stack.append(JsonNumber("}" if is_object else "]"))
            for index, member in reversed(
                list(enumerate(item.values() if is_object else item))
            ):
                stack += [member, JsonNumber("," * bool(index) + keys[index])]
        else:
            parts.append(item if isinstance(item, JsonNumber) else json.dumps(item))
    return "".join(parts)


def reduced(text: str) -> str:
    """Rewrite JSON to fit Spark's parser limits: stringify deep subtrees, round long numbers and hash long keys."""
    return dumps(_reduce_value(loads(text), _MAX_REDUCED_DEPTH))


def iter_reduced_elements(text: str) -> Iterator[str]:
    """Yield each element of a JSON array, reducing only those that might exceed the parser limits."""
    position, delimiter = _expect(text, 0, "["), ","
    if text.startswith("]", position):
        position = _expect(text, position, "]")
        delimiter = "]"
    while delimiter == ",":
        value, end = _parse_value(text, position)
        is_shallow = (
            text.count("[", position, end) + text.count("{", position, end)
            <= _MAX_DEPTH // 4
        )
        is_within_limits = is_shallow and end - position <= _MAX_DIGITS
        yield (
            text[position:end]
            if is_within_limits
            else dumps(
                _reduce_value(value, _MAX_DEPTH if is_shallow else _MAX_REDUCED_DEPTH)
            )
        )
        delimiter = "," if text.startswith(",", end) else "]"
        position = _expect(text, end, delimiter)
    _expect(text, position, "")


def _reduce_value(value: object, remaining_depth: int) -> object:
    if isinstance(value, JsonNumber) and len(value) > _MAX_DIGITS:
        return round_to_double(value)
    if not isinstance(value, (dict, list)):
        return value
    if not remaining_depth:
        return dumps(value)
    if isinstance(value, list):
        return [_reduce_value(element, remaining_depth - 1) for element in value]
    return {
        _shorten_key(key): _reduce_value(member, remaining_depth - 1)
        for key, member in value.items()
    }


def round_to_double(number: JsonNumber) -> JsonNumber:
    """Return the shortest string representation of the nearest double."""
    return JsonNumber(repr(float(number)).replace("inf", "1e999"))


def _shorten_key(key: str) -> str:
    return (
        key
        if len(key) <= _MAX_KEY
        else key[:64] + hashlib.sha256(key.encode(errors="replace")).hexdigest()
    )


def _expect(text: str, position: int, token: str) -> int:
    """Consume ``token`` and surrounding whitespace and return the new position. An empty token means end of input."""
    position = _WHITESPACE.match(text, position).end()
    if text[position : position + 1] != token:
        raise ValueError(f"Expected {token!r} at {position}.")
    return _WHITESPACE.match(text, position + len(token)).end()


def _parse_value(text: str, position: int) -> tuple[object, int]:
    """Parse the value at ``position`` and return it with the position of the next token."""
    # NaN and Infinity are invalid JSON; parse_constant=int rejects them because the conversion fails.
    decoder = json.JSONDecoder(
        parse_int=JsonNumber, parse_float=JsonNumber, parse_constant=int
    )

    def scan(start: int) -> tuple[object, int]:
        value, end = decoder.raw_decode(text, start)
        return value, _WHITESPACE.match(text, end).end()

    position = _WHITESPACE.match(text, position).end()
    try:
        return scan(position)
    except RecursionError:
        return _parse_value_iteratively(text, position, scan)


def _parse_value_iteratively(
    text: str, position: int, scan: Callable[[int], tuple[object, int]]
) -> tuple[object, int]:
    """Parse nested objects and arrays with an explicit stack, delegating only keys and scalars to ``scan``."""
    stack = [root := []]
    while True:
        if isinstance(parent := stack[-1], dict):
            _expect(text, position, '"')
            key, position = scan(position)
            position = _expect(text, position, ":")
        else:
            key = len(parent)
            parent.append(None)
        if (token := text[position : position + 1]) in ("[", "{"):
            parent[key], position = [] if token == "[" else {}, _expect(
                text, position, token
            )
            stack.append(parent[key])
            if not text.startswith(("]", "}"), position):
                continue
        else:
            parent[key], position = scan(position)
        while len(stack) > 1 and not text.startswith(",", position):
            position = _expect(
                text, position, "}" if isinstance(stack.pop(), dict) else "]"
            )
        if len(stack) == 1:
            return root[0], position
        position = _expect(text, position, ",")
