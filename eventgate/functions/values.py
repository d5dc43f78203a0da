"""Column expression helpers for strings, numbers and whole rows."""

from __future__ import annotations

import string
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventgate.functions.sql import identifier

# Matches either a complete JSON string, which must be preserved, or the number -0.0.
_STRING_OR_NEGATIVE_ZERO = r'("(?:[^"\\]++|\\.)*+")|-(0\.0)(?![0-9])'
# JSON serialization truncates timestamps to milliseconds by default.
_MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def is_finite(number: Column) -> Column:
    """Check that a number is not null, NaN or infinite. Spark orders NaN above infinity."""
    return number.isNotNull() & (F.abs(number) < float("inf"))


def exact_sum(integers: Column) -> Column:
    """Sum the non-null integers in an array; return null if there are none or the sum overflows a bigint."""
    non_null_values = F.array_compact(integers)
    total = F.aggregate(
        non_null_values, F.lit(0).cast("decimal(38,0)"), lambda acc, value: acc + value
    )
    return F.when(F.array_size(non_null_values) > 0, total.try_cast("bigint"))


def fingerprint(columns: Iterable[str]) -> Column:
    """Hash the given columns to a 32-byte digest, so rows can be compared without shuffling their payloads.

    Null equals null, NaN equals NaN and -0.0 equals 0.0. Array order matters. Unlike Spark's built-in hash functions,
    this distinguishes a null struct from a struct of nulls, and a null array from an empty array.
    """

    def normalize_negative_zero(json_text: Column) -> Column:
        return F.when(
            json_text.contains("-0.0"),
            F.regexp_replace(json_text, _STRING_OR_NEGATIVE_ZERO, "$1$2"),
        ).otherwise(json_text)

    # Bind the JSON to a lambda variable via a single-element array so the row is serialized only once.
    json_text = F.transform(
        F.array(
            F.to_json(
                F.struct(*map(identifier, columns)), _MICROSECOND_TIMESTAMP_OPTIONS
            )
        ),
        normalize_negative_zero,
    )[0]
    return F.unhex(F.sha2(json_text, 256))
