"""Event times as ``timestamp_ntz`` values in UTC. All results are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600

# Accepted timestamp formats. The patterns check syntax; the cast validates the date, time and offset values.
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"
_UTC_TIMESTAMP_PATTERN = rf"\A{_DATE_PATTERN}T{_TIME_PATTERN}Z\z"
_OFFSET_TIMESTAMP_PATTERN = (
    rf"\A{_DATE_PATTERN}T{_TIME_PATTERN}[+-][0-9]{{2}}:[0-9]{{2}}\z"
)
_NAIVE_TIMESTAMP_PATTERN = rf"\A{_DATE_PATTERN} {_TIME_PATTERN}\z"
_EPOCH_MILLIS_PATTERN = r"\A[0-9]{13}\z"

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def parse_timestamp_strict(text: Column) -> Column:
    """Parse a real instant written exactly like ``2025-03-01T09:30:00Z``; null for any other text."""
    return F.when(text.rlike(_UTC_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def parse_timestamp_lenient(text: Column) -> Column:
    """Parse any of the four producer timestamp formats, ignoring surrounding spaces; return null otherwise.

    The formats are ``2025-03-01T09:30:00Z``, ``2025-03-01T11:30:00+02:00``, ``2025-03-01 09:30:00`` (assumed UTC) and
    13-digit epoch milliseconds.
    """
    text = F.trim(text)
    return (
        F.when(
            text.rlike(f"{_UTC_TIMESTAMP_PATTERN}|{_NAIVE_TIMESTAMP_PATTERN}"),
            text.try_cast("timestamp_ntz"),
        )
        .when(
            text.rlike(_OFFSET_TIMESTAMP_PATTERN),
            to_utc_ntz(text.try_cast("timestamp_ltz")),
        )
        .when(
            text.rlike(_EPOCH_MILLIS_PATTERN),
            to_utc_ntz(F.timestamp_millis(text.try_cast("bigint"))),
        )
    )


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a time-zone-aware timestamp to ``timestamp_ntz`` in UTC."""
    return F.expr(_EPOCH) + F.unix_micros(timestamp) * F.expr("INTERVAL 1 MICROSECOND")


def epoch_seconds(timestamp: Column) -> Column:
    """Return seconds since the Unix epoch, dropping the timestamp's fractional seconds."""
    return F.unix_date(timestamp.cast("date")).cast("bigint") * (
        24 * SECONDS_PER_HOUR
    ) + (
        F.hour(timestamp) * SECONDS_PER_HOUR
        + F.minute(timestamp) * 60
        + F.second(timestamp)
    )


def period_index(timestamp: Column, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing ``timestamp``. Period 0 starts at the Unix epoch."""
    return F.floor(epoch_seconds(timestamp) / period_seconds)


def period_start(index: Column, period_seconds: int) -> Column:
    """Return the start timestamp of a period identified by :func:`period_index`."""
    return F.expr(_EPOCH) + index * F.expr(f"INTERVAL {period_seconds} SECONDS")
