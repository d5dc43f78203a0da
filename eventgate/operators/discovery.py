"""Collect discovered field names to the driver, with a limit to avoid overloading the query planner."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row

MAX_FIELDS = 10_000


class TooManyFieldsError(ValueError):
    """Raised when the data has more fields than a table can support, for example when a producer uses IDs as keys."""


def collect_fields(fields_df: DataFrame, error_hint: str) -> list[Row]:
    """Collect a DataFrame with one row per field, or raise with ``error_hint`` if it exceeds ``MAX_FIELDS`` rows."""
    rows = fields_df.take(MAX_FIELDS + 1)
    if len(rows) > MAX_FIELDS:
        raise TooManyFieldsError(
            f"The data has more than {MAX_FIELDS} fields. {error_hint}"
        )
    return rows
