"""Route events by type. Types are matched exactly, without trimming or case folding.

The good records table is partitioned by route. Each route scans only its own partition and the shared partition, so
the table is read about once in total rather than once per route.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventgate.functions.sql import literal

TYPE_COLUMN = "event_type"
TABLE_PREFIX = "silver_event_"
PARTITION_COLUMN = "route"

_SHARED_PARTITION = "shared"
_SAFE_TYPE_PATTERN = "[a-z0-9_]{1,64}"
# Neither this nor TABLE_PREFIX is a prefix of the other, so safe and sanitized table names cannot collide.
_SANITIZED_TABLE_PREFIX = "silver_events_"


def event_table(event_type: str) -> str:
    """Return the table name for a configured event type."""
    if not re.fullmatch(_SAFE_TYPE_PATTERN, event_type):
        raise ValueError(
            f"A configured event type must match {_SAFE_TYPE_PATTERN}, unlike {event_type!r}."
        )
    return TABLE_PREFIX + event_type


def configured_route(event_types: Sequence[str]) -> Column:
    """Return a row's target table name, or null if its event type is not configured."""
    return F.when(
        F.col(TYPE_COLUMN).isin(list(event_types)),
        F.concat(F.lit(TABLE_PREFIX), TYPE_COLUMN),
    )


def route_table_name() -> Column:
    """Return a row's target table name for any event type string.

    Table names are case-insensitive and allow a limited character set, so an unsafe type is sanitized and given a hash
    suffix. The name depends only on the type, so it is stable across runs.
    """
    event_type = F.col(TYPE_COLUMN)
    slug = F.left(
        F.lower(F.regexp_replace(event_type, "[^A-Za-z0-9]+", "_")), F.lit(24)
    )
    sanitized = F.concat(
        F.lit(_SANITIZED_TABLE_PREFIX),
        slug,
        F.lit("_"),
        F.left(F.sha2(event_type, 256), F.lit(32)),
    )
    is_safe = event_type.rlike(rf"\A{_SAFE_TYPE_PATTERN}\z")
    return F.when(is_safe, F.concat(F.lit(TABLE_PREFIX), event_type)).otherwise(
        sanitized
    )


def route_partition(event_types: Sequence[str] | None) -> Column:
    """Return a row's partition value: one per listed type and a shared one for the rest. None means all types."""
    if event_types is None:
        return route_table_name()
    return F.coalesce(configured_route(event_types), F.lit(_SHARED_PARTITION))


def route_partition_glob(table_name: str) -> str:
    """Return a glob for the partition directories that may contain a route's events.

    The shared partition is included, so the result does not depend on which types were configured when the data was
    written.
    """
    return f"{PARTITION_COLUMN}={{{table_name},{_SHARED_PARTITION}}}"


def route_condition(event_type: str, table_name: str) -> str:
    """Build a SQL predicate for one type in the good records table, pruning files to :func:`route_partition_glob`."""
    partition = (
        f"regexp_extract(_metadata.file_path, '/{PARTITION_COLUMN}=([^/]+)/[^/]+$', 1)"
    )
    return f"{TYPE_COLUMN} = {literal(event_type)} AND {partition} IN ({literal(table_name)}, '{_SHARED_PARTITION}')"
