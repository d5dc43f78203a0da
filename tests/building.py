"""Test helpers for building small synthetic events and landing files."""

from __future__ import annotations

import json
import random
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType, TimestampNTZType

from eventgate.queries.datasets import HISTORY_CUTOFF
from eventgate.retail import CONTRACT
from eventgate.streaming.flows import BatchStoredCallback

EVENT_SCHEMA = StructType([*CONTRACT, StructField("landed_at", TimestampNTZType())])


def make_event(
    event_id: str | None = "e1",
    event_type: str | None = "order",
    order: dict | None = None,
    **columns,
) -> dict:
    """Return a valid default event with the given overrides applied."""
    return {
        "event_id": event_id,
        "event_timestamp": "2025-03-01T09:30:00Z",
        "event_type": event_type,
        "payload": {"order": {"order_id": "o1", **(order or {})}},
        "source": "web",
        "landed_at": datetime(2025, 3, 1, 10),
        **columns,
    }


def make_large_events(n_events: int) -> list[dict]:
    """Return valid events of about 10 kB each, even after compression."""
    rng = random.Random(0)
    return [
        make_event(str(i), order={"status": rng.randbytes(10_000).hex()})
        for i in range(n_events)
    ]


def make_events_df(spark: SparkSession, *events: dict) -> DataFrame:
    """Return events as a DataFrame with the contract schema."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(events), to_arrow_schema(EVENT_SCHEMA)), EVENT_SCHEMA
    )


def column(df: DataFrame, name: str = "event_id") -> list:
    """Return the values of a column in sorted order, nulls last."""
    return sorted(
        (value for (value,) in df.select(name).collect()),
        key=lambda value: (value is None, value),
    )


def dataset(data_dir: str, name: str = "retail_events") -> list[dict]:
    """Read a dataset without Spark."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def get_nested_value(value: object, path: str) -> object:
    """Return the value at a dotted path in nested dictionaries, or None if any level is missing."""
    for key in path.split("."):
        value = value.get(key) if isinstance(value, dict) else None
    return value


def parse_strict_json(text: str) -> object:
    """Parse JSON without Spark. Return None if the text is not valid JSON."""
    try:
        return json.loads(text, parse_constant=int)
    except ValueError:
        return None


def is_history(row: dict) -> bool:
    """Return whether a row landed before the history cutoff."""
    return row["landed_at"].date() < HISTORY_CUTOFF


def is_good(row: dict) -> bool:
    """Apply the default validation rules without Spark."""
    required_fields = ("event_id", "event_type", "event_timestamp", "payload.order")
    return row["_rescued_data"] is None and all(
        get_nested_value(row, path) is not None for path in required_fields
    )


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


def crash_after(table_name: str) -> BatchStoredCallback:
    """Return a callback that raises after a batch is stored in the table, before the checkpoint commit."""

    def crash(name: str, batch_id: int) -> None:
        if name == table_name:
            raise SimulatedCrash(f"Crashed after batch {batch_id} of {name}.")

    return crash


class LandingFolder:
    """A landing directory that tests write input files to."""

    def __init__(self, spark: SparkSession, folder: Path) -> None:
        self._spark = spark
        self.folder = folder
        self.path = str(folder)
        folder.mkdir()

    def land(self, *events: dict, name: str | None = None) -> Path:
        """Write a Parquet file with the contract schema."""
        return self._write(
            pa.Table.from_pylist(list(events), to_arrow_schema(EVENT_SCHEMA)), name
        )

    def land_as_is(self, *records: dict, name: str | None = None) -> Path:
        """Write a Parquet file with a schema inferred from the records."""
        return self._write(pa.Table.from_pylist(list(records)), name)

    def stream(self) -> DataFrame:
        """Read the files as a stream. They must have the contract schema."""
        return self._spark.readStream.schema(EVENT_SCHEMA).parquet(self.path)

    def _write(self, table: pa.Table, name: str | None) -> Path:
        target_path = self.folder / (
            name or f"part-{len(list(self.folder.iterdir()))}.parquet"
        )
        target_path.parent.mkdir(exist_ok=True)
        temp_path = self.folder / ".draft"
        pq.write_table(table, temp_path)
        return temp_path.rename(target_path)
