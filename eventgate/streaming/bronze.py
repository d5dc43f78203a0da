"""Bronze ingestion: conform each landed record to the contract schema and append it to the bronze table."""

from __future__ import annotations

import enum
import hashlib
import itertools
import json
from collections.abc import Mapping

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StringType, StructType

from eventgate.functions.paths import parse_path, path_text
from eventgate.functions.schemas import (
    ChangeType,
    can_add_field,
    diff_schemas,
    add_fields,
    drop_columns,
)
from eventgate.operators.conform import RESCUE_COLUMN, conform_records, find_new_fields
from eventgate.operators.expectations import Expectations
from eventgate.operators.stacking import union
from eventgate.session import session_settings, map_concurrently
from eventgate.sources.columnar_files import describe_files
from eventgate.sources.landing import LandingBatch, LandingSource
from eventgate.sources.storage import HadoopPath
from eventgate.sources.warehouse import Table, Warehouse
from eventgate.streaming import damaged_files
from eventgate.streaming.flows import Flow, append_batch

BRONZE_TABLE = "bronze_raw_events"

_RETRY = "retry-"
# Files with schema drift may have names that differ only in case, nanosecond timestamps, or untyped columns.
_READ_ANY_FILE = {
    "spark.sql.caseSensitive": "true",
    "spark.sql.legacy.parquet.nanosAsLong": "true",
    "spark.sql.parquet.reader.respectUnknownTypeAnnotation.enabled": "true",
}


class Evolution(enum.StrEnum):
    """Schema evolution mode: how ingestion handles fields that are not in the contract."""

    RESCUE = "rescue"
    """Store new fields in the rescue column. The schema never changes and the run continues."""
    ADD_NEW_COLUMNS = "addNewColumns"
    """Add new fields to the schema and stop; the next run resumes with the evolved schema."""
    FAIL_ON_NEW_COLUMNS = "failOnNewColumns"
    """Fail every run until the new fields are added to the contract."""
    NONE = "none"
    """Drop new fields. Also drop values with mismatched types, which the other modes rescue."""


class NewFieldsError(Exception):
    """Raised when a batch has fields that are not in the contract, before any of the batch is written."""

    def __init__(self, fields: Mapping[str, DataType], hint: str) -> None:
        self.fields = dict(sorted(fields.items()))
        super().__init__(f"New fields: {', '.join(self.fields)}. {hint}")


def bronze_flow(
    landing: LandingSource,
    warehouse: Warehouse,
    contract: StructType,
    evolution: Evolution = Evolution.RESCUE,
    expectations: Expectations | None = None,
    rescue_column: str = RESCUE_COLUMN,
) -> Flow:
    """Build a flow that appends landed records to the bronze table without filtering or shuffling rows.

    A file with an unreadable footer or pages does not block other files. It contributes no rows and is recorded with
    its error in ``damaged_files`` until a retry ingests it.
    """
    table = warehouse.table(BRONZE_TABLE)
    if rescue_column != RESCUE_COLUMN:
        contract = drop_columns(contract, RESCUE_COLUMN)
    contract = _merge_stored_schema(
        add_fields(contract, {rescue_column: StringType()}), table
    )
    table.declare(
        StructType([*contract, *landing.metadata]),
        "Every landed event, with misfits in the rescue column.",
    )

    def conform_to_contract(
        df: DataFrame, rescue: bool = evolution is not Evolution.NONE
    ) -> DataFrame:
        return conform_records(df, contract, rescue=rescue, rescue_column=rescue_column)

    def ingest_batch(batch: LandingBatch, label: str) -> None:
        if evolution is Evolution.ADD_NEW_COLUMNS:
            _evolve_schema_and_stop(
                _collect_new_fields(batch.records, contract), contract, table
            )
        elif evolution is Evolution.FAIL_ON_NEW_COLUMNS and (
            fields := _collect_new_fields(batch.records, contract)
        ):
            raise NewFieldsError(fields, "Add them to the contract to resume.")
        is_retry = label.startswith(_RETRY)
        if not is_retry:
            damaged_files.record_damaged_files(warehouse, batch.damaged, label)
        if conformed_dfs := map_concurrently(
            warehouse.spark, conform_to_contract, batch.records
        ):
            append_batch(union(conformed_dfs), table, label, expectations, dated=True)
        elif not is_retry:
            with table.appending(label) as batch_dir:
                batch_dir.make_folder()

    def write_batch(batch_df: DataFrame, label: str) -> None:
        file_errors = {}
        while not table.holds(label):
            try:
                return ingest_batch(landing.unpack(batch_df, file_errors), label)
            except (Py4JJavaError, PySparkException) as error:
                attempt_errors = landing.blame(error, batch_df) if landing.blame else {}
                if attempt_errors.keys() <= file_errors.keys():
                    raise
                file_errors |= attempt_errors
        return None

    return Flow(
        table, landing.arrivals, write_batch, settings=_READ_ANY_FILE, short_tasks=True
    )


def retry_damaged_files(flow: Flow, at_once: bool = False) -> list[str]:
    """Ingest each damaged file that is now readable exactly once, and return the paths of the remaining files.

    Files from an interrupted batch are skipped because the next refresh replays that batch. Set ``at_once`` to retry
    files concurrently, unless the flow adds new fields to the schema: schema updates must run one at a time.
    """
    bronze = flow.table
    warehouse = flow.table.warehouse
    damaged_df = (
        damaged_files.table(warehouse).snapshot().select("path", "batch").sort("path")
    )
    can_retry = {
        path: bronze.holds(batch_label)
        for path, batch_label in damaged_df.toLocalIterator()
    }

    def retry(path: str) -> bool:
        label = _RETRY + hashlib.sha256(path.encode()).hexdigest()
        if can_retry[path] and HadoopPath(warehouse.spark, path).exists():
            flow.write(describe_files(warehouse.spark, [path]), label)
        return bronze.holds(label)

    with session_settings(warehouse.spark, flow.settings):
        results = (
            map_concurrently(warehouse.spark, retry, can_retry)
            if at_once
            else list(map(retry, can_retry))
        )
    recovered_paths = set(itertools.compress(can_retry, results))
    damaged_files.remove_entries(warehouse, recovered_paths)
    return [path for path in can_retry if path not in recovered_paths]


def _collect_new_fields(
    dfs: list[DataFrame], contract: StructType
) -> dict[str, DataType]:
    """Return a batch's new fields. If types conflict across files, the last is used and other values are rescued."""
    return {
        path: data_type
        for df in dfs
        for path, data_type in find_new_fields(df, contract).items()
    }


def _evolve_schema_and_stop(
    new_fields: Mapping[str, DataType], contract: StructType, table: Table
) -> None:
    """Add new fields to the stored schema and raise if any were added. Fields a table cannot store stay rescued."""
    added_fields = {}
    for path, data_type in new_fields.items():
        if can_add_field(contract, parse_path(path), data_type):
            contract = add_fields(contract, {path: data_type})
            added_fields[path] = data_type
    if added_fields:
        _save_schema(contract, table)
        raise NewFieldsError(
            added_fields, "They have joined the schema; run again to resume."
        )


def _merge_stored_schema(contract: StructType, table: Table) -> StructType:
    """Merge the stored schema into the contract. Reject type changes, which would make existing files unreadable."""
    stored_schema = _load_latest_schema(table)
    changes = list(diff_schemas(stored_schema, contract))
    if retyped_paths := [
        path_text(field.path) for field in changes if field.change is ChangeType.RETYPED
    ]:
        raise ValueError(
            f"The contract changes the type of {', '.join(retyped_paths)}, which needs a full rebuild."
        )
    contract = add_fields(
        contract,
        {path_text(d.path): d.actual for d in changes if d.change is ChangeType.NEW},
    )
    if contract != stored_schema:
        _save_schema(contract, table)
    return contract


def _load_latest_schema(table: Table) -> StructType:
    schema_dir = table.folder / "schemas"
    names = schema_dir.names()
    return (
        StructType.fromJson(json.loads((schema_dir / names[-1]).read_text()))
        if names
        else StructType()
    )


def _save_schema(schema: StructType, table: Table) -> None:
    schema_dir = table.folder / "schemas"
    (schema_dir / f"{len(schema_dir.names()):06d}.json").write_text(schema.json())
