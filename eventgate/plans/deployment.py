"""The pipeline refresh: ingest landing files, then validate and route their events.

::

    landing --> bronze_raw_events --+--> silver_good_records --> silver_event_<type>, one per configured type
                                    '--> silver_bad_records

Each table has its own streaming query and checkpoint, so tables can be refreshed, added and resumed independently.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from eventgate.operators.expectations import Expectations, enforce_all, filter_enforced
from eventgate.operators.routing import event_table
from eventgate.operators.validation import DEFAULT_RULES, Rules
from eventgate.retail import CONTRACT, EVENT_TYPES, build_envelope_expectations
from eventgate.sources.landing import LANDING_FORMATS, MAX_FILES_PER_BATCH
from eventgate.sources.warehouse import Warehouse
from eventgate.streaming import expectation_log
from eventgate.streaming.bronze import (
    BRONZE_TABLE,
    Evolution,
    NewFieldsError,
    bronze_flow,
    retry_damaged_files,
)
from eventgate.streaming.flows import Flow, BatchStoredCallback, RunningFlows
from eventgate.streaming.silver import (
    BAD_TABLE,
    GOOD_TABLE,
    ROUTES_TABLE,
    bad_flow,
    good_flow,
    route_discovery_flow,
    route_flow,
)

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Deployment:
    """A pipeline's landing directory, target warehouse and configuration.

    All state is stored in the warehouse. To change a setting between runs, create a new deployment on the same
    warehouse, for example with ``dataclasses.replace``.

    Nonconforming values go to the rescue column set in ``rules``. ``expectations`` defaults to the envelope
    expectations and is tracked for every table except the quarantine table; ``table_expectations`` adds per-table
    expectations. A table drops rows that fail an expectation whose SQL is marked ``Enforced``, and a table listed in
    ``enforced`` drops rows that fail any expectation. Dropped rows remain in the upstream table. Bronze enforces no
    expectations because it must retain every row.
    """

    warehouse: Warehouse
    landing: str
    source_format: str = "parquet"
    contract: StructType = field(default_factory=lambda: CONTRACT)
    evolution: Evolution = Evolution.RESCUE
    rules: Rules = DEFAULT_RULES
    expectations: Expectations | None = None
    event_types: Sequence[str] = EVENT_TYPES
    route_new_types: bool = False
    max_files_per_batch: int = MAX_FILES_PER_BATCH
    table_expectations: Mapping[str, Expectations] = field(default_factory=dict)
    enforced: Collection[str] = ()

    def __post_init__(self) -> None:
        if self.source_format not in LANDING_FORMATS:
            raise ValueError(
                f"Unknown source format {self.source_format!r}; choose from {sorted(LANDING_FORMATS)}."
            )
        configured_tables = {
            *self.enforced,
            *(self.table_expectations.keys() - {BRONZE_TABLE}),
        }
        if unsupported_tables := configured_tables - {GOOD_TABLE, *self.event_tables}:
            raise ValueError(
                f"Expectations cannot be set or enforced for {sorted(unsupported_tables)}."
            )
        if enforced_on_bronze := filter_enforced(self.expectations_of(BRONZE_TABLE)):
            raise ValueError(
                f"{BRONZE_TABLE} keeps every row, so it cannot enforce {sorted(enforced_on_bronze)}."
            )

    @property
    def event_tables(self) -> list[str]:
        """The table names for the configured event types."""
        return [event_table(event_type) for event_type in self.event_types]

    @property
    def routed_types(self) -> Sequence[str] | None:
        """The event types with a dedicated partition in the good records table, or None for all types."""
        return None if self.route_new_types else self.event_types

    @property
    def tables(self) -> list[str]:
        """The names of all tables that store events, in dependency order."""
        return [BRONZE_TABLE, GOOD_TABLE, BAD_TABLE, *self.event_tables]

    @property
    def flow_names(self) -> set[str]:
        """The names of all tables that a refresh writes to."""
        return (
            {*self.tables, ROUTES_TABLE} if self.route_new_types else set(self.tables)
        )

    def expectations_of(self, table_name: str) -> Expectations:
        """Return all expectations tracked or enforced for a table."""
        common = (
            build_envelope_expectations(self.rules.rescued_in)
            if self.expectations is None
            else self.expectations
        )
        expectations = {**common, **self.table_expectations.get(table_name, {})}
        return (
            enforce_all(expectations) if table_name in self.enforced else expectations
        )

    def expectation_counts(self, tables: Sequence[str] | None = None) -> DataFrame:
        """Return cumulative counts of input rows that met each expectation, for the given tables (default: all)."""
        names = (
            [name for name in self.tables if name != BAD_TABLE]
            if tables is None
            else tables
        )
        return expectation_log.summarize(
            self.warehouse, {name: self.expectations_of(name) for name in names}
        )

    def declare(self) -> None:
        """Register all tables in the catalog without processing data. Required for sessions without a metastore."""
        list(self._layers(self.flow_names))

    def refresh(
        self,
        tables: Collection[str] | None = None,
        on_stored: BatchStoredCallback | None = None,
    ) -> None:
        """Update the given tables (default: all) from their direct inputs, blocking until complete.

        Safe to retry after a failure: it resumes without losing or duplicating rows.
        """
        selected = self.flow_names if tables is None else set(tables)
        if unknown_tables := selected - self.flow_names:
            raise ValueError(
                f"Unknown tables {sorted(unknown_tables)}; choose from {sorted(self.flow_names)}."
            )
        layers = self._layers(selected)
        layer = next(layers)
        while layer is not None:
            with RunningFlows([layer], on_stored=on_stored) as running_flows:
                layer = next(layers, None)
                running_flows.wait_for_all()

    def refresh_with_restarts(self, tables: Collection[str] | None = None) -> None:
        """Refresh the tables, restarting whenever ingestion stops for schema evolution."""
        while True:
            try:
                return self.refresh(tables)
            except NewFieldsError as error:
                if self.evolution != Evolution.ADD_NEW_COLUMNS:
                    raise
                logger.warning(
                    "Restarting with the new fields %s.", ", ".join(error.fields)
                )

    def retry_damaged_files(self) -> list[str]:
        """Retry ingesting previously unreadable files into bronze, and return those that are still unreadable."""
        (ingestion,) = next(self._layers({BRONZE_TABLE}))
        return retry_damaged_files(
            ingestion, at_once=self.evolution != Evolution.ADD_NEW_COLUMNS
        )

    def rebuild(self) -> None:
        """Clear all tables and checkpoints, then reingest every landing file with the current settings.

        If the rebuild fails partway, call :meth:`refresh` to complete it.
        """
        self.warehouse.start_over()
        self.refresh_with_restarts()

    def start(
        self, interval: str = "30 seconds", on_stored: BatchStoredCallback | None = None
    ) -> RunningFlows:
        """Run all layers concurrently with the given trigger interval until stopped."""
        return RunningFlows(list(self._layers(self.flow_names)), interval, on_stored)

    def _layers(self, selected: set[str]) -> Iterator[list[Flow]]:
        """Yield the selected flows layer by layer in dependency order, registering their tables and inputs.

        Layers are generated lazily so that each can be planned while the previous one runs.
        """
        warehouse = self.warehouse
        landing = LANDING_FORMATS[self.source_format](
            warehouse.spark, self.landing, self.max_files_per_batch
        )
        evolution = Evolution(self.evolution)
        expectations = self.expectations_of(BRONZE_TABLE)
        ingestion = bronze_flow(
            landing,
            warehouse,
            self.contract,
            evolution,
            expectations,
            self.rules.rescued_in,
        )
        yield [ingestion] if BRONZE_TABLE in selected else []
        if selected <= {BRONZE_TABLE}:
            return

        good_input, bad_input = (
            ingestion.table.stream(self.max_files_per_batch, reader=name)
            for name in (GOOD_TABLE, BAD_TABLE)
        )
        validation = good_flow(
            good_input,
            warehouse,
            self.rules,
            self.expectations_of(GOOD_TABLE),
            self.routed_types,
        )
        yield [
            flow
            for flow in (validation, bad_flow(bad_input, warehouse, self.rules))
            if flow.table.name in selected
        ]

        route_flows = [
            route_flow(
                warehouse,
                event_type,
                self.expectations_of(event_table(event_type)),
                self.max_files_per_batch,
            )
            for event_type in self.event_types
            if event_table(event_type) in selected
        ]
        yield (
            [*route_flows, route_discovery_flow(warehouse)]
            if ROUTES_TABLE in selected
            else route_flows
        )
