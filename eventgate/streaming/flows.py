"""Run streaming queries that write to tables with exactly-once semantics."""

from __future__ import annotations

import itertools
import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, closing, contextmanager
from dataclasses import dataclass, field
from typing import Self

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from eventgate.operators.expectations import (
    Expectations,
    ExpectationObserver,
    enforce,
    filter_enforced,
)
from eventgate.session import session_settings, get_scan_split_settings
from eventgate.sources.landing import LANDED_AT
from eventgate.sources.warehouse import Table, get_parquet_options
from eventgate.streaming import expectation_log

logger = logging.getLogger(__name__)

# Called with the table name and batch ID after the batch is stored and before it is committed to the checkpoint.
BatchStoredCallback = Callable[[str, int], None]


@dataclass(frozen=True)
class Flow:
    """A streaming DataFrame, the table that holds its checkpoint, and its micro-batch writer.

    ``write`` receives the batch and its label. It must be idempotent, because it is called again with the same
    arguments after a failure. ``settings`` apply only to the stream's cloned session.
    ``state_partitions`` overrides the session's shuffle partition count for streams whose state needs far fewer.
    ``short_tasks`` is for a flow that does most of its layer's work; the session uses smaller scan splits as it runs.
    """

    table: Table
    rows: DataFrame
    write: Callable[[DataFrame, str], None]
    output_mode: str = "append"
    settings: Mapping[str, str] = field(default_factory=dict)
    state_partitions: int | None = None
    short_tasks: bool = False


def append_flow(
    rows: DataFrame,
    table: Table,
    comment: str,
    expectations: Expectations | None = None,
) -> Flow:
    """Declare a table with the stream's schema and build a flow that appends every row to it."""
    table.declare(rows.schema, comment)
    return Flow(
        table,
        rows,
        lambda batch_df, label: append_batch(batch_df, table, label, expectations),
    )


def append_batch(
    rows: DataFrame,
    table: Table,
    label: str,
    expectations: Expectations | None,
    *,
    partition_by: Sequence[str] = (),
    dated: bool = False,
) -> None:
    """Append a batch unless it is already in the table, and log its expectation pass and fail counts.

    Enforced expectations drop rows after they are counted. If ``dated`` is set, also record the landing date range.
    """
    if table.holds(label):
        return
    observer = ExpectationObserver(expectations or {})
    date_observation = Observation()
    rows = observer.attach(rows) if expectations else rows
    if enforced := filter_enforced(expectations or {}):
        rows = enforce(rows, enforced)
    if dated := dated and LANDED_AT in rows.columns:
        rows = rows.observe(
            date_observation,
            *(F.expr(f"date({agg}({LANDED_AT})) AS {agg}") for agg in ("min", "max")),
        )
    with table.appending(label) as batch_dir:
        rows.write.options(**get_parquet_options(rows)).partitionBy(
            *partition_by
        ).parquet(str(batch_dir))
        if expectations:
            expectation_log.log_batch_counts(table, label, observer.tallies())
    if dated and (date_range := date_observation.get).get("min"):
        table.note_days(label, date_range["min"], date_range["max"])


def run(*flows: Flow, on_stored: BatchStoredCallback | None = None) -> None:
    """Run flows concurrently until each has processed all currently available input. Raises the first failure."""
    with RunningFlows([flows], on_stored=on_stored) as running:
        running.wait_for_all()


class RunningFlows:
    """Context manager that starts flows in layers, from upstream to downstream, and stops them on exit.

    With a trigger ``interval``, such as ``"30 seconds"``, flows keep polling for input; otherwise they stop once the
    available input is processed. Errors raised by a flow's own code propagate without Spark's wrapper exception.
    """

    def __init__(
        self,
        layers: Sequence[Sequence[Flow]],
        interval: str | None = None,
        on_stored: BatchStoredCallback | None = None,
    ) -> None:
        with ExitStack() as stack:
            # A file stream plans its scans in the session that created it, not in its cloned session.
            for spark in {
                flow.table.warehouse.spark
                for layer in layers
                for flow in layer
                if flow.short_tasks
            }:
                stack.enter_context(
                    session_settings(spark, get_scan_split_settings(spark))
                )
            self._layers = [
                [
                    stack.enter_context(closing(_FlowQuery(flow, interval, on_stored)))
                    for flow in layer
                ]
                for layer in layers
            ]
            self._started = stack.pop_all()
        self._queries = [query for layer in self._layers for query in layer]

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.stop()

    def catch_up(self) -> None:
        """Block until every layer has processed all currently available input."""
        for layer in self._layers:
            _await_all(layer, _FlowQuery.catch_up)

    def wait_for_all(self) -> None:
        """Block until every flow has terminated. A failure in one flow does not stop the others."""
        _await_all(self._queries, _FlowQuery.wait)

    def wait_for_any(self) -> None:
        """Block until any flow fails or is stopped."""
        for query in itertools.cycle(self._queries):
            if query.wait(seconds=1):
                return

    def stop(self) -> None:
        """Stop all flows. An interrupted batch is replayed on the next run."""
        self._started.close()


class _FlowQuery:
    """The streaming query for a single flow."""

    def __init__(
        self, flow: Flow, interval: str | None, on_stored: BatchStoredCallback | None
    ) -> None:
        self._flow = flow
        self._on_stored = on_stored
        self._error: Exception | None = None
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            flow.rows.writeStream.queryName(flow.table.qualified_name)
            .option("checkpointLocation", str(flow.table.checkpoint))
            .outputMode(flow.output_mode)
            .trigger(**trigger)
            .foreachBatch(self._write)
        )
        shuffle_conf = (
            {"spark.sql.shuffle.partitions": str(flow.state_partitions)}
            if flow.state_partitions
            else {}
        )
        with session_settings(flow.rows.sparkSession, shuffle_conf):
            self._query = writer.start()

    def catch_up(self) -> None:
        with self._own_errors():
            self._query.processAllAvailable()

    def wait(self, seconds: int | None = None) -> bool | None:
        with self._own_errors():
            return self._query.awaitTermination(seconds)

    def close(self) -> None:
        self._query.stop()

    def _write(self, batch_df: DataFrame, batch_id: int) -> None:
        try:
            for key, value in self._flow.settings.items():
                batch_df.sparkSession.conf.set(key, value)
            self._flow.write(batch_df, f"batch-{batch_id:010d}")
            logger.info(
                "Stored batch %d of %s.", batch_id, self._flow.table.qualified_name
            )
            if self._on_stored:
                self._on_stored(self._flow.table.name, batch_id)
        except Exception as error:
            self._error = error
            raise

    @contextmanager
    def _own_errors(self) -> Iterator[None]:
        try:
            yield
        except StreamingQueryException:
            if self._error:
                raise self._error from None
            raise


def _await_all(
    queries: Sequence[_FlowQuery], wait_fn: Callable[[_FlowQuery], object]
) -> None:
    """Wait for all queries concurrently, then raise the first failure, if any."""
    with ThreadPoolExecutor(max_workers=len(queries) or 1) as pool:
        futures = [pool.submit(wait_fn, query) for query in queries]
    for future in futures:
        future.result()
