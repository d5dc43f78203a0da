"""The ``eventgate`` CLI. Each job runs against the specified catalog and schema."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from eventgate.operators import repair
from eventgate.operators.expectations import Enforced
from eventgate.operators.routing import TABLE_PREFIX
from eventgate.operators.validation import DEFAULT_RULES, ERROR_COLUMN, Rules
from eventgate.plans import upkeep
from eventgate.plans.daily import run_daily
from eventgate.plans.deployment import Deployment
from eventgate.plans.jobs import DERIVED_TABLES, MODELS, REPORTS, Events
from eventgate.plans.replay import replay
from eventgate.reports import drift, profiles
from eventgate.retail import (
    CONTRACT,
    CONTRACT_DDL,
    EVENT_TYPES,
    build_envelope_expectations,
)
from eventgate.session import build_session
from eventgate.sources.catalog import Namespace, preview
from eventgate.sources.landing import LANDING_FORMATS, MAX_FILES_PER_BATCH
from eventgate.sources.record_files import load_records
from eventgate.sources.storage import HadoopPath
from eventgate.sources.warehouse import Warehouse, load, save
from eventgate.streaming.bronze import Evolution

DEFAULT_TRIPS_TABLE = "spark_catalog.default.taxi_trips"


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand. The process exits with a non-zero status if the job fails."""
    args = _build_parser().parse_args(argv)
    if args.command == "contract":
        print(CONTRACT_DDL)
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("eventgate").setLevel(logging.INFO)
    args.run(SparkSession.getActiveSession() or build_session(), args)


def _build_parser() -> argparse.ArgumentParser:
    namespace = argparse.ArgumentParser(add_help=False)
    namespace.add_argument("--catalog", required=True)
    namespace.add_argument("--schema", required=True)

    trips = argparse.ArgumentParser(add_help=False)
    trips.add_argument(
        "--trips-table",
        default=DEFAULT_TRIPS_TABLE,
        help="fully qualified (default: %(default)s)",
    )

    landing = argparse.ArgumentParser(add_help=False)
    landing.add_argument(
        "--landing", required=True, help="folder or glob in which files arrive"
    )
    landing.add_argument("--format", choices=LANDING_FORMATS, default="parquet")
    landing.add_argument(
        "--contract", help="file with the contract as DDL (default: the retail event)"
    )

    storage = argparse.ArgumentParser(add_help=False, parents=[namespace])
    storage.add_argument(
        "--storage", required=True, help="folder for the tables and their progress"
    )
    storage.add_argument(
        "--atomic-renames",
        action="store_true",
        help="vouch that this object store has them",
    )
    storage.add_argument(
        "--table-name",
        nargs=2,
        action="append",
        default=[],
        metavar=("TABLE", "NAME_IN_CATALOG"),
    )
    storage.add_argument(
        "--event-table-prefix",
        default=TABLE_PREFIX,
        help="in the catalog (default: %(default)s)",
    )

    date_range = argparse.ArgumentParser(add_help=False)
    date_range.add_argument(
        "--since",
        type=date.fromisoformat,
        help="use only events that landed on this day or later",
    )
    date_range.add_argument(
        "--before",
        type=date.fromisoformat,
        help="use only events that landed before this day",
    )

    output = argparse.ArgumentParser(add_help=False)
    output.add_argument(
        "--rows",
        type=int,
        default=20,
        help="how many rows to print (default: %(default)s)",
    )
    output.add_argument(
        "--save-as", metavar="TABLE", help="also store all rows in this table"
    )

    deployment = argparse.ArgumentParser(add_help=False, parents=[storage, landing])
    deployment.add_argument(
        "--evolution", type=Evolution, choices=list(Evolution), default=Evolution.RESCUE
    )
    deployment.add_argument(
        "--required-columns", nargs="*", default=DEFAULT_RULES.required_columns
    )
    deployment.add_argument(
        "--required-paths", nargs="*", default=DEFAULT_RULES.required_paths
    )
    deployment.add_argument(
        "--expect",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "SQL"),
        help="also count this expectation",
    )
    deployment.add_argument(
        "--expect-on",
        nargs=3,
        action="append",
        default=[],
        metavar=("TABLE", "NAME", "SQL"),
    )
    deployment.add_argument(
        "--enforce-on",
        nargs=3,
        action="append",
        default=[],
        metavar=("TABLE", "NAME", "SQL"),
    )
    deployment.add_argument(
        "--enforce",
        nargs="+",
        default=[],
        metavar="TABLE",
        help="drop the rows that fail any",
    )
    deployment.add_argument(
        "--rescue-column",
        default=DEFAULT_RULES.rescue_column,
        help="where misfits are kept",
    )
    deployment.add_argument(
        "--event-types", nargs="*", default=EVENT_TYPES, help="types that get a table"
    )
    deployment.add_argument(
        "--route-new-types", action="store_true", help="give all other types a view"
    )
    deployment.add_argument(
        "--max-files-per-batch", type=int, default=MAX_FILES_PER_BATCH
    )

    parser = argparse.ArgumentParser(
        prog="eventgate",
        description="Ingest, validate, route and report on events. @FILE reads arguments from a file, one per line.",
        fromfile_prefix_chars="@",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("contract", help="Print the default contract as DDL.")

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("inspect", _inspect, landing).add_argument(
        "--rows", type=int, default=500, help="how many rows to print"
    )

    refresh_parser = add_command("refresh", _refresh, deployment)
    refresh_parser.add_argument(
        "--restart",
        action="store_true",
        help="go on at once after new columns have been added",
    )
    refresh_mode = refresh_parser.add_mutually_exclusive_group()
    refresh_mode.add_argument("--tables", nargs="+", help="refresh only these")
    refresh_mode.add_argument(
        "--full", action="store_true", help="start over from all landed files"
    )
    refresh_mode.add_argument(
        "--continuous",
        metavar="INTERVAL",
        help="keep running, looking for files this often",
    )

    replay_parser = add_command("replay", _replay, deployment)
    replay_parser.add_argument(
        "--rename",
        nargs=2,
        action="append",
        default=[],
        metavar=("RESCUED_PATH", "FIELD"),
    )
    replay_parser.add_argument(
        "--convert", nargs=2, action="append", default=[], metavar=("FIELD", "PATTERN")
    )

    erase_parser = add_command("erase", _erase, deployment)
    erase_parser.add_argument(
        "requests", help="Parquet dataset whose one column lists the values to erase"
    )
    erase_parser.add_argument(
        "--field",
        default=upkeep.CUSTOMER_ID,
        help="where events hold them (default: %(default)s)",
    )

    compact_parser = add_command("compact", _compact, deployment)
    compact_parser.add_argument(
        "--file-bytes",
        type=int,
        default=upkeep.FILE_BYTES,
        help="to aim at (default: %(default)s)",
    )

    add_command("retry", _retry, deployment)
    add_command("derive", _derive, deployment).add_argument(
        "names", nargs="+", choices=DERIVED_TABLES
    )
    add_command("report", _report, deployment, date_range, output).add_argument(
        "name", choices=REPORTS
    )
    add_command("learn", _learn, deployment, date_range).add_argument(
        "name", choices=MODELS
    )
    add_command("score", _score, deployment, date_range, output).add_argument(
        "name", choices=MODELS
    )
    add_command("load", _load, storage, output).add_argument(
        "path", help="file or glob that ends in .json or .csv"
    )
    add_command("preview", _preview, namespace, trips)
    add_command("daily", _daily, deployment, trips)
    return parser


def _load_contract(spark: SparkSession, args: argparse.Namespace) -> StructType:
    return (
        StructType.fromDDL(HadoopPath(spark, args.contract).read_text())
        if args.contract
        else CONTRACT
    )


def _build_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    table_names = {TABLE_PREFIX: args.event_table_prefix, **dict(args.table_name)}
    return Warehouse(
        spark,
        args.storage,
        Namespace(args.catalog, args.schema),
        table_names,
        args.atomic_renames,
    )


def _build_deployment(spark: SparkSession, args: argparse.Namespace) -> Deployment:
    table_expectations = {}
    for table, name, sql in args.expect_on:
        table_expectations.setdefault(table, {})[name] = sql
    for table, name, sql in args.enforce_on:
        table_expectations.setdefault(table, {})[name] = Enforced(sql)
    return Deployment(
        _build_warehouse(spark, args),
        args.landing,
        source_format=args.format,
        contract=_load_contract(spark, args),
        evolution=args.evolution,
        rules=Rules(args.required_columns, args.required_paths, args.rescue_column),
        expectations=build_envelope_expectations(args.rescue_column)
        | dict(args.expect),
        table_expectations=table_expectations,
        enforced=args.enforce,
        event_types=args.event_types,
        route_new_types=args.route_new_types,
        max_files_per_batch=args.max_files_per_batch,
    )


def _build_events(spark: SparkSession, args: argparse.Namespace) -> Events:
    return Events(_build_deployment(spark, args), args.since, args.before)


def _output_results(
    df: DataFrame, warehouse: Warehouse, args: argparse.Namespace, comment: str
) -> None:
    if args.save_as:
        df = save(warehouse.table(args.save_as), df, comment)
    df.show(args.rows, truncate=False)


def _inspect(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print how the schemas of landed files differ from the contract, or which paths JSON lines hold."""
    if args.format == "json":
        report_df = profiles.profile_json_paths(
            spark.read.text(args.landing, recursiveFileLookup=True), "value"
        )
    else:
        report_df = drift.diff_file_schemas(
            spark, {"landing": args.landing}, _load_contract(spark, args), args.format
        )
    report_df.drop("feed").orderBy("path").show(args.rows, truncate=False)


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Take newly landed files through ingestion, validation and routing."""
    deployment = _build_deployment(spark, args)
    if args.continuous:
        with deployment.start(args.continuous) as streams:
            streams.wait_for_any()
    elif args.full:
        deployment.rebuild()
    elif args.restart:
        deployment.refresh_with_restarts(args.tables)
    else:
        deployment.refresh(args.tables)


def _replay(spark: SparkSession, args: argparse.Namespace) -> None:
    """Repair quarantined events and release those that then pass."""
    repairs = [repair.rename(*pair) for pair in args.rename] + [
        repair.convert(*pair) for pair in args.convert
    ]
    replay(_build_deployment(spark, args), repairs).groupBy(
        "released", ERROR_COLUMN
    ).count().show(truncate=False)


def _retry(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest the damaged files that can now be read, and print those that still cannot."""
    for path in _build_deployment(spark, args).retry_damaged_files():
        print(path)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge small files by landing day, and print the folders that no table needs any more."""
    deployment = _build_deployment(spark, args)
    upkeep.compact(deployment, args.file_bytes)
    for folder in upkeep.leftovers(deployment):
        print(folder)


def _erase(spark: SparkSession, args: argparse.Namespace) -> None:
    """Erase the events of the listed customers from the tables, and print the folders that must still be purged."""
    deployment = _build_deployment(spark, args)
    upkeep.erase(deployment, spark.read.parquet(args.requests), args.field).show(
        len(deployment.tables), truncate=False
    )
    for folder in upkeep.leftovers(deployment):
        print(folder)


def _derive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bring tables that are derived from the refreshed ones up to date."""
    deployment = _build_deployment(spark, args)
    deployment.declare()
    for name in args.names:
        DERIVED_TABLES[name](deployment)


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compute a report on the ingested events."""
    events = _build_events(spark, args)
    _output_results(
        REPORTS[args.name](events), events.warehouse, args, f"The report '{args.name}'."
    )


def _learn(spark: SparkSession, args: argparse.Namespace) -> None:
    """Learn a model from the ingested events and save it. Events from --before on measure its accuracy."""
    events = _build_events(spark, args)
    model = MODELS[args.name]
    model_df = save(
        events.warehouse.table(model.table),
        model.learn(events),
        f"The model '{args.name}'.",
    )
    if model.test and args.before:
        evaluation_df = model.test(
            Events(events.deployment, since=args.before), model_df
        )
        save(
            events.warehouse.table(model.test_table),
            evaluation_df,
            f"Accuracy of the model '{args.name}'.",
        ).show()


def _score(spark: SparkSession, args: argparse.Namespace) -> None:
    """List what a saved model finds in the ingested events."""
    events = _build_events(spark, args)
    model = MODELS[args.name]
    findings_df = model.findings(events, load(events.warehouse.table(model.table)))
    _output_results(
        findings_df, events.warehouse, args, f"Findings of the model '{args.name}'."
    )


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Read export files that hold a JSON array of records, or CSV with a header."""
    _output_results(
        load_records(spark, args.path),
        _build_warehouse(spark, args),
        args,
        "Records of export files.",
    )


def _preview(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print five rows of the trips table."""
    preview(spark, Namespace(args.catalog, args.schema), args.trips_table, 5)


def _daily(spark: SparkSession, args: argparse.Namespace) -> None:
    """Preview the trips table and refresh all tables."""
    run_daily(_build_deployment(spark, args), args.trips_table)
