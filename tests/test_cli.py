"""End-to-end CLI tests, from file ingestion to reports."""

import uuid
from collections import Counter
from datetime import datetime

import pytest

from eventgate.cli import main
from eventgate.queries import trips
from eventgate.retail import CONTRACT_DDL
from tests.building import LandingFolder, column, dataset, make_event


@pytest.fixture(scope="module")
def schema():
    return f"cli_{uuid.uuid4().hex}"


@pytest.fixture(scope="module")
def settings(spark, tmp_path_factory, schema):
    """Refresh a test deployment and return the ``@file`` argument for its settings file."""
    base_dir = tmp_path_factory.mktemp("cli")
    inbox = LandingFolder(spark, base_dir / "landing")
    april = datetime(2025, 4, 2)
    normal_order, outlier_order = (
        {"products": [{"product_id": "p1", "unit_price": price}]}
        for price in (2.0, 200.0)
    )
    inbox.land(
        make_event("usual", "purchase", normal_order),
        make_event("mistaken", "purchase", outlier_order, landed_at=april),
    )
    inbox.land(make_event("untyped", None, landed_at=april))
    inbox.land_as_is(make_event("renamed", release="2"))
    options = {
        "catalog": "spark_catalog",
        "schema": schema,
        "landing": inbox.path,
        "storage": base_dir / "tables",
    }
    (base_dir / "settings").write_text(
        "\n".join(f"--{name}={value}" for name, value in options.items())
    )
    main(
        [
            "refresh",
            f"@{base_dir}/settings",
            "--expect",
            "is_purchase",
            "event_type = 'purchase'",
        ]
    )
    return f"@{base_dir}/settings"


@pytest.mark.parametrize(
    "arguments",
    [["preview"], ["preview", "--catalog", "c"], ["preview", "--schema", "s"]],
)
def test_catalog_and_schema_are_required(arguments):
    with pytest.raises(SystemExit):
        main(arguments)


def test_contract_command_prints_ddl(capsys):
    main(["contract"])
    assert capsys.readouterr().out.strip() == CONTRACT_DDL


def test_inspect_compares_files_to_custom_contract(inbox, tmp_path, capsys):
    inbox.land_as_is({"id": 1, "campaign": "spring"})
    (tmp_path / "contract.ddl").write_text("id bigint")
    main(
        [
            "inspect",
            "--landing",
            inbox.path,
            "--contract",
            str(tmp_path / "contract.ddl"),
        ]
    )
    assert "|campaign|new" in capsys.readouterr().out


def test_inspect_reports_json_field_paths(inbox, capsys):
    (inbox.folder / "lines.json").write_text('{"box": {"n": 1}}')
    main(["inspect", "--landing", inbox.path, "--format", "json"])
    assert "|box.n|integer" in capsys.readouterr().out


def test_report_includes_custom_expectation_counts(spark, schema, settings):
    main(["report", "expectations", settings, "--save-as", "counted"])
    counts_df = spark.table(f"{schema}.counted").filter(
        "expectation = 'is_purchase' AND n_failed > 0"
    )
    assert counts_df.select("table_name", "n_passed", "n_failed").collect() == [
        ("bronze_raw_events", 2, 2)
    ]


@pytest.mark.parametrize(
    ("name", "finding"),
    [
        ("prices", "mistaken"),
        ("event-type", "untyped"),
        ("volume", "n_rows"),
        ("expectations", "unit_price"),
    ],
)
def test_saved_model_scores_later_events(settings, capsys, name, finding):
    main(["learn", name, settings, "--before", "2025-04-01"])
    main(["score", name, settings, "--since", "2025-04-01"])
    assert finding in capsys.readouterr().out


def test_learn_event_type_saves_holdout_accuracy(spark, schema, settings):
    main(["learn", "event-type", settings, "--before", "2025-04-01"])
    assert spark.table(f"{schema}.event_type_accuracy").collect() == [
        ("purchase", 1, 1.0)
    ]


def test_daily_and_derive_process_replayed_events(spark, schema, settings, capsys):
    main(["replay", settings, "--rename", "release", "version"])
    spark.range(100, 130).write.saveAsTable(f"{schema}.trips")
    capsys.readouterr()
    main(["daily", settings, "--trips-table", f"spark_catalog.{schema}.trips"])
    assert capsys.readouterr().out.count("|1") == 10 + 5
    assert column(spark.table(f"{schema}.silver_event_order")) == ["renamed"]
    main(["derive", "unique-events", settings])
    assert column(spark.table(f"{schema}.unique_events")) == [
        "mistaken",
        "renamed",
        "usual",
    ]


def test_load_saves_export_files_to_table(spark, tmp_path):
    (tmp_path / "orders.csv").write_text("order_id\no1\n")
    namespace_args = [
        "--catalog",
        "spark_catalog",
        "--schema",
        "cli_exports",
        "--storage",
        str(tmp_path / "tables"),
    ]
    main(["load", f"{tmp_path}/*.csv", *namespace_args, "--save-as", "orders"])
    assert spark.table("cli_exports.orders").collect() == [("o1",)]


@pytest.mark.parametrize(
    ("query", "n_rows"), [(trips.trips_preview_main, 5), (trips.preview_limit, 10)]
)
def test_preview_shows_table_rows(spark, sample_dir, capsys, query, n_rows):
    preview_rows = Counter(query(spark, sample_dir).collect())
    assert preview_rows.total() == n_rows
    assert preview_rows <= Counter(
        tuple(trip.values()) for trip in dataset(sample_dir, "taxi_trips")
    )
    assert "pickup_at" in capsys.readouterr().out
