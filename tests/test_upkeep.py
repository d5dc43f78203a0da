"""Tests that compaction and erasure rewrite files without causing streams to skip or duplicate rows."""

from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from eventgate.cli import main
from eventgate.operators.repair import rename
from eventgate.sources.storage import HadoopPath, OwnedFolderRegistry
from eventgate.streaming.bronze import BRONZE_TABLE
from eventgate.streaming.silver import GOOD_TABLE
from tests.building import column, make_event


def make_event_on_day(day, event_id, event_type="order", customer=None, **columns):
    order = {"customer": {"customer_id": customer}}
    return make_event(
        event_id, event_type, order, landed_at=datetime(2025, 3, day, 23), **columns
    )


def collect_ids_per_table(deployment):
    return [
        "".join(column(deployment.warehouse.read(name))) for name in deployment.tables
    ]


def files(deployment):
    return {
        file
        for name in deployment.tables
        for file in deployment.warehouse.read(name).inputFiles()
    }


def local(folder):
    return Path(str(folder).removeprefix("file:"))


def find_files_with_event(event_id, deployment):
    parquet_files = local(deployment.warehouse.folder).rglob("*.parquet")
    return [
        file
        for file in parquet_files
        if event_id in pq.ParquetFile(file).read().to_pydict().get("event_id", [])
    ]


def get_writer_task_ids(deployment, table_name):
    return [
        Path(file).name.split("-")[1]
        for file in deployment.warehouse.read(table_name).inputFiles()
    ]


def requests(spark, *customers):
    return spark.createDataFrame(
        [(customer,) for customer in customers], "customer string"
    )


def test_replaced_files_from_previous_runs_are_retained_outside_tables(
    spark, deployment, inbox, tmp_path, capsys
):
    inbox.land(make_event_on_day(1, "a"), make_event_on_day(1, "x", customer="c1"))
    deployment = replace(deployment, event_types=[])
    deployment.refresh()
    requests(spark, "c1").write.parquet(f"{tmp_path}/requests")
    warehouse = deployment.warehouse
    (catalog, schema), storage = warehouse.namespace, local(warehouse.folder).parents[3]
    cli_args = [
        f"--catalog={catalog}",
        f"--schema={schema}",
        f"--landing={inbox.path}",
        f"--storage={storage}",
    ]

    main(["erase", f"{tmp_path}/requests", *cli_args, "--event-types"])
    assert collect_ids_per_table(deployment) == ["a", "a", ""]
    retained_paths = [
        str(warehouse.table(name).rewrites.replaced)
        for name in (BRONZE_TABLE, GOOD_TABLE)
    ]
    assert capsys.readouterr().out.splitlines()[-2:] == retained_paths
    main(["compact", *cli_args, "--event-types"])
    assert (
        collect_ids_per_table(deployment) == ["a", "a", ""]
        and len(find_files_with_event("x", deployment)) == 2
    )


def test_registry_rejects_removal_of_unowned_folder(spark, tmp_path):
    registry = OwnedFolderRegistry()
    registry.add(HadoopPath(spark, f"{tmp_path}/mine"))
    for unowned_path in (tmp_path, tmp_path / "mine-too"):
        with pytest.raises(PermissionError):
            registry.remove(HadoopPath(spark, str(unowned_path)))
