"""Tests for warehouse table writes and the shared checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException

from eventgate.session import materialize, new_scratch_path
from eventgate.sources.catalog import Namespace, current_namespace
from eventgate.sources.storage import HadoopPath
from eventgate.sources.warehouse import IncompleteWriteError, Warehouse, load, save
from eventgate.streaming import expectation_log
from eventgate.streaming.flows import append_batch
from tests.building import SimulatedCrash, column


@pytest.fixture
def table(spark, warehouse):
    return warehouse.table("numbers").declare(spark.range(0).schema, "Some numbers.")


def test_append_is_idempotent_per_label_even_after_replace(spark, table):
    table.append(spark.range(2), "first")
    table.append(spark.range(5), "first")
    assert column(table.read(), "id") == [0, 1]
    table.replace(table.read().filter("id = 1"), "trimmed")
    table.append(spark.range(2), "first")
    assert column(table.read(), "id") == [1]


def test_partial_write_is_not_visible_to_readers(spark, table):
    failing_df = spark.range(0, 4, numPartitions=4).selectExpr(
        "IF(id = 3, raise_error('stop'), id) AS id"
    )
    for write in (table.append, table.replace):
        with pytest.raises(PySparkException):
            write(failing_df, "first")
    assert table.read().count() == 0
    table.append(spark.range(4), "first")
    assert table.read().count() == 4


def test_retried_task_writes_and_counts_rows_exactly_once(spark, table):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("The executor is lost.")

    df = spark.range(60_000, numPartitions=2).mapInArrow(
        fail_first_attempt, "id bigint"
    )
    append_batch(df, table, "first", {"even": "id % 2 = 0"})
    assert table.read().count() == 60_000
    assert expectation_log.read(table.warehouse).collect() == [
        ("numbers", "first", "even", 30_000, 30_000)
    ]


@pytest.mark.parametrize("n_files_moved", [1, 4])
def test_interrupted_rename_is_accepted_only_if_all_files_moved(
    spark, table, monkeypatch, n_files_moved
):
    original_move = HadoopPath.move_to

    def move_then_crash(source, target):
        original_move(source, target)
        if "/versions/" in str(target):
            for file in sorted(
                Path(str(target).removeprefix("file:")).glob("*.parquet")
            )[n_files_moved:]:
                file.unlink()
            raise SimulatedCrash

    df = spark.range(100, numPartitions=4)
    with monkeypatch.context() as patched, pytest.raises(SimulatedCrash):
        patched.setattr(HadoopPath, "move_to", move_then_crash)
        table.append(df, "first")
    if n_files_moved == 4:
        table.append(df, "first")
        assert table.snapshot().count() == 100
    else:
        with pytest.raises(IncompleteWriteError):
            table.append(df, "first")


def test_storage_with_copy_based_rename_is_rejected(spark):
    with pytest.raises(ValueError, match="by copying"):
        Warehouse(
            spark, "s3a://made-up-bucket/tables", Namespace("spark_catalog", "refused")
        )


def test_snapshot_ignores_later_writes(spark, table):
    table.append(spark.range(2), "first")
    snapshot_df = table.snapshot()
    table.append(spark.range(2), "second")
    assert snapshot_df.union(table.snapshot()).count() == 6


def test_save_does_not_overwrite_unowned_table(spark, warehouse):
    spark.range(3).write.saveAsTable(warehouse.namespace.qualify("theirs"))
    with pytest.raises(ValueError, match="does not belong"):
        save(warehouse.table("theirs"), spark.range(1), "Ours.")
    assert warehouse.read("theirs").count() == 3


def test_saved_table_loads_after_catalog_entry_is_dropped(spark, tmp_path):
    namespace = Namespace("spark_catalog", "forgetful")
    save(
        Warehouse(spark, str(tmp_path), namespace).table("model"),
        spark.range(3),
        "A model.",
    )
    spark.sql("DROP TABLE forgetful.model")
    reopened = Warehouse(spark, str(tmp_path), namespace)
    assert load(reopened.table("model")).count() == 3
    with pytest.raises(ValueError, match="Nothing has been saved"):
        load(reopened.table("other"))


@pytest.mark.parametrize("name", ["../outside", "_hidden", "a/b", "*", ""])
def test_unsafe_table_name_is_rejected(warehouse, name):
    with pytest.raises(ValueError, match="must start with"):
        warehouse.table(name)


def test_current_namespace_is_restored_on_exit(spark, warehouse):
    original_database = spark.catalog.currentDatabase()
    with current_namespace(spark, warehouse.namespace):
        assert spark.catalog.currentDatabase() == warehouse.namespace.schema
    assert spark.catalog.currentDatabase() == original_database


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(
        path.startswith(checkpoint_uri)
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(cluster_session)
