"""Tests for refresh parallelism and write-optimized Parquet settings."""

import threading
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from eventgate.plans.reconciliation import reconcile
from eventgate.session import session_settings
from eventgate.streaming import bronze
from eventgate.streaming.bronze import BRONZE_TABLE, Evolution, NewFieldsError
from eventgate.streaming.silver import GOOD_TABLE
from tests.building import make_large_events, column, make_event


def footers(deployment, table_name):
    return [
        pq.read_metadata(file.removeprefix("file:"))
        for file in deployment.warehouse.read(table_name).inputFiles()
    ]


def get_parquet_encodings(deployment, table_name):
    row_groups = (
        footer.row_group(0)
        for footer in footers(deployment, table_name)
        if footer.num_rows
    )
    chunks = (
        group.column(index)
        for group in row_groups
        for index in range(group.num_columns)
    )
    return {
        (chunk.compression, chunk.has_dictionary_page)
        for chunk in chunks
        if chunk.path_in_schema != "event_type"
    }


def refresh_with_truncated_files(deployment, files):
    original_contents = {file: file.read_bytes() for file in files}
    for file, content in original_contents.items():
        # Truncate the file to simulate corruption.
        file.write_bytes(content[:100])
    deployment.refresh([BRONZE_TABLE])
    for file, content in original_contents.items():
        file.write_bytes(content)


def test_repaired_files_are_ingested_concurrently(deployment, inbox, monkeypatch):
    def append_after_barrier(*args, **kwargs):
        barrier.wait(timeout=60)
        original_append(*args, **kwargs)

    barrier = threading.Barrier(3)
    original_append = bronze.append_batch
    refresh_with_truncated_files(
        deployment, [inbox.land(make_event(event_id)) for event_id in "abc"]
    )
    monkeypatch.setattr(bronze, "append_batch", append_after_barrier)
    assert deployment.retry_damaged_files() == []
    assert column(deployment.warehouse.read(BRONZE_TABLE)) == list("abc")
    assert set(column(deployment.expectation_counts([BRONZE_TABLE]), "n_passed")) == {3}
    assert get_parquet_encodings(deployment, BRONZE_TABLE) == {("ZSTD", False)}


def test_repaired_files_evolve_schema_sequentially(deployment, inbox):
    deployment = replace(deployment, evolution=Evolution.ADD_NEW_COLUMNS)
    refresh_with_truncated_files(
        deployment, [inbox.land_as_is({"event_id": name, name: "new"}) for name in "ab"]
    )
    for name in "ab":
        with pytest.raises(NewFieldsError, match=f"New fields: {name}"):
            deployment.retry_damaged_files()
    assert deployment.retry_damaged_files() == []
    bronze_df = (
        deployment.warehouse.read(BRONZE_TABLE).sort("event_id").select("a", "b")
    )
    assert bronze_df.collect() == [("new", None), (None, "new")]


def test_validation_splits_large_bronze_file_across_tasks(deployment, inbox):
    inbox.land(*make_large_events(2500))
    deployment.refresh([BRONZE_TABLE, GOOD_TABLE])
    assert max(footer.num_rows for footer in footers(deployment, BRONZE_TABLE)) == 2500
    assert max(footer.num_rows for footer in footers(deployment, GOOD_TABLE)) < 2000
    assert reconcile(deployment).collect() == [("web", 2500, 2500, 0, 0, 0, 0, 2500)]


def test_ingestion_and_validation_use_more_tasks_than_cores_unless_overridden(
    spark, deployment, inbox
):
    conf_key = "spark.sql.files.minPartitionNum"
    n_files = 2 * spark.sparkContext.defaultParallelism
    for _ in range(n_files):
        inbox.land(make_event())
    deployment, table_names = replace(deployment, event_types=[]), [
        BRONZE_TABLE,
        GOOD_TABLE,
    ]
    deployment.refresh(table_names)
    assert [len(footers(deployment, name)) for name in table_names] == [
        n_files,
        n_files,
    ]
    assert spark.conf.get(conf_key) is None
    with session_settings(
        spark, {conf_key: "1", "spark.sql.files.maxPartitionBytes": "1t"}
    ):
        deployment.rebuild()
    assert [len(footers(deployment, name)) for name in table_names] == [1, 1]


def test_streaming_job_splits_large_file_across_tasks(deployment, inbox):
    with deployment.start(interval="200 milliseconds") as job:
        inbox.land(*make_large_events(2500))
        job.catch_up()
    for name in (GOOD_TABLE, "silver_event_order"):
        row_counts = [footer.num_rows for footer in footers(deployment, name)]
        assert sum(row_counts) == 2500 and max(row_counts) < 2000


def test_rebuild_disables_dictionary_encoding_except_for_event_type(deployment, inbox):
    inbox.land(
        *[make_event("a"), make_event("b", "refund"), make_event("c", None)] * 20
    )
    deployment.refresh([BRONZE_TABLE])
    deployment.rebuild()
    assert [deployment.warehouse.read(name).count() for name in deployment.tables] == [
        60,
        40,
        20,
        20,
        20,
    ]
    for name in deployment.tables:
        assert get_parquet_encodings(deployment, name) == {("ZSTD", False)}


def test_streaming_job_writes_statistics_for_top_level_columns_only(deployment, inbox):
    with deployment.start(interval="200 milliseconds") as job:
        inbox.land(
            make_event("a"),
            make_event("b", "refund", {"order_id": "o2"}),
            make_event("c", None),
        )
        job.catch_up()
    for name in deployment.tables:
        row_groups = (
            footer.row_group(0).to_dict()
            for footer in footers(deployment, name)
            if footer.num_rows
        )
        stats_columns = {
            frozenset(
                c["path_in_schema"] for c in group["columns"] if c["is_stats_set"]
            )
            for group in row_groups
        }
        assert stats_columns == {
            frozenset(deployment.warehouse.read(name).columns) - {"payload"}
        }
    events_df = deployment.warehouse.read(BRONZE_TABLE)
    assert column(events_df.filter("payload.order.order_id = 'o2'")) == ["b"]
    assert column(
        events_df.filter("payload.order.status IS NULL AND event_id > 'a'")
    ) == ["b", "c"]


def test_rebuild_caps_partition_size_for_large_backlog(spark, deployment, inbox):
    inbox.land(*make_large_events(5000))
    with session_settings(spark, {"spark.sql.files.minPartitionNum": "1"}):
        replace(deployment, event_types=[]).rebuild()
    row_counts = [footer.num_rows for footer in footers(deployment, GOOD_TABLE)]
    assert sum(row_counts) == 5000 and max(row_counts) < 4000
    assert spark.conf.get("spark.sql.files.maxPartitionBytes", None) is None
