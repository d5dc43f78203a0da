"""Tests for ingesting files with arbitrary schemas into the bronze table under each schema evolution mode."""

import json
import os
from dataclasses import replace
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StringType

from eventgate.functions.schemas import add_fields
from eventgate.reports.drift import diff_file_schemas
from eventgate.retail import CONTRACT
from eventgate.sources.columnar_files import (
    SMALL_BATCH_MAX_FILES,
    files_that_fail,
    list_files,
    scan_files,
)
from eventgate.streaming import bronze
from eventgate.streaming.bronze import BRONZE_TABLE, Evolution, NewFieldsError
from eventgate.streaming.damaged_files import DAMAGED_FILES_TABLE
from eventgate.streaming.silver import BAD_TABLE
from tests.building import SimulatedCrash, column, make_event


def ingest(deployment):
    deployment.refresh([BRONZE_TABLE])
    return deployment.warehouse.read(BRONZE_TABLE)


def rescued_by_id(events_df):
    return {
        event_id: rescued_json and json.loads(rescued_json)
        for event_id, rescued_json in events_df.select(
            "event_id", "_rescued_data"
        ).collect()
    }


def test_ingests_files_with_conflicting_schemas_from_same_directory(deployment, inbox):
    inbox.land(make_event("fits"))
    inbox.land_as_is(make_event("text", order={"products": [{"quantity": "two"}]}))
    inbox.land_as_is(
        make_event("fraction", order={"products": [{"quantity": 1.5}]}),
        name="day=1/[a b]{%20}*.parquet",
    )
    inbox.land_as_is(make_event("both cases", Event_Id="other"))
    inbox.land_as_is(make_event("flat", payload="x"))
    assert rescued_by_id(ingest(deployment)) == {
        "fits": None,
        "text": {"payload.order.products[0].quantity": "two"},
        "fraction": {"payload.order.products[0].quantity": "1.5"},
        "both cases": {"Event_Id": "other"},
        "flat": {"payload": "x"},
    }


def test_large_batch_is_grouped_by_schema_in_spark_job(spark, deployment, inbox):
    for i in range(SMALL_BATCH_MAX_FILES + 1):
        inbox.land_as_is({"event_id": f"e{i}", "version": "1"})
    inbox.land_as_is({"event_id": "last", "version": 2})
    assert len(scan_files(list_files(spark, inbox.path)).by_schema) == 2
    type_changes_df = diff_file_schemas(spark, {"feed": inbox.path}, CONTRACT).filter(
        "change = 'retyped'"
    )
    assert type_changes_df.collect() == [
        ("feed", "version", "retyped", "string", "bigint")
    ]
    rescued = rescued_by_id(ingest(deployment))
    assert rescued.pop("last") == {"version": "2"}
    assert list(rescued.values()) == [None] * (SMALL_BATCH_MAX_FILES + 1)


def test_corrupt_or_unsupported_files_do_not_fail_ingestion(deployment, inbox):
    inbox.land(make_event("fits"))
    # Simulate a corrupt file with non-Parquet content.
    (inbox.folder / "broken.parquet").write_bytes(b"not parquet at all")
    for name, arrow_type in {
        "nanoseconds": pa.timestamp("ns"),
        "clock": pa.time32("ms"),
    }.items():
        pq.write_table(
            pa.table({"event_id": [name], "at": pa.array([5], arrow_type)}),
            inbox.folder / f"{name}.parquet",
        )
    events_df = ingest(deployment)
    assert rescued_by_id(events_df) == {"fits": None, "nanoseconds": {"at": "5"}}
    unreadable_paths = column(deployment.warehouse.read(DAMAGED_FILES_TABLE), "path")
    assert [path.rpartition("/")[2] for path in unreadable_paths] == [
        "broken.parquet",
        "clock.parquet",
    ]


def test_ingests_int96_and_int64_nanosecond_timestamps_in_same_batch(deployment, inbox):
    for encoding in ("int96", "int64"):
        table = pa.table(
            {"event_id": [encoding], "at": pa.array([5000], pa.timestamp("ns"))}
        )
        pq.write_table(
            table,
            inbox.folder / f"{encoding}.parquet",
            use_deprecated_int96_timestamps=encoding == "int96",
        )
    assert {
        event_id: [*rescued]
        for event_id, rescued in rescued_by_id(ingest(deployment)).items()
    } == {
        "int96": ["at"],
        "int64": ["at"],
    }


def test_corrupt_files_are_skipped_recorded_and_retryable(deployment, inbox):
    no_evolution_deployment = replace(deployment, evolution=Evolution.NONE)
    inbox.land(make_event("healthy"))
    files = [
        inbox.land(make_event(event_id), name=f"{event_id} %20.parquet")
        for event_id in ("cut", "garbled")
    ]
    original_contents = [file.read_bytes() for file in files]
    # Simulate corruption: one file is truncated, and the other has a valid footer but corrupt pages.
    files[0].write_bytes(original_contents[0][:100])
    files[1].write_bytes(
        original_contents[1][:4] + b"\xff" * 60 + original_contents[1][64:]
    )
    assert column(ingest(no_evolution_deployment)) == ["healthy"]
    paths = [f"file:{file}" for file in files]
    errors = dict(
        no_evolution_deployment.warehouse.read(DAMAGED_FILES_TABLE)
        .select("path", "error")
        .collect()
    )
    assert sorted(errors) == paths
    assert "not a Parquet file" in errors[paths[0]] and "Exception" in errors[paths[1]]
    for n_repaired, (file, content) in enumerate(
        zip(files, original_contents, strict=True), 1
    ):
        file.write_bytes(content)
        assert no_evolution_deployment.retry_damaged_files() == paths[n_repaired:]
        assert (
            column(no_evolution_deployment.warehouse.read(DAMAGED_FILES_TABLE), "path")
            == paths[n_repaired:]
        )
    assert column(ingest(no_evolution_deployment)) == ["cut", "garbled", "healthy"]


def test_file_repaired_during_interrupted_batch_is_ingested_once(
    deployment, inbox, monkeypatch
):
    def crash(*args, **kwargs):
        raise SimulatedCrash

    inbox.land(make_event("healthy"))
    file = inbox.land(make_event("cut"))
    original_bytes = file.read_bytes()
    # Truncate the file to simulate corruption.
    file.write_bytes(original_bytes[:100])
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(bronze, "append_batch", crash)
        ingest(deployment)
    file.write_bytes(original_bytes)
    assert deployment.retry_damaged_files() == [f"file:{file}"]
    ingest(deployment)
    assert deployment.retry_damaged_files() == []
    assert column(ingest(deployment)) == ["cut", "healthy"]


def test_detects_all_files_with_corrupt_pages_after_one_read_failure(spark, inbox):
    inbox.land(make_event("healthy"))
    corrupt_files = [inbox.land(make_event()) for _ in range(3)]
    for file in corrupt_files:
        # Simulate page corruption while leaving the footer valid.
        file.write_bytes(b"PAR1" + b"\xff" * 60 + file.read_bytes()[64:])
    with pytest.raises(Exception, match="FAILED_READ_FILE") as exc_info:
        spark.read.parquet(inbox.path).collect()
    read_errors = files_that_fail(
        exc_info.value, list_files(spark, inbox.path), "parquet"
    )
    assert sorted(read_errors) == [f"file:{file}" for file in corrupt_files]


def test_corrupt_file_in_single_file_batch_can_be_retried(deployment, inbox):
    file = inbox.land(make_event("cut"))
    original_bytes = file.read_bytes()
    # Truncate the file to simulate corruption.
    file.write_bytes(original_bytes[:100])
    assert column(ingest(deployment)) == []
    file.write_bytes(original_bytes)
    assert deployment.retry_damaged_files() == []
    assert column(ingest(deployment)) == ["cut"]


def test_spark_fallback_reads_footers_in_few_jobs(spark, inbox, caplog):
    for i in range(30):
        inbox.land_as_is({"event_id": "e", "version": i or "text"})
    sc = spark.sparkContext
    sc._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.landed.link./in", inbox.folder.as_uri()
    )
    sc.setJobGroup("footers", "Reading footers")
    scans = scan_files(list_files(spark, "viewfs://landed/in"))
    n_jobs = len(sc.statusTracker().getJobIdsForGroup("footers"))
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert sorted(df.count() for df in scans.by_schema) == [1, 29]
    assert n_jobs < 8 and "Arrow cannot open 30 files" in caplog.text


def test_ingests_empty_files_and_files_without_known_columns(deployment, inbox):
    (inbox.folder / "nothing.parquet").touch()
    assert ingest(deployment).count() == 0
    inbox.land()
    inbox.land_as_is({"landed_at": "not a time"})
    inbox.land_as_is({"event_id": None, "payload": None})
    assert ingest(deployment).filter("landed_at IS NOT NULL").select(
        "_rescued_data"
    ).collect() == [(None,), (None,)]


def test_file_is_ingested_once_regardless_of_modification_time(deployment, inbox):
    inbox.land(make_event("new"))
    ingest(deployment)
    old_mtime = datetime(2001, 2, 3, 4, tzinfo=UTC)
    os.utime(inbox.land_as_is({"event_id": "old"}), (old_mtime.timestamp(),) * 2)
    ingest(deployment)
    landed_at_by_id = dict(ingest(deployment).select("event_id", "landed_at").collect())
    assert landed_at_by_id == {
        "new": make_event()["landed_at"],
        "old": old_mtime.replace(tzinfo=None),
    }
    assert column(deployment.warehouse.read(BRONZE_TABLE)) == ["new", "old"]


def test_backlog_is_split_into_batches(deployment, inbox):
    for event_id in "abc":
        inbox.land(make_event(event_id))
    assert column(ingest(replace(deployment, max_files_per_batch=2))) == ["a", "b", "c"]
    assert len(deployment.warehouse.table(BRONZE_TABLE).labels()) == 2


def test_new_columns_fail_once_then_propagate_to_all_tables(deployment, inbox):
    evolving_deployment = replace(deployment, evolution=Evolution.ADD_NEW_COLUMNS)
    inbox.land(make_event("old"))
    evolving_deployment.refresh()
    inbox.land_as_is(make_event("new", order={"gift": True}, campaign="spring"))
    inbox.land_as_is(make_event("odd", version=2, Source="web"))
    with pytest.raises(NewFieldsError, match="campaign, payload.order.gift"):
        evolving_deployment.refresh()
    assert column(evolving_deployment.warehouse.read(BRONZE_TABLE)) == ["old"]

    evolving_deployment.refresh()
    orders_df = evolving_deployment.warehouse.read("silver_event_order").select(
        "event_id", "campaign", "payload.order.gift"
    )
    assert sorted(orders_df.collect()) == [("new", "spring", True), ("old", None, None)]
    assert rescued_by_id(evolving_deployment.warehouse.read(BAD_TABLE)) == {
        "odd": {"version": "2", "Source": "web"}
    }


def test_schema_evolution_skips_invalid_table_fields(deployment, inbox):
    inbox.land_as_is(
        make_event(
            **{"${env:HOME}": "a", "box": {"N": 1, "n": 2}, "never_filled": None}
        )
    )
    events_df = ingest(replace(deployment, evolution=Evolution.ADD_NEW_COLUMNS))
    assert rescued_by_id(events_df) == {
        "e1": {"${env:HOME}": "a", "box": '{"N":1,"n":2}'}
    }


def test_rescues_mismatched_values_from_orc_files(spark, deployment, inbox):
    spark.sql("SELECT 'fits' AS event_id, '1' AS version").write.orc(
        f"{inbox.path}/one"
    )
    spark.sql("SELECT 'odd' AS event_id, 2 AS version").write.orc(f"{inbox.path}/other")
    assert rescued_by_id(ingest(replace(deployment, source_format="orc"))) == {
        "fits": None,
        "odd": {"version": "2"},
    }


def test_fail_on_new_columns_raises_until_contract_is_updated(deployment, inbox):
    strict_deployment = replace(deployment, evolution=Evolution.FAIL_ON_NEW_COLUMNS)
    inbox.land(make_event("old"))
    ingest(strict_deployment)
    inbox.land_as_is(make_event("new", campaign="spring"))
    for _ in range(2):
        with pytest.raises(NewFieldsError) as exc_info:
            strict_deployment.refresh_with_restarts([BRONZE_TABLE])
        assert exc_info.value.fields == {"campaign": StringType()}
    assert column(strict_deployment.warehouse.read(BRONZE_TABLE)) == ["old"]
    assert column(
        ingest(
            replace(
                strict_deployment, contract=add_fields(CONTRACT, exc_info.value.fields)
            )
        )
    ) == ["new", "old"]


def test_evolution_none_drops_mismatched_values(deployment, inbox):
    inbox.land_as_is(make_event(campaign="spring", version=2))
    events_df = ingest(replace(deployment, evolution=Evolution.NONE))
    assert events_df.select("event_id", "version", "_rescued_data").collect() == [
        ("e1", None, None)
    ]


def test_rejects_unknown_source_format(deployment):
    with pytest.raises(ValueError, match="Unknown source format"):
        replace(deployment, source_format="xml")
