"""Spark session configuration, shared scratch storage for intermediate results, and concurrent query planning."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording a Python call site for every column expression costs more than planning the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # With isolated class loaders, every streaming query would recompile the same wide projections.
    "spark.sql.artifact.isolation.enabled": "false",
    # Streaming state can have one key per order, which the default state store would keep on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# For local mode. Without Hadoop's native library, each checksum file and each checked rename spawns a subprocess.
LOCAL_SETTINGS = {
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.shuffle.partitions": "8",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:ReservedCodeCacheSize=512m",
}
_PLANNING_THREADS = 8
_TASKS_PER_CORE = 3
_MAX_SCAN_BYTES = 32 << 20


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the library's defaults. Omit ``master`` when using ``spark-submit``."""
    local = LOCAL_SETTINGS if master and master.startswith("local") else {}
    builder = SparkSession.builder.appName("eventgate").config(
        map={**DEFAULT_SETTINGS, **local, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings for the duration of a ``with`` block."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_scan_split_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that split file scans into smaller partitions, excluding any already set on the session.

    Spark targets one task per core, but files rarely bin-pack evenly, so most cores sit idle during the last wave.
    It also allows 128 MB of input per task, which expands to gigabytes when sorted for a partitioned write.
    """
    settings = {
        "spark.sql.files.minPartitionNum": _TASKS_PER_CORE
        * spark.sparkContext.defaultParallelism,
        "spark.sql.files.maxPartitionBytes": _MAX_SCAN_BYTES,
    }
    return {
        key: str(value)
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }


def new_scratch_path(spark: SparkSession) -> str:
    """Return an unused path below ``spark.checkpoint.dir``, which every executor can reach.

    A local session without that setting gets a temporary folder. A cluster must name one.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="eventgate-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/eventgate-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared scratch storage as Parquet and read it back.

    The result has its lineage truncated, survives executor loss and gives the planner size statistics.
    """
    scratch_path = new_scratch_path(df.sparkSession)
    df.write.parquet(scratch_path)
    return df.sparkSession.read.schema(df.schema).parquet(scratch_path)


def map_concurrently[T, R](
    spark: SparkSession, func: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Map ``func`` over ``items`` in a thread pool, preserving order. Intended for calls that mostly block on Spark."""
    with ThreadPoolExecutor(_PLANNING_THREADS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return [future.result() for future in futures]
