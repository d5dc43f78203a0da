"""Read Parquet or ORC files with heterogeneous schemas.

A Spark scan uses a single schema: it drops unknown fields and fails on type changes. This module therefore reads every
file's footer first, groups the files by schema and plans one scan per group.
"""

from __future__ import annotations

import hashlib
import itertools
import logging
import re
from collections import defaultdict
from typing import NamedTuple
from urllib.parse import quote, unquote

import pyarrow as pa
import pyarrow.dataset as arrow_dataset
import pyarrow.parquet as arrow_parquet
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventgate.session import map_concurrently

logger = logging.getLogger(__name__)

# Up to this many footers are read on the driver, which is faster than starting a job and its Python workers.
SMALL_BATCH_MAX_FILES = 64
# Spark must read a whole file to pass its footer to Python, which is only worthwhile up to this size.
_MAX_FETCHED_BYTES = 128 << 20
_FILES_PER_JOB = 10_000
_READ_BATCH_SIZE = 4096
# Spark errors caused by corrupt or unsupported file content. Any other error must fail the run so that it is retried.
_CONTENT_ERROR_PATTERN = "CANNOT_READ_FILE_FOOTER|PARQUET_TYPE_(ILLEGAL|NOT_RECOGNIZED|NOT_SUPPORTED)|COLUMN_ALREADY_EXISTS"


class FileScans(NamedTuple):
    """One DataFrame per distinct schema, plus error messages keyed by path for files that Spark cannot open."""

    by_schema: list[DataFrame]
    unreadable: dict[str, str]


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursively list the ``path`` of every non-hidden file under a directory or glob, without opening any."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(path)
        .select("path")
    )


def describe_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Return each file's ``path``, ``modificationTime``, ``length`` and ``content`` (read only if referenced)."""
    return spark.read.format("binaryFile").load(list(map(_escape_glob, paths)))


def scan_files(files: DataFrame, file_format: str = "parquet") -> FileScans:
    """Plan scans for all ``files``. Paths are collected to the driver, so the caller must limit the file count."""
    paths = [path for (path,) in files.select("path").collect()]
    if len(paths) <= SMALL_BATCH_MAX_FILES:
        return _scan_small_batch(files.sparkSession, paths, file_format)
    digests = _fill_missing_digests(
        files.sparkSession,
        dict(_with_schema_digest(files, file_format).collect()),
        file_format,
    )
    return _plan_scans(files.sparkSession, digests, file_format)


def files_that_fail(
    error: Exception, files: DataFrame, file_format: str
) -> dict[str, str]:
    """Return errors by path for the ``files`` that fail when read individually, provided ``error`` names one of them.

    Corruption rarely affects just one file, so one job checks the data pages of the rest to avoid a failed write each.
    """
    if not (
        match := re.search(
            r"FAILED_READ_FILE\.(?!FILE_NOT_EXIST).*? file (\S+)\. ", str(error)
        )
    ):
        return {}
    spark = files.sparkSession
    bad_path = re.sub(":///", ":/", unquote(match[1]))
    if files.filter(F.col("path") == bad_path).isEmpty() or not (
        cause := _find_read_error(spark, bad_path, file_format)
    ):
        return {}

    def detect_corruption(paths: pa.Array) -> pa.Array:
        return pa.array(
            [_has_corrupt_pages(path, file_format) for path in paths.to_pylist()],
            pa.bool_(),
        )

    others = files.select("path").filter(F.col("path") != bad_path)
    flagged = (
        []
        if others.isEmpty()
        else others.filter(F.arrow_udf(detect_corruption, "boolean")("path")).collect()
    )
    errors = map_concurrently(
        spark,
        lambda row: (row.path, _find_read_error(spark, row.path, file_format)),
        flagged,
    )
    return {bad_path: cause} | {path: message for path, message in errors if message}


def scan_one_file_per_schema(
    files: DataFrame, file_format: str = "parquet"
) -> FileScans:
    """Read the footers of any number of files and plan a scan of at least one file per distinct schema."""
    paths = [path for (path,) in files.select("path").take(SMALL_BATCH_MAX_FILES + 1)]
    if len(paths) <= SMALL_BATCH_MAX_FILES:
        return _scan_small_batch(files.sparkSession, paths, file_format)
    sample_files = (
        _with_schema_digest(files, file_format)
        .groupBy("digest")
        .agg(F.min("path").alias("path"))
    )
    spark, path_by_digest = files.sparkSession, {}
    for batch in itertools.batched(
        sample_files.select("path", "digest").toLocalIterator(), _FILES_PER_JOB
    ):
        path_by_digest |= {
            digest: path
            for path, digest in _fill_missing_digests(
                spark, dict(batch), file_format
            ).items()
        }
    return _plan_scans(
        spark, {path: digest for digest, path in path_by_digest.items()}, file_format
    )


def _scan_small_batch(
    spark: SparkSession, paths: list[str], file_format: str
) -> FileScans:
    digests = {path: _schema_digest(path, file_format) for path in paths}
    return _plan_scans(
        spark, _fill_missing_digests(spark, digests, file_format), file_format
    )


def _with_schema_digest(files: DataFrame, file_format: str) -> DataFrame:
    def compute_digests(paths: pa.Array) -> pa.Array:
        return pa.array(
            [_schema_digest(path, file_format) for path in paths.to_pylist()],
            pa.string(),
        )

    return files.select(
        "path", F.arrow_udf(compute_digests, "string")("path").alias("digest")
    )


def _schema_digest(path: str, file_format: str) -> str:
    """Hash a file's schema. If Arrow cannot open it, return its path so that Spark handles it as a separate group."""
    try:
        (fragment,) = arrow_dataset.dataset(
            _to_arrow_uri(path), pa.schema([]), file_format
        ).get_fragments()
        if file_format == "parquet":
            return _parquet_schema_digest(fragment.metadata)
        return hashlib.sha256(
            fragment.physical_schema.remove_metadata().serialize()
        ).hexdigest()
    except (OSError, pa.ArrowException):
        return path


def _has_corrupt_pages(path: str, file_format: str) -> bool:
    """Return whether Arrow can open a file but cannot read all of its rows."""
    dataset = None
    try:
        dataset = arrow_dataset.dataset(_to_arrow_uri(path), format=file_format)
        return (
            sum(
                map(
                    len,
                    dataset.to_batches(batch_size=_READ_BATCH_SIZE, use_threads=False),
                )
            )
            != dataset.count_rows()
        )
    except (OSError, pa.ArrowException):
        return dataset is not None


def _to_arrow_uri(path: str) -> str:
    return quote(re.sub("^s3[an]:", "s3:", path), safe=":/@")


def _find_read_error(spark: SparkSession, path: str, file_format: str) -> str | None:
    """Read a whole file with Spark and return the root cause of a ``FAILED_READ_FILE`` error, or None otherwise."""
    try:
        spark.read.load(_escape_glob(path), file_format).write.format("noop").save(
            mode="append"
        )
    except (Py4JJavaError, PySparkException) as error:
        return _extract_root_cause(error) if "FAILED_READ_FILE" in str(error) else None
    return None


def _parquet_schema_digest(footer: arrow_parquet.FileMetaData) -> str:
    """Hash the metadata Spark uses for schema inference. Arrow types conflate INT96 with nanosecond timestamps."""
    physical_schema = repr(footer.schema).partition("\n")[2].encode()
    spark_schema = (footer.metadata or {}).get(
        b"org.apache.spark.sql.parquet.row.metadata", b""
    )
    return hashlib.sha256(physical_schema + spark_schema).hexdigest()


def _compute_digests_with_spark(
    spark: SparkSession, paths: list[str]
) -> dict[str, str]:
    """Compute schema digests in a single job for Parquet files on a file system that only Spark can access."""

    def hash_footer(footer: bytes) -> str | None:
        try:
            return _parquet_schema_digest(
                arrow_parquet.read_metadata(pa.BufferReader(footer))
            )
        except (OSError, pa.ArrowException):
            return None

    def hash_footers(footers: pa.Array) -> pa.Array:
        return pa.array(map(hash_footer, footers.to_pylist()), pa.string())

    # A Parquet file ends with the footer, its 4-byte little-endian length and a 4-byte magic number.
    length = F.conv(
        F.hex(F.concat(*(F.substring("content", -pos, 1) for pos in range(5, 9)))),
        16,
        10,
    ).try_cast("int")
    size = F.least(length.cast("bigint") + 8, F.col("length")).cast("int")
    files = describe_files(spark, paths)
    footers = files.filter(F.col("length") <= _MAX_FETCHED_BYTES).select(
        "path", F.substring("content", -size, size)
    )
    rows = (
        footers.toDF("path", "footer")
        .select("path", F.arrow_udf(hash_footers, "string")("footer"))
        .collect()
    )
    return {path: digest for path, digest in rows if digest}


def _fill_missing_digests(
    spark: SparkSession, digest_by_path: dict[str, str], file_format: str
) -> dict[str, str]:
    """Fall back to Spark for files Arrow could not open. Each file still missing a digest costs a separate job."""
    if unopened := [path for path, digest in digest_by_path.items() if digest == path]:
        logger.warning(
            "Arrow cannot open %d files, such as %s, so Spark reads them.",
            len(unopened),
            unopened[0],
        )
    if len(unopened) > 1 and file_format == "parquet":
        return digest_by_path | _compute_digests_with_spark(spark, unopened)
    return digest_by_path


def _plan_scans(
    spark: SparkSession, digest_by_path: dict[str, str], file_format: str
) -> FileScans:
    paths_by_digest = defaultdict(list)
    paths_by_schema = defaultdict(list)
    for path, digest in sorted(digest_by_path.items()):
        paths_by_digest[digest].append(path)
    groups = list(paths_by_digest.values())
    schemas = map_concurrently(
        spark, lambda paths: _read_schema(spark, paths[0], file_format), groups
    )
    unreadable = {}
    for schema_or_error, paths in zip(schemas, groups, strict=True):
        if isinstance(schema_or_error, StructType):
            paths_by_schema[schema_or_error].extend(paths)
        else:
            unreadable |= dict.fromkeys(paths, schema_or_error)

    def build_scan(schema: StructType) -> DataFrame:
        return spark.read.load(
            list(map(_escape_glob, paths_by_schema[schema])), file_format, schema
        )

    return FileScans(map_concurrently(spark, build_scan, paths_by_schema), unreadable)


def _read_schema(spark: SparkSession, path: str, file_format: str) -> StructType | str:
    """Return a file's schema, or an error message if Spark cannot read its content as ``file_format``."""
    try:
        return spark.read.load(_escape_glob(path), file_format).schema
    except (Py4JJavaError, AnalysisException) as error:
        if not re.search(_CONTENT_ERROR_PATTERN, str(error)):
            raise
        return _extract_root_cause(error)


def _extract_root_cause(error: Exception) -> str:
    """Return the last ``Caused by`` message in a stack trace, falling back to the error's first line."""
    causes = re.findall(r"^Caused by: (.+)", str(error), re.MULTILINE)
    return causes[-1] if causes else str(error).strip().partition("\n")[0]


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark treats the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
