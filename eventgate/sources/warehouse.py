"""External Parquet tables in a single namespace, and their storage layout.

::

    <root>/<catalog>/<schema>/generations/<number>/<table>/
        versions/<number>/<label>/*.parquet    the catalog points to the latest version
        staging/                               writes in progress
        pending/, published/                   size markers for each labelled write, before and after its rename
        days/                                  the landing date range of each write
        checkpoint/                            checkpoint of the streaming query that writes to the table
        readers/, rewrites/, replaced/         see :mod:`eventgate.sources.rewrites`

Rows are written to ``staging`` and published with a single rename under a label, such as a micro-batch ID. Readers
never see partial writes, and a retried writer can detect that its rows were already published. This requires atomic
directory renames and a single writer per table at a time. A directory smaller than its recorded size is never
treated as a completed write.

Data written by earlier runs is never deleted. Old versions, generations and replaced files remain until the
storage retention policy expires them.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from eventgate.functions.sql import identifier, literal, type_ddl
from eventgate.session import map_concurrently
from eventgate.sources.catalog import Namespace
from eventgate.sources.landing import file_stream_reader
from eventgate.sources.rewrites import RewriteLog, parse_rewrite_day
from eventgate.sources.storage import HadoopPath, OwnedFolderRegistry

# Batch write options. For string-heavy events, zstd alone writes faster than dictionary encoding at a similar size.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
    # Dictionary filtering lets a route skip row groups that do not contain its event type.
    "parquet.enable.dictionary#event_type": "true",
    "parquet.size.statistics.enabled": "false",
    # Files are split across tasks by row group. The 128 MB default would give the next layer one busy task per file.
    "parquet.block.size": str(16 << 20),
}

# Object stores that lack atomic renames unless configured with a hierarchical namespace.
_COPY_ON_RENAME_SCHEMES = ("s3:", "s3a:", "s3n:", "gs:", "wasb:", "wasbs:")
_OWNER_PROPERTY = "eventgate.home"
_COLUMNS_PROPERTY = "eventgate.columns"
_LAST_APPEND_PROPERTY = "eventgate.last_append"


class IncompleteWriteError(OSError):
    """Raised when a table contains a partial write that must be removed manually before retrying."""


class Warehouse:
    """Manages the tables owned by one deployment. Namespaces that share a root remain isolated.

    ``names`` overrides table names in the catalog; a key ending in ``_`` is matched as a prefix. Object stores are
    rejected unless the caller sets ``atomic_renames`` to confirm support, for example via a hierarchical namespace.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        namespace: Namespace,
        names: Mapping[str, str] | None = None,
        atomic_renames: bool = False,
    ) -> None:
        default_fs = spark._jsc.hadoopConfiguration().get("fs.defaultFS")
        if not atomic_renames and (
            root if ":" in root else default_fs
        ).lower().startswith(_COPY_ON_RENAME_SCHEMES):
            raise ValueError(
                f"{root} may rename folders by copying, so that a crash would leave half a batch."
            )
        self.spark = spark
        self.namespace = namespace
        self.own_folders = OwnedFolderRegistry()
        self._names = dict(names or {})
        self._schemas: dict[str, StructType] = {}
        self._home = (
            HadoopPath(spark, root)
            / _validate_folder_name(namespace.catalog)
            / _validate_folder_name(namespace.schema)
        )
        # Hash the path, because Spark redacts properties containing words such as "token" in DESCRIBE output.
        self._owner = _digest(str(self._home))
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {identifier(*namespace)} LOCATION {literal(f'{self._home}/managed')}"
        )
        self._open_generation(
            max(map(int, (self._home / "generations").names()), default=0)
        )

    def table(self, name: str) -> Table:
        """Return the named table in the current generation, whether or not it has been declared."""
        return Table(self, name)

    def catalog_name(self, name: str) -> str:
        """Return the unqualified catalog name of a table or view, applying any name override."""
        for old, new in sorted(self._names.items(), reverse=True):
            if name == old or (old.endswith("_") and name.startswith(old)):
                return new + name.removeprefix(old)
        return name

    def qualify(self, name: str) -> str:
        """Return the fully qualified catalog name of a table or view."""
        return self.namespace.qualify(self.catalog_name(name))

    def start_over(self) -> None:
        """Start a new generation with empty tables and fresh streaming checkpoints."""
        self._open_generation(self._generation + 1)

    def declare_table(
        self,
        name: str,
        schema: StructType,
        location: HadoopPath,
        comment: str,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Create or update an external table with the given schema and location, without modifying any data."""
        qualified_name = self.qualify(name)
        location_sql = literal(str(location))
        columns_ddl = ", ".join(
            f"{identifier(field.name)} {type_ddl(field.dataType)}" for field in schema
        )
        schema_hash = _digest(columns_ddl)
        existing_entry = self._own_entry(qualified_name)
        self._schemas[name] = schema
        if (
            existing_entry
            and existing_entry["table_properties"].get(_COLUMNS_PROPERTY) == schema_hash
        ):
            if existing_entry["location"] != str(location):
                self.spark.sql(
                    f"ALTER TABLE {qualified_name} SET LOCATION {location_sql}"
                )
            return
        if existing_entry:
            # ALTER TABLE cannot add nested fields to a Parquet table, so drop and recreate the catalog entry.
            self.spark.sql(
                f"DROP {'VIEW' if existing_entry['type'] == 'VIEW' else 'TABLE'} {qualified_name}"
            )
        partition_columns = ", ".join(map(identifier, partition_by))
        layout_clause = (
            f"PARTITIONED BY ({partition_columns})"
            if partition_columns
            else "OPTIONS (recursiveFileLookup true)"
        )
        self.spark.sql(
            f"""CREATE TABLE {qualified_name} ({columns_ddl}) USING parquet {layout_clause} LOCATION {location_sql} COMMENT {literal(comment)}
            TBLPROPERTIES ('{_OWNER_PROPERTY}' = '{self._owner}', '{_COLUMNS_PROPERTY}' = '{schema_hash}')"""
        )

    def declare_view(self, name: str, query: str, comment: str) -> None:
        """Create a view with schema evolution, unless this warehouse already uses the name."""
        qualified_name = self.qualify(name)
        if not self._own_entry(qualified_name):
            self.spark.sql(
                f"""CREATE VIEW {qualified_name} COMMENT {literal(comment)} WITH SCHEMA EVOLUTION
                TBLPROPERTIES ('{_OWNER_PROPERTY}' = '{self._owner}') AS {query}"""
            )

    def read(self, name: str) -> DataFrame:
        """Read a table or view in this namespace."""
        return self.spark.read.table(self.qualify(name))

    def schema_of(self, name: str) -> StructType:
        """Return a table's schema. Tables declared by this instance use a cached schema to avoid listing files."""
        return self._schemas.get(name) or self.read(name).schema

    def read_each(
        self, names: Sequence[str], *columns: str | Column
    ) -> dict[str, DataFrame]:
        """Select the same columns from several tables or views, returning DataFrames keyed by name."""
        return dict(
            map_concurrently(
                self.spark, lambda name: (name, self.read(name).select(*columns)), names
            )
        )

    def _open_generation(self, generation: int) -> None:
        self._generation = generation
        self.folder = self._home / f"generations/{generation:04d}"
        self.folder.make_folder()

    def _own_entry(self, qualified_name: str) -> dict | None:
        """Return a table or view's catalog metadata, or None if absent. Raise if this warehouse does not own it."""
        if not self.spark.catalog.tableExists(qualified_name):
            return None
        entry = json.loads(
            self.spark.sql(f"DESCRIBE EXTENDED {qualified_name} AS JSON").collect()[0][
                0
            ]
        )
        if entry.get("table_properties", {}).get(_OWNER_PROPERTY) != self._owner:
            raise ValueError(
                f"{qualified_name} exists and does not belong to the warehouse at {self._home}."
            )
        return entry


class Table:
    """A table that supports appends, full overwrites and partial rewrites."""

    def __init__(self, warehouse: Warehouse, name: str) -> None:
        self.warehouse = warehouse
        self.name = name
        self.qualified_name = warehouse.qualify(name)
        self.folder = warehouse.folder / _validate_folder_name(name)
        self.checkpoint = self.folder / "checkpoint"
        self.rewrites = RewriteLog(self.folder, warehouse.own_folders)

    @property
    def location(self) -> HadoopPath:
        """The data directory of the current version."""
        return self._version(self._last_version())

    def declare(self, schema: StructType, comment: str) -> Table:
        """Register the table in the catalog. Newly added fields are null for existing rows.

        Also completes any rewrite interrupted after its commit, so no job starts from a partially applied rewrite.
        """
        location = self.location
        location.make_folder()
        self.warehouse.declare_table(self.name, schema, location, comment)
        self._finish_rewrite()
        return self

    def read(self) -> DataFrame:
        """Read the table through the catalog."""
        return self.warehouse.read(self.name)

    def snapshot(self, label: str | None = None) -> DataFrame:
        """Read the current rows, or only those appended under ``label``. Later appends do not affect the result.

        Directories are passed explicitly because Spark treats two scans of one directory within a query as identical.
        """
        return self.read_parts([label] if label else self.labels())

    def read_parts(self, relative_paths: Sequence[str]) -> DataFrame:
        """Read labels or files by table-relative path. Corrupt or missing files fail regardless of session settings."""
        location = self.location
        schema = self.warehouse.schema_of(self.name)
        reader = self.warehouse.spark.read.schema(schema).options(
            ignoreCorruptFiles=False, ignoreMissingFiles=False
        )
        return reader.parquet(
            *(f"{location}/{path}" for path in relative_paths), recursiveFileLookup=True
        )

    def note_days(self, label: str, min_date: date, max_date: date) -> None:
        """Record a write's landing date range so that reads for other dates can skip it."""
        (
            self.folder / f"days/{min_date}_{max_date}_{_validate_folder_name(label)}"
        ).make_folder()

    def read_landed(self, since: date | None, before: date | None) -> DataFrame:
        """Read writes that may contain rows landed in ``[since, before)``, pruning the rest before listing files."""
        if not (since or before):
            return self.read()
        labels = self.labels()
        date_ranges = [name.split("_", 2) for name in (self.folder / "days").names()]
        date_ranges += [
            (day, day, label) for label in labels if (day := parse_rewrite_day(label))
        ]
        start = str(since or date.min)
        end = str(before or date.max)
        pruned_labels = {
            label
            for min_date, max_date, label in date_ranges
            if max_date < start or min_date >= end
        }
        return self.read_parts(
            [label for label in labels if label not in pruned_labels]
        )

    def stream(
        self,
        max_files: int | None = None,
        subdir_glob: str | None = None,
        reader: str | None = None,
    ) -> DataFrame:
        """Read the table as a stream, including future appends.

        ``max_files`` splits a backlog into separately committed batches. Without it, an append never spans batches.
        ``subdir_glob`` selects subdirectories within each append; the others are not listed.
        Streams with a ``reader`` name receive no duplicates; unnamed streams receive rewritten rows again.
        """
        stream_reader = file_stream_reader(self.warehouse.spark, max_files)
        if subdir_glob is None:
            stream_df = stream_reader.table(self.qualified_name)
        else:
            schema = self.warehouse.schema_of(self.name)
            stream_df = stream_reader.schema(schema).parquet(
                f"{self.location}/*/{subdir_glob}", recursiveFileLookup=True
            )
        return (
            self.rewrites.new_to(_validate_folder_name(reader), stream_df)
            if reader
            else stream_df
        )

    def was_written(self) -> bool:
        """Return whether any write has been published, including an empty batch."""
        return self.location.has_match("*")

    def labels(self) -> list[str]:
        """Return the labels of the writes in the current version."""
        return self.location.names()

    def holds(self, label: str) -> bool:
        """Return whether a write was ever published under ``label``, even if it has since been replaced and expired."""
        published_marker = self.folder / f"published/{_validate_folder_name(label)}"
        data_dirs = self.folder.matches(f"versions/*/{label}")
        if published_marker.exists():
            if (
                not (self.location / label).exists()
                or published_marker.read_text() == data_dirs[-1].extent()
            ):
                return True
            if self.rewrites.took_from(label):
                return True
        elif not data_dirs:
            return False
        else:
            for pending_marker in self.folder.matches(f"pending/{label}@*"):
                if pending_marker.read_text() == data_dirs[-1].extent():
                    pending_marker.move_to(published_marker)
                    return True
        raise IncompleteWriteError(
            f"{data_dirs[-1]} is not known to be whole. Remove it and {published_marker}, and run again."
        )

    def append(self, rows: DataFrame, label: str) -> None:
        """Append rows idempotently, skipping the write if ``label`` was already published."""
        if not self.holds(label):
            with self.appending(label) as staging_dir:
                rows.write.parquet(str(staging_dir))

    def replace(self, rows: DataFrame, label: str) -> None:
        """Overwrite the table with ``rows``, which may be derived from its current contents."""
        with self.replacing() as staging_dir:
            rows.write.parquet(str(staging_dir / _validate_folder_name(label)))

    def replace_once(self, rows: DataFrame, label: str) -> None:
        """Overwrite the table idempotently, skipping the write if ``label`` was already published."""
        if not self.holds(label):
            with self.replacing() as staging_dir:
                rows.write.parquet(str(staging_dir / label))
                pending_marker = self._record(label, staging_dir / label)
            pending_marker.move_to(self.folder / f"published/{label}")

    @contextmanager
    def appending(self, label: str) -> Iterator[HadoopPath]:
        """Yield a staging directory and append it to the table on success."""
        staging_dir = self._staging_folder()
        yield staging_dir
        pending_marker = self._record(label, staging_dir)
        target_dir = self.location / label
        staging_dir.move_to(target_dir)
        self.warehouse.own_folders.add(target_dir)
        pending_marker.move_to(self.folder / f"published/{label}")
        self._announce(label)

    @contextmanager
    def rewriting(self, replaced_paths: Sequence[str]) -> Iterator[HadoopPath]:
        """Yield a staging directory, to be partitioned by landing day, that replaces these labels or files on success.

        Every named reader must have consumed all of ``replaced_paths``. Requires exclusive access to the table.
        """
        for marker_name in (self.folder / "pending").names():
            self.holds(marker_name.partition("@")[0])
        staging_dir = self._staging_folder()
        yield staging_dir
        self.rewrites.commit(staging_dir, replaced_paths)
        self._finish_rewrite()

    @contextmanager
    def replacing(self) -> Iterator[HadoopPath]:
        """Yield a staging directory and publish it as the table's next version on success."""
        version_dir = self._version(self._last_version() + 1)
        staging_dir = self._staging_folder()
        yield staging_dir
        staging_dir.move_to(version_dir)
        self.warehouse.spark.sql(
            f"ALTER TABLE {self.qualified_name} SET LOCATION {literal(str(version_dir))}"
        )

    def _record(self, label: str, data_dir: HadoopPath) -> HadoopPath:
        pending_marker = (
            self.folder / f"pending/{_validate_folder_name(label)}@{uuid.uuid4().hex}"
        )
        pending_marker.write_text(data_dir.extent())
        return pending_marker

    def _finish_rewrite(self) -> None:
        if self.rewrites.is_unfinished():
            self.rewrites.finish(self.location)
            self._announce("rewrite")

    def _announce(self, label: str) -> None:
        """Invalidate the session's cached file listing for the table. REFRESH TABLE would relist every file."""
        last_append_property = f"'{_LAST_APPEND_PROPERTY}' = {literal(label)}"
        self.warehouse.spark.sql(
            f"ALTER TABLE {self.qualified_name} SET TBLPROPERTIES ({last_append_property})"
        )

    def _last_version(self) -> int:
        return max(map(int, (self.folder / "versions").names()), default=0)

    def _version(self, version: int) -> HadoopPath:
        return self.folder / f"versions/{version:010d}"

    def _staging_folder(self) -> HadoopPath:
        return self.folder / f"staging/{uuid.uuid4().hex}"


def get_parquet_options(rows: DataFrame) -> dict[str, str]:
    """Return Parquet write options for ``rows``, enabling data-skipping statistics only on top-level columns.

    Computing min/max statistics for every nested field is expensive, and events are not sorted by those fields.
    """
    stats_key = "parquet.column.statistics.enabled"
    return {
        **_PARQUET_OPTIONS,
        stats_key: "false",
        **{f"{stats_key}#{name}": "true" for name in rows.columns},
    }


def save(table: Table, rows: DataFrame, comment: str) -> DataFrame:
    """Declare a table, overwrite it with ``rows`` and read it back."""
    if table.checkpoint.exists():
        raise ValueError(
            f"{table.qualified_name} is fed by a stream and cannot be saved over."
        )
    table.declare(rows.schema, comment).replace(rows, "saved")
    return table.read()


def load(table: Table) -> DataFrame:
    """Read data written by :func:`save`, even if the table is not registered in this session's catalog."""
    if not table.was_written():
        raise ValueError(f"Nothing has been saved as {table.qualified_name}.")
    return table.warehouse.spark.read.parquet(
        str(table.location), recursiveFileLookup=True
    )


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _validate_folder_name(name: str) -> str:
    """Validate that ``name`` is a safe, non-hidden path segment and return it."""
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*", name):
        raise ValueError(
            f"{name!r} must start with a letter or digit and hold only those, '_', '.' and '-'."
        )
    return name
