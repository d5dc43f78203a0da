"""Rewrite a table's data files without redelivering their rows to streaming readers.

::

    rewrites/<number>/                      new files partitioned by landing day, and a manifest of what they replace
    versions/*/rewrite-<number>-<day>/      final location of each daily partition
    readers/<name>                          rewrite count when the reader first started
    replaced/<number>/                      archive of replaced files written by earlier runs

A file stream treats every unseen path as new data. Each reader therefore skips rewrites committed after it started,
since it has already consumed those rows from the original files. Readers that start later get the history from the
rewritten files.

A single rename commits a rewrite, and all subsequent steps are idempotent. Replaced files are deleted if this run
wrote them. Otherwise they are archived, and the storage owner is responsible for purging them.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventgate.sources.storage import HadoopPath, OwnedFolderRegistry

_REWRITE_PREFIX = "rewrite-"
_MANIFEST_FILE = "_replaces.json"
_DONE_MARKER = "_done"


def parse_rewrite_day(label: str) -> str | None:
    """Return the landing day encoded in a rewrite label, or None for any other label."""
    return label.split("-", 2)[2] if label.startswith(_REWRITE_PREFIX) else None


class RewriteLog:
    """Tracks the rewrites and named streaming readers of the table in ``table_dir``."""

    def __init__(
        self, table_dir: HadoopPath, owned_folders: OwnedFolderRegistry
    ) -> None:
        self._folder = table_dir
        self._own_folders = owned_folders
        self.replaced = table_dir / "replaced"

    def readers(self) -> list[str]:
        """Return the names of the table's registered streaming readers."""
        return (self._folder / "readers").names()

    def new_to(self, reader: str, stream_df: DataFrame) -> DataFrame:
        """Register ``reader`` if needed and filter out rewrites committed since then, without opening their files."""
        start_marker = self._folder / f"readers/{reader}"
        if not start_marker.exists():
            start_marker.write_text(str(len(self._numbers())))
        file_path = stream_df.metadataColumn("_metadata")["file_path"]
        rewrite_number = F.regexp_extract(
            file_path, rf"/versions/\d+/{_REWRITE_PREFIX}(\d+)-", 1
        ).try_cast("int")
        return stream_df.filter(
            ~file_path.contains(_REWRITE_PREFIX)
            | (F.coalesce(rewrite_number, F.lit(0)) <= int(start_marker.read_text()))
        )

    def took_from(self, label: str) -> bool:
        """Return whether a rewrite replaced individual files under ``label``, leaving it below its original size."""
        return (self._folder / f"rewrites/_thinned/{label}").exists()

    def commit(self, staging_dir: HadoopPath, replaced_paths: Sequence[str]) -> None:
        """Commit ``staging_dir``, partitioned by landing day, as the replacement for the given labels or files."""
        (staging_dir / _MANIFEST_FILE).write_text(json.dumps(list(replaced_paths)))
        rewrite_dir = self._folder / f"rewrites/{len(self._numbers()) + 1:06d}"
        staging_dir.move_to(rewrite_dir)
        self._own_folders.add(rewrite_dir)

    def is_unfinished(self) -> bool:
        """Return whether the latest rewrite is committed but not yet fully applied."""
        rewrite_numbers = self._numbers()
        return (
            bool(rewrite_numbers)
            and not (
                self._folder / f"rewrites/{rewrite_numbers[-1]}/{_DONE_MARKER}"
            ).exists()
        )

    def finish(self, location: HadoopPath) -> None:
        """Apply the remaining steps of the latest rewrite to the table data at ``location``."""
        rewrite_number = self._numbers()[-1]
        rewrite_dir = self._folder / f"rewrites/{rewrite_number}"
        for replaced_path in json.loads((rewrite_dir / _MANIFEST_FILE).read_text()):
            label, _, file_path = replaced_path.partition("/")
            if file_path:
                (self._folder / f"rewrites/_thinned/{label}").make_folder()
            self._take_out(
                location / replaced_path,
                self.replaced / f"{rewrite_number}/{replaced_path}",
            )
        for partition_dir in rewrite_dir.matches("*=*"):
            target_dir = (
                location
                / f"{_REWRITE_PREFIX}{rewrite_number}-{str(partition_dir).rpartition('=')[2]}"
            )
            partition_dir.move_to(target_dir)
            if rewrite_dir in self._own_folders:
                self._own_folders.add(target_dir)
        (rewrite_dir / _DONE_MARKER).make_folder()

    def _numbers(self) -> list[str]:
        return (self._folder / "rewrites").names()

    def _take_out(self, path: HadoopPath, archive_path: HadoopPath) -> None:
        if not path.exists():
            return
        if path in self._own_folders:
            self._own_folders.remove(path)
        else:
            path.move_to(archive_path)
