"""Utilities for directories and small files on any file system Spark is configured to use."""

from __future__ import annotations

import copy
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class HadoopPath:
    """A Hadoop file system path with an interface similar to ``pathlib.Path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        unqualified_path = self._path_class(path)
        self._file_system = unqualified_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._text = self._file_system.makeQualified(unqualified_path).toString()

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> HadoopPath:
        return self._at(f"{self._text}/{name}")

    @property
    def parent(self) -> HadoopPath:
        """The parent directory of this path."""
        return self._at(self._text.rpartition("/")[0])

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._file_system.exists(self._path())

    def matches(self, pattern: str) -> list[HadoopPath]:
        """Return the paths under this directory that match a glob pattern."""
        statuses = self._file_system.globStatus((self / pattern)._path()) or []
        return [self._at(status.getPath().toString()) for status in statuses]

    def usage(self) -> tuple[int, int]:
        """Return the file count and total bytes under this directory."""
        summary = self._file_system.getContentSummary(self._path())
        return summary.getFileCount(), summary.getLength()

    def extent(self) -> str:
        """Return the file count and total bytes under this directory as a summary string."""
        n_files, n_bytes = self.usage()
        return f"{n_files} files, {n_bytes} bytes"

    def has_match(self, pattern: str) -> bool:
        """Return whether any path under this directory matches a glob pattern."""
        return bool(self._file_system.globStatus((self / pattern)._path()))

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if this directory does not exist."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName()
            for status in self._file_system.listStatus(self._path())
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def make_folder(self) -> None:
        """Create this directory and its parents if they do not exist."""
        self._file_system.mkdirs(self._path())

    def move_to(self, target: HadoopPath) -> None:
        """Rename this file or directory, raising ``FileExistsError`` if the target exists."""
        if target.exists():
            raise FileExistsError(str(target))
        target.parent.make_folder()
        if not self._file_system.rename(self._path(), target._path()):
            raise OSError(f"Could not rename {self} to {target}.")

    def read_text(self) -> str:
        """Read a small UTF-8 file."""
        stream = self._file_system.open(self._path())
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create a small UTF-8 file atomically."""
        temp_path = self.parent / f".{uuid.uuid4().hex}"
        stream = self._file_system.create(temp_path._path(), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_path.move_to(self)

    def _at(self, uri: str) -> HadoopPath:
        new_path = copy.copy(self)
        new_path._text = uri
        return new_path

    def _path(self) -> JavaObject:
        return self._path_class(self._text)


class OwnedFolderRegistry:
    """In-memory registry of the directories written by this run, which are the only ones the library may delete."""

    def __init__(self) -> None:
        self._paths: set[str] = set()

    def __contains__(self, location: HadoopPath) -> bool:
        segments = str(location).split("/")
        return any(
            "/".join(segments[:depth]) in self._paths
            for depth in range(len(segments), 0, -1)
        )

    def add(self, directory: HadoopPath) -> None:
        """Register a directory whose contents were written entirely by this run."""
        self._paths.add(str(directory))

    def remove(self, location: HadoopPath) -> None:
        """Delete a registered directory or a path inside one."""
        if location not in self:
            raise PermissionError(f"{location} was not written by this run.")
        if not location._file_system.delete(location._path(), True):
            raise OSError(f"Could not remove {location}.")
