"""Hadoop file system helpers and bookmarks for incremental jobs."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A path on any Hadoop-compatible file system, such as HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return f"Folder({self.path!r})"

    @cached_property
    def _location(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, as Spark reports it for input files."""
        return self._files.makeQualified(self._location).toString()

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def parent(self) -> Folder:
        parent_path, separator, _ = self.path.rpartition("/")
        return Folder(self.spark, parent_path if separator else ".")

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def create(self) -> Folder:
        self._files.mkdirs(self._location)
        return self

    def create_temporary(self, prefix: str) -> Folder:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        child = self._new_child(prefix)
        self._files.deleteOnExit(child._location)
        return child

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[Folder]:
        """Create a uniquely named subfolder that is deleted when the context exits."""
        child = self._new_child(prefix)
        try:
            yield child
        finally:
            self._files.delete(child._location, True)

    def _new_child(self, prefix: str) -> Folder:
        return (self / f"{prefix}-{uuid.uuid4().hex}").create()

    def names(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._location)
        )

    def move_to(self, target: Folder) -> None:
        """Rename this path to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(target.path)
        target.parent.create()
        if not self._files.rename(self._location, target._location):
            raise OSError(f"could not move {self.path} to {target.path}")

    def write_json(self, name: str, value: Any) -> None:
        """Create a small JSON file via a temp file and rename, so readers never see a partial write."""
        temp_file = self / f".{name}.{uuid.uuid4().hex}"
        stream = self._files.create(temp_file._location, False)
        try:
            stream.write(json.dumps(value).encode())
        finally:
            stream.close()
        temp_file.move_to(self / name)

    def read_json(self, name: str) -> Any | None:
        """Read a small JSON file, or return None if it does not exist."""
        file = self / name
        if not file.exists():
            return None
        stream = self._files.open(file._location)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()


class Bookmark:
    """Tracks an incremental job's progress. Each update writes a new file, so updates are atomic."""

    def __init__(self, folder: Folder):
        self.folder = folder

    def _updates(self) -> list[str]:
        return [name for name in self.folder.names() if name.endswith(".json")]

    def read(self) -> dict[str, Any]:
        """Return the latest values, or an empty dict before the first run."""
        updates = self._updates()
        return self.folder.read_json(updates[-1]) if updates else {}

    def write(self, **values: Any) -> None:
        """Replace all values atomically."""
        updates = self._updates()
        next_version = int(updates[-1].removesuffix(".json")) + 1 if updates else 0
        self.folder.write_json(f"{next_version:010d}.json", values)
