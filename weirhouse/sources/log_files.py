"""A streaming source that tails log files.

Spark's file source reads each file once and misses later appends. This source keeps a journal
instead. Each entry lists the byte ranges appended since the previous entry. The stream offset is
just the entry count, so idle files add nothing to the checkpoint.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from typing import NamedTuple
from urllib.parse import quote, unquote
from zlib import crc32

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from weirhouse.sources.folders import Folder

_LOOK_BACK_BYTES = 1 << 16
# Files are fingerprinted by a checksum of up to this many leading bytes.
_HEAD_BYTES = 1 << 10
# Estimated cost of opening a file, expressed as the equivalent number of bytes read.
_OPEN_BYTES = 1 << 18
# Snapshot all file positions every N entries, so a restart replays only the end of the journal.
_SNAPSHOT_INTERVAL = 100


def tail_logs(
    logs_dir: Folder,
    journal_dir: Folder,
    batch_bytes: int | None = None,
    task_bytes: int = 32 << 20,
) -> DataFrame:
    """Stream complete lines and their byte offsets from ``<logs_dir>/<host>/<file_name>``.

    A file that was truncated, or has grown and has different leading bytes, is treated as rotated and
    read from the start as a new ``generation``. Host folder names are percent-decoded.

    Args:
        journal_dir: where file positions are stored. Like a checkpoint, it must not be shared by streams.
        batch_bytes: maximum bytes per micro-batch; unlimited by default.
    """
    # Pickle by value so that executors do not need this package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    logs_dir.spark.dataSource.register(GrowingLogs)
    limits = {"batch_bytes": batch_bytes or sys.maxsize, "task_bytes": task_bytes}
    return logs_dir.spark.readStream.load(
        logs_dir.uri, GrowingLogs.name(), journal=journal_dir.create().uri, **limits
    )


def open_location(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve an unescaped Spark URI to a PyArrow file system and path."""
    return fs.FileSystem.from_uri(quote(uri, safe=":/@"))


class GrowingLogs(DataSource):
    """The data source behind :func:`tail_logs`."""

    @classmethod
    def name(cls) -> str:
        return "growing_logs"

    def schema(self) -> str:
        return "host string, file_name string, byte_offset bigint, line string, generation bigint"

    def streamReader(self, schema) -> DataSourceStreamReader:
        options = self.options
        return _LogStreamReader(
            options["path"],
            options["journal"],
            int(options["batch_bytes"]),
            int(options["task_bytes"]),
        )


class _FileRange(NamedTuple):
    """A byte range covering the lines whose terminating newline falls in ``[start, end)``.

    ``generation`` is the ID of the journal entry in which this version of the file first appeared.
    ``checksum`` is the CRC32 of its first ``head_bytes`` bytes.
    """

    file: str
    generation: int
    start: int
    end: int
    head_bytes: int = 0
    checksum: int = 0

    def fits(self, head: bytes) -> bool:
        return crc32(head[: self.head_bytes]) == self.checksum


@dataclass
class _LogPartition(InputPartition):
    ranges: list[_FileRange]


class _Journal:
    def __init__(self, uri: str):
        self.files, self.root = open_location(uri)
        listing = self.files.get_file_info(fs.FileSelector(self.root))
        self.size = sum(entry.base_name.endswith(".json") for entry in listing)
        self.positions: dict[str, _FileRange] = {}
        for entry_id in range(
            max(self.size - 1, 0) // _SNAPSHOT_INTERVAL * _SNAPSHOT_INTERVAL, self.size
        ):
            self._advance(self.entry(entry_id))

    def entry(self, entry_id: int) -> list[_FileRange]:
        with self.files.open_input_stream(f"{self.root}/{entry_id}.json") as file:
            return [_FileRange(*fields) for fields in json.loads(file.readall())]

    def add(self, changes: list[_FileRange]) -> None:
        snapshot = (
            self.positions.values() if self.size % _SNAPSHOT_INTERVAL == 0 else ()
        )
        with self.files.open_output_stream(f"{self.root}/draft") as file:
            file.write(
                json.dumps(
                    [*(pos._replace(start=pos.end) for pos in snapshot), *changes]
                ).encode()
            )
        self.files.move(f"{self.root}/draft", f"{self.root}/{self.size}.json")
        self.size += 1
        self._advance(changes)

    def _advance(self, changes: list[_FileRange]) -> None:
        for file_range in changes:
            self.positions[file_range.file] = file_range
            if not file_range.end:
                del self.positions[file_range.file]


class _LogStreamReader(DataSourceStreamReader):
    def __init__(self, uri: str, journal_uri: str, batch_bytes: int, task_bytes: int):
        self.files, root = open_location(uri)
        self.root = root.rstrip("/")
        self.journal_uri = journal_uri
        self.batch_bytes = batch_bytes
        self.task_bytes = task_bytes

    @cached_property
    def journal(self) -> _Journal:
        return _Journal(self.journal_uri)

    def initialOffset(self) -> dict[str, int]:
        return {"entries": 0}

    def latestOffset(self) -> dict[str, int]:
        if changes := list(self._changes()):
            self.journal.add(changes)
        return {"entries": self.journal.size}

    def partitions(
        self, start: dict[str, int], end: dict[str, int]
    ) -> list[_LogPartition]:
        partitions = [_LogPartition([])]
        remaining_bytes = self.task_bytes
        for entry_id in range(start["entries"], end["entries"]):
            for file_range in self.journal.entry(entry_id):
                for split_start in range(
                    file_range.start, file_range.end, self.task_bytes
                ):
                    if remaining_bytes <= 0:
                        partitions.append(_LogPartition([]))
                        remaining_bytes = self.task_bytes
                    split_end = min(split_start + self.task_bytes, file_range.end)
                    partitions[-1].ranges.append(
                        file_range._replace(start=split_start, end=split_end)
                    )
                    remaining_bytes -= split_end - split_start + _OPEN_BYTES
        return partitions

    def read(self, partition: _LogPartition) -> Iterator[pa.RecordBatch]:
        for file_range in partition.ranges:
            path = f"{self.root}/{file_range.file}"
            # If the file was truncated, replaced or deleted since it was listed, these lines no longer exist.
            if (self.files.get_file_info(path).size or 0) < file_range.end:
                continue
            with self.files.open_input_file(path) as file:
                if not file_range.fits(file.read_at(_HEAD_BYTES, 0)):
                    continue
                line_start = _find_line_start(file, file_range.start)
                *lines, _partial_line = file.read_at(
                    file_range.end - line_start, line_start
                ).split(b"\n")
            if lines:
                host, _, file_name = file_range.file.rpartition("/")
                yield pa.RecordBatch.from_pydict(
                    {
                        "host": pa.repeat(unquote(host), len(lines)),
                        "file_name": pa.repeat(file_name, len(lines)),
                        "byte_offset": list(
                            accumulate(
                                (len(line) + 1 for line in lines[:-1]),
                                initial=line_start,
                            )
                        ),
                        "line": [line.decode(errors="replace") for line in lines],
                        "generation": pa.repeat(file_range.generation, len(lines)),
                    }
                )

    def _changes(self) -> Iterator[_FileRange]:
        """Yield an empty range per deleted or truncated file, then appended ranges up to the batch limit."""
        listing = self.files.get_file_info(fs.FileSelector(self.root, recursive=True))
        sizes = {
            entry.path.removeprefix(f"{self.root}/"): entry.size
            for entry in listing
            if entry.is_file
        }
        positions = dict(self.journal.positions)
        for file in [
            file for file, pos in positions.items() if sizes.get(file, 0) < pos.end
        ]:
            yield positions.pop(file)._replace(start=0, end=0)
        remaining_bytes = self.batch_bytes
        for file in sorted(sizes, key=lambda file: file.rpartition("/")[2]):
            initial_range = _FileRange(file, self.journal.size, 0, 0)
            last_range = positions.get(file, initial_range)
            if (
                remaining_bytes
                and sizes[file] > last_range.end
                and (head := self._head(file, sizes[file]))
            ):
                last_range = last_range if last_range.fits(head) else initial_range
                end = min(sizes[file], last_range.end + remaining_bytes)
                yield _FileRange(
                    file,
                    last_range.generation,
                    last_range.end,
                    end,
                    len(head),
                    crc32(head),
                )
                remaining_bytes -= end - last_range.end

    def _head(self, relative_path: str, listed_size: int) -> bytes | None:
        """Return a file's leading bytes, or None if they were truncated or deleted after listing."""
        try:
            with self.files.open_input_file(f"{self.root}/{relative_path}") as file:
                head = file.read_at(_HEAD_BYTES, 0)
        except FileNotFoundError:
            return None
        return head if len(head) >= min(listed_size, _HEAD_BYTES) else None


def _find_line_start(file: pa.NativeFile, position: int) -> int:
    """Return the start offset of the line containing the byte at ``position``."""
    while position > 0:
        block_start = max(0, position - _LOOK_BACK_BYTES)
        newline_index = file.read_at(position - block_start, block_start).rfind(b"\n")
        if newline_index >= 0:
            return block_start + newline_index + 1
        position = block_start
    return 0
