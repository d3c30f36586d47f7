"""State stores for streaming jobs, persisted as one folder per micro-batch.

Batch N reads only folders before N and writes only folder N, which is committed by a rename and
is immutable afterwards. A batch that Spark replays after a restart therefore sees the same state
as its first attempt and skips writes that were already committed, giving exactly-once semantics.
A job must write each of its stores in every batch.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirhouse.functions.totals import totals
from weirhouse.operators.latest import get_latest_per_key
from weirhouse.operators.lookup import filter_by_keys
from weirhouse.sources.folders import Folder
from weirhouse.sources.formats import PARQUET, FileFormat
from weirhouse.sources.schemas import Schema, conform_to_schema, empty
from weirhouse.sources.topics import FolderTopic, Topic

BATCH_ID_COLUMN = "batch_id"
# The key hash column, and the maximum number of keys that a lookup pushes down as equality predicates.
SLOT_COLUMN = "_slot"
MAX_PUSHED_KEYS = 1_000
PAGE_ROWS = 4_096


@dataclass(frozen=True)
class BatchFolders:
    """Stores rows with a fixed schema in folders named ``batch_id=N``."""

    folder: Folder
    schema: Schema
    format: FileFormat = PARQUET

    def write(self, batch_id: int | str, df: DataFrame) -> None:
        """Write a batch, unless a previous attempt already committed it."""
        if self.has(batch_id):
            # Spark's internal state only advances if the replayed batch is fully evaluated.
            df.write.format("noop").mode("append").save()
            return
        staging_folder = self.folder / "_drafts" / uuid.uuid4().hex
        self._write_files(conform_to_schema(df, self.schema), staging_folder)
        staging_folder.move_to(self._batch(batch_id))

    def has(self, batch_id: int | str) -> bool:
        """Return whether the batch has been committed."""
        return self._batch(batch_id).exists()

    def batch_count(self) -> int:
        """Return the ID of the next batch to be written."""
        batch_ids = [
            name.removeprefix(f"{BATCH_ID_COLUMN}=") for name in self.folder.names()
        ]
        return max(
            (int(batch_id) + 1 for batch_id in batch_ids if batch_id.isdigit()),
            default=0,
        )

    def _write_files(self, df: DataFrame, target: Folder) -> None:
        self.format.write(df, target.path)

    def _batch(self, batch_id: int | str) -> Folder:
        return self.folder / f"{BATCH_ID_COLUMN}={batch_id}"

    def _read(self, batch_ids: Sequence[int], **extra_columns: str) -> DataFrame:
        schema = {**self.schema, **extra_columns, BATCH_ID_COLUMN: "bigint"}
        if not batch_ids:
            return empty(self.folder.spark, schema)
        paths = [self._batch(batch_id).path for batch_id in batch_ids]
        return self.format.using(basePath=self.folder.path).read(
            self.folder.spark, paths, schema
        )


class AppendLog(BatchFolders):
    """An append-only store, such as an output topic or a quarantine."""

    def read(self) -> DataFrame:
        """Return the rows of all committed batches."""
        if not self.folder.exists():
            return empty(self.folder.spark, self.schema)
        recursive_format = self.format.using(recursiveFileLookup=True)
        return recursive_format.read(self.folder.spark, self.folder.path, self.schema)

    def as_topic(self) -> FolderTopic:
        """Expose the log as a topic for downstream jobs."""
        return FolderTopic(self.folder, self.schema, self.format)


@dataclass(frozen=True)
class Outbox(AppendLog):
    """An output log that also publishes each batch to an optional ``sink``.

    A batch is persisted before it is sent, so a retry sends identical data. Delivery is exactly-once
    to a folder and at-least-once to Kafka, which gets a duplicate if the job stops between sending
    a batch and marking it as sent.
    """

    sink: Topic | None = None

    def write(self, batch_id: int | str, df: DataFrame) -> None:
        super().write(batch_id, df)
        sent_marker = self.folder / "_sent" / str(batch_id)
        if self.sink and not sent_marker.exists():
            stored = self.format.read(
                self.folder.spark, self._batch(batch_id).path, self.schema
            )
            self.sink.send(
                stored, f"{uuid.uuid5(uuid.NAMESPACE_URL, self.folder.uri)}-{batch_id}"
            )
            sent_marker.create()


class Snapshot(BatchFolders):
    """State that is small enough to be rewritten in full by every batch."""

    def read(self, before: int | None = None) -> DataFrame:
        """Return the state as of the start of batch ``before``, or the latest state by default."""
        end = self.batch_count() if before is None else before
        return self._read(range(max(end - 1, 0), end)).drop(BATCH_ID_COLUMN)


@dataclass(frozen=True, kw_only=True)
class KeyedStore(BatchFolders):
    """A merge-on-read table that supports upserts, with a write cost proportional to the batch size.

    A batch writes only changed rows, and reads return the latest row per key. By default, every 16th
    batch also compacts the previous 15, every 256th the previous 255, and so on. Reads therefore
    open few folders, and write amplification stays low however long the job runs.

    Files are sorted by day and key hash for data skipping. A lookup skips days that are not in the
    batch and, if it has few keys, reads only the Parquet pages that may contain them.

    Attributes:
        keys: the primary key columns.
        alive: a SQL predicate; rows that fail it are tombstones for deleted keys.
        day: a non-null date column among the keys, if there is one.
    """

    keys: Sequence[str]
    alive: str = "true"
    day: str | None = None
    compact_every: int = 16

    def __post_init__(self):
        if self.compact_every < 2:
            raise ValueError("compaction needs at least two batches to merge")

    def read(
        self, before: int | None = None, like: DataFrame | None = None
    ) -> DataFrame:
        """Return the table as of the start of batch ``before``, or the latest version by default.

        If ``like`` is given, return only rows that match it on the key columns it contains.
        """
        batch_ids = self._folders(0, self.batch_count() if before is None else before)
        df = self._read(batch_ids, **{SLOT_COLUMN: "int"})
        if like is not None and batch_ids:
            df = self._matching(df, like)
        if len(batch_ids) > 1:
            df = get_latest_per_key(df, self.keys, BATCH_ID_COLUMN)
        return df.filter(self.alive).selectExpr(*self.schema)

    def upsert(self, batch_id: int, df: DataFrame) -> None:
        """Insert or update the given rows, which must have unique keys."""
        df = conform_to_schema(df, self.schema)
        first_batch_id = self._first_held_by(batch_id)
        if batches_to_compact := self._folders(first_batch_id, batch_id):
            combined = df.withColumn(BATCH_ID_COLUMN, F.lit(batch_id)).unionByName(
                self._read(batches_to_compact)
            )
            df = get_latest_per_key(combined, self.keys, BATCH_ID_COLUMN)
        if first_batch_id == 0:
            df = df.filter(self.alive)
        self.write(batch_id, df)

    def add(self, batch_id: int, increments: DataFrame) -> None:
        """Add the per-key sum of ``increments`` to every non-key column."""
        combined = conform_to_schema(increments, self.schema).unionByName(
            self.read(batch_id, like=increments)
        )
        measure_columns = [name for name in self.schema if name not in self.keys]
        self.upsert(
            batch_id, combined.groupBy(*self.keys).agg(*totals(measure_columns))
        )

    def superseded(self) -> list[Folder]:
        """Return the folders that can be expired, as neither a current read nor a replay of the last batch needs them."""
        end = self.batch_count()
        required_ids = {*self._folders(0, end), *self._folders(0, end - 1)}
        return [
            self._batch(batch_id)
            for batch_id in range(end)
            if batch_id not in required_ids and self.has(batch_id)
        ]

    @property
    def _slot(self) -> Column:
        return F.hash(*(F.col(key).cast(self.schema[key]) for key in self.keys))

    def _write_files(self, df: DataFrame, target: Folder) -> None:
        sorted_df = df.withColumn(SLOT_COLUMN, self._slot).sortWithinPartitions(
            *filter(None, [self.day, SLOT_COLUMN])
        )
        self.format.using(**{"parquet.page.row.count.limit": PAGE_ROWS}).write(
            sorted_df, target.path
        )

    def _matching(self, df: DataFrame, like: DataFrame) -> DataFrame:
        join_keys = [key for key in self.keys if key in like.columns]
        days = F.collect_set(self.day) if self.day in join_keys else F.lit(None)
        key_count = (
            F.approx_count_distinct(self._slot)
            if len(join_keys) == len(self.keys)
            else F.lit(None)
        )
        days, key_count = like.agg(days, key_count).first()
        if days is not None:
            df = df.filter(F.col(self.day).isin(days))
        if key_count is not None and key_count <= MAX_PUSHED_KEYS:
            # Parquet prunes pages for each ORed equality predicate, but treats an IN list as one min/max range.
            key_hashes = like.select(self._slot).distinct().collect()
            df = df.filter(
                " OR ".join(f"{SLOT_COLUMN} = {key_hash}" for key_hash, in key_hashes)
                or "false"
            )
        return filter_by_keys(df, like, join_keys)

    def _first_held_by(self, batch_id: int) -> int:
        """Return the ID of the earliest batch whose changes are included in this batch's folder."""
        batch_span = 1
        while (batch_id + 1) % (batch_span * self.compact_every) == 0:
            batch_span *= self.compact_every
        return batch_id + 1 - batch_span

    def _folders(self, start: int, end: int) -> list[int]:
        """Return the IDs of the batches whose folders together cover all changes in ``[start, end)``."""
        batch_ids = []
        while end > start:
            batch_ids.append(end - 1)
            end = self._first_held_by(end - 1)
        return batch_ids


@dataclass(frozen=True)
class ProgressStore:
    """Stores small per-batch metadata as JSON, such as the job's current position."""

    folder: Folder

    def read(self, before: int) -> dict[str, Any]:
        """Return the values as of the start of batch ``before``."""
        return self.folder.read_json(f"{before - 1}.json") if before else {}

    def write(self, batch_id: int, **values: Any) -> None:
        """Record the values at the end of a batch, unless a previous attempt already did."""
        if self.folder.read_json(f"{batch_id}.json") is None:
            self.folder.write_json(f"{batch_id}.json", values)
