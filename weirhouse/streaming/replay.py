"""Backfills that replay archived rows through a streaming job, simulating the source topic."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.session import run_concurrently, preferring
from weirhouse.sources.schemas import get_schema
from weirhouse.sources.scratch import create_scratch_folder
from weirhouse.sources.tables import read_table, repartition_if_small
from weirhouse.sources.topics import FolderTopic
from weirhouse.streaming.job import ClosingJob, StreamJob

# Session settings: the target rows per replayed batch, and the minimum number of batches per archive.
BATCH_ROWS_SETTING = "spark.weirhouse.replayBatchRows"
DEFAULT_BATCH_ROWS = 50_000_000
BATCHES_SETTING = "spark.weirhouse.replayBatches"
DEFAULT_BATCHES = 3
OPEN_FILES = 4

# The column that defines each archived table's arrival order.
POSITION_COLUMN_BY_TABLE = {
    "stg_order": "line_seq",
    "stg_inventory": "line_seq",
    "read_log": "byte_offset",
    "apm_topic": "msg_offset",
    "packed_topic": "msg_offset",
    "binlog_events": "log_pos",
    "documents": "doc_id",
    "conversations": "conv_id",
}


def compute_range_boundaries(
    df: DataFrame, position: str, batches: int | None = None
) -> list[float]:
    """Return the boundaries that split ``position`` into ``batches`` ranges with similar row counts.

    Boundaries are inclusive upper bounds; the last range has none. By default, the number of
    batches is derived from the row count and the session settings.
    """
    if batches is None:
        get_conf = df.sparkSession.conf.get
        batches_by_size = math.ceil(
            df.count() / int(get_conf(BATCH_ROWS_SETTING, str(DEFAULT_BATCH_ROWS)))
        )
        batches = max(
            batches_by_size, int(get_conf(BATCHES_SETTING, str(DEFAULT_BATCHES)))
        )
    probabilities = [n / batches for n in range(1, batches)]
    return (
        df.approxQuantile(position, probabilities, 0.1 / batches)
        if probabilities
        else []
    )


class Archive:
    """Unmodified source rows, range-partitioned by a position column and published one range at a time."""

    def __init__(self, df: DataFrame, position: str, batches: int | None = None):
        spark = df.sparkSession
        boundaries = compute_range_boundaries(df, position, batches)
        lower_bounds_expr = f"filter(array({', '.join(f'{boundary!r}D' for boundary in boundaries)}), cut -> cut < {position})"
        folder = create_scratch_folder(spark, "replay")
        self._waiting = folder / "waiting"
        self.topic = FolderTopic(folder / "topic", get_schema(df))
        ranged_df = df.withColumn("range", F.expr(f"size({lower_bounds_expr})"))
        # One concurrent writer per range lets a task skip the sort before a partitioned write.
        with preferring(spark, "spark.sql.maxConcurrentOutputFileWriters", OPEN_FILES):
            ranged_df.write.partitionBy("range").parquet(self._waiting.path)

    @classmethod
    def of(
        cls, spark: SparkSession, data_dir: str, table: str, batches: int | None = None
    ) -> Archive:
        """Create an archive from a source table."""
        return cls(
            repartition_if_small(read_table(spark, data_dir, table)),
            POSITION_COLUMN_BY_TABLE[table],
            batches,
        )

    def deliveries(self) -> Iterator[int]:
        """Move the next range into the topic on each iteration and yield its ID."""
        range_ids = [name.removeprefix("range=") for name in self._waiting.names()]
        for range_id in sorted(
            int(range_id) for range_id in range_ids if range_id.isdigit()
        ):
            (self._waiting / f"range={range_id}").move_to(
                self.topic.folder / str(range_id)
            )
            yield range_id


def replay(job: StreamJob, *archives: Archive) -> DataFrame:
    """Run the job over the full archives, one range of each at a time, and return its result."""
    with job.running(*(archive.topic.stream() for archive in archives)) as drain:
        for _ in zip_longest(*(archive.deliveries() for archive in archives)):
            drain()
    if isinstance(job, ClosingJob):
        job.finish()
    return job.result()


def replay_tables(job: StreamJob, data_dir: str) -> DataFrame:
    """Run the job over the archived tables of all its inputs and return its result."""
    archive_factories = [
        partial(Archive.of, job.spark, data_dir, table) for table in job.inputs
    ]
    return replay(job, *run_concurrently(job.spark, archive_factories))
