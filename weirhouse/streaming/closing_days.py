"""Jobs that publish daily aggregates of the monitoring topic once, when they are final.

Spark's watermark advances only between batches and follows the fastest partition. Here each partition's
watermark advances at an exact message offset, and a day closes when the minimum watermark reaches it.
Which messages are late therefore depends on neither batch boundaries nor partition interleaving.
"""

from __future__ import annotations

from abc import abstractmethod
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.functions.totals import totals
from weirhouse.plans.feeds.monitoring import (
    COUNTER_KEY,
    explode_counter_rows,
    parse_reports,
)
from weirhouse.sources.folders import Folder
from weirhouse.sources.formats import JSON_LINES
from weirhouse.sources.schemas import Schema, conform_to_schema, strings
from weirhouse.sources.scratch import materialized, create_scratch_folder
from weirhouse.sources.topics import Topic
from weirhouse.streaming.job import StreamJob
from weirhouse.streaming.replay import replay_tables
from weirhouse.streaming.stores import AppendLog, KeyedStore, Outbox, ProgressStore

REPORT_SCHEMA = {
    "partition_no": "int",
    "msg_offset": "bigint",
    "msg_ts": "timestamp_ntz",
    "dt": "date",
    "app_id": "string",
    "calls": "array<struct<interfaceID string, state string, timeDuration string>>",
}


class DayClosingJob(StreamJob):
    """Aggregates ``counts`` by ``keys`` while a daily window is open, and publishes a ``summary`` when it closes.

    Args:
        lateness: the allowed lateness. A partition's watermark reaches a day at its first message at least this
            long after the day's end. Its subsequent messages for that day are written to the late-data log.
        partitions: the number of partitions, if offsets are per partition as in Kafka; messages from
            other partitions are ignored. By default, offsets are treated as ordered across the topic.
        sink: an optional topic that also receives the summaries.
    """

    inputs = ("apm_topic",)
    keys: Schema
    counts: tuple[str, ...]
    summary: Schema

    def __init__(
        self,
        folder: Folder,
        lateness: timedelta = timedelta(hours=2),
        partitions: int | None = None,
        sink: Topic | None = None,
    ):
        super().__init__(folder)
        if lateness < timedelta(0):
            raise ValueError("the lateness cannot be negative")
        self.lateness = lateness
        self.partitions = partitions
        state_schema = {**self.keys, **dict.fromkeys(self.counts, "bigint")}
        self.open = KeyedStore(
            folder / "open",
            state_schema,
            keys=list(self.keys),
            alive=f"{self.counts[0]} > 0",
            day="dt",
        )
        self.closed = Outbox(folder / "closed", self.summary, JSON_LINES, sink)
        self.late = AppendLog(folder / "late", REPORT_SCHEMA)
        self.progress = ProgressStore(folder / "progress")

    @abstractmethod
    def counted(self, reports_df: DataFrame) -> DataFrame:
        """Map reports to their ``keys`` and ``counts`` increments. The first count must be positive."""

    def summarised(self, daily_counts_df: DataFrame) -> DataFrame:
        """Build the ``summary`` for complete days from one row per key."""
        return daily_counts_df

    def transform(self, messages_df: DataFrame) -> DataFrame:
        if self.partitions:
            messages_df = messages_df.filter(
                F.col("partition_no").between(0, self.partitions - 1)
            )
        return parse_reports(messages_df).selectExpr(
            *REPORT_SCHEMA,
            f"{'partition_no' if self.partitions else 0} AS lane",
            f"date(msg_ts - INTERVAL {self.lateness.total_seconds():f} SECONDS) - 1 AS passes",
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        prev_watermarks = self.progress.read(batch_id).get(
            "passed", [str(date.min)] * (self.partitions or 1)
        )
        with materialized(batch_df) as batch_df:
            watermarks, is_late = _advance_watermarks(prev_watermarks, batch_df)
            is_closed = F.expr(f"dt <= DATE'{min(watermarks)}'")
            is_closing = is_closed & F.expr(f"dt > DATE'{min(prev_watermarks)}'")
            increments_df = conform_to_schema(
                self.counted(batch_df.filter(~is_late)), self.open.schema
            )
            closing_state_df = self.open.read(batch_id).filter(
                is_closing & F.lit(min(watermarks) > min(prev_watermarks))
            )
            final_counts_df = (
                increments_df.filter(is_closed)
                .union(closing_state_df)
                .groupBy(*self.keys)
                .agg(*totals(self.counts))
            )
            retractions_df = closing_state_df.withColumns(
                {name: -F.col(name) for name in self.counts}
            )
            self.together(
                lambda: self.late.write(batch_id, batch_df.filter(is_late)),
                lambda: self.closed.write(batch_id, self.summarised(final_counts_df)),
                lambda: self.open.add(
                    batch_id, increments_df.filter(~is_closed).union(retractions_df)
                ),
            )
        self.progress.write(batch_id, passed=watermarks)

    def result(self) -> DataFrame:
        return self.closed.read()


def _advance_watermarks(
    prev_watermarks: list[str], batch_df: DataFrame
) -> tuple[list[str], Column]:
    """Return each partition's watermark date after the batch, and a predicate matching late messages."""
    # One row per partition and calendar day: the first offset that would advance the watermark to that day.
    first_offsets = (
        batch_df.groupBy("lane", "passes")
        .agg(F.min("msg_offset").alias("offset"))
        .collect()
    )
    watermarks = list(prev_watermarks)
    late_conditions = [
        f"lane = {partition} AND dt <= DATE'{day}'"
        for partition, day in enumerate(prev_watermarks)
    ]
    for partition, day, offset in sorted(first_offsets, key=lambda row: row.offset):
        if str(day) > watermarks[partition]:
            watermarks[partition] = str(day)
            late_conditions.append(
                f"lane = {partition} AND dt <= DATE'{day}' AND msg_offset > {offset}"
            )
    return watermarks, F.expr(
        f"array_contains(array({', '.join(late_conditions)}), true)"
    )


class ClosedDays(DayClosingJob):
    """Publishes message and call counts per app for each closed day."""

    keys = {"dt": "date", "app_id": "string"}
    counts = ("message_count", "call_count")
    summary = {**keys, **dict.fromkeys(counts, "bigint")}

    def counted(self, reports_df: DataFrame) -> DataFrame:
        return reports_df.selectExpr(
            *self.keys, "1 AS message_count", "size(calls) AS call_count"
        )


class PeakRates(DayClosingJob):
    """Publishes the peak and latest transactions per second (TPS) of every app and interface for each closed day."""

    keys = {"dt": "date", **strings("kind", "id", "second")}
    counts = ("hits",)
    summary = {
        "dt": "date",
        **strings("kind", "id"),
        "max_tps": "bigint",
        "peak_time": "string",
        "cur_tps": "bigint",
    }

    def counted(self, reports_df: DataFrame) -> DataFrame:
        second_expr = "left(substring_index(string(msg_ts), ' ', -1), 8)"
        return explode_counter_rows(reports_df).selectExpr(
            *COUNTER_KEY, f"{second_expr} AS second", "1 AS hits"
        )

    def summarised(self, daily_counts_df: DataFrame) -> DataFrame:
        return daily_counts_df.groupBy(*COUNTER_KEY).agg(
            F.max("hits").alias("max_tps"),
            F.min(F.struct(-F.col("hits"), "second"))["second"].alias("peak_time"),
            F.max_by("hits", "second").alias("cur_tps"),
        )


def kpi_closed_days_stream(
    spark: SparkSession, data_dir: str, lateness: timedelta = timedelta(hours=2)
) -> DataFrame:
    """Publish final daily counters per app, routing late reports to the late-data log."""
    return replay_tables(
        ClosedDays(create_scratch_folder(spark, "closed-days"), lateness), data_dir
    )


def kpi_peak_rate_stream(
    spark: SparkSession,
    data_dir: str,
    lateness: timedelta = timedelta(hours=2),
    partitions: int = 4,
) -> DataFrame:
    """Publish each day's peak and latest TPS once every partition's watermark has reached that day."""
    return replay_tables(
        PeakRates(create_scratch_folder(spark, "peak-rates"), lateness, partitions),
        data_dir,
    )
