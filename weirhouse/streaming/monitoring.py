"""Streaming counters over the app monitoring topic.

The keys are skewed: one day or topic partition accounts for a large share of every batch. These
jobs therefore avoid per-key stateful operators, which would process each hot key in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.functions.dates import format_hour
from weirhouse.functions.totals import totals
from weirhouse.operators.frontier import get_low_watermark, collect_feed_values
from weirhouse.operators.ordered import KeyOrder, running_max, running_sum
from weirhouse.plans.feeds.monitoring import (
    COUNTER_KEY,
    COUNTER_VALUES,
    POSITION_COLUMNS,
    explode_counter_rows,
    parse_reports,
)
from weirhouse.sources.folders import Folder
from weirhouse.sources.formats import JSON_LINES
from weirhouse.sources.schemas import strings, union_all
from weirhouse.sources.scratch import materialized, create_scratch_folder
from weirhouse.sources.topics import Topic
from weirhouse.streaming.job import ClosingJob, StreamJob
from weirhouse.streaming.replay import replay_tables
from weirhouse.streaming.stores import AppendLog, KeyedStore, Outbox, Snapshot

COUNTER_SCHEMA = {"dt": "date", **strings("kind", "id"), "total_num": "bigint"}
COUNTER_UPDATE_SCHEMA = {
    "partition_no": "int",
    "msg_offset": "bigint",
    "row_no": "int",
    "dt": "date",
    **strings("kind", "id"),
    "all_kind_num": "bigint",
    "total_ts": "int",
    "total_num": "bigint",
    "success_num": "bigint",
}
HOUR_TOTAL_SCHEMA = {
    "partition_no": "int",
    "msg_hour": "string",
    "message_count": "bigint",
}
MERGED_HOUR_SCHEMA = {
    "msg_hour": "string",
    "totals": "array<struct<partition_no int, message_count bigint>>",
}


class MessageCounter(StreamJob):
    """Maintains the total message count under a single key."""

    inputs = ("apm_topic",)
    output_mode = "complete"

    def __init__(self, folder: Folder, key: str = "messages"):
        super().__init__(folder)
        self.key = F.lit(key).alias("counter_key")
        schema = {"counter_key": "string", "message_count": "bigint"}
        self.counter = KeyedStore(folder / "counter", schema, keys=["counter_key"])

    def transform(self, messages: DataFrame) -> DataFrame:
        return messages.agg(self.key, F.count("*").alias("message_count"))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.counter.upsert(batch_id, batch)

    def result(self) -> DataFrame:
        return self.counter.read().agg(self.key, *totals(["message_count"]))


class KpiCounters(StreamJob):
    """Emits running daily counters for each message's app and interfaces, including that message.

    Args:
        partitions: the number of partitions, if offsets are per partition, as in Kafka. Each batch is
            then ordered by time, partition and offset. By default, offsets define a global order.
        sink: an optional topic that the counters are also published to.
    """

    inputs = ("apm_topic",)

    def __init__(
        self, folder: Folder, partitions: int | None = None, sink: Topic | None = None
    ):
        super().__init__(folder)
        self.order = list(POSITION_COLUMNS) if partitions else ["msg_offset"]
        self.counters = KeyedStore(
            folder / "counters", COUNTER_SCHEMA, keys=COUNTER_KEY, day="dt"
        )
        self.topic = Outbox(folder / "updates", COUNTER_UPDATE_SCHEMA, JSON_LINES, sink)

    def transform(self, messages: DataFrame) -> DataFrame:
        return explode_counter_rows(parse_reports(messages)).selectExpr(
            "*", "1L AS total_num", "1L AS all_kind_num"
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with materialized(batch) as batch:
            stored_counts = self.counters.read(batch_id, like=batch.select("dt"))
            updated_counts = (
                union_all([batch, stored_counts])
                .groupBy(*COUNTER_KEY)
                .agg(*totals(["total_num", "all_kind_num"]))
            )
            self.together(
                lambda: self.topic.write(batch_id, self._running(batch, stored_counts)),
                lambda: self.counters.upsert(
                    batch_id, updated_counts.filter("all_kind_num > 0")
                ),
            )

    def _running(self, batch: DataFrame, stored_counts: DataFrame) -> DataFrame:
        # Stored counts have null positions, so they sort first and seed the running sums.
        df = union_all(
            [batch, stored_counts.withColumn("all_kind_num", F.col("total_num"))]
        )
        for counter_column, keys in (
            ("total_num", COUNTER_KEY),
            ("all_kind_num", ["dt", "kind"]),
        ):
            df = KeyOrder.sliced(batch, keys, self.order).scan(
                df, **{counter_column: running_sum(F.col(counter_column))}
            )
        updates = df.filter("msg_offset IS NOT NULL")
        return updates.selectExpr(
            "partition_no", "msg_offset", "row_no", *COUNTER_KEY, *COUNTER_VALUES
        )

    def result(self) -> DataFrame:
        return self.topic.read()


class HourlyFrontier(ClosingJob):
    """Emits one row of per-partition message counts for each hour, once the low watermark passes it.

    The low watermark is the slowest partition's latest hour. Late messages, from before their own
    partition's latest hour, are dropped. At the end of the input, the hour at the watermark is
    flushed too; later hours are never emitted.
    """

    inputs = ("apm_topic",)

    def __init__(self, folder: Folder, streams: int = 4):
        super().__init__(folder)
        self.streams = streams
        self.hours = AppendLog(folder / "hours", MERGED_HOUR_SCHEMA)
        self.held = Snapshot(folder / "held", HOUR_TOTAL_SCHEMA)

    def transform(self, messages: DataFrame) -> DataFrame:
        return messages.filter(
            F.col("partition_no").between(0, self.streams - 1)
        ).select(
            "partition_no",
            "msg_offset",
            format_hour(F.col("msg_ts")).alias("msg_hour"),
            F.lit(1).alias("message_count"),
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with materialized(batch) as messages, materialized(
            self._totals(messages, batch_id)
        ) as counts:
            is_closed = F.col("msg_hour") < self._frontier(counts)
            self.together(
                lambda: self._emit(batch_id, counts.filter(is_closed)),
                lambda: self.held.write(batch_id, counts.filter(~is_closed)),
            )

    def release(self, batch_name: str) -> None:
        pending_counts = self.held.read()
        self._emit(
            batch_name,
            pending_counts.filter(F.col("msg_hour") == self._frontier(pending_counts)),
        )

    def _totals(self, messages: DataFrame, batch_id: int) -> DataFrame:
        # Pending totals have null offsets, so they sort first; they include each partition's latest hour.
        df = union_all([messages, self.held.read(batch_id)])
        key_order = KeyOrder.sliced(messages, ["partition_no"], ["msg_offset"])
        return (
            key_order.scan(df, reached=running_max(F.col("msg_hour")))
            .filter("msg_offset IS NULL OR msg_hour = reached")
            .groupBy("partition_no", "msg_hour")
            .agg(*totals(["message_count"]))
        )

    def _frontier(self, counts: DataFrame) -> str:
        return get_low_watermark(counts, "partition_no", "msg_hour", self.streams) or ""

    def _emit(self, batch_id: int | str, counts: DataFrame) -> None:
        merged = collect_feed_values(
            counts, ["msg_hour"], "partition_no", ["message_count"], "totals"
        )
        self.hours.write(batch_id, merged)

    def result(self) -> DataFrame:
        return self.hours.read()


def message_counter_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all messages on the monitoring topic, including malformed ones."""
    return replay_tables(
        MessageCounter(create_scratch_folder(spark, "messages")), data_dir
    )


def kpi_counter_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running daily counters per app and interface after each report, for the live dashboard."""
    return replay_tables(
        KpiCounters(create_scratch_folder(spark, "kpi")), data_dir
    ).drop("partition_no")


def frontier_merge_stream(
    spark: SparkSession, data_dir: str, streams: int = 4
) -> DataFrame:
    """Return hourly message counts per partition, up to and including the low watermark."""
    return replay_tables(
        HourlyFrontier(create_scratch_folder(spark, "frontier"), streams), data_dir
    )
