"""End-to-end reading-time pipeline: tailed log files -> topic -> totals, with line count reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirhouse.functions.templates import RollingFiles
from weirhouse.functions.totals import totals
from weirhouse.plans.feeds.reading import LOG_FILES
from weirhouse.sources.folders import Folder
from weirhouse.sources.log_files import tail_logs
from weirhouse.sources.schemas import strings, union_all
from weirhouse.sources.topics import KafkaTopic, Topic
from weirhouse.streaming.logs import NOT_AT_ALL, LogShipper, ReadTimeTotals
from weirhouse.streaming.stores import AppendLog

FILE_KEY = ("host", "file_name")


class _TotalsWithFileLineage(ReadTimeTotals):
    """Reading-time totals that also record each source file's contribution to each store key."""

    def __init__(self, folder: Folder, remember_for: str):
        super().__init__(folder, remember_for=remember_for)
        measure_schema = {"counted_lines": "bigint", "read_time": "bigint"}
        self.contributions = AppendLog(
            folder / "contributions",
            {**strings(*FILE_KEY, "store_key"), **measure_schema},
        )

    def count(self, readings: DataFrame, batch_id: int) -> None:
        contributions = readings.groupBy(*FILE_KEY, "store_key").agg(
            F.count("*").alias("counted_lines"), *totals(["read_time"])
        )
        self.together(
            lambda: self.totals.add(batch_id, readings),
            lambda: self.contributions.write(batch_id, contributions),
        )


class ReadingPipeline:
    """A log shipper and a consumer, decoupled by a topic, that each resume from their own checkpoint.

    Args:
        logs: the folder of log files to tail, laid out as ``<host>/<file_name>``.
        files: the template, start, end and period of the files to ship.
        topic: the topic for shipped lines; defaults to the shipper's output folder.
        batch_bytes: the maximum number of bytes that the shipper reads per batch.
        remember_for: the consumer's deduplication window for messages duplicated in the broker.
    """

    def __init__(
        self,
        folder: Folder,
        logs: Folder,
        files: RollingFiles = LOG_FILES,
        topic: Topic | None = None,
        batch_bytes: int | None = None,
        remember_for: str = "7 days",
    ):
        self.shipper = LogShipper(folder / "shipper", files, NOT_AT_ALL, topic)
        may_have_duplicates = isinstance(topic, KafkaTopic)
        self.consumer = _TotalsWithFileLineage(
            folder / "consumer", remember_for if may_have_duplicates else NOT_AT_ALL
        )
        self.lines = tail_logs(logs, self.shipper.folder / "journal", batch_bytes)
        self.messages = (topic or self.shipper.topic.as_topic()).stream()

    def ship(self) -> None:
        """Publish the log lines completed since the last call."""
        with self.shipper.running(self.lines) as drain:
            drain()

    def consume(self) -> None:
        """Aggregate the messages published since the last call."""
        self.consumer.catch_up(self.messages)

    def run(self) -> DataFrame:
        """Ship and consume all available lines, then return the report from :meth:`account`."""
        self.ship()
        self.consume()
        return self.account()

    def account(self) -> DataFrame:
        """Return a reconciliation report per host and file: committed offset and line counts by outcome."""
        end_position_expr = (
            "struct(generation, byte_offset + octet_length(line) + 1 AS end) AS reached"
        )
        stage_metrics = [
            self.shipper.result().selectExpr(
                *FILE_KEY, end_position_expr, "1 AS published_lines"
            ),
            self.consumer.contributions.read(),
            self.consumer.quarantine.read().selectExpr(
                *FILE_KEY, "1 AS quarantined_lines"
            ),
        ]
        return (
            union_all(stage_metrics)
            .groupBy(*FILE_KEY)
            .agg(
                F.max("reached")["end"].alias("committed_offset"),
                *totals(
                    [
                        "published_lines",
                        "counted_lines",
                        "quarantined_lines",
                        "read_time",
                    ]
                ),
                F.count_distinct("store_key").alias("store_keys"),
            )
        )
