"""Topics backed by Kafka or a directory of incoming files, usable as streaming sources and sinks."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.sources.folders import Folder
from weirhouse.sources.formats import PARQUET, FileFormat
from weirhouse.sources.schemas import Schema, to_ddl

KAFKA_SCHEME = "kafka://"
MESSAGE_SCHEMA = {
    "msg_offset": "bigint",
    "partition_no": "int",
    "msg_ts": "timestamp_ntz",
    "payload": "string",
}


@dataclass(frozen=True)
class FolderTopic:
    """A directory-backed topic. Each micro-batch reads all new files, or the oldest ``files_per_batch`` of them."""

    folder: Folder
    schema: Schema
    format: FileFormat = PARQUET
    files_per_batch: int | None = None

    def stream(self) -> DataFrame:
        """Read the directory as a stream, creating it if it does not exist."""
        options = {**self.format.options, "recursiveFileLookup": True}
        if self.files_per_batch:
            options["maxFilesPerTrigger"] = self.files_per_batch
        reader = self.folder.spark.readStream.format(self.format.source).schema(
            to_ddl(self.schema)
        )
        return reader.load(self.folder.create().path, **options)

    def send(self, df: DataFrame, batch_name: str) -> None:
        """Publish the rows atomically. Idempotent: a ``batch_name`` that was already sent is skipped."""
        if not (self.folder / batch_name).exists():
            staging_dir = self.folder / "_drafts" / uuid.uuid4().hex
            self.format.write(df, staging_dir.path)
            staging_dir.move_to(self.folder / batch_name)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the Spark Kafka connector on the session's classpath.

    Attributes:
        schema: a subset of ``MESSAGE_SCHEMA``, or the schema of the topic's JSON payloads.
        start: the starting offsets to use when there is no checkpoint.
    """

    spark: SparkSession
    servers: str
    name: str
    schema: Schema
    messages_per_batch: int | None = None
    start: str = "earliest"

    def stream(self) -> DataFrame:
        """Read the topic as a stream."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": self.start,
        }
        if self.messages_per_batch:
            options["maxOffsetsPerTrigger"] = self.messages_per_batch
        messages_df = to_messages(self.spark.readStream.load(format="kafka", **options))
        if self.schema.keys() <= MESSAGE_SCHEMA.keys():
            return messages_df.select(*self.schema)
        return messages_df.select(
            F.inline(F.array(F.from_json("payload", to_ddl(self.schema))))
        )

    def send(self, df: DataFrame, batch_name: str) -> None:
        """Publish each row as an unkeyed JSON message. ``batch_name`` is ignored, so retries produce duplicates."""
        to_json_values(df).write.save(
            format="kafka", topic=self.name, **{"kafka.bootstrap.servers": self.servers}
        )


Topic = FolderTopic | KafkaTopic


def open_topic(
    spark: SparkSession, location: str, schema: Schema, batch_size: int | None = None
) -> Topic:
    """Open ``kafka://<servers>/<topic>`` or a Parquet directory; ``batch_size`` counts messages or files respectively."""
    if location.startswith(KAFKA_SCHEME):
        servers, _, topic_name = location.removeprefix(KAFKA_SCHEME).rpartition("/")
        return KafkaTopic(spark, servers, topic_name, schema, batch_size)
    return FolderTopic(Folder(spark, location), schema, files_per_batch=batch_size)


def to_messages(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka records to ``MESSAGE_SCHEMA`` rows. Offsets only order messages within a partition."""
    return kafka_df.selectExpr(
        "`offset` AS msg_offset",
        "`partition` AS partition_no",
        "timestampadd(MICROSECOND, unix_micros(`timestamp`), TIMESTAMP_NTZ'1970-01-01') AS msg_ts",
        "string(value) AS payload",
    )


def to_json_values(df: DataFrame) -> DataFrame:
    """Serialize each row to JSON in a ``value`` column, unless ``value`` is already the only column."""
    if df.columns == ["value"]:
        return df
    return df.select(
        F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("value")
    )
