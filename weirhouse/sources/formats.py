"""File formats for exports, warehouse tables and topics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from weirhouse.session import (
    estimate_bytes_per_core,
    preferring,
    get_shuffle_partitions,
)
from weirhouse.sources.schemas import Schema, to_ddl

# Compressed text is not splittable, so these also bound the input size of downstream read tasks.
MIN_TASK_BYTES, MAX_TASK_BYTES = 4 << 20, 64 << 20
# Enough hash buckets that a small partition rarely collides with a skewed one and gets split with it.
FOLDER_BUCKETS = 2_000


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source and the options needed to round-trip data through it."""

    source: str
    options: Mapping[str, object] = field(default_factory=dict)

    def using(self, **options: object) -> FileFormat:
        """Return a copy with added or overridden options, such as ``compression="bzip2"``."""
        return FileFormat(self.source, {**self.options, **options})

    def read(
        self, spark: SparkSession, paths: str | list[str], schema: Schema
    ) -> DataFrame:
        """Read files with an explicit schema, without schema inference."""
        reader = (
            spark.read.format(self.source)
            .schema(to_ddl(schema))
            .options(**self.options)
        )
        # By default Spark starts one listing task per date partition, which costs more than the listing itself.
        listing_parallelism_key = (
            "spark.sql.sources.parallelPartitionDiscovery.parallelism"
        )
        with preferring(
            spark, listing_parallelism_key, spark.sparkContext.defaultParallelism
        ):
            return reader.load(paths)

    def write(
        self,
        df: DataFrame,
        path: str,
        partition_by: Sequence[str] = (),
        mode: str = "errorifexists",
        gather: bool = True,
    ) -> None:
        """Write a DataFrame, with one directory level per partition column.

        Partitioned writes are first rebalanced on the partition columns: a small partition gets one
        file instead of one per task, while a skewed one is split across tasks according to its size.
        Set ``gather=False`` to skip this shuffle when each task writes to only a few partitions.
        """
        if not (partition_by and gather):
            df.write.save(
                path, self.source, mode, list(partition_by) or None, **self.options
            )
            return
        spark = df.sparkSession
        task_bytes = min(
            max(estimate_bytes_per_core(df), MIN_TASK_BYTES), MAX_TASK_BYTES
        )
        with (
            # File count drives task cost, so avoid coalescing small partitions into too few tasks.
            preferring(
                spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize", 1
            ),
            preferring(
                spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", task_bytes
            ),
        ):
            rebalanced_df = df.hint(
                "rebalance",
                max(get_shuffle_partitions(spark), FOLDER_BUCKETS),
                *partition_by,
            )
            rebalanced_df.write.save(
                path, self.source, mode, list(partition_by), **self.options
            )


def tune_compressed_text_scans(spark: SparkSession) -> AbstractContextManager:
    """Temporarily size scan partitions for text with a compression ratio of about 8:1.

    Spark packs the largest files together, which would otherwise put a skewed date's files in one task.
    """
    return preferring(spark, "spark.sql.files.maxPartitionBytes", "16m")


# Quotes are escaped by doubling and nothing is trimmed, so delimiters, backslashes, surrounding
# whitespace and newlines all survive a round trip. Empty fields are read as null.
DELIMITED = FileFormat(
    "csv",
    {
        "escape": '"',
        "charToEscapeQuoteEscaping": '"',
        "multiLine": True,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "encoding": "UTF-8",
    },
)

STAGED_EXPORT = DELIMITED.using(sep=",", header=True, recursiveFileLookup=True)
RAW_TEXT = DELIMITED.using(sep="\u0001", lineSep="\n")
WAREHOUSE_TEXT = RAW_TEXT.using(
    compression="gzip", **{"zlib.compress.level": "BEST_SPEED"}
)
REPORT_TEXT = DELIMITED.using(sep="\u0007", lineSep="\n")
PARQUET = FileFormat("parquet")
JSON_LINES = FileFormat("json", {"lineSep": "\n", "ignoreNullFields": False})
TEXT_LINES = FileFormat("text")
