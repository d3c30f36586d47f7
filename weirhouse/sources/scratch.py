"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from weirhouse.session import is_local, preferring
from weirhouse.sources.folders import Folder

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _get_shared_path(spark: SparkSession) -> str:
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if path:
        return path
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="weirhouse-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> Folder:
    """Create a folder that is accessible to all executors and deleted when the application exits."""
    return Folder(spark, _get_shared_path(spark)).create_temporary(f"weirhouse-{label}")


def materialize(
    rows: DataFrame, label: str = "rows", partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a DataFrame to a scratch Parquet table and read it back, so it is computed only once.

    The table survives executor loss, allows column pruning downstream, and gives Spark accurate
    size statistics, so joins broadcast it only when it really is small. After the write, Spark
    cleans up the upstream shuffle files.
    """
    return _write_and_read_back(
        rows, create_scratch_folder(rows.sparkSession, label), partition_by
    )


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but clean up on context exit so long-running jobs do not leak files."""
    spark = rows.sparkSession
    with Folder(spark, _get_shared_path(spark)).temporary("weirhouse-batch") as folder:
        yield _write_and_read_back(rows, folder)


def _write_and_read_back(
    rows: DataFrame, folder: Folder, partition_by: Sequence[str] = ()
) -> DataFrame:
    with preferring(rows.sparkSession, SHUFFLE_CLEANUP_SETTING, "true"):
        rows.write.parquet(folder.path, "append", list(partition_by) or None)
    return folder.spark.read.schema(rows.schema).parquet(folder.path)
