"""Read files from a landing bucket as rows of ``upload_no``, ``file_path`` and ``content``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirhouse.operators.lookup import broadcast_if_small
from weirhouse.sources.folders import Folder
from weirhouse.sources.scratch import materialize


def list_bucket(bucket: Folder) -> DataFrame:
    """List files recursively with bucket-relative paths. Filtering on the path prunes files from the scan."""
    files_df = bucket.spark.read.format("binaryFile").load(
        bucket.path, recursiveFileLookup=True
    )
    decoded_path = F.url_decode(
        F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B"))
    )
    return files_df.select(
        F.unix_micros("modificationTime").alias("upload_no"),
        F.substr(decoded_path, F.lit(len(bucket.uri) + 2)).alias("file_path"),
        "content",
    )


def get_latest_uploads(files_df: DataFrame) -> DataFrame:
    """Return the latest upload for each file path.

    Superseded uploads are found from metadata alone; content is shuffled only if there are too many to broadcast.
    """
    listing_df = files_df.select("file_path", "upload_no")
    superseded_df = listing_df.subtract(
        listing_df.groupBy("file_path").agg(F.max("upload_no"))
    )
    return files_df.join(
        broadcast_if_small(materialize(superseded_df, "replaced")),
        listing_df.columns,
        "anti",
    )
