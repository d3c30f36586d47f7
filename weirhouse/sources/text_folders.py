"""Partitioning by arbitrary strings, encoded so that the value can be recovered from the path.

Each value is percent-encoded, with ``~`` for ``%``, and split into segments that fit a directory name. A
segment ending in ``$`` continues in the subdirectory: ``p=<segment>$/p__1=<segment>``.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirhouse.sources.folders import Folder
from weirhouse.sources.formats import FileFormat
from weirhouse.sources.stored import NULL_PARTITION_VALUE

SEGMENT_LENGTH = 200
# File systems also limit total path length. Longer values are truncated and suffixed with their digest.
MAX_SEGMENTS = 14
GOES_ON, DIGEST = "$", "@"
# Spark would escape "%" and "*" again; their replacements cannot occur in URL-encoded text.
_ESCAPED_BY_SPARK, _STAND_INS = "%*", "~!"


def write_partitioned_text(
    df: DataFrame,
    data_cols: Sequence[Column | str],
    partitions: Mapping[str, Column],
    file_format: FileFormat,
    target: Folder,
) -> None:
    """Write ``data_cols`` partitioned by the encoded ``partitions`` values, using dynamic partition overwrite."""
    escaped = {
        name: _escape_partition_value(value, max(1, MAX_SEGMENTS // len(partitions)))
        for name, value in partitions.items()
    }
    depths_col = F.array(
        *(
            F.greatest(F.ceil(F.length(text) / SEGMENT_LENGTH), F.lit(1))
            for text in escaped.values()
        )
    )
    target.create()
    # A write has a fixed set of partition columns, so write each combination of depths separately.
    for (depths,) in df.select(depths_col).distinct().collect():
        segments = {
            f"{name}__{n}" if n else name: F.concat(
                F.substring(text, n * SEGMENT_LENGTH + 1, SEGMENT_LENGTH),
                F.lit(GOES_ON if n + 1 < depth else ""),
            )
            for (name, text), depth in zip(escaped.items(), depths)
            for n in range(depth)
        }
        output_df = (
            df.filter(depths_col == F.lit(depths))
            .withColumns(segments)
            .select(*data_cols, *segments)
        )
        file_format.using(partitionOverwriteMode="dynamic").write(
            output_df, target.path, list(segments), mode="overwrite"
        )


def folder_value(name: str) -> Column:
    """Decode a partition value from the input file path. Filtering on it prunes non-matching files.

    The result is null if the value was empty or was truncated to fit the path.
    """
    pattern = rf"/{re.escape(name)}(?:__[0-9]+)?=([^/{GOES_ON}]*)"
    escaped = F.array_join(
        F.regexp_extract_all("_metadata.file_path", F.lit(pattern)), ""
    )
    is_decodable = (escaped != NULL_PARTITION_VALUE) & ~escaped.contains(DIGEST)
    return F.when(
        is_decodable, F.url_decode(F.translate(escaped, _STAND_INS, _ESCAPED_BY_SPARK))
    ).alias(name)


def _escape_partition_value(value: Column, max_segments: int) -> Column:
    encoded = F.replace(
        F.url_encode(value),
        F.lit(NULL_PARTITION_VALUE),
        F.lit(f"%5F{NULL_PARTITION_VALUE[1:]}"),
    )
    escaped = F.translate(encoded, _ESCAPED_BY_SPARK, _STAND_INS)
    max_length = max_segments * SEGMENT_LENGTH
    suffix = F.concat(F.lit(DIGEST), F.md5(value))
    return F.when(F.length(escaped) <= max_length, escaped).otherwise(
        F.concat(F.left(escaped, max_length - F.length(suffix)), suffix)
    )
