"""Merge ordered feeds up to their low watermark, the position of the slowest feed."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_low_watermark(
    df: DataFrame, feed_col: str, position_col: str, feed_count: int | None = None
) -> Any:
    """Return the minimum of the feeds' latest positions.

    Return None if the input is empty or fewer than ``feed_count`` feeds have data.
    """
    high_watermarks = df.groupBy(feed_col).agg(F.max(position_col).alias("reached"))
    low_watermark, feeds_seen = high_watermarks.agg(
        F.min("reached"), F.count("reached")
    ).first()
    return low_watermark if feeds_seen >= (feed_count or 1) else None


def collect_feed_values(
    df: DataFrame,
    keys: Sequence[str],
    feed_col: str,
    value_cols: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Collect each key's values into an array of structs, sorted by feed.

    Rows must be unique per key and feed, which bounds the array size by the number of feeds.
    """
    entries = F.sort_array(F.collect_list(F.struct(feed_col, *value_cols)))
    return df.groupBy(*keys).agg(entries.alias(output_col))
