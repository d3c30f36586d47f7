"""Batch equivalents of the per-key streaming operators: running counts and runs of consecutive events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.functions.text import split_words
from weirhouse.functions.totals import totals
from weirhouse.operators.ordered import KeyOrder, number_runs, row_number
from weirhouse.sources.tables import read_table, repartition_if_small

EVENT_ORDER = ["ts", "event_id", "event_type"]


def occurrences(documents: DataFrame, key: str) -> DataFrame:
    """Return one row per word occurrence, with the document's key and the word's 1-based position."""
    words = documents.select(
        key, F.posexplode(split_words("text")).alias("position", "word")
    )
    return words.selectExpr(key, "position + 1 AS word_no", "word")


def compute_running_word_counts(documents: DataFrame) -> DataFrame:
    """Compute a running count per word, distributing frequent words across tasks to mitigate skew."""
    words = occurrences(documents, "doc_id")
    order = KeyOrder.sliced(words, ["word"], ["doc_id", "word_no"])
    return order.scan(words, running_count=row_number()).select(
        *words.columns, "running_count"
    )


def aggregate_event_runs(events: DataFrame) -> DataFrame:
    """Aggregate each user's runs of consecutive events of the same type (gaps and islands)."""
    order = KeyOrder.sliced(events, ["user_id"], EVENT_ORDER)
    # Events that tie on the sort key cannot be split across runs, so pre-aggregate them.
    pre_aggregated = events.groupBy("user_id", *EVENT_ORDER).agg(
        F.count("*").alias("event_count"), F.sum("value").alias("total")
    )
    sort_key = F.struct("ts", "event_id")
    return (
        number_runs(order.pinned(pre_aggregated), order, "event_type")
        .groupBy("user_id", "run_no", "event_type")
        .agg(
            F.min(sort_key)["event_id"].alias("first_event_id"),
            F.max(sort_key)["event_id"].alias("last_event_id"),
            *totals(["event_count", "total"]),
        )
    )


def running_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word occurrence with its running count, as a streaming word count would emit it."""
    return compute_running_word_counts(
        repartition_if_small(read_table(spark, data_dir, "documents"))
    )


def runs_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's runs of the same event type, with their event count and total value."""
    return aggregate_event_runs(read_table(spark, data_dir, "events"))
