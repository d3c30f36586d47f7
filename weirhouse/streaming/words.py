"""Word counts over text streams: exact using Spark state, or approximate in bounded space."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.functions.text import split_words
from weirhouse.functions.totals import totals
from weirhouse.operators.lookup import lookup
from weirhouse.plans.feeds.sequences import occurrences
from weirhouse.sources.folders import Folder
from weirhouse.sources.schemas import create_literal_table, union_all
from weirhouse.sources.scratch import materialized, create_scratch_folder
from weirhouse.sources.tables import read_table
from weirhouse.streaming.job import StreamJob
from weirhouse.streaming.replay import Archive, replay, replay_tables
from weirhouse.streaming.stores import KeyedStore, ProgressStore, Snapshot


def _explode_words(*streams: DataFrame) -> DataFrame:
    return union_all(
        stream.select(F.explode(split_words("text")).alias("word"))
        for stream in streams
    )


class WordCounter(StreamJob):
    """Counts words across any number of text streams, publishing updated counts after each batch."""

    inputs = ("documents", "conversations")
    output_mode = "update"

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self.counts = KeyedStore(
            folder / "counts", {"word": "string", "word_count": "bigint"}, keys=["word"]
        )

    def transform(self, *streams: DataFrame) -> DataFrame:
        return (
            _explode_words(*streams)
            .groupBy("word")
            .agg(F.count("*").alias("word_count"))
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.counts.upsert(batch_id, batch)

    def result(self) -> DataFrame:
        return self.counts.read()

    def answer(self, queries: DataFrame, key_column: str) -> DataFrame:
        """Look up the stored count of each word in each query text; unseen words get a null count."""
        query_words = occurrences(queries, key_column)
        stored_counts = self.counts.read(like=query_words)
        return lookup(query_words, stored_counts, ["word"]).select(
            *query_words.columns, "word_count"
        )


class FrequentWords(StreamJob):
    """Finds heavy hitters, words with at least ``share`` of all occurrences, using a Misra-Gries summary.

    Each batch is counted exactly and merged into the summary, which is then pruned to capacity by
    decrementing all counts equally (Agarwal et al., "Mergeable Summaries", 2012). Counts are
    underestimated by at most ``error`` times the total word count, regardless of batch boundaries.
    """

    inputs = ("documents",)

    def __init__(self, folder: Folder, share: float = 0.002, error: float = 0.0005):
        super().__init__(folder)
        if not 0 < error < share:
            raise ValueError("the error must be positive and smaller than the share")
        self.share = share
        self.capacity = math.ceil(1 / error)
        self.summary = Snapshot(
            folder / "summary", {"word": "string", "est_count": "bigint"}
        )
        self.progress = ProgressStore(folder / "progress")

    def transform(self, *streams: DataFrame) -> DataFrame:
        return _explode_words(*streams)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with materialized(
            batch.groupBy("word").agg(F.count("*").alias("est_count"))
        ) as counts:
            batch_total = counts.agg(*totals(["est_count"])).first()[0]
            merged = (
                counts.union(self.summary.read(batch_id))
                .groupBy("word")
                .agg(*totals(["est_count"]))
            )
            top_words = (
                merged.orderBy(F.desc("est_count"), "word")
                .limit(self.capacity + 1)
                .collect()
            )
        decrement = top_words[-1].est_count if len(top_words) > self.capacity else 0
        pruned_counts = [
            (word, count - decrement) for word, count in top_words if count > decrement
        ]
        progress = self.progress.read(batch_id)
        self.progress.write(
            batch_id,
            words=progress.get("words", 0) + batch_total,
            cut=progress.get("cut", 0) + decrement,
        )
        self.summary.write(
            batch_id,
            create_literal_table(self.spark, pruned_counts, self.summary.schema),
        )

    def result(self) -> DataFrame:
        batch_count = self.summary.batch_count()
        progress = self.progress.read(batch_count)
        total_words = progress.get("words", 0)
        total_decrement = progress.get("cut", 0)
        frequent_words = self.summary.read(batch_count).filter(
            F.col("est_count") + total_decrement >= self.share * total_words
        )
        return frequent_words.withColumn(
            "total_words", F.lit(total_words).cast("bigint")
        )


def word_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words across the document and conversation streams."""
    return replay_tables(
        WordCounter(create_scratch_folder(spark, "word-count")), data_dir
    )


def word_state_query(
    spark: SparkSession, data_dir: str, batch_size: int | None = None
) -> DataFrame:
    """Count words in batches of about ``batch_size`` documents, then look up the benchmark's words."""
    batch_count = None
    if batch_size:
        batch_count = math.ceil(
            read_table(spark, data_dir, "documents").count() / batch_size
        )
    counter = WordCounter(create_scratch_folder(spark, "word-state"))
    replay(counter, Archive.of(spark, data_dir, "documents", batch_count))
    return counter.answer(read_table(spark, data_dir, "benchmark"), "item_id")


def frequent_words_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent words in the document stream without storing its full vocabulary."""
    job = FrequentWords(create_scratch_folder(spark, "frequent-words"))
    return replay_tables(job, data_dir)
