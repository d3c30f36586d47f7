"""Training corpus pipeline that cleans raw documents and encodes them as token IDs.

Each stage takes the Spark session, the previous stage's output, and the source data directory.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.llm.arrays import release_memory
from weirhouse.llm.bpe import encode
from weirhouse.llm.decontamination import decontaminate
from weirhouse.llm.near_duplicates import drop_near_duplicates
from weirhouse.llm.pii import redact
from weirhouse.llm.tables import (
    read_corpus_table,
    read_documents,
    read_training_labels,
    load_word_tokenizer,
)
from weirhouse.llm.toxicity import drop_toxic, fit_toxicity
from weirhouse.session import apply_default_settings
from weirhouse.sources.scratch import materialize

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

# Keep Arrow batches small: the JVM and the Python worker hold several off-heap copies of each batch.
SMALL_BATCH_CONFIG = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def _with_memory_limits(stage: Stage) -> Stage:
    """Wrap a stage to limit the Arrow batch size and release memory before the next stage.

    The batch size stays set on the session because the caller evaluates the stage's result lazily.
    """

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        apply_default_settings(spark, SMALL_BATCH_CONFIG)
        result = stage(spark, docs, sf_dir)
        release_memory()
        return result

    return run_stage


@_with_memory_limits
def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on this corpus and drop the documents it flags."""
    return drop_toxic(docs, fit_toxicity(docs, read_training_labels(spark, sf_dir)))


@_with_memory_limits
def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate group (Jaccard similarity >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs)


@_with_memory_limits
def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop the documents that quote a benchmark item."""
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


@_with_memory_limits
def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII and secrets with placeholders, and recompute ``n_chars`` if present."""
    redacted_df = redact(docs)
    return (
        redacted_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted_df
    )


@_with_memory_limits
def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token IDs, token count, and the SHA-256 digest of its decoded text."""
    return encode(docs, load_word_tokenizer(), round_trip=True).select(
        "doc_id",
        "ids",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared scratch directory.

    Documents with null or empty text pass every filter and produce no tokens. Duplicate rows are
    reduced to a single row.
    """
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
