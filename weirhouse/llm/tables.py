"""Readers for corpus job inputs: ``<table>.parquet`` datasets in one directory, and a tokenizer."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from weirhouse.llm.bpe import load_tokenizer
from weirhouse.sources.tables import repartition_if_small

WORD_TOKENIZER_FILE = "word_bpe_49k.json"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table with all its columns."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table with enough partitions to use all cores."""
    return repartition_if_small(read_corpus_table(spark, data_dir, "documents"))


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the one-third holdout split used to measure accuracy."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels table, excluding the holdout split."""
    return read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())


def load_word_tokenizer(tokenizer_dir: str | None = None) -> Tokenizer:
    """Load the word-level tokenizer from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return load_tokenizer(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], WORD_TOKENIZER_FILE)
    )
