"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import hashlib
import random
from collections.abc import Iterable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.sources.schemas import create_literal_table

DOCUMENT_SCHEMA = {"doc_id": "bigint", "text": "string"}
# Edge cases every operator must handle: null or blank text, a null ID, a duplicate row and a duplicate ID.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n"),
    (None, "a text without an id"),
    (9004, "said twice"),
    (9004, "said twice"),
    (9005, "one text under a shared id"),
    (9005, "Änother\u00a0text 😀 under\x00it"),
    (9006, "x" * 300_000),
]


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    return create_literal_table(spark, rows, DOCUMENT_SCHEMA).repartition(partitions)


def add_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add columns whose names may collide with an operator's internal columns."""
    return df.withColumns(dict.fromkeys(column_names.split(), F.lit("other")))


def write_tables(data_dir: Path, **tables: DataFrame) -> str:
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def generate_words(
    rng: random.Random, num_words: int, vocabulary: int = 5000
) -> list[str]:
    """Return lowercase words sampled uniformly from a vocabulary of the given size."""
    digits_to_letters = str.maketrans("0123456789", "bcdfghjklm")
    return [
        f"w{rng.randrange(vocabulary)}".translate(digits_to_letters)
        for _ in range(num_words)
    ]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()
