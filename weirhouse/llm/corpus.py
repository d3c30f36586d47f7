"""Shared helpers for corpus operators: document keys, joins and Arrow UDFs over text.

A document is a row keyed by both ``doc_id`` and ``text``. Rows that match on both are the same
document and get the same result. Rows with different text stay distinct, even with equal or null ids.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from weirhouse.llm.arrays import get_lengths, slice_by_size
from weirhouse.llm.bloom import USEFUL_KEYS, BloomFilter
from weirhouse.operators.lookup import fits_broadcast

DOCUMENT_KEY = ("doc_id", "text_hash")


def select_key_and_text(docs: DataFrame) -> DataFrame:
    """Select only the document key and text columns."""
    return docs.select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text"
    )


def join_materialized(
    docs: DataFrame,
    stored: DataFrame,
    on: Column | str = "doc_id",
    how: str = "inner",
    stored_id: str = "doc_id",
) -> DataFrame:
    """Join documents to a materialized table, minimizing shuffled text. ``on`` must imply equal ids.

    A small table is broadcast. For a larger one, documents are prefiltered with a Bloom filter of its
    ids and only those that pass are shuffled; a "left" or "anti" join rescans for the rest. A table
    with too many ids for the filter falls back to a regular join. All strategies return the same rows.
    """
    if fits_broadcast(stored):
        return docs.join(F.broadcast(stored), on, how)
    if "text" not in docs.columns or (row_count := stored.count()) > USEFUL_KEYS:
        return docs.join(stored, on, how)
    doc_id_hash, stored_id_hash = (
        F.xxhash64(F.col(name).cast("long")) for name in ("doc_id", stored_id)
    )
    is_candidate = BloomFilter.of(
        stored.select(stored_id_hash.alias("hash")), row_count
    ).may_hold(doc_id_hash)
    joined = docs.where(is_candidate).join(stored, on, how)
    return (
        joined.unionByName(docs.where(~is_candidate), allowMissingColumns=True)
        if how in ("left", "anti")
        else joined
    )


def join_metadata(
    docs: DataFrame,
    metadata: DataFrame,
    how: str = "left",
    text_hash: Column | None = None,
) -> tuple[DataFrame, Column]:
    """Join documents to a materialized table that has at most one row per document.

    Returns the joined DataFrame and a struct column holding the metadata, named to avoid collisions
    with the document columns. Pass ``text_hash`` if ``docs`` no longer has its text column.
    """
    struct_name = "facts" + "_" * max(map(len, docs.columns))
    nested_metadata = metadata.select(F.struct(*metadata.columns).alias(struct_name))
    metadata_col = F.col(struct_name)
    text_hash = F.xxhash64("text") if text_hash is None else text_hash
    join_condition = F.col("doc_id").cast("long").eqNullSafe(metadata_col.doc_id) & (
        text_hash == metadata_col.text_hash
    )
    return (
        join_materialized(
            docs, nested_metadata, join_condition, how, f"{struct_name}.doc_id"
        ),
        metadata_col,
    )


def exclude_documents(docs: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Drop rows whose document key is in the materialized ``exclusions`` table, preserving all columns."""
    return join_metadata(docs, exclusions.select(*DOCUMENT_KEY), "anti")[0]


def apply_arrow_udf(
    func: Callable[..., pa.Array], kind: pa.DataType, *inputs: Column | str
) -> Column:
    """Apply ``func`` to the inputs as an Arrow UDF, in chunks bounded by the size of the first input."""

    @F.arrow_udf(from_arrow_type(kind))
    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        chunks = (
            func(*(column[rows] for column in columns))
            for rows in slice_by_size(get_lengths(columns[0]))
        )
        return pa.chunked_array(
            [chunk.cast(kind) for chunk in chunks], kind
        ).combine_chunks()

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for every filter on its result.
    return apply_in_chunks.asNondeterministic()(*inputs)
