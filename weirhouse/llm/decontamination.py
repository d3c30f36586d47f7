"""Find documents that contain a benchmark item, verbatim or with different numbers, names and units.

Items and documents are split into sliding windows over both their literal and template tokens, and
the windows are joined by hash. A Bloom filter prunes document windows before the join. Matching
windows with the same offset between document and item position form an alignment, which counts
only if its slots are consistent: each value in the item maps to a single value in the document.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirhouse.llm.arrays import (
    to_list_array,
    counts_to_offsets,
    ranges,
    iter_text_chunks,
)
from weirhouse.llm.bloom import BloomFilter
from weirhouse.llm.corpus import DOCUMENT_KEY, select_key_and_text, exclude_documents
from weirhouse.llm.templates import SlotType, TokenBatch, tokenize_literal_and_template
from weirhouse.operators.lookup import broadcast_if_small
from weirhouse.sources.scratch import materialize

_WINDOW_SCHEMA = "templated boolean, hash long, position long, values array<long>"


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for matching a document to a benchmark item.

    Attributes:
        window: window size in tokens. A shorter item forms a single window.
        min_item_tokens: minimum item length. Shorter items are not evidence of contamination and never match.
        min_words, min_share: a document must match at least this number or this fraction of an item's words.
        min_consistency: minimum ratio of an alignment's distinct values, on either side, to its
            distinct (old, new) value pairs. The ratio is 1 for a one-to-one mapping.
    """

    window: int = 8
    min_item_tokens: int = 5
    min_words: int = 13
    min_share: float = 0.7
    min_consistency: float = 0.85


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per document and benchmark item (``item_id``, ``text``) that it contains.

    Each row has ``doc_id``, ``text_hash``, ``item_id``, the count of ``matched_words`` out of
    ``item_words``, and ``reparameterized``, which is true if some words match only with different
    numbers, names or units. Case, punctuation and whitespace are ignored.

    Null and empty texts never match, and text is never truncated. Duplicate rows in either table
    count once, a null id is treated like any other id, and other columns are ignored.
    """
    items = benchmark.select(F.col("item_id").cast("long"), "text").distinct()
    item_schema = (
        f"item_id long, item_words long, start long, end long, {_WINDOW_SCHEMA}"
    )
    item_windows = materialize(
        items.mapInArrow(partial(_extract_item_windows, matching), item_schema),
        "windows",
    )
    window_count, widths = item_windows.agg(
        F.count("*"), F.collect_set(F.size("values"))
    ).first()
    extract_candidates = partial(
        _extract_document_windows,
        BloomFilter.of(item_windows.select("hash"), window_count),
        widths,
    )
    doc_windows = select_key_and_text(docs).mapInArrow(
        extract_candidates, f"doc_id long, text_hash long, {_WINDOW_SCHEMA}"
    )

    item_windows = item_windows.withColumnsRenamed(
        {"position": "item_position", "values": "old"}
    )
    joined = doc_windows.withColumnRenamed("values", "new").join(
        broadcast_if_small(item_windows), ["templated", "hash"]
    )
    match_key = (*DOCUMENT_KEY, "item_id", "item_words")
    alignments = joined.groupBy(
        *match_key, "templated", F.col("position") - F.col("item_position")
    ).agg(
        _collect_distinct_elements(F.sequence("start", F.col("end") - 1)).alias(
            "words"
        ),
        _collect_distinct_elements(
            F.filter(F.arrays_zip("old", "new"), lambda slot: slot.old != 0)
        ).alias("slots"),
    )
    slots = F.col("slots")
    distinct_value_count = F.least(
        F.size(F.array_distinct(slots.old)), F.size(F.array_distinct(slots.new))
    )
    min_matched_words = F.least(
        F.lit(matching.min_words), matching.min_share * F.col("item_words")
    )
    matched_count = F.size(_collect_distinct_elements(F.col("words")))
    verbatim_count = F.size(
        _collect_distinct_elements(F.when(~F.col("templated"), F.col("words")))
    )
    return (
        alignments.filter(
            distinct_value_count >= matching.min_consistency * F.size(slots)
        )
        .groupBy(*match_key)
        .agg(
            matched_count.cast("long").alias("matched_words"),
            (matched_count > verbatim_count).alias("reparameterized"),
        )
        .filter(F.col("matched_words") >= min_matched_words)
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop rows that contain a benchmark item, preserving all columns."""
    contaminated = (
        find_benchmark_matches(docs, benchmark, matching)
        .select(*DOCUMENT_KEY)
        .distinct()
    )
    return exclude_documents(docs, materialize(contaminated, "leaked"))


def _collect_distinct_elements(arrays: Column) -> Column:
    """Collect the distinct elements of a group's arrays. The result size is bounded by one item's length."""
    return F.array_distinct(F.flatten(F.collect_set(arrays)))


def _extract_item_windows(
    matching: MatchConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        literal, template = tokenize_literal_and_template(chunk["text"])
        for templated, tokens in ((False, literal), (True, template)):
            widths = np.minimum(tokens.room, matching.window)
            is_valid = (widths == matching.window) | (
                (tokens.positions == 0) & (widths >= matching.min_item_tokens)
            )
            if templated:
                # Skip windows with no slots (same as the literal window) or mostly slots (match any numeric table).
                slot_offsets = counts_to_offsets(tokens.symbols < len(SlotType))
                slot_counts = (
                    slot_offsets[np.arange(len(widths)) + widths] - slot_offsets[:-1]
                )
                is_valid &= (slot_counts > 0) & (2 * slot_counts <= widths)
            starts = np.flatnonzero(is_valid)
            widths = widths[is_valid]
            item_indices = tokens.owners[starts]
            item_columns = {
                "item_id": chunk["item_id"].take(item_indices),
                "item_words": np.bincount(literal.owners)[item_indices],
                "start": tokens.starts[starts],
                "end": tokens.ends[starts + widths - 1],
            }
            hashes = np.zeros(len(starts), np.uint64)
            for width in np.unique(widths).tolist():
                hashes[widths == width] = tokens.window_hashes(width)[
                    starts[widths == width]
                ]
            yield pa.record_batch(
                item_columns
                | _build_window_columns(templated, tokens, starts, widths, hashes)
            )


def _extract_document_windows(
    known: BloomFilter, widths: Sequence[int], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        for templated, tokens in zip(
            (False, True), tokenize_literal_and_template(chunk["text"])
        ):
            for width in widths:
                hashes = tokens.window_hashes(width)
                starts = known.passing(hashes)
                starts = starts[tokens.room[starts] >= width]
                key_columns = {
                    name: chunk[name].take(tokens.owners[starts])
                    for name in DOCUMENT_KEY
                }
                window_columns = _build_window_columns(
                    templated,
                    tokens,
                    starts,
                    np.full(len(starts), width),
                    hashes[starts],
                )
                yield pa.record_batch(key_columns | window_columns)


def _build_window_columns(
    templated: bool,
    tokens: TokenBatch,
    starts: np.ndarray,
    widths: np.ndarray,
    hashes: np.ndarray,
) -> dict:
    return {
        "templated": np.full(len(starts), templated),
        "hash": hashes.view(np.int64),
        "position": tokens.positions[starts],
        "values": to_list_array(
            counts_to_offsets(widths),
            tokens.values[ranges(starts, widths)].view(np.int64),
        ),
    }
