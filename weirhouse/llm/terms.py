"""Extract terms (words and word stems) from texts and select those that indicate toxicity."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirhouse.llm.arrays import CHUNK_BYTES, changes, lookup_indices, iter_text_chunks
from weirhouse.llm.corpus import apply_arrow_udf
from weirhouse.llm.minhash import ShingleSets
from weirhouse.llm.words import (
    ASCII_SYMBOLS,
    TokenizedBatch,
    build_translation_table,
    replace_non_ascii_symbols,
)
from weirhouse.operators.skew import with_group_values
from weirhouse.sources.scratch import materialized

TOKENIZATION = build_translation_table(ASCII_SYMBOLS)
# A term is the hash of a whole word or of a fixed-length byte prefix. Its two low bits encode the form.
TERM_BYTES = (None, 4, 5, 6)
FORM_MASK = 3

MAX_TERMS = 50_000
# Minimum log-likelihood ratio against the base rate for a term to be selected as toxic.
MIN_EVIDENCE = 13.0
# Cap each word's count per text, since further repetition adds no evidence.
MAX_COUNT_PER_WORD = 2


def extract_terms(words: pa.Array | list[str]) -> np.ndarray:
    """Return one row of term hashes per lowercase word: the whole word, then its stems."""
    tokens = TokenizedBatch(words, TOKENIZATION)
    hashes = np.column_stack(
        [tokens.hashes(prefix_bytes) for prefix_bytes in TERM_BYTES]
    ).view(np.int64)
    return (hashes & ~FORM_MASK) | np.arange(len(TERM_BYTES))


class TermBatch:
    """Term hashes and word frequencies for a batch of texts.

    Attributes:
        table: one row of terms per distinct word.
        owners, rows, counts: the text index, ``table`` row and capped count of each (text, word) pair.
        shares: the relative frequency of each pair's word within its text.
        lengths: the word count of each text.
    """

    def __init__(self, texts: pa.Array):
        words = TokenizedBatch(replace_non_ascii_symbols(texts), TOKENIZATION)
        encoded = words.strings().dictionary_encode()
        self.table = extract_terms(pc.utf8_lower(encoded.dictionary))
        self.owners, self.rows, occurrences = _count_pairs(
            words.owners, encoded.indices.to_numpy()
        )
        self.counts = np.minimum(occurrences, MAX_COUNT_PER_WORD)
        self.shares = occurrences / words.counts[self.owners]
        self.lengths = words.counts

    def uses(self, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse term counts for ``vocabulary`` as (text index, term index, count) arrays."""
        vocab_indices = lookup_indices(vocabulary, self.table)
        matched_pairs = np.flatnonzero((vocab_indices >= 0).any(axis=1)[self.rows])
        matched_pairs = np.repeat(matched_pairs, self.counts[matched_pairs])
        term_indices = vocab_indices[self.rows[matched_pairs]]
        return _count_pairs(
            self.owners[matched_pairs[np.nonzero(term_indices >= 0)[0]]],
            term_indices[term_indices >= 0],
        )


def find_toxic_terms(examples: DataFrame, min_precision: float) -> np.ndarray:
    """Return the terms whose fraction of occurrences in toxic texts exceeds ``min_precision``.

    A term must also occur in multiple texts and be significantly more toxic than the base rate.

    ``examples`` has ``text`` and the probability ``toxic``. Terms are counted over all rows, and the
    top ``MAX_TERMS`` by log-likelihood ratio are returned in ascending hash order. Texts with the same
    minimum shingle hash share a total weight of one; otherwise every rare word in a heavily
    duplicated text would appear predictive.
    """
    min_hash = apply_arrow_udf(_compute_min_shingle_hashes, pa.int64(), "text").alias(
        "family"
    )
    row_id = F.monotonically_increasing_id().alias("number")
    with materialized(examples.select("text", "toxic", min_hash, row_id)) as hashed_df:
        return _select_toxic_terms(hashed_df, min_precision)


def _select_toxic_terms(examples: DataFrame, min_precision: float) -> np.ndarray:
    text_bytes = F.octet_length("text")
    clusters_df = examples.groupBy("family").agg(
        F.avg(text_bytes * F.col("toxic")).alias("toxic"),
        F.avg(text_bytes).alias("size"),
    )
    base_rate = (
        clusters_df.agg(F.try_divide(F.sum("toxic"), F.sum("size"))).first()[0] or 0
    )
    if not 0 < base_rate < 1:
        return np.array([], np.int64)
    weighted_df = with_group_values(
        examples, ["family"], "number", weight=1 / F.count("*")
    )
    counts_df = weighted_df.mapInArrow(
        _count_terms, "term long, texts double, toxic double, clean double"
    )
    totals_df = counts_df.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in ("texts", "toxic", "clean"))
    )
    toxic, clean = F.col("toxic"), F.col("clean")

    def compute_llr_component(count: Column, expected_rate: float) -> Column:
        return F.coalesce(
            count * F.log(count / (toxic + clean) / expected_rate), F.lit(0)
        )

    log_likelihood_ratio = compute_llr_component(
        toxic, base_rate
    ) + compute_llr_component(clean, 1 - base_rate)
    is_precise = toxic > max(min_precision, base_rate) * (toxic + clean)
    toxic_terms_df = totals_df.filter(
        (F.round("texts") > 1) & is_precise & (log_likelihood_ratio >= MIN_EVIDENCE)
    )
    with materialized(
        toxic_terms_df.select("term", log_likelihood_ratio.alias("evidence"))
    ) as scored_df:
        return np.sort(
            scored_df.orderBy(F.desc("evidence"), "term")
            .limit(MAX_TERMS)
            .toArrow()["term"]
            .to_numpy()
        )


def _count_pairs(
    text_indices: np.ndarray, vocab_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (text index, vocabulary index) pairs and their counts."""
    pairs = np.sort(text_indices << 32 | vocab_indices)
    run_starts = np.flatnonzero(changes(pairs))
    return (
        pairs[run_starts] >> 32,
        pairs[run_starts] & 0xFFFFFFFF,
        np.diff(run_starts, append=len(pairs)),
    )


def _compute_min_shingle_hashes(texts: pa.Array) -> pa.Array:
    return pa.array(ShingleSets(texts, 5).least().view(np.int64))


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches, 2 * CHUNK_BYTES):
        terms = TermBatch(chunk["text"])
        vocabulary = pc.unique(terms.table.ravel()).to_numpy()
        text_indices, term_indices, counts = terms.uses(vocabulary)
        toxic, weight = (
            chunk[name].to_numpy()[text_indices] for name in ("toxic", "weight")
        )
        contributions = {
            "texts": weight,
            "toxic": weight * counts * toxic,
            "clean": weight * counts * (1 - toxic),
        }
        columns = {
            name: np.bincount(term_indices, values).astype(float)
            for name, values in contributions.items()
        }
        yield pa.record_batch({"term": vocabulary} | columns)
