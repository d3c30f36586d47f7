"""Encode a corpus with a word-level BPE tokenizer, using a lookup table of its distinct words.

A corpus has far fewer distinct words than occurrences, so each word is encoded once and its ids are
joined back to every occurrence. The most frequent words, up to a size limit, are broadcast. The rest
go through a shuffle join, which therefore has no hot keys, and are merged back in by position.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from weirhouse.llm.arrays import (
    get_lengths,
    to_list_array,
    counts_to_offsets,
    slice_by_size,
    iter_text_chunks,
)
from weirhouse.llm.corpus import DOCUMENT_KEY, apply_arrow_udf, select_key_and_text
from weirhouse.llm.words import WHITESPACE, TokenizedBatch, build_translation_table
from weirhouse.sources.scratch import materialize, materialized

TOKENIZATION = build_translation_table(WHITESPACE)
BROADCAST_BYTES = 32 << 20
ENCODER_BYTES = 32 << 10


def load_tokenizer(path: str) -> Tokenizer:
    """Load a ``tokenizers`` file. It must discard whitespace so that words can be encoded independently."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    ids = [
        tokenizer.encode(text, add_special_tokens=False).ids
        for text in ("one \ntwo", "one", "two")
    ]
    if ids[0] != ids[1] + ids[2]:
        raise ValueError(
            f"{path} encodes white space, so it cannot be applied word by word"
        )
    return tokenizer


def build_word_table(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return each distinct ``word``, split on ASCII whitespace, with its ``count`` and token ``ids``."""
    words = F.split(F.make_valid_utf8("text"), f"[{WHITESPACE.decode()}]")
    word_counts = (
        docs.select(F.explode(words).alias("word"))
        .filter("word <> ''")
        .groupBy("word")
        .count()
    )
    return word_counts.withColumn(
        "ids",
        apply_arrow_udf(
            partial(_encode_words, tokenizer), pa.list_(pa.int32()), "word"
        ),
    )


def encode(
    docs: DataFrame,
    tokenizer: Tokenizer,
    broadcast_bytes: int = BROADCAST_BYTES,
    round_trip: bool = False,
) -> DataFrame:
    """Return ``doc_id`` and the token ``ids`` of every row, without adding special tokens.

    Null or empty text produces no ids, and text is never truncated. Each input row produces one
    output row, even if its id is null or duplicated. Other columns are ignored.

    Args:
        broadcast_bytes: size limit for the broadcast words and their ids. Does not affect the result.
        round_trip: also :func:`decode` the ids, avoiding the second Python worker per task that a
            separate call would need.
    """
    docs = select_key_and_text(docs).withColumn("text", F.make_valid_utf8("text"))
    with materialized(build_word_table(docs, tokenizer)) as words:
        frequent_words, frequent_ids = _broadcast_frequent_words(words, broadcast_bytes)
        rare_ids = _materialize_rare_word_ids(docs, words, frequent_words)
    word_ranks = docs.mapInArrow(
        partial(_encode_word_ranks, frequent_words),
        "doc_id long, text_hash long, ranks binary",
    )
    joined = (
        word_ranks.withColumn("key", F.struct(*DOCUMENT_KEY))
        .repartition("key")
        .join(rare_ids, "key", "left")
    )
    assemble_tokens = partial(
        _assemble_token_batches,
        frequent_ids,
        _build_vocab_table(tokenizer) if round_trip else None,
    )
    schema = "doc_id long, ids array<int>" + (", decoded string" if round_trip else "")
    return joined.select("doc_id", "ranks", "rare").mapInArrow(assemble_tokens, schema)


def decode(tokens: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add a ``decoded`` column: the space-separated subword pieces of ``ids``, including special tokens.

    This matches a tokenizer with no decoder configured; any other tokenizer is rejected. The
    vocabulary table is small, so it is shipped to the tasks and hash-joined to the ids locally.
    Unknown and null ids are skipped, a null list is treated as empty, and other columns are preserved.
    """
    decode_batch = partial(_decode_ids, _build_vocab_table(tokenizer))
    return tokens.withColumn(
        "decoded",
        apply_arrow_udf(decode_batch, pa.string(), F.col("ids").cast("array<int>")),
    )


def _build_vocab_table(tokenizer: Tokenizer) -> pa.RecordBatch:
    if tokenizer.decoder is not None:
        raise ValueError(
            "the tokenizer has its own decoder, which a join of pieces does not reproduce"
        )
    vocabulary = tokenizer.get_vocab()
    return pa.record_batch(
        {"id": pa.array(vocabulary.values(), pa.int32()), "piece": list(vocabulary)}
    )


def _decode_ids(pieces: pa.RecordBatch, ids: pa.ListArray) -> pa.Array:
    vocab_indices = pc.index_in(ids.flatten(), pieces["id"])
    offsets = counts_to_offsets(
        vocab_indices.is_valid().to_numpy(zero_copy_only=False)
    )[counts_to_offsets(get_lengths(ids))]
    return pc.binary_join(
        to_list_array(offsets, pieces["piece"].take(vocab_indices.drop_null())), " "
    )


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.Array:
    def encode_chunk(chunk: list[str]) -> pa.Array:
        encoding = tokenizer.encode(
            chunk, is_pretokenized=True, add_special_tokens=False
        )
        counts = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(chunk)
        )
        return to_list_array(
            counts_to_offsets(counts), pa.array(encoding.ids, pa.int32())
        )

    return pa.concat_arrays(
        [
            encode_chunk(words[rows].to_pylist())
            for rows in slice_by_size(get_lengths(words), ENCODER_BYTES)
        ]
    )


def _broadcast_frequent_words(
    words: DataFrame, broadcast_bytes: int
) -> tuple[Broadcast, Broadcast]:
    """Broadcast the frequent words' hashes, strings and ranks (sorted by hash) and token ids (sorted by rank)."""
    frequent = words.filter(
        F.col("count") > _find_max_rare_count(words, broadcast_bytes)
    )
    ranked = frequent.withColumn(
        "hash", apply_arrow_udf(_hash_words, pa.int64(), "word")
    ).toArrow()
    ranked = ranked.sort_by([("count", "descending")])
    ranks = pc.sort_indices(ranked["hash"]).cast(pa.int32())
    hashes, strings = (
        ranked[name].combine_chunks().take(ranks) for name in ("hash", "word")
    )
    sc = words.sparkSession.sparkContext
    return sc.broadcast((hashes, strings, ranks)), sc.broadcast(
        ranked["ids"].combine_chunks()
    )


def _materialize_rare_word_ids(
    docs: DataFrame, words: DataFrame, frequent_words: Broadcast
) -> DataFrame:
    """Materialize each document's ``key`` and the token ids of its ``rare`` words, sorted by position."""
    schema = "doc_id long, text_hash long, position int, word string"
    occurrences = docs.mapInArrow(partial(_extract_rare_words, frequent_words), schema)
    with materialized(
        occurrences.join(words, "word").select(*DOCUMENT_KEY, "position", "ids")
    ) as encoded:
        sorted_ids = F.sort_array(F.collect_set(F.struct("position", "ids"))).ids.alias(
            "rare"
        )
        return materialize(
            encoded.groupBy(F.struct(*DOCUMENT_KEY).alias("key")).agg(sorted_ids),
            "rare-words",
        )


def _find_max_rare_count(words: DataFrame, broadcast_bytes: int) -> int:
    """Find the count above which all words fit in the broadcast, using a histogram of a few hundred bins."""
    entry_bytes = F.octet_length("word") + 4 * F.size("ids") + 20
    histogram = (
        words.groupBy(F.floor(8 * F.log2("count")))
        .agg(F.max("count"), F.sum(entry_bytes))
        .collect()
    )
    for _, max_count, bin_bytes in sorted(histogram, reverse=True):
        broadcast_bytes -= bin_bytes
        if broadcast_bytes < 0:
            return max_count
    return 0


def _hash_words(words: pa.Array) -> pa.Array:
    return pa.array(TokenizedBatch(words, TOKENIZATION).hashes().view(np.int64))


def _lookup_ranks(
    words: TokenizedBatch, hashes: pa.Array, strings: pa.Array, ranks: pa.Array
) -> np.ndarray:
    """Return each word's frequency rank, or -1 for a rare word."""
    encoded = words.strings().dictionary_encode()
    query_hashes = _hash_words(encoded.dictionary).to_numpy()
    # Look up words in hash order so that table access is sequential rather than random.
    order = np.argsort(query_hashes)
    indices = np.searchsorted(hashes.to_numpy(), query_hashes[order])
    indices = pa.array(indices, mask=indices == len(strings))
    is_match = pc.equal(
        strings.take(indices), encoded.dictionary.take(order)
    ).fill_null(False)
    distinct_ranks = np.empty(len(order), np.int32)
    distinct_ranks[order] = pc.if_else(is_match, ranks.take(indices), -1).to_numpy()
    return distinct_ranks[encoded.indices.to_numpy()]


def _extract_rare_words(
    frequent: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        words = TokenizedBatch(chunk["text"], TOKENIZATION)
        rare_indices = np.flatnonzero(_lookup_ranks(words, *frequent.value) < 0)
        doc_indices = words.owners[rare_indices]
        occurrences = {
            "position": (rare_indices - words.bounds[doc_indices]).astype(np.int32),
            "word": words.strings().take(rare_indices).cast(pa.string()),
        }
        yield pa.record_batch(
            {name: chunk[name].take(doc_indices) for name in DOCUMENT_KEY} | occurrences
        )


def _encode_word_ranks(
    frequent: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode each text as word ranks. Most ranks are small, so they are split into byte planes for compression."""
    compressor = zstandard.ZstdCompressor(1)
    for chunk in iter_text_chunks(batches):
        words = TokenizedBatch(chunk["text"], TOKENIZATION)
        planes = (
            (_lookup_ranks(words, *frequent.value) + 1).view(np.uint8).reshape(-1, 4).T
        )
        compressed = [
            compressor.compress(planes[:, start:end].tobytes())
            for start, end in pairwise(words.bounds)
        ]
        yield chunk.select(DOCUMENT_KEY).append_column("ranks", pa.array(compressed))


def _decompress_ranks(compressed: pa.Array) -> pa.ListArray:
    decompress = zstandard.ZstdDecompressor().decompress
    doc_planes = [
        np.frombuffer(decompress(frame), np.uint8).reshape(4, -1)
        for frame in compressed.to_pylist()
    ]
    ranks = np.frombuffer(np.hstack(doc_planes).T.tobytes(), np.int32) - 1
    return to_list_array(
        counts_to_offsets([planes.shape[1] for planes in doc_planes]), ranks
    )


def _assemble_token_batches(
    frequent_ids: Broadcast,
    pieces: pa.RecordBatch | None,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slice_by_size(
            [
                zstandard.frame_content_size(frame)
                for frame in batch["ranks"].to_pylist()
            ]
        ):
            ids = _merge_token_ids(
                frequent_ids.value,
                _decompress_ranks(batch["ranks"][rows]),
                batch["rare"][rows].flatten(),
            )
            tokens = pa.record_batch({"doc_id": batch["doc_id"][rows], "ids": ids})
            yield (
                tokens
                if pieces is None
                else tokens.append_column("decoded", _decode_ids(pieces, ids))
            )


def _merge_token_ids(
    frequent_ids: pa.ListArray, ranks: pa.ListArray, rare_ids: pa.ListArray
) -> pa.ListArray:
    """Merge the token ids of each text's frequent and rare words, preserving word order."""
    flat_ranks = ranks.flatten().to_numpy()
    is_rare = flat_ranks < 0
    matched_ids = frequent_ids.take(flat_ranks[~is_rare])
    counts = _interleave(is_rare, get_lengths(rare_ids), get_lengths(matched_ids))
    ids = _interleave(
        np.repeat(is_rare, counts),
        rare_ids.flatten().to_numpy(),
        matched_ids.flatten().to_numpy(),
    )
    return to_list_array(
        counts_to_offsets(counts)[counts_to_offsets(get_lengths(ranks))], ids
    )


def _interleave(
    from_first: np.ndarray, first: np.ndarray, second: np.ndarray
) -> np.ndarray:
    values = np.empty(len(from_first), first.dtype)
    values[from_first], values[~from_first] = first, second
    return values
