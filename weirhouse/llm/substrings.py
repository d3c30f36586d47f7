"""Exact substring deduplication using a prefix-partitioned suffix tree.

Word suffixes are partitioned by variable-length prefix into groups that fit in a task's memory. Each
group's subtrees are built from the actual words, so a hash collision cannot remove text. An internal
node at least one window deep marks a repeat, and all its leaves except the earliest are duplicates.
Overlapping duplicates are merged into maximal repeated spans.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirhouse.llm.arrays import (
    CHUNK_BYTES,
    changes,
    get_lengths,
    mix64,
    to_list_array,
    counts_to_offsets,
    ranges,
    iter_text_chunks,
)
from weirhouse.llm.corpus import (
    DOCUMENT_KEY,
    apply_arrow_udf,
    select_key_and_text,
    join_metadata,
)
from weirhouse.llm.suffix_groups import (
    PHRASE_WORDS,
    TOKENIZATION,
    Snippets,
    extract_snippets,
    deduplicate_snippets,
    merge_snippets,
    pack_runs,
    hash_phrases,
    find_repeated_runs,
    unpack_runs,
)
from weirhouse.llm.words import TokenizedBatch
from weirhouse.session import get_shuffle_partitions
from weirhouse.sources.scratch import materialize

GROUP_BYTES = 3 << 20
MAX_GROUPS_PER_TASK = 256
# Frequent phrases are estimated from a sample of suffixes across all documents. They only affect partitioning.
SAMPLES_PER_GROUP = 512
MAX_FREQUENT_PHRASES = 1 << 18
# Merge a group's buffered snippets after this many new ones, so duplicates do not accumulate in memory.
MERGE_SNIPPETS = 100_000

SNIPPET_BATCH_SCHEMA = pa.schema(
    {"group": pa.int64(), "runs": pa.binary(), "texts": pa.binary()}
)
REMOVAL_RESULT_TYPE = pa.struct(
    {"n_words": pa.int64(), "n_removed": pa.int64(), "text": pa.string()}
)


def find_repeated_spans(
    docs: DataFrame, window: int = 20, group_bytes: int = GROUP_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and the repeated ``spans`` of each document that has any.

    Words are split on ASCII whitespace and compared exactly. A span has word offsets ``start`` and
    ``end`` (exclusive). It is a maximal range covered by windows that also occur earlier, either in
    a document with a smaller id or at a smaller offset in the same document.

    Args:
        group_bytes: approximate bytes of input text per suffix group. Does not affect the result.
    """
    docs = select_key_and_text(docs)
    total_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    min_groups = math.ceil(total_bytes / group_bytes)
    num_tasks = max(
        get_shuffle_partitions(docs.sparkSession),
        math.ceil(min_groups / MAX_GROUPS_PER_TASK),
    )
    num_groups = num_tasks * math.ceil(min_groups / num_tasks)
    partition_fn = partial(
        _partition_snippets,
        window,
        _find_frequent_phrases(
            docs, window, num_groups * SAMPLES_PER_GROUP / total_bytes
        ),
        num_groups,
    )
    # Payloads depend on which texts share a chunk, so sort to keep task retries deterministic.
    payloads_df = docs.sortWithinPartitions(*DOCUMENT_KEY).mapInArrow(
        partition_fn, "group long, runs binary, texts binary"
    )
    grouped_df = payloads_df.repartitionById(
        num_tasks, (F.col("group") % num_tasks).cast("int")
    ).sortWithinPartitions("group")
    duplicates_df = grouped_df.mapInArrow(
        partial(_find_duplicate_runs, window),
        "doc_id long, text_hash long, start int, end int",
    )

    distinct_spans = F.collect_set(F.struct("start", "end"))
    bounds_df = duplicates_df.groupBy(*DOCUMENT_KEY).agg(
        F.sort_array(distinct_spans.start).alias("starts"),
        F.sort_array(distinct_spans.end).alias("ends"),
    )
    return bounds_df.selectExpr(
        *DOCUMENT_KEY,
        "filter(starts, (start, n) -> n = 0 OR start > ends[n - 1]) AS start",
        "filter(ends, (end, n) -> n = size(ends) - 1 OR end < starts[n + 1]) AS end",
    ).select(*DOCUMENT_KEY, F.arrays_zip("start", "end").alias("spans"))


def remove_repeated_spans(
    docs: DataFrame, window: int = 20, group_bytes: int = GROUP_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_removed`` and the deduplicated ``text`` for every row.

    Words outside the spans from :func:`find_repeated_spans` are kept and joined with single spaces.
    Windows are matched against the original input, so the first occurrence of a passage is kept.

    A null text has no words, a text shorter than a window loses none, and long texts are searched
    without truncation. Identical rows do not count as repeats of each other, and each produces an
    output row. Texts that share an id are ordered by hash, null ids sort last, and other columns
    are ignored.
    """
    spans_df = materialize(find_repeated_spans(docs, window, group_bytes), "repeats")
    joined_df, metadata = join_metadata(docs.select("doc_id", "text"), spans_df)
    remainder = apply_arrow_udf(
        _remove_spans, REMOVAL_RESULT_TYPE, "text", metadata.spans
    )
    return joined_df.select("doc_id", remainder.alias("remainder")).select(
        "doc_id", "remainder.*"
    )


def _find_frequent_phrases(
    docs: DataFrame, window: int, samples_per_byte: float
) -> np.ndarray:
    """Return the hashes of phrases that could each fill half a group if used as a partition key."""

    def sample_phrases(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            words = TokenizedBatch(chunk["text"], TOKENIZATION)
            phrase_hashes = hash_phrases(words, window).view(np.int64)
            rng = np.random.default_rng(abs(chunk["text_hash"][0].as_py()))
            sample_size = min(
                len(phrase_hashes), rng.poisson(samples_per_byte * len(words.data))
            )
            yield pa.record_batch(
                {"phrase": rng.choice(phrase_hashes, sample_size, replace=False)}
            )

    threshold = SAMPLES_PER_GROUP / (2 * max(1, window - PHRASE_WORDS + 1))
    counts_df = (
        docs.mapInArrow(sample_phrases, "phrase long")
        .groupBy("phrase")
        .count()
        .filter(F.col("count") > max(1, threshold))
    )
    return (
        counts_df.orderBy(F.desc("count"), "phrase")
        .limit(MAX_FREQUENT_PHRASES)
        .toArrow()["phrase"]
        .to_numpy()
    )


def _partition_snippets(
    window: int, frequent: np.ndarray, groups: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one snippet payload per chunk and group. Duplicates within a chunk are shuffled without their text."""
    for chunk in iter_text_chunks(batches, 4 * CHUNK_BYTES):
        snippets, partition_keys = extract_snippets(chunk, window, frequent)
        unique_indices, duplicate_runs = deduplicate_snippets(snippets)
        payloads = [
            (chunk["text_hash"][0].as_py() % groups, pack_runs(duplicate_runs), None)
        ]
        group_ids = (mix64(partition_keys[unique_indices]) % np.uint64(groups)).view(
            np.int64
        )
        order = np.argsort(group_ids, kind="stable")
        group_starts = np.flatnonzero(changes(group_ids[order]))
        for group_id, indices in zip(
            group_ids[order[group_starts]].tolist(),
            np.split(unique_indices[order], group_starts[1:]),
        ):
            payloads.append((group_id, *snippets.take(indices).pack()))
        yield pa.record_batch(
            list(map(list, zip(*payloads))), schema=SNIPPET_BATCH_SCHEMA
        )


def _find_duplicate_runs(
    window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    payloads = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for _, group in groupby(payloads, key=lambda payload: payload[0]):
        for runs in _find_duplicates_in_group(group, window):
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        runs["doc_id"].copy(), mask=runs["unnamed"].copy()
                    ),
                    "text_hash": runs["text_hash"].copy(),
                    "start": runs["start"].copy(),
                    "end": runs["start"] + runs["count"] + (window - 1),
                }
            )


def _find_duplicates_in_group(
    payloads: Iterable[tuple], window: int
) -> Iterator[np.ndarray]:
    buffer: list[Snippets] = []
    num_unmerged = 0
    for _, runs, texts in payloads:
        if texts is None:
            yield unpack_runs(runs)
            continue
        buffer.append(Snippets.unpack(runs, texts))
        num_unmerged += len(buffer[-1].runs)
        if num_unmerged > MERGE_SNIPPETS:
            merged, duplicate_runs = merge_snippets(buffer)
            buffer, num_unmerged = [merged], 0
            yield duplicate_runs
    if buffer:
        merged, duplicate_runs = merge_snippets(buffer)
        yield duplicate_runs
        yield find_repeated_runs(merged, window)


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> pa.StructArray:
    words = TokenizedBatch(texts, TOKENIZATION)
    starts, ends = (column.to_numpy() for column in spans.flatten().flatten())
    keep_mask = np.ones(len(words), bool)
    keep_mask[
        ranges(np.repeat(words.bounds[:-1], get_lengths(spans)) + starts, ends - starts)
    ] = False
    offsets = counts_to_offsets(keep_mask)[words.bounds]
    text = pc.binary_join(
        to_list_array(offsets, words.strings().filter(keep_mask).cast(pa.string())), " "
    )
    return pa.StructArray.from_arrays(
        [words.counts, words.counts - np.diff(offsets), text], type=REMOVAL_RESULT_TYPE
    )
