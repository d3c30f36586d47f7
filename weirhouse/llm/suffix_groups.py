"""Partition the word suffixes of a corpus into groups by prefix, and build each group's subtrees.

A suffix's prefix extends to its first marked phrase (word n-gram). Phrases are marked based on their
hash. Frequent phrases are never marked, so a prefix extends until it is rare. If a window has no
marked phrase, the whole window is the prefix. Equal prefixes map to the same group, so each group
holds complete subtrees of the corpus's suffix tree.

The partition key is the hash of the prefix's last phrase, or of the lowest-ranked phrase if none is
marked. Adjacent suffixes therefore map to the same group and share one text snippet in the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard

from weirhouse.llm.arrays import changes, mix64, lookup_indices, ranges
from weirhouse.llm.words import (
    WHITESPACE,
    TokenizedBatch,
    hash_ngrams,
    build_translation_table,
)

TOKENIZATION = build_translation_table(WHITESPACE)
PHRASE_WORDS = 4
# Phrases are ranked by the top 30 bits of their hash. The lowest 1/16 are marked and share the same rank.
MARKED_RANK = 1 << 26
FREQUENT_RANK = 1 << 30
# A run of ``count`` consecutive suffixes in one document. The other fields, in order, form the sort key.
RUN_DTYPE = np.dtype(
    [
        ("unnamed", "?"),
        ("doc_id", "i8"),
        ("text_hash", "i8"),
        ("start", "i4"),
        ("count", "i4"),
    ]
)
DOCUMENT = RUN_DTYPE.names[:3]
PLACE = RUN_DTYPE.names[:4]


class Snippets(NamedTuple):
    """Runs of suffixes, each with the text from its first suffix to the end of its last window."""

    runs: np.ndarray
    texts: list[bytes]

    def take(self, indices: np.ndarray) -> Snippets:
        return Snippets(
            self.runs[indices], [self.texts[index] for index in indices.tolist()]
        )

    def pack(self) -> tuple[bytes, bytes]:
        return pack_runs(self.runs), zstandard.compress(b"\n".join(self.texts), 1)

    @classmethod
    def unpack(cls, runs: bytes, texts: bytes) -> Snippets:
        return cls(unpack_runs(runs), zstandard.decompress(texts).split(b"\n"))


def pack_runs(runs: np.ndarray) -> bytes:
    return zstandard.compress(runs.tobytes(), 1)


def unpack_runs(packed: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(packed), RUN_DTYPE)


def hash_phrases(words: TokenizedBatch, window: int) -> np.ndarray:
    """Return the hash of the phrase that starts at each word."""
    return hash_ngrams(words.hashes(), words.room, min(PHRASE_WORDS, window))


def extract_snippets(
    docs: pa.RecordBatch, window: int, frequent_hashes: np.ndarray
) -> tuple[Snippets, np.ndarray]:
    """Return snippets covering all suffixes of at least ``window`` words, and each snippet's partition key."""
    words = TokenizedBatch(docs["text"], TOKENIZATION)
    suffixes = np.flatnonzero(words.room >= window)
    partition_keys = _compute_partition_keys(
        hash_phrases(words, window),
        suffixes,
        max(1, window - PHRASE_WORDS + 1),
        frequent_hashes,
    )
    run_starts = np.flatnonzero(changes(partition_keys, words.owners[suffixes]))
    first_suffixes = suffixes[run_starts]
    counts = np.diff(run_starts, append=len(suffixes))
    doc_indices = words.owners[first_suffixes]
    key_columns = (
        docs["doc_id"].is_null(),
        docs["doc_id"].fill_null(0),
        docs["text_hash"],
    )
    runs = np.empty(len(run_starts), RUN_DTYPE)
    for name, column in zip(DOCUMENT, key_columns):
        runs[name] = column.to_numpy(zero_copy_only=False)[doc_indices]
    runs["start"], runs["count"] = first_suffixes - words.bounds[doc_indices], counts
    byte_ranges = zip(
        words.starts[first_suffixes].tolist(),
        words.ends[first_suffixes + counts + window - 2].tolist(),
    )
    return (
        Snippets(runs, [words.data[start:end] for start, end in byte_ranges]),
        partition_keys[run_starts],
    )


def deduplicate_snippets(snippets: Snippets) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each distinct text's earliest snippet, in corpus order, and the duplicate runs.

    Snippets at the same position come from identical rows and are counted once.
    """
    order = np.lexsort([snippets.runs[name] for name in reversed(PLACE)])
    order = order[changes(*(snippets.runs[name][order] for name in PLACE))]
    first_index_by_text: dict[bytes, int] = {}
    is_first = np.array(
        [
            first_index_by_text.setdefault(snippets.texts[index], index) == index
            for index in order.tolist()
        ],
        bool,
    )
    return order[is_first], _joined(snippets.runs[order[~is_first]])


def merge_snippets(batches: Sequence[Snippets]) -> tuple[Snippets, np.ndarray]:
    """Merge snippet batches, returning the deduplicated snippets in corpus order and the duplicate runs."""
    snippets = Snippets(
        np.concatenate([batch.runs for batch in batches]),
        [text for batch in batches for text in batch.texts],
    )
    unique_indices, duplicate_runs = deduplicate_snippets(snippets)
    return snippets.take(unique_indices), duplicate_runs


def find_repeated_runs(snippets: Snippets, window: int) -> np.ndarray:
    """Return the runs of suffixes in a group whose first ``window`` words match an earlier suffix.

    ``snippets`` must be in corpus order.
    """
    words = TokenizedBatch(pa.array(snippets.texts, pa.large_binary()), TOKENIZATION)
    counts = snippets.runs["count"]
    suffixes = ranges(words.bounds[:-1], counts)
    leaves, nodes = find_nodes_at_depth(
        words.strings().dictionary_encode().indices.to_numpy(), suffixes, window
    )
    is_duplicate = np.zeros(len(suffixes), bool)
    is_duplicate[leaves] = True
    is_duplicate[np.minimum.reduceat(leaves, np.flatnonzero(changes(nodes)))] = False
    snippet_indices = np.repeat(np.arange(len(counts)), counts)[is_duplicate]
    runs = snippets.runs[snippet_indices]
    runs["start"] += suffixes[is_duplicate] - words.bounds[snippet_indices]
    runs["count"] = 1
    return _joined(runs)


def find_nodes_at_depth(
    symbols: np.ndarray, suffixes: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build the tree of the given suffixes top-down and find the internal nodes that reach ``depth``.

    Returns the leaves under those nodes, as indices into ``suffixes``, and each leaf's node id, sorted
    by node id. Each step splits every active node on as many further symbols as fit in a machine word
    alongside the node id. A child with a single suffix is a leaf and is not expanded.
    """
    symbol_bits = max(1, int(symbols.max(initial=0)).bit_length())
    leaves = np.arange(len(suffixes))
    nodes = np.zeros(len(suffixes), np.int64)
    current_depth = 0
    while current_depth < depth and len(leaves):
        stride = min(
            depth - current_depth, (63 - int(nodes[-1]).bit_length()) // symbol_bits
        )
        starts = suffixes[leaves]
        for offset in range(current_depth, current_depth + stride):
            nodes = nodes << symbol_bits | symbols[offset:][starts]
        order = np.argsort(nodes)
        children = np.cumsum(changes(nodes[order]))
        is_internal = np.bincount(children)[children] > 1
        leaves = leaves[order[is_internal]]
        nodes = children[is_internal]
        current_depth = current_depth + stride
    return leaves, nodes


def _compute_partition_keys(
    phrase_hashes: np.ndarray,
    suffixes: np.ndarray,
    phrases_per_window: int,
    frequent_hashes: np.ndarray,
) -> np.ndarray:
    """Return each suffix's minimizer: the hash of the leftmost lowest-ranked phrase in its first window."""
    ranks = np.maximum((phrase_hashes >> np.uint64(34)).view(np.int64), MARKED_RANK)
    ranks[lookup_indices(frequent_hashes, phrase_hashes.view(np.int64)) >= 0] = (
        FREQUENT_RANK
    )
    rolling_min = ranks << 32 | np.arange(len(ranks))
    width = 1
    while width < phrases_per_window:
        step = min(width, phrases_per_window - width)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        width = width + step
    rolling_min = rolling_min[suffixes]
    partition_keys = phrase_hashes[rolling_min & 0xFFFFFFFF]
    # If a window contains only frequent phrases, combine all their hashes into the key.
    frequent_only_indices = np.flatnonzero(rolling_min >> 32 == FREQUENT_RANK)
    for offset in range(1, phrases_per_window):
        partition_keys[frequent_only_indices] = (
            mix64(partition_keys[frequent_only_indices])
            + phrase_hashes[suffixes[frequent_only_indices] + offset]
        )
    return partition_keys


def _joined(runs: np.ndarray) -> np.ndarray:
    """Merge contiguous runs within each document. ``runs`` must be sorted."""
    is_run_start = changes(*(runs[name] for name in DOCUMENT))
    is_run_start[1:] |= runs["start"][1:] != (runs["start"] + runs["count"])[:-1]
    merged = runs[is_run_start]
    merged["count"] = np.add.reduceat(runs["count"], np.flatnonzero(is_run_start))
    return merged
