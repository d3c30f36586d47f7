"""Shingle sets and their sketches: fingerprints, MinHash signatures and parity bitmaps."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from weirhouse.llm.arrays import changes, mix64, counts_to_offsets
from weirhouse.llm.words import (
    WHITESPACE,
    TokenizedBatch,
    hash_ngrams,
    build_translation_table,
)

TOKENIZATION = build_translation_table(WHITESPACE, lower=True)
PARITY_BITS_PER_SHINGLE = 4
MIN_PARITY_BITS = 512


class ShingleSets:
    """The distinct shingles of each text in a batch, stored as 64-bit hashes.

    A text shorter than ``shingle_words`` has a single shingle of all its words. A text with no words has none.
    """

    def __init__(self, texts: pa.Array, shingle_words: int):
        words = TokenizedBatch(texts, TOKENIZATION)
        is_start = words.room >= shingle_words
        is_start[words.bounds[:-1][words.counts > 0]] = True
        hashes = hash_ngrams(words.hashes(), words.room, shingle_words)[is_start]
        text_indices = words.owners[is_start]
        for start, end in pairwise(
            counts_to_offsets(np.bincount(text_indices)).tolist()
        ):
            hashes[start:end].sort()
        is_distinct = changes(text_indices, hashes)
        self.hashes = hashes[is_distinct]
        self.sizes = np.bincount(text_indices[is_distinct], minlength=len(texts))
        self.offsets = counts_to_offsets(self.sizes)

    def __iter__(self):
        return (
            self.hashes[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    def least(self) -> np.ndarray:
        """Return each set's minimum hash. Two sets share it with probability equal to their Jaccard similarity."""
        return self._per_set(np.minimum, self.hashes)

    def fingerprints(self) -> list[bytes]:
        """Return a 128-bit fingerprint per set. Identical sets have the same fingerprint."""
        sums = np.column_stack(
            [
                self._per_set(np.add, hashes)
                for hashes in (self.hashes, mix64(self.hashes))
            ]
        )
        return [row.tobytes() for row in sums]

    def signatures(self, num_permutations: int) -> list[bytes]:
        """Return a MinHash signature per set, with each permutation's minimum hash reduced to one byte."""
        multipliers = mix64(np.arange(1, num_permutations + 1, dtype=np.uint64)).astype(
            np.uint32
        ) | np.uint32(1)
        hashes32 = self.hashes.astype(np.uint32)
        min_hashes = np.column_stack(
            [
                self._per_set(np.minimum, hashes32 * multiplier)
                for multiplier in multipliers
            ]
        )
        return [
            row.tobytes()
            for row in mix64(min_hashes.astype(np.uint64)).astype(np.uint8)
        ]

    def parities(self) -> list[bytes]:
        """Return a parity bitmap per set. Each shingle flips one bit, and the width is a power of two."""

        def build_bitmap(shingles: np.ndarray) -> bytes:
            num_bits = max(
                MIN_PARITY_BITS,
                1 << (PARITY_BITS_PER_SHINGLE * len(shingles)).bit_length(),
            )
            flip_counts = np.bincount(
                shingles.view(np.int64) & (num_bits - 1), minlength=num_bits
            )
            return np.packbits(flip_counts.astype(np.uint8) & 1).tobytes()

        return [build_bitmap(shingles) for shingles in self]

    def _per_set(self, reducer: np.ufunc, values: np.ndarray) -> np.ndarray:
        result = np.zeros(len(self.sizes), values.dtype)
        is_nonempty = self.sizes > 0
        result[is_nonempty] = reducer.reduceat(values, self.offsets[:-1][is_nonempty])
        return result


def compute_difference_lower_bounds(parities: Sequence[bytes]) -> np.ndarray:
    """Return a close lower bound on the size of the symmetric difference for every pair of sets.

    The wider bitmap is XOR-folded to the narrower width, so shared shingles cancel when the two are XORed.
    """
    bitmaps = [np.frombuffer(parity, np.uint64) for parity in parities]
    widths = np.array([len(bitmap) for bitmap in bitmaps])
    lower_bounds = np.empty((len(bitmaps), len(bitmaps)), np.int64)
    for width in set(widths.tolist()):
        indices = np.flatnonzero(widths >= width)
        folded = np.array(
            [np.bitwise_xor.reduce(bitmaps[i].reshape(-1, width)) for i in indices]
        )
        for row, bits in zip(indices, folded):
            if widths[row] == width:
                lower_bounds[row, indices] = lower_bounds[indices, row] = (
                    np.bitwise_count(folded ^ bits).sum(axis=1)
                )
    return lower_bounds
