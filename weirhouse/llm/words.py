"""Vectorized tokenization of text batches into flat arrays."""

from __future__ import annotations

import string
from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from weirhouse.llm.arrays import (
    ODD_MULTIPLIER,
    get_lengths,
    mix64,
    to_list_array,
    counts_to_offsets,
    ranges,
)

SPACE_BYTE = ord(" ")
WHITESPACE = b" \t\n\v\f\r"
ASCII_SYMBOLS = bytes(code for code in range(128) if not chr(code).isalnum())
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def build_translation_table(separators: bytes, lower: bool = False) -> bytes:
    """Build a byte translation table that maps separators to spaces and optionally lowercases A-Z."""
    table = bytes.maketrans(separators, b" " * len(separators))
    if lower:
        uppercase = string.ascii_uppercase.encode()
        return table.translate(bytes.maketrans(uppercase, uppercase.lower()))
    return table


def replace_non_ascii_symbols(texts: pa.Array) -> pa.Array:
    """Replace non-ASCII symbols and whitespace with spaces, as a byte table cannot tell them from letters."""
    return pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pM\pN]", " ")


class TokenizedBatch:
    """The tokens of a batch of texts, indexed across the whole batch. A null text has no tokens.

    Attributes:
        data: all texts joined by spaces, with separators also replaced by spaces.
        starts, ends: the byte offsets of each token in ``data``.
        bounds: text ``t`` holds the tokens in the range ``bounds[t]:bounds[t + 1]``.
    """

    def __init__(self, texts: pa.Array | Sequence[str | None], table: bytes):
        if not isinstance(texts, pa.Array):
            texts = pa.array(texts, pa.string())
        raw = to_list_array(
            np.array([0, len(texts)]), texts.cast(pa.large_binary()).fill_null(b"")
        )
        joined = pc.binary_join(raw, pa.scalar(b" ", pa.large_binary()))[0].as_buffer()
        self.data = b" ".join([b"", joined, b" " * 8]).translate(table)
        in_token = np.frombuffer(self.data, np.uint8) != SPACE_BYTE
        boundaries = np.flatnonzero(in_token[1:] != in_token[:-1])
        boundaries += 1
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.bounds = np.searchsorted(
            self.starts, counts_to_offsets(get_lengths(texts) + 1)
        )

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def room(self) -> np.ndarray:
        """The number of tokens remaining in the text at each token, including the token itself."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self))

    def strings(self) -> pa.LargeStringArray:
        """Return the tokens as an Arrow string array."""
        buffers = pa.py_buffer(
            counts_to_offsets(self.ends - self.starts)
        ), pa.py_buffer(self.data.translate(None, b" "))
        return pa.LargeStringArray.from_buffers(len(self), *buffers)

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Compute a 64-bit hash of each token, or of its first ``max_bytes``, in eight-byte chunks."""
        lengths = self.ends - self.starts
        if max_bytes:
            lengths = np.minimum(lengths, max_bytes)
        sums = (
            self._chunks(self.starts, lengths)
            + lengths.astype(np.uint64) * ODD_MULTIPLIER
        )
        long_tokens = np.flatnonzero(lengths > 8)
        extra_chunk_counts = (lengths[long_tokens] - 1) // 8
        token_indices = np.repeat(long_tokens, extra_chunk_counts)
        offsets = 8 * ranges(np.ones_like(extra_chunk_counts), extra_chunk_counts)
        chunks = self._chunks(
            self.starts[token_indices] + offsets, lengths[token_indices] - offsets
        )
        chunk_hashes = mix64(chunks + offsets.astype(np.uint64) * ODD_MULTIPLIER)
        sums[long_tokens] += np.add.reduceat(
            chunk_hashes, counts_to_offsets(extra_chunk_counts)[:-1]
        )
        return mix64(sums)

    def _chunks(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        sliding_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        return sliding_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]


def hash_ngrams(hashes: np.ndarray, tokens_remaining: np.ndarray, n: int) -> np.ndarray:
    """Hash the n-gram starting at each token, truncating it at the end of its text."""
    sums = hashes.copy()
    for offset in range(1, n):
        sums *= ODD_MULTIPLIER
        np.add(
            sums[:-offset],
            hashes[offset:],
            out=sums[:-offset],
            where=tokens_remaining[:-offset] > offset,
        )
    return mix64(sums)
