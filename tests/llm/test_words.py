import re

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import ascii_lower
from weirhouse.llm.arrays import slice_by_size
from weirhouse.llm.words import (
    WHITESPACE,
    TokenizedBatch,
    hash_ngrams,
    build_translation_table,
)

TEXTS = st.lists(
    st.none() | st.text("aAb \t\n\v\x00é\u00a0😀", max_size=60), max_size=6
)


@given(TEXTS)
def test_tokenization_matches_reference_regex(texts):
    expected = [re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text)) for text in texts]
    batch = TokenizedBatch(texts, build_translation_table(WHITESPACE, lower=True))
    assert batch.counts.tolist() == list(map(len, expected))
    assert batch.strings().to_pylist() == [
        token for tokens in expected for token in tokens
    ]


@given(TEXTS, st.integers(1, 5))
def test_ngram_hashes_match_iff_ngrams_are_equal(texts, ngram_size):
    batch = TokenizedBatch(texts, build_translation_table(WHITESPACE))
    tokens = batch.strings().to_pylist()
    ngrams = [
        tuple(tokens[start : start + min(ngram_size, remaining)])
        for start, remaining in enumerate(batch.room)
    ]
    hashes = hash_ngrams(batch.hashes(), batch.room, ngram_size).tolist()
    assert len(set(ngrams)) == len(set(hashes)) == len(set(zip(ngrams, hashes)))


def test_slices_respect_size_limit_unless_a_single_row_exceeds_it():
    assert list(slice_by_size(np.array([3, 3, 9, 0, 2]), 6)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
    ]
