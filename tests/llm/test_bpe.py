import os
import random

import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_words,
    sha256,
    add_conflicting_columns,
)
from tests.support import assert_rows, read_source_rows
from weirhouse.llm.bpe import (
    BROADCAST_BYTES,
    decode,
    encode,
    load_tokenizer,
    build_word_table,
)
from weirhouse.llm.queries import token_digests
from weirhouse.llm.tables import load_word_tokenizer
from weirhouse.sources.schemas import create_literal_table

# Covers case folding, Unicode composition, invisible characters, whitespace, contractions and special tokens.
TEXT_FRAGMENTS = [
    *"aZ'7.é😀ΣİẞÅ中Å\x00́​",
    *" \t\n\v\f\r\x1c\x85  　",
    *(
        "the",
        "'s",
        "'ll",
        "가",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "<|startoftext|",
        "</w>",
    ),
]


@pytest.fixture(scope="module")
def tokenizer():
    return load_word_tokenizer()


def tokenize_with_library(tokenizer, text):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, tokenizer.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("broadcast_bytes", [0, 2000, BROADCAST_BYTES])
def test_token_ids_match_library_for_any_broadcast_size(
    strained, tokenizer, broadcast_bytes
):
    rng = random.Random(1)
    rows = [
        (doc_id, "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(80))))
        for doc_id in range(300)
    ]
    rows += [(300, " ".join(generate_words(rng, 200_000))), *EDGE_CASE_ROWS]
    docs = add_conflicting_columns(
        create_documents_df(strained, rows), "ids word count numbers text_hash"
    )
    tokens_df = decode(encode(docs, tokenizer, broadcast_bytes), tokenizer)
    assert_rows(
        tokens_df,
        [(doc_id, *tokenize_with_library(tokenizer, text)) for doc_id, text in rows],
    )


def test_sample_corpus_digests_match_library(spark, sample_dir, tokenizer):
    expected = [
        (row["doc_id"], len(ids), sha256(" ".join(map(str, ids))), sha256(decoded))
        for row in read_source_rows(sample_dir, "documents")
        for ids, decoded in [tokenize_with_library(tokenizer, row["text"])]
    ]
    assert_rows(token_digests(spark, sample_dir), expected)


def test_word_table_has_one_row_per_word(spark, tokenizer):
    words_df = build_word_table(
        create_documents_df(spark, [(1, "to be,\nto"), (2, " to ")]), tokenizer
    )
    assert_rows(
        words_df,
        [
            (word, count, tokenize_with_library(tokenizer, word)[0])
            for word, count in [("to", 3), ("be,", 1)]
        ],
    )


def test_decode_skips_unknown_token_ids(spark, tokenizer):
    tokens_df = create_literal_table(
        spark, [([0, 999_999, None, 49407],), (None,)], {"ids": "array<bigint>"}
    )
    assert_rows(
        decode(tokens_df, tokenizer).select("decoded"), [("! <|endoftext|>",), ("",)]
    )


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert (
        decode(encode(create_documents_df(spark, []), tokenizer), tokenizer).collect()
        == []
    )


def test_rejects_tokenizer_that_encodes_whitespace():
    with pytest.raises(ValueError, match="white space"):
        load_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
