import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_words,
    sha256,
    add_conflicting_columns,
)
from tests.support import assert_rows, read_source_rows
from weirhouse.llm import substrings
from weirhouse.llm.queries import repeated_passages
from weirhouse.llm.substrings import remove_repeated_spans, find_repeated_spans
from weirhouse.llm.suffix_groups import TOKENIZATION, extract_snippets, hash_phrases
from weirhouse.llm.words import TokenizedBatch


def remove_repeats_reference(rows, window):
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        words, removed_positions = re.findall(r"[^\x20\x09-\x0D]+", text or ""), set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                removed_positions.update(range(start, start + window))
            seen.add(ngram)
        deduplicated_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        results[doc_id, text] = (
            doc_id,
            len(words),
            len(removed_positions),
            deduplicated_text,
        )
    return [results[row] for row in rows]


@pytest.mark.parametrize("window", [1, 3, 20])
def test_span_removal_matches_reference_implementation(strained, window, monkeypatch):
    monkeypatch.setattr(substrings, "MERGE_SNIPPETS", 50)
    rng = random.Random(window)
    passage = generate_words(rng, 60)
    texts = [
        generate_words(rng, 3000, vocabulary=2),
        ["same"] * 500,
        passage * 4,
        generate_words(rng, 100_000),
    ]
    for _ in range(300):
        excerpt = rng.choice([passage, rng.choice(texts)[:200]])[rng.randrange(30) :][
            : rng.randrange(15, 90)
        ]
        texts.append(
            generate_words(rng, rng.randrange(30))
            + excerpt
            + generate_words(rng, rng.randrange(30))
        )
    doc_ids = rng.sample(range(-500, 500), len(texts))
    rows = [
        (doc_id, rng.choice([" ", "\n", " \t"]).join(words))
        for doc_id, words in zip(doc_ids, texts)
    ]
    rows += [*rows[:3], (None, " ".join(passage))]
    deduplicated_df = remove_repeated_spans(
        create_documents_df(strained, rows, partitions=7), window, group_bytes=20_000
    )
    assert_rows(deduplicated_df, remove_repeats_reference(rows, window))


def test_sample_corpus_matches_reference_implementation(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_source_rows(sample_dir, "documents")
    ]
    expected = [
        (*counts, sha256(text)) for *counts, text in remove_repeats_reference(rows, 20)
    ]
    assert_rows(repeated_passages(spark, sample_dir), expected)


def test_spans_are_maximal_and_case_sensitive(spark):
    rows = [(1, "a b c d e"), (2, "x a b c d e y c d e a b c z A b c")]
    spans_df = find_repeated_spans(create_documents_df(spark, rows), window=3)
    assert spans_df.select("doc_id", "spans").collect() == [(2, [(1, 6), (7, 13)])]


def test_preserves_words_in_edge_case_rows(spark):
    docs_df = add_conflicting_columns(
        create_documents_df(spark, EDGE_CASE_ROWS), "spans text_hash remainder n_words"
    )
    assert_rows(
        remove_repeated_spans(docs_df, window=2),
        remove_repeats_reference(EDGE_CASE_ROWS, 2),
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(create_documents_df(spark, [])).collect() == []


def test_prefixes_extend_past_frequent_phrases_to_avoid_skew():
    rng = random.Random(1)
    boilerplate = " ".join(generate_words(rng, 15))
    texts = [
        " ".join([*generate_words(rng, 20), boilerplate, *generate_words(rng, 20)])
        for _ in range(200)
    ]
    batch = pa.record_batch(
        {"doc_id": range(200), "text_hash": range(200), "text": texts}
    )

    def get_max_group_size(frequent_hashes):
        return np.unique(
            extract_snippets(batch, 20, frequent_hashes)[1], return_counts=True
        )[1].max()

    assert get_max_group_size(np.array([], np.int64)) > 100
    assert (
        get_max_group_size(
            hash_phrases(TokenizedBatch([boilerplate], TOKENIZATION), 20).view(np.int64)
        )
        < 5
    )
