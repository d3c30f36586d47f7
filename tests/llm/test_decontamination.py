"""Tests for benchmark decontamination. All questions are synthetic."""

import random
import re

from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_words,
    add_conflicting_columns,
)
from tests.support import assert_rows, read_source_rows
from weirhouse.llm.decontamination import find_benchmark_matches, decontaminate
from weirhouse.llm.queries import benchmark_leaks
from weirhouse.sources.schemas import create_literal_table

QUESTION_TEMPLATE = (
    "{} walks {} {} with {} and then {} rests for {} {} while {} goes on. "
    "How far behind {} is {} when {} gets up again?"
)
ITEM = QUESTION_TEMPLATE.format(
    "Mira", 12, "km", "Otto", "Mira", 20, "minutes", "Otto", "Otto", "Mira", "she"
)
SHORT_ITEM = "why do wet roads look darker"
NUMERIC_ITEM = "1, 2 m 3 m 4 m 5 m 6 m 7 m"
ITEMS = [
    (1, ITEM),
    (1, ITEM),
    (2, SHORT_ITEM),
    (3, "yes or no"),
    (4, None),
    (None, ""),
    (5, NUMERIC_ITEM),
]


def create_benchmark_df(spark, items=ITEMS):
    return create_literal_table(spark, items, {"item_id": "bigint", "text": "string"})


def find_matches(spark, *texts):
    matches_df = find_benchmark_matches(
        create_documents_df(spark, [*enumerate(texts), *EDGE_CASE_ROWS]),
        create_benchmark_df(spark),
    )
    return matches_df.select("doc_id", "item_id", "matched_words", "reparameterized")


def test_matches_quotes_regardless_of_case_spacing_and_position(spark):
    filler = " ".join(generate_words(random.Random(1), 300_000))
    texts = [
        f"{filler} Said {ITEM}",
        ITEM.upper().replace(" ", "!!\n"),
        ITEM.title().replace(" ", " “"),
        " ".join(ITEM.split()[4:18]),
        " ".join(ITEM.split()[4:14]),
        f"so {SHORT_ITEM}, yes or no",
        "8, 9 kg 8 kg 9 kg 8 kg 9 kg 8 kg",
    ]
    expected = [
        (0, 1, 28, False),
        (1, 1, 28, False),
        (2, 1, 28, False),
        (3, 1, 14, False),
        (5, 2, 6, False),
    ]
    assert_rows(find_matches(spark, *texts), expected)


def test_reparameterized_question_matches_only_with_consistent_substitutions(spark):
    consistent = QUESTION_TEMPLATE.format(
        "Li Wei",
        3.5,
        "miles",
        "Zoë",
        "Li Wei",
        "two",
        "hours",
        "Zoë",
        "Zoë",
        "Li Wei",
        "he",
    )
    other_consistent = QUESTION_TEMPLATE.format(
        "Ana", 7, "km", "Bo", "Ana", 9, "days", "Bo", "Bo", "Ana", "she"
    )
    all_different = QUESTION_TEMPLATE.format(
        "Ana", 7, "km", "Bo", "Cy", 9, "days", "Di", "Ed", "Flo", "she"
    )
    all_same = QUESTION_TEMPLATE.format(
        "Ana", 7, "km", "Ana", "Ana", 7, "days", "Ana", "Ana", "Ana", "she"
    )
    matches_df = find_matches(
        spark,
        consistent,
        f"{consistent} and {other_consistent}",
        all_different,
        all_same,
    )
    assert_rows(matches_df, [(0, 1, 28, True), (1, 1, 28, True)])


def test_drops_only_contaminated_rows(strained):
    contaminated_rows = [(1, ITEM), (1, ITEM), (None, ITEM), (9005, SHORT_ITEM)]
    docs = add_conflicting_columns(
        create_documents_df(strained, [*contaminated_rows, *EDGE_CASE_ROWS]),
        "text_hash hash item_id facts",
    )
    assert_rows(
        decontaminate(docs, create_benchmark_df(strained)),
        [(*row, *["other"] * 4) for row in EDGE_CASE_ROWS],
    )


def test_empty_tables_match_nothing(spark):
    assert (
        find_benchmark_matches(
            create_documents_df(spark, []), create_benchmark_df(spark)
        ).collect()
        == []
    )
    assert_rows(
        decontaminate(
            create_documents_df(spark, [(1, ITEM)]), create_benchmark_df(spark, [])
        ),
        [(1, ITEM)],
    )


def test_flags_sample_documents_with_13_gram_overlap(spark, sample_dir):
    def extract_ngrams(text):
        words = re.findall(r"[^\W_]+", (text or "").lower())
        return set(zip(*(words[start:] for start in range(13))))

    benchmark_ngrams = set().union(
        *(
            extract_ngrams(item["text"])
            for item in read_source_rows(sample_dir, "benchmark")
        )
    )
    expected = [
        (row["doc_id"], bool(extract_ngrams(row["text"]) & benchmark_ngrams))
        for row in read_source_rows(sample_dir, "documents")
    ]
    assert_rows(
        benchmark_leaks(spark, sample_dir).select("doc_id", "contaminated"), expected
    )
