import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_ROWS,
    ascii_lower,
    create_documents_df,
    write_tables,
    add_conflicting_columns,
)
from tests.support import assert_rows, read_source_rows
from weirhouse.llm.license_texts import NOTICES
from weirhouse.llm.licenses import scan_licenses
from weirhouse.llm.queries import license_scan
from weirhouse.llm.suffix_automaton import SuffixAutomaton

LICENSE_LABELS = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
BASE_COLUMNS = "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels"
SYMBOLS = st.lists(st.integers(0, 2), max_size=12)


def build_expected_report(doc_id, text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    matches = [
        (start, label)
        for name, label in LICENSE_LABELS.items()
        for start in range(len(words))
        if words[start : start + len(name.split())] == name.split()
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    return (
        doc_id,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        ",".join(labels),
    )


def scan_spans(spark, text, **options):
    return (
        scan_licenses(create_documents_df(spark, [(1, text)]), **options).first().spans
    )


@given(st.lists(SYMBOLS, max_size=4), SYMBOLS)
def test_automaton_finds_all_common_suffixes(sequences, stream):
    def common_suffix_length(left, right):
        return max(
            size
            for size in range(min(len(left), len(right)) + 1)
            if not size or left[-size:] == right[-size:]
        )

    automaton = SuffixAutomaton(sequences)
    for prefix_length, (state, match_length) in enumerate(
        automaton.matching_statistics(stream), start=1
    ):
        expected = {
            (sequence_id, end): size
            for sequence_id, sequence in enumerate(sequences)
            for end in range(1, len(sequence) + 1)
            if (size := common_suffix_length(sequence[:end], stream[:prefix_length]))
        }
        assert match_length == max(expected.values(), default=0)
        assert automaton.occurrences(state, match_length, 1) == expected


def test_matches_license_names_as_consecutive_words(spark, tmp_path):
    rows = [
        (
            1,
            "MIT License, mit-LICENSE;the GNU General\nPublic_License or Apache license",
        ),
        (2, "admit license, mit licenses, general public, éapache license and the MIT"),
        (3, "license " + "mit license " * 20_000),
        *enumerate((text for _, text in NOTICES), start=10),
        *EDGE_CASE_ROWS,
    ]
    data_dir = write_tables(
        tmp_path,
        documents=add_conflicting_columns(
            create_documents_df(spark, rows), "scan spans n_words"
        ),
    )
    assert_rows(
        license_scan(spark, data_dir).select(*BASE_COLUMNS),
        [build_expected_report(*row) for row in rows],
    )


def test_sample_corpus_scan_matches_naive_search(spark, sample_dir):
    expected = [
        build_expected_report(row["doc_id"], row["text"])
        for row in read_source_rows(sample_dir, "documents")
    ]
    assert_rows(license_scan(spark, sample_dir).select(*BASE_COLUMNS), expected)


def test_each_notice_has_full_coverage_and_only_its_own_label(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        documents=create_documents_df(
            spark, enumerate(f"Hello. {text} Bye" for _, text in NOTICES)
        ),
    )
    expected = [(doc_id, label, 1.0) for doc_id, (label, _) in enumerate(NOTICES)]
    assert_rows(
        license_scan(spark, data_dir).select("doc_id", "labels", "score"), expected
    )


def test_chains_matches_across_edits_but_not_long_gaps(spark):
    options = {
        "templates": [("own", "a b c d e f g h i j")],
        "min_match": 3,
        "max_gap": 3,
    }
    assert scan_spans(spark, "x a b c d y y f g h i j", **options) == [
        (0, "own", 1, 12, 0.9)
    ]
    separate_spans = scan_spans(spark, "a b c d y y y y f g h i j", **options)
    assert separate_spans == [(0, "own", 0, 4, 0.4), (0, "own", 8, 13, 0.5)]
    assert scan_spans(spark, "h i j y a b c", **options) == []


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(create_documents_df(spark, [])).collect() == []


def test_rejects_single_word_template(spark):
    with pytest.raises(ValueError, match="two words"):
        scan_spans(spark, "", templates=[("own", "free")])
