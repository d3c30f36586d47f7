"""Tests that approximate and randomized results stay within their stated error bounds."""

import math
import statistics
from collections import Counter, defaultdict

import pytest

from tests.support import run_sql_definition
from weirhouse.sources.schemas import create_literal_table
from weirhouse.streaming.replay import Archive, replay
from weirhouse.streaming.words import FrequentWords

both_data_sets = pytest.mark.parametrize("data", ["sample", "awkward"])


@both_data_sets
@pytest.mark.parametrize(
    ("job", "exact", "estimated"),
    [
        ("daily_readers_approx", "daily_readers_exact", ("readers", "readers_7d")),
    ],
)
def test_distinct_counts_are_within_five_percent(results, job, data, exact, estimated):
    def index_by_exact_columns(rows):
        return {
            tuple(value for name, value in row.items() if name not in estimated): row
            for row in rows
        }

    actual = index_by_exact_columns(results.rows(job, data))
    expected = index_by_exact_columns(
        run_sql_definition(exact, results.folder(data)).to_pylist()
    )
    assert actual.keys() == expected.keys()
    assert len(actual) == results.table(job, data).num_rows
    for key, row in expected.items():
        for name in estimated:
            assert actual[key][name] >= 1
            assert abs(actual[key][name] - row[name]) <= max(3, 0.05 * row[name])


@both_data_sets
@pytest.mark.parametrize("job", ["interface_latency_approx"])
def test_latency_quantiles_are_observed_values_within_rank_error(results, job, data):
    groups = defaultdict(list)
    for call in run_sql_definition("interface_calls", results.folder(data)).to_pylist():
        if call["time_duration"] is not None:
            groups[call["dt"], call["interface_id"]].append(call["time_duration"])
    rows = results.rows(job, data)
    assert len(rows) == len(groups)
    for row in rows:
        durations = sorted(groups[row["dt"], row["interface_id"]])
        count = len(durations)
        assert (row["call_count"], row["max_ms"]) == (count, durations[-1])
        assert row["p50_ms"] <= row["p95_ms"] <= row["p99_ms"]
        for name, quantile in (("p50_ms", 0.5), ("p95_ms", 0.95), ("p99_ms", 0.99)):
            min_rank = math.floor((quantile - 0.005) * count)
            max_rank = math.ceil((quantile + 0.005) * count)
            assert row[name] in durations[max(min_rank, 1) - 1 : max_rank]


def assert_frequency_bounds(rows, exact_counts, share, error):
    total = exact_counts.total()
    estimates = {row["word"]: row["est_count"] for row in rows}
    assert {row["total_words"] for row in rows} == {total}
    assert {
        word for word, count in exact_counts.items() if count >= share * total
    } <= estimates.keys()
    for word, estimate in estimates.items():
        assert exact_counts[word] >= (share - error) * total
        assert estimate >= 1 and 0 <= exact_counts[word] - estimate <= error * total


@both_data_sets
@pytest.mark.parametrize("job", ["frequent_words_approx"])
def test_all_frequent_words_are_reported_within_error_bounds(results, job, data):
    exact_counts = Counter(
        run_sql_definition("document_words", results.folder(data))["word"].to_pylist()
    )
    assert_frequency_bounds(
        results.rows(job, data), exact_counts, share=0.002, error=0.0005
    )


def test_word_summary_is_bounded_and_finds_frequent_word_that_tops_no_batch(
    spark, folder
):
    texts = [
        " ".join(
            ["steady"] * 6
            + [f"burst{n}-{k}" for k in range(8)] * 9
            + [f"rare{n}-{k}" for k in range(30)]
        )
        for n in range(4)
    ]
    documents_df = create_literal_table(
        spark, enumerate(texts), {"doc_id": "bigint", "text": "string"}
    )
    job = FrequentWords(folder, share=0.055, error=0.05)
    rows = replay(job, Archive(documents_df, "doc_id", batches=4)).collect()
    assert_frequency_bounds(
        rows, Counter(" ".join(texts).split()), share=0.055, error=0.05
    )
    assert "steady" in {row.word for row in rows}
    assert all(job.summary.read(batch_id).count() <= 20 for batch_id in range(1, 5))
