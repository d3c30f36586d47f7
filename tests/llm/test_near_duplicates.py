import random
import re
from collections import defaultdict
from itertools import combinations

import pyarrow as pa

from tests.llm.support import (
    EDGE_CASE_ROWS,
    ascii_lower,
    create_documents_df,
    generate_words,
    add_conflicting_columns,
)
from tests.support import assert_rows, read_source_rows
from weirhouse.llm.lsh_forest import ForestEntry, LshForest, split_into_regions
from weirhouse.llm.minhash import ShingleSets, compute_difference_lower_bounds
from weirhouse.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from weirhouse.llm.queries import near_duplicates


def build_shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def compute_exact_groups(rows, threshold_percent):
    """Compute reference groups from the exact Jaccard similarity of every pair that shares a shingle."""
    shingle_sets = [build_shingles(text) for _, text in rows]
    inverted_index = defaultdict(list)
    for i, shingles in enumerate(shingle_sets):
        for shingle in shingles:
            inverted_index[shingle].append(i)
    groups = [{i} for i in range(len(rows))]
    for left, right in {
        pair
        for indices in set(map(tuple, inverted_index.values()))
        for pair in combinations(indices, 2)
    }:
        if 100 * len(
            shingle_sets[left] & shingle_sets[right]
        ) >= threshold_percent * len(shingle_sets[left] | shingle_sets[right]):
            for i in (merged := groups[left] | groups[right]):
                groups[i] = merged
    return [
        (row[0], len(shingles), min(rows[n][0] for n in group))
        for row, shingles, group in zip(rows, shingle_sets, groups)
    ]


def apply_random_edits(rng, words, num_edits):
    words = list(words)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.random()}"
    return words


def assert_matches_exact_groups(spark, texts, forest, extra_rows=()):
    doc_ids = random.Random(0).sample(range(len(texts)), len(texts))
    rows = [*zip(doc_ids, map(" ".join, texts)), *extra_rows]
    groups_df = find_near_duplicate_groups(create_documents_df(spark, rows), forest)
    assert_rows(
        groups_df.select("doc_id", "n_shingles", "component_id"),
        compute_exact_groups(rows, forest.percent),
    )


def test_edited_copies_match_exact_groups(spark):
    rng = random.Random(1)
    texts = [
        generate_words(rng, length) for length in (3, 5, 24, 70, 130, 130, 260, 3000)
    ]
    for _ in range(400):
        parent = rng.choice(texts)
        texts.append(
            apply_random_edits(rng, parent, rng.randrange(len(parent) // 50 + 2))
            + generate_words(rng, rng.randrange(3))
        )
    assert_matches_exact_groups(spark, texts, LshForest(percent=85), EDGE_CASE_ROWS)


def test_similarity_threshold_is_inclusive(spark):
    at_threshold = generate_words(random.Random(1), 24)
    below_threshold = generate_words(random.Random(2), 23)
    rows = enumerate(
        map(
            " ".join,
            [at_threshold, at_threshold[:21], below_threshold, below_threshold[:20]],
        )
    )
    groups_df = find_near_duplicate_groups(
        create_documents_df(spark, rows), LshForest(percent=85)
    )
    assert_rows(
        groups_df.select("doc_id", "component_id"), [(0, 0), (1, 0), (2, 2), (3, 3)]
    )


def test_star_cluster_stays_connected_with_small_regions(strained):
    rng = random.Random(2)
    original = generate_words(rng, 140)
    assert_matches_exact_groups(
        strained,
        [original, *(apply_random_edits(rng, original, 2) for _ in range(300))],
        LshForest(85, region_rows=16),
    )


def test_small_regions_preserve_edges_in_cluster_without_hub(spark):
    rng = random.Random(4)
    excluded_original = generate_words(rng, 100)
    boilerplate = generate_words(rng, 100)
    texts = [apply_random_edits(rng, excluded_original, 2) for _ in range(200)] + [
        boilerplate + generate_words(rng, 25) for _ in range(60)
    ]
    assert_matches_exact_groups(spark, texts, LshForest(85, region_rows=4))


def test_sample_corpus_matches_exact_groups(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_source_rows(sample_dir, "documents")
    ]
    assert_rows(
        near_duplicates(spark, sample_dir),
        [(*row, row[0] == row[2]) for row in compute_exact_groups(rows, 85)],
    )


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (2, "Same\twords"),
        (1, "same words"),
        (None, "same  WORDS"),
        (3, ""),
        *EDGE_CASE_ROWS,
    ]
    deduplicated_df = drop_near_duplicates(
        add_conflicting_columns(
            create_documents_df(spark, rows), "node leads text_hash count"
        )
    )
    assert_rows(
        deduplicated_df,
        [
            (*row, *["other"] * 4)
            for row in {(1, "same words"), (3, ""), *EDGE_CASE_ROWS}
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).collect() == []


def test_parity_bitmaps_give_lower_bound_on_symmetric_difference():
    rng = random.Random(3)
    original = generate_words(rng, 600)
    texts = [
        " ".join(
            apply_random_edits(rng, original, rng.randrange(12))[
                : rng.randrange(100, 601)
            ]
        )
        for _ in range(40)
    ]
    bounds = compute_difference_lower_bounds(ShingleSets(pa.array(texts), 5).parities())
    for left, right in combinations(range(len(texts)), 2):
        assert (
            bounds[left, right]
            == bounds[right, left]
            <= len(build_shingles(texts[left]) ^ build_shingles(texts[right]))
        )


def test_oversized_root_splits_at_shortest_common_prefix():
    paths = [
        (1, b"aa1"),
        (1, b"aa2"),
        (1, b"aa3"),
        (1, b"ab1"),
        (1, b"ab2"),
        (1, b"b"),
        (2, None),
    ]
    entries = [ForestEntry(root, path, 0, 0, 0, b"") for root, path in paths]
    assert [len(region) for region in split_into_regions(entries, 4)] == [3, 3, 1]
