import math

import numpy as np

from tests.llm.support import add_conflicting_columns
from tests.support import assert_rows, read_source_rows
from weirhouse.llm.hnsw import EMPTY_SLOT, HnswGraph
from weirhouse.llm.neighbours import build_index, compute_recall, search_index
from weirhouse.llm.queries import nearest_neighbours
from weirhouse.sources.schemas import create_literal_table
from weirhouse.sources.scratch import materialize


def vectors(spark, rows):
    return create_literal_table(
        spark, rows, {"vec_id": "bigint", "embedding": "array<float>"}
    ).repartition(3)


def brute_force_knn(rows, k=10):
    return [
        (query_id, rank, vec_id, distance)
        for query_id, query in rows
        if query_id % 100 == 0
        for ranked in [
            sorted(
                (math.dist(query, candidate), vec_id)
                for vec_id, candidate in rows
                if vec_id != query_id
            )
        ]
        for rank, (distance, vec_id) in enumerate(ranked[:k], start=1)
    ]


def search(df, shard_rows=8192, **options):
    return search_index(
        materialize(build_index(df, shard_rows)),
        df.filter("vec_id % 100 = 0"),
        **options,
    )


def test_recall_is_high_on_scattered_vectors_and_a_dense_cluster(spark):
    rng = np.random.default_rng(1)
    points = np.vstack(
        [
            rng.normal(size=(4000, 48)),
            rng.normal(size=48) + rng.normal(0, 1e-3, (2000, 48)),
        ]
    )
    rows = list(enumerate(rng.permutation(points).astype(np.float32).tolist()))
    df = vectors(spark, rows)
    exact_df = search(df, 2000, beam=None)
    assert_rows(exact_df, brute_force_knn(rows))
    assert compute_recall(search(df, 2000, block_bytes=15_000), exact_df) >= 0.98


def test_sample_embeddings_match_brute_force_knn(spark, sample_dir):
    rows = [
        (row["vec_id"], row["embedding"])
        for row in read_source_rows(sample_dir, "embeddings")
    ]
    assert_rows(nearest_neighbours(spark, sample_dir), brute_force_knn(rows))


def test_distance_ties_are_broken_by_lowest_id(spark):
    rows = [
        (vec_id, [1.0, 2.0] if vec_id % 3 else [float(vec_id), 1.0])
        for vec_id in range(900)
    ]
    assert_rows(search(vectors(spark, rows), 300), brute_force_knn(rows))


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (0, [3.0, 4.0]),
        (1, [3.0, 0.0]),
        (2, [0.0, 4.0]),
        (3, [2.0**127, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [None, 1.0],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [
        *valid_rows,
        valid_rows[1],
        *((100 * n, vector) for n, vector in enumerate(invalid_vectors, 1)),
        (None, [3.0, 4.0]),
    ]
    df = add_conflicting_columns(
        vectors(spark, [*rows, (900, [1.0, 2.0, 3.0])]), "shard rank score dimensions"
    )
    assert_rows(search(df), brute_force_knn(valid_rows))


def test_empty_input_returns_no_rows(spark):
    assert search(vectors(spark, [])).collect() == []


def test_hnsw_layers_shrink_and_link_only_nodes_in_the_same_layer():
    graph = HnswGraph.build(
        np.random.default_rng(2).normal(size=(600, 8)), links=4, candidates=16
    )
    assert graph.layer_sizes.tolist() == [600, 150, 37, 9, 2]
    layers = np.split(
        graph.neighbours.reshape(-1, 8), np.cumsum(graph.layer_sizes)[:-1]
    )
    for layer in layers:
        assert layer.max() < len(layer) and (layer[:, 0] != EMPTY_SLOT).all()
        assert (layer != np.arange(len(layer))[:, None]).all()
