"""Approximate nearest neighbour search by Euclidean distance, using one HNSW graph per shard.

Rows are hash-partitioned into shards, so shards stay balanced even when vectors are clustered. Each
shard is stored as one row of flat arrays, making the index an ordinary table. Queries are broadcast
in blocks of bounded size, each query runs against every shard, and the results are merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weirhouse.llm.arrays import get_lengths, to_list_array, counts_to_offsets, ranges
from weirhouse.llm.hnsw import (
    EMPTY_SLOT,
    MAX_VALUES_PER_STEP,
    HnswGraph,
    rank_within_groups,
    squared_distances,
)
from weirhouse.sources.scratch import materialize, create_scratch_folder

QUERY_BLOCK_BYTES = 32 << 20
HIT_DTYPE = np.dtype([("query_id", "i8"), ("score", "f8"), ("vec_id", "i8")])


def build_index(
    vectors: DataFrame,
    shard_rows: int = 8192,
    num_links: int = 16,
    ef_construction: int = 64,
) -> DataFrame:
    """Index all valid ``vec_id`` and ``embedding`` rows. Persist the result before searching it.

    Rows are skipped if their id is null, or if their vector is null, empty, all zeros or contains a
    null or non-finite value. Duplicate rows are indexed once, and other columns are ignored.

    Args:
        shard_rows: average number of rows per graph.
        num_links: number of neighbours selected per node (HNSW ``M``); a node keeps up to twice as many.
        ef_construction: number of nearest candidates that those neighbours are selected from.
    """
    valid_vectors = _filter_valid_vectors(vectors)
    num_shards = max(1, math.ceil(vectors.count() / shard_rows))
    sharded = valid_vectors.distinct().withColumns(
        {
            "shard": F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(num_shards)),
            "dimensions": F.size("embedding"),
        }
    )

    def build(shard: pa.Table) -> pa.Table:
        return _build_shard(shard, num_links, ef_construction)

    index_schema = (
        f"dimensions int, vectors {dict(valid_vectors.dtypes)['embedding']}, vec_ids array<long>, ids_per_node array<int>, "
        "layer_sizes array<int>, neighbours array<int>"
    )
    return (
        sharded.repartition(2 * num_shards, "shard")
        .groupBy("shard", "dimensions")
        .applyInArrow(build, index_schema)
    )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    beam: int | None = 128,
    block_bytes: int = QUERY_BLOCK_BYTES,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and distance ``score`` for each query's ``k`` nearest neighbours.

    Distances are computed in double precision on the original vectors, and ties go to the smaller id.
    Results exclude the query's own id and vectors of a different dimension, so a query may return
    fewer than ``k`` rows. Queries are filtered by the same rules as indexed rows, and queries with
    the same id share one ranking.

    Args:
        beam: beam width of the graph search. ``None`` runs a brute-force search, for measuring recall.
        block_bytes: approximate size of the query block broadcast for each pass over the index.
    """
    spark = index.sparkSession
    queries = materialize(_filter_valid_vectors(queries).distinct(), "queries")
    num_blocks = math.ceil(
        (
            queries.agg(
                F.sum(8 * F.size("embedding") + HIT_DTYPE.itemsize * k)
            ).first()[0]
            or 1
        )
        / block_bytes
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    results_path = create_scratch_folder(spark, "neighbours").path
    for block in range(num_blocks):
        in_block = F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(num_blocks)) == block
        broadcast_queries = spark.sparkContext.broadcast(
            queries.filter(in_block).toArrow()
        )
        hits = index.mapInArrow(
            partial(_search_partition, broadcast_queries, k, beam),
            "query_id long, score double, vec_id long",
        )
        hits.withColumn("rank", rank).filter(F.col("rank") <= k).drop(
            "rank"
        ).write.mode("append").parquet(results_path)
        broadcast_queries.destroy()
    merged = (
        spark.read.schema(hits.schema)
        .parquet(results_path)
        .select("query_id", rank.alias("rank"), "vec_id", "score")
    )
    return merged.filter(F.col("rank") <= k)


def compute_recall(results: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of ground-truth neighbours found, or 1 if the ground truth is empty."""
    num_expected = ground_truth.count()
    return (
        ground_truth.join(results, ["query_id", "vec_id"], "semi").count()
        / num_expected
        if num_expected
        else 1.0
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(F.col("vec_id").cast("long"), "embedding").filter(
        "vec_id IS NOT NULL"
    )
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    return df.filter(is_finite & F.exists("embedding", lambda value: value != 0))


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return vectors.combine_chunks().flatten().to_numpy().reshape(len(vectors), -1)


def _build_shard(rows: pa.Table, num_links: int, ef_construction: int) -> pa.Table:
    """Build a shard's graph. Identical vectors become one node with several ids, so they cannot trap a search."""
    unique_vectors, nodes = np.unique(
        _to_matrix(rows["embedding"]), axis=0, return_inverse=True
    )
    permutation = np.random.default_rng(0).permutation(len(unique_vectors))
    unique_vectors = unique_vectors[permutation]
    nodes = np.argsort(permutation)[nodes]
    ids = rows["vec_id"].to_numpy()
    graph = HnswGraph.build(unique_vectors.astype(float), num_links, ef_construction)
    arrays = {
        "vectors": unique_vectors.ravel(),
        "vec_ids": ids[np.lexsort((ids, nodes))],
        "ids_per_node": np.bincount(nodes).astype(np.int32),
        "layer_sizes": graph.layer_sizes,
        "neighbours": graph.neighbours,
    }
    list_columns = {
        name: to_list_array(np.array([0, len(values)]), values)
        for name, values in arrays.items()
    }
    return pa.table(
        {"dimensions": pa.array(unique_vectors.shape[1:], pa.int32())} | list_columns
    )


def _search_partition(
    shared: Broadcast, k: int, beam: int | None, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the top ``k`` hits per query across all shards in a partition."""
    top_hits = np.empty(0, HIT_DTYPE)
    for batch in batches:
        for row in range(len(batch)):
            dimensions = batch["dimensions"][row].as_py()
            shard = {
                name: batch[name][row].values.to_numpy()
                for name in batch.schema.names
                if name != "dimensions"
            }
            queries = shared.value.filter(
                get_lengths(shared.value["embedding"]) == dimensions
            )
            top_hits = _select_top_k(
                np.concatenate(
                    [top_hits, *_search_shard(shard, dimensions, queries, k, beam)]
                ),
                k,
            )
    yield pa.record_batch({name: top_hits[name] for name in HIT_DTYPE.names})


def _search_shard(
    shard: dict, dimensions: int, queries: pa.Table, k: int, beam: int | None
) -> Iterator[np.ndarray]:
    graph = HnswGraph(
        shard["vectors"].reshape(-1, dimensions).astype(float),
        shard["layer_sizes"],
        shard["neighbours"],
    )
    id_offsets = counts_to_offsets(shard["ids_per_node"])
    beam_width = max(beam, k + 1) if beam else len(graph.vectors)
    batch_size = max(
        1, MAX_VALUES_PER_STEP // max(beam_width * dimensions, len(graph.vectors))
    )
    for start in range(0, len(queries), batch_size):
        query_batch = queries.slice(start, batch_size)
        query_vectors = _to_matrix(query_batch["embedding"]).astype(float)
        candidates = (
            graph.search(query_vectors, beam_width)
            if beam
            else np.tile(np.arange(beam_width), (len(query_vectors), 1))
        )
        query_indices = np.nonzero(candidates != EMPTY_SLOT)[0]
        nodes = candidates[candidates != EMPTY_SLOT]
        # Only a node's k smallest ids can make the top k. Take one extra in case one is the query's own id.
        id_counts = np.minimum(shard["ids_per_node"][nodes], k + 1)
        hits = np.empty(id_counts.sum(), HIT_DTYPE)
        hits["query_id"] = np.repeat(
            query_batch["vec_id"].to_numpy()[query_indices], id_counts
        )
        hits["score"] = np.repeat(
            np.sqrt(
                squared_distances(query_vectors[query_indices], graph.vectors[nodes])
            ),
            id_counts,
        )
        hits["vec_id"] = shard["vec_ids"][ranges(id_offsets[nodes], id_counts)]
        yield _select_top_k(hits[hits["vec_id"] != hits["query_id"]], k)


def _select_top_k(hits: np.ndarray, k: int) -> np.ndarray:
    hits = hits[np.lexsort((hits["vec_id"], hits["score"], hits["query_id"]))]
    return hits[rank_within_groups(hits["query_id"]) < k]
