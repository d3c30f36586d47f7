"""Generate near-duplicate candidates with an LSH forest over MinHash signatures.

Each tree reads the signature from a different offset. Sets are bucketed by their first digits in
that tree (the root) and sorted by the rest, so sets with a long common prefix are adjacent. The
depth adapts to each region: a small bucket is one region, and an oversized bucket is split where
the common prefix is shortest. Within a region, parity bitmaps prune pairs that cannot reach the
similarity threshold.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice
from os.path import commonprefix
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weirhouse.llm.minhash import compute_difference_lower_bounds
from weirhouse.operators.skew import with_group_values

CANDIDATES_PER_BATCH = 50_000
_CANDIDATE_SCHEMA = "node long, other long, pull long"


class ForestEntry(NamedTuple):
    root: int
    path: bytes | None
    node: int
    component: int
    n_shingles: int
    parity: bytes


@dataclass(frozen=True)
class LshForest:
    """Similarity threshold and LSH forest parameters for near-duplicate detection.

    Attributes:
        percent: minimum Jaccard similarity, as a percentage, for two sets to be linked.
        miss_rate: allowed probability that two sets at the threshold share no bucket; determines the tree count.
        root_depth: minimum number of signature digits that candidates share.
        region_rows: maximum number of sets compared pairwise at once.
    """

    percent: int = 80
    shingle_words: int = 5
    miss_rate: float = 1e-6
    root_depth: int = 5
    region_rows: int = 2048

    @property
    def trees(self) -> int:
        tree_miss_rate = 1 - (self.percent / 100) ** self.root_depth
        return (
            math.ceil(math.log(self.miss_rate) / math.log(tree_miss_rate))
            if tree_miss_rate
            else 1
        )

    def root(self, tree: Column) -> Column:
        """Return the bucket key for a row's ``signature`` in the given tree."""
        return F.xxhash64(
            tree, F.substring("signature", tree * self.root_depth + 1, self.root_depth)
        )

    def shared_roots(self, shingle_sets: DataFrame) -> DataFrame:
        """Return each ``node`` that shares a bucket with another, and the ``trees`` in which it does.

        ``company`` is the total size of those buckets, and is highest for a group's most central nodes.
        """
        bucketed = shingle_sets.select(
            "node", "signature", F.explode(F.lit(list(range(self.trees)))).alias("tree")
        )
        bucketed = bucketed.select(
            "node", "tree", self.root(F.col("tree")).alias("root")
        )
        collisions = with_group_values(
            bucketed, ["root"], "node", having="size > 1", size=F.count("*")
        )
        tree_info = F.struct(
            "tree", (F.col("size") > self.region_rows).alias("crowded")
        )
        return collisions.groupBy("node").agg(
            F.collect_list(tree_info).alias("trees"), F.sum("size").alias("company")
        )

    def entries(self, members: DataFrame) -> DataFrame:
        """Return one row per member and tree, with its ``root`` and, for oversized buckets, its ``path``."""
        tree = F.col("tree")
        doubled_signature = F.concat("signature", "signature")
        suffix = F.substring(
            doubled_signature,
            (tree + 1) * self.root_depth + 1,
            (self.trees - 1) * self.root_depth,
        )
        # Append the node id so that even sets with identical signatures can be split across partitions.
        path = F.when(F.col("crowded"), F.concat(suffix, F.unhex(F.hex("node"))))
        return members.select("*", F.inline("trees")).withColumns(
            {"root": self.root(tree), "path": path}
        )

    def tiles(self, oversized_buckets: DataFrame) -> DataFrame:
        """Return regions, as ``root`` and ``node``, that pair each ``outside`` node with its entire bucket.

        A bucket's nodes are hashed into blocks of half a region. Each tile pairs a block of outside
        nodes with another block. Inside blocks already share a component, so two are never paired.
        """
        block_size = max(1, self.region_rows // 2)
        is_outside = F.col("outside")
        block_counts = {
            "outers": F.ceil(F.count_if(is_outside) / block_size),
            "inners": F.ceil(F.count_if(~is_outside) / block_size),
        }
        block_id_expr = "if(outside, pmod(xxhash64(node), outers), outers + pmod(xxhash64(node), inners))"
        return (
            with_group_values(
                oversized_buckets, ["root"], "node", having="outers > 0", **block_counts
            )
            .withColumn("own", F.expr(block_id_expr))
            .withColumn(
                "met",
                F.expr(
                    "explode(sequence(0, if(outside, outers + inners, outers) - 1))"
                ),
            )
            .selectExpr(
                "xxhash64(root, least(own, met), greatest(own, met)) AS root",
                "node",
                "binary(NULL) AS path",
            )
        )

    def candidates(self, entries: DataFrame, most: int) -> DataFrame:
        """Return up to ``most`` candidates from other components per ``node``, as ``other`` and ``rank``.

        High-degree candidates rank first, so that a large group connects through a few hub nodes.
        """
        sorted_entries = (
            entries.select(*ForestEntry._fields)
            .repartitionByRange("root", "path")
            .sortWithinPartitions("root", "path")
        )
        raw_pairs = sorted_entries.mapInArrow(
            partial(_generate_candidates, self.percent, self.region_rows, most),
            _CANDIDATE_SCHEMA,
        )
        rank = F.row_number().over(
            Window.partitionBy("node").orderBy(F.desc("pull"), "other")
        )
        pairs = (
            raw_pairs.repartition("node")
            .groupBy("node", "other")
            .agg(F.max("pull").alias("pull"))
        )
        return pairs.select("node", "other", rank.alias("rank")).filter(
            F.col("rank") <= most
        )


def split_into_regions(
    entries: Iterable[ForestEntry], region_rows: int
) -> Iterator[list[ForestEntry]]:
    """Split sorted entries by bucket, and split oversized buckets where the common prefix is shortest."""
    for _, bucket in groupby(entries, key=lambda entry: entry.root):
        buffer: list[ForestEntry] = []
        for entry in bucket:
            buffer.append(entry)
            if len(buffer) > region_rows and entry.path is not None:
                split_points = range(region_rows, region_rows // 2, -1)
                split_idx = min(
                    split_points,
                    key=lambda i: len(
                        commonprefix([buffer[i - 1].path, buffer[i].path])
                    ),
                )
                yield buffer[:split_idx]
                del buffer[:split_idx]
        yield buffer


def _generate_candidates(
    percent: int, region_rows: int, most: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    entries = (
        ForestEntry(*row)
        for batch in batches
        for row in zip(*batch.to_pydict().values())
    )
    pairs = (
        row
        for region in split_into_regions(entries, region_rows)
        for row in _find_region_pairs(region, percent, most)
    )
    while rows := list(islice(pairs, CANDIDATES_PER_BATCH)):
        yield pa.record_batch(
            list(np.array(rows, np.int64).T), ["node", "other", "pull"]
        )


def _find_region_pairs(
    region: Sequence[ForestEntry], percent: int, most: int
) -> Iterable[tuple[int, int, int]]:
    _, _, nodes, components, sizes, parities = zip(*region)
    if len(set(components)) == 1:
        return ()
    is_candidate = (100 + percent) * compute_difference_lower_bounds(parities) <= (
        100 - percent
    ) * np.add.outer(sizes, sizes)
    is_candidate &= np.not_equal.outer(components, components)
    nodes = np.array(nodes)
    degrees = is_candidate.sum(axis=0)
    order = np.lexsort((nodes, -degrees))
    is_candidate = is_candidate[:, order]
    rows, ranks = np.nonzero(
        is_candidate & (is_candidate.cumsum(axis=1, dtype=np.int32) <= most)
    )
    return zip(
        nodes[rows].tolist(),
        nodes[order[ranks]].tolist(),
        degrees[order[ranks]].tolist(),
    )
