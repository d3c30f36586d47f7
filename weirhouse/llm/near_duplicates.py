"""Group near-duplicate documents by the Jaccard similarity of their word shingles.

Identical shingle sets are first deduplicated into one node. An LSH forest generates candidate
pairs, each pair is verified against the full sets, and the connected components of the resulting
edges form the groups.

A group is never expanded into all its pairs. The first round verifies only each node's top
candidates. Nodes with more go on to later rounds, which raise the limit and skip candidates that
are already in the node's component, until no unchecked candidates remain.

Splitting an oversized LSH bucket into regions loses no edges. Its nodes are then compared with its
hub (the most central node), and any still outside the hub's component are compared with the entire
bucket, in tiles.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.llm.arrays import get_lengths, slice_by_size, iter_text_chunks
from weirhouse.llm.components import connected_components
from weirhouse.llm.corpus import (
    DOCUMENT_KEY,
    apply_arrow_udf,
    select_key_and_text,
    join_metadata,
    exclude_documents,
)
from weirhouse.llm.lsh_forest import LshForest
from weirhouse.llm.minhash import ShingleSets
from weirhouse.operators.skew import salted_lookup, with_group_values
from weirhouse.session import preferring
from weirhouse.sources.schemas import empty
from weirhouse.sources.scratch import materialize

INITIAL_CANDIDATE_LIMIT = 2
CANDIDATE_GROWTH_FACTOR = 16

_SKETCH_SCHEMA = (
    "doc_id long, text_hash long, n_shingles long, fingerprint binary, signature binary"
)
_SHINGLE_SCHEMA = "node long, component long, shingle long"


def find_near_duplicate_groups(
    docs: DataFrame, forest: LshForest = LshForest()
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``n_shingles``, ``component_id`` and ``leads`` for every row.

    Text is split on ASCII whitespace, with A-Z lowercased. ``component_id`` is the smallest id in
    the document's connected component, and ``leads`` flags that canonical document.

    Texts that are null or have no words match nothing, and texts shorter than a shingle match only
    their duplicates. Texts are never truncated. Duplicate rows are preserved, null ids sort last,
    and other columns are ignored.
    """
    docs = select_key_and_text(docs)
    sketch_fn = partial(
        _compute_sketches, forest.shingle_words, forest.trees * forest.root_depth
    )
    sketches = materialize(docs.mapInArrow(sketch_fn, _SKETCH_SCHEMA), "sketches")
    shingle_sets = _deduplicate_shingle_sets(sketches)
    with _limit_broadcast_threshold(docs.sparkSession):
        components = _ComponentLinker(
            _select_candidate_sets(docs, shingle_sets, forest), forest
        ).link_all()

    set_components = shingle_sets.join(components, "node", "left").select(
        "fingerprint", "first", F.coalesce("component", "node").alias("component")
    )
    canonical_docs = with_group_values(
        set_components, ["component"], "fingerprint", leader=F.min("first")
    )
    joined = salted_lookup(
        sketches,
        canonical_docs.select("fingerprint", "leader"),
        ["fingerprint"],
        "doc_id",
        "left",
    )
    return joined.selectExpr(
        *DOCUMENT_KEY,
        "n_shingles",
        "coalesce(leader.doc_id, doc_id) AS component_id",
        "leader IS NULL OR (leader.doc_id <=> doc_id AND leader.text_hash = text_hash) AS leads",
    )


def drop_near_duplicates(docs: DataFrame, forest: LshForest = LshForest()) -> DataFrame:
    """Keep one row for each group's canonical document, preserving all columns."""
    doc_counts = (
        find_near_duplicate_groups(docs, forest).groupBy(*DOCUMENT_KEY, "leads").count()
    )
    with _limit_broadcast_threshold(docs.sparkSession):
        duplicates = materialize(doc_counts.filter("NOT leads OR count > 1"), "surplus")
    duplicated_canonical_docs, _ = join_metadata(
        docs, duplicates.filter("leads"), "semi"
    )
    return exclude_documents(docs, duplicates).unionByName(
        duplicated_canonical_docs.dropDuplicates(["doc_id", "text"])
    )


def _limit_broadcast_threshold(spark: SparkSession) -> AbstractContextManager:
    """Restrict automatic broadcast joins to very small tables.

    Spark estimates table size from file size. This greatly underestimates near-duplicates, which
    compress well, and rows that are exploded per tree or per shingle.
    """
    return preferring(spark, "spark.sql.autoBroadcastJoinThreshold", "256k")


def _compute_sketches(
    shingle_words: int, digits: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        sets = ShingleSets(chunk["text"], shingle_words)
        columns = {
            "n_shingles": sets.sizes,
            "fingerprint": sets.fingerprints(),
            "signature": sets.signatures(digits),
        }
        yield pa.record_batch({name: chunk[name] for name in DOCUMENT_KEY} | columns)


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Return one ``node`` per shingle set with its ``first`` document, materialized to keep node ids stable."""
    first_doc = F.min(
        F.struct(F.isnull("doc_id").alias("unnamed"), *DOCUMENT_KEY)
    ).alias("first")
    shingle_sets = (
        sketches.filter("n_shingles > 0")
        .groupBy("fingerprint", "n_shingles", "signature")
        .agg(first_doc)
    )
    return materialize(
        shingle_sets.withColumn("node", F.monotonically_increasing_id()), "sets"
    )


def _select_candidate_sets(
    docs: DataFrame, shingle_sets: DataFrame, forest: LshForest
) -> DataFrame:
    """Return the sets that share an LSH bucket, each with one text. No other texts are stored or compared."""
    shingle_words = forest.shingle_words

    def compute_parities(texts: pa.Array) -> pa.Array:
        return pa.array(ShingleSets(texts, shingle_words).parities())

    node_cols = ("node", "n_shingles", "signature", "trees", "company")
    candidate_sets = materialize(
        shingle_sets.join(forest.shared_roots(shingle_sets), "node").select(
            "first.*", *node_cols
        ),
        "wanted",
    )
    joined, metadata = join_metadata(
        docs, candidate_sets.select(*DOCUMENT_KEY, "node"), "inner"
    )
    texts = joined.select(metadata.node.alias("node"), "text").dropDuplicates(["node"])
    members = texts.join(candidate_sets.select(*node_cols), "node")
    return materialize(
        members.withColumn(
            "parity", apply_arrow_udf(compute_parities, pa.binary(), "text")
        ),
        "members",
    )


class _ComponentLinker:
    """Verifies candidate pairs in rounds and tracks the resulting connected components."""

    def __init__(self, members: DataFrame, forest: LshForest):
        self.members, self.forest = members, forest
        self.components = empty(
            members.sparkSession, {"node": "long", "component": "long"}
        )

    def link_all(self) -> DataFrame:
        self._exhaust(self.forest.entries)
        if self.members.filter("array_contains(trees.crowded, true)").count():
            self._confirm(
                self._crowds().filter("outside").selectExpr("node", "hub AS other")
            )
            oversized_buckets = materialize(self._crowds(), "crowds")
            if oversized_buckets.filter("outside").count():
                pruned_buckets = materialize(
                    self._linkable(oversized_buckets), "crowds"
                )
                tiles = materialize(self.forest.tiles(pruned_buckets), "tiles")
                self._exhaust(lambda members: members.join(tiles, "node"))
        return self.components

    def _exhaust(self, assign_regions: Callable[[DataFrame], DataFrame]) -> None:
        """Verify candidates in the regions produced by ``assign_regions`` until none remain."""
        pending = self.members
        limit = INITIAL_CANDIDATE_LIMIT
        while True:
            entries = assign_regions(self._placed(pending))
            candidates = materialize(
                self.forest.candidates(entries, limit + 1), "candidates"
            )
            max_rank = candidates.agg(F.max("rank")).first()[0] or 0
            if max_rank:
                self._confirm(candidates.filter(F.col("rank") <= limit))
            if max_rank <= limit:
                return
            # Candidate pairs are symmetric, so a pair is unchecked only if both nodes have candidates left.
            pending = self.members.join(
                candidates.filter(F.col("rank") > limit), "node", "semi"
            )
            limit *= CANDIDATE_GROWTH_FACTOR

    def _crowds(self) -> DataFrame:
        """Return each oversized bucket's nodes with its ``hub``, flagging those ``outside`` the hub's component."""
        oversized_buckets = self.forest.entries(self._placed(self.members)).filter(
            "crowded"
        )
        hub = F.max(F.struct("company", "node", "component"))
        with_hub = with_group_values(
            oversized_buckets.select("root", "company", "node", "component"),
            ["root"],
            "node",
            hub=hub,
        )
        return with_hub.selectExpr(
            "root", "node", "hub.node AS hub", "component <> hub.component AS outside"
        )

    def _linkable(self, oversized_buckets: DataFrame) -> DataFrame:
        """Filter out nodes that share too few shingles with all other components combined.

        This prunes buckets whose texts share only boilerplate, without any pairwise comparison.
        """
        mixed_buckets = with_group_values(
            oversized_buckets,
            ["root"],
            "node",
            having="mixed",
            mixed=F.bool_or("outside"),
        )
        texts = self._placed(self.members.join(mixed_buckets, "node", "semi")).select(
            "node", "component", "text"
        )
        shingles = texts.mapInArrow(
            partial(_explode_shingles, self.forest.shingle_words), _SHINGLE_SCHEMA
        )
        spans_components = F.min("component") != F.max("component")
        shared_counts = (
            with_group_values(
                shingles, ["shingle"], "node", having="apart", apart=spans_components
            )
            .groupBy("node")
            .count()
        )
        eligible_nodes = shared_counts.join(self.members, "node").filter(
            f"100 * count >= {self.forest.percent} * n_shingles"
        )
        return oversized_buckets.join(eligible_nodes, "node", "semi")

    def _placed(self, members: DataFrame) -> DataFrame:
        return members.join(self.components, "node", "left").withColumn(
            "component", F.coalesce("component", "node")
        )

    def _confirm(self, candidates: DataFrame) -> None:
        pair_key = F.array_sort(F.array("node", "other"))
        pairs = (
            candidates.select("node", "other", pair_key.alias("ends"))
            .dropDuplicates(["ends"])
            .drop("ends")
        )
        # Use a sort-merge join: the texts may be too large to broadcast even when their files are small.
        texts = self.members.select("node", "text").hint("merge")
        pairs_with_text = salted_lookup(
            materialize(pairs, "pairs"),
            texts.toDF("other", "other_text"),
            ["other"],
            "node",
        )
        verify_fn = partial(
            _verify_similarity, self.forest.shingle_words, self.forest.percent
        )
        edges = materialize(
            pairs_with_text.join(texts, "node").mapInArrow(
                verify_fn, "node long, other long"
            ),
            "links",
        )
        if edges.count():
            self.components = connected_components(self.components.union(edges))


def _explode_shingles(
    shingle_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        sets = ShingleSets(chunk["text"], shingle_words)
        exploded = chunk.select(["node", "component"]).take(
            np.repeat(np.arange(len(chunk)), sets.sizes)
        )
        yield exploded.append_column("shingle", pa.array(sets.hashes.view(np.int64)))


def _verify_similarity(
    shingle_words: int, percent: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_by_size(
            get_lengths(batch["text"]) + get_lengths(batch["other_text"])
        ):
            left, right = (
                ShingleSets(batch[name][row_slice], shingle_words)
                for name in ("text", "other_text")
            )
            intersection_sizes = np.array(
                [
                    len(np.intersect1d(*pair, assume_unique=True))
                    for pair in zip(left, right)
                ]
            )
            is_similar = 100 * intersection_sizes >= percent * (
                left.sizes + right.sizes - intersection_sizes
            )
            yield batch[row_slice].select(["node", "other"]).filter(is_similar)
