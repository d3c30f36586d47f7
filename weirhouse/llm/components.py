"""Connected components for graphs of any size, using only DataFrame operations.

Alternating small-star and large-star steps (Kiveris et al., "Connected Components in MapReduce
and Beyond", 2014) turn every component into a star rooted at its smallest node. The number of edges
never grows, and a path graph converges in a number of iterations logarithmic in its length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirhouse.operators.skew import with_group_values
from weirhouse.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``component``, the smallest node reachable from it.

    ``edges`` has two columns of the same orderable type. Direction, duplicates, self-loops and edges
    with a null endpoint are ignored. A node missing from the result is its own component. Each
    iteration is materialized to shared storage, so losing an executor costs at most part of one iteration.
    """
    valid_edges = edges.toDF("a", "b").filter("a <> b")
    links = materialize(
        valid_edges.selectExpr(
            "greatest(a, b) AS node", "least(a, b) AS other"
        ).distinct(),
        "links",
    )
    while not _is_star_forest(links):
        links = materialize(
            _large_star(materialize(_small_star(links), "links")), "links"
        )
    return links.withColumnRenamed("other", "component")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    with_min_neighbour = with_group_values(
        edges, ["node"], "other", least=F.min("other")
    )
    return with_min_neighbour.selectExpr(
        "if(other = least, node, other) AS node", "least AS other"
    ).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    with_min_neighbour = with_group_values(
        _symmetrize_edges(edges), ["node"], "other", least=F.min("other")
    )
    rewired = with_min_neighbour.filter("other > node").selectExpr(
        "other AS greater", "least(least, node) AS target"
    )
    return rewired.toDF("node", "other").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has no other neighbour."""
    neighbour_bounds = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("other").alias("low"), F.max("other").alias("high"))
    )
    return neighbour_bounds.filter("low < node AND low <> high").count() == 0


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, other, other, node) AS (node, other)")
