"""A hierarchical navigable small-world graph (Malkov and Yashunin, 2018) over one shard of vectors.

Nodes are numbered in random order, and each layer holds the first ``1 / links`` of the layer below,
so node 0 is the entry point. All layers are stored in one flat array with a fixed number of slots
per node. Node insertion and search are batched to keep the work vectorized.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from weirhouse.llm.arrays import changes, counts_to_offsets

EMPTY_SLOT = -1
# Maximum number of vector components gathered in one step.
MAX_VALUES_PER_STEP = 1 << 21
EXPANDED_PER_STEP = 4


@dataclass(frozen=True)
class HnswGraph:
    """An HNSW index. ``neighbours`` holds a fixed-size adjacency list per node and layer, bottom layer first."""

    vectors: np.ndarray
    layer_sizes: np.ndarray
    neighbours: np.ndarray

    @classmethod
    def build(cls, vectors: np.ndarray, links: int, candidates: int) -> HnswGraph:
        """Build the graph. The vectors must be distinct and in random order."""
        sizes = [len(vectors)]
        while sizes[-1] > links:
            sizes.append(sizes[-1] // links)
        layers = [
            _build_layer(vectors[:size], links, max(candidates, 2 * links))
            for size in sizes
        ]
        return cls(vectors, np.array(sizes, np.int32), np.concatenate(layers).ravel())

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return the ``beam`` nearest nodes found for each query, padded with ``EMPTY_SLOT`` if there are fewer."""
        layers = np.split(
            self.neighbours.reshape(self.layer_sizes.sum(), -1),
            counts_to_offsets(self.layer_sizes)[1:-1],
        )
        nearest = np.zeros((len(queries), 1), np.int64)
        for layer in layers[:0:-1]:
            nearest = self._walk(layer, queries, nearest[:, 0], 1)
        return self._walk(layers[0], queries, nearest[:, 0], beam)

    def _walk(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam: int,
    ) -> np.ndarray:
        """Beam-search one layer, expanding each query's nearest unexpanded nodes until none remain in its beam."""
        nodes = np.full((len(queries), beam), EMPTY_SLOT)
        distances = np.full((len(queries), beam), np.inf)
        nodes[:, 0], distances[:, 0] = entry_points, squared_distances(
            queries, self.vectors[entry_points]
        )
        unexpanded = nodes != EMPTY_SLOT
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[:, EMPTY_SLOT] = visited[np.arange(len(queries)), entry_points] = True
        while len(active := np.flatnonzero(unexpanded.any(axis=1))):
            rows = active[:, None]
            to_expand = np.argsort(~unexpanded[active], axis=1, kind="stable")[
                :, :EXPANDED_PER_STEP
            ]
            neighbours = np.where(
                unexpanded[rows, to_expand, None],
                layer[nodes[rows, to_expand]],
                EMPTY_SLOT,
            )
            unexpanded[rows, to_expand] = False
            neighbours = np.sort(neighbours.reshape(len(active), -1), axis=1)
            is_new = ~visited[rows, neighbours] & (
                np.diff(neighbours, axis=1, prepend=EMPTY_SLOT) != 0
            )
            visited[rows, neighbours] = True
            new_distances = np.full(neighbours.shape, np.inf)
            new_distances[is_new] = squared_distances(
                queries[active[is_new.nonzero()[0]]], self.vectors[neighbours[is_new]]
            )
            best = np.argsort(np.hstack([distances[active], new_distances]), axis=1)[
                :, :beam
            ]
            for current, added in (
                (nodes, np.where(is_new, neighbours, EMPTY_SLOT)),
                (distances, new_distances),
                (unexpanded, is_new),
            ):
                current[active] = np.take_along_axis(
                    np.hstack([current[active], added]), best, axis=1
                )
        return nodes


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the squared Euclidean distance between corresponding rows."""
    differences = left - right
    return np.einsum("...i,...i->...", differences, differences)


def _build_layer(vectors: np.ndarray, links: int, candidates: int) -> np.ndarray:
    """Link each node to a diverse set of its nearest earlier nodes, add reverse links and prune excess links.

    A shard is small enough that brute-force matrix multiplication finds those nodes faster than graph search.
    """
    vectors = vectors - np.median(vectors, axis=0)
    node_count = len(vectors)
    squared_norms = np.einsum("ij,ij->i", vectors, vectors)
    batch_size = max(
        1, MAX_VALUES_PER_STEP // max(node_count, candidates * vectors.shape[1])
    )
    forward_links = np.full((node_count, links), EMPTY_SLOT)
    for start in range(0, node_count, batch_size):
        nodes = np.arange(start, min(node_count, start + batch_size))
        earlier = np.arange(nodes[-1] + 1)
        distances = np.where(
            earlier < nodes[:, None],
            squared_norms[earlier] - 2 * vectors[nodes] @ vectors[earlier].T,
            np.inf,
        )
        nearest = np.argpartition(distances, min(candidates, len(earlier)) - 1, axis=1)[
            :, :candidates
        ]
        forward_links[nodes] = _select_diverse_neighbours(
            vectors,
            nodes,
            np.where(nearest < nodes[:, None], nearest, EMPTY_SLOT),
            links,
        )

    adjacency = _add_reverse_links(vectors, forward_links, 2 * candidates)
    neighbours = adjacency[:, : 2 * links].astype(np.int32)
    nodes_to_prune = np.flatnonzero(adjacency[:, 2 * links] != EMPTY_SLOT)
    for start in range(0, len(nodes_to_prune), batch_size):
        nodes = nodes_to_prune[start : start + batch_size]
        neighbours[nodes] = _select_diverse_neighbours(
            vectors, nodes, adjacency[nodes], 2 * links
        )
    return neighbours


def _add_reverse_links(
    vectors: np.ndarray, forward_links: np.ndarray, max_degree: int
) -> np.ndarray:
    """Add the reverse of every link and keep each node's ``max_degree`` nearest neighbours."""
    distances = np.column_stack(
        [squared_distances(vectors, vectors[column]) for column in forward_links.T]
    )[forward_links != EMPTY_SLOT]
    sources = np.nonzero(forward_links != EMPTY_SLOT)[0]
    targets = forward_links[forward_links != EMPTY_SLOT]
    sources, targets = np.concatenate([sources, targets]), np.concatenate(
        [targets, sources]
    )
    order = np.lexsort((np.tile(distances, 2), sources))
    sources, targets = sources[order], targets[order]
    ranks = rank_within_groups(sources)
    adjacency = np.full((len(vectors), max_degree), EMPTY_SLOT)
    within_limit = ranks < max_degree
    adjacency[sources[within_limit], ranks[within_limit]] = targets[within_limit]
    return adjacency


def _select_diverse_neighbours(
    vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, max_degree: int
) -> np.ndarray:
    """Select candidates nearest first, skipping any that are closer to a selected neighbour than to the node."""
    offsets = vectors[candidates] - vectors[nodes, None]
    dot_products = offsets @ offsets.transpose(0, 2, 1)
    distances = dot_products.diagonal(axis1=1, axis2=2)
    remaining = np.where(candidates == EMPTY_SLOT, np.inf, distances)
    rows = np.arange(len(nodes))
    selected = np.full((len(nodes), max_degree), EMPTY_SLOT)
    for slot in range(max_degree):
        best = remaining.argmin(axis=1)
        selected[:, slot] = np.where(
            np.isinf(remaining[rows, best]), EMPTY_SLOT, candidates[rows, best]
        )
        remaining[2 * dot_products[rows, best] > distances[rows, best, None]] = np.inf
        remaining[rows, best] = np.inf
    return selected


def rank_within_groups(groups: np.ndarray) -> np.ndarray:
    """Return each element's 0-based position within its run of equal values."""
    positions = np.arange(len(groups))
    return positions - np.maximum.accumulate(np.where(changes(groups), positions, 0))
