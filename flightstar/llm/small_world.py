"""Hierarchical navigable small world (HNSW) index for a single shard (Malkov and Yashunin, 2018).

Nodes are numbered in descending order of level, so a layer of size n holds the first n nodes and node 0 is the entry
point. Each layer is a fixed-width adjacency array padded with -1. Searches and insertions process a batch of vectors
at a time so that they can be vectorized with NumPy.
"""

from __future__ import annotations

import numpy as np

BATCH_SIZE = 256


def sample_layer_sizes(count: int, degree: int, rng: np.random.Generator) -> np.ndarray:
    """Sample the node count of each layer, bottom first. Nodes reach the next layer with probability 1 / `degree`."""
    levels = rng.geometric(1 - 1 / degree, count) - 1
    return np.cumsum(np.bincount(levels)[::-1])[::-1].astype(np.int32)


class HnswGraph:
    """HNSW graph over distinct `vectors`, backed by a flat `neighbours` array. The bottom layer is twice as wide."""

    def __init__(
        self, vectors: np.ndarray, layer_sizes: np.ndarray, neighbours: np.ndarray
    ) -> None:
        self.vectors = vectors
        self.neighbours = neighbours
        degree = len(neighbours) // (layer_sizes.sum() + layer_sizes[0])
        flat_layers = np.split(
            neighbours, (np.cumsum(layer_sizes)[:-1] + layer_sizes[0]) * degree
        )
        self.layers = [
            layer.reshape(size, -1) for layer, size in zip(flat_layers, layer_sizes)
        ]

    @classmethod
    def build(
        cls, vectors: np.ndarray, layer_sizes: np.ndarray, degree: int, beam: int
    ) -> HnswGraph:
        """Build the graph by inserting the vectors in order, in batches no larger than the current graph."""
        graph = cls(
            vectors,
            layer_sizes,
            np.full((layer_sizes.sum() + layer_sizes[0]) * degree, -1, np.int32),
        )
        num_inserted = 1
        while num_inserted < len(vectors):
            nodes = np.arange(
                num_inserted,
                min(num_inserted + min(num_inserted, BATCH_SIZE), len(vectors)),
            )
            graph._insert(nodes, degree, beam)
            num_inserted += len(nodes)
        return graph

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the `beam` approximate nearest neighbours of each query and their squared distances.

        Node ids are sorted nearest first and padded with -1.
        """
        entry_points = np.zeros(len(queries), np.int64)
        for layer in self.layers[:0:-1]:
            entry_points = self._search_layer(layer, queries, entry_points, 1)[0][:, 0]
        return self._search_layer(self.layers[0], queries, entry_points, beam)

    def _search_layer(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        nodes = np.full((len(queries), beam), -1)
        nodes[:, 0] = entry_points
        distances = self._distances(queries, nodes)
        pending = nodes >= 0
        # The extra last column absorbs the -1 padding index.
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[np.arange(len(queries)), entry_points] = True
        while len(active := np.flatnonzero(pending.any(axis=1))):
            nearest = pending[active].argmax(axis=1)
            pending[active, nearest] = False
            neighbours = layer[nodes[active, nearest]]
            neighbours = np.where(visited[active[:, None], neighbours], -1, neighbours)
            visited[active[:, None], neighbours] = True
            merged = np.hstack(
                [distances[active], self._distances(queries[active], neighbours)]
            )
            top_k = (
                np.arange(len(active))[:, None],
                np.argsort(merged, axis=1, kind="stable")[:, :beam],
            )
            distances[active] = merged[top_k]
            nodes[active] = np.hstack([nodes[active], neighbours])[top_k]
            pending[active] = np.hstack([pending[active], neighbours >= 0])[top_k]
        return nodes, distances

    def _insert(self, nodes: np.ndarray, degree: int, beam: int) -> None:
        entry_points = np.zeros(len(nodes), np.int64)
        for layer in reversed(self.layers):
            new_nodes = nodes[nodes < len(layer)]
            nearest, _ = self._search_layer(
                layer, self.vectors[nodes], entry_points, beam if len(new_nodes) else 1
            )
            entry_points = nearest[:, 0]
            if len(new_nodes):
                # Nodes in the same batch aren't reachable through the graph yet, so compare them directly.
                peers = new_nodes[
                    np.argsort(
                        _pairwise_squared_distances(self.vectors[new_nodes]), axis=1
                    )[:, : degree + 1]
                ]
                candidates = np.hstack(
                    [
                        nearest[: len(new_nodes)],
                        np.where(peers == new_nodes[:, None], -1, peers),
                    ]
                )
                layer[new_nodes, :degree] = self._choose(new_nodes, candidates, degree)
                self._link_back(layer, new_nodes)

    def _link_back(self, layer: np.ndarray, new_nodes: np.ndarray) -> None:
        """Add reverse edges for the new nodes and prune any neighbour lists that overflow."""
        rows, columns = np.nonzero(layer[new_nodes] >= 0)
        sources = new_nodes[rows]
        targets = layer[new_nodes[rows], columns]
        missing = np.flatnonzero((layer[targets] != sources[:, None]).all(axis=1))
        missing = missing[np.argsort(targets[missing], kind="stable")]
        affected, group_starts, row = np.unique(
            targets[missing], return_index=True, return_inverse=True
        )
        max_degree = layer.shape[1]
        slots = (
            (layer[affected] >= 0).sum(axis=1)[row]
            + np.arange(len(missing))
            - group_starts[row]
        )
        adjacency = np.full((len(affected), slots.max(initial=max_degree) + 1), -1)
        adjacency[:, :max_degree], adjacency[row, slots] = (
            layer[affected],
            sources[missing],
        )
        layer[affected] = adjacency[:, :max_degree]
        overflow_rows = np.flatnonzero(adjacency[:, max_degree] >= 0)
        for start in range(0, len(overflow_rows), BATCH_SIZE // 4):
            batch = overflow_rows[start : start + BATCH_SIZE // 4]
            layer[affected[batch]] = self._choose(
                affected[batch], adjacency[batch], max_degree
            )

    def _choose(
        self, nodes: np.ndarray, candidates: np.ndarray, count: int
    ) -> np.ndarray:
        """Select `count` neighbours per node with the HNSW neighbour selection heuristic.

        Prefer candidates closer to the node than to any selected neighbour, then backfill with the nearest pruned ones.
        """
        distances = self._distances(self.vectors[nodes], candidates)
        order = np.argsort(distances, axis=1, kind="stable")
        candidates, distances = (
            np.take_along_axis(array, order, axis=1)
            for array in (candidates, distances)
        )
        pairwise_distances = _pairwise_squared_distances(
            self.vectors[candidates] - self.vectors[nodes, None]
        )
        pruned = candidates < 0
        for i in range(candidates.shape[1] - 1):
            closer_to_candidate = (
                pairwise_distances[:, i, i + 1 :] < distances[:, i + 1 :]
            )
            pruned[:, i + 1 :] |= closer_to_candidate & ~pruned[:, i, None]
        return np.take_along_axis(
            candidates, np.argsort(pruned, axis=1, kind="stable")[:, :count], axis=1
        )

    def _distances(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        rows, columns = np.nonzero(nodes >= 0)
        differences = self.vectors[nodes[rows, columns]]
        differences -= queries[rows]
        distances = np.full(nodes.shape, np.inf)
        distances[rows, columns] = np.einsum("ij,ij->i", differences, differences)
        return distances


def _pairwise_squared_distances(points: np.ndarray) -> np.ndarray:
    """Compute squared Euclidean distances between all rows of a matrix, or of each matrix in a batch."""
    products = points @ points.swapaxes(-1, -2)
    squared_norms = np.einsum("...ii->...i", products)
    return squared_norms[..., :, None] + squared_norms[..., None, :] - 2 * products
