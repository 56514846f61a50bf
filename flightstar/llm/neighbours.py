"""Approximate nearest neighbour search by Euclidean distance, merging the results of one HNSW graph per shard.

Rows with a null id are skipped, as are vectors that are null, empty, zero or have a null or non-finite component.
Duplicate ids resolve to the smallest vector. Other columns are ignored, and empty input returns no rows.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from flightstar.llm.arrays import lengths_to_offsets, ranges
from flightstar.llm.small_world import BATCH_SIZE, HnswGraph, sample_layer_sizes
from flightstar.llm.vectors import (
    ShardArrays,
    SearchHits,
    build_shards,
    filter_finite_vectors,
    search_shards,
)

_INDEX_SCHEMA = "vec_ids array<long>, id_bounds array<long>, vectors array<double>, layers array<int>, neighbours array<int>"


def build_graph_index(
    vectors: DataFrame,
    shard_rows: int = 8192,
    degree: int = 16,
    beam: int = 64,
    seed: int = 0,
) -> DataFrame:
    """Build an HNSW index with one row of flat arrays per shard. It can be saved like any other DataFrame.

    Identical vectors share a node, so that thousands of duplicates can't fill each other's neighbour lists.
    """
    if not 2 <= degree <= beam:
        raise ValueError("degree must be at least 2 and at most beam")
    return build_shards(
        _filter_valid_vectors(vectors),
        shard_rows,
        partial(_build_shard_index, degree=degree, beam=beam, seed=seed),
        _INDEX_SCHEMA,
    )


def find_nearest_neighbours(
    index: DataFrame, queries: DataFrame, count: int = 10, beam: int = 128
) -> DataFrame:
    """Return each query's `count` approximate nearest neighbours as `query_id`, `rank`, `vec_id` and `score`.

    The query's own id is excluded. The score is the exact distance in double precision, and ties are broken by the
    smaller id. A wider `beam` improves recall.
    """
    search = partial(_search, count=count, beam=max(beam, count + 1))
    return search_shards(
        index, _filter_valid_vectors(queries), search, count, "double", "score"
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    nonzero = filter_finite_vectors(vectors).filter("exists(embedding, x -> x <> 0)")
    return nonzero.selectExpr("vec_id", "CAST(embedding AS array<double>) AS embedding")


def _build_shard_index(
    ids: np.ndarray, matrix: np.ndarray, degree: int, beam: int, seed: int
) -> ShardArrays:
    rng = np.random.default_rng(seed)
    unique_vectors, inverse = np.unique(matrix, axis=0, return_inverse=True)
    order = rng.permutation(len(unique_vectors))
    node_ids = np.argsort(order)[inverse.ravel()]
    layer_sizes = sample_layer_sizes(len(unique_vectors), degree, rng)
    graph = HnswGraph.build(unique_vectors[order], layer_sizes, degree, beam)
    return {
        "vec_ids": ids[np.argsort(node_ids, kind="stable")],
        "id_bounds": lengths_to_offsets(np.bincount(node_ids)),
        "vectors": graph.vectors,
        "layers": layer_sizes,
        "neighbours": graph.neighbours,
    }


def _search(
    shard: ShardArrays,
    query_ids: np.ndarray,
    queries: np.ndarray,
    count: int,
    beam: int,
) -> SearchHits:
    graph = HnswGraph(
        shard["vectors"].reshape(-1, queries.shape[1]),
        shard["layers"],
        shard["neighbours"],
    )
    ids_per_node = np.minimum(np.diff(shard["id_bounds"]), count + 1)
    batch_hits = []
    for batch_start in range(0, len(queries), BATCH_SIZE):
        nodes, squared_distances = graph.search(
            queries[batch_start : batch_start + BATCH_SIZE], beam
        )
        distances = np.sqrt(squared_distances)
        # Keep the top `count + 1` plus ties, since one hit may be the query itself.
        top_indices = np.nonzero(
            (nodes >= 0) & (distances <= distances[:, count, None])
        )
        hit_nodes = nodes[top_indices]
        hit_query_ids, scores = (
            np.repeat(values, ids_per_node[hit_nodes])
            for values in (
                query_ids[batch_start + top_indices[0]],
                distances[top_indices],
            )
        )
        ids = shard["vec_ids"][
            ranges(shard["id_bounds"][hit_nodes], ids_per_node[hit_nodes])
        ]
        batch_hits.append(
            [column[hit_query_ids != ids] for column in (hit_query_ids, ids, scores)]
        )
    return tuple(map(np.concatenate, zip(*batch_hits)))
