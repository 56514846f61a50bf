"""Exact top-k inner product search on integer vectors (based on Li, Chan, Yiu and Mamoulis, "FEXIPRO", 2017).

Each shard stores its vectors in descending norm order, rotated by their singular value decomposition so that most of an
inner product comes from the leading coordinates, the *head*. A query scans the vectors in order and stops once the
product of the norms falls below its k-th best score. During the scan, a vector is pruned if the inner product of the
heads plus the product of the tail norms (the Cauchy-Schwarz bound on the remainder) is below that score. Exact integer
inner products are computed only for the remaining candidates.

Rows with a null id are dropped, as are vectors that are null, empty or contain a null. Vectors whose squared norm
overflows a bigint are also dropped, since their scores could overflow too. For duplicate ids, the vector that sorts
first is used. Other columns are ignored, and empty input yields empty output.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from flightstar.llm.vectors import (
    ShardArrays,
    SearchHits,
    build_shards,
    filter_finite_vectors,
    search_shards,
)

# Bounds are widened by this fraction of the product of the norms, which far exceeds any rounding error.
BOUND_TOLERANCE = 1e-9
VECTORS_PER_BATCH = 256
PRODUCTS_PER_BATCH = 1 << 14

_INDEX_SCHEMA = "vec_ids array<long>, vectors array<long>, rotation array<double>, heads array<double>, tails array<double>"
_NO_SCORE = -np.iinfo(np.int64).max


def quantize(vectors: DataFrame, scale: float) -> DataFrame:
    """Quantize each component x to floor(scale * x), dropping vectors with non-finite components."""
    quantize_expr = (
        f"transform(embedding, x -> floor({scale}D * double(x))) AS embedding"
    )
    return filter_finite_vectors(vectors).selectExpr("vec_id", quantize_expr)


def build_norm_index(
    vectors: DataFrame, shard_rows: int = 8192, head_share: float = 0.8
) -> DataFrame:
    """Build an index with one row of flat arrays per shard. Heads capture `head_share` of a shard's squared norm."""
    return build_shards(
        _filter_valid_vectors(vectors),
        shard_rows,
        partial(_build_shard_index, head_share=head_share),
        _INDEX_SCHEMA,
    )


def top_inner_products(
    index: DataFrame, queries: DataFrame, count: int = 5
) -> DataFrame:
    """Return the top `count` matches for each query as `query_id`, `rank`, `vec_id` and `score`.

    A query never matches its own id. Ties go to the smaller id.
    """
    return search_shards(
        index,
        _filter_valid_vectors(queries),
        partial(_search, count=count),
        count,
        "long",
        "score DESC",
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    if not vectors.schema["embedding"].dataType.simpleString().endswith("int>"):
        raise TypeError("embedding must be an array of integers; see quantize")
    valid_df = filter_finite_vectors(vectors).filter(
        "aggregate(embedding, 0D, (sum, x) -> sum + double(x) * x) < 9.2233e18"
    )
    return valid_df.selectExpr("vec_id", "CAST(embedding AS array<long>) AS embedding")


def _build_shard_index(
    ids: np.ndarray, matrix: np.ndarray, head_share: float
) -> ShardArrays:
    order = np.argsort(-np.linalg.norm(matrix, axis=1), kind="stable")
    matrix = matrix[order]
    _, singular_values, axes = np.linalg.svd(
        matrix, full_matrices=len(matrix) < matrix.shape[1]
    )
    energy = np.cumsum(singular_values**2)
    heads, tail_norms = _rotate(
        matrix, axes.T, int(np.searchsorted(energy, head_share * energy[-1])) + 1
    )
    return {
        "vec_ids": ids[order],
        "vectors": matrix,
        "rotation": axes.T,
        "heads": heads,
        "tails": tail_norms,
    }


def _rotate(
    matrix: np.ndarray, rotation: np.ndarray, head_dim: int
) -> tuple[np.ndarray, np.ndarray]:
    rotated = matrix @ rotation
    return rotated[:, :head_dim], np.linalg.norm(rotated[:, head_dim:], axis=1)


def _search(
    shard: ShardArrays, query_ids: np.ndarray, queries: np.ndarray, count: int
) -> SearchHits:
    ids = shard["vec_ids"]
    tail_norms = shard["tails"]
    dimension = queries.shape[1]
    vectors = shard["vectors"].reshape(len(ids), -1)
    heads = shard["heads"].reshape(len(ids), -1)
    query_heads, query_tail_norms = _rotate(
        queries, shard["rotation"].reshape(dimension, dimension), heads.shape[1]
    )
    query_norms = np.linalg.norm(queries, axis=1)
    top_scores = np.full((len(queries), count), _NO_SCORE)
    top_ids = np.zeros((len(queries), count), np.int64)

    batch_start, active = 0, np.arange(len(queries))
    while batch_start < len(ids) and len(active):
        batch = slice(
            batch_start, batch_start + min(max(batch_start, count), VECTORS_PER_BATCH)
        )
        norm_bounds = query_norms * np.linalg.norm(vectors[batch_start])
        thresholds = top_scores[:, -1] - BOUND_TOLERANCE * norm_bounds
        active = active[norm_bounds[active] >= thresholds[active]]
        upper_bounds = query_heads[active] @ heads[batch].T + np.outer(
            query_tail_norms[active], tail_norms[batch]
        )
        candidates = np.argwhere(
            (upper_bounds >= thresholds[active, None])
            & (query_ids[active, None] != ids[batch])
        )
        for start in range(0, len(candidates), PRODUCTS_PER_BATCH):
            rows, columns = candidates[start : start + PRODUCTS_PER_BATCH].T
            query_idx = active[rows]
            vec_idx = batch_start + columns
            _merge_top_k(
                top_scores,
                top_ids,
                query_idx,
                ids[vec_idx],
                np.einsum("ij,ij->i", queries[query_idx], vectors[vec_idx]),
            )
        batch_start = batch.stop

    rows, columns = np.nonzero(top_scores > _NO_SCORE)
    return query_ids[rows], top_ids[rows, columns], top_scores[rows, columns]


def _merge_top_k(
    top_scores: np.ndarray,
    top_ids: np.ndarray,
    query_idx: np.ndarray,
    ids: np.ndarray,
    scores: np.ndarray,
) -> None:
    """Merge scored candidates into each query's sorted top-k list, in place."""
    affected_queries = np.unique(query_idx)
    count = top_scores.shape[1]
    query_idx = np.concatenate([query_idx, np.repeat(affected_queries, count)])
    ids = np.append(ids, top_ids[affected_queries])
    scores = np.append(scores, top_scores[affected_queries])
    order = np.lexsort((ids, -scores, query_idx))
    top_idx = order[
        np.searchsorted(query_idx[order], affected_queries)[:, None] + np.arange(count)
    ]
    top_scores[affected_queries], top_ids[affected_queries] = (
        scores[top_idx],
        ids[top_idx],
    )
