"""Test nearest-neighbour and maximum inner product search against brute force."""

from __future__ import annotations

import math

import numpy as np
import pytest

from flightstar.llm import jobs, vectors
from flightstar.llm.inner_products import build_norm_index, quantize, top_inner_products
from flightstar.llm.neighbours import build_graph_index, find_nearest_neighbours
from tests.builders import make_dataframe
from tests.compare import assert_same_table, to_sorted_tuples
from tests.llm.corpora import run_reference_sql, read_input_table

INVALID_VECTORS = [
    (None, [1.0, 1.0]),
    (20, None),
    (21, []),
    (22, [1.0, None]),
    (23, [math.nan, 1.0]),
    (24, [-math.inf, 1.0]),
]


def embeddings(spark, rows):
    return make_dataframe(
        spark, rows, {"vec_id": "bigint", "embedding": "array<double>"}
    ).selectExpr("*", "1 score", "2 shard")


def get_top_k(costs, query_id, count):
    """Return (query_id, rank, vec_id, cost) for the `count` lowest-cost other vectors, breaking ties by smaller ID."""
    top_ids = [
        int(vec_id) for vec_id in np.argsort(costs, kind="stable") if vec_id != query_id
    ][:count]
    return [
        (query_id, rank, vec_id, costs[vec_id])
        for rank, vec_id in enumerate(top_ids, 1)
    ]


def compute_recall(results, matrix, query_ids):
    distances = {
        query_id: np.linalg.norm(matrix - matrix[query_id], axis=1)
        for query_id in query_ids
    }
    assert [row[:2] for row in results] == [
        (query_id, rank) for query_id in query_ids for rank in range(1, 11)
    ]
    assert all(
        score == pytest.approx(distances[query_id][vec_id], abs=1e-12)
        for query_id, _, vec_id, score in results
    )
    assert results == sorted(results, key=lambda row: (row[0], row[3], row[2]))
    expected = {
        row[::2]
        for query_id in query_ids
        for row in get_top_k(distances[query_id], query_id, 10)
    }
    return len(expected & {row[::2] for row in results}) / len(expected)


def test_embedding_neighbours_has_high_recall(spark, medium_dir):
    matrix = np.array(
        read_input_table(medium_dir, "embeddings")
        .sort_by("vec_id")["embedding"]
        .to_pylist()
    )
    assert (
        compute_recall(
            to_sorted_tuples(jobs.embedding_neighbours(spark, medium_dir)),
            matrix,
            range(0, len(matrix), 100),
        )
        >= 0.95
    )


def test_recall_stays_high_across_shards_and_blocks_with_clusters_and_duplicates(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(vectors, "QUERIES_PER_BLOCK", 50)
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(12, 24))[rng.integers(12, size=3000)] * 20 + rng.normal(
        size=(3000, 24)
    )
    matrix[::3] = matrix[1]
    vectors_df = embeddings(spark, enumerate(matrix.tolist()))
    build_graph_index(vectors_df, shard_rows=1200).write.parquet(
        path := str(tmp_path / "index")
    )
    index_df = spark.read.parquet(path)
    assert sorted(
        vec_id for shard in index_df.collect() for vec_id in shard.vec_ids
    ) == list(range(3000))
    assert (
        compute_recall(
            to_sorted_tuples(
                find_nearest_neighbours(index_df, vectors_df.filter("vec_id % 25 = 0"))
            ),
            matrix,
            range(0, 3000, 25),
        )
        >= 0.95
    )


def test_nearest_neighbours_handles_edge_case_rows_and_ties(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (3, [1.0, 2.0]),
        (3, [1.0, 2.0]),
        (2, [1.0, -2.0]),
        (5, [1.0, 0.0]),
        (6, [1.0]),
    ]
    vectors_df = embeddings(spark, [*valid_rows, (7, [0.0, 0.0]), *INVALID_VECTORS])
    result_df = find_nearest_neighbours(
        build_graph_index(vectors_df), vectors_df.filter("vec_id = 0 OR vec_id > 5")
    )
    assert to_sorted_tuples(result_df) == [
        (0, 1, 5, 0.0),
        (0, 2, 2, 2.0),
        (0, 3, 3, 2.0),
    ]


def test_embedding_top_products_matches_reference_sql(spark, medium_dir):
    expected = run_reference_sql(medium_dir, "embedding_top_products", "embeddings")
    assert_same_table(jobs.embedding_top_products(spark, medium_dir), expected)


@pytest.mark.parametrize("scale", [2, 1 << 20])
def test_inner_products_are_exact_with_skewed_norms_ties_and_scores_beyond_double_precision(
    spark, monkeypatch, scale
):
    monkeypatch.setattr(vectors, "QUERIES_PER_BLOCK", 100)
    rng = np.random.default_rng(scale)
    matrix = (
        rng.normal(size=(1500, 12))
        * rng.lognormal(size=(1500, 1))
        * np.geomspace(20, 0.1, 12)
    )
    matrix[::3], matrix[7] = matrix[1], 0
    quantized = np.floor(scale * matrix).astype(np.int64)
    vectors_df = quantize(embeddings(spark, enumerate(matrix.tolist())), scale)
    result_df = top_inner_products(
        build_norm_index(vectors_df, shard_rows=700),
        vectors_df.filter("vec_id % 7 = 0"),
    )
    expected = [
        row
        for query_id in range(0, 1500, 7)
        for row in get_top_k(-quantized @ quantized[query_id], query_id, 5)
    ]
    assert to_sorted_tuples(result_df) == [
        (query_id, rank, vec_id, -cost) for query_id, rank, vec_id, cost in expected
    ]


def test_top_inner_products_handles_edge_case_rows(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (3, [-0.1, 2.0]),
        (3, [-0.1, 2.0]),
        (4, [0.0, 0.0]),
        (6, [1.0]),
    ]
    vectors_df = quantize(
        embeddings(spark, [*valid_rows, (7, [1e30, 0.0]), *INVALID_VECTORS]), 4
    )
    result_df = top_inner_products(
        build_norm_index(vectors_df), vectors_df.filter("vec_id <> 3")
    )
    assert to_sorted_tuples(result_df) == [
        (0, 1, 4, 0),
        (0, 2, 3, -4),
        (4, 1, 0, 0),
        (4, 2, 3, 0),
    ]
    with pytest.raises(TypeError, match="integers"):
        build_norm_index(embeddings(spark, valid_rows))
