"""Shared vector search utilities: index sharding, query batching and top-k merging.

Vectors are rows with a bigint `vec_id` and an array `embedding`. Queries are only compared with candidates of the same
dimension.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightstar.llm.arrays import to_list_array, combine_chunks
from flightstar.llm.frames import write_and_release_shuffle
from flightstar.operators.dedup import keep_first, top_n_per_key

QUERIES_PER_BLOCK = 4096

ShardArrays = dict[str, np.ndarray]
SearchHits = tuple[np.ndarray, np.ndarray, np.ndarray]


def filter_finite_vectors(vectors: DataFrame) -> DataFrame:
    """Select `vec_id` and `embedding` from rows with a non-null id and a non-empty embedding of finite values."""
    finite_sql = (
        "forall(embedding, x -> x IS NOT NULL AND abs(double(x)) < double('inf'))"
    )
    valid = vectors.select("vec_id", "embedding").filter(
        f"vec_id IS NOT NULL AND size(embedding) > 0 AND {finite_sql}"
    )
    return valid.selectExpr("bigint(vec_id) AS vec_id", "embedding")


def build_shards(
    vectors: DataFrame,
    shard_rows: int,
    build_fn: Callable[[np.ndarray, np.ndarray], ShardArrays],
    arrays_ddl: str,
) -> DataFrame:
    """Materialize an index with one row per `dimension` and `shard`, holding the flattened `build_fn(ids, matrix)`."""

    def build_row(key: tuple, shard: pa.Table) -> pa.Table:
        arrays = build_fn(*_to_numpy(shard))
        columns = {
            name: to_list_array(array.ravel(), np.array([0, array.size]))
            for name, array in arrays.items()
        }
        return pa.table(
            {"dimension": pa.array([key[0]]), "shard": pa.array([key[1]]), **columns}
        )

    shards = _assign_shards(vectors, shard_rows, "shard").groupBy("dimension", "shard")
    return write_and_release_shuffle(
        shards.applyInArrow(build_row, f"dimension int, shard long, {arrays_ddl}")
    )


def search_shards(
    index: DataFrame,
    queries: DataFrame,
    search_fn: Callable[[ShardArrays, np.ndarray, np.ndarray], SearchHits],
    count: int,
    score_type: str,
    order_sql: str,
) -> DataFrame:
    """Search all shards and return the top `count` hits per query as `query_id`, `rank`, `vec_id` and `score`.

    `search_fn(arrays, query_ids, query_matrix)` runs once per shard and query block, and returns the query ids, vector
    ids and scores of that shard's top hits.
    """

    def search_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
        hits = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, score_type))
        if len(shard) and len(block):
            list_columns = (
                field.name for field in shard.schema if pa.types.is_list(field.type)
            )
            hits = search_fn(
                {name: shard[name][0].values.to_numpy() for name in list_columns},
                *_to_numpy(block),
            )
        return pa.table(list(hits), names=["query_id", "vec_id", "score"])

    def replicate(df: DataFrame, other_df: DataFrame, name: str) -> DataFrame:
        max_id = other_df.agg(F.max(name)).first()[0] or 0
        return df.withColumn(name, F.expr(f"explode(sequence(0L, {max_id}))"))

    blocks = write_and_release_shuffle(
        _assign_shards(queries, QUERIES_PER_BLOCK, "block")
    )
    keys = ("dimension", "shard", "block")
    tiles = (
        replicate(index, blocks, "block")
        .groupBy(*keys)
        .cogroup(replicate(blocks, index, "shard").groupBy(*keys))
    )
    hits = tiles.applyInArrow(
        search_tile, f"query_id long, vec_id long, score {score_type}"
    )
    top_hits = top_n_per_key(hits, ["query_id"], f"{order_sql}, vec_id", count, "rank")
    return top_hits.select("query_id", "rank", "vec_id", "score")


def _assign_shards(vectors: DataFrame, shard_rows: int, name: str) -> DataFrame:
    shard_sql = f"pmod(xxhash64(vec_id), {vectors.count() // shard_rows + 1}) AS {name}"
    return keep_first(vectors, ["vec_id"], "embedding").selectExpr(
        "*", "size(embedding) AS dimension", shard_sql
    )


def _to_numpy(vectors: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    vectors = vectors.sort_by("vec_id")
    return vectors["vec_id"].to_numpy(), combine_chunks(
        vectors["embedding"]
    ).flatten().to_numpy().reshape(len(vectors), -1)
