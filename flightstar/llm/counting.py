"""Compute the corpus-wide frequency of each document's keys, such as shingle hashes.

Most keys occur only once and cannot match anything, so duplicate-detection operators use these counts to filter them
out before shuffling. One row per key would be several times the size of the corpus. Instead, documents are
hash-partitioned into small shards, and the key space is range-partitioned across counters. Each shard sends each counter
one packed request row with its distinct keys in that range, and receives the totals in the same order. A hot key
therefore costs only one entry per shard.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Protocol, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightstar.llm.arrays import (
    PackedTexts,
    to_binary_array,
    lengths_to_offsets,
    find_run_offsets,
)
from flightstar.llm.frames import write_and_release_shuffle, text_bytes

SHARD_BYTES = 2 << 20
KEYS_PER_COUNTER = 1 << 20
MAX_COUNT = np.iinfo(np.uint16).max


class KeyedAnalysis(Protocol):
    """An operator's analysis of a shard's texts: uniformly distributed uint64 `keys`, plus any state it needs later."""

    keys: np.ndarray


K = TypeVar("K", bound=KeyedAnalysis)


def map_with_key_counts(
    docs_df: DataFrame,
    analyse: Callable[[PackedTexts], K],
    emit: Callable[[np.ndarray, PackedTexts, K, np.ndarray], pa.Table],
    schema: str,
    keys_per_byte: float,
) -> DataFrame:
    """Apply `emit(doc_ids, texts, analysis, counts)` to each shard and return the materialized result.

    `counts` holds the corpus-wide total for each key in the analysis, capped at `MAX_COUNT`. Counters compare only 32
    bits of each key, so hash collisions inflate about one total in 4,000. Totals are never undercounted, and equal keys
    always get equal totals. `keys_per_byte` is an estimate used to choose the number of counters. Documents are
    deduplicated as in `deduplicate_by_doc_id`.
    """
    corpus_bytes = (
        docs_df.agg(F.expr("sum(coalesce(octet_length(text), 0) + 16)")).first()[0] or 0
    )
    num_shards = corpus_bytes // SHARD_BYTES + 1
    num_counters = int(corpus_bytes * keys_per_byte) // KEYS_PER_COUNTER + 1

    def build_count_requests(shard: pa.Table) -> pa.Table:
        keys, counts = np.unique(
            analyse(_extract_documents(shard)[1]).keys, return_counts=True
        )
        counter_ids = (
            (keys >> np.uint64(32)) * np.uint64(num_counters) >> np.uint64(32)
        ).astype(np.int64)
        offsets = find_run_offsets(counter_ids)
        return pa.table(
            {
                "shard": np.full(len(offsets) - 1, shard["shard"][0].as_py()),
                "counter": counter_ids[offsets[:-1]],
                "keys": to_binary_array(keys.astype(np.uint32), offsets),
                "counts": to_binary_array(_clip_counts(counts), offsets),
            }
        )

    def emit_with_counts(shard: pa.Table, responses: pa.Table) -> pa.Table:
        doc_ids, texts = _extract_documents(shard)
        analysis = analyse(texts)
        totals = PackedTexts.of(responses.sort_by("counter")["counts"]).data.view(
            np.uint16
        )
        return emit(
            doc_ids,
            texts,
            analysis,
            totals[np.unique(analysis.keys, return_inverse=True)[1]],
        )

    texts_df = docs_df.filter("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long"), text_bytes().alias("text")
    )
    sharded_df = texts_df.withColumn(
        "shard", F.expr(f"pmod(xxhash64(doc_id), {num_shards})")
    ).repartition("shard")
    requests_df = sharded_df.groupBy("shard").applyInArrow(
        build_count_requests, "shard long, counter long, keys binary, counts binary"
    )
    responses_df = requests_df.groupBy("counter").applyInArrow(
        _answer_count_requests, "asker long, counter long, counts binary"
    )
    return write_and_release_shuffle(
        sharded_df.groupBy("shard")
        .cogroup(responses_df.groupBy("asker"))
        .applyInArrow(emit_with_counts, schema)
    )


def _extract_documents(shard: pa.Table) -> tuple[np.ndarray, PackedTexts]:
    shard = shard.sort_by([("doc_id", "ascending"), ("text", "descending")])
    doc_ids, first_indices = np.unique(shard["doc_id"].to_numpy(), return_index=True)
    return doc_ids, PackedTexts.of(shard["text"].take(first_indices))


def _answer_count_requests(questions: pa.Table) -> pa.Table:
    keys = PackedTexts.of(questions["keys"])
    counts = PackedTexts.of(questions["counts"])
    # Pack each key's index into the low bits so a plain sort groups the keys, which is much faster than a hash table.
    indexed_keys = np.sort(
        keys.data.view(np.int32).astype(np.int64) << 32 | np.arange(len(keys.data) // 4)
    )
    sort_order = indexed_keys & 0xFFFFFFFF
    run_offsets = find_run_offsets(indexed_keys >> 32)
    totals = np.empty(len(indexed_keys), np.uint16)
    totals[sort_order] = np.repeat(
        _clip_counts(
            np.diff(
                lengths_to_offsets(counts.data.view(np.uint16)[sort_order])[run_offsets]
            )
        ),
        np.diff(run_offsets),
    )
    packed_totals = to_binary_array(totals, counts.bounds // totals.itemsize)
    return pa.table(
        {
            "asker": questions["shard"],
            "counter": questions["counter"],
            "counts": packed_totals,
        }
    )


def _clip_counts(counts: np.ndarray) -> np.ndarray:
    return np.minimum(counts, MAX_COUNT).astype(np.uint16)
