"""Find and remove exact repeats of at least `min_bytes` bytes using suffix arrays.

A suffix array of the whole corpus does not fit in one task, so suffixes are partitioned by the content of their first
`min_bytes` bytes, their *window*. A window's *anchor* is its minimizer: the fixed-length substring with the smallest
hash. Identical windows have the same anchor at the same offset. Adjacent windows usually share an anchor and are
shuffled together as one *piece* of text. Pieces with a unique anchor are filtered out; the rest are grouped into
buckets, with one suffix array per bucket. Hashes only determine partitioning: repeats are found by comparing bytes.

A bucket's repeats are maximal only within its pieces, so a long passage is found as a chain of overlapping repeats.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightstar.llm.arrays import (
    PackedTexts,
    to_binary_array,
    lengths_to_offsets,
    find_run_offsets,
)
from flightstar.llm.counting import map_with_key_counts
from flightstar.llm.frames import (
    add_arrow_columns,
    deduplicate_by_doc_id,
    unique_column_name,
    write_and_release_shuffle,
    to_valid_utf8,
)
from flightstar.llm.hashing import (
    GOLDEN_RATIO_64,
    MIX_MULTIPLIERS,
    sliding_uint64,
    hash_spans,
    find_minimizers,
)
from flightstar.llm.spans import REMOVAL_SCHEMA, build_removal_columns
from flightstar.llm.suffix_array import SuffixArray
from flightstar.operators.joins import join_lookup
from flightstar.operators.sets import union_all

MIN_BYTES = 100
# Maximum number of pieces per key in a bucket, and the approximate total number of pieces per bucket.
SKEW_THRESHOLD = 4096

_PIECES_SCHEMA = (
    "key long, bytes binary, doc_id long, start int, lead int, crowded boolean"
)
_OCCURRENCES_SCHEMA = (
    "first_doc_id long, first_start int, length int, doc_id long, start int"
)
_SPAN_COLUMNS = ("length(bytes) AS length", "doc_id", "start")
_BATCH_SIZE = 1 << 15


class _Pieces(NamedTuple):
    """Spans of a shard's data. `leads` holds the byte offset of the anchor within each piece."""

    keys: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    leads: np.ndarray


class _CollapsedPieces(NamedTuple):
    """Pieces with skewed keys, and the first occurrence of each distinct piece with its count in `copies`."""

    pieces: DataFrame
    firsts: DataFrame

    def groups(self) -> DataFrame:
        digest_expr = "unhex(sha2(bytes, 256)) AS digest"
        group_ids = self.firsts.filter("copies > 1").selectExpr(
            digest_expr, "doc_id AS first_doc_id", "start AS first_start"
        )
        return join_lookup(
            self.pieces.selectExpr(digest_expr, *_SPAN_COLUMNS),
            group_ids,
            ["digest"],
            "inner",
        ).drop("digest")

    def later_copies(self) -> DataFrame:
        """Return all but the first occurrence of each piece. Grouping by position spreads its copies across tasks."""
        combined = self.pieces.selectExpr(*_SPAN_COLUMNS).union(
            self.firsts.selectExpr(*_SPAN_COLUMNS)
        )
        return (
            combined.groupBy(*combined.columns)
            .count()
            .filter("count = 1")
            .drop("count")
        )


def find_maximal_repeats(
    docs: DataFrame, min_bytes: int = MIN_BYTES, crowd: int = SKEW_THRESHOLD
) -> DataFrame:
    """Return one row per occurrence (`doc_id`, byte `start`) of each maximal repeat.

    A repeat group is identified by its `length` and its first occurrence, `first_doc_id` and `first_start`. A passage
    forms one full-length group unless part of it also occurs elsewhere: that part then forms a group with all its
    occurrences, as does the text on either side of it. When more than `crowd` pieces share an anchor, the copies of a
    piece form their own group and the first copy represents them in other groups. Nulls and duplicate IDs are handled
    as in `remove_repeats`.
    """
    occurrences, collapsed_levels = _find_occurrences(
        docs, min_bytes, crowd, SuffixArray.all_occurrences
    )
    return _merge_overlapping_repeats(
        write_and_release_shuffle(
            union_all(
                [occurrences, *(level.groups() for level in collapsed_levels)]
            ).distinct()
        )
    )


def remove_repeats(
    docs: DataFrame, min_bytes: int = MIN_BYTES, crowd: int = SKEW_THRESHOLD
) -> DataFrame:
    """Remove every byte covered by a substring of `min_bytes` UTF-8 bytes that also starts earlier in the corpus.

    Earlier means a smaller `doc_id`, or a smaller offset in the same text; occurrences may overlap but never span two
    documents. Returns the documents with `n_bytes`, `n_removed`, the maximal `removed` spans, the `kept` bytes and
    the readable `kept_text`, replacing any existing columns with those names.

    Nothing is removed from null, empty or short texts. Rows with a null `doc_id` are dropped, and rows with the same
    `doc_id` are deduplicated by keeping the maximum text. Empty input produces empty output.
    """
    occurrences, collapsed_levels = _find_occurrences(
        docs, min_bytes, crowd, SuffixArray.later_occurrences
    )
    duplicates = union_all(
        [occurrences, *(level.later_copies() for level in collapsed_levels)]
    )
    temp_col = unique_column_name(docs, "work")
    spans = duplicates.groupBy("doc_id").agg(
        F.expr(f"collect_list(shiftleft(bigint(start), 32) + length) AS {temp_col}")
    )
    joined = deduplicate_by_doc_id(docs).join(
        write_and_release_shuffle(spans), "doc_id", "left"
    )
    packed = joined.withColumn(
        temp_col,
        F.struct(to_valid_utf8().alias("text"), F.col(temp_col).alias("spans")),
    )
    return add_arrow_columns(
        packed, temp_col, REMOVAL_SCHEMA, lambda: _remove_spans
    ).drop(temp_col)


def _merge_overlapping_repeats(occurrences: DataFrame) -> DataFrame:
    """Merge overlapping repeats with the same occurrence pattern. Each window partition is limited to one document."""
    group_cols = ["first_doc_id", "first_start", "length"]
    repeats = occurrences.groupBy(*group_cols).agg(
        F.expr("bit_xor(xxhash64(doc_id, start - first_start)) AS pattern")
    )
    window_prefix = "PARTITION BY first_doc_id, pattern ORDER BY first_start, length ROWS BETWEEN UNBOUNDED PRECEDING AND"
    chains = (
        repeats.withColumn(
            "reached",
            F.expr(f"max(first_start + length) OVER ({window_prefix} 1 PRECEDING)"),
        )
        .withColumn("opens", F.expr("reached IS NULL OR first_start > reached"))
        .withColumn(
            "chain", F.expr(f"count_if(opens) OVER ({window_prefix} CURRENT ROW)")
        )
        .withColumn(
            "end",
            F.expr(
                "max(first_start + length) OVER (PARTITION BY first_doc_id, pattern, chain)"
            ),
        )
    )
    merged = join_lookup(
        occurrences,
        chains.filter("opens").select(*group_cols, "end"),
        group_cols,
        "inner",
    )
    return merged.selectExpr(
        "first_doc_id", "first_start", "end - first_start AS length", "doc_id", "start"
    )


def _remove_spans(work: pa.StructArray) -> list[pa.Array]:
    def unpack_spans(spans: pa.ListScalar) -> zip:
        starts, lengths = np.divmod(
            spans.values.to_numpy() if spans.is_valid else np.zeros(0, np.int64),
            1 << 32,
        )
        return zip(starts.tolist(), (starts + lengths).tolist())

    return build_removal_columns(
        work.field("text").cast(pa.binary()).to_pylist(),
        map(unpack_spans, work.field("spans")),
    )


def _find_occurrences(
    docs: DataFrame,
    min_bytes: int,
    crowd: int,
    extract_occurrences: Callable[[SuffixArray], pa.Table],
) -> tuple[DataFrame, list[_CollapsedPieces]]:
    if not 1 <= min_bytes <= 256:
        raise ValueError("min_bytes must be between 1 and 256")
    split_fn = partial(_split_into_pieces, min_bytes=min_bytes)
    emit_fn = partial(_select_repeated_pieces, crowd=crowd)
    pieces = map_with_key_counts(
        docs, split_fn, emit_fn, _PIECES_SCHEMA, keys_per_byte=3 / min_bytes
    )
    balanced, collapsed_levels = _reduce_key_skew(pieces, min_bytes, crowd)
    bucket_expr = f"pmod(key, {balanced.count() // SKEW_THRESHOLD + 1}) AS bucket"
    buckets = balanced.selectExpr(
        bucket_expr, "key", "bytes", "doc_id", "start"
    ).groupBy("bucket")
    return (
        buckets.applyInArrow(
            lambda bucket: extract_occurrences(SuffixArray(bucket, min_bytes)),
            _OCCURRENCES_SCHEMA,
        ),
        collapsed_levels,
    )


def _reduce_key_skew(
    pieces: DataFrame, min_bytes: int, crowd: int
) -> tuple[DataFrame, list[_CollapsedPieces]]:
    """Return pieces with at most `crowd` rows per key, and the duplicates collapsed to meet that limit.

    A key that is still skewed after deduplication is a frequent phrase in many contexts. Its pieces are split into
    shorter ones keyed on more of their bytes, down to single windows keyed on their full content.
    """
    balanced_dfs = [pieces.filter("NOT crowded")]
    collapsed_levels = []
    for windows_per_part in (None, 8, 1):
        skewed = pieces.filter("crowded")
        if skewed.isEmpty():
            break
        if windows_per_part:
            skewed = _split(skewed, min(windows_per_part, min_bytes), min_bytes)
        earliest = F.expr("min(struct(doc_id, start, lead)) AS first")
        deduplicated = skewed.groupBy("key", "bytes").agg(
            earliest, F.expr("count(*) AS copies")
        )
        first_occurrences = write_and_release_shuffle(
            deduplicated.select("key", "bytes", "first.*", "copies")
        )
        collapsed_levels.append(_CollapsedPieces(skewed, first_occurrences))

        skewed_keys = (
            first_occurrences.groupBy("key")
            .count()
            .filter(f"count > {crowd} AND {windows_per_part != 1}")
        )
        pieces = write_and_release_shuffle(
            join_lookup(first_occurrences, skewed_keys, ["key"]).withColumn(
                "crowded", F.expr("count IS NOT NULL")
            )
        )
        balanced_dfs.append(pieces.filter("NOT crowded"))
    return union_all(balanced_dfs), collapsed_levels


def _split(pieces: DataFrame, windows_per_part: int, min_bytes: int) -> DataFrame:
    """Split pieces into parts aligned to the anchor, keying each part on the bytes common to all its windows."""
    last_window_start = f"length(bytes) - {min_bytes}"
    parts = pieces.selectExpr(
        "*",
        f"explode(sequence((lead - ({last_window_start})) div {windows_per_part}, lead div {windows_per_part})) AS part",
    )
    parts = parts.selectExpr(
        "*",
        f"int(lead - part * {windows_per_part}) AS core",
        f"greatest(core - {windows_per_part - 1}, 0) AS skip",
    )
    return parts.selectExpr(
        f"xxhash64(part, substring(bytes, core + 1, {min_bytes - windows_per_part + 1})) AS key",
        f"substring(bytes, skip + 1, least(core, {last_window_start}) - skip + {min_bytes}) AS bytes",
        "doc_id",
        "start + skip AS start",
        "lead - skip AS lead",
    )


def _split_into_pieces(texts: PackedTexts, min_bytes: int) -> _Pieces:
    anchor_bytes = 1 << (max(min_bytes // 3, 1).bit_length() - 1)
    anchors = np.full(len(texts.data), -1, np.int32)
    for batch_start in range(0, len(texts.data) - min_bytes + 1, _BATCH_SIZE):
        hashes = _hash_substrings(
            texts.data[batch_start : batch_start + _BATCH_SIZE + min_bytes - 1],
            anchor_bytes,
        )
        anchor_offsets = find_minimizers(hashes, min_bytes - anchor_bytes + 1)
        anchors[batch_start : batch_start + len(anchor_offsets)] = (
            anchor_offsets
            + np.arange(batch_start, batch_start + len(anchor_offsets), dtype=np.int32)
        )
    for end in texts.bounds[1:].tolist():
        anchors[max(end - min_bytes + 1, 0) : end] = -1

    run_offsets = find_run_offsets(anchors)
    has_anchor = anchors[run_offsets[:-1]] >= 0
    starts = run_offsets[:-1][has_anchor]
    window_counts = np.diff(run_offsets)[has_anchor]
    keys = hash_spans(texts.data, anchors[starts], np.full(len(starts), anchor_bytes))
    return _Pieces(
        keys, starts, window_counts + min_bytes - 1, anchors[starts] - starts
    )


def _hash_substrings(data: np.ndarray, length: int) -> np.ndarray:
    """Compute a fast hash of every substring of `length` bytes. `length` must be a power of two."""
    hashes = (
        sliding_uint64(data) << np.uint64(64 - 8 * min(length, 8))
    ) * GOLDEN_RATIO_64 + MIX_MULTIPLIERS[0]
    hashed_bytes = 8
    while hashed_bytes < length:
        left = hashes[:-hashed_bytes]
        hashes = (left ^ (left >> np.uint64(32))) * MIX_MULTIPLIERS[1] + hashes[
            hashed_bytes:
        ]
        hashed_bytes *= 2
    return hashes[: len(data) - length + 1]


def _select_repeated_pieces(
    doc_ids: np.ndarray,
    texts: PackedTexts,
    pieces: _Pieces,
    counts: np.ndarray,
    crowd: int,
) -> pa.Table:
    keys, starts, lengths, anchor_offsets, key_counts = (
        column[counts > 1] for column in (*pieces, counts)
    )
    doc_idx = np.searchsorted(texts.bounds, starts, side="right") - 1
    max_length = lengths.max(initial=1)
    byte_windows = sliding_window_view(
        np.concatenate([texts.data, np.zeros(max_length, np.uint8)]), max_length
    )
    chunks = []
    for batch_start in range(0, len(starts), _BATCH_SIZE):
        batch = slice(batch_start, batch_start + _BATCH_SIZE)
        data = byte_windows[starts[batch]][np.arange(max_length) < lengths[batch, None]]
        chunks.append(to_binary_array(data, lengths_to_offsets(lengths[batch])))
    return pa.table(
        {
            "key": keys.view(np.int64),
            "bytes": pa.chunked_array(chunks, pa.binary()),
            "doc_id": doc_ids[doc_idx],
            "start": (starts - texts.bounds[doc_idx]).astype(np.int32),
            "lead": anchor_offsets.astype(np.int32),
            "crowded": key_counts > crowd,
        }
    )
