"""Find exact matches against earlier text to seed the alignment of repeated passages.

1. Every n-gram of `seed_words` words is a *seed*. Seeds that repeat densely enough to form a passage are kept.
2. Adjacent seeds that always occur together are merged into one *unit*, so a long duplicate needs few rows.
3. Seeds that occur more than twice are also keyed with their context, which doubles in size up to `min_words` words.
4. Each occurrence of a key is matched to its first occurrence, giving a few matches per word regardless of frequency.

Any sequence of `min_words` words that also starts earlier is therefore matched to a complete copy: either one of its
seeds occurs only at those two locations, or the sequence is itself a key.

One row per key would be several times the size of the corpus, so keys are never stored. Each bucket of documents sends
one packed row per key range, holding its distinct keys and their first locations, and receives the globally earliest
locations. Keys are built from *pieces*, runs of seeds with equal counts, which are shuffled as one row per document.
"""

from __future__ import annotations

import math
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightstar.llm.arrays import (
    PackedTexts,
    to_binary_array,
    lengths_to_offsets,
    to_list_array,
    segment_ids,
    ranges,
    find_run_offsets,
)
from flightstar.llm.counting import MAX_COUNT, map_with_key_counts
from flightstar.llm.hashing import HashedWords, hash_spans, hash_windows, split_words
from flightstar.operators.sets import union_all

PIECES_PER_BUCKET = 1 << 15
PIECES_PER_RANGE = 1 << 17
# A piece's weight increases by one per this many bytes, so long pieces don't inflate bucket sizes.
PIECE_BYTES = 64

# Each location includes the first word index and byte range of an excerpt that covers it plus a margin.
_EXCERPT_COLUMNS = ("excerpt_word", "excerpt_start", "excerpt_end")
_PAIRS_SCHEMA = "doc_id long, source_id long, excerpt_word int, excerpt_start int, excerpt_end int, matches array<int>"
_LOCATION_DTYPE = np.dtype(
    [("doc_id", "<i8"), *((name, "<i4") for name in ("word", *_EXCERPT_COLUMNS))]
)
_PIECE_DTYPE = np.dtype(
    [(name, "<i4") for name in ("count", "size", "word", *_EXCERPT_COLUMNS)]
)
# `text` concatenates the text of all pieces. `phrases` lists, by `number`, the pieces whose seeds may form one unit.
_PIECES_SCHEMA = "doc_id long, pieces binary, text binary, weight long, phrases array<struct<hash:long,count:int,number:int>>"


class _Seeds(NamedTuple):
    keys: np.ndarray
    firsts: np.ndarray
    texts: np.ndarray
    words: HashedWords


def guaranteed_seed_length(min_words: int, min_identity: float) -> int:
    """Return how many consecutive words a passage is guaranteed to share with its source, wherever its edits fall."""
    return max(
        math.ceil((min_words + 1) / (min_words * (1 - min_identity) + 1) - 1e-9) - 1, 1
    )


def find_matches(
    docs: DataFrame, seed_words: int, min_words: int, min_identity: float, margin: int
) -> DataFrame:
    """Return one row per matching (`doc_id`, `source_id`) pair.

    `matches` holds flattened (word, source word, length) triples. The source bytes from `excerpt_start` (word index
    `excerpt_word`) to `excerpt_end` cover all of these matches plus `margin` words on either side.
    """
    extract_fn = partial(_extract_seeds, seed_words=seed_words)
    emit_fn = partial(_build_pieces, seed_words, min_words, min_identity, margin)
    return _match_with_firsts(
        map_with_key_counts(
            docs, extract_fn, emit_fn, _PIECES_SCHEMA, keys_per_byte=1 / 5
        ),
        seed_words,
        min_words,
    )


def _with_unit_markers(pieces: DataFrame) -> DataFrame:
    """Return the documents' pieces plus a (`doc_id`, `number`) marker row for each multi-seed piece that is one unit.

    Such a piece occurs as often as its seeds do. That count is below `MAX_COUNT`, which bounds the window partition.
    """
    phrases = pieces.selectExpr("doc_id", "inline(phrases)")
    units = phrases.withColumn(
        "copies", F.expr("count(*) OVER (PARTITION BY hash)")
    ).filter("copies = count")
    return union_all(
        [pieces.select("doc_id", "pieces", "text"), units.select("doc_id", "number")]
    )


def _match_with_firsts(pieces: DataFrame, seed_words: int, min_words: int) -> DataFrame:
    """Match each occurrence of a key to its first occurrence, and group the results with `_group_matches_by_pair`."""
    total_weight = pieces.agg(F.sum("weight")).first()[0] or 0
    bucket_count = total_weight // PIECES_PER_BUCKET + 1
    range_count = total_weight // PIECES_PER_RANGE + 1

    def build_requests(bucket: pa.Table) -> pa.Table:
        keys = _build_join_keys(bucket, seed_words, min_words)
        first_rows, key_range, _ = _factorize_keys(keys, range_count)
        locations = np.empty(len(first_rows), _LOCATION_DTYPE)
        range_offsets = find_run_offsets(key_range)
        for name in _LOCATION_DTYPE.names:
            locations[name] = keys[name].to_numpy()[first_rows]
        return pa.table(
            {
                "bucket": np.full(len(range_offsets) - 1, bucket["bucket"][0].as_py()),
                "key_range": key_range[range_offsets[:-1]],
                "keys": to_binary_array(
                    keys["key"].to_numpy()[first_rows], range_offsets
                ),
                "places": _pack_locations(locations, range_offsets),
            }
        )

    def build_matches(bucket: pa.Table, responses: pa.Table) -> pa.Table:
        keys = _build_join_keys(bucket, seed_words, min_words)
        sources = _unpack_locations(responses.sort_by("key_range")["places"]).take(
            _factorize_keys(keys, range_count)[2]
        )
        occurrences = {
            name: keys[name].to_numpy() for name in ("doc_id", "word", "length")
        }
        is_repeat = (occurrences["doc_id"] != sources["doc_id"]) | (
            occurrences["word"] != sources["word"]
        )
        source_fields = {
            "source_id": "doc_id",
            "source_word": "word",
            **{name: name for name in _EXCERPT_COLUMNS},
        }
        matches = occurrences | {
            name: sources[field] for name, field in source_fields.items()
        }
        return _group_matches_by_pair(
            pa.table({name: column[is_repeat] for name, column in matches.items()})
        )

    pieces_with_bucket = _with_unit_markers(pieces).withColumn(
        "bucket", F.expr(f"pmod(xxhash64(doc_id), {bucket_count})")
    )
    buckets = pieces_with_bucket.repartition("bucket")
    requests = buckets.groupBy("bucket").applyInArrow(
        build_requests, "bucket long, key_range long, keys binary, places binary"
    )
    responses = requests.groupBy("key_range").applyInArrow(
        _find_earliest_occurrences, "asker long, key_range long, places binary"
    )
    return (
        buckets.groupBy("bucket")
        .cogroup(responses.groupBy("asker"))
        .applyInArrow(build_matches, _PAIRS_SCHEMA)
    )


def _factorize_keys(
    keys: pa.Table, range_count: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each distinct key's first row and key range, sorted by range, and each row's index into those keys."""
    encoded = keys["key"].combine_chunks().dictionary_encode()
    codes = encoded.indices.to_numpy()
    key_range = encoded.dictionary.to_numpy() % range_count
    first_rows = np.full(len(key_range), len(codes))
    np.minimum.at(first_rows, codes, np.arange(len(codes)))
    order = np.argsort(key_range.astype(np.min_scalar_type(range_count)), kind="stable")
    ranks = np.empty_like(order)
    ranks[order] = np.arange(len(order))
    return first_rows[order], key_range[order], ranks[codes]


def _find_earliest_occurrences(questions: pa.Table) -> pa.Table:
    """Return the earliest location of each requested key. Assumes each document appears at most once per key."""
    keys = PackedTexts.of(questions["keys"])
    locations = _unpack_locations(questions["places"])
    encoded = pa.array(keys.data.view(np.int64)).dictionary_encode()
    codes = encoded.indices.to_numpy()
    doc_ids = locations["doc_id"].copy()
    min_doc_ids = np.full(len(encoded.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, codes, doc_ids)
    earliest_rows = np.flatnonzero(doc_ids == min_doc_ids[codes])
    row_by_code = np.empty_like(min_doc_ids)
    row_by_code[codes[earliest_rows]] = earliest_rows
    earliest_locations = _pack_locations(
        locations.take(row_by_code[codes]), keys.bounds // 8
    )
    return pa.table(
        {
            "asker": questions["bucket"],
            "key_range": questions["key_range"],
            "places": earliest_locations,
        }
    )


def _pack_locations(places: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize each segment of locations in byte-transposed order, so the mostly zero high bytes compress well."""
    byte_matrix = places.view(np.uint8).reshape(-1, _LOCATION_DTYPE.itemsize)
    return pa.array(
        [
            byte_matrix[start:end].T.tobytes()
            for start, end in pairwise(offsets.tolist())
        ],
        pa.binary(),
    )


def _unpack_locations(packed: pa.ChunkedArray) -> np.ndarray:
    parts = [
        np.frombuffer(part, np.uint8).reshape(_LOCATION_DTYPE.itemsize, -1)
        for part in packed.to_pylist()
    ]
    return np.concatenate(parts, axis=1).T.ravel().view(_LOCATION_DTYPE)


def _extract_seeds(texts: PackedTexts, seed_words: int) -> _Seeds:
    words = split_words(texts)
    counts = np.maximum(np.diff(words.bounds) - seed_words + 1, 0)
    starts = ranges(words.bounds[:-1], counts)
    return _Seeds(
        hash_windows(words.hashes, starts, seed_words),
        starts,
        segment_ids(counts),
        words,
    )


def _seed_density_mask(
    text: np.ndarray,
    word: np.ndarray,
    seed_words: int,
    min_words: int,
    min_identity: float,
) -> np.ndarray:
    """Return a mask of the repeated seeds that are dense enough to belong to a passage or its source.

    An edit breaks at most `seed_words` seeds, so a passage of n words shares at least `density * n - seed_words + 1`.
    """
    density = 1 - seed_words * (1 - min_identity)
    min_seeds = math.ceil(density * min_words - seed_words + 1 - 1e-9)
    if min_seeds <= 1 or len(word) < min_seeds:
        return np.full(len(word), min_seeds <= 1)
    # Offset each text far enough below the previous one to reset the running min and max. 0.01 is a rounding tolerance.
    surplus = (
        np.arange(len(word)) - density * word - 2.0 * (word[-1] + seed_words) * text
    )
    prefix_min = np.minimum.accumulate(surplus)
    suffix_max = np.maximum.accumulate(surplus[::-1])[::-1]
    is_dense = (
        suffix_max[min_seeds - 1 :] - prefix_min[: 1 - min_seeds]
        >= (density - 1) * seed_words - 0.01
    )
    return np.convolve(is_dense, np.ones(min_seeds)) > 0


def _build_pieces(
    seed_words: int,
    min_words: int,
    min_identity: float,
    margin: int,
    doc_ids: np.ndarray,
    texts: PackedTexts,
    seeds: _Seeds,
    counts: np.ndarray,
) -> pa.Table:
    """Group repeated seeds into runs with equal counts, returning one row per document that has any."""
    repeated_idx = np.flatnonzero(counts > 1)
    words = seeds.words
    repeated_idx = repeated_idx[
        _seed_density_mask(
            seeds.texts[repeated_idx],
            seeds.firsts[repeated_idx],
            seed_words,
            min_words,
            min_identity,
        )
    ]
    run_offsets = find_run_offsets(
        seeds.texts[repeated_idx],
        seeds.firsts[repeated_idx] - np.arange(len(repeated_idx)),
        counts[repeated_idx],
    )
    first_seed = repeated_idx[run_offsets[:-1]]
    last_seed = repeated_idx[run_offsets[1:] - 1]
    doc_idx = seeds.texts[first_seed]
    first_word = seeds.firsts[first_seed]
    last_word = seeds.firsts[last_seed] + seed_words - 1
    sizes = words.ends[last_word] - words.starts[first_word]
    excerpt_first_word = np.maximum(first_word - margin, words.bounds[doc_idx])
    excerpt_last_word = last_word + margin
    excerpt_ends = np.where(
        excerpt_last_word < words.bounds[doc_idx + 1] - 1,
        words.ends.take(excerpt_last_word, mode="clip"),
        texts.bounds[doc_idx + 1],
    )
    packed = np.empty(len(first_seed), _PIECE_DTYPE)
    packed["count"], packed["size"], packed["word"] = (
        counts[first_seed],
        sizes,
        first_word - words.bounds[doc_idx],
    )
    packed["excerpt_word"] = excerpt_first_word - words.bounds[doc_idx]
    packed["excerpt_start"], packed["excerpt_end"] = (
        words.starts[excerpt_first_word] - texts.bounds[doc_idx],
        excerpt_ends - texts.bounds[doc_idx],
    )

    doc_offsets = find_run_offsets(doc_idx)
    phrase_idx = np.flatnonzero(
        (last_seed > first_seed) & (counts[first_seed] < MAX_COUNT)
    )
    phrases = {
        "hash": hash_spans(
            seeds.keys.view(np.uint8),
            8 * first_seed[phrase_idx],
            8 * np.diff(run_offsets)[phrase_idx],
        ).view(np.int64),
        "count": packed["count"][phrase_idx],
        "number": ranges(0, np.diff(doc_offsets))[phrase_idx].astype(np.int32),
    }
    return pa.table(
        {
            "doc_id": doc_ids[doc_idx[doc_offsets[:-1]]],
            "pieces": to_binary_array(packed, doc_offsets),
            "text": to_binary_array(
                texts.data[ranges(words.starts[first_word], sizes)],
                lengths_to_offsets(sizes)[doc_offsets],
            ),
            "weight": np.diff(
                lengths_to_offsets(1 + sizes // PIECE_BYTES)[doc_offsets]
            ),
            "phrases": to_list_array(
                pa.record_batch(phrases).to_struct_array(),
                np.searchsorted(phrase_idx, doc_offsets),
            ),
        }
    )


def _unpack_pieces(
    bucket: pa.Table,
) -> tuple[np.ndarray, np.ndarray, PackedTexts, np.ndarray]:
    """Return the pieces with their document IDs, texts and single-unit flags, ordered by document and word."""
    rows = bucket.filter(bucket["number"].is_null()).sort_by("doc_id")
    doc_ids = rows["doc_id"].to_numpy()
    packed = PackedTexts.of(rows["pieces"])
    pieces = packed.data.view(_PIECE_DTYPE)
    doc_offsets = packed.bounds // _PIECE_DTYPE.itemsize
    unit_markers = bucket.select(["doc_id", "number"]).drop_null()
    is_unit = np.zeros(len(pieces), bool)
    is_unit[
        doc_offsets[np.searchsorted(doc_ids, unit_markers["doc_id"].to_numpy())]
        + unit_markers["number"].to_numpy()
    ] = True
    texts = PackedTexts(
        PackedTexts.of(rows["text"]).data, lengths_to_offsets(pieces["size"])
    )
    return pieces, np.repeat(doc_ids, np.diff(doc_offsets)), texts, is_unit


def _build_join_keys(bucket: pa.Table, seed_words: int, min_words: int) -> pa.Table:
    """Build a join key for every unit, and for every run of units overlapped by a window of frequent seeds.

    A piece that occurs as often as its seeds do covers all their occurrences and forms one unit. In any other piece,
    each seed is its own unit. Windows that overlap the same units occur at the same locations, so they share one key.
    Keys are ordered by document and word.
    """
    pieces, doc_ids, texts, is_unit = _unpack_pieces(bucket)
    seeds = _extract_seeds(texts, seed_words)
    piece_idx = seeds.texts
    offset_in_piece = seeds.firsts - seeds.words.bounds[seeds.texts]
    word = pieces["word"][piece_idx] + offset_in_piece
    is_frequent = (pieces["count"] > 2)[piece_idx]
    unit_offsets = find_run_offsets(piece_idx, offset_in_piece * ~is_unit[piece_idx])
    unit_ids = segment_ids(np.diff(unit_offsets))
    unit_count = len(unit_offsets) - 1
    run_offsets = find_run_offsets(
        doc_ids[piece_idx], word - np.arange(len(word)), is_frequent
    )
    frequent_run_lengths = np.diff(run_offsets) * is_frequent[run_offsets[:-1]]

    unit_spans = [np.arange(unit_count) * (unit_count + 1)]
    context_words = seed_words
    while context_words < min_words:
        context_words = min(2 * context_words, min_words)
        window_starts = ranges(
            run_offsets[:-1],
            np.maximum(frequent_run_lengths - (context_words - seed_words), 0),
        )
        spans = (
            unit_ids[window_starts] * unit_count
            + unit_ids[window_starts + context_words - seed_words]
        )
        unit_spans.append(spans[find_run_offsets(spans)[:-1]])
    spans = np.sort(np.concatenate(unit_spans))
    first_unit, last_unit = np.divmod(spans[find_run_offsets(spans)[:-1]], unit_count)
    first_seed = unit_offsets[first_unit]
    last_seed = unit_offsets[last_unit + 1] - 1
    first_piece = piece_idx[first_seed]
    return pa.table(
        {
            "key": hash_windows(
                seeds.keys[unit_offsets[:-1]], first_unit, last_unit - first_unit + 1
            ).view(np.int64),
            "length": (last_seed - first_seed + seed_words).astype(np.int32),
            "doc_id": doc_ids[first_piece],
            "word": word[first_seed].astype(np.int32),
            "excerpt_word": pieces["excerpt_word"][first_piece],
            "excerpt_start": pieces["excerpt_start"][first_piece],
            "excerpt_end": pieces["excerpt_end"][piece_idx[last_seed]],
        }
    )


def _group_matches_by_pair(matches: pa.Table) -> pa.Table:
    """Return one row per (document, source) pair, merging overlapping or adjacent matches on the same diagonal."""
    names = ("doc_id", "source_id", "word", "source_word", "length", *_EXCERPT_COLUMNS)
    doc_ids, source_ids, word, source_word, *_ = columns = [
        matches[name].to_numpy() for name in names
    ]
    order = np.lexsort((word, word - source_word, source_ids, doc_ids))
    (
        doc_ids,
        source_ids,
        word,
        source_word,
        length,
        excerpt_word,
        excerpt_start,
        excerpt_end,
    ) = (column[order] for column in columns)
    diagonal_base = (
        segment_ids(np.diff(find_run_offsets(doc_ids, source_ids, word - source_word)))
        << 32
    )
    running_max_end = np.maximum.accumulate(diagonal_base + word + length)
    run_starts = np.flatnonzero(
        diagonal_base + word > np.concatenate([[-1], running_max_end[:-1]])
    )
    merged = np.stack(
        [
            word[run_starts],
            source_word[run_starts],
            np.maximum.reduceat(word + length, run_starts) - word[run_starts],
        ],
        axis=1,
    )
    pair_offsets = find_run_offsets(doc_ids, source_ids)
    return pa.table(
        {
            "doc_id": doc_ids[pair_offsets[:-1]],
            "source_id": source_ids[pair_offsets[:-1]],
            "excerpt_word": np.minimum.reduceat(excerpt_word, pair_offsets[:-1]),
            "excerpt_start": np.minimum.reduceat(excerpt_start, pair_offsets[:-1]),
            "excerpt_end": np.maximum.reduceat(excerpt_end, pair_offsets[:-1]),
            "matches": to_list_array(
                merged.ravel(), 3 * np.searchsorted(run_starts, pair_offsets)
            ),
        }
    )
