"""Exact Jaccard similarity self-join of documents on word shingles, using prefix trees.

Each document is represented by its set of distinct `shingle_words`-word sequences, after lowercasing ASCII letters and
splitting on ASCII whitespace. A shorter text forms a single shingle. A text that is null or has no words has no
shingles and matches nothing. Shingles are compared by hash. Rows with a null `doc_id` are dropped, and duplicate ids
resolve to the text that sorts last. Other columns are ignored, and empty input yields empty output.

1. Shingles are sorted in one global order, rarest first. Those that occur once in the corpus are only counted.
2. Documents with identical sets form an equivalence class, represented by the document with the smallest id.
3. Prefix filtering: two similar sets must share a shingle in their prefixes (Xiao et al., "Efficient similarity joins
   for near duplicate detection", 2008). All sets that share a prefix shingle are assigned to the same *cell*.
4. Each cell is split into blocks of bounded size, and a *tile* joins two blocks using a prefix tree.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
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
from flightstar.llm.counting import map_with_key_counts
from flightstar.llm.frames import deduplicate_by_doc_id, write_and_release_shuffle
from flightstar.llm.hashing import hash_ngrams, split_words
from flightstar.llm.prefix_tree import find_similar_sets
from flightstar.operators.graph import connected_components
from flightstar.operators.joins import join_lookup

SHINGLE_WORDS = 5
JACCARD_THRESHOLD = 0.75
# A set's weight is its shared shingle count plus SET_WEIGHT, which limits both the shingles and the sets per block.
BLOCK_WEIGHT = 1 << 19
SET_WEIGHT = 1 << 10

_SETS_SCHEMA = "doc_id long, n_shingles long, n_shared long, digest binary, tokens binary, prefix array<long>, n_indexed long"


class _Shingles(NamedTuple):
    keys: np.ndarray
    sizes: np.ndarray


def find_near_duplicate_groups(
    docs: DataFrame,
    threshold: float = JACCARD_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Return each `doc_id` with `n_shingles` and `component_id`, the smallest id reachable through similar pairs.

    To avoid an all-pairs comparison in large groups of near duplicates, sets are first compared within random blocks
    in two rounds, which connects nearly all of them. Only sets still outside the cell's largest connected component
    are then compared against the whole cell.
    """
    join = _SimilarityJoin(docs, threshold, shingle_words, block_weight)
    rounds = join.cells.selectExpr(
        "*", "explode(sequence(0, int(blocks > 1))) AS deal", "true AS probing"
    )
    edges = join.spanning_links(
        rounds.withColumn(
            "tile", F.expr("2 * pmod(xxhash64(deal, doc_id), blocks) + deal")
        )
    )
    components = write_and_release_shuffle(connected_components(edges))

    large_cells = join.cells.filter("blocks > 1")
    if not large_cells.isEmpty():
        extra_edges = join.spanning_links(
            _build_block_pairs(
                _split_cells_into_blocks(large_cells, components, block_weight)
            )
        )
        if not extra_edges.isEmpty():
            components = connected_components(extra_edges.union(components))

    members = join_lookup(
        join.members, components.withColumnRenamed("node", "class_id"), ["class_id"]
    )
    return members.selectExpr(
        "doc_id", "n_shingles", "coalesce(component, class_id) AS component_id"
    )


def find_similar_pairs(
    docs: DataFrame,
    threshold: float = JACCARD_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    block_weight: int = BLOCK_WEIGHT,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and each document's equivalence class.

    Pairs have `class_id` < `other_class_id` and their `intersection` and `union` sizes; documents have `doc_id`,
    `n_shingles` and `class_id`. A group of n near duplicates produces up to n * (n - 1) / 2 pairs.
    """
    join = _SimilarityJoin(docs, threshold, shingle_words, block_weight)
    blocks = join.cells.selectExpr(
        "*", "pmod(xxhash64(doc_id), blocks) AS block", "blocks AS open_blocks"
    )
    schema = "class_id long, other_class_id long, intersection long, union long"
    edges = join.with_sets(_build_block_pairs(blocks)).applyInArrow(
        lambda tile: _build_all_edges(tile, _to_fraction(threshold)), schema
    )
    return edges.distinct(), join.members


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = JACCARD_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, preserving all columns."""
    groups = find_near_duplicate_groups(docs, threshold, shingle_words)
    duplicates = groups.filter("doc_id <> component_id").select("doc_id")
    return deduplicate_by_doc_id(docs).join(duplicates, "doc_id", "left_anti")


class _SimilarityJoin:
    """Materialized join state: shingle `sets`, each document's class in `members`, and each class's `cells`."""

    def __init__(
        self, docs: DataFrame, threshold: float, shingle_words: int, block_weight: int
    ) -> None:
        self.threshold = _to_fraction(threshold)
        get_shingles = partial(_compute_shingles, width=shingle_words)
        build_sets = partial(_build_ordered_sets, threshold=self.threshold)
        self.sets = map_with_key_counts(
            docs, get_shingles, build_sets, _SETS_SCHEMA, keys_per_byte=1 / 6
        )

        digests = self.sets.select("doc_id", "n_shingles", "digest")
        hashed = digests.filter("digest IS NOT NULL")
        classes = join_lookup(
            hashed,
            hashed.groupBy("digest").agg(F.expr("min(doc_id) AS class_id")),
            ["digest"],
        )
        singletons = digests.filter("digest IS NULL").withColumn(
            "class_id", F.col("doc_id")
        )
        self.members = write_and_release_shuffle(
            classes.unionByName(singletons).drop("digest")
        )

        duplicates = self.members.filter("doc_id <> class_id").select("doc_id")
        assignments = write_and_release_shuffle(
            _assign_cells(
                self.sets.filter("n_shared > 0").join(duplicates, "doc_id", "left_anti")
            )
        )
        block_counts = assignments.groupBy("cell").agg(
            F.expr(f"ceil(sum(weight) / {block_weight}) AS blocks")
        )
        self.cells = write_and_release_shuffle(
            join_lookup(assignments, block_counts, ["cell"])
        )

    def with_sets(self, tiles: DataFrame) -> GroupedData:
        """Join tile assignments to their shingle sets and group by cell and tile."""
        sets = self.sets.filter("n_shared > 0").select("doc_id", "n_shingles", "tokens")
        return (
            tiles.select("cell", "tile", "doc_id", "stored", "probing")
            .join(sets, "doc_id")
            .groupBy("cell", "tile")
        )

    def spanning_links(self, tiles: DataFrame) -> DataFrame:
        """Return edges that preserve each tile's connected components, with at most one edge per set in a tile."""
        threshold = self.threshold
        return write_and_release_shuffle(
            self.with_sets(tiles).applyInArrow(
                lambda tile: _build_star_edges(tile, threshold), "src long, dst long"
            )
        )


def _assign_cells(sets: DataFrame) -> DataFrame:
    """Return each set's `cell` assignments, its `weight`, and whether it is indexed (`stored`) there or only probes."""
    prefixes = sets.selectExpr(
        "doc_id", "n_indexed", "posexplode(prefix) AS (place, token)"
    )
    prefixes = prefixes.selectExpr("doc_id", "token", "place < n_indexed AS stored")
    leaders = prefixes.groupBy("token").agg(
        F.expr("min(if(stored, doc_id, NULL)) AS leader"), F.expr("count(*) AS n")
    )
    leaders = leaders.filter("n > 1 AND leader IS NOT NULL").drop("n")
    any_stored = F.expr("max(stored) AS stored")
    members = write_and_release_shuffle(
        join_lookup(prefixes, leaders, ["token"], "inner")
        .groupBy("leader", "doc_id")
        .agg(any_stored)
    )

    # Any cell is valid for a leader's group. Two more hops to the smallest leader make near duplicates share a cell.
    parents = members.groupBy("doc_id").agg(F.expr("min(leader) AS home"))
    grandparents = parents.selectExpr("doc_id AS home", "home AS cell")
    cells = join_lookup(parents, grandparents, ["home"]).selectExpr(
        "doc_id AS leader", "cell"
    )
    assignments = (
        join_lookup(members, cells, ["leader"])
        .groupBy("cell", "doc_id")
        .agg(any_stored)
    )
    return assignments.join(
        sets.selectExpr("doc_id", f"n_shared + {SET_WEIGHT} AS weight"), "doc_id"
    )


def _split_cells_into_blocks(
    cells: DataFrame, components: DataFrame, block_weight: int
) -> DataFrame:
    """Hash-partition each cell: `open_blocks` blocks outside its largest component (the core), then the core blocks."""
    labelled = cells.drop("blocks").join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    labelled = write_and_release_shuffle(
        labelled.withColumn("component", F.coalesce("component", "doc_id"))
    )
    weights = labelled.groupBy("cell", "component").agg(F.expr("sum(weight) AS weight"))
    cores = weights.groupBy("cell").agg(
        F.expr("max(struct(weight, component)).component AS core"),
        F.expr(f"ceil((sum(weight) - max(weight)) / {block_weight}) AS open_blocks"),
        F.expr(f"ceil(max(weight) / {block_weight}) AS core_blocks"),
    )
    hash_expr = "xxhash64(doc_id)"
    block_expr = f"if(component = core, open_blocks + pmod({hash_expr}, core_blocks), pmod({hash_expr}, open_blocks))"
    unresolved_cells = join_lookup(
        labelled, cores.filter("open_blocks > 0"), ["cell"], "inner"
    )
    return unresolved_cells.selectExpr(
        "*", f"{block_expr} AS block", "open_blocks + core_blocks AS blocks"
    )


def _build_block_pairs(blocks: DataFrame) -> DataFrame:
    """Build a tile for each ordered (indexed, probe) pair of blocks in a cell, unless both are core blocks."""
    pairs = blocks.selectExpr(
        "*",
        "explode(sequence(0, if(block < open_blocks, blocks, open_blocks) - 1)) AS other",
    )
    key_columns = ("cell", "doc_id")
    indexed = pairs.filter("stored AND block <> other")
    return indexed.selectExpr(
        *key_columns, "block * blocks + other AS tile", "stored", "false AS probing"
    ).union(
        pairs.selectExpr(
            *key_columns,
            "other * blocks + block AS tile",
            "stored AND block = other",
            "true",
        )
    )


def _to_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(1_000_000)


def _compute_shingles(texts: PackedTexts, width: int) -> _Shingles:
    words = split_words(texts)
    word_counts = np.diff(words.bounds)
    counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    doc_idx = segment_ids(counts)
    keys = hash_ngrams(
        words.hashes,
        ranges(words.bounds[:-1], counts),
        np.minimum(word_counts, width)[doc_idx],
    )
    distinct_idx = find_run_offsets(doc_idx, _sort_segments(keys, counts))[:-1]
    return _Shingles(
        keys[distinct_idx], np.bincount(doc_idx[distinct_idx], minlength=len(counts))
    )


def _sort_segments(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    for segment in np.split(values, lengths_to_offsets(lengths)[1:-1]):
        segment.sort()
    return values


def _build_ordered_sets(
    doc_ids: np.ndarray,
    _: PackedTexts,
    shingles: _Shingles,
    counts: np.ndarray,
    threshold: Fraction,
) -> pa.Table:
    """Return each document's shared shingles in global order, or none if it has too few to reach the threshold."""
    sizes = shingles.sizes
    doc_idx = segment_ids(shingles.sizes)

    def min_overlap(ratio: Fraction) -> np.ndarray:
        return -(-sizes * ratio.numerator // ratio.denominator)

    n_shared = np.bincount(doc_idx[counts > 1], minlength=len(sizes))
    n_shared[n_shared < min_overlap(threshold)] = 0
    mask = (counts > 1) & (n_shared > 0)[doc_idx]
    # A token packs log2 of the shingle's frequency into the top four bits, followed by the high bits of its hash.
    freq_bits = np.log2(counts[mask].astype(np.float64)).astype(np.uint64) << np.uint64(
        60
    )
    tokens = _sort_segments(freq_bits | shingles.keys[mask] >> np.uint64(4), n_shared)
    offsets = lengths_to_offsets(n_shared)
    packed = to_binary_array(tokens, offsets)
    all_shared = (n_shared == sizes) & (sizes > 0)
    digests = [
        sha256(value.as_py()).digest() if is_shared else None
        for value, is_shared in zip(packed, all_shared)
    ]
    n_prefix = np.clip(n_shared - min_overlap(threshold) + 1, 0, n_shared)
    return pa.table(
        {
            "doc_id": doc_ids,
            "n_shingles": sizes,
            "n_shared": n_shared,
            "digest": pa.array(digests, pa.binary()),
            "tokens": packed,
            "prefix": to_list_array(
                tokens[ranges(offsets[:-1], n_prefix)].view(np.int64),
                lengths_to_offsets(n_prefix),
            ),
            # Indexing prefix length: in the smaller set of a similar pair, the first common shingle falls within it.
            "n_indexed": n_shared - min_overlap(2 * threshold / (1 + threshold)) + 1,
        }
    )


def _find_similar_in_tile(
    tile: pa.Table, threshold: Fraction
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    packed = PackedTexts.of(tile["tokens"])
    sizes = tile["n_shingles"].to_numpy()
    indexed, probes = (
        np.flatnonzero(tile[column].to_numpy()) for column in ("stored", "probing")
    )
    return find_similar_sets(
        packed.data.view(np.uint64),
        np.diff(packed.bounds) // 8,
        sizes,
        indexed,
        probes,
        threshold,
    )


def _build_star_edges(tile: pa.Table, threshold: Fraction) -> pa.Table:
    doc_ids = tile["doc_id"].to_numpy()
    component_ids = doc_ids.copy()
    for set_idx, probes, _ in _find_similar_in_tile(tile, threshold):
        if (component_ids[probes] != component_ids[set_idx]).any():
            merged_ids = np.append(component_ids[probes], component_ids[set_idx])
            component_ids[np.isin(component_ids, merged_ids)] = merged_ids.min()
    return pa.table({"src": component_ids, "dst": doc_ids}).filter(
        component_ids != doc_ids
    )


def _build_all_edges(tile: pa.Table, threshold: Fraction) -> pa.Table:
    doc_ids = tile["doc_id"].to_numpy()
    sizes = tile["n_shingles"].to_numpy()
    edges = [
        np.stack(np.broadcast_arrays(*matches))
        for matches in _find_similar_in_tile(tile, threshold)
    ]
    left, right, overlaps = np.concatenate([np.zeros((3, 0), np.int64), *edges], axis=1)
    min_ids, max_ids = np.sort([doc_ids[left], doc_ids[right]], axis=0)
    union_sizes = sizes[left] + sizes[right] - overlaps
    return pa.table(
        {
            "class_id": min_ids,
            "other_class_id": max_ids,
            "intersection": overlaps,
            "union": union_sizes,
        }
    )
