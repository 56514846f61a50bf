"""Tests for the prefix-tree Jaccard similarity join against a brute-force reference."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations, permutations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flightstar.llm import counting, jobs
from flightstar.llm.jaccard import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from flightstar.llm.prefix_tree import find_similar_sets
from tests.compare import assert_same_table, to_sorted_tuples
from tests.llm.corpora import (
    make_documents,
    apply_random_edits,
    run_reference_sql,
    words,
)

# Fits about four sets per block.
SMALL_BLOCK_SIZE = 4500


def get_shingles(text):
    tokens = (text or "").encode().lower().split()
    return frozenset(
        tuple(tokens[start : start + 5])
        for start in range(max(len(tokens) - 4, bool(tokens)))
    )


@pytest.fixture(scope="module")
def corpus():
    """Build near duplicates above and below the threshold, a chain of edits, a shared passage and edge-case texts."""
    rng = random.Random(5)
    base = words(rng, 90)
    passage = words(rng, 60)
    boundary_doc = words(rng, 8)
    chain = [words(rng, 60)]
    for _ in range(10):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    word_lists = [
        apply_random_edits(rng, base, rng.choice([0, 1, 1, 2, 3, 4, 6]))
        for _ in range(60)
    ]
    word_lists += [
        *chain,
        *(passage + words(rng, suffix_len) for suffix_len in range(4, 24)),
        boundary_doc,
        boundary_doc[:7],
        boundary_doc[:5],
    ]
    word_lists += [
        long_doc := words(rng, 30_000),
        apply_random_edits(rng, long_doc, 40),
        ["so"] * 5,
        ["so"] * 50,
    ]
    texts = [
        *map(" ".join, word_lists),
        None,
        None,
        "",
        "",
        " \t",
        "One two",
        "one\x0btwo\n",
        "É",
        "é",
        "one\xa0two",
    ]
    return dict(zip(rng.sample(range(-500, 500), len(texts)), texts))


def links_of(sets):
    pair_sizes = (
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(sorted(sets), 2)
    )
    return [
        (a, b, overlap, union)
        for a, b, overlap, union in pair_sizes
        if overlap and 4 * overlap >= 3 * union
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=1, max_size=9),
    st.integers(1, 8),
)
def test_prefix_tree_matches_brute_force(sets, threshold_eighths):
    sizes = np.array([len(token_set) for token_set in sets])
    set_ids = np.arange(len(sets))
    tokens = np.array([token for token_set in sets for token in sorted(token_set)])
    matches = find_similar_sets(
        tokens, sizes, sizes, set_ids, set_ids, Fraction(threshold_eighths, 8)
    )
    assert sorted(
        (probe_id, *hit)
        for probe_id, match_ids, overlaps in matches
        for hit in zip(match_ids, overlaps)
    ) == [
        (a, b, len(sets[a] & sets[b]))
        for a, b in permutations(set_ids, 2)
        if 8 * len(sets[a] & sets[b]) >= threshold_eighths * len(sets[a] | sets[b])
    ]


def test_near_duplicates_job_matches_reference_sql(spark, medium_dir):
    expected = run_reference_sql(medium_dir, "near_duplicates", "documents")
    assert_same_table(jobs.near_duplicates(spark, medium_dir), expected)


def test_groups_match_brute_force_with_small_blocks(spark, corpus, monkeypatch):
    monkeypatch.setattr(counting, "SHARD_BYTES", 100_000)
    monkeypatch.setattr(counting, "KEYS_PER_COUNTER", 20_000)
    sets = {doc_id: get_shingles(text) for doc_id, text in corpus.items()}
    component_ids = {doc_id: doc_id for doc_id in sets}
    for a, b, _, _ in links_of(sets):
        merged_ids = {component_ids[a], component_ids[b]}
        component_ids = {
            doc_id: min(merged_ids) if label in merged_ids else label
            for doc_id, label in component_ids.items()
        }
    groups = find_near_duplicate_groups(
        make_documents(spark, corpus.items()), block_weight=SMALL_BLOCK_SIZE
    )
    assert to_sorted_tuples(groups) == [
        (doc_id, len(sets[doc_id]), component_ids[doc_id]) for doc_id in sorted(sets)
    ]


def test_finds_all_similar_pairs_of_distinct_sets(spark, corpus):
    sets = {doc_id: get_shingles(text) for doc_id, text in corpus.items()}
    class_ids = {
        a: min(b for b in sets if sets[a] == sets[b]) if sets[a] else a for a in sets
    }
    pairs, members = find_similar_pairs(
        make_documents(spark, corpus.items()), block_weight=2 * SMALL_BLOCK_SIZE
    )
    assert to_sorted_tuples(members, "doc_id", "class_id") == sorted(class_ids.items())
    assert to_sorted_tuples(pairs) == links_of(
        {doc_id: sets[doc_id] for doc_id in class_ids.values()}
    )


def test_keeps_one_document_per_group_and_preserves_columns(spark):
    rows = [
        (None, "a b"),
        (1, "a b"),
        (1, "a b"),
        (2, "A  B"),
        (3, ""),
        (4, ""),
        (5, None),
        (5, "c"),
    ]
    deduplicated = drop_near_duplicates(
        make_documents(spark, rows, "component_id", "shard", "place")
    )
    assert to_sorted_tuples(deduplicated) == [
        (*row, "mine", "mine", "mine")
        for row in [(1, "a b"), (3, ""), (4, ""), (5, "c")]
    ]
