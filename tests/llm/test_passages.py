"""Test chaining and alignment against brute force, and passage removal on synthetic duplicates."""

from __future__ import annotations

import random
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flightstar.llm import hashing, jobs, passages, screening, seeding
from flightstar.llm.chaining import (
    GAP_COST,
    Match,
    align_chain,
    edit_distance,
    find_chains,
)
from flightstar.llm.passages import remove_passages
from tests.compare import to_sorted_tuples
from tests.llm.corpora import (
    make_documents,
    apply_random_edits,
    read_document_texts,
    words,
)

MATCH_STRATEGY = st.builds(
    Match, st.integers(0, 80), st.integers(0, 80), st.integers(1, 9)
)


def levenshtein(first, second):
    row = list(range(len(second) + 1))
    for word in first:
        prev_row, row = row, [row[0] + 1]
        for i, other_word in enumerate(second):
            row.append(
                min(
                    row[-1] + 1, prev_row[i + 1] + 1, prev_row[i] + (word != other_word)
                )
            )
    return row[-1]


def compute_gaps(match, next_match):
    return (
        next_match.word - match.word - match.length,
        next_match.source_word - match.source_word - match.length,
    )


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(MATCH_STRATEGY, min_size=1, max_size=14, unique=True))
def test_first_chain_is_optimal_and_each_match_is_in_one_chain(matches):
    best_scores = {}
    for match in sorted(matches):
        predecessor_scores = (
            best_scores[prev] - GAP_COST * sum(compute_gaps(prev, match))
            for prev in best_scores
            if min(compute_gaps(prev, match)) >= 0
        )
        best_scores[match] = match.length + max([0, *predecessor_scores])
    chains = find_chains(matches)
    score = sum(match.length for match in chains[0]) - GAP_COST * sum(
        sum(compute_gaps(*pair)) for pair in pairwise(chains[0])
    )
    assert score == pytest.approx(max(best_scores.values()))
    assert sorted(match for chain in chains for match in chain) == sorted(matches)
    assert all(
        min(compute_gaps(*pair)) >= 0 for chain in chains for pair in pairwise(chain)
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.integers(0, 3), max_size=12),
    st.lists(st.integers(0, 3), max_size=12),
    st.integers(0, 12),
)
def test_edit_distance_matches_levenshtein_up_to_limit(first, second, limit):
    assert edit_distance(first, second, 12) == levenshtein(first, second)
    assert edit_distance(first, second, limit) == min(
        levenshtein(first, second), limit + 1
    )


def test_removes_near_duplicate_passages_and_preserves_other_text(spark):
    rng = random.Random(3)
    passage, self_repeat, composite, long_passage = (
        words(rng, count) for count in (150, 60, 54, 40_000)
    )
    inserts = {
        0: passage,
        **{
            edits: [
                *passage[:12],
                *apply_random_edits(rng, passage[12:-12], edits),
                *passage[-12:],
            ]
            for edits in range(1, 9)
        },
        10: [word.upper() for word in passage[20:70]],
        11: passage[20:69],
        12: rng.sample(passage, len(passage)),
        13: [*self_repeat, "|", *self_repeat],
        14: [*passage[:60], *words(rng, 30), *passage[90:]],
        15: long_passage,
        16: [
            *long_passage[:12],
            *apply_random_edits(rng, long_passage[12:-12], 300),
            *long_passage[-12:],
        ],
        **{17 + i: composite[18 * i : 18 * i + 18] for i in range(3)},
        20: composite,
        21: composite,
    }
    texts = {
        doc_id: " ".join([*words(rng, 40), *insert, *words(rng, 40)])
        for doc_id, insert in inserts.items()
    }
    rows_by_id = {
        row.doc_id: row
        for row in remove_passages(make_documents(spark, texts.items())).collect()
    }

    def get_removed(doc_id):
        return [
            (span.source_id, texts[doc_id][span.start : span.end].split())
            for span in rows_by_id[doc_id].passages
        ]

    assert all(
        get_removed(doc_id) == [(0, inserts[doc_id])] for doc_id in (*range(1, 9), 10)
    )
    assert all(
        rows_by_id[doc_id].kept_text == texts[doc_id]
        for doc_id in (0, 11, 12, 15, 17, 18, 19, 20)
    )
    assert get_removed(21) == [(20, composite)]
    assert (get_removed(13), get_removed(14), get_removed(16)) == (
        [(13, self_repeat)],
        [(0, passage[:60]), (0, passage[90:])],
        [(15, inserts[16])],
    )
    for doc_id in range(1, 9):
        [span] = rows_by_id[doc_id].passages
        assert texts[0][span.source_start : span.source_end].split() == passage
        assert (
            span.edits == levenshtein(inserts[doc_id], passage)
            and len(rows_by_id[doc_id].kept_text.split()) == 80
        )


def test_repeated_passages_finds_all_exact_duplicates_and_preserves_unique_documents(
    spark, medium_dir
):
    def find_docs_with_repeats(length):
        seen, doc_ids = set(), set()
        for doc_id, text in sorted(read_document_texts(medium_dir).items()):
            tokens = text.encode().lower().split()
            for window in zip(*(tokens[start:] for start in range(length))):
                if hash(window) in seen:
                    doc_ids.add(doc_id)
                seen.add(hash(window))
        return doc_ids

    modified_ids = {
        doc_id
        for (doc_id,) in to_sorted_tuples(
            jobs.repeated_passages(spark, medium_dir).filter("n_removed > 0"), "doc_id"
        )
    }
    assert find_docs_with_repeats(50) <= modified_ids <= find_docs_with_repeats(12)


def test_removes_exact_repeat_even_if_its_fragments_occur_earlier(spark):
    rng = random.Random(5)
    passage = words(rng, 70)
    fragments = [
        *(passage[start : start + 30] for start in range(0, 41, 5)),
        ["to"] * 23,
        ["to"] * 30,
    ]
    inserts = [*fragments, passage, ["to"] * 50, passage, ["to"] * 50]
    texts = [
        " ".join([*words(rng, 20), *insert, *words(rng, 20)]) for insert in inserts
    ]
    rows = remove_passages(make_documents(spark, enumerate(texts))).collect()
    removed = {
        (row.doc_id, span.source_id, row.text[span.start : span.end])
        for row in rows
        for span in row.passages
    }
    assert removed == {
        (source_id + 2, source_id, " ".join(inserts[source_id]))
        for source_id in (len(fragments), len(fragments) + 1)
    }


@pytest.mark.parametrize("margin", [2, 64])
def test_fully_removes_passages_with_long_and_multibyte_words(
    spark, monkeypatch, margin
):
    monkeypatch.setattr("flightstar.llm.passages.MARGIN_WORDS", margin, raising=False)
    rng = random.Random(6)
    # Synthetic repetitive text, plus a near-duplicate with seed matches only in the middle, far from either end.
    runs = [
        ["retionly"] * 308,
        ["thtionshon,"] * 474,
        ["παράδειγμα", "повторение"] * 90,
        ["повторение"] * 50,
    ]
    original = [f"ж{word}" for word in words(rng, 805)]
    near_duplicate = [
        word if 380 < i < 420 or i % 6 != 3 else "ю" for i, word in enumerate(original)
    ]
    texts = [
        [*words(rng, 30), *insert, *words(rng, 30)]
        for insert in (*runs, original, near_duplicate)
    ]

    seen, expected = set(), []
    for text in texts:
        repeated_positions = set()
        for start in range(len(text) - 49):
            if (window := tuple(text[start : start + 50])) in seen:
                repeated_positions.update(range(start, start + 50))
            seen.add(window)
        expected.append(
            [word for i, word in enumerate(text) if i not in repeated_positions]
        )
    expected[-1] = texts[-1][:30] + texts[-1][-30:]
    result_df = remove_passages(
        make_documents(spark, enumerate(map(" ".join, texts))), seed_words=6
    )
    assert [
        kept_text.split()
        for _, kept_text in to_sorted_tuples(result_df, "doc_id", "kept_text")
    ] == expected


def test_removes_short_passages_regardless_of_edit_positions(spark):
    rng = random.Random(7)
    cases = [
        (60, range(24, 60, 6)),
        (60, range(3, 60, 6)),
        (54, range(4, 54, 5)),
        (50, range(3, 13)),
        (50, [1, 48]),
    ]
    cases += [
        (length, rng.sample(range(1, length - 1), length // 5))
        for length in range(50, 81)
    ]
    texts = []
    for length, edit_positions in cases:
        original = words(rng, length)
        near_duplicate = [
            word + "x" if i in edit_positions else word
            for i, word in enumerate(original)
        ]
        texts += [
            " ".join([*words(rng, 30), *insert, *words(rng, 30)])
            for insert in (original, near_duplicate)
        ]
    for row in remove_passages(make_documents(spark, enumerate(texts))).collect():
        assert bool(row.passages) == bool(row.doc_id % 2)
        kept_words = row.kept_text.split()
        input_words = row.text.split()
        assert (kept_words[:30], kept_words[-30:]) == (
            input_words[:30],
            input_words[-30:],
        )
        for span in row.passages:
            removed_text = row.text[span.start : span.end]
            source_text = texts[span.source_id][span.source_start : span.source_end]
            assert len(removed_text.split()) == span.n_words >= 50
            assert (
                levenshtein(removed_text.split(), source_text.split())
                == span.edits
                <= span.n_words / 5
            )


def test_remove_passages_handles_edge_case_rows_and_column_name_collisions(spark):
    shared_text = " ".join(f"é{word}" for word in words(random.Random(4), 70))
    rows = [
        (None, shared_text),
        (1, shared_text),
        (1, shared_text),
        (1, "less"),
        (2, shared_text),
        (3, None),
        (4, ""),
        (5, " \n"),
    ]
    result_df = remove_passages(
        make_documents(spark, rows, "work", "passages", "source_id")
    )
    assert to_sorted_tuples(
        result_df.selectExpr("doc_id", "size(passages)", "kept_text", "work")
    ) == [
        (1, 0, shared_text, "mine"),
        (2, 1, "", "mine"),
        (3, 0, None, "mine"),
        (4, 0, "", "mine"),
        (5, 0, " \n", "mine"),
    ]


@pytest.mark.parametrize("vocabulary", [3, 12, 1000])
def test_early_termination_of_extension_does_not_change_alignments(
    monkeypatch, vocabulary
):
    rng = random.Random(vocabulary)

    def add_noise(original):
        edit_rate = rng.random()
        replacements = (
            [rng.randrange(vocabulary) for _ in range(rng.randrange(3))]
            for _ in original
        )
        return [
            new
            for old, replacement in zip(original, replacements)
            for new in (replacement if rng.random() < edit_rate else [old])
        ]

    cases = []
    for _ in range(1500):
        left, right = (
            rng.choices(range(vocabulary), k=rng.randrange(50)) for _ in range(2)
        )
        source_left = add_noise(left)
        cases.append(
            (
                [Match(len(left), len(source_left), 1)],
                [*left, -1, *right],
                [*source_left, -1, *add_noise(right)],
            )
        )
    early_exit_alignments = [align_chain(*case, max_gap_edits=0) for case in cases]
    monkeypatch.setattr("flightstar.llm.chaining._may_recover", lambda *_: True)
    assert early_exit_alignments == [
        align_chain(*case, max_gap_edits=0) for case in cases
    ]


def test_bucketing_and_batching_preserve_results_and_intermediates_are_cleaned_up(
    spark, monkeypatch
):
    rng = random.Random(8)
    shared_passages = [words(rng, 60) for _ in range(4)]
    texts = [
        [
            *words(rng, 9),
            *apply_random_edits(rng, rng.choice(shared_passages), 3),
            *rng.choice(shared_passages),
        ]
        for _ in range(30)
    ]
    docs_df = make_documents(spark, enumerate(map(" ".join, texts), start=-9))
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_dirs = set(checkpoint_dir.glob("scratch-*"))
    expected = to_sorted_tuples(
        remove_passages(docs_df), "doc_id", "kept_text", "passages"
    )
    # Only two scratch datasets remain: the passages and the sources whose full text is needed.
    assert len(set(checkpoint_dir.glob("scratch-*")) - existing_dirs) == 2

    original_align = passages._align_in_waves
    monkeypatch.setattr(seeding, "PIECES_PER_BUCKET", 64)
    monkeypatch.setattr(seeding, "PIECES_PER_RANGE", 50)
    monkeypatch.setattr(
        passages,
        "_align_in_waves",
        lambda *args: original_align(
            *args[:3], passages._total_text_bytes(args[2]) // 3
        ),
    )
    assert (
        to_sorted_tuples(remove_passages(docs_df), "doc_id", "kept_text", "passages")
        == expected
    )


def run_alignment(cases, margin):
    """Return each text's passages and unfinished sources, seeded by all 4-grams shared with its source or itself."""
    documents = []
    for text, other_text in cases:
        source, first_positions = other_text or text, {}
        for pos in range(len(source) - 3):
            first_positions.setdefault(tuple(source[pos : pos + 4]), pos)
        candidates = (
            (pos, first_positions.get(tuple(text[pos : pos + 4])))
            for pos in range(len(text) - 3)
        )
        matches = [
            (pos, source_pos, 4)
            for pos, source_pos in candidates
            if source_pos is not None and (other_text or source_pos < pos)
        ]
        start, end = (
            max(min(match[1] for match in matches) - margin, 0),
            max(match[1] for match in matches) + 4 + margin,
        )
        excerpt = {
            "source_id": 0 if other_text else 1,
            "matches": np.array(matches, np.int32).ravel(),
            "excerpt_word": np.int32(start),
            "excerpt_start": sum(len(word) + 1 for word in source[:start]),
            "goes_on": end < len(source),
            "text": " ".join(source[start:end]),
        }
        documents.append({"text": " ".join(text), "doc_id": 1, "excerpts": [excerpt]})
    return list(
        passages._align_documents(
            passages._PassageCriteria(50, 0.8, 4), pa.array(documents)
        )
    )


def test_skips_alignment_for_phrases_outside_any_passage(monkeypatch):
    rng, chain_calls = random.Random(9), []
    monkeypatch.setattr(
        passages,
        "find_chains",
        lambda matches, **kwargs: chain_calls.append(matches)
        or find_chains(matches, **kwargs),
    )
    phrases = [words(rng, length) for length in (4, 20, 35, 49, 50)]
    cases = [
        [[*words(rng, 30), *phrase, *words(rng, 30)] for _ in range(2)]
        for phrase in phrases
    ]
    assert [len(spans) for spans, _ in run_alignment(cases, 64)] == [0, 0, 0, 0, 1]
    assert chain_calls == [[Match(30, 30, 50)]]


@pytest.mark.parametrize("vocabulary", [4, 12, 1000])
def test_screening_does_not_change_passages(monkeypatch, vocabulary):
    rng = random.Random(vocabulary)

    def sample_words(limit):
        return [f"w{rng.randrange(vocabulary)}" for _ in range(rng.randrange(limit))]

    def add_noise(original):
        edit_rate = rng.random() / 2
        return [
            new
            for old in original
            for new in (sample_words(3) if rng.random() < edit_rate else [old])
        ]

    def bypass_screening(pairs, pair_indices, *_):
        return *np.full((2, len(pair_indices)), screening.UNBOUNDED), np.ones(
            len(pair_indices), bool
        )

    cases = []
    for i in range(240):
        left, right = sample_words(60), sample_words(60)
        source = [*sample_words(40), *left, *"abcd", *right, *sample_words(3)]
        text = [
            *sample_words(3),
            *add_noise(left),
            *"abcd",
            *add_noise(right),
            *sample_words(40),
        ]
        cases.append((text, source) if i % 4 else (source + text, None))
    full_results = run_alignment(cases, 1000)
    excerpt_results = run_alignment(cases, 20)
    monkeypatch.setattr(screening, "_prospects", bypass_screening)
    assert full_results == run_alignment(cases, 1000)
    assert all(
        unfinished or actual == expected
        for (actual, unfinished), (expected, _) in zip(excerpt_results, full_results)
    )
    assert 40 < sum(bool(spans) for spans, _ in full_results) < 200


def test_screens_out_common_phrases_without_diagonal_extension(monkeypatch):
    rng = random.Random(10)
    extensions = []
    original_reach = screening._reach

    def spy_on_reach(*args):
        extensions.extend((result := original_reach(*args)).extension)
        return result

    monkeypatch.setattr(screening, "_reach", spy_on_reach)
    phrases = [words(rng, length) for length in range(4, 30)]
    cases = [
        [[*words(rng, 70), *phrase, *words(rng, 70)] for _ in range(2)]
        for phrase in phrases
    ]
    assert run_alignment(cases, 64) == [([], [])] * len(cases)
    assert extensions == []


def test_self_repeating_text_is_aligned_once():
    rng = random.Random(11)
    [(spans, unfinished)] = run_alignment(
        [([*words(rng, 9), *words(rng, 10) * 40], None)], 64
    )
    assert ([span.n_words for span in spans], unfinished) == ([390], [])


def test_self_repeat_bound_does_not_change_passages(monkeypatch):
    rng = random.Random(12)
    # Synthetic text made of runs that each repeat a single word.
    runs_per_doc = (
        [[f"w{rng.randrange(9)}"] * rng.randrange(5, 56) for _ in range(5)]
        for _ in range(60)
    )
    cases = [(sum(runs, []), None) for runs in runs_per_doc]
    bounded_results = run_alignment(cases, 1000)
    monkeypatch.setattr(
        screening,
        "_own_repeat_ends",
        lambda text, *_: np.full(len(text), screening.UNBOUNDED),
    )
    assert bounded_results == run_alignment(cases, 1000)
    assert 0 < sum(bool(spans) for spans, _ in bounded_results) < len(cases)


def test_seeding_packs_pieces_into_one_row_per_document(spark, monkeypatch):
    rng = random.Random(13)
    original = words(rng, 200)
    docs_df = make_documents(
        spark,
        enumerate(" ".join(apply_random_edits(rng, original, 8)) for _ in range(3)),
    )
    monkeypatch.setattr(seeding, "_match_with_firsts", lambda pieces_df, *_: pieces_df)
    assert to_sorted_tuples(
        seeding.find_matches(docs_df, 4, 50, 0.8, 64), "doc_id"
    ) == [(0,), (1,), (2,)]


def test_hash_windows_matches_hash_ngrams():
    hashes = hashing.mix64(np.arange(300, dtype=np.uint64) % 7)
    starts = np.arange(251)
    for lengths in (1, 4, 50, starts % 50 + 1):
        assert (
            hashing.hash_windows(hashes, starts, lengths)
            == hashing.hash_ngrams(hashes, starts, lengths)
        ).all()
