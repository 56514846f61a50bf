"""Test suffix-array deduplication against a brute-force reference."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flightstar.llm import counting, jobs
from flightstar.llm.repeats import find_maximal_repeats, remove_repeats
from flightstar.llm.suffix_array import SuffixArray
from tests.compare import to_sorted_tuples
from tests.llm.corpora import (
    make_documents,
    apply_random_edits,
    read_document_texts,
    words,
)


def remove_repeats_brute_force(texts, min_bytes):
    """Return the ID, removed spans and remaining bytes for each document."""
    seen, results = set(), []
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_bytes + 1):
            if data[start : start + min_bytes] in seen:
                removal_mask[start : start + min_bytes] = b"x" * min_bytes
            seen.add(data[start : start + min_bytes])
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results.append(
            (
                doc_id,
                [match.span() for match in re.finditer(b"x+", removal_mask)],
                kept_bytes,
            )
        )
    return results


def group_occurrences(occurrences):
    groups = defaultdict(set)
    for first_doc_id, first_start, length, doc_id, start in occurrences:
        groups[first_doc_id, first_start, length].add((doc_id, start))
    return groups


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.text("ab\0", min_size=3, max_size=9).map(str.encode), min_size=2, max_size=6
    )
)
def test_suffix_array_reports_exactly_the_maximal_repeats_with_all_occurrences(texts):
    texts = [*texts, b"another piece"]
    substring_index = defaultdict(set)
    for doc_id, text in enumerate(texts):
        for start in range(len(text)):
            for end in range(start + 3, len(text) + 1):
                substring_index[text[start:end]].add((doc_id, start))

    def differ_at_offset(occurrences, offset):
        return (
            len(
                {
                    (
                        texts[doc][pos + offset]
                        if 0 <= pos + offset < len(texts[doc])
                        else (doc,)
                    )
                    for doc, pos in occurrences
                }
            )
            > 1
        )

    expected = {
        (*min(occurrences), len(text)): occurrences
        for text, occurrences in substring_index.items()
        if differ_at_offset(occurrences, -1)
        and differ_at_offset(occurrences, len(text))
    }
    zeros = [0] * len(texts)
    pieces = pa.table(
        {"key": zeros, "bytes": texts, "doc_id": range(len(texts)), "start": zeros}
    )
    assert (
        group_occurrences(
            zip(*SuffixArray(pieces, 3).all_occurrences().to_pydict().values())
        )
        == expected
    )


def test_repeated_bytes_matches_brute_force(spark, small_dir):
    texts = read_document_texts(small_dir)
    expected = [
        (
            doc_id,
            size := len(texts[doc_id].encode()),
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, spans, kept_bytes in remove_repeats_brute_force(texts, 100)
    ]
    assert to_sorted_tuples(jobs.repeated_bytes(spark, small_dir)) == expected


@pytest.mark.parametrize(("min_bytes", "crowd"), [(100, 4096), (100, 2), (12, 3)])
def test_matches_brute_force_with_hot_keys_shards_and_edge_case_texts(
    spark, monkeypatch, min_bytes, crowd
):
    monkeypatch.setattr(counting, "SHARD_BYTES", 20_000)
    monkeypatch.setattr(counting, "KEYS_PER_COUNTER", 1000)
    rng = random.Random(min_bytes)
    base_words = words(rng, 80)
    line = " ".join(words(rng, 30))
    long_text = " ".join(words(rng, 10_000))
    texts = [
        None,
        "",
        "x" * 99,
        "x" * 99,
        "y" * 100,
        "z" * 101,
        "\0" * 400,
        "ab" * 300,
        "é漢🙂" * 60,
        long_text,
        long_text[7:],
    ]
    texts += [
        " ".join(apply_random_edits(rng, base_words, edits))
        for edits in [0, 0, 0, 1, 1, 2, 3, 5] * 3
    ]
    texts += [f"{rng.random()}{line[:size]}{rng.random()}" for size in range(85, 125)]
    texts += ["".join(rng.choices("ab", [20, 1], k=500)) for _ in range(6)]
    texts += [line[100:160], line[160:], line[100:]]
    corpus = dict(zip(rng.sample(range(-(2**62), 2**62 - 1), len(texts)), texts))
    result_df = remove_repeats(make_documents(spark, corpus.items()), min_bytes, crowd)
    assert to_sorted_tuples(
        result_df, "doc_id", "removed", "kept"
    ) == remove_repeats_brute_force(corpus, min_bytes)


def test_groups_all_occurrences_of_a_passage_as_one_full_length_repeat(spark):
    short_text, long_text = (
        " ".join(words(random.Random(size), size))[:size] for size in (100, 2000)
    )
    rows = [
        (n, f"{str(n) * n}{short_text if n < 5 else long_text}{n}") for n in range(1, 8)
    ]
    assert group_occurrences(
        find_maximal_repeats(
            make_documents(spark, [*rows, (8, f"{long_text}|{long_text}")])
        ).collect()
    ) == {
        (1, 1, 100): {(1, 1), (2, 2), (3, 3), (4, 4)},
        (5, 5, 2000): {(5, 5), (6, 6), (7, 7), (8, 0), (8, 2001)},
    }


def test_reports_all_duplicates_for_hot_keys(spark):
    text = " ".join(words(random.Random(1), 60))
    repeats_df = find_maximal_repeats(
        make_documents(spark, [(n, text) for n in range(5)]), crowd=2
    )
    assert group_occurrences(repeats_df.collect()) == {
        (0, 0, len(text)): {(n, 0) for n in range(5)}
    }


def test_handles_duplicate_rows_null_ids_column_name_collisions_and_split_characters(
    spark,
):
    shared_text = " ".join(words(random.Random(2), 30))
    rows = [
        (None, shared_text),
        (1, f"{shared_text}é"),
        (1, f"{shared_text}é"),
        (1, None),
        (2, f"<{shared_text}è>"),
        (3, None),
    ]
    result_df = remove_repeats(
        make_documents(spark, rows, "work", "place", "KEPT", "start")
    )
    assert to_sorted_tuples(
        result_df, "doc_id", "kept", "kept_text", "work", "place"
    ) == [
        (1, f"{shared_text}é".encode(), f"{shared_text}é", "mine", "mine"),
        (2, b"<\xa8>", "<>", "mine", "mine"),
        (3, b"", None, "mine", "mine"),
    ]
