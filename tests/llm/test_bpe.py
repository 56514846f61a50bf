"""Tests for BPE encoding against tiktoken and for the encode/decode round trip."""

from __future__ import annotations

import base64
import hashlib
import os
import random
from itertools import accumulate, pairwise
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken

from flightstar.llm import jobs
from flightstar.llm.bpe import (
    SPLIT_PATTERN,
    _Encoder,
    decode,
    encode,
    encode_and_decode,
)
from tests.builders import make_dataframe
from tests.compare import to_sorted_tuples
from tests.llm.corpora import make_documents, read_document_texts

# Synthetic inputs covering whitespace variants, contractions and multi-token characters.
WHITESPACE_CHARS = "  \t\n\r\x0b\x1c\x85\xa0\u1680\u2003\u2028\u205f\u3000\u200b"
TEXT_FRAGMENTS = [
    *WHITESPACE_CHARS,
    *"\0aàs…1٣'!漢🙂ᚠ",
    "'ll",
    "'S",
    " the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def oracle():
    lines = Path(os.environ["TOKENIZER_DIR"], jobs.RANK_FILE).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def tokenizer():
    return jobs.load_corpus_tokenizer()


def test_token_digests_match_tiktoken(spark, small_dir, oracle):
    def compute_digests(text):
        ids = oracle.encode_ordinary(text)
        return len(ids), *(
            hashlib.sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, ids)), text)
        )

    expected = [
        (doc_id, *compute_digests(text))
        for doc_id, text in sorted(read_document_texts(small_dir).items())
    ]
    assert to_sorted_tuples(jobs.token_digests(spark, small_dir)) == expected


def test_edge_case_texts_round_trip_and_match_tiktoken_ids_and_offsets(
    spark, oracle, tokenizer
):
    rng = random.Random(6)
    texts = [
        None,
        "",
        " ",
        "a" * 5000,
        " " * 999,
        "word, " * 20_000,
        "".join(map(chr, range(0xD800))),
    ]
    texts += [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(30))) for _ in range(1500)
    ]
    docs = make_documents(
        spark, [(None, text) for text in texts], "token_ids", "decoded", "other"
    )
    rows = decode(encode(docs, tokenizer), tokenizer).toArrow().to_pylist()
    assert [row["text"] for row in rows] == texts and rows[0]["other"] == "mine"
    for row in rows:
        text = row["text"] or ""
        assert (
            row["token_ids"] == oracle.encode_ordinary(text)
            and row["decoded_text"] == text
        )
        byte_to_char = [
            index for index, character in enumerate(text) for _ in character.encode()
        ]
        byte_offsets = accumulate(
            map(len, oracle.decode_tokens_bytes(row["token_ids"])), initial=0
        )
        expected = [
            (byte_to_char[start], byte_to_char[end - 1] + 1)
            for start, end in pairwise(byte_offsets)
        ]
        assert list(zip(row["token_starts"], row["token_ends"])) == expected


def test_incomplete_characters_and_unknown_ids_are_replaced(spark, oracle, tokenizer):
    ids = oracle.encode_ordinary("aᚠ")
    replacement_char = "\N{REPLACEMENT CHARACTER}"
    df = make_dataframe(
        spark, [(ids[:-1],), ([None, -5, 10**6],), (None,)], {"token_ids": "array<int>"}
    )
    assert to_sorted_tuples(decode(df, tokenizer), "decoded", "decoded_text") == [
        (b"", ""),
        (oracle.decode_bytes(ids[:-1]), f"a{replacement_char}"),
        (3 * replacement_char.encode(), 3 * replacement_char),
    ]


def test_handles_batch_of_only_null_and_empty_texts(spark, tokenizer):
    encoded = encode(make_documents(spark, [(1, None), (2, "")]), tokenizer)
    assert (
        to_sorted_tuples(decode(encoded, tokenizer), "token_ids", "decoded")
        == [([], b"")] * 2
    )


def test_round_trip_preserves_edge_case_and_duplicate_rows(spark, oracle, tokenizer):
    texts = [None, "", "same", "same", "".join(TEXT_FRAGMENTS), "wörd, " * 20_000]
    docs = make_documents(
        spark, [(None, text) for text in texts], "token_ids", "decoded", "other"
    )
    rows = (
        encode_and_decode(docs, tokenizer)
        .select("token_ids", "decoded", "other")
        .collect()
    )
    assert rows == [
        (oracle.encode_ordinary(text or ""), (text or "").encode(), "mine")
        for text in texts
    ]


@pytest.mark.parametrize("remembered_bytes", [0, 300, 1 << 20])
def test_word_cache_is_bounded_and_does_not_change_tokens(
    oracle, tokenizer, remembered_bytes
):
    rng = random.Random(12)
    encoder = _Encoder(tokenizer.to_str(), remembered_bytes)
    fragments = [*TEXT_FRAGMENTS, *"@AZ[`z{", "'r", "e"]
    for batch_size in (200, 1, 0, 500, 200):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(30)))
            for _ in range(batch_size)
        ]
        assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == list(
            map(oracle.encode_ordinary, texts)
        )
        assert sum(map(len, encoder.known_words.to_pylist())) <= remembered_bytes


def test_encode_omits_offsets_when_disabled(spark, oracle, tokenizer):
    encoded = encode(
        make_documents(spark, [(1, "two words")]), tokenizer, offsets=False
    )
    assert to_sorted_tuples(encoded) == [
        (1, "two words", oracle.encode_ordinary("two words"))
    ]
