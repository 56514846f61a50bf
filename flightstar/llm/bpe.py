"""Byte-level BPE encoding and decoding with the `tokenizers` library, over Arrow batches."""

from __future__ import annotations

import base64
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from flightstar.llm.arrays import (
    PackedTexts,
    to_binary_array,
    lengths_to_offsets,
    to_list_array,
)
from flightstar.llm.frames import BatchFunction, add_arrow_columns, to_valid_utf8

# Pre-tokenization pattern used to train GPT-2-style byte-level vocabularies. Each match is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)
_REPLACEMENT_CHAR_BYTES = "\N{REPLACEMENT CHARACTER}".encode()
_SLICE_BYTES = 4 << 20
_WORDS_PER_CALL = 512
# Size limit of the per-task word-to-tokens cache. It keeps the first words seen, which include the frequent ones.
_MAX_CACHE_BYTES = 4 << 20


def bytes_to_unicode() -> list[str]:
    """Map each byte to a visible character: its Latin-1 character if visible, otherwise one from U+0100 upward."""
    fallback_code_points = iter(range(0x100, 0x200))
    return [
        chr(
            byte
            if chr(byte).isprintable() and byte != 0x20
            else next(fallback_code_points)
        )
        for byte in range(0x100)
    ]


def load_tiktoken_ranks(path: str) -> Tokenizer:
    """Build a `tiktoken`-compatible tokenizer from a local rank file with a base64 token and its rank on each line.

    Rank files don't list merges, so they are inferred: two tokens merge if their concatenation is also a token, and
    lower ranks merge first.
    """
    byte_to_char = bytes_to_unicode()
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    ranks = {
        "".join(byte_to_char[byte] for byte in base64.b64decode(token)): int(rank)
        for token, rank in lines
    }
    candidate_merges = (
        (token[:i], token[i:])
        for token in sorted(ranks, key=ranks.get)
        for i in range(1, len(token))
    )
    merges = [
        (left, right)
        for left, right in candidate_merges
        if left in ranks and right in ranks
    ]
    tokenizer = Tokenizer(models.BPE(ranks, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [
            pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated"),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
        ]
    )
    return tokenizer


def encode(docs_df: DataFrame, tokenizer: Tokenizer, offsets: bool = True) -> DataFrame:
    """Tokenize the full `text` column into `token_ids` and, if `offsets` is set, add each token's character span.

    The tokenizer must come from `load_tiktoken_ranks`. Spans run from `token_starts` to `token_ends`. If a character is
    split across tokens, each of their spans includes it. Null or empty text yields no tokens. All rows are preserved,
    including duplicates, and existing columns with the output names are overwritten.
    """
    if offsets:
        return _with_tokens(
            docs_df,
            tokenizer,
            ["token_starts array<int>", "token_ends array<int>"],
            _compute_character_offsets,
        )
    return _with_tokens(docs_df, tokenizer, [], lambda tokens, ids: [])


def decode(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode `token_ids` into a binary `decoded` column and a string `decoded_text` column.

    Token bytes are concatenated before UTF-8 decoding, so characters split across tokens are restored. Incomplete
    characters (e.g. at the edge of a token window) and null or unknown ids become U+FFFD in the text. A null list is
    treated as empty. All rows are preserved, and existing columns with the output names are overwritten.
    """
    broadcast_tokens = df.sparkSession.sparkContext.broadcast(
        _build_token_bytes_table(tokenizer)
    )
    decoded_df = add_arrow_columns(
        df,
        "token_ids",
        "decoded binary",
        lambda: lambda ids: [_join_tokens(broadcast_tokens.value, ids)],
    )
    return decoded_df.withColumn("decoded_text", to_valid_utf8("decoded"))


def encode_and_decode(docs_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add `token_ids` (see `encode`) and their `decoded` bytes (see `decode`) using one Python worker per task."""
    return _with_tokens(
        docs_df,
        tokenizer,
        ["decoded binary"],
        lambda tokens, ids: [_join_tokens(tokens, ids)],
    )


def _with_tokens(
    docs_df: DataFrame,
    tokenizer: Tokenizer,
    derived_ddl: list[str],
    derive_columns: Callable[[pa.Array, pa.ListArray], list[pa.Array]],
) -> DataFrame:
    """Add `token_ids` and the columns that `derive_columns` computes from the token bytes table and those ids."""
    broadcast_tokenizer = docs_df.sparkSession.sparkContext.broadcast(
        (tokenizer.to_str(), _build_token_bytes_table(tokenizer))
    )

    def create_batch_function() -> BatchFunction:
        tokenizer_json, tokens = broadcast_tokenizer.value
        encoder = _Encoder(tokenizer_json)

        def encode_batch(texts: pa.Array) -> list[pa.Array]:
            ids = encoder.encode(texts)
            return [ids, *derive_columns(tokens, ids)]

        return encode_batch

    output_ddl = ", ".join(["token_ids array<int>", *derived_ddl])
    return add_arrow_columns(
        docs_df.withColumn("text", to_valid_utf8()),
        "text",
        output_ddl,
        create_batch_function,
        _SLICE_BYTES,
    )


def _compute_character_offsets(tokens: pa.Array, lists: pa.ListArray) -> list[pa.Array]:
    """Compute each token's start and end character offsets by counting UTF-8 leading bytes."""
    vocabulary = PackedTexts.of(tokens)
    is_leading_byte = vocabulary.data & 0xC0 != 0x80
    char_counts = np.diff(lengths_to_offsets(is_leading_byte)[vocabulary.bounds])
    starts_mid_char = ~is_leading_byte[vocabulary.bounds[:-1]]
    ids = lists.values.to_numpy()
    list_offsets = lists.offsets.to_numpy()
    cumulative_chars = lengths_to_offsets(char_counts[ids])
    ends = cumulative_chars[1:] - np.repeat(
        cumulative_chars[list_offsets[:-1]], np.diff(list_offsets)
    )
    starts = ends - (char_counts + starts_mid_char)[ids]
    return [
        to_list_array(offsets.astype(np.int32), list_offsets)
        for offsets in (starts, ends)
    ]


def _join_tokens(tokens: pa.Array, lists: pa.ListArray) -> pa.Array:
    ids = lists.flatten().fill_null(-1).to_numpy()
    token_bytes = PackedTexts.of(
        tokens.take(np.where((ids >= 0) & (ids < len(tokens)), ids, len(tokens) - 1))
    )
    return to_binary_array(
        token_bytes.data,
        token_bytes.bounds[
            lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy())
        ],
    )


def _build_token_bytes_table(tokenizer: Tokenizer) -> pa.Array:
    """Build a lookup table from token id to raw bytes, with the replacement character as an extra last entry."""
    char_to_byte = {char: byte for byte, char in enumerate(bytes_to_unicode())}
    bytes_by_rank = {
        rank: bytes(map(char_to_byte.get, token))
        for token, rank in tokenizer.get_vocab().items()
    }
    return pa.array(
        [
            bytes_by_rank.get(rank, _REPLACEMENT_CHAR_BYTES)
            for rank in range(max(bytes_by_rank) + 2)
        ],
        pa.large_binary(),
    )


class _Encoder:
    """Caching encoder that tokenizes each distinct word once and builds each text's tokens from those of its words."""

    def __init__(
        self, tokenizer_json: str, max_cache_bytes: int = _MAX_CACHE_BYTES
    ) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.remembered_bytes = max_cache_bytes
        self.known_words = pa.array([], pa.binary())
        self.known_ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, column: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        texts = PackedTexts.of(column)
        num_cached = len(self.known_words)
        word_offsets = _find_word_boundaries(texts)
        # Dictionary encoding orders values by first appearance, so cached words keep their indices.
        words = pa.concat_arrays(
            [self.known_words, to_binary_array(texts.data, word_offsets)]
        ).dictionary_encode()
        distinct_words = words.dictionary
        uncached_batches = (
            distinct_words[start : start + _WORDS_PER_CALL]
            for start in range(num_cached, len(distinct_words), _WORDS_PER_CALL)
        )
        ids = pa.concat_arrays(
            [self.known_ids, *map(self._encode_words, uncached_batches)]
        )

        num_to_cache = np.count_nonzero(
            np.cumsum(pc.binary_length(distinct_words).to_numpy())
            <= self.remembered_bytes
        )
        self.known_words, self.known_ids = (
            distinct_words[:num_to_cache],
            ids[:num_to_cache],
        )
        ordered_ids = ids.take(words.indices[num_cached:])
        return to_list_array(
            ordered_ids.values,
            ordered_ids.offsets.to_numpy()[np.searchsorted(word_offsets, texts.bounds)],
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        word_list = words.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        encoding = self.tokenizer.encode(
            word_list, is_pretokenized=True, add_special_tokens=False
        )
        token_counts = np.bincount(encoding.word_ids, minlength=len(words))
        return to_list_array(
            np.array(encoding.ids, np.int32), lengths_to_offsets(token_counts)
        )


def _find_word_boundaries(texts: PackedTexts) -> np.ndarray:
    """Return byte offsets that are safe to split at because no `SPLIT_PATTERN` match crosses them.

    These are text boundaries, spaces after a visible character, and ends of ASCII letter runs followed by an ASCII byte.
    """
    data = texts.data
    space_offsets = np.flatnonzero(data[2:] == 0x20) + 2
    prev_byte = data[space_offsets - 1]
    second_prev_byte = data[space_offsets - 2]
    lowercased = data | 0x20
    is_letter = (lowercased >= ord("a")) & (lowercased <= ord("z"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    is_boundary[
        space_offsets[
            (prev_byte > 0x20)
            & ((prev_byte < 0x80) | ~np.isin(second_prev_byte, _UNICODE_SPACE_BYTES))
        ]
    ] = True
    is_boundary[texts.bounds] = True
    return np.flatnonzero(is_boundary)
