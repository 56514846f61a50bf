"""Vectorized 64-bit hashing of words, n-grams and byte spans."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from flightstar.llm.arrays import PackedTexts, lengths_to_offsets, ranges

# The constants of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_GOLDEN_RATIO_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 1 << 64))
_POSITION_BITS = 20
# Small enough for a batch's intermediate arrays to fit in the CPU cache.
_SPANS_PER_BATCH = 1 << 14


class HashedWords(NamedTuple):
    """Tokenized texts: each word's byte offsets and hash, and each text's bounds in those arrays."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padded past the end of the data."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash the bytes of each span. Spans must be non-empty."""
    chunks = sliding_uint64(data)
    hashes = np.empty(len(starts), np.uint64)
    for batch_start in range(0, len(starts), _SPANS_PER_BATCH):
        batch = slice(batch_start, batch_start + _SPANS_PER_BATCH)
        hashes[batch] = _hash_span_batch(chunks, starts[batch], lengths[batch])
    return hashes


def _hash_span_batch(
    chunks: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    def load(positions: np.ndarray, num_bytes: np.ndarray) -> np.ndarray:
        return chunks[positions] << (64 - 8 * np.minimum(num_bytes, 8)).astype(
            np.uint64
        )

    hashes = mix64(
        load(starts, lengths) + lengths.astype(np.uint64) * MIX_MULTIPLIERS[0]
    )
    long_spans = np.flatnonzero(lengths > 8)
    chunk_counts = (lengths[long_spans] - 1) // 8
    offsets = 8 * ranges(1, chunk_counts)
    span = np.repeat(long_spans, chunk_counts)
    mixed = mix64(
        load(starts[span] + offsets, lengths[span] - offsets)
        + offsets.astype(np.uint64) * GOLDEN_RATIO_64
    )
    hashes[long_spans] += np.add.reduceat(mixed, lengths_to_offsets(chunk_counts)[:-1])
    return hashes


def split_words(texts: PackedTexts, fold_case: bool = True) -> HashedWords:
    """Split texts on ASCII whitespace and hash each word. With `fold_case`, ASCII letters are lowercased first."""
    data = texts.data
    in_word = np.zeros(len(data) + 2, bool)
    # uint8 subtraction wraps around, so a range check needs only one comparison.
    shifted = data - np.uint8(0x09)
    np.greater(shifted, 0x0D - 0x09, out=in_word[1:-1])
    in_word[1:-1] &= data != 0x20
    is_boundary = in_word[1:] != in_word[:-1]
    is_boundary[texts.bounds] = True
    starts = np.flatnonzero(is_boundary & in_word[1:])
    ends = np.flatnonzero(is_boundary & in_word[:-1])
    if fold_case:
        is_upper = np.subtract(data, ord("A"), out=shifted) < 26
        data = np.add(
            data, np.multiply(is_upper.view(np.uint8), 32, out=shifted), out=shifted
        )
    return HashedWords(
        starts,
        ends,
        hash_spans(data, starts, ends - starts),
        np.searchsorted(starts, texts.bounds),
    )


def hash_ngrams(
    hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Hash the n-gram of `lengths` words beginning at each index in `starts`."""
    combined = np.zeros(len(starts), np.uint64)
    for offset in range(int(np.max(lengths, initial=0))):
        extended = combined * GOLDEN_RATIO_64 + hashes.take(
            starts + offset, mode="clip"
        )
        combined = np.where(offset < lengths, extended, combined)
    return mix64(combined)


def hash_windows(
    hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Compute the same hashes as `hash_ngrams`, optimized for overlapping windows. Windows must be non-empty.

    Variable-length windows use prefix sums, so the cost of a window is independent of its length.
    """
    if np.isscalar(lengths):
        combined = hashes[: max(len(hashes) - lengths + 1, 0)].copy()
        for offset in range(1, lengths):
            combined *= GOLDEN_RATIO_64
            combined += hashes[offset : offset + len(combined)]
        return mix64(combined[starts])
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(
        hashes * np.full(len(hashes), _GOLDEN_RATIO_INVERSE).cumprod(), out=sums[1:]
    )
    ends = starts + lengths
    return mix64(
        (sums[ends] - sums[starts])
        * np.full(len(hashes), GOLDEN_RATIO_64).cumprod()[ends - 1]
    )


def find_minimizers(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the offset of the minimizer, the first hash with the smallest high bits, in each window of `width` hashes.

    The choice depends only on the window's content, so identical windows get the same offset regardless of position.
    """
    num_windows = max(len(hashes) - width + 1, 0)
    batch_size = 1 << 15
    position_mask = np.uint64((1 << _POSITION_BITS) - 1)
    positions = np.arange(batch_size + width - 1, dtype=np.uint64)
    offsets = np.empty(num_windows, np.int32)
    for start in range(0, num_windows, batch_size):
        minima = hashes[start : start + batch_size + width - 1] & ~position_mask
        minima |= positions[: len(minima)]
        covered = 1
        while covered < width:
            shift = min(covered, width - covered)
            minima = np.minimum(minima[:-shift], minima[shift:])
            covered += shift
        offsets[start : start + batch_size] = (minima & position_mask) - positions[
            : len(minima)
        ]
    return offsets
