"""Collinear chaining of exact matches between two word sequences, and alignment of the resulting chains.

See Abouelhoda and Ohlebusch, "Chaining algorithms for multiple genome comparison", 2005.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence
from itertools import compress, count, pairwise
from math import inf
from operator import itemgetter, ne
from typing import NamedTuple

# Penalty for each word of either text between two chained matches. A matched word scores 1.
GAP_COST = 0.1
# X-drop extension of a chain's ends: a matched word scores 1, an edit costs EDIT_COST, and extension stops once the
# score falls X_DROP_THRESHOLD below the best so far.
EDIT_COST = 2
X_DROP_THRESHOLD = 8

_EMPTY_ENTRY = (float("-inf"), -1)

# The hashed words of a text. Prefer a memoryview, which has zero-copy slicing.
WordHashes = Sequence[int]
# For a given edit count, maps each diagonal (source offset minus text offset) to the furthest text offset reached.
Wavefront = dict[int, int]


class Match(NamedTuple):
    """An exact match of `length` words, starting at `word` in the text and at `source_word` in the source."""

    word: int
    source_word: int
    length: int


class Alignment(NamedTuple):
    """Half-open word ranges in a text and its source, and the number of word edits between them."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int


class ExcerptTruncation(NamedTuple):
    """Whether the full source has more words before and after the available excerpt."""

    before: bool = False
    after: bool = False


NO_TRUNCATION = ExcerptTruncation()


class ExcerptTooShortError(Exception):
    """Raised when an alignment depends on source words outside the available excerpt."""


class MaxFenwickTree:
    """Fenwick tree for prefix-maximum queries over (value, item) entries. Entries can only increase."""

    def __init__(self, size: int) -> None:
        self.tree = [_EMPTY_ENTRY] * (size + 1)

    def raise_to(self, index: int, entry: tuple[float, int]) -> None:
        """Store `entry` at `index` unless the current entry is greater."""
        tree = self.tree
        index = index + 1
        size = len(self.tree)
        while index < size and tree[index] < entry:
            tree[index] = entry
            index += index & -index

    def before(self, index: int) -> tuple[float, int]:
        """Return the maximum entry at positions before `index`."""
        tree, best = self.tree, _EMPTY_ENTRY
        while index:
            if tree[index] > best:
                best = tree[index]
            index &= index - 1
        return best


def find_chains(
    matches: Sequence[Match], overlap: int = 0, gap_cost: float = GAP_COST
) -> list[list[Match]]:
    """Group matches into collinear chains, highest score first. Adjacent matches may share up to `overlap` words.

    The gap cost is a difference of position sums, so the best predecessor is found with a prefix-maximum query: a sweep
    over the text inserts each match, once it has ended, into a Fenwick tree indexed by source position. Matches must be
    longer than `overlap`.
    """
    ends = [
        (word + length - overlap, source_word + length - overlap)
        for word, source_word, length in matches
    ]
    source_ends = sorted({source_end for _, source_end in ends})
    # Fast path: matches that all overlap in the source cannot be chained.
    if matches and source_ends[0] > max(map(itemgetter(1), matches)):
        return [[match] for match in sorted(matches, key=itemgetter(2), reverse=True)]
    pending = sorted(range(len(matches)), key=ends.__getitem__, reverse=True)
    tree = MaxFenwickTree(len(source_ends))
    scores = [0.0] * len(matches)
    predecessors = [-1] * len(matches)
    for index in sorted(range(len(matches)), key=matches.__getitem__):
        word, source_word, length = matches[index]
        while ends[pending[-1]][0] <= word:
            ended_index = pending.pop()
            tree.raise_to(
                bisect_left(source_ends, ends[ended_index][1]),
                (scores[ended_index] + gap_cost * sum(ends[ended_index]), ended_index),
            )
        best_value, best_index = tree.before(bisect_left(source_ends, source_word + 1))
        prefix_score = best_value - gap_cost * (word + source_word)
        scores[index], predecessors[index] = (
            (length + prefix_score, best_index) if prefix_score > 0 else (length, -1)
        )

    chains, visited = [], {-1}
    for index in sorted(range(len(matches)), key=scores.__getitem__, reverse=True):
        chain = []
        while index not in visited:
            visited.add(index)
            chain.append(matches[index])
            index = predecessors[index]
        if chain:
            chains.append(chain[::-1])
    return chains


def align_chain(
    chain: Sequence[Match],
    words: WordHashes,
    source: WordHashes,
    max_gap_edits: int,
    self_offset: float = inf,
    truncation: ExcerptTruncation = NO_TRUNCATION,
) -> list[Alignment]:
    """Align the gaps between a chain's matches and extend both ends while the texts remain similar.

    The chain is split at any gap that needs more than `max_gap_edits` edits, as that gap is considered unrelated text.
    If the source is the text itself starting at word `self_offset`, no word is aligned with itself or a later word.
    Raises `ExcerptTooShortError` if an extension reaches an end of the source that `truncation` marks as truncated.
    """
    segments, first, edits = [], chain[0], 0
    for match, next_match in pairwise(chain):
        trimmed_length = min(
            match.length,
            next_match.word - match.word,
            next_match.source_word - match.source_word,
        )
        gaps = (
            words[match.word + trimmed_length : next_match.word],
            source[match.source_word + trimmed_length : next_match.source_word],
        )
        gap_edits = edit_distance(
            *gaps, max_gap_edits, match.word - match.source_word - self_offset
        )
        if gap_edits > max_gap_edits:
            segments.append((first, match, edits))
            first, edits = next_match, 0
        else:
            edits += gap_edits
    segments.append((first, chain[-1], edits))

    alignments = []
    for first, last, edits in segments:
        end = last.word + last.length
        source_end = last.source_word + last.length
        reversed_prefixes = words[: first.word][::-1], source[: first.source_word][::-1]
        left, source_left, left_edits = _extend_alignment(
            *reversed_prefixes,
            self_offset + first.source_word - first.word,
            truncation.before,
        )
        suffixes = words[end:], source[source_end:]
        right, source_right, right_edits = _extend_alignment(
            *suffixes, end - source_end - self_offset, truncation.after
        )
        spans = (
            first.word - left,
            end + right,
            first.source_word - source_left,
            source_end + source_right,
        )
        alignments.append(Alignment(*spans, edits + left_edits + right_edits))
    return alignments


def find_alignments_around(
    match: Match,
    words: WordHashes,
    source: WordHashes,
    min_words: int,
    max_edits: int,
    self_offset: float,
    truncation: ExcerptTruncation,
) -> list[Alignment]:
    """Find alignments of at least `min_words` that contain `match`, with up to `max_edits` per side, best score first.

    Each alignment starts and ends on matching words. Unlike `align_chain`, this neither stops at dense clusters of edits
    nor trims low-scoring ends.
    """
    start, source_start, length = match
    # Q-gram filter: each edit breaks at most two bigrams.
    min_shared_bigrams = min_words - 1 - 2 * max_edits
    if (
        length <= min_shared_bigrams
        and _count_shared_bigrams(
            match, words, source, min_words, min_words + max_edits, truncation
        )
        < min_shared_bigrams
    ):
        return []
    end = start + length
    source_end = source_start + length
    excluded_diagonal = start - source_start - self_offset
    left_extensions = _find_furthest_extensions(
        words[:start][::-1],
        source[:source_start][::-1],
        max_edits,
        -excluded_diagonal,
        truncation.before,
    )
    right_extensions = _find_furthest_extensions(
        words[end:], source[source_end:], max_edits, excluded_diagonal, truncation.after
    )
    alignments = [
        Alignment(
            start - left,
            end + right,
            source_start - source_left,
            source_end + source_right,
            left_edits + right_edits,
        )
        for left, source_left, left_edits in left_extensions
        for right, source_right, right_edits in right_extensions
        if left + length + right >= min_words
    ]
    return sorted(
        alignments,
        key=lambda alignment: alignment.start
        - alignment.end
        + (EDIT_COST + 1) * alignment.edits,
    )


def edit_distance(
    first: WordHashes,
    second: WordHashes,
    max_edits: int,
    excluded_diagonal: float = inf,
) -> int:
    """Return the Levenshtein distance between two sequences, or `max_edits + 1` if it exceeds `max_edits`."""
    wavefront = {0: 0}
    for edits in range(max_edits + 1):
        wavefront = _extend_wavefront(wavefront, first, second)
        if wavefront.get(len(second) - len(first)) == len(first):
            return edits
        wavefront = _next_wavefront(wavefront, excluded_diagonal)
    return max_edits + 1


def _common_prefix_length(words: WordHashes, source: WordHashes) -> int:
    """Return the length of the common prefix. Compares blocks first, which is much faster than going word by word."""
    max_length = min(len(words), len(source))
    prefix_length = 0
    block_size = 16
    while block_size >= 16:
        if (
            prefix_length + block_size <= max_length
            and words[prefix_length : prefix_length + block_size]
            == source[prefix_length : prefix_length + block_size]
        ):
            prefix_length = prefix_length + block_size
            block_size = 2 * block_size
        else:
            block_size //= 2
    return next(
        compress(
            count(prefix_length), map(ne, words[prefix_length:], source[prefix_length:])
        ),
        max_length,
    )


def _extend_alignment(
    words: WordHashes, source: WordHashes, excluded_diagonal: float, is_truncated: bool
) -> tuple[int, int, int]:
    """Return (text length, source length, edits) of the best-scoring prefix alignment, using X-drop extension."""
    prefix_length = _common_prefix_length(words, source)
    best = (prefix_length, prefix_length, 0)
    best_score = prefix_length
    edits = 0
    wavefront = {0: prefix_length}
    if (
        is_truncated
        and prefix_length < len(words)
        and prefix_length + 2 * X_DROP_THRESHOLD > len(source)
    ):
        raise ExcerptTooShortError
    if not _may_recover(words, source, prefix_length):
        return best
    while wavefront:
        pruned_wavefront = {}
        for diagonal, offset in _extend_wavefront(
            wavefront, words, source, is_truncated
        ).items():
            score = max(offset, offset + diagonal) - (EDIT_COST + 1) * edits
            if score > best_score:
                best = (offset, offset + diagonal, edits)
                best_score = score
            if score - EDIT_COST >= best_score - X_DROP_THRESHOLD:
                pruned_wavefront[diagonal] = offset
        wavefront = _next_wavefront(pruned_wavefront, excluded_diagonal)
        edits = edits + 1
    return best


def _count_shared_bigrams(
    match: Match,
    words: WordHashes,
    source: WordHashes,
    radius: int,
    source_radius: int,
    truncation: ExcerptTruncation,
) -> int:
    """Count the bigrams in a window around a matched word that also occur in the corresponding source window."""
    shift = (
        min(max(source_radius - match.source_word, 0), match.length - 1)
        if truncation.before
        else 0
    )
    center = match.word + shift
    source_center = match.source_word + shift
    if (
        truncation.before
        and source_center < source_radius
        or truncation.after
        and source_center + source_radius > len(source)
    ):
        raise ExcerptTooShortError
    source_bigrams = set(
        pairwise(
            source[
                max(source_center - source_radius, 0) : source_center + source_radius
            ]
        )
    )
    return sum(
        map(
            source_bigrams.__contains__,
            pairwise(words[max(center - radius, 0) : center + radius]),
        )
    )


def _find_furthest_extensions(
    words: WordHashes,
    source: WordHashes,
    max_edits: int,
    excluded_diagonal: float,
    is_truncated: bool,
) -> list[tuple[int, int, int]]:
    """For each edit count, find the prefix alignments that end on matching words and reach furthest into either text."""
    text_length = len(words)
    source_length = len(source)
    # This wavefront is a list rather than a dict, for speed. -2 marks unreached or out-of-bounds diagonals.
    wavefront = [-2] * (2 * max_edits + 3)
    center = max_edits + 1
    extensions = [(0, 0, 0)]
    wavefront[center] = -1
    for edits in range(max_edits + 1):
        low, high = (
            (-edits, min(edits, excluded_diagonal - 1))
            if excluded_diagonal > 0
            else (max(-edits, excluded_diagonal + 1), edits)
        )
        endpoints, lower_offset = [], -2
        for diagonal in range(low, high + 1):
            index = center + diagonal
            current_offset = wavefront[index]
            upper_offset = wavefront[index + 1]
            offset = (
                current_offset if current_offset > upper_offset else upper_offset
            ) + 1
            if lower_offset > offset:
                offset = lower_offset
            lower_offset = current_offset
            source_offset = offset + diagonal
            if offset < 0:
                continue
            if (
                offset < text_length
                and source_offset < source_length
                and words[offset] == source[source_offset]
            ):
                while (
                    offset < text_length
                    and source_offset < source_length
                    and words[offset] == source[source_offset]
                ):
                    offset = offset + 1
                    source_offset = source_offset + 1
                endpoints.append((offset, source_offset, edits))
            if source_offset >= source_length and is_truncated and offset < text_length:
                raise ExcerptTooShortError
            wavefront[index] = (
                offset
                if offset <= text_length and source_offset <= source_length
                else -2
            )
        if endpoints:
            extensions += sorted({max(endpoints), max(endpoints, key=itemgetter(1, 0))})
    return extensions


def _may_recover(words: WordHashes, source: WordHashes, first_mismatch: int) -> bool:
    """Check whether the texts share a bigram shortly after their first mismatch.

    A single matching word never makes up for the cost of an edit, so without a shared bigram every extension's score
    drops by `X_DROP_THRESHOLD` within this window.
    """
    window = slice(first_mismatch, first_mismatch + 2 * X_DROP_THRESHOLD)
    return not set(pairwise(words[window])).isdisjoint(pairwise(source[window]))


def _extend_wavefront(
    wavefront: Wavefront,
    words: WordHashes,
    source: WordHashes,
    is_truncated: bool = False,
) -> Wavefront:
    """Advance each diagonal while the words match, dropping diagonals that are out of bounds in either text."""
    text_length = len(words)
    source_length = len(source)
    extended = {}
    for diagonal, offset in wavefront.items():
        max_offset = (
            text_length
            if text_length + diagonal < source_length
            else source_length - diagonal
        )
        while offset < max_offset and words[offset] == source[offset + diagonal]:
            offset += 1
        if is_truncated and max_offset <= offset < text_length:
            raise ExcerptTooShortError
        if offset <= max_offset:
            extended[diagonal] = offset
    return extended


def _next_wavefront(wavefront: Wavefront, excluded_diagonal: float) -> Wavefront:
    next_wavefront: Wavefront = {}
    for diagonal, offset in wavefront.items():
        for next_diagonal, next_offset in (
            (diagonal - 1, offset + 1),
            (diagonal, offset + 1),
            (diagonal + 1, offset),
        ):
            if next_wavefront.get(next_diagonal, -1) < next_offset:
                next_wavefront[next_diagonal] = next_offset
    next_wavefront.pop(excluded_diagonal, None)
    return next_wavefront
