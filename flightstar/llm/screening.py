"""Prefilter exact matches using upper bounds on their alignments, vectorized over thousands of matches.

Most matches are common phrases that belong to no passage. Array operations extend every match exactly, then search a
limited number of edits on either side. `chaining` skips only the work that these bounds prove unnecessary, so no
passage is lost or changed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from flightstar.llm.arrays import segment_ids, find_run_offsets
from flightstar.llm.chaining import X_DROP_THRESHOLD, EDIT_COST, Match

MATCHES_PER_BATCH = 1 << 11
WORDS_PER_BATCH = 1 << 18
# Maximum words per comparison block. The word array is padded by this amount to keep block reads in bounds.
BLOCK_WORDS = 1 << 11
# An extension that finds no matching words terminates after this many edits.
X_DROP_EDITS = X_DROP_THRESHOLD // EDIT_COST

UNBOUNDED = np.int64(1 << 40)


class TextPairs(NamedTuple):
    """Texts and their source excerpts, stored as ranges of a shared word array.

    `before` and `after` flag whether the source continues beyond the excerpt. `itself` flags whether the excerpt is
    the same text in full.
    """

    words: np.ndarray
    start: np.ndarray
    end: np.ndarray
    source_start: np.ndarray
    source_end: np.ndarray
    before: np.ndarray
    after: np.ndarray
    itself: np.ndarray


class ScreenedMatches(NamedTuple):
    """A pair's maximal matches, with the subsets that may extend to a passage or be contained in one."""

    matches: list[Match]
    extensible: set[Match]
    searchable: list[Match]


class _MatchSide(NamedTuple):
    """The left or right side of a batch of matches.

    Holds the next position and remaining word count in each text, and whether the source continues past the excerpt.
    """

    step: int
    at: np.ndarray
    source_at: np.ndarray
    room: np.ndarray
    source_room: np.ndarray
    goes_on: np.ndarray

    def only(self, indices: np.ndarray) -> _MatchSide:
        """Return this side restricted to the selected matches."""
        return _MatchSide(self.step, *(column[indices] for column in self[1:]))


class _ExtensionBounds(NamedTuple):
    """The maximum extension length in words, and the furthest matching position in each text per edit count."""

    extension: np.ndarray
    words: np.ndarray
    source_words: np.ndarray


def screen(
    pairs: TextPairs,
    pair_ids: np.ndarray,
    raw_matches: np.ndarray,
    min_words: int,
    min_identity: float,
    max_edits: int,
) -> Iterator[tuple[int, ScreenedMatches]]:
    """Yield the pairs that may contain a passage, in order.

    `raw_matches` has one row of `Match` fields per element of `pair_ids`.
    """
    if not len(pair_ids):
        return
    pairs = _pad_pairs(pairs)
    pair_ids, matches = _find_maximal_matches(pairs, pair_ids, raw_matches)
    if not len(pair_ids):
        return
    batches = (
        slice(batch_start, batch_start + MATCHES_PER_BATCH)
        for batch_start in range(0, len(pair_ids), MATCHES_PER_BATCH)
    )
    batch_results = (
        _prospects(
            pairs, pair_ids[batch], matches[batch], min_words, min_identity, max_edits
        )
        for batch in batches
    )
    left, right, searchable = map(np.concatenate, zip(*batch_results))
    (word, source_word, length), pair_offsets = matches.T, find_run_offsets(pair_ids)
    extensible = (left + right > 0) & (left + length + right >= min_words)

    def max_span(start: np.ndarray) -> np.ndarray:
        return np.maximum.reduceat(
            start + length + right, pair_offsets[:-1]
        ) - np.minimum.reduceat(start - left, pair_offsets[:-1])

    long_enough = (max_span(word) >= min_words) & (
        max_span(source_word) >= int(min_words * min_identity)
    )
    for run in np.flatnonzero(
        long_enough | np.logical_or.reduceat(searchable, pair_offsets[:-1])
    ).tolist():
        rows = slice(*pair_offsets[run : run + 2].tolist())
        if pairs.itself[pair_ids[rows.start]]:
            text = pairs.words[
                pairs.start[pair_ids[rows.start]] : pairs.end[pair_ids[rows.start]]
            ]
            within_repeat = (
                _own_repeat_ends(text, min_words, min_identity)[word[rows]]
                >= word[rows] + length[rows]
            )
            if not within_repeat.any():
                continue
            extensible[rows] &= within_repeat
            searchable[rows] &= within_repeat
        pair_matches = list(map(Match._make, matches[rows].tolist()))
        candidates = set(compress(pair_matches, extensible[rows].tolist())), list(
            compress(pair_matches, searchable[rows].tolist())
        )
        yield int(pair_ids[rows.start]), ScreenedMatches(pair_matches, *candidates)


def _pad_pairs(pairs: TextPairs) -> TextPairs:
    shifted_offsets = {
        name: getattr(pairs, name) + BLOCK_WORDS
        for name in ("start", "end", "source_start", "source_end")
    }
    return pairs._replace(words=np.pad(pairs.words, BLOCK_WORDS), **shifted_offsets)


def _find_maximal_matches(
    pairs: TextPairs, pair_ids: np.ndarray, raw_matches: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return pair IDs and verified matches, extended both ways while the words are equal and merged where they meet."""
    order = np.lexsort(
        (raw_matches[:, 0], raw_matches[:, 0] - raw_matches[:, 1], pair_ids)
    )
    pair_ids, (word, source_word, length) = pair_ids[order], raw_matches[
        order
    ].T.astype(np.int64)
    pos = pairs.start[pair_ids] + word
    source_pos = pairs.source_start[pair_ids] + source_word
    # Extend each match only up to the next one on its diagonal, so a long duplicate is compared only once.
    gap = np.diff(word, append=0)
    gap[find_run_offsets(pair_ids, word - source_word)[1:] - 1] = UNBOUNDED
    remaining = np.minimum(
        pairs.end[pair_ids] - pos, pairs.source_end[pair_ids] - source_pos
    )
    right = _count_matching_words(pairs, pos, source_pos, 1, np.minimum(remaining, gap))
    run_tails = np.flatnonzero(right < gap)
    run_sizes = np.diff(run_tails, prepend=-1)
    run_ids = segment_ids(run_sizes)
    end = np.repeat((word + right)[run_tails], run_sizes)

    verified = np.flatnonzero(word + length <= end)
    verified = verified[find_run_offsets(run_ids[verified])[:-1]]
    run_heads = (run_tails - run_sizes + 1)[
        run_ids[
            verified[
                np.lexsort((source_word[verified], word[verified], pair_ids[verified]))
            ]
        ]
    ]
    left = _count_matching_words(
        pairs,
        pos[run_heads] - 1,
        source_pos[run_heads] - 1,
        -1,
        np.minimum(word, source_word)[run_heads],
    )
    return pair_ids[run_heads], np.stack(
        [
            word[run_heads] - left,
            source_word[run_heads] - left,
            (end - word)[run_heads] + left,
        ],
        axis=1,
    )


def _prospects(
    pairs: TextPairs,
    pair_ids: np.ndarray,
    matches: np.ndarray,
    min_words: int,
    min_identity: float,
    max_edits: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each match's left and right extension bounds, and whether a passage may contain it."""
    word, source_word, length = matches.T
    pos = pairs.start[pair_ids] + word
    source_pos = pairs.source_start[pair_ids] + source_word
    remaining_right = (
        pairs.end[pair_ids] - pos - length,
        pairs.source_end[pair_ids] - source_pos - length,
    )
    sides = (
        _MatchSide(
            -1, pos - 1, source_pos - 1, word, source_word, pairs.before[pair_ids]
        ),
        _MatchSide(
            1,
            pos + length,
            source_pos + length,
            *remaining_right,
            pairs.after[pair_ids],
        ),
    )
    # Near the main diagonal of a self-alignment, the search takes paths that the bounds don't cover.
    searchable = (length >= min_words) | pairs.itself[pair_ids] & (
        abs(word - source_word) <= max_edits
    )

    # Two cheap bounds resolve most matches. Only the rest are searched with a passage's full edit budget.
    short_idx = np.flatnonzero(~searchable)
    max_matching = np.full((2, len(pair_ids)), UNBOUNDED)
    max_matching[:, short_idx] = [
        _max_matching_words(pairs, side.only(short_idx), max_edits) for side in sides
    ]
    has_enough_words = length + max_matching.sum(axis=0) >= int(
        min_words * min_identity
    )
    # Matching words must offset an extension's edit cost; with too few, it terminates within `max_edits`.
    extensions = max_matching + max_matching // EDIT_COST
    probe_idx = np.flatnonzero(
        has_enough_words
        | (max_matching.max(axis=0) >= EDIT_COST * (max_edits + 1) - X_DROP_THRESHOLD)
    )
    extensions[:, probe_idx] = [
        _reach(pairs, side.only(probe_idx), min(X_DROP_EDITS, max_edits)).extension
        for side in sides
    ]
    is_unresolved = has_enough_words & ~searchable | (extensions >= UNBOUNDED).any(
        axis=0
    )
    unresolved_idx = np.flatnonzero(is_unresolved)
    left, right = (
        _reach(pairs, side.only(unresolved_idx), max_edits) for side in sides
    )
    extensions[:, unresolved_idx], length = (left.extension, right.extension), length[
        unresolved_idx
    ]

    max_length = left.words.max(axis=0) + length + right.words.max(axis=0)
    candidate_idx = np.flatnonzero(
        ~searchable[unresolved_idx] & (max_length >= min_words)
    )
    text_span = (
        left.words[:, None, candidate_idx]
        + length[candidate_idx]
        + right.words[:, candidate_idx]
    )
    longer_span = np.maximum(
        text_span,
        left.source_words[:, None, candidate_idx]
        + length[candidate_idx]
        + right.source_words[:, candidate_idx],
    )
    edits = np.add.outer(np.arange(max_edits + 1), np.arange(max_edits + 1))[:, :, None]
    meets_identity = ((longer_span - edits) / longer_span >= min_identity) | (
        longer_span >= UNBOUNDED
    )
    searchable[unresolved_idx[candidate_idx]] = (
        meets_identity & (text_span >= min_words)
    ).any(axis=(0, 1))
    return *extensions, searchable


def _own_repeat_ends(
    text: np.ndarray, min_words: int, min_identity: float
) -> np.ndarray:
    """For each word, bound the end of any passage that starts at or before it and repeats part of the same text.

    At least a fraction `min_identity` of such a passage's words must occur before it. This prunes most diagonals of a
    text made of long runs of repeated words. A text with many distinct words has few self-matches and gets no bound.
    """
    _, first_positions, word_ids = np.unique(
        text, return_index=True, return_inverse=True
    )
    if len(first_positions) * len(text) > 4 * WORDS_PER_BATCH:
        return np.full(len(text), UNBOUNDED)
    new_word_positions = np.sort(first_positions)
    starts = np.arange(1, len(text) - min_words + 1)
    # One row per new word: the cumulative count of words in the vocabulary seen by then, minus the required count.
    surplus = np.zeros((len(new_word_positions), len(text) + 1))
    surplus[:, 1:] = np.cumsum(
        first_positions[word_ids] <= new_word_positions[:, None], axis=1, dtype=np.int32
    )
    surplus -= min_identity * np.arange(len(text) + 1)
    suffix_max = np.maximum.accumulate(surplus[:, ::-1], axis=1)[:, ::-1]
    row = np.searchsorted(new_word_positions, starts) - 1
    # 0.001 is a tolerance for rounding error.
    thresholds = surplus[row, starts] - 0.001
    is_feasible = suffix_max[row, starts + min_words] >= thresholds
    min_thresholds = np.full(len(new_word_positions), np.inf)
    ends = np.zeros(len(text), np.int64)
    np.minimum.at(min_thresholds, row[is_feasible], thresholds[is_feasible])
    ends[starts[is_feasible]] = (
        np.count_nonzero(suffix_max >= min_thresholds[:, None], axis=1)[
            row[is_feasible]
        ]
        - 1
    )
    return np.maximum.accumulate(ends)


def _max_matching_words(
    pairs: TextPairs, side: _MatchSide, max_edits: int
) -> np.ndarray:
    """Bound the matching words an alignment can add on one side. A word missing from the source band costs one edit."""
    lookahead = 3 * (max_edits + 1)
    band_width = 2 * max_edits + 1
    offsets = side.step * np.arange(-max_edits, lookahead + max_edits)[:, None]
    # Comparing only the low bits is faster, and can only raise the bound.
    text_words = pairs.words.take(
        side.at + offsets[max_edits : max_edits + lookahead], mode="clip"
    ).astype(np.uint16)
    source_words = pairs.words.take(side.source_at + offsets, mode="clip").astype(
        np.uint16
    )
    missing = np.ones(text_words.shape, bool)
    for shift in range(band_width):
        missing &= text_words != source_words[shift : shift + lookahead]
    edits, reached = np.zeros((2, len(side.at)), np.int32)
    for is_missing in missing:
        edits += is_missing
        reached += edits <= max_edits
    is_unbounded = (reached == lookahead) | side.goes_on & (
        side.source_room <= reached + max_edits
    )
    return np.where(is_unbounded, UNBOUNDED, reached - max_edits)


def _reach(pairs: TextPairs, side: _MatchSide, max_edits: int) -> _ExtensionBounds:
    """Bound extensions in one direction by advancing a wavefront over all diagonals.

    An extension that reaches a truncated edge of the source excerpt is unbounded.
    """
    step, pos, source_pos, *limits, source_continues = side
    remaining, source_remaining = np.array(limits, np.int32)
    match_count, center = len(pos), max_edits + 1
    # Exclude the diagonal that would align a word with itself.
    self_diagonal = np.clip(step * (pos - source_pos), -center, center).astype(np.int32)
    # As in `chaining`, -2 marks diagonals that are unreached or out of bounds.
    wavefront = np.full((2 * max_edits + 3, match_count), -2, np.int32)
    wavefront[center] = -1
    match_ends, source_match_ends = np.zeros((2, max_edits + 1, match_count), np.int64)
    extension = np.zeros(match_count, np.int64)
    max_length = np.full(match_count, -1)
    max_source_offset = np.zeros(match_count, np.int64)
    is_extending = np.ones(match_count, bool)
    for edits in range(max_edits + 1 if match_count else 0):
        low, high = center - edits, center + edits + 1
        offsets = np.maximum(
            np.maximum(wavefront[low:high], wavefront[low + 1 : high + 1]) + 1,
            wavefront[low - 1 : high - 1],
        )
        diagonals = np.arange(-edits, edits + 1, dtype=np.int32)[:, None]
        offsets[diagonals == self_diagonal] = -2
        source_offsets = offsets + diagonals
        text_words = pairs.words.take(pos + step * offsets, mode="clip")
        cells = np.flatnonzero(
            text_words
            == pairs.words.take(source_pos + step * source_offsets, mode="clip")
        )
        cells = cells[offsets.take(cells) >= 0]
        match_idx = cells % match_count
        starts = offsets.take(cells)
        source_starts = source_offsets.take(cells)
        max_words = np.minimum(
            remaining[match_idx] - starts, source_remaining[match_idx] - source_starts
        )
        run_lengths = _count_matching_words(
            pairs,
            pos[match_idx] + step * starts,
            source_pos[match_idx] + step * source_starts,
            step,
            max_words,
        )
        offsets.ravel()[cells], source_offsets.ravel()[cells] = (
            starts + run_lengths,
            source_starts + run_lengths,
        )
        np.maximum.at(
            match_ends[edits], match_idx, (starts + run_lengths) * (run_lengths > 0)
        )
        np.maximum.at(
            source_match_ends[edits],
            match_idx,
            (source_starts + run_lengths) * (run_lengths > 0),
        )
        wavefront[low:high] = (offsets + 2) * (
            (offsets >= 0)
            & (offsets <= remaining)
            & (source_offsets <= source_remaining)
        ) - 2

        max_source_offset = np.maximum(max_source_offset, source_offsets.max(axis=0))
        max_length = np.maximum(
            np.maximum(max_length + 1, max_source_offset), offsets.max(axis=0)
        )
        score = max_length - (EDIT_COST + 1) * edits
        extension = np.where(is_extending & (score > 0), max_length, extension)
        is_extending &= score - EDIT_COST >= -X_DROP_THRESHOLD
    at_edge = source_continues & (max_source_offset >= source_remaining)
    match_ends[0, at_edge] = extension[at_edge | is_extending] = UNBOUNDED
    return _ExtensionBounds(extension, match_ends, source_match_ends)


def _count_matching_words(
    pairs: TextPairs,
    pos: np.ndarray,
    source_pos: np.ndarray,
    step: int,
    max_words: np.ndarray,
) -> np.ndarray:
    """Count consecutive matching words from each pair of positions, up to `max_words`."""
    counts = np.zeros(len(pos), np.int64)
    active = np.flatnonzero(max_words > 0)
    block_size = 8
    # Most runs end immediately, and single words are cheaper to compare than short blocks.
    for offset in range(2):
        text_words = pairs.words.take(pos[active] + step * offset, mode="clip")
        active = active[
            text_words
            == pairs.words.take(source_pos[active] + step * offset, mode="clip")
        ]
        counts[active] = offset + 1
    words = pairs.words[::step]
    while len(active):
        blocks = sliding_window_view(words, block_size)
        block_offsets = counts[active] + (0 if step > 0 else len(words) - 1)
        is_equal = (
            blocks[block_offsets + step * pos[active]]
            == blocks[block_offsets + step * source_pos[active]]
        )
        run_lengths = is_equal.argmin(axis=1)
        run_lengths[(run_lengths == 0) & is_equal[:, 0]] = block_size
        counts[active] += run_lengths
        active = active[
            (run_lengths == block_size) & (counts[active] < max_words[active])
        ]
        block_size = min(
            2 * block_size, BLOCK_WORDS, WORDS_PER_BATCH // (len(active) + 1) + 2
        )
    return np.minimum(counts, np.maximum(max_words, 0))
