"""Enhanced suffix array for finding maximal repeats in one bucket of text pieces.

See Abouelhoda, Kurtz and Ohlebusch, "Replacing suffix trees with enhanced suffix arrays", 2004.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from flightstar.llm.arrays import (
    PackedTexts,
    lengths_to_offsets,
    segment_ids,
    ranges,
    combine_chunks,
)

# Sentinel for a suffix with no preceding byte, or an interval whose suffixes have different preceding bytes.
LEFT_DIVERSE = -1

_INVALID_UTF8_BYTE = 0xFF


class LcpInterval(NamedTuple):
    """A left-diverse longest common prefix (LCP) interval.

    Suffixes `low` to `end - 1` share a prefix of `length` bytes and are not all preceded by the same byte. `first` is
    the earliest of them in corpus order. `later` holds the earliest suffix of each child (interval or leaf), excluding
    `first`. For those suffixes, this is the longest repeat that also has an earlier occurrence.
    """

    length: int
    low: int
    end: int
    first: int
    later: list[int]


def iter_maximal_intervals(
    lcp: Sequence[int], prev_bytes: Sequence[int], rank: Sequence[int]
) -> Iterator[LcpInterval]:
    """Traverse the LCP interval tree bottom-up with a stack and yield the left-diverse intervals.

    For each suffix in sorted order, `lcp` is its common prefix length with the next suffix (0 for the last),
    `prev_bytes` is its preceding byte, and `rank` gives its order in the corpus.
    """
    stack: list[list] = []
    for suffix, prefix_length in enumerate(lcp):
        low = suffix
        first = suffix
        prev_byte = prev_bytes[suffix]
        while stack and stack[-1][0] >= prefix_length:
            length, low, other_suffix, other_prev_byte, later = parent = stack[-1]
            if rank[other_suffix] < rank[first]:
                first, other_suffix = other_suffix, first
            later.append(other_suffix)
            if prev_byte != other_prev_byte:
                prev_byte = LEFT_DIVERSE
            if length == prefix_length:
                parent[2:4] = first, prev_byte
                break
            stack.pop()
            if prev_byte == LEFT_DIVERSE:
                yield LcpInterval(length, low, suffix + 1, first, later)
        else:
            if prefix_length:
                stack.append([prefix_length, low, first, prev_byte, []])


class SuffixArray:
    """Sorted suffixes of at least `min_bytes`, built from pieces with `key`, `bytes`, `doc_id` and `start` columns.

    Suffixes can share a prefix of `min_bytes` only if their pieces have the same key. Identical pieces are
    deduplicated, and each suffix represents `copies` consecutive rows starting at `row`.
    """

    def __init__(self, pieces: pa.Table, min_bytes: int) -> None:
        pieces = pieces.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        encoded = combine_chunks(pieces["bytes"]).dictionary_encode()
        unique_pieces = PackedTexts.of(encoded.dictionary)
        row_to_piece = encoded.indices.to_numpy()
        row_order = np.argsort(row_to_piece, kind="stable")
        self.doc_ids, self.starts, keys = (
            pieces[name].to_numpy()[row_order] for name in ("doc_id", "start", "key")
        )
        copies = np.bincount(row_to_piece)
        sizes = np.diff(unique_pieces.bounds)
        first_row = lengths_to_offsets(copies)[:-1]

        # If all pieces with a key are identical, every repeat extends left to their first byte, so offset 0 is enough.
        _, key_ids, pieces_per_key = np.unique(
            keys[first_row], return_inverse=True, return_counts=True
        )
        suffix_counts = np.where(pieces_per_key[key_ids] > 1, sizes - min_bytes + 1, 1)
        piece_ids = segment_ids(suffix_counts)
        offset = ranges(0, suffix_counts)
        # Index each duplicated piece in full twice (first copy, remaining copies) so that the two form an interval.
        duplicated = np.flatnonzero(copies > 1)
        row = np.concatenate([first_row[piece_ids], first_row[duplicated] + 1])
        row_counts = np.concatenate(
            [np.where(offset > 0, copies[piece_ids], 1), copies[duplicated] - 1]
        )
        piece_ids = np.concatenate([piece_ids, duplicated])
        offset = np.concatenate([offset, np.zeros_like(duplicated)])

        width = sizes.max()
        padded = np.full(
            (len(sizes), 2 * width - min_bytes), _INVALID_UTF8_BYTE, np.uint8
        )
        padded[np.arange(padded.shape[1]) < sizes[:, None]] = unique_pieces.data
        suffixes = sliding_window_view(padded, width, axis=1)[piece_ids, offset]
        order = np.argsort(suffixes.view(f"S{width}").ravel())
        suffixes = suffixes[order]
        piece_ids = piece_ids[order]
        self.offset = offset[order]
        self.row = row[order]
        self.copies = row_counts[order]
        self.rank = row_order[self.row] * width + self.offset

        mismatches = suffixes[1:] != suffixes[:-1]
        lcp = np.where(
            mismatches.any(axis=1),
            mismatches.argmax(axis=1),
            (sizes[piece_ids] - self.offset)[1:],
        )
        self.common = np.append(np.where(lcp >= min_bytes, lcp, 0), 0)
        self.before = np.where(
            self.offset > 0,
            padded[piece_ids, self.offset - 1].astype(np.int16),
            LEFT_DIVERSE,
        )

    def all_occurrences(self) -> pa.Table:
        """Return every occurrence of every maximal repeat."""
        scanned, intervals = self._scan()
        members = [range(interval.low, interval.end) for interval in intervals]
        return self._occurrences(scanned, intervals, members, self.copies)

    def later_occurrences(self) -> pa.Table:
        """Return a subset of the duplicate occurrences (those after each repeat's first) whose spans cover them all."""
        scanned, intervals = self._scan()
        members = [interval.later for interval in intervals]
        return self._occurrences(
            scanned, intervals, members, np.where(self.offset > 0, 1, self.copies)
        )

    def _scan(self) -> tuple[np.ndarray, list[LcpInterval]]:
        """Return the suffix indices of subtrees with a left-diverse root, and the maximal intervals within them."""
        subtree_ids = lengths_to_offsets(self.common == 0)[:-1]
        left_diverse = (self.common > 0) & (
            (self.before == LEFT_DIVERSE) | (self.before != np.roll(self.before, -1))
        )
        scanned = np.flatnonzero(np.isin(subtree_ids, subtree_ids[left_diverse]))
        columns = (self.common[scanned], self.before[scanned], self.rank[scanned])
        return scanned, list(
            iter_maximal_intervals(*(column.tolist() for column in columns))
        )

    def _occurrences(
        self,
        scanned: np.ndarray,
        intervals: list[LcpInterval],
        members: list[Sequence[int]],
        copies: np.ndarray,
    ) -> pa.Table:
        suffixes = scanned[
            np.array([member for group in members for member in group], np.int64)
        ]
        interval_ids = np.repeat(
            segment_ids(np.array([len(group) for group in members], np.int64)),
            copies[suffixes],
        )
        rows = ranges(self.row[suffixes], copies[suffixes])
        offset = np.repeat(self.offset[suffixes], copies[suffixes])
        first = scanned[np.array([interval.first for interval in intervals], np.int64)][
            interval_ids
        ]
        return pa.table(
            {
                "first_doc_id": self.doc_ids[self.row[first]],
                "first_start": (
                    self.starts[self.row[first]] + self.offset[first]
                ).astype(np.int32),
                "length": np.array(
                    [interval.length for interval in intervals], np.int32
                )[interval_ids],
                "doc_id": self.doc_ids[rows],
                "start": (self.starts[rows] + offset).astype(np.int32),
            }
        )
