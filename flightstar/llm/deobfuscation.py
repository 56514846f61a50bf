"""Restore words obfuscated with leetspeak, spacing or repeated letters, using a noisy-channel model.

Each potentially obfuscated text segment is converted to a lattice in which every character, or run of one character, has
several candidate readings, each with a cost. Viterbi decoding finds the path that minimizes the sum of these costs and
the surprisal under a character language model trained on the whole corpus. All costs are in nats.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightstar.llm.frames import slice_batches, to_valid_utf8

# Maps each leetspeak character to the letters it can replace.
LEETSPEAK = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "tl",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "il",
    "+": "t",
}
# Characters inserted between the letters of a word to obfuscate it.
SEPARATORS = " ._*-\N{SOFT HYPHEN}\N{ZERO WIDTH SPACE}\N{ZERO WIDTH NON-JOINER}\N{ZERO WIDTH JOINER}"

SUBSTITUTION_COST = 1.0
STRETCH_COST = 1.0
DOUBLING_COST = 5.0
SPACING_COST = 0.5
# Cost of removing a separator next to a multi-character chunk, where it is more likely to be legitimate.
SPLITTING_COST = 4.0

NGRAM_ORDER = 4
# Model alphabet: word boundary, digit, leetspeak punctuation, a to z, and hash buckets for all other letters.
BOUNDARY = 0
DIGIT = 1
SIGN = 2
FIRST_LETTER = 3
SYMBOLS = 40

_LEET_SYMBOLS = re.escape("".join(char for char in LEETSPEAK if not char.isdigit()))
_GLYPH = rf"(?:[^\W_]|[{_LEET_SYMBOLS}])"
_SEPARATOR = f"[{re.escape(SEPARATORS)}]"
_SPACED_WORD_PATTERN = re.compile(
    rf"{_GLYPH}(?:{_SEPARATOR}{{1,2}}{_GLYPH}(?![{_LEET_SYMBOLS}]?[^\W_])){{2,}}+"
)
_SEGMENT_PATTERN = re.compile(
    rf"{_SPACED_WORD_PATTERN.pattern}|{_GLYPH}++(?:(?! ){_SEPARATOR}{_GLYPH}++)*+"
)

Lattice = list[list[tuple[str, float]]]


def build_symbol_table() -> np.ndarray:
    """Build a lookup table from each lowercase character up to U+FFFF to its model symbol."""
    code_points = np.arange(0x10000, dtype=np.uint32)
    letter_buckets = FIRST_LETTER + 26 + code_points % (SYMBOLS - FIRST_LETTER - 26)
    table = np.where(
        np.char.isalpha(code_points.view("U1")), letter_buckets, BOUNDARY
    ).astype(np.uint8)
    table[[ord(char) for char in LEETSPEAK]] = SIGN
    table[ord("0") : ord("9") + 1] = DIGIT
    table[ord("a") : ord("z") + 1] = FIRST_LETTER + np.arange(26)
    return table


def to_code_points(text: str) -> np.ndarray:
    """Convert text to uint16 code points. Those above U+FFFF, mostly emoji, are clamped to U+FFFF."""
    return np.minimum(
        np.frombuffer(text.encode("utf-32-le"), np.uint32), 0xFFFF
    ).astype(np.uint16)


def train_character_model(docs_df: DataFrame) -> np.ndarray:
    """Train a character n-gram model on all texts, with Witten-Bell smoothing.

    Returns the surprisal of each symbol given the previous `NGRAM_ORDER - 1` symbols. The table has
    `SYMBOLS ** NGRAM_ORDER` entries regardless of corpus size.
    """
    partial_counts_df = docs_df.select(to_valid_utf8().alias("text")).mapInArrow(
        _count_ngrams, "ngram long, count long"
    )
    totals = (
        partial_counts_df.groupBy("ngram").agg(F.expr("sum(count) AS count")).toArrow()
    )
    ngrams = totals["ngram"].to_numpy()
    counts = totals["count"].to_numpy()

    lower_order_probs = np.full(SYMBOLS, 1 / SYMBOLS)
    for order in range(1, NGRAM_ORDER):
        lower_order_probs = _smooth_probabilities(
            ngrams, counts, order, lower_order_probs
        )
    # Process the highest-order n-grams one first symbol at a time, so no intermediate array is as large as the table.
    surprisal = np.empty((SYMBOLS, *lower_order_probs.shape), np.float32)
    for first_symbol in range(SYMBOLS):
        mask = ngrams // lower_order_probs.size == first_symbol
        surprisal[first_symbol] = -np.log(
            _smooth_probabilities(
                ngrams[mask], counts[mask], NGRAM_ORDER - 1, lower_order_probs
            )
        )
    return surprisal.ravel()


class Deobfuscator:
    """Restores obfuscated text using a trained character model."""

    def __init__(self, surprisal: np.ndarray) -> None:
        self.surprise = memoryview(surprisal)
        self.table = build_symbol_table()
        self.symbols = self.table.tobytes()
        self.decode = lru_cache(maxsize=1 << 16)(
            lambda segment: self.best_path(build_lattice(segment))
        )

    def restore(self, texts: list[str | None]) -> list[str]:
        """Lowercase each text and replace suspicious segments with their most likely reading. Nulls become empty."""
        lowercased = [(text or "").lower() for text in texts]
        text_offsets = np.cumsum([0, *(len(text) + 1 for text in lowercased)])
        candidate_starts = self._doubtful_words(to_code_points("\n".join(lowercased)))
        starts_per_text = np.split(
            candidate_starts, np.searchsorted(candidate_starts, text_offsets[1:-1])
        )
        return [
            self._restore(text, starts - offset)
            for text, starts, offset in zip(lowercased, starts_per_text, text_offsets)
        ]

    def best_path(self, lattice: Lattice) -> str:
        """Run Viterbi decoding between two word boundaries. A state is the last `NGRAM_ORDER - 1` symbols of a path."""
        surprisal = self.surprise
        num_contexts = SYMBOLS ** (NGRAM_ORDER - 1)
        paths: dict[int, tuple[float, tuple | None]] = {BOUNDARY: (0.0, None)}
        for readings in (*lattice, [(" ", 0.0)]):
            next_paths: dict[int, tuple[float, tuple]] = {}
            for reading, reading_cost in readings:
                symbols = [self.symbols[min(ord(char), 0xFFFF)] for char in reading]
                for state, (cost, backpointer) in paths.items():
                    cost += reading_cost
                    for symbol in symbols:
                        cost += surprisal[state * SYMBOLS + symbol]
                        state = symbol and (state * SYMBOLS + symbol) % num_contexts
                    if state not in next_paths or cost < next_paths[state][0]:
                        next_paths[state] = (cost, (backpointer, reading))
            paths = next_paths

        best_readings, (backpointer, _) = [], paths[BOUNDARY][1]
        while backpointer:
            backpointer, reading = backpointer
            best_readings.append(reading)
        return "".join(reversed(best_readings))

    def _restore(self, text: str, candidate_starts: np.ndarray) -> str:
        parts, cursor = [], 0
        for start in candidate_starts.tolist():
            if start >= cursor and (match := _SEGMENT_PATTERN.match(text, start)):
                segment = match[0].rstrip("!")
                parts += [text[cursor:start], self.decode(segment)]
                cursor = start + len(segment)
        return "".join([*parts, text[cursor:]])

    def _doubtful_words(self, code_points: np.ndarray) -> np.ndarray:
        """Return the start offsets of words that mix letters with leetspeak, have unusual repeats or contain separators."""
        code_points = np.pad(code_points, (1, 4))
        symbols = self.table.take(code_points)
        is_glyph = symbols != BOUNDARY
        is_letter = symbols >= FIRST_LETTER
        is_leet = is_glyph & ~is_letter
        is_separator = np.isin(code_points, to_code_points(SEPARATORS), kind="sort")

        def shift(values: np.ndarray, offset: int) -> np.ndarray:
            return values[1 + offset : len(values) - 4 + offset]

        is_word_start = shift(is_glyph, 0) & ~shift(is_glyph, -1)
        is_suspicious = shift(is_leet, 0) & (
            shift(is_letter, 1)
            | shift(is_letter, -1) & (shift(code_points, 0) != ord("!"))
        )
        is_suspicious |= (
            shift(is_letter, 0)
            & (shift(code_points, 0) == shift(code_points, 1))
            & (shift(code_points, 0) == shift(code_points, 2))
        )
        is_suspicious |= (
            shift(is_letter, 0)
            & shift(is_separator, 1)
            & (shift(code_points, 1) != ord(" "))
            & shift(is_letter, 2)
        )
        single_glyph_follows = shift(is_glyph, 2) & ~shift(is_glyph, 3) | shift(
            is_separator, 2
        ) & shift(is_glyph, 3) & ~shift(is_glyph, 4)
        is_suspicious |= is_word_start & shift(is_separator, 1) & single_glyph_follows
        doubled_positions = np.flatnonzero(
            shift(is_letter, 0) & (shift(code_points, 0) == shift(code_points, 1))
        )
        is_suspicious[
            doubled_positions[self._odd_doublings(symbols[1:], doubled_positions)]
        ] = True
        word_starts = np.flatnonzero(is_word_start)
        return np.unique(
            word_starts[
                np.searchsorted(
                    word_starts, np.flatnonzero(is_suspicious), side="right"
                )
                - 1
            ]
        )

    def _odd_doublings(
        self, symbols: np.ndarray, doubled_positions: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the doubled letters that may decode to a single letter.

        A pair is flagged if collapsing it saves at least `DOUBLING_COST`, or if the next pair is close enough to affect
        the result.
        """
        surprisal = np.asarray(self.surprise)
        context_windows = np.pad(symbols, NGRAM_ORDER)[
            doubled_positions + np.arange(2, 2 * NGRAM_ORDER + 1)[:, None]
        ]

        def sum_surprisal(windows: np.ndarray) -> np.ndarray:
            state = np.zeros(len(doubled_positions), np.int32)
            total = np.zeros(len(doubled_positions))
            for symbol in windows:
                ngram = state * SYMBOLS + symbol
                total += surprisal[ngram]
                state = ngram % SYMBOLS ** (NGRAM_ORDER - 1) * (symbol != BOUNDARY)
            return total

        is_suspicious = (
            sum_surprisal(context_windows)
            - sum_surprisal(np.delete(context_windows, NGRAM_ORDER - 1, axis=0))
            >= DOUBLING_COST
        )
        is_suspicious[:-1] |= np.diff(doubled_positions) <= NGRAM_ORDER
        return is_suspicious


def build_lattice(segment: str) -> Lattice:
    """Return the candidate readings and costs for each run of one character. A segment without letters is kept as is."""
    if not any(char.isalpha() for char in segment):
        return [[(segment, 0.0)]]
    separator_cost = (
        SPACING_COST if _SPACED_WORD_PATTERN.fullmatch(segment) else SPLITTING_COST
    )
    return [
        _get_candidate_readings(char, len(list(run)), separator_cost)
        for char, run in groupby(segment)
    ]


def _get_candidate_readings(
    char: str, run_length: int, separator_cost: float
) -> list[tuple[str, float]]:
    if char in SEPARATORS:
        return [(char * run_length, 0.0), ("", separator_cost)]
    if run_length == 1 and char not in LEETSPEAK:
        return [(char, 0.0)]
    length_costs = {run_length: 0.0} | dict.fromkeys(
        range(1, min(run_length, 3)), STRETCH_COST if run_length > 2 else DOUBLING_COST
    )
    letter_costs = {char: 0.0} | dict.fromkeys(
        LEETSPEAK.get(char, ""), SUBSTITUTION_COST
    )
    return [
        (letter * length, letter_cost + length_cost)
        for letter, letter_cost in letter_costs.items()
        for length, length_cost in length_costs.items()
        if length == run_length or letter.isalpha()
    ]


def _smooth_probabilities(
    ngrams: np.ndarray, counts: np.ndarray, order: int, lower_order_probs: np.ndarray
) -> np.ndarray:
    """Estimate P(symbol | context) from n-gram suffixes of length `order`, interpolated with `lower_order_probs`."""
    suffix_counts = np.bincount(
        ngrams % SYMBOLS**order, counts, SYMBOLS**order
    ).reshape([SYMBOLS] * order)
    distinct_successors = np.maximum(
        np.count_nonzero(suffix_counts, axis=-1, keepdims=True), 1
    )
    return (suffix_counts + distinct_successors * lower_order_probs) / (
        suffix_counts.sum(axis=-1, keepdims=True) + distinct_successors
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count n-grams within words. A word boundary resets the context, just as it resets the decoder's state."""
    symbol_table = build_symbol_table()
    counts = np.zeros(SYMBOLS**NGRAM_ORDER, np.int64)
    for batch in slice_batches(batches, "text"):
        text = "".join(
            f"{text.lower()} " for text in batch["text"].drop_null().to_pylist()
        )
        symbols = np.pad(symbol_table.take(to_code_points(text)), (NGRAM_ORDER - 1, 0))
        ngrams = symbols[NGRAM_ORDER - 1 :].astype(np.int32)
        in_same_word = True
        for lag in range(1, NGRAM_ORDER):
            lagged_symbols = symbols[NGRAM_ORDER - 1 - lag : -lag]
            in_same_word = in_same_word & (lagged_symbols != BOUNDARY)
            ngrams += (lagged_symbols * in_same_word).astype(np.int32) * SYMBOLS**lag
        np.add.at(counts, ngrams, 1)
    observed_ngrams = np.flatnonzero(counts)
    yield pa.record_batch({"ngram": observed_ngrams, "count": counts[observed_ngrams]})
