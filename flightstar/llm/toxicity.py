"""Toxicity scoring that is robust to obfuscated spelling.

Texts are normalized by `deobfuscation` and then scored by a noisy-OR over learned *cues*, each of which makes a text
toxic with some probability. A cue is a word, a stem, or two distinct words sharing a stem that is non-toxic on its own.
A single insult therefore has the same weight regardless of text length.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightstar.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    segment_ids,
    find_run_offsets,
)
from flightstar.llm.deobfuscation import (
    FIRST_LETTER,
    Deobfuscator,
    to_code_points,
    train_character_model,
)
from flightstar.llm.frames import (
    BatchFunction,
    add_arrow_columns,
    sample_labelled_documents,
    write_and_release_shuffle,
    to_valid_utf8,
)
from flightstar.llm.hashing import hash_spans, mix64

# Word prefixes of these lengths are also features, so the model generalizes across inflections.
STEM_LENGTHS = (4, 5, 6, 7)
# Select several disjoint cue sets (covers). With only one, a text with several insults is explained by the first, and
# the others are never learned. Cues in the extra (spare) covers must have a high weight and explain many toxic texts.
COVERS = 8
SPARE_CUE_STRENGTH = 0.99
SPARE_CUE_SHARE = 0.05

_CUE_WEIGHT_GRID = np.array([0.05, 0.1, 0.2, 0.35, 0.5, 0.65, 0.8, 0.9, 0.95, 0.99])
# Maximum features and document ids per page of candidates. Pages are fetched until no viable candidate remains.
_PAGE_FEATURES = 1 << 13
_PAGE_HOLDERS = 1 << 18
_ROUNDING_TOLERANCE = 1e-6


@dataclass(frozen=True)
class ToxicityModel:
    """Trained parameters: character model, sorted cue hashes, cue weights and leak (score of a text with no cues)."""

    surprise: np.ndarray
    cues: np.ndarray
    strengths: np.ndarray
    leak: float


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = 12_000, seed: int = 0
) -> ToxicityModel:
    """Train the character model on all documents and learn cues from at most `max_rows` labelled documents.

    `labels` has `doc_id` and `label` columns (1 for toxic, 0 otherwise). Without toxic examples, every text scores 0.
    """
    char_model = train_character_model(docs)
    broadcast_char_model = docs.sparkSession.sparkContext.broadcast(char_model)

    def make_batch_fn() -> BatchFunction:
        deobfuscator = Deobfuscator(broadcast_char_model.value)

        def featurize_batch(texts: pa.Array) -> list[pa.Array]:
            text_idx, features = _extract_features(
                deobfuscator.restore(texts.to_pylist()), deobfuscator.table
            )
            return [
                to_list_array(
                    features[np.argsort(text_idx)],
                    lengths_to_offsets(np.bincount(text_idx, minlength=len(texts))),
                )
            ]

        return featurize_batch

    sample = sample_labelled_documents(docs, labels, max_rows, seed)
    examples = write_and_release_shuffle(
        add_arrow_columns(sample, "text", "features array<long>", make_batch_fn).drop(
            "text"
        )
    )
    broadcast_char_model.destroy()
    return ToxicityModel(char_model, *_learn_cues(examples))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `restored` (the full deobfuscated `text`) and `score` (the probability that it is toxic).

    Null texts are treated as empty. All rows are preserved, including duplicates, and existing `restored` or `score`
    columns are overwritten.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    def make_batch_fn() -> BatchFunction:
        local_model = ToxicityModel(**broadcast_model.value)
        deobfuscator = Deobfuscator(local_model.surprise)
        cue_prefilter = np.zeros(1 << 16, bool)
        cue_prefilter[local_model.cues.astype(np.uint16)] = True

        def score_batch(texts: pa.Array) -> list[pa.Array]:
            restored = deobfuscator.restore(texts.to_pylist())
            text_idx, features = _extract_features(restored, deobfuscator.table)
            hits = np.flatnonzero(cue_prefilter[features.astype(np.uint16)])
            hits = hits[np.isin(features[hits], local_model.cues)]
            weights = local_model.strengths[
                np.searchsorted(local_model.cues, features[hits])
            ]
            nontoxic_probs = np.exp(
                np.bincount(text_idx[hits], np.log1p(-weights), len(texts))
            )
            return [
                pa.array(restored, pa.string()),
                pa.array(1 - (1 - local_model.leak) * nontoxic_probs),
            ]

        return score_batch

    return add_arrow_columns(
        docs.withColumn("text", to_valid_utf8()),
        "text",
        "restored string, score double",
        make_batch_fn,
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Return the rows that score below `threshold`, dropping any `restored` or `score` columns."""
    return (
        score_toxicity(docs, model)
        .filter(F.col("score") < threshold)
        .drop("restored", "score")
    )


def _extract_features(
    texts: list[str], table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of each distinct feature per text. Words are runs of letters."""
    code_points = to_code_points("\n".join(texts))
    boundaries = np.flatnonzero(
        np.diff(np.pad(table.take(code_points) >= FIRST_LETTER, 1))
    )
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    text_idx = segment_ids(
        np.diff(
            np.searchsorted(
                starts, lengths_to_offsets([len(text) + 1 for text in texts])
            )
        )
    )

    def group_by_prefix(
        words: np.ndarray, prefix_lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Group words by text and prefix, returning one word index, the prefix hash and the word count per group."""
        hashes = hash_spans(
            code_points.view(np.uint8), 2 * starts[words], 2 * prefix_lengths
        )
        keys = hashes + text_idx[words].astype(np.uint64)
        order = np.argsort(keys)
        run_offsets = find_run_offsets(keys[order])
        return (
            words[order[run_offsets[:-1]]],
            hashes[order[run_offsets[:-1]]],
            np.diff(run_offsets),
        )

    words, hashes, _ = group_by_prefix(np.arange(len(starts)), lengths)
    feature_groups = [(words, hashes)]
    for stem_length in STEM_LENGTHS:
        eligible_words = words[lengths[words] >= stem_length]
        word_idx, stems, counts = group_by_prefix(
            eligible_words, np.full(len(eligible_words), stem_length)
        )
        feature_groups += [
            (word_idx, ~stems),
            (word_idx[counts > 1], mix64(stems[counts > 1])),
        ]
    word_idx, features = map(np.concatenate, zip(*feature_groups))
    return text_idx[word_idx], features.view(np.int64)


def _learn_cues(examples: DataFrame) -> tuple[np.ndarray, np.ndarray, float]:
    labels = examples.select("doc_id", "label").toArrow().sort_by("doc_id")
    doc_ids = labels["doc_id"].to_numpy()
    toxic = labels["label"].to_numpy() == 1
    candidates, min_gain = _find_candidate_features(examples, toxic)

    primary, *spares = (
        _NoisyOrCover(toxic, min_gain, spare=i > 0) for i in range(COVERS)
    )
    cue_weights = {}
    has_cue = np.zeros(len(toxic), bool)
    for feature, may_be_spare, postings in _iter_ranked_candidates(
        candidates, lambda df: primary.screen(df, doc_ids)
    ):
        text_idx = np.searchsorted(doc_ids, np.sort(postings))
        for cover in (primary, *spares) if may_be_spare else (primary,):
            if weight := cover.offer(text_idx):
                cue_weights[feature], has_cue[text_idx] = weight, True
                break
    cues = sorted(cue_weights)
    leak = float(toxic[~has_cue].sum() / (np.count_nonzero(~has_cue) + 1))
    return np.array(cues, np.int64), np.array([cue_weights[cue] for cue in cues]), leak


def _find_candidate_features(
    examples: DataFrame, toxic: np.ndarray
) -> tuple[DataFrame, float]:
    """Return features associated with toxicity, with their document ids in `holders`, and the minimum cue gain."""
    doc_features = examples.selectExpr(
        "doc_id", "label", "explode(features) AS feature"
    )
    agg_exprs = (
        "sum(label) AS toxic",
        "count(*) AS texts",
        "collect_list(doc_id) AS holders",
    )
    counts = write_and_release_shuffle(
        doc_features.groupBy("feature").agg(*map(F.expr, agg_exprs)).filter("toxic > 1")
    )

    base_rate = float((toxic.sum() + 1) / (len(toxic) + 2))
    positives = F.col("toxic")
    negatives = F.expr("texts - toxic")
    rate = F.expr("toxic / (texts + 1)")
    # Log-likelihood ratio of the feature's toxicity rate against the base rate.
    llr = positives * F.log(rate / base_rate) + negatives * F.log(
        (1 - rate) / (1 - base_rate)
    )
    # With more non-toxic texts than this bound allows, a lower weight always fits better than the spare cue weight.
    spare_weight = SPARE_CUE_STRENGTH
    lower_weight = _CUE_WEIGHT_GRID[_CUE_WEIGHT_GRID < SPARE_CUE_STRENGTH].max()
    is_pure = negatives * math.log(
        (1 - lower_weight) / (1 - spare_weight)
    ) <= positives * math.log(spare_weight / lower_weight)
    new_columns = {
        "evidence": llr,
        "may_be_spare": is_pure & (positives >= float(SPARE_CUE_SHARE * toxic.sum())),
    }
    # The minimum gain is roughly what the best of this many features would achieve by chance.
    return counts.filter(rate > base_rate).withColumns(new_columns), math.log(
        counts.count() + 2
    )


def _iter_ranked_candidates(
    candidates: DataFrame, filter_fn: Callable[[DataFrame], DataFrame]
) -> Iterator[tuple[int, bool, np.ndarray]]:
    """Yield `(feature, may_be_spare, holders)` by descending evidence, reapplying `filter_fn` for each page."""
    sort_keys = [("evidence", "descending"), ("feature", "ascending")]
    remaining = candidates
    while True:
        doc_counts = filter_fn(remaining).select("evidence", "feature", "texts")
        doc_counts = (
            doc_counts.orderBy(F.desc("evidence"), "feature")
            .limit(_PAGE_FEATURES)
            .toArrow()
        )
        if not len(doc_counts):
            return
        page_size = max(
            np.count_nonzero(
                np.cumsum(doc_counts["texts"].to_numpy()) <= _PAGE_HOLDERS
            ),
            1,
        )
        evidence, feature = (
            doc_counts[name][page_size - 1].as_py() for name, _ in sort_keys
        )
        after_cursor = (F.col("evidence") < evidence) | (
            F.col("evidence") == evidence
        ) & (F.col("feature") > feature)
        page = filter_fn(remaining.filter(~after_cursor)).toArrow().sort_by(sort_keys)
        postings = (ids.values.to_numpy() for ids in page["holders"])
        yield from zip(
            page["feature"].to_pylist(), page["may_be_spare"].to_pylist(), postings
        )
        if page_size == len(doc_counts) < _PAGE_FEATURES:
            return
        remaining = candidates.filter(after_cursor)


class _NoisyOrCover:
    """Greedy selector for one cue set. `unexplained` holds each text's probability that no selected cue fires."""

    def __init__(self, toxic: np.ndarray, min_gain: float, spare: bool) -> None:
        self.toxic = toxic
        self.min_gain = min_gain
        self.spare = spare
        self.unexplained = np.ones(len(toxic))
        self.leak = (toxic.sum() + 1) / (len(toxic) + 2)

    def offer(self, text_idx: np.ndarray) -> float:
        """Accept the feature found in the given texts if it improves the label log-likelihood by at least `min_gain`.

        Return its weight, or 0 if it is rejected.
        """
        residuals = self.unexplained[text_idx[self.toxic[text_idx]]]
        if self.spare and residuals.sum() < SPARE_CUE_SHARE * np.count_nonzero(
            self.toxic
        ):
            return 0.0
        gains = _log_likelihood_gains((1 - self.leak) * residuals).sum(axis=1)
        gains += (len(text_idx) - len(residuals)) * np.log1p(-_CUE_WEIGHT_GRID)
        weight = _CUE_WEIGHT_GRID[gains.argmax()]
        if gains.max() < self.min_gain or self.spare and weight < SPARE_CUE_STRENGTH:
            return 0.0
        self.unexplained[text_idx] *= 1 - weight
        self.leak = (self.unexplained[self.toxic].sum() + 1) / (
            self.unexplained.sum() + 2
        )
        return weight

    def screen(self, candidates: DataFrame, doc_ids: np.ndarray) -> DataFrame:
        """Filter to candidates that are eligible as spare cues or that this cover could still accept.

        `unexplained` never increases, so a feature's current gain at the minimum leak bounds its future gain.
        """
        toxic = self.toxic
        nontoxic_probs = (1 - 1 / (len(doc_ids) + 2)) * self.unexplained

        def compute_max_gain(postings: pa.ListArray) -> list[pa.Array]:
            gain_matrix = np.where(
                toxic,
                _log_likelihood_gains(nontoxic_probs),
                np.log1p(-_CUE_WEIGHT_GRID)[:, None],
            )
            text_idx = np.searchsorted(doc_ids, postings.flatten().to_numpy())
            starts = lengths_to_offsets(postings.value_lengths().to_numpy())[:-1]
            return [
                pa.array(
                    np.max(
                        [
                            np.add.reduceat(gains[text_idx], starts)
                            for gains in gain_matrix
                        ],
                        axis=0,
                    )
                )
            ]

        scored = add_arrow_columns(
            candidates, "holders", "gain double", lambda: compute_max_gain
        )
        return scored.filter(
            F.col("may_be_spare")
            | (F.col("gain") >= self.min_gain - _ROUNDING_TOLERANCE)
        )


def _log_likelihood_gains(nontoxic_probs: np.ndarray) -> np.ndarray:
    """Return the log-likelihood gain per cue weight and toxic text, given each text's current non-toxic probability."""
    return np.log1p(-np.outer(1 - _CUE_WEIGHT_GRID, nontoxic_probs)) - np.log1p(
        -nontoxic_probs
    )
