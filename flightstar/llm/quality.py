"""A fastText-style quality classifier using supervised subword embeddings (Joulin et al., "Bag of Tricks", 2017).

Words, word bigrams and character n-grams are hashed into a learned embedding table. A document is represented by the
mean of its embeddings, and a softmax layer maps that to the probabilities of the two labels.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightstar.llm.arrays import PackedTexts
from flightstar.llm.frames import (
    add_arrow_columns,
    sample_labelled_documents,
    write_and_release_shuffle,
    to_valid_utf8,
)
from flightstar.llm.hashing import GOLDEN_RATIO_64, MIX_MULTIPLIERS, split_words

BUCKET_BITS = 17
EMBEDDING_DIM = 8
CHAR_NGRAM_SIZES = (3, 4, 5)
# Approximate size of the sample partition that each task trains on.
PARTITION_BYTES = 8 << 20

_CHARS_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class QualityModel:
    """Model parameters: one embedding per hash bucket, and a softmax layer with one column per label."""

    embeddings: np.ndarray
    output: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        # Averaging and the output layer are both linear, so each bucket's embedding can be projected up front.
        margins = self.embeddings @ (self.output[:, 1] - self.output[:, 0])
        mean_margins = []
        for feature_batches in _extract_features(texts):
            totals = [
                (margins.take(buckets).sum(dtype=np.float64), len(buckets))
                for buckets in feature_batches
            ]
            total, count = map(sum, zip(*totals))
            mean_margins.append(total / count)
        return 0.5 + 0.5 * np.tanh(np.array(mean_margins) / 2)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 8000,
    steps: int = 6000,
    learning_rate: float = 0.3,
    seed: int = 0,
) -> QualityModel:
    """Train on the full text of at most `max_rows` documents labelled 0 or 1 in `labels` (`doc_id`, `label`).

    The sample is hash-partitioned. Each task runs `steps` SGD steps on one partition from the same initial parameters,
    and the resulting parameters are averaged. With no labelled documents, the model scores everything 0.5.
    """
    sample = sample_labelled_documents(docs, labels, max_rows, seed)
    partition_count = (
        sample.agg(F.expr("sum(octet_length(text))")).first()[0] or 0
    ) // PARTITION_BYTES + 1

    def train_partition(partition: pa.Table) -> pa.Table:
        partition = partition.sort_by("doc_id")
        model = _run_sgd(
            partition["text"], partition["label"].to_numpy(), steps, learning_rate, seed
        )
        parameters = np.vstack([model.embeddings, model.output.T]).tobytes()
        return pa.table({"rows": [len(partition)], "parameters": [parameters]})

    partitions = sample.withColumn(
        "part", F.expr(f"pmod(xxhash64(doc_id), {partition_count})")
    ).groupBy("part")
    weighted_sum = np.zeros(((1 << BUCKET_BITS) + 2, EMBEDDING_DIM))
    row_count = 0
    for result in write_and_release_shuffle(
        partitions.applyInArrow(train_partition, "rows long, parameters binary")
    ).toLocalIterator():
        weighted_sum += np.float64(result.rows) * np.frombuffer(
            result.parameters, np.float32
        ).reshape(weighted_sum.shape)
        row_count += result.rows
    mean_parameters = (weighted_sum / max(row_count, 1)).astype(np.float32)
    return QualityModel(mean_parameters[:-2], mean_parameters[-2:].T)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a `score` column with the probability of label 1, computed from the full `text` alone.

    Null text is scored as empty. All rows are kept, including duplicates, and any existing `score` column is replaced.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    def score_batch(texts: pa.Array) -> list[pa.Array]:
        return [pa.array(QualityModel(**broadcast_model.value).scores(texts))]

    return add_arrow_columns(
        docs.withColumn("text", to_valid_utf8()),
        "text",
        "score double",
        lambda: score_batch,
    )


def _run_sgd(
    texts: pa.Array, labels: np.ndarray, steps: int, learning_rate: float, seed: int
) -> QualityModel:
    examples = []
    for feature_batches in _extract_features(texts):
        buckets, counts = np.unique(
            np.concatenate(list(feature_batches), dtype=np.int32), return_counts=True
        )
        examples.append((buckets, (counts / counts.sum()).astype(np.float32)))

    rng = np.random.default_rng(seed)
    embeddings = np.zeros((1 << BUCKET_BITS, EMBEDDING_DIM), np.float32)
    output = rng.normal(0, EMBEDDING_DIM**-0.5, (EMBEDDING_DIM, 2)).astype(np.float32)
    example_order = np.concatenate(
        [rng.permutation(len(examples)) for _ in range(steps // len(examples) + 1)]
    )
    for step, example_index in enumerate(example_order[:steps]):
        buckets, frequencies = examples[example_index]
        vectors = embeddings.take(buckets, axis=0)
        hidden = frequencies @ vectors
        logits = hidden @ output
        error = np.exp(logits - np.logaddexp(*logits))
        error[labels[example_index]] -= 1
        error *= learning_rate * (1 - step / steps)
        # Normalize so the mean embedding moves equally for any text length; otherwise long texts barely update it.
        embeddings[buckets] = vectors - np.outer(
            frequencies / (frequencies @ frequencies), output @ error
        )
        output -= np.outer(hidden / (1 + hidden @ hidden), error)
    return QualityModel(embeddings, output)


def _extract_features(column: pa.Array) -> Iterator[Iterator[np.ndarray]]:
    """Yield the hash buckets of each text's features, batched into one or more arrays."""
    words = split_words(PackedTexts.of(column), fold_case=False)
    for text, word_hashes in zip(
        column.fill_null("").to_pylist(), np.split(words.hashes, words.bounds[1:-1])
    ):
        yield (
            (batch * GOLDEN_RATIO_64 >> np.uint64(64 - BUCKET_BITS)).view(np.int64)
            for batch in _hash_features(text, word_hashes)
        )


def _hash_features(text: str, word_hashes: np.ndarray) -> Iterator[np.ndarray]:
    # Every text gets an end-of-text token. All repeated-word bigrams share one feature, so repetition is learned once.
    yield np.concatenate(
        [np.ones(1, np.uint64), word_hashes, word_hashes[1:] - word_hashes[:-1]]
    )
    padded = f" {text} "
    max_ngram_size = max(CHAR_NGRAM_SIZES)
    for batch_start in range(0, len(padded), _CHARS_PER_BATCH):
        chunk = padded[
            batch_start : batch_start + _CHARS_PER_BATCH + max_ngram_size - 1
        ]
        ngram_hashes = code_points = np.frombuffer(
            chunk.encode("utf-32-le"), np.uint32
        ).astype(np.uint64)
        for ngram_size in range(2, max_ngram_size + 1):
            ngram_hashes = (
                ngram_hashes[:-1] * MIX_MULTIPLIERS[0] + code_points[ngram_size - 1 :]
            )
            if ngram_size in CHAR_NGRAM_SIZES:
                yield ngram_hashes[:_CHARS_PER_BATCH]
