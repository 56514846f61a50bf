"""Jobs that run each operator with its production settings on the full tables in a data directory.

The directory contains `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality, toxic), `pages`
(page_id, url, html) and `embeddings` (vec_id, embedding), each stored as `<name>.parquet`.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from flightstar.llm.bpe import load_tiktoken_ranks, encode_and_decode
from flightstar.llm.html_text import extract_text
from flightstar.llm.inner_products import build_norm_index, quantize, top_inner_products
from flightstar.llm.jaccard import find_near_duplicate_groups
from flightstar.llm.mixing import assign_cyclic_weights, plan_mix
from flightstar.llm.neighbours import build_graph_index, find_nearest_neighbours
from flightstar.llm.passages import remove_passages
from flightstar.llm.quality import score_quality, train_quality_model
from flightstar.llm.repeats import remove_repeats
from flightstar.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model

__all__ = [
    "page_texts",
    "quality_scores",
    "toxicity_scores",
    "near_duplicates",
    "repeated_passages",
    "repeated_bytes",
    "source_mix",
    "token_digests",
    "embedding_neighbours",
    "embedding_top_products",
]

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
WEIGHT_CYCLE = (3, 1, 2)
BUDGET_SHARE = 1.5
MAX_EPOCHS = 2
QUALITY_THRESHOLD = 0.5
TOXICITY_THRESHOLD = 0.3

_REMOVAL_SUMMARY_COLUMNS = (
    "doc_id",
    "n_bytes",
    "n_removed",
    "bigint(size(removed)) AS n_spans",
)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title and formatted visible text of each web page."""
    return extract_text(
        read_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
    ).drop("html")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, holding out a third of them from training."""
    docs = _read_texts(spark, data_dir)
    held_out = _in_fold(1, of=3)
    model = train_quality_model(
        docs, _read_training_labels(spark, data_dir, "quality", held_out)
    )
    return _select_predictions(score_quality(docs, model), held_out, QUALITY_THRESHOLD)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic, holding out a quarter of them from training."""
    scored = score_toxicity(
        _read_texts(spark, data_dir), train_corpus_toxicity_model(spark, data_dir)
    )
    return _select_predictions(scored, _in_toxicity_holdout(), TOXICITY_THRESHOLD)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linked by a Jaccard similarity of at least 0.75 on five-word shingles."""
    return find_near_duplicate_groups(_read_texts(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove near-duplicate passages of 50 or more words, returning the remaining text and the removed passages."""
    source_ids_expr = "sort_array(array_distinct(passages.source_id)) AS source_doc_ids"
    return remove_passages(_read_texts(spark, data_dir)).selectExpr(
        *_REMOVAL_SUMMARY_COLUMNS, source_ids_expr, "passages", "kept_text AS text"
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 100-byte substring that also starts earlier in the corpus, and summarize removals per document."""
    return remove_repeats(_read_texts(spark, data_dir)).selectExpr(
        *_REMOVAL_SUMMARY_COLUMNS, "sha2(kept, 256) AS kept_sha256"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document for a mix of 1.5 times the corpus size, capped at two epochs."""
    docs = read_corpus_table(spark, data_dir, "documents")
    planned = plan_mix(
        docs, assign_cyclic_weights(docs, WEIGHT_CYCLE), BUDGET_SHARE, MAX_EPOCHS
    )
    return planned.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded bytes."""
    return encode_and_decode(
        _read_texts(spark, data_dir), load_corpus_tokenizer(tokenizer_dir)
    ).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 approximate nearest neighbours by Euclidean distance for every hundredth id."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        build_graph_index(vectors), vectors.filter("vec_id % 100 = 0"), count=10
    )


def embedding_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top 5 inner products for every fiftieth id, with components quantized in steps of 1/256."""
    vectors = quantize(read_corpus_table(spark, data_dir, "embeddings"), 256)
    return top_inner_products(
        build_norm_index(vectors), vectors.filter("vec_id % 50 = 0"), count=5
    )


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_corpus_tokenizer(tokenizer_dir: str | None = None) -> Tokenizer:
    """Load the multilingual byte-level tokenizer from a local directory, which defaults to `$TOKENIZER_DIR`."""
    return load_tiktoken_ranks(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )


def train_corpus_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on a data directory, excluding the labels of the held-out quarter."""
    return train_toxicity_model(
        _read_texts(spark, data_dir),
        _read_training_labels(spark, data_dir, "toxic", _in_toxicity_holdout()),
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _in_fold(fold: int, of: int) -> Column:
    return F.expr(f"crc32(CAST(doc_id AS string)) % {of} <=> {fold}")


def _in_toxicity_holdout() -> Column:
    return _in_fold(2, of=4)


def _read_training_labels(
    spark: SparkSession, data_dir: str, column: str, held_out: Column
) -> DataFrame:
    return (
        read_corpus_table(spark, data_dir, "labels")
        .filter(~held_out)
        .selectExpr("doc_id", f"{column} AS label")
    )


def _select_predictions(
    scored: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
