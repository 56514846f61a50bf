"""Preprocessing pipeline that turns raw documents into training tokens.

The stages filter toxic documents, drop near-duplicates, remove repeated substrings, resample by source and tokenize.
Each takes (spark, docs, sf_dir), where `sf_dir` is the data directory, and all but the last preserve the columns of
`docs`. Null and empty texts pass through and produce no tokens, and empty input produces empty output.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightstar.llm import jobs
from flightstar.llm.bpe import encode
from flightstar.llm.frames import write_and_release_shuffle, transform_column_subset
from flightstar.llm.jaccard import drop_near_duplicates
from flightstar.llm.mixing import assign_cyclic_weights, mix_sources
from flightstar.llm.repeats import remove_repeats
from flightstar.llm.toxicity import drop_toxic
from flightstar.storage import create_scratch_folder, scratch_scope


def filter_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the documents and labels in `sf_dir`."""
    model = jobs.train_corpus_toxicity_model(spark, sf_dir)
    return transform_column_subset(
        docs,
        ["text"],
        partial(drop_toxic, model=model, threshold=jobs.TOXICITY_THRESHOLD),
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate group. Null ids are dropped and repeated ids are deduplicated."""
    return transform_column_subset(docs, ["doc_id", "text"], drop_near_duplicates)


def remove_repeated_substrings(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated spans of 100 bytes or more, recompute `n_chars`, and drop documents that become empty."""

    def strip_repeats(df: DataFrame) -> DataFrame:
        deduped_df = remove_repeats(df).filter("n_removed = 0 OR kept_text <> ''")
        n_chars = F.expr("if(n_removed = 0, n_chars, length(kept_text))")
        return deduped_df.withColumns({"text": F.col("kept_text"), "n_chars": n_chars})

    return transform_column_subset(docs, ["doc_id", "text", "n_chars"], strip_repeats)


def resample_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each source meets its target. Repeated documents keep their id."""
    weights = assign_cyclic_weights(docs, jobs.WEIGHT_CYCLE)
    resample = partial(
        mix_sources,
        weights=weights,
        budget_share=jobs.BUDGET_SHARE,
        max_epochs=jobs.MAX_EPOCHS,
    )
    return transform_column_subset(docs, ["doc_id", "text", "source"], resample)


def tokenize_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and return `doc_id`, `lang`, `source`, `n_tokens` and `token_ids`."""
    tokens_df = encode(
        docs.select("doc_id", "lang", "source", "text"),
        jobs.load_corpus_tokenizer(),
        offsets=False,
    )
    return tokens_df.selectExpr(
        "doc_id", "lang", "source", "bigint(size(token_ids)) AS n_tokens", "token_ids"
    )


STAGES = [
    ("toxicity", filter_toxic_documents),
    ("ngram_jaccard_join", deduplicate_documents),
    ("suffix_array_dedup", remove_repeated_substrings),
    ("source_mixing", resample_by_source),
    ("byte_level_bpe", tokenize_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`.

    Each stage's output is written to shared scratch storage and read back, and its intermediate data is released.
    """
    docs = jobs.read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        path = f"{create_scratch_folder(spark)}/rows"
        with scratch_scope(spark):
            docs = write_and_release_shuffle(stage(spark, docs, sf_dir), path)
    return docs
