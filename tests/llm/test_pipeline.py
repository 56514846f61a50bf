"""Test the pipeline stages on a corpus with injected cases, and every job on empty tables. All texts are synthetic."""

from __future__ import annotations

import random

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from flightstar.llm import jobs
from flightstar.llm.bpe import decode
from flightstar.storage import materialize
from tests.builders import make_arrow_table
from tests.compare import to_sorted_tuples
from tests.llm.corpora import TEXT_SCHEMA, apply_random_edits, words

DOCUMENT_SCHEMA = {
    **TEXT_SCHEMA,
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}
TABLE_SCHEMAS = {
    "documents": DOCUMENT_SCHEMA
    | dict.fromkeys(["score", "kept", "size", "others"], "string"),
    "labels": {"doc_id": "bigint", "quality": "int", "toxic": "int"},
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
    "embeddings": {"vec_id": "bigint", "embedding": "array<float>"},
}


def write_corpus_folder(folder, **tables):
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def test_each_stage_transforms_rows_and_preserves_schema(spark, tmp_path):
    rng = random.Random(10)
    clean_docs = {doc_id: words(rng, 100) for doc_id in range(40)}
    toxic_docs = {doc_id: [*words(rng, 50), "idiot"] for doc_id in range(40, 60)}
    injected_docs = {
        60: [*words(rng, 50), "1d10t"],
        61: clean_docs[0],
        62: apply_random_edits(rng, clean_docs[1], 1),
        63: ["«", *clean_docs[2][:60], "»"],
        64: clean_docs[3][:40],
    }
    texts = {
        doc_id: " ".join(tokens)
        for doc_id, tokens in (clean_docs | toxic_docs | injected_docs).items()
    } | {65: None, 66: ""}
    rows = [
        {
            "doc_id": doc_id,
            "text": text,
            "source": [None, "a", "b"][doc_id % 3],
            "n_chars": 0,
            "score": "mine",
        }
        for doc_id, text in texts.items()
    ]
    labels = [
        {"doc_id": doc_id, "toxic": int(doc_id in toxic_docs)} for doc_id in range(60)
    ]
    data_dir = write_corpus_folder(
        tmp_path, documents=[*rows, rows[5], {"text": "no id"}], labels=labels
    )

    results = [jobs.read_corpus_table(spark, data_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], data_dir)))
    input_df, non_toxic_df, deduplicated_df, trimmed_df, mixed_df, encoded_df = results

    assert all(df.dtypes == input_df.dtypes for df in results[:-1]) and set(
        to_sorted_tuples(mixed_df, "score")
    ) == {("mine",)}
    assert {row.doc_id for row in non_toxic_df.collect()} == {
        None,
        *clean_docs,
        *range(61, 67),
    }
    assert to_sorted_tuples(deduplicated_df, "doc_id") == [
        (doc_id,) for doc_id in (*clean_docs, 63, 64, 65, 66)
    ]
    unchanged_rows = [(doc_id, texts[doc_id], 0) for doc_id in clean_docs]
    assert to_sorted_tuples(trimmed_df, "doc_id", "text", "n_chars") == [
        *unchanged_rows,
        (63, "« »", 3),
        (65, None, 0),
        (66, "", 0),
    ]
    assert dict(mixed_df.filter("doc_id < 40").groupBy("source").count().collect()) == {
        "a": 26,
        "b": 11,
        None: 23,
    }
    decoded_rows = to_sorted_tuples(
        decode(encoded_df, jobs.load_corpus_tokenizer()), "doc_id", "decoded_text"
    )
    assert decoded_rows == to_sorted_tuples(mixed_df.fillna(""), "doc_id", "text")


@pytest.mark.parametrize(
    "job", [corpus_pipeline.run, *(getattr(jobs, name) for name in jobs.__all__)]
)
def test_job_returns_no_rows_for_empty_tables(spark, tmp_path, job):
    assert job(spark, write_corpus_folder(tmp_path)).collect() == []
