"""Helpers for building and reading small synthetic test corpora."""

from __future__ import annotations

import random
from collections.abc import Iterable
from string import ascii_lowercase

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightstar.plain_sql import load_sql
from tests.builders import make_dataframe

TEXT_SCHEMA = {"doc_id": "bigint", "text": "string"}


def make_documents(
    spark: SparkSession, rows: Iterable[tuple], *extra_columns: str
) -> DataFrame:
    """Build a (doc_id, text) DataFrame, with any extra columns set to 'mine' to test name collisions."""
    return make_dataframe(spark, rows, TEXT_SCHEMA).withColumns(
        dict.fromkeys(extra_columns, F.lit("mine"))
    )


def words(rng: random.Random, count: int) -> list[str]:
    """Generate random words that are very unlikely to repeat."""
    return [
        "".join(rng.choices(ascii_lowercase, k=rng.randint(4, 9))) for _ in range(count)
    ]


def apply_random_edits(
    rng: random.Random, original: list[str], num_edits: int
) -> list[str]:
    """Return a copy with the given number of random word substitutions, insertions or deletions."""
    edited = list(original)
    for _ in range(num_edits):
        index = rng.randrange(len(edited))
        edited[index : index + 1] = rng.choice(
            [words(rng, 1), [edited[index], *words(rng, 1)], []]
        )
    return edited


def read_input_table(data_dir: str, name: str) -> pa.Table:
    """Read an input table from Parquet."""
    return pq.read_table(f"{data_dir}/{name}.parquet")


def read_document_texts(data_dir: str) -> dict[int, str | None]:
    """Return the text of each input document, keyed by doc_id."""
    return {
        row["doc_id"]: row["text"]
        for row in read_input_table(data_dir, "documents").to_pylist()
    }


def run_reference_sql(data_dir: str, job_name: str, table_name: str) -> pa.Table:
    """Run a job's reference SQL against a single input table and return the expected output."""
    connection = duckdb.connect()
    connection.from_arrow(read_input_table(data_dir, table_name)).create(table_name)
    return connection.sql(load_sql(job_name)).to_arrow_table()
