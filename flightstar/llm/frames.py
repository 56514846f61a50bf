"""DataFrame helpers shared by the text operators.

Documents are rows with a bigint `doc_id`, a string `text` and optionally other columns. Invalid UTF-8 bytes in the text
are read as U+FFFD.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flightstar.llm.arrays import find_run_offsets
from flightstar.storage import (
    COMPACT_CODEC,
    materialize,
    create_scratch_folder,
    scratch_scope,
    write_table,
)

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

BatchFunction = Callable[[pa.Array], Sequence[pa.Array]]


def to_valid_utf8(column: str = "text") -> Column:
    """Cast a column to string, replacing invalid UTF-8 sequences."""
    return F.make_valid_utf8(F.col(column).cast("string"))


def text_bytes() -> Column:
    """Return the `text` column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(to_valid_utf8(), F.lit("")).cast("binary")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it no longer collides with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def transform_column_subset(
    df: DataFrame, subset: Sequence[str], func: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `func` to a subset of the columns. The result has exactly the columns of `df`.

    The remaining columns are packed into one struct so they cannot collide with columns that `func` adds.
    """
    other_columns = [
        f"`{name.replace('`', '``')}`" for name in df.columns if name not in subset
    ]
    result = func(
        df.select(
            *subset,
            *([F.struct(*other_columns).alias("others")] if other_columns else []),
        )
    )
    return result.select(
        *(
            name if name in subset else F.col("others")[name].alias(name)
            for name in df.columns
        )
    )


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Return one row per non-null `doc_id`, keeping a row whose text sorts last."""
    rank_col = unique_column_name(docs, "place")
    ranked = docs.withColumn(
        rank_col,
        F.row_number().over(Window.partitionBy("doc_id").orderBy(F.desc("text"))),
    )
    return ranked.filter(f"doc_id IS NOT NULL AND {rank_col} = 1").drop(rank_col)


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_rows: int, seed: int
) -> DataFrame:
    """Return `doc_id`, `text` and `label` for a seeded sample of at most `max_rows` documents labelled 0 or 1.

    Other labels are ignored, and a document with both labels counts as 1.
    """
    binary_labels = (
        labels.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.expr("int(max(label)) AS label"))
    )
    matched_labels = binary_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled = write_and_release_shuffle(
        matched_labels.orderBy(F.xxhash64(F.lit(seed), "doc_id")).limit(max_rows)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(sampled), "doc_id")
    return write_and_release_shuffle(
        deduplicate_by_doc_id(texts.withColumn("text", text_bytes().cast("string")))
    )


def write_and_release_shuffle(
    df: DataFrame, path: str | None = None, compression: str | None = None
) -> DataFrame:
    """Write `df` to `path` or the shared folder and clean up its shuffle files, which can be as large as the corpus."""
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_CONF)
    conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        return (
            write_table(df, path, compression) if path else materialize(df, compression)
        )
    finally:
        if previous_value != "true":
            conf.set(SHUFFLE_CLEANUP_CONF, previous_value)


def store_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the DataFrame returned by `build` and clean up any intermediate data it wrote."""
    path = f"{create_scratch_folder(spark)}/rows"
    with scratch_scope(spark):
        return write_and_release_shuffle(build(), path, COMPACT_CODEC)


def slice_batches(
    batches: Iterator[pa.RecordBatch], column: str, size: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Split batches by row into slices with about `size` bytes or list elements in `column` or its first field."""
    for batch in batches:
        values = (
            batch[column].field(0)
            if pa.types.is_struct(batch[column].type)
            else batch[column]
        )
        lengths = (
            pc.list_value_length(values)
            if pa.types.is_list(values.type)
            else pc.binary_length(values)
        )
        for start, end in pairwise(
            find_run_offsets(np.cumsum(lengths.fill_null(0).to_numpy()) // size)
        ):
            yield batch.slice(start, end - start)


def add_arrow_columns(
    df: DataFrame,
    input_col: str,
    added_ddl: str,
    init_task: Callable[[], BatchFunction],
    slice_size: int = 1 << 20,
) -> DataFrame:
    """Add or replace columns computed in Python from `input_col`, without a shuffle.

    Each task calls `init_task` once, then applies the returned function to every slice of the input column.
    """
    added_schema = StructType.fromDDL(added_ddl)
    base_df = df.drop(*added_schema.names)
    schema = StructType([*base_df.schema, *added_schema])

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = None
        for batch in slice_batches(batches, input_col, slice_size):
            compute = compute or init_task()
            yield pa.record_batch(
                [*batch.columns, *compute(batch[input_col])], schema.names
            )

    def run_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _release_memory()
        yield from append_columns(batches)
        _release_memory()

    return base_df.mapInArrow(run_task, schema)


def _release_memory() -> None:
    """Return unused Arrow memory to the OS. Reused Python workers would otherwise retain each operator's peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
