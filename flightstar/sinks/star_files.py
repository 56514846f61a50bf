"""Helpers for the CSV or JSON Lines files of a published star schema, independent of the output location."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightstar.functions.times import snapshot_label
from flightstar.operators.joins import join_lookup
from flightstar.operators.sets import union_all
from flightstar.schemas import STAR_SCHEMAS, to_ddl
from flightstar.star.model import Star
from flightstar.storage import create_empty_table

FileFormat = Literal["csv", "json"]

# Plain CSV: a header, embedded quotes doubled, no trimming, and an empty field for both nulls and empty strings.
CSV_DIALECT = {"header": "true", "escape": '"', "lineSep": "\n"}
WRITE_OPTIONS = {
    "csv": {
        **CSV_DIALECT,
        "emptyValue": "",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
    "json": {"ignoreNullFields": "false"},
}

LABEL_SCOPE = ("snapshot",)


def get_latest_snapshot_per_label(snapshots: DataFrame) -> DataFrame:
    """Return one row per label with the snapshot to publish under it, which is the latest in that minute."""
    return snapshots.groupBy(snapshot_label().alias("snapshot")).agg(
        F.expr("max(snapshot_ts) AS snapshot_ts")
    )


def filter_by_labels(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """Keep the rows whose snapshot has one of the given labels."""
    labelled = rows.withColumn("snapshot", snapshot_label())
    return join_lookup(
        labelled, labels.select("snapshot"), ["snapshot"], "left_semi"
    ).drop("snapshot")


def get_labelled_rows(star: Star, labels: DataFrame, name: str) -> DataFrame:
    """Return one table's rows for `labels`, the output of `get_latest_snapshot_per_label`.

    The `place` column is the sort key within a file: `id` for dimensions and `ingest_seq` for facts.
    """
    sort_column = "id" if "id" in STAR_SCHEMAS[name] else "ingest_seq"
    return join_lookup(star[name], labels, ["snapshot_ts"], "inner").selectExpr(
        "snapshot", *STAR_SCHEMAS[name], f"{sort_column} AS place"
    )


def build_empty_file_lines(
    star: Star, labels: DataFrame, file_format: FileFormat
) -> DataFrame:
    """Build a header (CSV) or blank line (JSON) for each `table` that is empty in a `snapshot`, as Spark would write no file."""
    # A snapshot has facts if and only if it has aircraft, so use the dimension to avoid recomputing the fact table.
    tables = {**star.tables, "flights_fact": star["aircrafts_dim"]}
    non_empty = union_all(
        tables[name].selectExpr("snapshot_ts", f"'{name}' AS table_name")
        for name in STAR_SCHEMAS
    )
    empty = _explode_tables(labels).join(
        non_empty.distinct(), ["snapshot_ts", "table_name"], "left_anti"
    )
    return empty.selectExpr(
        "table_name AS table", "snapshot", "header" if file_format == "csv" else "''"
    )


def read_star_files(
    spark: SparkSession,
    name: str,
    table_path: str,
    paths: Sequence[str],
    file_format: FileFormat = "csv",
) -> DataFrame:
    """Read the given folders of one table. Partition columns, including `snapshot`, are discovered below `table_path`."""
    schema = {**STAR_SCHEMAS[name], "snapshot": "string"}
    if not paths:
        return create_empty_table(spark, schema)
    reader = spark.read.format(file_format).schema(to_ddl(schema))
    if file_format == "csv":
        # Only string columns can contain line breaks. Leave multiLine off otherwise to keep the files splittable.
        reader = reader.options(
            **CSV_DIALECT, multiLine="string" in STAR_SCHEMAS[name].values()
        )
    return reader.load(list(paths), basePath=table_path)


def count_fields(star: Star, labels: DataFrame) -> DataFrame:
    """Return the `header`, data row count and empty field count for each label and table."""
    counts = union_all(
        star[name]
        .groupBy("snapshot", F.lit(name).alias("table_name"))
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr(
                f"{' + '.join(f'count_if({column} IS NULL)' for column in columns)} AS empty_fields"
            ),
        )
        for name, columns in STAR_SCHEMAS.items()
    )
    return (
        _explode_tables(labels)
        .join(counts, ["snapshot", "table_name"], "left")
        .fillna(0)
    )


def _explode_tables(labels: DataFrame) -> DataFrame:
    headers = ", ".join(
        f"'{name}', '{','.join(columns)}'" for name, columns in STAR_SCHEMAS.items()
    )
    return labels.selectExpr("*", f"explode(map({headers})) AS (table_name, header)")
