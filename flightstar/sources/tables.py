"""Readers for the input tables, each stored as a Parquet file or folder in the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightstar.schemas import INPUT_SCHEMAS, PUBLISHED_TABLES, to_ddl


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet` with its declared schema."""
    schema = INPUT_SCHEMAS[name]
    return (
        spark.read.schema(to_ddl(schema))
        .parquet(f"{data_dir}/{name}.parquet")
        .selectExpr(*schema)
    )


def read_published_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the five tables published by earlier runs, keyed by name."""
    return {name: read_table(spark, data_dir, name) for name in PUBLISHED_TABLES}
