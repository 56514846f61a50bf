"""Parsing of legacy fact files: `transformed_data/<label>/flights_fact.csv`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightstar.schemas import STAR_SCHEMAS
from flightstar.sources.records import quarantine_bad_lines, cast_csv_fields
from flightstar.sources.tables import read_table
from flightstar.storage import new_folder_path, write_table

FACT_FILE_PATTERN = r"\Atransformed_data/([^/]+)/flights_fact\.csv\z"


def parse_fact_lines(lines: DataFrame) -> DataFrame:
    """Parse fact file data lines into typed rows. Keys may be formatted as 7 or 7.0; `folder` is the run's label."""
    schema = STAR_SCHEMAS["flights_fact"]
    fact_lines = lines.withColumn(
        "folder", F.regexp_extract("file_path", FACT_FILE_PATTERN, 1)
    ).filter("startswith(file_path, 'transformed_data/') AND folder <> ''")
    headers = fact_lines.groupBy("file_path").agg(F.min("line_seq").alias("line_seq"))
    split_lines = (
        fact_lines.filter("line_text <> ''")
        .join(headers, "line_seq", "left_anti")
        .withColumn("fields", F.split("line_text", ","))
    )
    fields_sql = {
        name: f"nullif(get(fields, {index}), '')" for index, name in enumerate(schema)
    }
    typed = cast_csv_fields(
        split_lines, schema, fields_sql, f"size(fields) <> {len(schema)}"
    )
    return typed.select(
        "line_seq", "folder", "status", *schema, "file_path", "line_text"
    )


def scan_legacy_fact_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the legacy fact files into the typed table `legacy_facts`, and quarantine their bad lines."""
    output_dir = output_dir or new_folder_path(spark, "legacy-facts")
    parsed = parse_fact_lines(read_table(spark, data_dir, "landed_lines"))
    facts = quarantine_bad_lines(parsed, output_dir, "fact_lines")
    write_table(
        facts.filter("status = 'ok'").drop("status"), f"{output_dir}/legacy_facts"
    )
    return facts
