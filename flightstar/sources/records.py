"""Shared helpers for the text readers: assigning a parse status to each line and quarantining bad lines."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightstar.functions.parsing import cast_csv_value
from flightstar.schemas import Schema
from flightstar.storage import materialize, write_table


def with_parse_status(
    typed: DataFrame,
    columns: Schema,
    raw_values_sql: Mapping[str, str],
    *,
    malformed_sql: str,
    unfit: str,
) -> DataFrame:
    """Add each line's `status`, and null out the values of lines that aren't 'ok'.

    `raw_values_sql` maps each column to a SQL expression for its value before casting. `unfit` is the status assigned
    when a non-null raw value fails to cast to its numeric type.
    """
    cast_failures = [
        f"{name} IS NULL AND {raw_values_sql[name]} IS NOT NULL"
        for name, dtype in columns.items()
        if dtype != "string"
    ]
    cast_failed_sql = " OR ".join(cast_failures) or "false"
    status_sql = f"CASE WHEN {malformed_sql} THEN 'malformed' WHEN {cast_failed_sql} THEN '{unfit}' ELSE 'ok' END"
    validated_columns = {
        name: F.expr(f"CASE WHEN status = 'ok' THEN {name} END") for name in columns
    }
    return typed.withColumn("status", F.expr(status_sql)).withColumns(validated_columns)


def cast_csv_fields(
    lines: DataFrame, columns: Schema, fields_sql: Mapping[str, str], malformed_sql: str
) -> DataFrame:
    """Cast CSV fields to their declared types and add each line's parse status."""
    typed = lines.withColumns(
        {
            name: cast_csv_value(fields_sql[name], dtype)
            for name, dtype in columns.items()
        }
    )
    return with_parse_status(
        typed, columns, fields_sql, malformed_sql=malformed_sql, unfit="bad_number"
    )


def quarantine_bad_lines(parsed: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Write bad lines with their path and raw text to `quarantine/<name>`, and return all lines without those columns.

    The result is materialized so that the text is parsed only once.
    """
    lines = materialize(
        parsed.withColumn(
            "line_text", F.expr("CASE WHEN status <> 'ok' THEN line_text END")
        )
    )
    bad_lines = lines.filter("status <> 'ok'").select(
        "line_seq", "file_path", "status", "line_text"
    )
    write_table(bad_lines, f"{output_dir}/quarantine/{name}")
    return lines.drop("file_path", "line_text")
