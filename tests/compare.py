"""Helpers for running reference SQL against a data directory and comparing tables."""

from __future__ import annotations

import math
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from flightstar.plain_sql import prepend_ctes
from flightstar.schemas import INPUT_SCHEMAS


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a statement, with the CTEs it depends on, against the tables in a data directory."""
    return (
        _connect_database(data_dir)
        .cursor()
        .sql(prepend_ctes(statement))
        .to_arrow_table()
    )


def get_expected_result(data_dir: str, job_name: str) -> pa.Table:
    """Return a job's expected output according to the reference SQL."""
    return run_sql(data_dir, f"-- uses: {job_name}\nSELECT * FROM {job_name}\n")


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order. Floats are compared with a tolerance."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(
        _get_sorted_rows(actual), _get_sorted_rows(expected)
    ):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(map(tuple, rows), key=_sort_key)


@cache
def _connect_database(data_dir: str) -> duckdb.DuckDBPyConnection:
    # Load through Arrow: DuckDB misses NaN in direct Parquet scans because it trusts file statistics, which omit NaN.
    connection = duckdb.connect()
    corpus_tables = (
        name
        for name in ("documents", "embeddings")
        if Path(data_dir, f"{name}.parquet").exists()
    )
    for name in (*INPUT_SCHEMAS, *corpus_tables):
        connection.from_arrow(pq.read_table(f"{data_dir}/{name}.parquet")).create(name)
    return connection


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _get_sorted_rows(table: pa.Table) -> list[tuple]:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def _sort_key(row: tuple) -> list[tuple]:
    return [(value is not None, value) for value in row]


def _values_match(first: object, second: object) -> bool:
    if isinstance(first, float) and isinstance(second, float):
        return (
            math.isclose(first, second, rel_tol=1e-9, abs_tol=1e-9)
            or math.isnan(first)
            and math.isnan(second)
        )
    return first == second
