"""Airline and airport reference data: the stored lookup tables and their CSV updates."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightstar.functions.parsing import split_csv_line
from flightstar.functions.text import empty_to_null
from flightstar.operators.dedup import keep_first
from flightstar.operators.joins import join_lookup
from flightstar.schemas import (
    AIRLINE_LOOKUP_SCHEMA,
    AIRPORT_LOOKUP_SCHEMA,
    STAR_SCHEMAS,
    Schema,
)
from flightstar.sinks.versioned import VersionedTable
from flightstar.sources.records import quarantine_bad_lines, cast_csv_fields
from flightstar.sources.tables import read_table
from flightstar.storage import new_folder_path


def get_airline_names(airline_lookup: DataFrame) -> DataFrame:
    """Deduplicate airlines by IATA code, keeping the name from the first row. Empty names become null."""
    deduplicated = keep_first(
        airline_lookup.filter("iata_code IS NOT NULL"), ["iata_code"], "lookup_seq"
    )
    return deduplicated.select(
        F.col("iata_code").alias("airline_iata"),
        empty_to_null("name").alias("airline_name"),
    )


def get_known_airports(airport_lookup: DataFrame) -> DataFrame:
    """Return the first row without nulls for each IATA code, with columns renamed to `airport_*`."""
    complete_rows = airport_lookup.dropna(subset=list(AIRPORT_LOOKUP_SCHEMA))
    columns_sql = (
        f"{name} AS airport_{'name' if name == 'airport' else name}"
        for name in AIRPORT_LOOKUP_SCHEMA
    )
    return keep_first(complete_rows, ["iata"], "lookup_seq").selectExpr(*columns_sql)


def read_airline_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored airline lookup and apply `get_airline_names`."""
    return get_airline_names(read_table(spark, data_dir, "airline_lookup"))


def read_known_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored airport lookup and apply `get_known_airports`."""
    return get_known_airports(read_table(spark, data_dir, "airport_lookup"))


@dataclass(frozen=True)
class Lookups:
    """The airline and airport lookups, deduplicated by `get_airline_names` and `get_known_airports`."""

    airlines: DataFrame
    airports: DataFrame

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, output_dir: str | None = None
    ) -> Lookups:
        """Read both stored lookups, preferring the corrected airports table in `output_dir` if there is one."""
        corrected_table = (
            _get_corrected_airports_table(spark, output_dir) if output_dir else None
        )
        airports = (
            corrected_table.read()
            if corrected_table and corrected_table.version()
            else read_known_airports(spark, data_dir)
        )
        return cls(read_airline_names(spark, data_dir), airports)

    @staticmethod
    def correct_airports(airports: DataFrame, output_dir: str) -> DataFrame:
        """Save a `get_known_airports` result as the lookup used to publish to `output_dir`, and read it back."""
        table = _get_corrected_airports_table(airports.sparkSession, output_dir)
        table.write(airports)
        return table.read()


def join_airport(
    df: DataFrame, airports: DataFrame, role: str, how: str = "inner"
) -> DataFrame:
    """Join known airports on `<role>_airport`, adding their name and coordinates as `<role>_*` columns."""
    role_airports = airports.selectExpr(
        f"airport_iata AS {role}_airport",
        *(
            f"airport_{attribute} AS {role}_{attribute}"
            for attribute in ("name", "latitude", "longitude")
        ),
    )
    return join_lookup(df, role_airports, [f"{role}_airport"], how)


def filter_known_routes(df: DataFrame, airports: DataFrame) -> DataFrame:
    """Keep rows whose origin and destination are two different known airports, and add the attributes of both."""
    routes = df.filter("origin_airport <> destination_airport")
    return join_airport(
        join_airport(routes, airports, "origin"), airports, "destination"
    )


def parse_lookup_lines(lines: DataFrame, columns: Schema) -> DataFrame:
    """Parse CSV lines into typed rows, resolving columns by name from each file's header.

    A line is 'malformed' if its field count differs from the header's. Columns missing from the header are null.
    """
    headers = keep_first(lines, ["file_path"], "line_seq").select(
        "file_path",
        F.col("line_seq").alias("header_seq"),
        split_csv_line("line_text").alias("header"),
    )
    split_lines = (
        join_lookup(lines.filter("line_text <> ''"), headers, ["file_path"])
        .filter("line_seq <> header_seq")
        .withColumn("fields", split_csv_line("line_text"))
    )
    fields_sql = {
        name: f"get(fields, CAST(array_position(header, '{name}') AS INT) - 1)"
        for name in columns
    }
    typed = cast_csv_fields(
        split_lines, columns, fields_sql, "size(fields) <> size(header)"
    )
    return typed.select("line_seq", "status", *columns, "file_path", "line_text")


def scan_airlines_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the airline lookup CSV without altering codes or names, and quarantine its bad lines."""
    return _scan_lookup_file(
        spark, data_dir, output_dir, "airlines", AIRLINE_LOOKUP_SCHEMA
    )


def scan_airports_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the airport lookup CSV regardless of column order, and quarantine its bad lines."""
    return _scan_lookup_file(
        spark, data_dir, output_dir, "airports", AIRPORT_LOOKUP_SCHEMA
    )


def _get_corrected_airports_table(
    spark: SparkSession, output_dir: str
) -> VersionedTable:
    columns = {
        name: dtype
        for name, dtype in STAR_SCHEMAS["airports_dim"].items()
        if name != "id"
    }
    return VersionedTable(spark, f"{output_dir}/corrected_airports", columns)


def _scan_lookup_file(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    name: str,
    columns: Schema,
) -> DataFrame:
    lines = read_table(spark, data_dir, "lookup_lines").filter(
        F.col("file_name") == f"{name}.csv"
    )
    parsed = parse_lookup_lines(
        lines.withColumnRenamed("file_name", "file_path"), columns
    )
    return quarantine_bad_lines(
        parsed, output_dir or new_folder_path(spark, name), name
    )
