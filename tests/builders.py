"""Builders for small input tables defined inline in tests."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flightstar.schemas import FLIGHT_FEED_SCHEMA, INPUT_SCHEMAS, Schema, to_ddl
from flightstar.star.flights import clean, get_fleet_flights

NOON = datetime(2024, 6, 1, 12)


def run(run_number: float) -> datetime:
    """Return the timestamp of a half-hourly run, with run 0 at noon."""
    return NOON + timedelta(minutes=30 * run_number)


def record(ingest_seq: int, flight_id: str | None, **overrides: object) -> dict:
    """Build a valid feed record for the noon snapshot, with optional field overrides."""
    return {
        "ingest_seq": ingest_seq,
        "snapshot_ts": NOON,
        "aircraft_type": "E190",
        "id": flight_id,
        "heading": 90,
        "altitude": 30000,
        "ground_speed": 400,
        "origin_airport_iata": "AAA",
        "destination_airport_iata": "BBB",
        "airline_iata": "AA",
        "on_ground": 0,
        "latitude": 10.0,
        "longitude": 20.0,
        "registration": f"R-{flight_id}",
        "aircraft_code": "E190",
        "time": 1717243200,
        "vertical_speed": 0,
        **overrides,
    }


def make_airport(
    lookup_seq: int,
    iata: str | None,
    latitude: float = 10.0,
    longitude: float = 20.0,
    **overrides,
) -> dict:
    """Build a complete airport lookup row, with optional field overrides."""
    return {
        "lookup_seq": lookup_seq,
        "iata": iata,
        "icao": f"X{iata}",
        "airport": f"{iata} Field",
        "latitude": latitude,
        "longitude": longitude,
        "region_name": "Coast",
        "country_code": "NA",
        **overrides,
    }


def make_arrow_table(rows: Iterable[Mapping], columns: Schema) -> pa.Table:
    """Build an Arrow table with the given schema, filling missing columns with null."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(to_ddl(columns)))
    )


def make_dataframe(
    spark: SparkSession, rows: Iterable[Mapping | tuple], columns: Schema
) -> DataFrame:
    """Build a DataFrame from mappings keyed by column name or tuples in column order."""
    row_dicts = (
        dict(zip(columns, row)) if isinstance(row, tuple) else row for row in rows
    )
    return spark.createDataFrame(make_arrow_table(row_dicts, columns), to_ddl(columns))


def make_observations(spark: SparkSession, records: Iterable[Mapping]) -> DataFrame:
    """Build a DataFrame of cleaned fleet observations from feed records."""
    return clean(get_fleet_flights(make_dataframe(spark, records, FLIGHT_FEED_SCHEMA)))


def write_data_folder(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write every input table to the folder as Parquet. Tables that are not provided are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)
