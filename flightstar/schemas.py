"""Explicit schemas for every table that is read or written. Schema inference is never used.

Timestamps are timezone-naive and represent UTC.
"""

from __future__ import annotations

from collections.abc import Mapping

Schema = Mapping[str, str]


def to_ddl(columns: Schema) -> str:
    """Format a schema as a DDL string for `spark.read.schema`."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


# A single flight record from the tracking service.
FEED_RECORD_SCHEMA = {
    "id": "string",
    "heading": "int",
    "altitude": "int",
    "ground_speed": "int",
    "origin_airport_iata": "string",
    "destination_airport_iata": "string",
    "airline_iata": "string",
    "on_ground": "int",
    "latitude": "double",
    "longitude": "double",
    "registration": "string",
    "aircraft_code": "string",
    "time": "bigint",
    "vertical_speed": "int",
    "callsign": "string",
}

# `ingest_seq` is the ingestion order: unique but not contiguous. `snapshot_ts` identifies the collection run.
FLIGHT_FEED_SCHEMA = {
    "ingest_seq": "bigint",
    "snapshot_ts": "timestamp_ntz",
    "aircraft_type": "string",
    **FEED_RECORD_SCHEMA,
}

FLIGHT_DETAILS_SCHEMA = {
    "detail_seq": "bigint",
    "snapshot_ts": "timestamp_ntz",
    "flight_id": "string",
    "payload": "string",
}

AIRLINE_LOOKUP_SCHEMA = {
    "iata_code": "string",
    "icao_code": "string",
    "name": "string",
    "alias": "string",
}

AIRPORT_LOOKUP_SCHEMA = {
    "iata": "string",
    "icao": "string",
    "airport": "string",
    "latitude": "double",
    "longitude": "double",
    "region_name": "string",
    "country_code": "string",
}

# A map zone's bounding box: top-left and bottom-right corners, where y is latitude.
ZONE_SCHEMA = {
    "zone_name": "string",
    "tl_y": "double",
    "tl_x": "double",
    "br_y": "double",
    "br_x": "double",
}

ZONE_TREE_SCHEMA = {
    **ZONE_SCHEMA,
    "subzones": f"array<struct<{to_ddl(ZONE_SCHEMA)}, subzones array<struct<{to_ddl(ZONE_SCHEMA)}>>>>",
}

# The extracted flight table: two ingestion metadata columns and sixteen data columns.
FLIGHTS_SCHEMA = {
    "snapshot_ts": "timestamp_ntz",
    "ingest_seq": "bigint",
    "flight_id": "string",
    "heading": "int",
    "altitude": "int",
    "ground_speed": "int",
    "origin_airport": "string",
    "destination_airport": "string",
    "airline_iata": "string",
    "onground": "int",
    "latitude": "double",
    "longitude": "double",
    "aircraft_registration": "string",
    "aircraft_model": "string",
    "aircraft_code": "string",
    "aircraft_country_id": "string",
    "aircraft_type": "string",
    "time": "bigint",
}

RAW_ARCHIVE_SCHEMA = {
    **FLIGHTS_SCHEMA,
    "vertical_speed": "int",
    "callsign": "string",
    "aircraft_age": "int",
    "status_text": "string",
}

FACT_MEASURES = {
    "heading": "int",
    "altitude": "int",
    "ground_speed": "int",
    "onground": "int",
    "latitude": "double",
    "longitude": "double",
}

FACT_FOREIGN_KEYS = {
    "origin_airport_id": "bigint",
    "destination_airport_id": "bigint",
    "aircraft_id": "bigint",
    "datetimes_id": "bigint",
}

# The five published star schema tables, with columns in file order.
STAR_SCHEMAS = {
    "flights_fact": {**FACT_MEASURES, **FACT_FOREIGN_KEYS},
    "airports_dim": {
        "airport_name": "string",
        "airport_iata": "string",
        "airport_icao": "string",
        "airport_latitude": "double",
        "airport_longitude": "double",
        "airport_region_name": "string",
        "airport_country_code": "string",
        "id": "bigint",
    },
    "datetimes_dim": {
        "utc": "bigint",
        "year": "int",
        "month": "int",
        "day": "int",
        "hour": "int",
        "minute": "int",
        "second": "int",
        "id": "bigint",
    },
    "airlines_dim": {
        "airline_name": "string",
        "airline_iata": "string",
        "id": "bigint",
    },
    "aircrafts_dim": {
        "id": "bigint",
        "aircraft_registration": "string",
        "aircraft_model": "string",
        "aircraft_code": "string",
        "airline_id": "bigint",
    },
}

# Typed history of earlier runs: each table is a star schema table plus the run's folder and the source line number.
PUBLISHED_TABLES = {
    "published_flights": "flights_fact",
    "published_airports": "airports_dim",
    "published_datetimes": "datetimes_dim",
    "published_airlines": "airlines_dim",
    "published_aircrafts": "aircrafts_dim",
}

# One row per line of a text file. `line_seq` is unique and increases within a file.
LINES_SCHEMA = {"line_seq": "bigint", "file_path": "string", "line_text": "string"}

INPUT_SCHEMAS = {
    "flight_feed": FLIGHT_FEED_SCHEMA,
    "flight_details": FLIGHT_DETAILS_SCHEMA,
    "landed_lines": LINES_SCHEMA,
    "inbox_lines": LINES_SCHEMA,
    "export_lines": LINES_SCHEMA,
    "airline_lookup": {"lookup_seq": "bigint", **AIRLINE_LOOKUP_SCHEMA},
    "airport_lookup": {"lookup_seq": "bigint", **AIRPORT_LOOKUP_SCHEMA},
    "lookup_lines": {
        "line_seq": "bigint",
        "file_name": "string",
        "line_text": "string",
    },
    "zone_tree": ZONE_TREE_SCHEMA,
    "zone_file": {"file_name": "string", "file_text": "string"},
    **{
        name: {"folder": "string", "line_no": "bigint", **STAR_SCHEMAS[table]}
        for name, table in PUBLISHED_TABLES.items()
    },
}
