"""Parsing of flight detail responses, whose JSON payloads are often malformed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightstar.functions.parsing import cast_json_value, with_json_object
from flightstar.operators.joins import join_lookup
from flightstar.schemas import Schema
from flightstar.sources.tables import read_table

AIRCRAFT_DETAIL_FIELDS = {"aircraft_model": "string", "aircraft_country_id": "string"}
ALL_DETAIL_FIELDS = {
    **AIRCRAFT_DETAIL_FIELDS,
    "aircraft_age": "int",
    "status_text": "string",
}

# Fields of a payload's `origin` and `destination` objects, excluding `iata`.
AIRPORT_DETAIL_FIELDS = {
    "icao": "string",
    "name": "string",
    "latitude": "double",
    "longitude": "double",
}


def parse_responses(
    details: DataFrame, schema: Schema = ALL_DETAIL_FIELDS
) -> DataFrame:
    """Replace each payload with a `status` and typed fields. Call this before any shuffle, as payloads can be large."""
    status_sql = "CASE WHEN coalesce(payload, '') = '' THEN 'missing' WHEN object IS NULL THEN 'malformed' ELSE 'ok' END"
    typed_columns = {
        name: cast_json_value(f"object.{name}", dtype) for name, dtype in schema.items()
    }
    parsed = with_json_object(details, "payload", schema).withColumns(
        {"status": F.expr(status_sql), **typed_columns}
    )
    return parsed.select("detail_seq", "snapshot_ts", "flight_id", "status", *schema)


def extract_airports(details: DataFrame) -> DataFrame:
    """Return one row per airport in the responses, with the latest non-null value of each attribute."""
    route_airports = with_json_object(
        details, "payload", {"origin": "variant", "destination": "variant"}
    ).selectExpr(
        "detail_seq",
        "posexplode(array(object.origin, object.destination)) AS (role, airport)",
    )
    typed_columns = {
        name: cast_json_value(f"try_variant_get(airport, '$.{name}')", dtype)
        for name, dtype in {"iata": "string", **AIRPORT_DETAIL_FIELDS}.items()
    }
    mentions = (
        route_airports.withColumns(typed_columns)
        .drop("airport")
        .filter("iata IS NOT NULL")
        .distinct()
    )
    latest_values = [
        F.expr(
            f"max_by({name}, struct(detail_seq, role)) FILTER (WHERE {name} IS NOT NULL) AS {name}"
        )
        for name in AIRPORT_DETAIL_FIELDS
    ]
    return mentions.groupBy("iata").agg(*latest_values, F.expr("count(*) AS mentions"))


def scan_flight_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the detail responses into typed fields, flagging missing and malformed payloads."""
    return parse_responses(read_table(spark, data_dir, "flight_details")).distinct()


def airports_from_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract airports from the detail responses and flag whether each is in the airport lookup."""
    lookup_codes = (
        read_table(spark, data_dir, "airport_lookup")
        .selectExpr("iata", "true AS in_lookup")
        .distinct()
    )
    airports = extract_airports(read_table(spark, data_dir, "flight_details"))
    return join_lookup(airports, lookup_codes, ["iata"]).fillna(False, "in_lookup")
