"""Lookup quality checks: unresolved feed codes and incorrect airport coordinates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightstar.functions.geo import (
    POSITION,
    cartesian_km,
    distance_km,
    has_gps_fix,
    point_columns,
)
from flightstar.functions.text import normalize_code
from flightstar.operators.joins import join_lookup
from flightstar.sources.lookups import (
    get_airline_names,
    get_known_airports,
    read_known_airports,
    join_airport,
)
from flightstar.sources.tables import read_table
from flightstar.star.flights import read_observations

# Upper bound on the distance between a parking stand and its airport's listed coordinates.
AIRPORT_RADIUS_KM = 25.0


def get_lookup_codes(airline_lookup: DataFrame, airport_lookup: DataFrame) -> DataFrame:
    """Return every code in the lookups, with a `resolves` flag indicating whether it has a complete entry."""
    airlines = get_airline_names(airline_lookup).selectExpr(
        "'airline' AS kind",
        "airline_iata AS code",
        "airline_name IS NOT NULL AS resolves",
    )
    airports = airport_lookup.selectExpr("'airport'", "iata", "false")
    known_airports = get_known_airports(airport_lookup).selectExpr(
        "'airport'", "airport_iata", "true"
    )
    return (
        airlines.union(airports)
        .union(known_airports)
        .groupBy("kind", "code")
        .agg(F.expr("any(resolves) AS resolves"))
    )


def find_unresolved_codes(
    observations: DataFrame, lookup_codes: DataFrame
) -> DataFrame:
    """Return observed codes that don't resolve, with the normalized code as a `suggestion` if it resolves."""
    observed_codes = observations.selectExpr(
        "snapshot_ts",
        "stack(3, 'airline', airline_iata, 'airport', origin_airport, 'airport', destination_airport) AS (kind, code)",
    )
    code_usage = (
        observed_codes.filter("code IS NOT NULL")
        .groupBy("kind", "code")
        .agg(
            F.expr("count(*) AS uses"),
            F.expr("min(snapshot_ts) AS first_seen"),
            F.expr("max(snapshot_ts) AS last_seen"),
        )
        .withColumn("tidy", normalize_code("code"))
    )
    unresolved = join_lookup(code_usage, lookup_codes, ["kind", "code"]).filter(
        "resolves IS NOT TRUE"
    )
    suggestions = lookup_codes.filter("resolves").selectExpr(
        "kind", "code AS tidy", "code AS suggestion"
    )
    return join_lookup(unresolved, suggestions, ["kind", "tidy"]).selectExpr(
        "kind",
        "code",
        "if(resolves IS NULL, 'unknown', 'incomplete') AS reason",
        "uses",
        "first_seen",
        "last_seen",
        "suggestion",
    )


def find_misplaced_airports(
    observations: DataFrame, airports: DataFrame, radius_km: float = AIRPORT_RADIUS_KM
) -> DataFrame:
    """Return known airports where most departures start beyond `radius_km`, with those departures' mean position.

    A flight counts as a departure if it was observed on the ground before its first airborne observation. A single
    departure is enough to flag an airport; `departures` gives the sample size.
    """
    ground_position = F.when(
        has_gps_fix() & F.expr("onground = 1"),
        F.struct("snapshot_ts", "origin_airport", *POSITION),
    )
    departures = (
        observations.filter("flight_id IS NOT NULL")
        .groupBy("flight_id")
        .agg(
            F.min(ground_position).alias("stand"),
            F.expr("min(snapshot_ts) FILTER (WHERE onground = 0) AS first_airborne"),
        )
        .filter("stand.snapshot_ts < first_airborne")
        .select("stand.*")
    )
    return (
        join_airport(departures, airports, "origin")
        .withColumns(
            {
                "far": distance_km(POSITION, point_columns("origin")) > radius_km,
                **cartesian_km(),
            }
        )
        .groupBy("origin_airport", "origin_name", *point_columns("origin"))
        .agg(
            F.expr("count(*) AS departures"),
            F.expr("count_if(far) AS far_departures"),
            *(F.expr(f"sum({axis}) FILTER (WHERE far) AS {axis}") for axis in "xyz"),
        )
        .filter("far_departures > departures / 2")
        .selectExpr(
            "origin_airport AS airport_iata",
            "origin_name AS airport_name",
            "departures",
            "far_departures",
            "origin_latitude AS listed_latitude",
            "origin_longitude AS listed_longitude",
            "degrees(atan2(z, hypot(x, y))) AS seen_latitude",
            "degrees(atan2(y, x)) AS seen_longitude",
        )
    )


def misplaced_airports(
    spark: SparkSession, data_dir: str, radius_km: float = AIRPORT_RADIUS_KM
) -> DataFrame:
    """Find airports with incorrect coordinates in the lookup (and thus the star) and estimate their true location."""
    return find_misplaced_airports(
        read_observations(spark, data_dir),
        read_known_airports(spark, data_dir),
        radius_km,
    )


def unresolved_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List airline and airport codes with missing or incomplete lookup entries so that they can be fixed."""
    lookup_codes = get_lookup_codes(
        read_table(spark, data_dir, "airline_lookup"),
        read_table(spark, data_dir, "airport_lookup"),
    )
    return find_unresolved_codes(read_observations(spark, data_dir), lookup_codes)
