"""Earliest-arrival routing over observed flights, subject to a minimum connection time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightstar.network.routes import busiest_origin
from flightstar.operators.graph import shortest_path_costs
from flightstar.reports.flights import build_tracks
from flightstar.star.flights import read_observations
from flightstar.storage import materialize

MIN_CONNECTION_MINUTES = 30


def build_timetable(tracks: DataFrame) -> DataFrame:
    """Build one edge per route and departure time, keeping the earliest arrival."""
    return (
        tracks.filter(
            "origin_airport <> '' AND destination_airport <> '' AND origin_airport <> destination_airport"
        )
        .selectExpr(
            "origin_airport AS src",
            "destination_airport AS dst",
            "first_seen AS departure",
            "last_seen",
        )
        .groupBy("src", "dst", "departure")
        .agg(F.expr("min(last_seen) AS arrival"), F.expr("count(*) AS weight"))
    )


def find_earliest_arrivals(
    tracks: DataFrame,
    hub: str | None = None,
    connection_minutes: int = MIN_CONNECTION_MINUTES,
) -> DataFrame:
    """Return each airport's earliest overall and direct arrival from `hub`, which defaults to the busiest origin."""
    legs = materialize(build_timetable(tracks))
    origin = F.lit(busiest_origin(legs) if hub is None else hub).cast("string")
    hub_departures = legs.filter(F.col("src") == origin)
    direct_arrivals = hub_departures.groupBy(F.expr("dst AS node")).agg(
        F.expr("min(arrival) AS direct_arrival")
    )
    is_valid_connection = (
        f"departure >= earliest_arrival + INTERVAL {connection_minutes:d} MINUTES"
    )
    arrivals = shortest_path_costs(
        direct_arrivals.withColumnRenamed("direct_arrival", "earliest_arrival"),
        legs.filter(F.col("dst") != origin).drop("weight"),
        {"earliest_arrival": f"CASE WHEN {is_valid_connection} THEN arrival END"},
    )
    return arrivals.join(direct_arrivals, "node", "left").select(
        origin.alias("hub"),
        F.col("node").alias("airport_iata"),
        "earliest_arrival",
        "direct_arrival",
    )


def earliest_arrivals(
    spark: SparkSession,
    data_dir: str,
    hub: str | None = None,
    connection_minutes: int = MIN_CONNECTION_MINUTES,
) -> DataFrame:
    """Find the earliest arrival time at each airport reachable from the hub."""
    return find_earliest_arrivals(
        build_tracks(read_observations(spark, data_dir)), hub, connection_minutes
    )
