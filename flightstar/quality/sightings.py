"""Consistency checks and imputation across observations of the same aircraft or flight."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightstar.functions.geo import POSITION, distance_km, is_valid_position
from flightstar.operators.joins import join_lookup
from flightstar.operators.ordered import (
    RunningAggregate,
    with_sort_position,
    with_running_aggregates,
)
from flightstar.star.flights import read_detailed_observations, read_observations

# Upper bound on ground speed for any aircraft in the fleet, even with a tailwind.
MAX_SPEED_KMH = 1500.0


def find_registration_conflicts(observations: DataFrame) -> DataFrame:
    """Return observations that duplicate a registration within a snapshot. The first occurrence is the `holder`."""
    join_keys = ["snapshot_ts", "aircraft_registration"]
    duplicate_registrations = (
        observations.groupBy(*join_keys)
        .agg(
            F.expr("min(struct(ingest_seq, flight_id, airline_iata)) AS holder"),
            F.expr("count(*) AS claims"),
        )
        .filter("claims > 1")
    )
    return (
        join_lookup(observations, duplicate_registrations, join_keys, "inner")
        .filter("ingest_seq > holder.ingest_seq")
        .selectExpr(
            "snapshot_ts",
            "ingest_seq",
            "aircraft_registration",
            "flight_id",
            "airline_iata",
            "holder.flight_id AS holder_flight_id",
            "holder.airline_iata AS holder_airline_iata",
            "airline_iata IS DISTINCT FROM holder.airline_iata AS airline_differs",
        )
    )


def fill_models(observations: DataFrame) -> DataFrame:
    """Forward-fill null models for each aircraft, falling back to a backward fill.

    Registrations can be heavily skewed, so this avoids a window partitioned by aircraft. Observations are ordered
    globally, and the nearest non-null model in either direction is used only if it belongs to the same aircraft.
    """
    sort_columns = ["aircraft_registration", "snapshot_ts", "ingest_seq"]
    ordered_observations = with_sort_position(
        observations.select(*sort_columns, "aircraft_model"), sort_columns
    )
    model_expr = "if(aircraft_model IS NULL, NULL, struct(position, aircraft_registration, aircraft_model, snapshot_ts))"
    fill_candidates = with_running_aggregates(
        ordered_observations,
        "position",
        earlier=RunningAggregate("max", model_expr),
        later=RunningAggregate("min", model_expr, "after"),
    )
    source_expr = """CASE WHEN aircraft_model IS NOT NULL THEN 'own'
                     WHEN earlier.aircraft_registration = aircraft_registration THEN 'earlier'
                     WHEN later.aircraft_registration = aircraft_registration THEN 'later'
                     ELSE 'none' END"""
    fill_expr = f"CASE source WHEN 'own' THEN {model_expr} WHEN 'earlier' THEN earlier WHEN 'later' THEN later END"
    return (
        fill_candidates.withColumn("source", F.expr(source_expr))
        .withColumn("giver", F.expr(fill_expr))
        .selectExpr(
            "snapshot_ts",
            "ingest_seq",
            "aircraft_registration",
            "giver.aircraft_model",
            "source",
            "giver.snapshot_ts AS model_snapshot_ts",
        )
    )


def find_position_jumps(
    observations: DataFrame, max_speed_kmh: float = MAX_SPEED_KMH
) -> DataFrame:
    """Return observations whose implied speed from the flight's previous position exceeds `max_speed_kmh`."""
    window_clause = "OVER (PARTITION BY flight_id ORDER BY time, ingest_seq)"
    return (
        observations.filter(
            is_valid_position() & F.expr("flight_id IS NOT NULL AND time IS NOT NULL")
        )
        .withColumn(
            "previous",
            F.expr(
                f"lag(struct(ingest_seq, time, latitude, longitude)) {window_clause}"
            ),
        )
        .select(
            "flight_id",
            "ingest_seq",
            F.expr("previous.ingest_seq AS previous_seq"),
            F.expr("try_subtract(time, previous.time) AS seconds"),
            distance_km(("previous.latitude", "previous.longitude"), POSITION).alias(
                "distance_km"
            ),
        )
        .withColumn("speed_kmh", F.expr("try_divide(distance_km * 3600, seconds)"))
        .filter(F.col("speed_kmh") > max_speed_kmh)
    )


def registration_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find registrations shared by multiple flights in a snapshot; the aircraft dimension reflects only one of them."""
    return find_registration_conflicts(read_observations(spark, data_dir))


def fill_missing_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute models left null by failed detail requests, using other observations of the same aircraft."""
    return fill_models(read_detailed_observations(spark, data_dir))


def position_jumps(
    spark: SparkSession, data_dir: str, max_speed_kmh: float = MAX_SPEED_KMH
) -> DataFrame:
    """Flag reported positions that an aircraft could not have reached from its previous position."""
    return find_position_jumps(read_observations(spark, data_dir), max_speed_kmh)
