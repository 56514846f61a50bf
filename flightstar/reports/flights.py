"""Flight reports: tracks, diversions and changes between snapshots.

Cleaning deduplicates to one observation per flight and snapshot, so window partitions stay small regardless of
duplicates in the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightstar.functions.geo import distance_km, point_columns, is_valid_position
from flightstar.functions.times import epoch_micros
from flightstar.operators.joins import join_lookup
from flightstar.operators.ordered import RunningAggregate, with_running_aggregates
from flightstar.sources.lookups import read_known_airports, join_airport
from flightstar.sources.tables import read_table
from flightstar.star.flights import read_observations, get_snapshots
from flightstar.storage import materialize

LAST_KNOWN_COLUMNS = (
    "aircraft_registration",
    "airline_iata",
    "origin_airport",
    "destination_airport",
)


def build_tracks(observations: DataFrame) -> DataFrame:
    """Return one row per flight, with its last known aircraft, airline and airports and its total track distance."""
    preceding_window = (
        Window.partitionBy("flight_id")
        .orderBy("snapshot_ts")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    segments = (
        observations.filter("flight_id IS NOT NULL")
        .withColumn(
            "here",
            F.when(
                is_valid_position(), F.expr("struct(latitude AS y, longitude AS x)")
            ),
        )
        .withColumn("before", F.last("here", ignorenulls=True).over(preceding_window))
        .withColumn(
            "step_km", distance_km(("before.y", "before.x"), ("here.y", "here.x"))
        )
    )
    last_known_exprs = (
        f"max_by({name}, snapshot_ts) FILTER (WHERE {name} IS NOT NULL) AS {name}"
        for name in LAST_KNOWN_COLUMNS
    )
    return segments.groupBy("flight_id").agg(
        *map(F.expr, last_known_exprs),
        F.expr("min(snapshot_ts) AS first_seen"),
        F.expr("max(snapshot_ts) AS last_seen"),
        F.expr("count(*) AS observations"),
        F.expr("max(altitude) AS max_altitude"),
        F.expr("coalesce(sum(step_km), 0) AS track_km"),
    )


def find_diversions(observations: DataFrame, airports: DataFrame) -> DataFrame:
    """Return observations where a flight's destination changed, considering only known airports."""
    previous_destination_expr = (
        "lag(struct(destination_airport, destination_latitude, destination_longitude))"
    )
    return (
        join_airport(
            observations.filter("flight_id IS NOT NULL"), airports, "destination"
        )
        .withColumn(
            "old",
            F.expr(
                f"{previous_destination_expr} OVER (PARTITION BY flight_id ORDER BY snapshot_ts)"
            ),
        )
        .filter("destination_airport <> old.destination_airport")
        .select(
            "flight_id",
            "snapshot_ts",
            "airline_iata",
            F.expr("old.destination_airport AS old_destination"),
            F.expr("destination_airport AS new_destination"),
            distance_km(
                point_columns("old.destination"), point_columns("destination")
            ).alias("distance_km"),
        )
    )


def diff_snapshots(observations: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return each flight's state changes between consecutive snapshots, regardless of the time between them."""
    snapshot_times = snapshots.withColumn("micros", epoch_micros("snapshot_ts"))
    snapshot_pairs = with_running_aggregates(
        snapshot_times, "micros", previous_ts=RunningAggregate("max", "snapshot_ts")
    )
    snapshot_pairs = materialize(
        snapshot_pairs.filter("previous_ts IS NOT NULL").drop("micros")
    )

    flights = observations.filter("flight_id IS NOT NULL")
    state_expr = "struct(onground, aircraft_registration, airline_iata)"
    current_states = join_lookup(
        flights.selectExpr("snapshot_ts", "flight_id", f"{state_expr} AS now"),
        snapshot_pairs,
        ["snapshot_ts"],
        "inner",
    )
    previous_states = flights.selectExpr(
        "snapshot_ts AS previous_ts", "flight_id", f"{state_expr} AS was"
    )
    change_expr = """CASE WHEN was IS NULL THEN 'appeared'
                     WHEN now IS NULL THEN 'vanished'
                     WHEN was.onground = 1 AND now.onground = 0 THEN 'took_off'
                     WHEN was.onground = 0 AND now.onground = 1 THEN 'landed' END"""
    join_keys = ["snapshot_ts", "previous_ts", "flight_id"]
    return (
        current_states.join(
            join_lookup(previous_states, snapshot_pairs, ["previous_ts"], "inner"),
            join_keys,
            "full",
        )
        .selectExpr(
            *join_keys, f"{change_expr} AS change", "coalesce(now, was) AS latest"
        )
        .filter("change IS NOT NULL")
        .select(
            *join_keys, "change", "latest.aircraft_registration", "latest.airline_iata"
        )
    )


def flight_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate snapshots into one row per flight: aircraft, airline, route, time range, max altitude and distance."""
    return build_tracks(read_observations(spark, data_dir))


def destination_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find flights whose destination changed en route, with the distance between the old and new destinations."""
    return find_diversions(
        read_observations(spark, data_dir), read_known_airports(spark, data_dir)
    )


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report flights that appeared, vanished, took off or landed since the previous snapshot."""
    snapshots = get_snapshots(read_table(spark, data_dir, "flight_feed"))
    return diff_snapshots(read_observations(spark, data_dir), snapshots)
