"""Aircraft reports: operator history, turnarounds and daily utilisation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightstar.functions.times import (
    RUN_INTERVAL_SECONDS,
    seconds_between,
    snapshot_date,
)
from flightstar.operators.dedup import keep_first
from flightstar.operators.joins import join_lookup
from flightstar.operators.ordered import (
    RunningAggregate,
    with_sort_position,
    with_running_aggregates,
)
from flightstar.reports.flights import build_tracks
from flightstar.star.flights import read_observations
from flightstar.storage import materialize


def build_operator_periods(observations: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each aircraft's airline, with contiguous, non-overlapping validity periods.

    Deduplicating to one row per aircraft and snapshot first bounds the size of the window partitions.
    """
    airline_observations = observations.filter("airline_iata IS NOT NULL")
    window_clause = "OVER (PARTITION BY aircraft_registration ORDER BY snapshot_ts)"
    periods = (
        keep_first(
            airline_observations, ["aircraft_registration", "snapshot_ts"], "ingest_seq"
        )
        .withColumn(
            "changed",
            F.expr(f"airline_iata IS DISTINCT FROM lag(airline_iata) {window_clause}"),
        )
        .withColumn(
            "version", F.expr(f"CAST(count_if(changed) {window_clause} AS INT)")
        )
        .groupBy("aircraft_registration", "version", "airline_iata")
        .agg(F.expr("min(snapshot_ts) AS valid_from"), F.expr("count(*) AS snapshots"))
        .withColumn(
            "valid_to",
            F.expr(
                "lead(valid_from) OVER (PARTITION BY aircraft_registration ORDER BY version)"
            ),
        )
    )
    return periods.selectExpr(
        "aircraft_registration",
        "version",
        "airline_iata",
        "valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
        "snapshots",
    )


def pair_consecutive_flights(tracks: DataFrame) -> DataFrame:
    """Pair each flight with the same aircraft's next flight and classify the connection between them.

    Registrations can be heavily skewed, so the next row comes from a global ordering instead of a per-aircraft window.
    """
    sort_columns = ["aircraft_registration", "first_seen", "flight_id"]
    flights = with_sort_position(
        tracks.select(
            *sort_columns, "last_seen", "origin_airport", "destination_airport"
        ),
        sort_columns,
    )
    next_flight_agg = RunningAggregate(
        "min", f"struct(position, {', '.join(sort_columns)}, origin_airport)", "after"
    )
    status_expr = """CASE WHEN next.first_seen <= last_seen THEN 'overlap'
                     WHEN destination_airport IS NULL OR next.origin_airport IS NULL THEN 'unknown'
                     WHEN destination_airport = next.origin_airport THEN 'turnaround'
                     ELSE 'broken_chain' END"""
    return (
        with_running_aggregates(flights, "position", next=next_flight_agg)
        .filter("next.aircraft_registration = aircraft_registration")
        .withColumn("gap_seconds", seconds_between("last_seen", "next.first_seen"))
        .selectExpr(
            "aircraft_registration",
            "flight_id",
            "next.flight_id AS next_flight_id",
            "destination_airport AS arrival_airport",
            "next.origin_airport AS departure_airport",
            "gap_seconds DIV 60 AS gap_minutes",
            f"{status_expr} AS status",
        )
    )


def compute_daily_utilisation(observations: DataFrame) -> DataFrame:
    """Compute each aircraft's daily airborne hours, cumulative hours and daily rank within its aircraft type.

    Each airborne snapshot counts as one run interval. Hours have low cardinality, so ranks are derived from their
    histogram to avoid sorting all aircraft of a type in a single task.
    """
    airborne_count_expr = "count(DISTINCT if(onground = 0, snapshot_ts, NULL))"
    daily_stats = materialize(
        observations.groupBy(
            "aircraft_registration", snapshot_date().alias("snapshot_date")
        ).agg(
            F.expr("min_by(aircraft_type, ingest_seq) AS aircraft_type"),
            F.expr("count(DISTINCT flight_id) AS flights"),
            F.expr(
                f"{airborne_count_expr} * {RUN_INTERVAL_SECONDS} / 3600 AS airborne_hours"
            ),
        )
    )
    histogram_keys = ["snapshot_date", "aircraft_type", "airborne_hours"]
    cumulative_count_expr = "sum(count) OVER (PARTITION BY snapshot_date, aircraft_type ORDER BY airborne_hours DESC)"
    ranks = (
        daily_stats.groupBy(*histogram_keys)
        .count()
        .selectExpr(
            *histogram_keys, f"1 + {cumulative_count_expr} - count AS type_rank"
        )
    )
    return join_lookup(daily_stats, ranks, histogram_keys).selectExpr(
        *daily_stats.columns,
        "sum(airborne_hours) OVER (PARTITION BY aircraft_registration ORDER BY snapshot_date) AS cumulative_hours",
        "type_rank",
    )


def aircraft_operator_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of each aircraft's operating airline as validity periods."""
    return build_operator_periods(read_observations(spark, data_dir))


def aircraft_turnarounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the airports, time gap and connection status between each aircraft's consecutive flights."""
    return pair_consecutive_flights(build_tracks(read_observations(spark, data_dir)))


def aircraft_daily_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each aircraft's daily airborne hours and rank it among aircraft of the same type."""
    return compute_daily_utilisation(read_observations(spark, data_dir))
