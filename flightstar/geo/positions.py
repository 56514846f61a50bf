"""Aggregate positions onto a spatial grid and resample tracks at fixed time intervals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightstar.functions.geo import is_valid_position
from flightstar.star.flights import read_observations

CELL_DEGREES = (1, 4, 16)


def build_density_grid(
    observations: DataFrame, cell_degrees: Sequence[int] = CELL_DEGREES
) -> DataFrame:
    """Compute airborne observation count, distinct aircraft and mean altitude per grid cell, for each cell size."""
    return (
        observations.filter(is_valid_position() & F.expr("onground = 0"))
        .withColumn("cell_degrees", F.explode(F.lit(list(cell_degrees))))
        .groupBy(
            "cell_degrees",
            F.expr("CAST(floor(latitude / cell_degrees) AS INT) AS cell_y"),
            F.expr(
                "CAST(floor(if(longitude = 180, -180, longitude) / cell_degrees) AS INT) AS cell_x"
            ),
        )
        .agg(
            F.expr("count(*) AS observations"),
            F.expr("count(DISTINCT aircraft_registration) AS aircraft"),
            F.expr("avg(altitude) AS mean_altitude"),
        )
    )


def resample_tracks(
    observations: DataFrame, step_seconds: int = 600, max_gap_seconds: int = 3600
) -> DataFrame:
    """Linearly interpolate each flight's position at every multiple of `step_seconds` between consecutive reports.

    Gaps longer than `max_gap_seconds` are skipped. Longitude takes the shorter path, crossing the antimeridian if needed.
    """
    flight_window = "OVER (PARTITION BY flight_id ORDER BY time, ingest_seq)"
    segments = (
        observations.filter(
            is_valid_position() & F.expr("flight_id IS NOT NULL AND time IS NOT NULL")
        )
        .withColumn(
            "is_new", F.expr(f"time IS DISTINCT FROM lag(time) {flight_window}")
        )
        .filter("is_new")
        .withColumn(
            "next",
            F.expr(
                f"lead(struct(time, latitude, longitude, altitude)) {flight_window}"
            ),
        )
        .selectExpr(
            "*",
            "try_subtract(next.time, time) AS gap",
            f"pmod(-pmod(time, {step_seconds}), {step_seconds}) AS to_first_mark",
            "next.longitude - longitude AS turn",
        )
        .filter(f"gap <= {max_gap_seconds} AND to_first_mark < gap")
        .selectExpr(
            "*", f"explode(sequence(to_first_mark, gap - 1, {step_seconds})) AS elapsed"
        )
    )
    interpolated = segments.selectExpr(
        "flight_id",
        "time + elapsed AS utc",
        "latitude + (next.latitude - latitude) * (elapsed / gap) AS latitude",
        "longitude + if(abs(turn) > 180, turn - 360 * sign(turn), turn) * (elapsed / gap) AS longitude",
        "altitude + (CAST(next.altitude AS DOUBLE) - altitude) * (elapsed / gap) AS altitude",
    )
    wrap_offset = (
        "CASE WHEN longitude >= 180 THEN -360 WHEN longitude < -180 THEN 360 ELSE 0 END"
    )
    return interpolated.withColumn("longitude", F.expr(f"longitude + {wrap_offset}"))


def traffic_density_grid(
    spark: SparkSession, data_dir: str, cell_degrees: Sequence[int] = CELL_DEGREES
) -> DataFrame:
    """Build a heat map of airborne traffic at several resolutions."""
    return build_density_grid(read_observations(spark, data_dir), cell_degrees)


def interpolate_tracks(
    spark: SparkSession, data_dir: str, step_seconds: int = 600
) -> DataFrame:
    """Interpolate each flight's position at fixed intervals (ten minutes by default) for synchronized replay."""
    return resample_tracks(read_observations(spark, data_dir), step_seconds)
