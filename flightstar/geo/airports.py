"""Exact nearest-airport search that avoids a cross join between positions and airports.

Each map tile gets a list of candidates: the airports that could be nearest to some point in it. An airport is pruned if
the whole tile is closer to the airport nearest the tile's centre. A tile's candidates are a superset of its sub-tiles',
so the lists are refined from two hemispheres down to small tiles. Their size depends only on the airport table.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightstar.functions.geo import (
    EARTH_RADIUS_KM,
    POSITION,
    cartesian_km,
    distance_km,
    point_columns,
    is_valid_position,
)
from flightstar.operators.joins import join_lookup
from flightstar.sources.lookups import read_known_airports
from flightstar.star.flights import read_observations
from flightstar.storage import materialize

# Subdivisions per tile side at each refinement level, taking tiles from 180 degrees down to 1.4.
TILE_SPLIT_FACTORS = (8, 4, 4)
TILE_DEGREES = 180 / math.prod(TILE_SPLIT_FACTORS)

# Tolerance that prevents floating-point error from pruning a valid candidate.
MARGIN_KM = 0.001

TILE_KEY = ["tile_y", "tile_x"]


def build_airport_candidates(airports: DataFrame) -> DataFrame:
    """Build each tile's `candidates` array, which includes the nearest airport to every position in the tile."""
    # Deduplicate co-located airports, since ties always go to the lowest IATA code.
    by_location = airports.filter(is_valid_position(point_columns("airport"))).groupBy(
        *point_columns("airport")
    )
    tile_airports = (
        by_location.agg(F.expr("min(airport_iata) AS airport_iata"))
        .withColumns(cartesian_km(point_columns("airport")))
        .selectExpr("*", "0 AS tile_y", "explode(array(0, 1)) AS tile_x")
    )
    # Project each airport onto the unit vector of the tile's centre. The nearest airport has the largest projection.
    projection = (
        sum(
            F.col(axis) * centre
            for axis, centre in cartesian_km(point_columns("centre")).items()
        )
        / EARTH_RADIUS_KM
    )
    chord_sql = "sqrt(pow(best.x - x, 2) + pow(best.y - y, 2) + pow(best.z - z, 2))"
    tile_degrees = 180.0
    for factor in TILE_SPLIT_FACTORS:
        tile_degrees /= factor
        half_diagonal = math.radians(tile_degrees) / math.sqrt(2)
        tile_airports = (
            tile_airports.withColumn(
                "tile_y",
                F.expr(
                    f"explode(sequence(tile_y * {factor}, (tile_y + 1) * {factor} - 1))"
                ),
            )
            .withColumn(
                "tile_x",
                F.expr(
                    f"explode(sequence(tile_x * {factor}, (tile_x + 1) * {factor} - 1))"
                ),
            )
            .withColumn(
                "centre_latitude", F.expr(f"(tile_y + 0.5D) * {tile_degrees}D - 90")
            )
            .withColumn(
                "centre_longitude", F.expr(f"(tile_x + 0.5D) * {tile_degrees}D - 180")
            )
            .withColumn("toward", projection)
            .withColumn(
                "best",
                F.expr(
                    "max_by(struct(toward, x, y, z), toward) OVER (PARTITION BY tile_y, tile_x)"
                ),
            )
            # The perpendicular bisector of the two airports must pass within half a diagonal of the tile's centre.
            .filter(
                f"best.toward - toward <= {chord_sql} * {math.sin(half_diagonal)}D + {MARGIN_KM}"
            )
            .drop("best", "toward", *point_columns("centre"))
        )
    return tile_airports.groupBy(*TILE_KEY).agg(
        F.collect_list(F.struct("airport_iata", *point_columns("airport"))).alias(
            "candidates"
        )
    )


def with_nearest_airport(positions: DataFrame, airports: DataFrame) -> DataFrame:
    """Keep valid positions and add the nearest airport's `airport_iata` and `distance_km`; lowest code breaks ties."""
    max_tile_y = math.prod(TILE_SPLIT_FACTORS) - 1
    tiled_positions = positions.filter(is_valid_position()).selectExpr(
        "*",
        f"least(CAST((latitude + 90) / {TILE_DEGREES}D AS INT), {max_tile_y}) AS tile_y",
        f"least(CAST((longitude + 180) / {TILE_DEGREES}D AS INT), {2 * max_tile_y + 1}) AS tile_x",
    )
    candidate_distances = F.transform(
        "candidates",
        lambda airport: F.struct(
            distance_km(
                POSITION, (airport.airport_latitude, airport.airport_longitude)
            ).alias("distance_km"),
            airport.airport_iata.alias("airport_iata"),
        ),
    )
    return (
        join_lookup(
            tiled_positions, materialize(build_airport_candidates(airports)), TILE_KEY
        )
        .withColumn("nearest", F.array_min(candidate_distances))
        .selectExpr(*positions.columns, "nearest.airport_iata", "nearest.distance_km")
    )


def nearest_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest airport to each reported position and label it as the flight's origin, destination or other."""
    role_sql = """CASE airport_iata WHEN origin_airport THEN 'origin'
                                WHEN destination_airport THEN 'destination'
                                ELSE 'other' END"""
    nearest_df = with_nearest_airport(
        read_observations(spark, data_dir), read_known_airports(spark, data_dir)
    )
    return nearest_df.selectExpr(
        "ingest_seq", "flight_id", "airport_iata", "distance_km", f"{role_sql} AS role"
    )
