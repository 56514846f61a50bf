"""Detect airfields from ground positions alone, since the airport lookup has missing and mislocated entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightstar.functions.geo import POSITION, has_gps_fix
from flightstar.operators.graph import connected_components
from flightstar.operators.joins import join_lookup
from flightstar.star.flights import read_observations
from flightstar.storage import materialize

# Each cell spans about 1.7 km of latitude.
CELLS_PER_DEGREE = 64

# Cell ids are row-major. Rows are padded at both ends so that no cells are adjacent across the antimeridian.
GRID_ROW_STRIDE = 362 * CELLS_PER_DEGREE


def cluster_ground_positions(
    observations: DataFrame, min_observations: int = 3
) -> DataFrame:
    """Return one row per connected component of adjacent grid cells that contain on-ground observations."""
    row, column = (F.floor(F.col(name) * CELLS_PER_DEGREE) for name in POSITION)
    cell_id = (row * GRID_ROW_STRIDE + column).alias("node")
    cell_aircraft_stats = materialize(
        observations.filter(has_gps_fix() & F.expr("onground = 1"))
        .groupBy(cell_id, "aircraft_registration")
        .agg(
            F.expr("min(ingest_seq) AS first_seq"),
            F.expr("count(*) AS observations"),
            F.expr("sum(latitude) AS latitudes"),
            F.expr("sum(longitude) AS longitudes"),
        )
    )
    cells = cell_aircraft_stats.select("node").distinct()
    adjacent_sql = ", ".join(
        f"node + {offset}"
        for offset in (1, GRID_ROW_STRIDE - 1, GRID_ROW_STRIDE, GRID_ROW_STRIDE + 1)
    )
    edges = cells.selectExpr(
        "node AS src", f"explode(array({adjacent_sql})) AS dst"
    ).join(cells.selectExpr("node AS dst"), "dst", "left_semi")
    clusters = (
        join_lookup(cell_aircraft_stats, connected_components(edges), ["node"])
        .groupBy(F.expr("coalesce(component, node) AS cluster"))
        .agg(
            F.expr("min(first_seq) AS first_seq"),
            F.expr("sum(observations) AS observations"),
            F.expr("count(DISTINCT aircraft_registration) AS aircraft"),
            F.expr("count(DISTINCT node) AS cells"),
            F.expr("sum(latitudes) / sum(observations) AS latitude"),
            F.expr("sum(longitudes) / sum(observations) AS longitude"),
        )
    )
    return clusters.filter(F.col("observations") >= min_observations).drop("cluster")


def ground_position_clusters(
    spark: SparkSession, data_dir: str, min_observations: int = 3
) -> DataFrame:
    """Discover airfields by clustering the positions of aircraft on the ground."""
    return cluster_ground_positions(
        read_observations(spark, data_dir), min_observations
    )
