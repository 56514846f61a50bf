"""Spatial lookup of the map zones that contain a position."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightstar.operators.joins import join_lookup
from flightstar.sources.zones import flatten_zones
from flightstar.star.flights import read_observations

TILE_DEGREES = 5


def with_zones(positions_df: DataFrame, zones: DataFrame) -> DataFrame:
    """Add a `zones` column with the flattened zones that contain each position, ordered deepest first, then by path.

    Works on batch and streaming DataFrames. Zones are grouped by the map tiles they overlap, so the lookup is an
    equi-join on the tile with no row fan-out. Zone bounds are inclusive, and bounding boxes don't wrap at longitude 180.
    """
    valid_zones_df = zones.dropna(subset=["north", "west", "south", "east"]).filter(
        "south <= north AND west <= east"
    )
    zones_by_tile_df = (
        valid_zones_df.selectExpr(
            "*",
            f"explode(sequence({_tile_index_sql('south', 90)}, {_tile_index_sql('north', 90)})) AS tile_y",
        )
        .selectExpr(
            "*",
            f"explode(sequence({_tile_index_sql('west', 180)}, {_tile_index_sql('east', 180)})) AS tile_x",
        )
        .groupBy("tile_y", "tile_x")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(-depth, zone_path, depth, north, west, south, east))) AS zones"
            )
        )
    )
    tiled_positions_df = positions_df.selectExpr(
        "*",
        f"{_tile_index_sql('latitude', 90)} AS tile_y",
        f"{_tile_index_sql('longitude', 180)} AS tile_x",
    )
    contains_predicate = "zone -> latitude BETWEEN zone.south AND zone.north AND longitude BETWEEN zone.west AND zone.east"
    matching_zones = F.expr(f"coalesce(filter(zones, {contains_predicate}), array())")
    return (
        join_lookup(tiled_positions_df, zones_by_tile_df, ["tile_y", "tile_x"])
        .withColumn("zones", matching_zones)
        .drop("tile_y", "tile_x")
    )


def tag_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each observation with the number of zones that contain it, its top-level zones and its deepest zone."""
    tagged_df = with_zones(
        read_observations(spark, data_dir), flatten_zones(spark, data_dir)
    )
    return tagged_df.withColumn(
        "top", F.expr("filter(zones, zone -> zone.depth = 1).zone_path")
    ).selectExpr(
        "snapshot_ts",
        "ingest_seq",
        "flight_id",
        "size(zones) AS zone_count",
        "CASE WHEN size(top) > 0 THEN array_join(top, ',') END AS top_zones",
        "get(zones, 0).zone_path AS deepest_zone",
    )


def _tile_index_sql(coordinate_col: str, max_degrees: int) -> str:
    """Return SQL for a coordinate's tile index. Out-of-range values are clamped, which bounds the tiles per zone."""
    return f"floor(greatest(-{max_degrees}, least({max_degrees}, {coordinate_col})) / {TILE_DEGREES})"
