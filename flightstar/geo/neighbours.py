"""Exact nearest-neighbour search for airborne aircraft per snapshot, avoiding an all-pairs join in dense airspace.

Earth-centred space is partitioned into cubes, so the antimeridian and the poles need no special handling. An aircraft
is a query point (*seeker*) in its own cube, and is replicated as a candidate (*target*) to every cube within the search
radius. The first pass uses large cubes (*tiles*), each searched within one task, so an aircraft is shuffled about once
regardless of traffic density.

Work too large for one task falls back to joins. In a cube with few targets, seekers are compared with all of them.
Skewed cubes are searched recursively with a smaller radius and smaller cubes, which resolves every seeker that has a
neighbour within that radius. The remaining seekers are at least that far from any other registration, which bounds the
number of registrations in each skewed cube that must still be compared with its targets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from flightstar.functions.geo import (
    EARTH_RADIUS_KM,
    POSITION,
    cartesian_km,
    distance_km,
    has_gps_fix,
)
from flightstar.geo.tiles import CANDIDATE_COLUMNS, with_candidates
from flightstar.operators.dedup import keep_first, top_n_per_key
from flightstar.operators.joins import join_lookup
from flightstar.operators.sets import union_all
from flightstar.star.flights import read_observations
from flightstar.storage import COMPACT_CODEC, materialize

NEIGHBOUR_RADIUS_KM = 50.0

# A cube with more targets than this is treated as skewed.
SKEW_THRESHOLD = 256

# Tile side length in search radii, maximum targets per tile, and approximate seekers per hash bucket.
TILE_SIZE_IN_RADII = 16
TILE_ROWS = 1 << 18
ROWS_PER_BUCKET = 1 << 15

# Cube side length in search radii, and the factor by which side and radius shrink for a skewed cube.
CUBE_SIZE_IN_RADII = 3
CUBE_SHRINK_FACTOR = 4

# Below a millimetre, further subdivision no longer separates positions.
SMALLEST_RADIUS_KM = 1e-6

# Prevents floating-point error from pruning a valid target.
DISTANCE_TOLERANCE = 1e-8

AXES = ("x", "y", "z")
CUBE_KEY = ["snapshot_ts", *(f"cube_{axis}" for axis in AXES)]
POSITION_KEY = ["snapshot_ts", *POSITION]
QUERY_KEY = [*POSITION_KEY, "aircraft_registration"]
PARTITION_KEY = [*CUBE_KEY, "aircraft_registration", "part"]
OTHER_AIRCRAFT_CONDITION = "aircraft_registration <> target.aircraft_registration"
RESULT_COLUMNS = (
    "snapshot_ts",
    "ingest_seq",
    "neighbour.ingest_seq AS neighbour_seq",
    "neighbour.distance_km",
    "abs(CAST(altitude AS BIGINT) - neighbour.altitude) AS vertical_feet",
)


def find_closest_neighbours(
    positions: DataFrame,
    radius_km: float = NEIGHBOUR_RADIUS_KM,
    crowd: int = SKEW_THRESHOLD,
) -> DataFrame:
    """Find each row's nearest neighbour with a different registration in the same snapshot, within `radius_km`.

    Rows without one are omitted, and ties go to the lowest `ingest_seq`. `crowd` is the skew threshold; it affects only
    how the work is partitioned, never the result.
    """
    # Normalize longitude so each location has one representation: 0 at the poles, and 180 instead of -180.
    longitude = F.expr(
        "CASE WHEN abs(latitude) = 90 THEN 0 WHEN longitude = -180 THEN 180 ELSE longitude END"
    )
    normalized = positions.withColumn("longitude", longitude).select(
        *QUERY_KEY, "ingest_seq", "altitude"
    )
    points = materialize(normalized.dropna(subset=QUERY_KEY), COMPACT_CODEC)
    padded_radius = radius_km + DISTANCE_TOLERANCE
    side = TILE_SIZE_IN_RADII * padded_radius
    in_own_tile = " AND ".join(
        f"cube_{axis} = floor({axis} / {side}D)" for axis in AXES
    )
    replicated = (
        _replicate_to_cubes(points.withColumns(cartesian_km()), padded_radius, side)
        .withColumn("seeking", F.expr(in_own_tile))
        .drop(*AXES)
    )
    oversized_tiles = _find_skewed_keys(replicated, CUBE_KEY, TILE_ROWS)
    small_tile_rows = join_lookup(replicated, oversized_tiles, CUBE_KEY, "left_anti")
    tile_results = materialize(
        _search_tiles(
            small_tile_rows, points.count() // ROWS_PER_BUCKET + 1, radius_km, crowd
        ),
        COMPACT_CODEC,
    )
    resolved = tile_results.filter("unsettled IS NULL").drop("unsettled")

    unresolved = tile_results.filter("unsettled IS NOT NULL").select("unsettled.*")
    remaining = unresolved.unionByName(
        join_lookup(
            replicated.filter("seeking").drop("seeking"),
            oversized_tiles,
            CUBE_KEY,
            "left_semi",
        )
    )
    if (remaining := materialize(remaining)).isEmpty():
        return resolved
    nearby_targets = join_lookup(
        replicated,
        materialize(remaining.select(*CUBE_KEY).distinct()),
        CUBE_KEY,
        "left_semi",
    )
    # Duplicates of an aircraft at one position share a result, and only the first two aircraft there can be neighbours.
    seekers, targets = (
        keep_first(df.select(*points.columns), QUERY_KEY, "ingest_seq").withColumns(
            cartesian_km()
        )
        for df in (remaining, nearby_targets)
    )
    targets = materialize(
        top_n_per_key(targets, POSITION_KEY, "ingest_seq", 2).drop("place")
    )
    fallback_results = join_lookup(
        remaining, _search(seekers, targets, radius_km, crowd), QUERY_KEY, "inner"
    )
    return resolved.unionByName(fallback_results.selectExpr(*RESULT_COLUMNS))


def nearest_aircraft(
    spark: SparkSession, data_dir: str, radius_km: float = NEIGHBOUR_RADIUS_KM
) -> DataFrame:
    """Find each airborne aircraft's nearest neighbour in the same snapshot, to analyse airspace congestion."""
    return find_closest_neighbours(
        read_observations(spark, data_dir).filter(
            has_gps_fix() & F.expr("onground = 0")
        ),
        radius_km,
    )


def _replicate_to_cubes(targets: DataFrame, radius_km: float, side: float) -> DataFrame:
    """Replicate each target to every cube within `radius_km` of it along each axis."""
    for axis in AXES:
        cube_range = f"sequence(floor(({axis} - {radius_km}D) / {side}D), floor(({axis} + {radius_km}D) / {side}D))"
        targets = targets.selectExpr("*", f"explode({cube_range}) AS cube_{axis}")
    return targets


def _search_tiles(
    replicated: DataFrame, num_buckets: int, radius_km: float, crowd: int
) -> DataFrame:
    """Return `RESULT_COLUMNS` for seekers with a neighbour, and each unresolved seeker's row in `unsettled`."""
    seekers = replicated.drop("seeking")
    schema = StructType(
        [
            *seekers.schema,
            StructField(
                "candidates", ArrayType(replicated.select(*CANDIDATE_COLUMNS).schema)
            ),
        ]
    )
    bucket = F.expr(f"pmod(xxhash64({', '.join(CUBE_KEY)}), {num_buckets})")
    candidates_df = (
        replicated.withColumn("bucket", bucket)
        .groupBy("bucket")
        .applyInArrow(
            lambda rows: with_candidates(
                rows,
                CUBE_KEY,
                radius_km + DISTANCE_TOLERANCE,
                DISTANCE_TOLERANCE,
                crowd,
            ).select(schema.names),
            schema.toNullable(),
        )
    )

    def with_distance(target: Column) -> Column:
        distance = distance_km(
            POSITION, (target["latitude"], target["longitude"])
        ).alias("distance_km")
        return F.struct(
            distance, *(target[name].alias(name) for name in ("ingest_seq", "altitude"))
        )

    # Exploding a single-element array stops Spark from recomputing the distances for every reference to `neighbour`.
    nearest_df = candidates_df.withColumn(
        "neighbour",
        F.explode(F.array(F.array_min(F.transform("candidates", with_distance)))),
    )
    filtered_df = nearest_df.filter(
        F.col("candidates").isNull() | (F.col("neighbour.distance_km") <= radius_km)
    )
    return filtered_df.selectExpr(
        *RESULT_COLUMNS,
        f"if(candidates IS NULL, struct({', '.join(seekers.columns)}), NULL) AS unsettled",
    )


def _search(
    seekers: DataFrame, targets: DataFrame, radius_km: float, crowd: int
) -> DataFrame:
    """Find each seeker's nearest `neighbour` within the radius using joins, recursing into skewed cubes."""
    # A chord is shorter than its arc, so any point within the radius is also within it along every axis.
    padded_radius = radius_km + DISTANCE_TOLERANCE
    side = CUBE_SIZE_IN_RADII * padded_radius
    keyed_seekers = seekers.selectExpr(
        "*", *(f"floor({axis} / {side}D) AS cube_{axis}" for axis in AXES)
    )
    replicated = _replicate_to_cubes(targets, padded_radius, side)

    skewed_cubes = _find_skewed_keys(replicated, CUBE_KEY, crowd)
    if skewed_cubes.isEmpty():
        return _closest(
            keyed_seekers.join(_pack_targets(replicated), CUBE_KEY), radius_km
        )
    if radius_km < SMALLEST_RADIUS_KM:
        return _closest(
            _build_salted_pairs(
                keyed_seekers, _pack_targets(replicated), skewed_cubes, crowd
            ),
            radius_km,
        )

    sparse_seekers, sparse_targets = (
        join_lookup(df, skewed_cubes, CUBE_KEY, "left_anti")
        for df in (keyed_seekers, replicated)
    )
    skewed_seekers, skewed_targets = (
        join_lookup(df, skewed_cubes, CUBE_KEY, "left_semi")
        for df in (keyed_seekers, replicated)
    )
    skewed_seekers = materialize(skewed_seekers)
    nearby_targets = materialize(skewed_targets.select(*targets.columns).distinct())
    resolved = materialize(
        _search(
            skewed_seekers.select(*seekers.columns),
            nearby_targets,
            radius_km / CUBE_SHRINK_FACTOR,
            crowd,
        )
    )

    unresolved_pairs = _build_unresolved_pairs(
        skewed_seekers.join(resolved, QUERY_KEY, "left_anti"),
        _pack_targets(skewed_targets),
        side,
        crowd,
    )
    pairs = union_all(
        [
            sparse_seekers.join(_pack_targets(sparse_targets), CUBE_KEY),
            *unresolved_pairs,
        ]
    )
    return resolved.unionByName(_closest(pairs, radius_km))


def _build_salted_pairs(
    seekers: DataFrame, targets: DataFrame, crowded: DataFrame, crowd: int
) -> DataFrame:
    """Pair distinct positions within a millimetre using a salted join, with about `crowd` targets per join key."""
    salt_counts = crowded.selectExpr(*CUBE_KEY, f"ceil(count / {crowd}) AS salts")
    targets = join_lookup(targets, salt_counts, CUBE_KEY).selectExpr(
        *CUBE_KEY, "target", "pmod(hash(target), coalesce(salts, 1)) AS salt"
    )
    seekers = join_lookup(seekers, salt_counts, CUBE_KEY).selectExpr(
        "*", "explode(sequence(0, coalesce(salts, 1) - 1)) AS salt"
    )
    return seekers.join(targets, [*CUBE_KEY, "salt"])


def _build_unresolved_pairs(
    seekers: DataFrame, targets: DataFrame, side: float, crowd: int
) -> Iterator[DataFrame]:
    """Pair unresolved seekers with their candidates: the targets in the same cube with a different registration.

    A single registration can still have many seekers. If both its seekers and its candidates exceed `crowd`, it is
    repeatedly split into smaller partitions, each keeping only the candidates that could be nearest to a point in it.
    """
    seekers = materialize(seekers.withColumn("part", F.lit(0)))
    candidates = join_lookup(
        targets, seekers.select(*PARTITION_KEY).distinct(), CUBE_KEY, "inner"
    ).filter(OTHER_AIRCRAFT_CONDITION)
    while (
        side >= SMALLEST_RADIUS_KM
        and not (
            skewed_keys := _find_skewed_keys(seekers, PARTITION_KEY, crowd)
        ).isEmpty()
    ):
        skewed_keys = _find_skewed_keys(
            join_lookup(candidates, skewed_keys, PARTITION_KEY, "left_semi"),
            PARTITION_KEY,
            crowd,
        )
        if skewed_keys.isEmpty():
            break
        yield join_lookup(
            candidates,
            join_lookup(seekers, skewed_keys, PARTITION_KEY, "left_anti"),
            PARTITION_KEY,
            "inner",
        ).drop("part")
        side /= CUBE_SHRINK_FACTOR
        seekers, candidates = _split(
            join_lookup(seekers, skewed_keys, PARTITION_KEY, "left_semi"),
            candidates,
            side,
        )
    yield join_lookup(candidates, seekers, PARTITION_KEY, "inner").drop("part")


def _split(
    seekers: DataFrame, candidates: DataFrame, side: float
) -> tuple[DataFrame, DataFrame]:
    """Split partitions into smaller cubes and prune their candidates.

    A candidate is pruned if the whole new partition is closer to the candidate nearest its centre.
    """

    def sum_of_squares(difference_sql: str) -> str:
        return " + ".join(f"pow({difference_sql.format(axis)}, 2)" for axis in AXES)

    seekers = materialize(
        seekers.withColumn(
            "piece", F.array(*(F.floor(F.col(axis) / side) for axis in AXES))
        )
    )
    bounding_boxes = seekers.groupBy(*PARTITION_KEY, "piece").agg(
        *(F.expr(f"(min({axis}) + max({axis})) / 2 AS centre_{axis}") for axis in AXES),
        F.expr(f"sqrt({sum_of_squares('max({0}) - min({0})')}) AS diagonal"),
    )
    candidate_distances = (
        join_lookup(candidates, bounding_boxes, PARTITION_KEY, "inner")
        .withColumns(
            {
                "part": F.col("piece"),
                **cartesian_km(("target.latitude", "target.longitude")),
            }
        )
        .withColumn("away", F.expr(sum_of_squares("{0} - centre_{0}")))
    )
    nearest_to_centre = candidate_distances.groupBy(*PARTITION_KEY).agg(
        F.expr("min(struct(away, x, y, z)) AS best")
    )
    can_be_nearest = f"away - best.away <= diagonal * sqrt({sum_of_squares('{0} - best.{0}')}) + {DISTANCE_TOLERANCE}"
    viable_candidates = (
        join_lookup(candidate_distances, nearest_to_centre, PARTITION_KEY)
        .filter(can_be_nearest)
        .select(*PARTITION_KEY, "target")
    )
    return seekers.withColumn("part", F.col("piece")).drop("piece"), materialize(
        viable_candidates
    )


def _find_skewed_keys(rows: DataFrame, keys: Sequence[str], crowd: int) -> DataFrame:
    return materialize(rows.groupBy(*keys).count().filter(F.col("count") > crowd))


def _pack_targets(targets: DataFrame) -> DataFrame:
    return targets.select(
        *CUBE_KEY,
        F.struct("ingest_seq", "aircraft_registration", *POSITION, "altitude").alias(
            "target"
        ),
    )


def _closest(pairs: DataFrame, radius_km: float) -> DataFrame:
    # Prefilter on latitude, which eliminates most pairs and is much cheaper than computing the distance.
    max_lat_delta = math.degrees((radius_km + DISTANCE_TOLERANCE) / EARTH_RADIUS_KM)
    return (
        pairs.filter(
            f"abs(latitude - target.latitude) <= {max_lat_delta}D AND {OTHER_AIRCRAFT_CONDITION}"
        )
        .withColumn(
            "distance_km",
            distance_km(POSITION, ("target.latitude", "target.longitude")),
        )
        .filter(F.col("distance_km") <= radius_km)
        .groupBy(*QUERY_KEY)
        .agg(
            F.expr(
                "min(struct(distance_km, target.ingest_seq, target.altitude)) AS neighbour"
            )
        )
    )
