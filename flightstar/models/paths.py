"""Route corridor clustering and flight track anomaly detection.

Both jobs use route-relative coordinates: progress along the route and cross-track offset from the great circle.
Flights are compared with route-level aggregates rather than pairwise, so per-flight cost does not grow with traffic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightstar.functions.geo import (
    POSITION,
    cross_track_km,
    distance_km,
    has_gps_fix,
    point_columns,
    is_valid_position,
)
from flightstar.models.phases import is_in_valid_range
from flightstar.operators.backoff import with_peer_statistics
from flightstar.operators.joins import join_lookup
from flightstar.quality.sightings import find_position_jumps
from flightstar.sources.lookups import (
    filter_known_routes,
    read_known_airports,
    join_airport,
)
from flightstar.star.flights import read_observations
from flightstar.star.tables import AIRPORT_ROLES
from flightstar.storage import materialize

ROUTE_KEY = ["origin_airport", "destination_airport"]

# Lateral spread of flights within a corridor, as a fraction of route length. Histogram bins are a third as wide.
CORRIDOR_SCATTER = 0.012
BINS_PER_SCATTER = 3

# Corridor thresholds: minimum flight count, minimum share of the route's flights, and maximum mid-route offset as a
# fraction of route length. Clusters beyond that offset are assumed to be flying to a different destination.
USUAL_FLIGHTS = 3
USUAL_SHARE = 0.05
WIDEST_BOW = 0.5

# Routes are split into this many stages so that comparisons are like for like, e.g. climb against climb.
NUM_STAGES = 8
BACKOFF_LEVELS = {
    "route_and_type": (*ROUTE_KEY, "aircraft_type", "stage"),
    "route": (*ROUTE_KEY, "stage"),
    "type_and_length": ("aircraft_type", "length_band", "stage"),
    "fleet": ("stage",),
}
MIN_PEERS = 8

# Metric -> (source column, minimum standard deviation). The floor stops near-identical peers from inflating scores.
ANOMALY_METRICS = {
    "path": ("offset_km", 10),
    "altitude": ("altitude", 1500),
    "speed": ("ground_speed", 20),
}

# Interquartile range of a normal distribution, in standard deviations.
IQR_PER_STDDEV = 1.349


def find_position_outliers(observations: DataFrame) -> DataFrame:
    """Return the `ingest_seq` of each position suspected of causing a physically impossible jump.

    A position with both an inbound and an outbound jump is flagged instead of its neighbours. An isolated jump is
    ambiguous, so both of its endpoints are flagged.
    """
    endpoints = find_position_jumps(observations.filter(has_gps_fix())).selectExpr(
        "flight_id",
        "ingest_seq AS jump",
        "explode(array(previous_seq, ingest_seq)) AS ingest_seq",
    )
    counts = endpoints.withColumn(
        "jumps", F.expr("count(*) OVER (PARTITION BY flight_id, ingest_seq)")
    )
    outliers = counts.withColumn(
        "most", F.expr("max(jumps) OVER (PARTITION BY flight_id, jump)")
    ).filter("jumps = most")
    return outliers.select("ingest_seq").distinct()


def compute_route_positions(observations: DataFrame, airports: DataFrame) -> DataFrame:
    """Return airborne positions with route `progress` (0 to 1) and cross-track `offset_km` (positive to the right).

    Each flight uses its latest known origin and destination, so a malformed airport code does not drop positions.
    Sensor errors are nulled and flagged as `faulty`: position outliers get null `progress` and `offset_km`, and an
    out-of-range altitude or speed is set to null.
    """
    airports = airports.filter(is_valid_position(point_columns("airport")))
    base_columns = "flight_id", "aircraft_type", "altitude", "ground_speed"
    required_columns = (
        *base_columns,
        "ingest_seq",
        "snapshot_ts",
        "time",
        "onground",
        *POSITION,
        *ROUTE_KEY,
    )
    flights = materialize(
        observations.filter("flight_id IS NOT NULL").select(*required_columns)
    )
    flights = flights.join(
        find_position_outliers(flights).selectExpr("*", "true AS jumped"),
        "ingest_seq",
        "left",
    )
    for role in AIRPORT_ROLES:
        flights = join_airport(flights, airports, role, "left")
    latest_airports_sql = (
        f"max_by({role}_airport, if({role}_name IS NULL, NULL, snapshot_ts)) OVER (PARTITION BY flight_id) "
        f"AS {role}_airport"
        for role in AIRPORT_ROLES
    )
    with_route = flights.selectExpr(
        *base_columns, "onground", "jumped", *POSITION, *latest_airports_sql
    )
    airborne = with_route.filter(has_gps_fix() & F.expr("onground = 0"))

    origin, destination = map(point_columns, AIRPORT_ROLES)
    flown_km = distance_km(origin, POSITION)
    remaining_km = distance_km(POSITION, destination)
    progress = F.coalesce(F.try_divide(flown_km, flown_km + remaining_km), F.lit(0.0))
    is_inlier = F.isnull("jumped")
    out_of_range = {
        name: F.isnotnull(name) & ~is_in_valid_range(name)
        for name in ("altitude", "ground_speed")
    }
    return filter_known_routes(airborne, airports).select(
        "flight_id",
        "aircraft_type",
        *ROUTE_KEY,
        *(
            F.when(~is_invalid, F.col(name)).alias(name)
            for name, is_invalid in out_of_range.items()
        ),
        (~is_inlier | out_of_range["altitude"] | out_of_range["ground_speed"]).alias(
            "faulty"
        ),
        distance_km(origin, destination).alias("route_km"),
        F.when(is_inlier, progress).alias("progress"),
        F.when(is_inlier, cross_track_km(POSITION, origin, destination)).alias(
            "offset_km"
        ),
    )


def assign_corridors(
    positions: DataFrame, scatter: float = CORRIDOR_SCATTER
) -> DataFrame:
    """Return one row per flight with its `corridor`, ranked from 1 by descending flight count within the route.

    `standing` is 'on_corridor', or the reason the corridor is null: 'off_corridor' (outside every corridor),
    'thin_route' (the route has no established corridor yet) or 'no_sound_position' (no valid position).

    All paths on a route share their endpoints, so each is reduced to `bow_km`, the mid-route offset of an arc fitted
    to its positions. These offsets are binned into a histogram and smoothed with a Gaussian kernel. Each mode of the
    density is a candidate corridor, so the number of clusters does not have to be specified in advance.
    """
    arc_offset = "median(offset_km / greatest(sin(pi() * progress), 0.2D))"
    flights = materialize(
        positions.groupBy("flight_id", *ROUTE_KEY)
        .agg(
            F.expr("max(route_km) AS route_km"),
            F.expr("count(*) AS positions"),
            F.expr("count_if(offset_km IS NULL) AS jumped_positions"),
            # Corridors converge near the airports, so use those positions only as a fallback.
            F.expr(
                f"coalesce({arc_offset} FILTER (WHERE progress BETWEEN 0.1 AND 0.9), {arc_offset}) AS bow_km"
            ),
        )
        .withColumn(
            "lane",
            F.floor(
                F.expr("bow_km / greatest(route_km, 1)") / (scatter / BINS_PER_SCATTER)
            ),
        )
    )
    bins = flights.filter("lane IS NOT NULL").groupBy(*ROUTE_KEY, "lane")
    clusters = _cluster_bins(
        bins.agg(F.expr("count(*) AS flights"), F.expr("sum(bow_km) AS bows"))
    )
    in_range = F.abs("lane") * (scatter / BINS_PER_SCATTER) <= WIDEST_BOW
    valid = clusters.filter(
        in_range
        & F.expr(
            f"corridor_flights >= {USUAL_FLIGHTS} AND corridor_share >= {USUAL_SHARE}"
        )
    )
    rank_sql = f"dense_rank() OVER (PARTITION BY {', '.join(ROUTE_KEY)} ORDER BY corridor_flights DESC, hump)"
    corridors = materialize(valid.withColumn("corridor", F.expr(rank_sql)).drop("hump"))

    corridor_routes = corridors.selectExpr(*ROUTE_KEY, "true AS charted").distinct()
    assigned = join_lookup(
        join_lookup(flights, corridors, [*ROUTE_KEY, "lane"]),
        corridor_routes,
        ROUTE_KEY,
    )
    status_sql = """CASE WHEN corridor IS NOT NULL THEN 'on_corridor' WHEN lane IS NULL THEN 'no_sound_position'
                       WHEN charted THEN 'off_corridor' ELSE 'thin_route' END AS standing"""
    return assigned.selectExpr(
        *dict.fromkeys(flights.columns + corridors.columns), status_sql
    ).drop("lane")


def score_track_anomalies(positions: DataFrame) -> DataFrame:
    """Return one row per flight with its highest metric anomaly score as `score`, and that metric as `reason`.

    Each flight stage gets a robust z-score from the median and IQR of its most specific peer group. A metric's score
    is the root mean square across stages, and `compared_with` names the coarsest peer group used. Invalid readings
    are counted in `sensor_errors` and excluded from scoring; a flight with no valid position has a null score.
    """
    valid_filter = "FILTER (WHERE progress IS NOT NULL)"
    stage = F.expr(f"floor(progress * {NUM_STAGES}) - int(progress = 1) AS stage")
    stages = materialize(
        positions.groupBy("flight_id", *ROUTE_KEY, stage).agg(
            F.expr("min(aircraft_type) AS aircraft_type"),
            F.expr("floor(log2(1 + max(route_km))) AS length_band"),
            F.expr("count(*) AS positions"),
            F.expr("count_if(faulty) AS sensor_errors"),
            *(
                F.expr(f"avg({column}) {valid_filter} AS {metric}")
                for metric, (column, _) in ANOMALY_METRICS.items()
            ),
        )
    )
    quartiles = {
        f"usual_{metric}": f"percentile_approx({metric}, array(0.25, 0.5, 0.75), 1000)"
        for metric in ANOMALY_METRICS
    }
    with_stats = with_peer_statistics(
        stages, stages, list(BACKOFF_LEVELS.values()), quartiles, MIN_PEERS
    )

    def rms_zscore_sql(metric: str, min_stddev: float) -> str:
        robust_stddev = f"greatest((usual_{metric}[2] - usual_{metric}[0]) / {IQR_PER_STDDEV}D, {min_stddev})"
        return f"sqrt(avg(pow(({metric} - usual_{metric}[1]) / {robust_stddev}, 2)))"

    score_columns = [f"{metric}_score" for metric in ANOMALY_METRICS]
    flights = with_stats.groupBy("flight_id", *ROUTE_KEY).agg(
        F.expr("mode(aircraft_type, true) AS aircraft_type"),
        F.expr("sum(positions) AS positions"),
        F.expr("sum(sensor_errors) AS sensor_errors"),
        F.get(
            F.lit(list(BACKOFF_LEVELS)),
            F.expr("max(if(stage IS NULL, NULL, peer_level))"),
        ).alias("compared_with"),
        *(
            F.expr(f"{rms_zscore_sql(metric, floor)} AS {metric}_score")
            for metric, (_, floor) in ANOMALY_METRICS.items()
        ),
    )
    cases = " ".join(
        f"WHEN {metric}_score THEN '{metric}'" for metric in ANOMALY_METRICS
    )
    return flights.withColumn("score", F.greatest(*score_columns)).withColumn(
        "reason", F.expr(f"CASE score {cases} END")
    )


def route_corridors(
    spark: SparkSession, data_dir: str, scatter: float = CORRIDOR_SCATTER
) -> DataFrame:
    """Learn the common corridors between each pair of airports and assign airborne flights to them."""
    positions = compute_route_positions(
        read_observations(spark, data_dir), read_known_airports(spark, data_dir)
    )
    return assign_corridors(positions, scatter)


def unusual_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score flights by how far their path, altitude and speed deviate from the baseline for their route and type."""
    return score_track_anomalies(
        compute_route_positions(
            read_observations(spark, data_dir), read_known_airports(spark, data_dir)
        )
    )


def _cluster_bins(bins: DataFrame) -> DataFrame:
    """Assign each non-empty bin a cluster ID (`hump`), splitting at gaps and local minima of the smoothed density."""
    kernel_radius = 3 * BINS_PER_SCATTER
    density = (
        bins.selectExpr(
            "*", f"explode(sequence(-{kernel_radius}, {kernel_radius})) AS away"
        )
        .groupBy(*ROUTE_KEY, F.expr("lane + away AS lane"))
        .agg(
            F.expr(
                f"sum(flights * CAST(1e6 * exp(-pow(away / {BINS_PER_SCATTER}, 2) / 2) AS BIGINT)) AS density"
            ),
            F.expr("max(flights) FILTER (WHERE away = 0) AS flights"),
            F.expr("max(bows) FILTER (WHERE away = 0) AS bows"),
        )
    )
    route_partition = f"PARTITION BY {', '.join(ROUTE_KEY)}"
    bin_window = f"OVER ({route_partition} ORDER BY lane)"
    cluster_window = f"OVER ({route_partition}, hump)"
    is_local_min = (
        f"density <= lag(density) {bin_window} AND density < lead(density) {bin_window}"
    )
    return (
        density.withColumn(
            "opens", F.expr(f"lane > lag(lane) {bin_window} + 1 OR {is_local_min}")
        )
        .withColumn("hump", F.expr(f"count_if(opens) {bin_window}"))
        .filter("flights IS NOT NULL")
        .withColumn("corridor_flights", F.expr(f"sum(flights) {cluster_window}"))
        .selectExpr(
            *ROUTE_KEY,
            "lane",
            "hump",
            f"sum(bows) {cluster_window} / corridor_flights AS corridor_bow_km",
            "corridor_flights",
            f"corridor_flights / sum(flights) OVER ({route_partition}) AS corridor_share",
        )
    )
