"""K-means clustering of altitude and speed readings into flight phases such as ground, climb, cruise and descent."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from flightstar.concurrency import run_concurrently
from flightstar.star.flights import read_observations
from flightstar.storage import checkpoint, materialize

# Readings outside these ranges are sensor errors and would otherwise form their own clusters.
VALID_RANGES = {
    "altitude": (0, 50_000),
    "ground_speed": (0, 700),
    "vertical_speed": (-10_000, 10_000),
}

NUM_PHASES = 5

# K-means has converged when at most this fraction of rows would be reassigned to another cluster.
CONVERGENCE_TOLERANCE = 0.005

# The three readings, standardised to zero mean and unit variance.
FEATURE_COLUMNS = ("height", "pace", "climb")

Centroids = list[list[float]]


def is_in_valid_range(*columns: str) -> Column:
    """Return a predicate checking that all given columns are non-null and within their valid ranges."""
    return F.expr(
        " AND ".join(
            "{} BETWEEN {} AND {}".format(column, *VALID_RANGES[column])
            for column in columns
        )
    )


def label_phases(
    observations: DataFrame, num_phases: int = NUM_PHASES, seed: int = 0
) -> DataFrame:
    """Label each valid observation with a `phase`, numbered from 0 by ascending mean altitude.

    Readings are quantised and often repeat, so the model is fitted to distinct readings weighted by count. This gives
    the same objective as fitting all rows while bounding the input size. Lloyd's algorithm runs to convergence from
    two initialisations, a seeded k-means and the altitude band centroids, and the lower-error result is kept. No
    iteration increases the error, so the fit is at least as good as the altitude bands.
    """
    valid = materialize(
        observations.filter(is_in_valid_range(*VALID_RANGES)).select(
            "ingest_seq", *VALID_RANGES
        )
    )
    moments = valid.agg(
        *(F.array(F.avg(name), F.stddev_pop(name)) for name in VALID_RANGES)
    ).first()
    if not any(stddev for _, stddev in moments):
        return valid.withColumn("phase", F.lit(0))
    zscores = (
        (F.col(name) - mean) / (stddev or 1.0)
        for name, (mean, stddev) in zip(VALID_RANGES, moments)
    )
    features = dict(zip(FEATURE_COLUMNS, zscores))

    # Sort so that the seeded initialisation does not depend on the stored row order.
    readings = checkpoint(
        valid.groupBy(*VALID_RANGES)
        .count()
        .sortWithinPartitions(*VALID_RANGES)
        .withColumns(features)
    )
    num_clusters = min(num_phases, readings.count())
    kmeans = KMeans(
        k=num_clusters,
        weightCol="count",
        initSteps=num_phases,
        maxIter=100,
        tol=1e-3,
        seed=seed,
    )
    ml_centres = kmeans.fit(
        readings.withColumn("features", array_to_vector(F.array(*FEATURE_COLUMNS)))
    ).clusterCenters()
    band = F.expr(
        f"least(altitude * {num_phases} div {VALID_RANGES['altitude'][1]}, {num_phases - 1})"
    )
    inits = [list(map(float, centre)) for centre in ml_centres], [
        row.centre for row in _compute_centroids(readings, band)
    ]
    runs = (
        partial(_run_kmeans, readings, initial_centres, num_clusters)
        for initial_centres in inits
    )
    _, centres = min(run_concurrently(valid.sparkSession, *runs))
    return valid.withColumns(features).select(
        *valid.columns, _closest(centres).cluster.alias("phase")
    )


def cluster_flight_phases(
    spark: SparkSession, data_dir: str, num_phases: int = NUM_PHASES
) -> DataFrame:
    """Learn flight phases from altitude, ground speed and vertical speed, and label every observation."""
    return label_phases(read_observations(spark, data_dir), num_phases)


def _run_kmeans(
    readings: DataFrame, centres: Centroids, clusters: int
) -> tuple[float, Centroids]:
    """Run Lloyd's algorithm to convergence. Return the sum of squared errors and the centroids sorted by altitude."""
    while True:
        centroid_rows = _compute_centroids(readings, _closest(centres).cluster)
        new_centres = [row.centre for row in centroid_rows]
        if len(new_centres) < clusters:
            farthest = readings.agg(
                F.max(
                    F.struct(_closest(new_centres).distance, F.array(*FEATURE_COLUMNS))
                )
            ).first()[0]
            centres = [*new_centres, farthest[1]]
            continue
        current_cluster = _closest(centres).cluster
        error = F.get(
            F.array(*map(_squared_distance, new_centres)), current_cluster
        ) * F.col("count")
        reassigned_count = F.when(
            current_cluster != _closest(new_centres).cluster, F.col("count")
        ).otherwise(0)
        total_error, reassigned_fraction = readings.agg(
            F.sum(error), F.sum(reassigned_count) / F.sum("count")
        ).first()
        if reassigned_fraction <= CONVERGENCE_TOLERANCE:
            return total_error, [
                centre for _, centre in sorted(zip(new_centres, centres))
            ]
        centres = new_centres


def _compute_centroids(readings: DataFrame, cluster: Column) -> list[Row]:
    centre = F.array(
        *(F.expr(f"sum({feature} * count) / sum(count)") for feature in FEATURE_COLUMNS)
    )
    return sorted(
        readings.groupBy(cluster.alias("cluster")).agg(centre.alias("centre")).collect()
    )


def _closest(centres: Centroids) -> Column:
    distances = enumerate(
        _squared_distance(centre).alias("distance") for centre in centres
    )
    return F.array_min(
        F.array(
            *(
                F.struct(distance, F.lit(index).alias("cluster"))
                for index, distance in distances
            )
        )
    )


def _squared_distance(centre: list[float]) -> Column:
    return F.expr(
        " + ".join(
            f"pow({feature} - {value}D, 2)"
            for feature, value in zip(FEATURE_COLUMNS, centre)
        )
    )
