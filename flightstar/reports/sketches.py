"""Approximate reports from fixed-size sketches, for histories too large to aggregate exactly on every run."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightstar.functions.times import snapshot_date
from flightstar.sources.tables import read_table
from flightstar.star.flights import normalize_feed, read_observations
from flightstar.storage import new_folder_path, write_table

# 2**14 registers give a standard error of 0.8% in at most 16 KB.
HLL_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

ROUTE_KEY = ["origin_airport", "destination_airport"]


def build_daily_sketches(observations: DataFrame) -> DataFrame:
    """Build mergeable HyperLogLog sketches of aircraft and flights, one row per airline and day."""

    def build_sketch_sql(column: str) -> str:
        # hll_sketch_agg ignores empty strings, which are valid values here, so hash the column first.
        return f"hll_sketch_agg(xxhash64({column}), {HLL_BITS}) FILTER (WHERE {column} IS NOT NULL)"

    return (
        observations.filter("airline_iata IS NOT NULL")
        .groupBy("airline_iata", snapshot_date().alias("snapshot_date"))
        .agg(
            F.expr("count(*) AS observations"),
            F.expr(f"{build_sketch_sql('aircraft_registration')} AS aircraft_sketch"),
            F.expr(f"{build_sketch_sql('flight_id')} AS flight_sketch"),
        )
    )


def merge_sketches(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per airline and day, per airline, per day and overall. Filter the input for other periods."""
    level_sql = "CASE grouping_id() WHEN 0 THEN 'airline_day' WHEN 1 THEN 'airline' WHEN 2 THEN 'day' ELSE 'all' END"
    estimates = daily_sketches.cube("airline_iata", "snapshot_date").agg(
        F.expr(f"{level_sql} AS level"),
        F.expr("sum(observations) AS observations"),
        F.expr("hll_sketch_estimate(hll_union_agg(aircraft_sketch)) AS aircraft"),
        F.expr("hll_sketch_estimate(hll_union_agg(flight_sketch)) AS flights"),
    )
    return estimates.select(
        "level", "airline_iata", "snapshot_date", "observations", "aircraft", "flights"
    )


def estimate_route_quantiles(observations: DataFrame) -> DataFrame:
    """Estimate the median and 95th percentile of airborne altitude and speed for each origin-destination pair."""
    airborne = observations.filter("onground = 0").dropna(
        subset=[*ROUTE_KEY, "altitude", "ground_speed"]
    )
    quantiles = [
        F.expr(
            f"percentile_approx({column}, array(0.5, 0.95), {QUANTILE_ACCURACY})[{index}] AS {name}_{quantile}"
        )
        for name, column in (("altitude", "altitude"), ("speed", "ground_speed"))
        for index, quantile in enumerate(("p50", "p95"))
    ]
    return airborne.groupBy(*ROUTE_KEY).agg(
        F.expr("count(*) AS observations"), *quantiles
    )


def find_frequent_routes(feed: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find, in one pass, every route with at least `min_share` of the records and none with less than half that share.

    A frequent-items sketch with m counters has an error of at most 3.5/m of the total. It is sized to keep the error
    within a quarter of `min_share`, and the threshold is midway between `min_share / 2` and `min_share`.
    """
    num_counters = math.ceil(16 / min_share)
    max_routes = math.ceil(2 / min_share)
    routes = normalize_feed(feed).dropna(subset=ROUTE_KEY)
    # The length prefix makes the composite key unambiguous, whatever characters the codes contain.
    route_key_sql = (
        "concat(char_length(origin_airport), ':', origin_airport, destination_airport)"
    )
    return (
        routes.selectExpr(
            f"approx_top_k({route_key_sql}, {max_routes}, {num_counters}) AS top",
            "count(*) AS total",
        )
        .selectExpr("inline(top)", "total")
        .filter(F.col("count") >= F.col("total") * (0.75 * min_share))
        .selectExpr("split(item, ':', 2) AS parts", "count", "total")
        .selectExpr(
            "left(parts[1], CAST(parts[0] AS INT)) AS origin_airport",
            "substr(parts[1], CAST(parts[0] AS INT) + 1) AS destination_airport",
            "count AS records",
            "total",
        )
    )


def approx_distinct_aircraft(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write sketches per airline and day, then merge them to estimate distinct aircraft and flights at four levels."""
    path = f"{output_dir or new_folder_path(spark, 'summaries')}/airline_day_summaries"
    return merge_sketches(
        write_table(build_daily_sketches(read_observations(spark, data_dir)), path)
    )


def approx_route_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and 95th percentile of altitude and speed on every route."""
    return estimate_route_quantiles(read_observations(spark, data_dir))


def frequent_routes(
    spark: SparkSession, data_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Find the most frequent routes in the raw feed, without cleaning it first."""
    return find_frequent_routes(read_table(spark, data_dir, "flight_feed"), min_share)
