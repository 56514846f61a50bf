"""Exact traffic reports by airline, route, airport, time and aircraft type."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightstar.functions.geo import distance_km, point_columns
from flightstar.functions.times import (
    FIRST_SECOND,
    LAST_SECOND,
    calendar_parts,
    snapshot_date,
)
from flightstar.operators.dedup import top_n_per_key
from flightstar.operators.joins import join_lookup
from flightstar.sources.lookups import (
    filter_known_routes,
    read_airline_names,
    read_known_airports,
)
from flightstar.star.flights import FLEET_TYPES, is_in_fleet, read_observations

ROLLUP_LEVELS = ("year", "month", "day", "hour")

ALTITUDE_BAND_FEET = 5000


def compute_fleet_mix(
    observations: DataFrame,
    airline_names: DataFrame,
    fleet: Sequence[str] = FLEET_TYPES,
) -> DataFrame:
    """Count each airline's aircraft per day, in total and by type, and compute its share of that day's aircraft."""
    aircraft = (
        observations.filter("airline_iata IS NOT NULL")
        .groupBy(
            snapshot_date().alias("snapshot_date"),
            "airline_iata",
            "aircraft_registration",
        )
        .agg(*(F.bool_or(is_in_fleet([name])).alias(name.lower()) for name in fleet))
    )
    type_columns = [name.lower() for name in fleet]
    airline_counts = aircraft.groupBy("snapshot_date", "airline_iata").agg(
        F.expr("count(*) AS aircraft"),
        *(F.count_if(name).alias(name) for name in type_columns),
    )
    share = F.expr(
        "aircraft / sum(aircraft) OVER (PARTITION BY snapshot_date) AS share"
    )
    enriched = join_lookup(airline_counts, airline_names, ["airline_iata"])
    return enriched.select(
        "snapshot_date",
        "airline_iata",
        "airline_name",
        "aircraft",
        *type_columns,
        share,
    )


def find_busiest_routes(
    observations: DataFrame, airports: DataFrame, count: int = 5
) -> DataFrame:
    """Return each airline's top `count` routes by number of flights, breaking ties by ascending airport codes."""
    routes = (
        observations.filter("airline_iata IS NOT NULL")
        .groupBy("airline_iata", "origin_airport", "destination_airport")
        .agg(
            F.expr("count(DISTINCT flight_id) AS flights"),
            F.expr("count(DISTINCT aircraft_registration) AS aircraft"),
        )
    )
    order_sql = "flights DESC, origin_airport, destination_airport"
    return top_n_per_key(
        filter_known_routes(routes, airports), ["airline_iata"], order_sql, count
    ).select(
        "airline_iata",
        "place",
        "origin_airport",
        "destination_airport",
        "origin_name",
        "destination_name",
        "flights",
        "aircraft",
        distance_km(point_columns("origin"), point_columns("destination")).alias(
            "distance_km"
        ),
    )


def compute_daily_airport_traffic(
    observations: DataFrame, airports: DataFrame
) -> DataFrame:
    """Count each known airport's distinct flights and airlines per day, and find its busiest snapshot.

    Grouping sets aggregate each airport and day by flight, by airline and by snapshot; a second aggregation combines them.
    """
    airport_observations = observations.withColumn(
        "snapshot_date", snapshot_date()
    ).selectExpr(
        "*",
        "explode(array_distinct(array(origin_airport, destination_airport))) AS airport_iata",
    )
    airport_day_key = ["airport_iata", "snapshot_date"]
    grouping_columns = ["flight_id", "airline_iata", "snapshot_ts"]
    grouped_counts = (
        airport_observations.filter("airport_iata IS NOT NULL")
        .selectExpr(
            "*",
            "airport_iata = origin_airport AS leaves",
            "airport_iata = destination_airport AS arrives",
        )
        .groupingSets(
            [[*airport_day_key, column] for column in grouping_columns],
            *airport_day_key,
            *grouping_columns,
        )
        .agg(
            F.expr("any(leaves) AS leaves"),
            F.expr("any(arrives) AS arrives"),
            F.expr("count(*) AS touches"),
        )
    )
    daily_traffic = grouped_counts.groupBy(*airport_day_key).agg(
        F.expr("count(flight_id) FILTER (WHERE leaves) AS outbound"),
        F.expr("count(flight_id) FILTER (WHERE arrives) AS inbound"),
        F.expr("count(airline_iata) AS airlines"),
        F.expr("max(touches) FILTER (WHERE snapshot_ts IS NOT NULL) AS peak_flights"),
        F.expr(
            "min_by(snapshot_ts, struct(-touches, snapshot_ts)) FILTER (WHERE snapshot_ts IS NOT NULL) AS peak_ts"
        ),
    )
    enriched = join_lookup(daily_traffic, airports, ["airport_iata"], "inner")
    return enriched.select(
        *airport_day_key,
        "airport_name",
        "outbound",
        "inbound",
        "airlines",
        "peak_flights",
        "peak_ts",
    )


def roll_up_calendar(observations: DataFrame) -> DataFrame:
    """Aggregate activity by hour, day, month and year of the position time, with a grand total.

    A rollup with two distinct counts would shuffle fifteen copies of each row. Instead, each flight or aircraft is
    counted only in its first active hour of a period. Comparing with its previous active hour gives `new_from`, the
    coarsest rollup level at which this is its first occurrence.
    """
    member_hours = (
        observations.filter(f"time BETWEEN {FIRST_SECOND} AND {LAST_SECOND}")
        .selectExpr(
            "*",
            "stack(2, true, aircraft_registration, false, flight_id) AS (is_aircraft, member)",
        )
        .filter("member IS NOT NULL")
        .groupBy(
            "member", "is_aircraft", F.expr("time - pmod(time, 3600) AS hour_start")
        )
        .agg(
            F.expr("count(*) AS observations"),
            F.expr("count_if(onground = 0) AS airborne"),
            F.expr("sum(altitude) FILTER (WHERE onground = 0) AS feet"),
            F.expr("count(altitude) FILTER (WHERE onground = 0) AS altitudes"),
        )
        .withColumns(calendar_parts("hour_start"))
    )
    levels_by_depth = dict(enumerate(ROLLUP_LEVELS, start=1))
    lag_sql = (
        "lag({}) OVER (PARTITION BY member, is_aircraft ORDER BY hour_start)".format
    )
    when_clauses = " ".join(
        f"WHEN {level} <> {lag_sql(level)} THEN {depth}"
        for depth, level in levels_by_depth.items()
    )
    hourly_totals = (
        member_hours.withColumn("new_from", F.expr(f"CASE {when_clauses} ELSE 0 END"))
        .groupBy(*ROLLUP_LEVELS, "is_aircraft", "new_from")
        .agg(
            F.expr("count(*) AS members"),
            *(
                F.sum(name).alias(name)
                for name in ("observations", "airborne", "feet", "altitudes")
            ),
        )
    )
    by_period = hourly_totals.select(
        "*", F.posexplode(F.lit(["all", *ROLLUP_LEVELS])).alias("depth", "level")
    ).groupBy(
        "level",
        *(
            F.expr(f"if(depth >= {depth}, {level}, NULL) AS {level}")
            for depth, level in levels_by_depth.items()
        ),
    )
    return by_period.agg(
        F.expr("sum(if(is_aircraft, observations, 0)) AS observations"),
        F.expr("sum(if(new_from <= depth AND NOT is_aircraft, members, 0)) AS flights"),
        F.expr("sum(if(new_from <= depth AND is_aircraft, members, 0)) AS aircraft"),
        F.expr("sum(if(is_aircraft, airborne, 0)) AS airborne"),
        F.expr(
            "try_divide(sum(if(is_aircraft, feet, 0)), sum(if(is_aircraft, altitudes, 0))) AS mean_altitude"
        ),
    )


def compute_speed_profile(observations: DataFrame) -> DataFrame:
    """Compute exact ground-speed statistics per aircraft type and altitude band.

    Speeds are integer knots, so the statistics come from a histogram, whose size doesn't grow with the row count.
    """
    band = F.expr(
        f"CAST(altitude AS BIGINT) - pmod(altitude, {ALTITUDE_BAND_FEET}) AS band"
    )
    window_sql = "OVER (PARTITION BY aircraft_type, band)"
    histogram = (
        observations.filter(
            "onground = 0 AND altitude IS NOT NULL AND ground_speed IS NOT NULL"
        )
        .groupBy("aircraft_type", band, F.expr("CAST(ground_speed AS DOUBLE) AS speed"))
        .agg(F.expr("count(*) AS n"))
        .withColumn(
            "mean", F.expr(f"sum(speed * n) {window_sql} / sum(n) {window_sql}")
        )
    )
    percentiles = F.expr("percentile(speed, array(0.1, 0.5, 0.9), n)")
    return histogram.groupBy("aircraft_type", "band").agg(
        F.expr("sum(n) AS observations"),
        F.expr("max(mean) AS mean_speed"),
        F.expr(
            "sqrt(try_divide(sum(n * pow(speed - mean, 2)), sum(n) - 1)) AS stddev_speed"
        ),
        *(
            percentiles[index].alias(name)
            for index, name in enumerate(("p10_speed", "median_speed", "p90_speed"))
        ),
    )


def airline_fleet_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which airlines operate the fleet types each day, with their aircraft count per type."""
    return compute_fleet_mix(
        read_observations(spark, data_dir), read_airline_names(spark, data_dir)
    )


def top_routes_per_airline(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Rank each airline's busiest routes, with airport names and route distance."""
    return find_busiest_routes(
        read_observations(spark, data_dir), read_known_airports(spark, data_dir), count
    )


def airport_daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each airport's daily outbound and inbound flights, its airlines and its busiest snapshot."""
    return compute_daily_airport_traffic(
        read_observations(spark, data_dir), read_known_airports(spark, data_dir)
    )


def calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up fleet activity from hours to days, months, years and a grand total."""
    return roll_up_calendar(read_observations(spark, data_dir))


def type_flight_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the fleet types by their ground speeds in each altitude band."""
    return compute_speed_profile(read_observations(spark, data_dir))
