"""Query the published history: one small star schema per folder, with missing, duplicate and conflicting rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightstar.operators.dedup import keep_first
from flightstar.operators.joins import join_lookup, join_dimension
from flightstar.operators.sets import union_all
from flightstar.schemas import FACT_MEASURES, PUBLISHED_TABLES
from flightstar.sources.tables import read_published_tables
from flightstar.star.tables import AIRPORT_ROLES

# The five published tables, keyed by name.
History = Mapping[str, DataFrame]

FOLDER_KEY = ["folder"]
LINE_KEY = ["folder", "line_no"]


def deduplicate_lines(df: DataFrame) -> DataFrame:
    """Deduplicate by folder and line number. Rows sharing that key are identical, so it is safe to keep any one."""
    return df.dropDuplicates(LINE_KEY)


def deduplicate_by_id(dim_df: DataFrame) -> DataFrame:
    """Keep the row with the lowest line number for each non-null id within a folder."""
    return keep_first(dim_df.filter("id IS NOT NULL"), [*FOLDER_KEY, "id"], "line_no")


def find_complete_folders(history: History) -> DataFrame:
    """Return the folders that have rows in all five published tables."""
    folder_tables_df = union_all(
        history[table_name].selectExpr("folder", f"'{table_name}' AS table_name")
        for table_name in PUBLISHED_TABLES
    )
    table_counts_df = folder_tables_df.distinct().groupBy("folder").count()
    return table_counts_df.filter(F.col("count") == len(PUBLISHED_TABLES)).select(
        "folder"
    )


def denormalize_flights(history: History) -> DataFrame:
    """Join deduplicated fact rows to their dimensions. Foreign keys are used as stored; orphaned keys yield nulls."""

    def join_attributes(
        df: DataFrame, foreign_key: str, table_name: str, *column_exprs: str
    ) -> DataFrame:
        return join_dimension(
            df,
            deduplicate_by_id(history[table_name]),
            FOLDER_KEY,
            foreign_key,
            *column_exprs,
        ).drop(foreign_key)

    flights_df = deduplicate_lines(history["published_flights"])
    for role in AIRPORT_ROLES:
        airport_exprs = f"airport_iata AS {role}_iata", f"airport_name AS {role}_name"
        country_expr = f"airport_country_code AS {role}_country"
        flights_df = join_attributes(
            flights_df,
            f"{role}_airport_id",
            "published_airports",
            *airport_exprs,
            country_expr,
        )
    aircraft_columns = (
        "aircraft_registration",
        "aircraft_model",
        "aircraft_code",
        "airline_id",
    )
    flights_df = join_attributes(
        flights_df, "aircraft_id", "published_aircrafts", *aircraft_columns
    )
    flights_df = join_attributes(
        flights_df, "airline_id", "published_airlines", "airline_iata", "airline_name"
    )
    flights_df = join_attributes(
        flights_df,
        "datetimes_id",
        "published_datetimes",
        "utc",
        "year",
        "month",
        "day",
        "hour",
    )
    return flights_df.selectExpr(
        *dict.fromkeys([*LINE_KEY, *FACT_MEASURES, *flights_df.columns])
    )


def compute_monthly_country_flows(flights_df: DataFrame) -> DataFrame:
    """Aggregate the output of `denormalize_flights` into monthly sightings per country pair.

    Includes each pair's share of the origin country's sightings and its month-over-month change.
    """
    group_columns = ["year", "month", "origin_country", "destination_country"]
    flows_df = (
        flights_df.dropna(subset=group_columns)
        .groupBy(*group_columns)
        .agg(
            F.expr("count(*) AS sightings"),
            F.expr("count(DISTINCT aircraft_registration) AS aircraft"),
        )
    )
    previous_month_window_sql = (
        "PARTITION BY origin_country, destination_country ORDER BY year * 12L + month "
        "RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING"
    )
    return flows_df.selectExpr(
        *group_columns,
        "origin_country = destination_country AS domestic",
        "sightings",
        "aircraft",
        "sightings / sum(sightings) OVER (PARTITION BY year, month, origin_country) AS share",
        f"sightings - coalesce(sum(sightings) OVER ({previous_month_window_sql}), 0) AS change",
    )


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the published star schema on its five foreign keys to produce one denormalized row per flight."""
    return denormalize_flights(read_published_tables(spark, data_dir))


def country_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly traffic between countries, using only complete folders to avoid double-counting retries."""
    history = read_published_tables(spark, data_dir)
    return compute_monthly_country_flows(
        join_lookup(
            denormalize_flights(history),
            find_complete_folders(history),
            FOLDER_KEY,
            "left_semi",
        )
    )
