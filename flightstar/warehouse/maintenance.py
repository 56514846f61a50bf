"""Cascading deletes and key repairs for the published history. Both write new tables and leave the input unchanged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightstar.concurrency import for_each_table
from flightstar.operators.joins import join_lookup, join_dimension
from flightstar.operators.sets import union_all
from flightstar.sources.tables import read_published_tables, read_table
from flightstar.star.tables import AIRPORT_ROLES
from flightstar.storage import materialize, new_folder_path, write_table
from flightstar.warehouse.history import (
    LINE_KEY,
    FOLDER_KEY,
    History,
    deduplicate_lines,
    deduplicate_by_id,
)


def plan_airport_cascade_delete(history: History, airports_df: DataFrame) -> DataFrame:
    """List the given airport rows and all rows their deletion cascades to, each with its `cause`.

    A fact row is deleted with its origin or destination airport, and an aircraft is deleted with its last fact row.
    Airlines and datetimes are never deleted.
    """
    airports_df = materialize(airports_df.select(*LINE_KEY, "id"))
    deleted_ids_df = airports_df.select("folder", "id").distinct()
    facts_df = history["published_flights"]
    for role in AIRPORT_ROLES:
        facts_df = join_dimension(
            facts_df,
            deleted_ids_df,
            FOLDER_KEY,
            f"{role}_airport_id",
            f"'{role}' AS by_{role}",
        )
    facts_df = facts_df.selectExpr(
        *LINE_KEY, "aircraft_id AS id", "coalesce(by_origin, by_destination) AS cause"
    )

    unreferenced_ids_df = (
        facts_df.groupBy("folder", "id")
        .agg(F.expr("every(cause IS NOT NULL) AS all_gone"))
        .filter("all_gone")
    )
    aircraft_df = join_lookup(
        history["published_aircrafts"],
        unreferenced_ids_df,
        ["folder", "id"],
        "left_semi",
    )
    deletes_by_table = {
        "published_airports": airports_df.withColumn("cause", F.lit("delisted")),
        "published_flights": facts_df.filter("cause IS NOT NULL"),
        "published_aircrafts": aircraft_df.withColumn("cause", F.lit("no_fact_left")),
    }
    deletes_df = union_all(
        df.selectExpr(f"'{table_name}' AS table_name", *LINE_KEY, "cause")
        for table_name, df in deletes_by_table.items()
    )
    return deletes_df.distinct()


def find_mismatched_aircraft_keys(
    facts_df: DataFrame, aircraft_df: DataFrame
) -> DataFrame:
    """Return fact rows whose `aircraft_id` does not reference the correct aircraft.

    Earlier runs wrote one aircraft row per fact row in the same order, so the correct aircraft has the same line number.
    They matched keys by position, so a duplicate registration shifted all subsequent keys in that run.
    """
    expected_aircraft_df = deduplicate_lines(aircraft_df).selectExpr(
        *LINE_KEY, "id AS new_aircraft_id", "aircraft_registration AS new_registration"
    )
    mismatched_df = (
        deduplicate_lines(facts_df)
        .selectExpr(*LINE_KEY, "aircraft_id AS old_aircraft_id")
        .join(expected_aircraft_df, LINE_KEY)
        .filter(
            "new_aircraft_id IS NOT NULL AND new_aircraft_id IS DISTINCT FROM old_aircraft_id"
        )
    )
    enriched_df = join_dimension(
        mismatched_df,
        deduplicate_by_id(aircraft_df),
        FOLDER_KEY,
        "old_aircraft_id",
        "aircraft_registration AS old_registration",
    )
    return enriched_df.select(
        *LINE_KEY,
        "old_aircraft_id",
        "new_aircraft_id",
        "old_registration",
        "new_registration",
    )


def cascade_delete(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete airports no longer in the lookup table, cascade to dependent rows, and list the deleted rows.

    The remaining airports, facts and aircraft are written to `<output_dir>/surviving`, named as in `data_dir`.
    """
    output_dir = output_dir or new_folder_path(spark, "cascade")
    history = read_published_tables(spark, data_dir)
    lookup_codes_df = (
        read_table(spark, data_dir, "airport_lookup")
        .selectExpr("iata AS airport_iata")
        .distinct()
    )
    airports_with_code_df = history["published_airports"].filter(
        "airport_iata IS NOT NULL"
    )
    deletes_df = materialize(
        plan_airport_cascade_delete(
            history,
            join_lookup(
                airports_with_code_df, lookup_codes_df, ["airport_iata"], "left_anti"
            ),
        )
    )

    def write_remaining_rows(table_name: str) -> None:
        remaining_df = join_lookup(
            history[table_name],
            deletes_df.filter(F.col("table_name") == table_name),
            LINE_KEY,
            "left_anti",
        )
        write_table(remaining_df, f"{output_dir}/surviving/{table_name}.parquet")

    for_each_table(
        spark,
        ("published_airports", "published_flights", "published_aircrafts"),
        write_remaining_rows,
    )
    return deletes_df


def repair_aircraft_keys(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Correct mismatched aircraft keys, write the full fact table to `<output_dir>/repaired`, and return the repairs."""
    output_dir = output_dir or new_folder_path(spark, "repair")
    facts_df, aircraft_df = (
        read_table(spark, data_dir, table_name)
        for table_name in ("published_flights", "published_aircrafts")
    )
    repairs_df = materialize(find_mismatched_aircraft_keys(facts_df, aircraft_df))
    repaired_facts_df = join_lookup(facts_df, repairs_df, LINE_KEY).withColumn(
        "aircraft_id", F.coalesce("new_aircraft_id", "aircraft_id")
    )
    write_table(
        repaired_facts_df.selectExpr(*facts_df.columns),
        f"{output_dir}/repaired/published_flights.parquet",
    )
    return repairs_df
