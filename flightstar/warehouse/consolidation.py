"""Merge the published star schemas, each with its own surrogate keys, into one with conformed dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightstar.concurrency import for_each_table
from flightstar.operators.joins import (
    join_lookup,
    join_dimension,
    resolve_surrogate_key,
)
from flightstar.operators.ordered import with_dense_ids, with_sort_position
from flightstar.schemas import FACT_MEASURES, PUBLISHED_TABLES
from flightstar.sources.tables import read_published_tables
from flightstar.star.model import Star
from flightstar.storage import materialize, new_folder_path, write_table
from flightstar.warehouse.constraints import CONSTRAINTS
from flightstar.warehouse.history import (
    LINE_KEY,
    FOLDER_KEY,
    History,
    find_complete_folders,
    deduplicate_lines,
    deduplicate_by_id,
)

NATURAL_KEYS = {
    "published_airports": "airport_iata",
    "published_aircrafts": "aircraft_registration",
    "published_airlines": "airline_iata",
    "published_datetimes": "utc",
}

FACT_FOREIGN_KEYS = (
    "origin_airport_id",
    "destination_airport_id",
    "aircraft_id",
    "airline_id",
    "datetimes_id",
)


def build_conformed_dimension(df: DataFrame, natural_key: str) -> DataFrame:
    """Return the latest attributes per natural key across folders, with ids assigned in order of first appearance."""
    attributes = [
        column for column in df.columns if column not in (*LINE_KEY, "id", natural_key)
    ]
    merged_df = (
        df.filter(f"{natural_key} IS NOT NULL")
        .groupBy(natural_key)
        .agg(
            F.min(F.struct(*LINE_KEY)).alias("debut"),
            F.max_by(F.struct(*attributes), F.struct(*LINE_KEY)).alias("latest"),
        )
        .select(natural_key, "debut.*", "latest.*")
    )
    return with_dense_ids(with_sort_position(merged_df, LINE_KEY), "position").select(
        "id", natural_key, *attributes
    )


def remap_foreign_key(
    df: DataFrame,
    foreign_key: str,
    source_dim_df: DataFrame,
    conformed_dim_df: DataFrame,
    natural_key: str,
) -> DataFrame:
    """Replace a folder-scoped foreign key with the conformed dimension's surrogate key for the same natural key."""
    key_mapping_df = resolve_surrogate_key(
        deduplicate_by_id(source_dim_df),
        conformed_dim_df,
        (),
        value=natural_key,
        natural_key=natural_key,
        key="shared_id",
    )
    return (
        join_dimension(df, key_mapping_df, FOLDER_KEY, foreign_key, "shared_id")
        .drop(foreign_key)
        .withColumnRenamed("shared_id", foreign_key)
    )


def consolidate(history: History, output_dir: str) -> Star:
    """Write the complete folders of the published history as a single star schema.

    An aircraft can change airline, so each fact row keeps the `airline_id` from its own run, while the aircraft
    dimension holds the latest one.
    """
    spark = history["published_flights"].sparkSession
    complete_folders_df = materialize(find_complete_folders(history))
    source_tables = {
        table_name: join_lookup(df, complete_folders_df, FOLDER_KEY, "left_semi")
        for table_name, df in history.items()
    }
    conformed_tables: dict[str, DataFrame] = {}

    def remap_declared_keys(df: DataFrame, *child_tables: str) -> DataFrame:
        for foreign_key, parent_table in (
            relationship
            for child_table in child_tables
            for relationship in CONSTRAINTS[child_table].links.items()
        ):
            df = remap_foreign_key(
                df,
                foreign_key,
                history[parent_table],
                conformed_tables[parent_table],
                NATURAL_KEYS[parent_table],
            )
        return df

    def write_dimension(table_name: str) -> DataFrame:
        dim_df = build_conformed_dimension(
            remap_declared_keys(source_tables[table_name], table_name),
            NATURAL_KEYS[table_name],
        )
        return write_table(dim_df, f"{output_dir}/{PUBLISHED_TABLES[table_name]}")

    independent_dims = [
        table_name for table_name in NATURAL_KEYS if not CONSTRAINTS[table_name].links
    ]
    conformed_tables.update(for_each_table(spark, independent_dims, write_dimension))
    conformed_tables["published_aircrafts"] = write_dimension("published_aircrafts")

    aircraft_df = deduplicate_by_id(history["published_aircrafts"])
    facts_df = join_dimension(
        deduplicate_lines(source_tables["published_flights"]),
        aircraft_df,
        FOLDER_KEY,
        "aircraft_id",
        "airline_id",
    )
    facts_df = remap_declared_keys(
        facts_df, "published_flights", "published_aircrafts"
    ).selectExpr(*LINE_KEY, *FACT_MEASURES, *FACT_FOREIGN_KEYS)
    conformed_tables["published_flights"] = write_table(
        facts_df, f"{output_dir}/flights_fact"
    )
    return Star(
        {
            PUBLISHED_TABLES[table_name]: df
            for table_name, df in conformed_tables.items()
        },
        scope=(),
    )


def consolidate_published_stars(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the published star schemas into one with conformed dimensions, and return the remapped fact keys."""
    star = consolidate(
        read_published_tables(spark, data_dir),
        output_dir or new_folder_path(spark, "consolidated"),
    )
    facts_df = star.follow(
        star["flights_fact"],
        "origin_airport_id",
        "airports_dim",
        "airport_name AS origin_name",
    )
    facts_df = star.follow(
        facts_df, "aircraft_id", "aircrafts_dim", "aircraft_registration"
    )
    return facts_df.select(
        *LINE_KEY, *FACT_FOREIGN_KEYS, "origin_name", "aircraft_registration"
    )
