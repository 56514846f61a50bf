"""Star schema variants: legacy-compatible, full-history, and conformed to the warehouse schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightstar.concurrency import for_each_table
from flightstar.schemas import FACT_FOREIGN_KEYS, FACT_MEASURES, STAR_SCHEMAS, Schema
from flightstar.sources.lookups import Lookups
from flightstar.star.flights import read_detailed_observations
from flightstar.star.model import Star, build_star
from flightstar.star.tables import with_surrogate_ids
from flightstar.storage import COMPACT_CODEC, materialize, new_folder_path

# Warehouse table schemas, in column order. Ids and epoch seconds stay 64-bit to avoid 32-bit overflow.
WAREHOUSE_SCHEMAS = {
    "flights_fact": {
        "id": "bigint",
        **FACT_MEASURES,
        "onground": "boolean",
        "latitude": "float",
        "longitude": "float",
        **FACT_FOREIGN_KEYS,
    },
    "airports_dim": {
        "id": "bigint",
        **STAR_SCHEMAS["airports_dim"],
        "airport_latitude": "float",
        "airport_longitude": "float",
    },
    "datetimes_dim": {"id": "bigint", **STAR_SCHEMAS["datetimes_dim"]},
    "airlines_dim": {
        "id": "bigint",
        "airline_iata": "string",
        "airline_name": "string",
        "airline_country": "string",
    },
    "aircrafts_dim": {
        "id": "bigint",
        "aircraft_registration": "string",
        "aircraft_model": "string",
        "aircraft_code": "string",
        "aircraft_country_id": "string",
        "airline_id": "bigint",
    },
}


def conform_star(star: Star) -> Star:
    """Cast a star's tables to the warehouse schemas. `airline_country` is null because no source provides it."""
    tables = {
        **star.tables,
        "flights_fact": with_surrogate_ids(
            materialize(star["flights_fact"], COMPACT_CODEC), star.scope
        ),
        "airlines_dim": star["airlines_dim"].withColumn("airline_country", F.lit(None)),
    }
    conformed = {
        name: tables[name].selectExpr(
            *star.scope,
            *(f"CAST({c} AS {dtype}) AS {c}" for c, dtype in schema.items()),
        )
        for name, schema in WAREHOUSE_SCHEMAS.items()
    }
    return Star(conformed, star.scope)


def read_with_schema_check(
    spark: SparkSession, path: str, expected_schema: Schema
) -> DataFrame:
    """Read a Parquet table, raising `ValueError` if its stored schema differs from `expected_schema`."""
    df = spark.read.parquet(path)
    if df.dtypes != list(expected_schema.items()):
        raise ValueError(
            f"{path} has the columns {df.dtypes}, but {list(expected_schema.items())} are declared"
        )
    return df


def star_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each snapshot's star in compatibility mode and return denormalized facts to compare with the legacy job."""
    star = build_star(
        read_detailed_observations(spark, data_dir),
        Lookups.read(spark, data_dir),
        compat=True,
    )
    return star.described_facts("snapshot_ts", "ingest_seq")


def history_star(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a single star with dimensions shared across all snapshots and return the denormalized facts."""
    output_dir = output_dir or new_folder_path(spark, "history")
    star = build_star(
        read_detailed_observations(spark, data_dir),
        Lookups.read(spark, data_dir),
        scope=(),
    )
    return star.write(output_dir).described_facts("snapshot_ts", "ingest_seq")


def conform_to_schema(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the five star tables in the warehouse schema and return the facts with warehouse-specific columns."""
    output_dir = output_dir or new_folder_path(spark, "warehouse")
    star = build_star(
        read_detailed_observations(spark, data_dir), Lookups.read(spark, data_dir)
    )
    conform_star(star).write(output_dir)

    def read_warehouse_table(name: str) -> DataFrame:
        return read_with_schema_check(
            spark,
            f"{output_dir}/{name}",
            {"snapshot_ts": "timestamp_ntz", **WAREHOUSE_SCHEMAS[name]},
        )

    stored_star = Star(for_each_table(spark, WAREHOUSE_SCHEMAS, read_warehouse_table))
    facts = stored_star.follow(
        stored_star["flights_fact"],
        "aircraft_id",
        "aircrafts_dim",
        "aircraft_country_id",
        "airline_id",
    )
    facts = stored_star.follow(
        facts, "airline_id", "airlines_dim", "airline_iata", "airline_country"
    )
    facts = stored_star.follow(
        facts,
        "origin_airport_id",
        "airports_dim",
        "airport_latitude AS origin_latitude",
    )
    dimension_columns = (
        "aircraft_country_id",
        "airline_iata",
        "airline_country",
        "origin_latitude",
    )
    return facts.selectExpr(
        "snapshot_ts", *WAREHOUSE_SCHEMAS["flights_fact"], *dimension_columns
    )
