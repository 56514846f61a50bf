"""Upserts for tables that persist across runs: the aircraft dimension and the airport and airline lookups."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightstar.functions.times import to_naive_utc, snapshot_date
from flightstar.operators.dedup import keep_first
from flightstar.operators.ordered import with_dense_ids
from flightstar.operators.sets import union_all
from flightstar.schemas import AIRLINE_LOOKUP_SCHEMA, AIRPORT_LOOKUP_SCHEMA, Schema
from flightstar.sinks.versioned import VersionedTable
from flightstar.sources.lookups import scan_airlines_csv, scan_airports_csv
from flightstar.sources.tables import read_table
from flightstar.star.flights import build_detailed_observations
from flightstar.storage import (
    materialize,
    new_folder_path,
    list_partition_values,
    read_or_empty,
    create_scratch_folder,
)

AIRCRAFT_ATTRIBUTES = (
    "aircraft_model",
    "aircraft_code",
    "aircraft_country_id",
    "airline_iata",
)

# A summary is a partial aggregate of an aircraft's observations. Each attribute carries its event order, so
# summaries can be merged in any order.
EVENT_ORDER_DDL = "snapshot_ts timestamp_ntz, ingest_seq bigint"
AIRCRAFT_SUMMARY_SCHEMA = {
    "aircraft_registration": "string",
    **dict.fromkeys(AIRCRAFT_ATTRIBUTES, f"struct<{EVENT_ORDER_DDL}, value string>"),
    "debut": f"struct<{EVENT_ORDER_DDL}>",
    "last_seen": "timestamp_ntz",
    "observations": "bigint",
}


def combine_summaries(summaries: DataFrame, *group_columns: str) -> DataFrame:
    """Merge summaries into one row per aircraft and any additional grouping columns."""
    max_aggs = (F.max(name).alias(name) for name in (*AIRCRAFT_ATTRIBUTES, "last_seen"))
    other_aggs = F.min("debut").alias("debut"), F.sum("observations").alias(
        "observations"
    )
    return summaries.groupBy("aircraft_registration", *group_columns).agg(
        *max_aggs, *other_aggs
    )


def build_daily_summaries(observations: DataFrame) -> dict[str, DataFrame]:
    """Aggregate observations by aircraft and date in one pass and return the summaries by date, oldest first."""
    spark = observations.sparkSession
    attribute_template = (
        "if({0} IS NULL, NULL, struct(snapshot_ts, ingest_seq, {0} AS value)) AS {0}"
    )
    row_summaries = observations.withColumn("day", snapshot_date()).selectExpr(
        "aircraft_registration",
        "day",
        *map(attribute_template.format, AIRCRAFT_ATTRIBUTES),
        "struct(snapshot_ts, ingest_seq) AS debut",
        "snapshot_ts AS last_seen",
        "1L AS observations",
    )
    path = f"{create_scratch_folder(spark)}/rows"
    combine_summaries(row_summaries, "day").write.partitionBy("day").parquet(path)
    days = list_partition_values(spark, path, "day")
    return {
        day: read_or_empty(spark, f"{path}/day={day}", AIRCRAFT_SUMMARY_SCHEMA)
        for day in days
    }


@dataclass(frozen=True)
class PersistentAircraftDimension:
    """An aircraft dimension stored at `path`, along with the summaries for each loaded date."""

    spark: SparkSession
    path: str

    def load(self, day: str, summaries: DataFrame) -> None:
        """Load one date, overwriting any previous load of that date. Dates may be loaded in any order.

        A new date is merged incrementally. Reloading a date recomputes the dimension from all daily summaries.
        """
        days_path = f"{self.path}/days"
        existing_dim = self._dimension().read()
        loaded_days = list_partition_values(self.spark, days_path, "day")

        def get_daily_table(partition_day: str) -> VersionedTable:
            return VersionedTable(
                self.spark, f"{days_path}/day={partition_day}", AIRCRAFT_SUMMARY_SCHEMA
            )

        get_daily_table(day).write(summaries)
        partial_summaries = (
            [get_daily_table(loaded_day).read() for loaded_day in loaded_days]
            if day in loaded_days
            else [existing_dim.drop("id"), summaries]
        )
        existing_ids = existing_dim.select("aircraft_registration", "id")
        merged = materialize(
            combine_summaries(union_all(partial_summaries)).join(
                existing_ids, "aircraft_registration", "full"
            )
        )
        new_aircraft = merged.filter("id IS NULL").select("*", "debut.*").drop("id")
        new_aircraft_with_ids = with_dense_ids(
            new_aircraft, "ingest_seq", tiers=["snapshot_ts"]
        )
        inserts = new_aircraft_with_ids.withColumn(
            "id", F.col("id") + existing_dim.count()
        )
        self._dimension().write(union_all([merged.filter("id IS NOT NULL"), inserts]))

    def read(self) -> DataFrame:
        """Return one row per aircraft, with the latest non-null value of each attribute.

        Aircraft left without observations after a reload are filtered out, and their ids are not reused.
        """
        attribute_exprs = (f"{name}.value AS {name}" for name in AIRCRAFT_ATTRIBUTES)
        activity_exprs = "debut.snapshot_ts AS first_seen", "last_seen", "observations"
        aircraft = self._dimension().read().filter("observations > 0")
        return aircraft.selectExpr(
            "id", "aircraft_registration", *attribute_exprs, *activity_exprs
        )

    def _dimension(self) -> VersionedTable:
        return VersionedTable(
            self.spark,
            f"{self.path}/dimension",
            {"id": "bigint", **AIRCRAFT_SUMMARY_SCHEMA},
        )


def merge_lookup_update(
    existing_lookup: DataFrame, updates: DataFrame, columns: Schema
) -> DataFrame:
    """Merge partial updates into a lookup keyed on the first of `columns`, recording the `action` for each key.

    Only the first valid update per key is applied. Nulls never overwrite existing values, and no keys are deleted.
    """
    join_key, *attributes = columns
    deduped_updates = keep_first(
        updates.filter(f"status = 'ok' AND {join_key} IS NOT NULL"),
        [join_key],
        "line_seq",
    )
    merge_exprs = {name: f"coalesce(new.{name}, old.{name})" for name in attributes}
    is_unchanged = " AND ".join(
        f"{expr} <=> old.{name}" for name, expr in merge_exprs.items()
    )
    return (
        existing_lookup.selectExpr("*", "true AS listed")
        .alias("old")
        .join(deduped_updates.alias("new"), join_key, "full")
        .selectExpr(
            join_key,
            *(f"{expr} AS {name}" for name, expr in merge_exprs.items()),
            f"CASE WHEN listed IS NULL THEN 'inserted' WHEN {is_unchanged} THEN 'unchanged' ELSE 'updated' END AS action",
        )
    )


def upsert_lookup(
    path: str, initial_lookup: DataFrame, updates: DataFrame, columns: Schema
) -> DataFrame:
    """Upsert into the lookup at `path` and return it, seeding it from `initial_lookup` on the first run."""
    table = VersionedTable(
        initial_lookup.sparkSession, path, {**columns, "action": "string"}
    )
    if not table.version():
        table.write(initial_lookup.withColumn("action", F.lit("inserted")))
    table.write(merge_lookup_update(table.read(), updates, columns))
    return table.read()


def upsert_aircraft_dim(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    day: date | str | None = None,
) -> DataFrame:
    """Upsert and return the aircraft dimension, keeping surrogate keys stable across runs.

    Loads the given `day`, or by default every date in the feed, oldest first. Reload a date to pick up late-arriving
    records: apart from previously assigned ids, the result matches a full refresh.
    """
    table = PersistentAircraftDimension(
        spark, f"{output_dir or new_folder_path(spark, 'aircraft')}/lasting_aircraft"
    )
    feed, details = (
        read_table(spark, data_dir, name) for name in ("flight_feed", "flight_details")
    )
    if day:
        feed, details = (
            df.filter(snapshot_date() == to_naive_utc(day).date())
            for df in (feed, details)
        )
    for partition_day, summaries in build_daily_summaries(
        build_detailed_observations(feed, details)
    ).items():
        table.load(partition_day, summaries)
    return table.read()


def upsert_airport_lookup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the airports CSV into a persisted copy of the airport lookup and return that copy.

    The copy is seeded with the first complete row per code, falling back to the first row if none is complete.
    """
    output_dir = output_dir or new_folder_path(spark, "airports")
    missing_value_checks = [f"{name} IS NULL" for name in AIRPORT_LOOKUP_SCHEMA] + [
        "isnan(latitude)",
        "isnan(longitude)",
    ]
    lookup_rows = read_table(spark, data_dir, "airport_lookup").filter(
        "iata IS NOT NULL"
    )
    initial_lookup = keep_first(
        lookup_rows, ["iata"], f"{' OR '.join(missing_value_checks)}, lookup_seq"
    )
    updates = scan_airports_csv(spark, data_dir, output_dir)
    return upsert_lookup(
        f"{output_dir}/merged_airports", initial_lookup, updates, AIRPORT_LOOKUP_SCHEMA
    )


def upsert_airline_lookup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the airlines CSV into a persisted copy of the airline lookup and return that copy."""
    output_dir = output_dir or new_folder_path(spark, "airlines")
    lookup_rows = read_table(spark, data_dir, "airline_lookup").filter(
        "iata_code IS NOT NULL"
    )
    initial_lookup = keep_first(lookup_rows, ["iata_code"], "lookup_seq")
    updates = scan_airlines_csv(spark, data_dir, output_dir)
    return upsert_lookup(
        f"{output_dir}/merged_airlines", initial_lookup, updates, AIRLINE_LOOKUP_SCHEMA
    )
