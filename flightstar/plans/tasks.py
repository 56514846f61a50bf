"""Extract, transform and load tasks. Each can run independently from the previous task's staged output.

<staging_dir>/flights      extracted flights, with a `position` column ordered by snapshot and arrival
<staging_dir>/snapshots    extracted snapshots, including those with no flights
<staging_dir>/report       count of flights with missing or unparseable details
<staging_dir>/star/<name>  the five star schema tables
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from flightstar.concurrency import run_concurrently
from flightstar.operators.ordered import with_sort_position
from flightstar.operators.sets import union_all
from flightstar.plans.late_feed import union_late_records
from flightstar.schemas import FACT_FOREIGN_KEYS, FLIGHTS_SCHEMA, to_ddl
from flightstar.sinks.star_files import get_latest_snapshot_per_label
from flightstar.sinks.star_folder import StarFolder
from flightstar.sources.lookups import Lookups
from flightstar.sources.tables import read_table
from flightstar.star.flights import (
    FLEET_TYPES,
    SNAPSHOT_SCOPE,
    get_snapshots,
    extract_sorted_flights,
)
from flightstar.star.model import Star, read_staged_star, build_star_from_sorted
from flightstar.star.tables import with_surrogate_ids
from flightstar.storage import COMPACT_CODEC, new_folder_path, write_table

logger = logging.getLogger(__name__)

PUBLISHED_FOLDER = "transformed_data"


@dataclass(frozen=True)
class ExtractionReport:
    """Counts of all extracted flights and of those with missing or unparseable details."""

    flights: int
    without_details: int


@dataclass(frozen=True)
class StagingArea:
    """A staging directory for the intermediate tables passed between the ETL tasks."""

    spark: SparkSession
    folder: str

    def extract(
        self, feed: DataFrame, details: DataFrame, fleet: Sequence[str] = FLEET_TYPES
    ) -> ExtractionReport:
        """Stage the fleet's flights with their details. Flights whose detail request failed are kept and counted."""
        metrics = Observation()
        flights = extract_sorted_flights(feed, details, fleet).observe(
            metrics,
            F.expr("count(*) AS flights"),
            F.expr("count_if(status IS DISTINCT FROM 'ok') AS without_details"),
        )
        indexed_flights = flights.selectExpr(
            *FLIGHTS_SCHEMA, "monotonically_increasing_id() AS position"
        )
        run_concurrently(
            self.spark,
            lambda: write_table(
                indexed_flights, f"{self.folder}/flights", COMPACT_CODEC
            ),
            lambda: write_table(get_snapshots(feed), f"{self.folder}/snapshots"),
        )
        report = ExtractionReport(**metrics.get)
        report_df = self.spark.sql(
            "SELECT :flights AS flights, :without_details AS without_details",
            asdict(report),
        )
        report_df.write.json(f"{self.folder}/report", mode="overwrite")
        logger.info(
            "Extracted %d flights, %d of them without readable details",
            report.flights,
            report.without_details,
        )
        return report

    def transform(self, lookups: Lookups, compat: bool = False) -> Star:
        """Clean the staged flights and stage their star schema, sorting first if any `position` is missing."""
        flights = self.spark.read.schema(
            to_ddl(FLIGHTS_SCHEMA | {"position": "bigint"})
        ).parquet(f"{self.folder}/flights")
        if not flights.filter("position IS NULL").isEmpty():
            flights = with_sort_position(
                self.flights(),
                [*SNAPSHOT_SCOPE, "ingest_seq"],
                compression=COMPACT_CODEC,
            )
        return build_star_from_sorted(flights, lookups, compat).write(
            f"{self.folder}/star"
        )

    def load(self, target: StarFolder) -> DataFrame:
        """Publish the staged star schema, and return the snapshot labels written."""
        return target.publish(self.star(), self.snapshots())

    def resume_load(self, target: StarFolder) -> DataFrame:
        """Publish only the staged snapshots that are missing or incomplete in the target, and return their labels."""
        return target.publish(self.star(), target.unfinished(self.snapshots()))

    def flights(self) -> DataFrame:
        """Read the staged flights."""
        return self.spark.read.schema(to_ddl(FLIGHTS_SCHEMA)).parquet(
            f"{self.folder}/flights"
        )

    def snapshots(self) -> DataFrame:
        """Read the staged snapshot timestamps."""
        return self.spark.read.schema("snapshot_ts timestamp_ntz").parquet(
            f"{self.folder}/snapshots"
        )

    def star(self) -> Star:
        """Read the staged star schema."""
        return read_staged_star(self.spark, f"{self.folder}/star")


def get_csv_target(spark: SparkSession, output_dir: str) -> StarFolder:
    """Return the sink for the CSV tables published under `output_dir`."""
    return StarFolder(spark, f"{output_dir}/{PUBLISHED_FOLDER}")


def stage_flights(
    spark: SparkSession,
    data_dir: str,
    staging_dir: str | None = None,
    fleet: Sequence[str] = FLEET_TYPES,
    output_dir: str | None = None,
) -> StagingArea:
    """Run the extract task over all stored snapshots, including any late records in `output_dir`."""
    staging = StagingArea(spark, staging_dir or new_folder_path(spark, "staging"))
    feed, details = (
        read_table(spark, data_dir, name) for name in ("flight_feed", "flight_details")
    )
    staging.extract(union_late_records(feed, output_dir), details, fleet)
    return staging


def stage_star(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> StagingArea:
    """Run the extract and transform tasks over all stored snapshots in a new staging directory."""
    staging = stage_flights(spark, data_dir, output_dir=output_dir)
    staging.transform(Lookups.read(spark, data_dir, output_dir))
    return staging


def union_star_tables(star: Star) -> DataFrame:
    """Union all five tables into one DataFrame with each row's id, natural key, description and foreign keys."""
    table_specs = {
        "flights_fact": ("flight_id", "NULL", list(FACT_FOREIGN_KEYS)),
        "airports_dim": ("airport_iata", "airport_name", []),
        "aircrafts_dim": ("aircraft_registration", "aircraft_model", ["airline_id"]),
        "airlines_dim": ("airline_iata", "airline_name", []),
        "datetimes_dim": ("utc", "NULL", []),
    }
    tables = {
        name: df if "id" in df.columns else with_surrogate_ids(df, star.scope)
        for name, df in star.tables.items()
    }
    projections = []
    for name, (natural_key, description, foreign_keys) in table_specs.items():
        foreign_keys_sql = (
            f"array_join(CAST(array({', '.join(foreign_keys)}) AS ARRAY<STRING>), ',', '')"
            if foreign_keys
            else "NULL"
        )
        projections.append(
            tables[name].selectExpr(
                *star.scope,
                f"'{name}' AS table_name",
                "id",
                f"CAST({natural_key} AS STRING) AS natural_key",
                f"CAST({description} AS STRING) AS description",
                f"CAST({foreign_keys_sql} AS STRING) AS parent_keys",
            )
        )
    return union_all(projections)


def extract_flights(
    spark: SparkSession,
    data_dir: str,
    staging_dir: str | None = None,
    fleet: Sequence[str] = FLEET_TYPES,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the extract task: stage the fleet's feed records with their details, and return the staged table.

    Pass the load task's `output_dir` if late files have been merged into it, so their records are preserved.
    """
    return stage_flights(spark, data_dir, staging_dir, fleet, output_dir).flights()


def transform_star(
    spark: SparkSession,
    data_dir: str,
    staging_dir: str | None = None,
    compat: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the transform task: stage a star schema for each staged snapshot, and return the union of its tables.

    If `staging_dir` is omitted, the extract task runs first. Pass the load task's `output_dir` if it contains airport
    corrections.
    """
    staging = (
        StagingArea(spark, staging_dir)
        if staging_dir
        else stage_flights(spark, data_dir, output_dir=output_dir)
    )
    return union_star_tables(
        staging.transform(Lookups.read(spark, data_dir, output_dir), compat)
    )


def publish_star_csv(
    spark: SparkSession,
    data_dir: str,
    staging_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the load task: publish each staged snapshot as five CSV tables, and return an inventory of the output.

    If `staging_dir` is omitted, the extract and transform tasks run first. `object_key` is a table's logical name,
    regardless of how many part files it has.
    """
    staging = (
        StagingArea(spark, staging_dir)
        if staging_dir
        else stage_star(spark, data_dir, output_dir)
    )
    target = get_csv_target(spark, output_dir or new_folder_path(spark, "published"))
    return target.inventory(staging.load(target)).selectExpr(
        "snapshot",
        "table_name",
        f"concat('{PUBLISHED_FOLDER}/', snapshot, '/', table_name, '.csv') AS object_key",
        "header",
        "row_count",
        "empty_fields",
    )


def restart_load(spark: SparkSession, staging_dir: str, output_dir: str) -> DataFrame:
    """Resume an interrupted load, and return each table's row count and whether its snapshot was replayed."""
    staging = StagingArea(spark, staging_dir)
    target = get_csv_target(spark, output_dir)
    replayed_flags = staging.resume_load(target).selectExpr(
        "snapshot", "true AS replayed"
    )
    row_counts = target.inventory(
        get_latest_snapshot_per_label(staging.snapshots())
    ).select("snapshot", "table_name", "row_count")
    return row_counts.join(replayed_flags, "snapshot", "left").fillna(False, "replayed")
