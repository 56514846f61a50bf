"""Archive raw flights as Parquet and publish the star schema as JSON Lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightstar.functions.times import snapshot_label
from flightstar.operators.joins import join_lookup
from flightstar.schemas import RAW_ARCHIVE_SCHEMA
from flightstar.sinks.partitioned import partition_overwrite_writer
from flightstar.sinks.star_files import get_latest_snapshot_per_label
from flightstar.sinks.star_folder import StarFolder
from flightstar.sources.details import ALL_DETAIL_FIELDS
from flightstar.sources.lookups import Lookups
from flightstar.sources.tables import read_table
from flightstar.star.flights import clean, extract, get_snapshots
from flightstar.star.model import build_star
from flightstar.storage import (
    COMPACT_CODEC,
    materialize,
    new_folder_path,
    read_or_empty,
)

RAW_FOLDER = "raw-data"
JSON_FOLDER = "transformed-data"


def archive_flights(flights: DataFrame, path: str) -> DataFrame:
    """Write flights partitioned by snapshot, overwriting matching partitions, and return the full archive.

    The archive uses Parquet, which distinguishes nulls from empty strings and preserves numeric precision.
    """
    labelled_flights = flights.selectExpr(*RAW_ARCHIVE_SCHEMA).withColumn(
        "snapshot", snapshot_label()
    )
    partition_overwrite_writer(labelled_flights, "snapshot").parquet(
        path, compression=COMPACT_CODEC
    )
    return read_or_empty(
        flights.sparkSession, path, {**RAW_ARCHIVE_SCHEMA, "snapshot": "string"}
    )


def archive_raw_and_json(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive raw flights with four extra detail fields, publish their star schema as JSON, and return the archive."""
    output_dir = output_dir or new_folder_path(spark, "archive")
    feed, details = (
        read_table(spark, data_dir, name) for name in ("flight_feed", "flight_details")
    )
    archive = archive_flights(
        extract(feed, details, members=ALL_DETAIL_FIELDS), f"{output_dir}/{RAW_FOLDER}"
    )

    labels = materialize(get_latest_snapshot_per_label(get_snapshots(feed)))
    star = build_star(
        clean(join_lookup(archive, labels, ["snapshot"], "left_semi")),
        Lookups.read(spark, data_dir),
    )
    StarFolder(spark, f"{output_dir}/{JSON_FOLDER}", "json").publish(star, labels)
    return archive.drop("snapshot")
