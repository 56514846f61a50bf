"""Store and read late-arriving feed records, accepted after their snapshots were published.

The original feed is never rewritten. Late records are stored in `<output_dir>/late_feed`, and every job that publishes
to that output location unions them with the feed, so republishing a snapshot cannot drop them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightstar.operators.joins import join_lookup
from flightstar.operators.ordered import with_dense_ids
from flightstar.schemas import FEED_RECORD_SCHEMA, FLIGHT_FEED_SCHEMA
from flightstar.storage import (
    iter_committed_numbers,
    exists,
    read_partition_folders,
    write_committed,
)

LATE_RECORD_SCHEMA = {
    "snapshot_ts": "timestamp_ntz",
    "aircraft_type": "string",
    **FEED_RECORD_SCHEMA,
}

# `late_seq` orders all late records by arrival.
LATE_FEED_SCHEMA = {"late_seq": "bigint", **LATE_RECORD_SCHEMA}


def merge_late_records(records: DataFrame, output_dir: str) -> None:
    """Append the records that are not already in the late feed.

    Records are matched by content because a redelivered file gets different line numbers.
    """
    existing_records = _read_late_records(records.sparkSession, output_dir)
    content_key = F.struct(*LATE_RECORD_SCHEMA).alias("content")
    new_records = join_lookup(
        records.select("*", content_key),
        existing_records.select(content_key).distinct(),
        ["content"],
        "left_anti",
    )
    if not new_records.isEmpty():
        sequenced_records = with_dense_ids(
            new_records, "line_seq", name="place"
        ).withColumn("late_seq", F.col("place") + existing_records.count())
        write_committed(
            sequenced_records.selectExpr(*LATE_FEED_SCHEMA),
            f"{output_dir}/late_feed",
            "merge",
        )


def union_late_records(
    feed: DataFrame, output_dir: str | None, snapshot_filter: Column | None = None
) -> DataFrame:
    """Union the feed with an output location's late records, applying the optional `snapshot_filter` to both.

    Late records are sequenced after the feed's records, so they never take precedence over them.
    """
    spark = feed.sparkSession
    snapshot_filter = F.lit(True) if snapshot_filter is None else snapshot_filter
    feed = feed.filter(snapshot_filter)
    if not output_dir or not exists(spark, f"{output_dir}/late_feed"):
        return feed
    last_seq = feed.agg(F.max("ingest_seq")).first()[0] or 0
    late_records = (
        _read_late_records(spark, output_dir)
        .filter(snapshot_filter)
        .withColumn("ingest_seq", F.col("late_seq") + (last_seq + 1))
    )
    return feed.unionByName(late_records.selectExpr(*FLIGHT_FEED_SCHEMA))


def _read_late_records(spark: SparkSession, output_dir: str) -> DataFrame:
    path = f"{output_dir}/late_feed"
    merge_dirs = (
        f"merge={merge_id}" for merge_id in iter_committed_numbers(spark, path, "merge")
    )
    return read_partition_folders(spark, path, merge_dirs, LATE_FEED_SCHEMA)
