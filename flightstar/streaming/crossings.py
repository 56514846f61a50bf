"""Detect flights entering and exiting top-level map zones, and correct the events when late records arrive.

A late record changes the events around it, and the adjacent track points may be arbitrarily old. Tracks are therefore
partitioned by date, and the streaming state holds only each flight's first and last date, for partition pruning.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flightstar.functions.geo import POSITION, is_valid_position
from flightstar.geo.zones import with_zones
from flightstar.operators.joins import join_lookup
from flightstar.schemas import FLIGHTS_SCHEMA
from flightstar.sinks.batch_log import BatchLog, KeyedTable
from flightstar.sources.zones import flatten_zones
from flightstar.star.flights import FLIGHT_KEY, clean, get_fleet_flights
from flightstar.storage import new_folder_path
from flightstar.streaming.runtime import (
    NUM_DELIVERIES,
    LandingZone,
    materialize_batch,
    replay,
)

TRACK_POINT_SCHEMA = {
    name: FLIGHTS_SCHEMA[name]
    for name in (*FLIGHT_KEY, "ingest_seq", "aircraft_registration", *POSITION)
}

ZONE_EVENT_SCHEMA = {
    "flight_id": "string",
    "snapshot_ts": "timestamp_ntz",
    "zone_name": "string",
    "event": "string",
    "previous_ts": "timestamp_ntz",
}


def get_zone_events_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table of entry and exit events for top-level zones."""
    return KeyedTable(
        spark,
        f"{output_dir}/zone_events",
        ZONE_EVENT_SCHEMA,
        [*FLIGHT_KEY, "zone_name"],
    )


def find_crossings(observations: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the zone entry and exit events between consecutive valid positions of each flight."""
    positions_with_zones = with_zones(
        observations.filter(is_valid_position()), zones.filter("depth = 1")
    )
    transitions = positions_with_zones.selectExpr(
        "flight_id", "struct(snapshot_ts, zones.zone_path AS zones) AS here"
    ).withColumn(
        "before",
        F.expr("lag(here) OVER (PARTITION BY flight_id ORDER BY here.snapshot_ts)"),
    )
    zone_changes_sql = "'enter', array_except(here.zones, before.zones), 'exit', array_except(before.zones, here.zones)"
    return (
        transitions.filter("before IS NOT NULL")
        .selectExpr(
            "*",
            "before.snapshot_ts AS previous_ts",
            f"stack(2, {zone_changes_sql}) AS (event, zones)",
        )
        .selectExpr(
            "flight_id",
            "here.snapshot_ts",
            "explode(zones) AS zone_name",
            "event",
            "previous_ts",
        )
    )


def start_zone_crossings(
    spark: SparkSession, landing: LandingZone, output_dir: str, zones: DataFrame
) -> StreamingQuery:
    """Start a query that appends each batch's track points and recomputes the zone events of the affected flights."""
    track_log = BatchLog(spark, f"{output_dir}/tracks", TRACK_POINT_SCHEMA)
    table = get_zone_events_table(spark, output_dir)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize_batch(spark, batch_df)
        track_log.append(batch_id, batch_df.filter("first_seen IS NULL"))
        affected_flights = batch_df.filter("first_seen IS NOT NULL")
        dates = track_log.partitions_of(
            affected_flights.selectExpr(
                "explode(sequence(first_seen, last_seen)) AS snapshot_ts"
            )
        )
        tracks, existing_events = (
            join_lookup(
                source.read(dates),
                affected_flights.select("flight_id"),
                ["flight_id"],
                "left_semi",
            )
            for source in (track_log, table)
        )
        table.replace(batch_id, existing_events, find_crossings(clean(tracks), zones))

    flight_stream = (
        get_fleet_flights(landing.read(spark, "flight_feed"))
        .filter("flight_id IS NOT NULL")
        .select(*TRACK_POINT_SCHEMA)
    )
    date_ranges = flight_stream.groupBy("flight_id").agg(
        F.expr("min(date(snapshot_ts)) AS first_seen"),
        F.expr("max(date(snapshot_ts)) AS last_seen"),
    )
    return landing.start(
        date_ranges.unionByName(flight_stream, allowMissingColumns=True),
        merge_batch,
        output_dir,
        "zone_crossings",
    )


def stream_zone_crossings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = NUM_DELIVERIES,
) -> DataFrame:
    """Replay the stored feed as a stream and return the entry and exit events for top-level zones."""
    output_dir = output_dir or new_folder_path(spark, "live")
    start_query = partial(
        start_zone_crossings,
        spark,
        output_dir=output_dir,
        zones=flatten_zones(spark, data_dir),
    )
    replay(spark, data_dir, output_dir, start_query, deliveries)
    return get_zone_events_table(spark, output_dir).read()
