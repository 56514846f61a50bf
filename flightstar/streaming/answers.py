"""Enrich a stream of flights with a stream of detail responses, where either side may arrive first."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from flightstar.operators.joins import join_lookup
from flightstar.sinks.batch_log import BatchLog, KeyedTable
from flightstar.sources.details import AIRCRAFT_DETAIL_FIELDS, parse_responses
from flightstar.star.flights import (
    FLIGHT_KEY,
    build_snapshot_filter,
    deduplicate_responses,
    get_fleet_flights,
)
from flightstar.storage import new_folder_path
from flightstar.streaming.runtime import (
    NUM_DELIVERIES,
    LandingZone,
    materialize_batch,
    replay,
)

RECORD_SCHEMA = {
    "snapshot_ts": "timestamp_ntz",
    "ingest_seq": "bigint",
    "flight_id": "string",
}
RESPONSE_SCHEMA = {
    "snapshot_ts": "timestamp_ntz",
    "flight_id": "string",
    "detail_seq": "bigint",
    **AIRCRAFT_DETAIL_FIELDS,
}


def get_enriched_flights_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table of all ingested flight records, each with its first detail response if one has arrived."""
    return KeyedTable(
        spark,
        f"{output_dir}/answered_flights",
        RECORD_SCHEMA | RESPONSE_SCHEMA,
        list(RECORD_SCHEMA),
    )


def start_enrichment(
    spark: SparkSession, landing: LandingZone, output_dir: str
) -> StreamingQuery:
    """Start a query that writes each flight immediately and upserts its details when the response arrives.

    A stream-stream outer join would buffer unmatched flights until the watermark passes, then drop their late responses.
    The streams are unioned instead, and each batch upserts its new flights plus any stored flights that match its
    responses.
    """
    table = get_enriched_flights_table(spark, output_dir)
    response_log = BatchLog(spark, f"{output_dir}/answers", RESPONSE_SCHEMA)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize_batch(spark, batch_df)
        new_responses = batch_df.filter("detail_seq IS NOT NULL")
        response_log.append(batch_id, new_responses)
        dates = response_log.partitions_of(batch_df)
        snapshot_filter = build_snapshot_filter(batch_df)
        response_keys = new_responses.select(*FLIGHT_KEY).distinct()
        matched_flights = join_lookup(
            table.log.read(dates).filter(snapshot_filter),
            response_keys,
            FLIGHT_KEY,
            "left_semi",
        )
        flights = (
            matched_flights.select(*RECORD_SCHEMA)
            .distinct()
            .union(batch_df.filter("ingest_seq IS NOT NULL").select(*RECORD_SCHEMA))
        )
        table.upsert(
            batch_id,
            join_lookup(
                flights,
                deduplicate_responses(response_log.read(dates).filter(snapshot_filter)),
                FLIGHT_KEY,
            ),
        )

    flight_stream = get_fleet_flights(landing.read(spark, "flight_feed")).select(
        *RECORD_SCHEMA
    )
    response_stream = parse_responses(
        landing.read(spark, "flight_details"), AIRCRAFT_DETAIL_FIELDS
    ).select(*RESPONSE_SCHEMA)
    return landing.start(
        flight_stream.unionByName(response_stream, allowMissingColumns=True),
        merge_batch,
        output_dir,
        "answering",
    )


def stream_details_join(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = NUM_DELIVERIES,
) -> DataFrame:
    """Replay the stored feed and detail responses together as streams, and return the enriched flights."""
    output_dir = output_dir or new_folder_path(spark, "live")
    start_query = partial(start_enrichment, spark, output_dir=output_dir)
    replay(
        spark,
        data_dir,
        output_dir,
        start_query,
        deliveries,
        tables=("flight_feed", "flight_details"),
    )
    return get_enriched_flights_table(spark, output_dir).read()
