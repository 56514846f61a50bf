"""Clean the feed incrementally and pass each micro-batch's new observations to the fleet monitors."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flightstar.concurrency import run_concurrently
from flightstar.operators.sets import union_all
from flightstar.schemas import FLIGHTS_SCHEMA
from flightstar.sinks.batch_log import BatchLog, KeyedTable
from flightstar.sources.details import AIRCRAFT_DETAIL_FIELDS
from flightstar.star.flights import (
    FLIGHT_KEY,
    build_snapshot_filter,
    deduplicate_flights,
    get_fleet_flights,
    get_snapshots,
)
from flightstar.storage import new_folder_path, scratch_scope
from flightstar.streaming.runtime import (
    NUM_DELIVERIES,
    BatchHandler,
    LandingZone,
    materialize_batch,
    replay,
)

OBSERVATIONS_SCHEMA = {
    name: dtype
    for name, dtype in FLIGHTS_SCHEMA.items()
    if name not in AIRCRAFT_DETAIL_FIELDS
}

HAS_REGISTRATION_SQL = "aircraft_registration IS NOT NULL"


@dataclass(frozen=True)
class Monitor:
    """An incrementally updated table and the handler that merges new observations into it in a single write."""

    table: KeyedTable
    merge: BatchHandler


def start_cleaning(
    spark: SparkSession,
    landing: LandingZone,
    output_dir: str,
    monitors: Sequence[Monitor] = (),
) -> StreamingQuery:
    """Start a query that appends the first record per flight and snapshot, dropping duplicates however late they arrive.

    Streaming `dropDuplicates` would keep an arbitrary record, and its state would be unbounded without a watermark. The
    stored table serves as the state instead: each batch is deduplicated against only the snapshots it affects. First
    records without a registration are also stored so that their duplicates are dropped. New or lagging monitors are
    backfilled from the stored table before the query starts.
    """
    log = _get_first_record_log(spark, output_dir)

    def append_new_records(batch_df: DataFrame, batch_id: int) -> None:
        affected_snapshots = materialize_batch(spark, get_snapshots(batch_df))
        dates = log.partitions_of(affected_snapshots)
        # Existing keys have a null `ingest_seq` and sort first, so one shuffle deduplicates within and across batches.
        existing_keys = (
            log.read(dates)
            .filter(build_snapshot_filter(affected_snapshots))
            .select(*FLIGHT_KEY)
        )
        deduplicated_df = deduplicate_flights(
            union_all([batch_df, existing_keys.withColumn("stored", F.lit(True))])
        )
        log.append(batch_id, deduplicated_df.filter("stored IS NULL"), dates)
        new_observations = log.read(dates, range(batch_id, batch_id + 1)).filter(
            HAS_REGISTRATION_SQL
        )
        pending_monitors = (
            monitor for monitor in monitors if not monitor.table.log.has_batch(batch_id)
        )
        run_concurrently(
            spark,
            *(
                partial(monitor.merge, new_observations, batch_id)
                for monitor in pending_monitors
            ),
        )

    for monitor in monitors:
        if missed_batches := range(
            monitor.table.log.last_batch() + 1, log.last_batch() + 1
        ):
            with scratch_scope(spark):
                monitor.merge(
                    log.read(batches=missed_batches).filter(HAS_REGISTRATION_SQL),
                    missed_batches[-1],
                )
    return landing.start(
        get_fleet_flights(landing.read(spark, "flight_feed")),
        append_new_records,
        output_dir,
        "cleaning",
    )


def read_stored_observations(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the observations that the cleaning stream has appended so far."""
    return _get_first_record_log(spark, output_dir).read().filter(HAS_REGISTRATION_SQL)


def replay_observations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    deliveries: int,
    *monitors: Monitor,
) -> None:
    """Replay the stored feed through the cleaning stream and the given monitors."""
    start_query = partial(
        start_cleaning, spark, output_dir=output_dir, monitors=monitors
    )
    replay(spark, data_dir, output_dir, start_query, deliveries)


def stream_clean_flights(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = NUM_DELIVERIES,
) -> DataFrame:
    """Replay the stored feed through the cleaning stream and return the appended observations."""
    output_dir = output_dir or new_folder_path(spark, "live")
    replay_observations(spark, data_dir, output_dir, deliveries)
    return read_stored_observations(spark, output_dir)


def _get_first_record_log(spark: SparkSession, output_dir: str) -> BatchLog:
    return BatchLog(spark, f"{output_dir}/observations", OBSERVATIONS_SCHEMA)
