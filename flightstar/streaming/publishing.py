"""Rebuild and publish each snapshot's star schema as its records arrive."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from flightstar.plans.runs import publish_snapshots, read_published_facts
from flightstar.plans.tasks import get_csv_target
from flightstar.schemas import FLIGHT_FEED_SCHEMA
from flightstar.sinks.batch_log import BatchLog
from flightstar.star.flights import get_snapshots
from flightstar.storage import new_folder_path
from flightstar.streaming.runtime import (
    NUM_DELIVERIES,
    LandingZone,
    materialize_batch,
    replay,
)


def start_publishing(
    spark: SparkSession,
    landing: LandingZone,
    data_dir: str,
    output_dir: str,
    compat: bool = False,
) -> StreamingQuery:
    """Start a query that publishes the snapshots each micro-batch affects, using the details and lookups in `data_dir`.

    A snapshot's records can span many batches, and a single late record can change its surrogate IDs. Batches are
    therefore retained, and each affected snapshot is rebuilt from all of its records received so far.
    """
    feed_log = BatchLog(spark, f"{output_dir}/feed", FLIGHT_FEED_SCHEMA)

    def publish_affected_snapshots(batch_df: DataFrame, batch_id: int) -> None:
        affected_snapshots = materialize_batch(spark, get_snapshots(batch_df))
        dates = feed_log.partitions_of(affected_snapshots)
        feed_log.append(batch_id, batch_df, dates)
        publish_snapshots(
            affected_snapshots, feed_log.read(dates), data_dir, output_dir, compat
        )

    return landing.start(
        landing.read(spark, "flight_feed"),
        publish_affected_snapshots,
        output_dir,
        "publishing",
    )


def stream_star_snapshots(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = NUM_DELIVERIES,
) -> DataFrame:
    """Replay the stored feed as a stream, publish the CSV tables and return the facts read back from them."""
    output_dir = output_dir or new_folder_path(spark, "published")
    start_query = partial(
        start_publishing, spark, data_dir=data_dir, output_dir=output_dir
    )
    replay(spark, data_dir, output_dir, start_query, deliveries)
    return read_published_facts(get_csv_target(spark, output_dir))
