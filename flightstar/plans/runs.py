"""End-to-end pipelines from the feed to published CSV, for all snapshots or a single scheduled snapshot."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Sequence
from datetime import datetime
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightstar.functions.times import utc_literal
from flightstar.plans.late_feed import union_late_records
from flightstar.plans.tasks import StagingArea, get_csv_target
from flightstar.schemas import FACT_MEASURES
from flightstar.sinks.star_files import get_latest_snapshot_per_label, filter_by_labels
from flightstar.sinks.star_folder import StarFolder
from flightstar.sources.lookups import Lookups
from flightstar.sources.tables import read_table
from flightstar.star.flights import FLEET_TYPES, build_snapshot_filter, get_snapshots
from flightstar.star.model import build_star_from_feed
from flightstar.storage import (
    materialize,
    new_folder_path,
    create_scratch_folder,
    scratch_scope,
)

logger = logging.getLogger(__name__)

T = TypeVar("T")

# A failed task is retried once after this delay.
RETRY_DELAY_SECONDS = 60


def publish_feed(
    feed: DataFrame,
    details: DataFrame,
    lookups: Lookups,
    target: StarFolder,
    fleet: Sequence[str] = FLEET_TYPES,
    compat: bool = False,
    snapshots: DataFrame | None = None,
) -> None:
    """Build and publish the given snapshots (all by default), then clean up intermediate data.

    `feed` must contain every row of the snapshots being published.
    """
    with scratch_scope(target.spark):
        star = build_star_from_feed(feed, details, lookups, fleet, compat)
        target.publish(star, get_snapshots(feed) if snapshots is None else snapshots)


def publish_snapshots(
    snapshots: DataFrame,
    feed: DataFrame,
    data_dir: str,
    output_dir: str,
    compat: bool = False,
) -> None:
    """Publish the feed for the given snapshots' labels, using the current late records, details and lookups."""
    spark = feed.sparkSession
    labels = materialize(get_latest_snapshot_per_label(snapshots))
    if not labels.isEmpty():
        snapshot_filter = build_snapshot_filter(labels)
        feed = filter_by_labels(
            union_late_records(feed, output_dir, snapshot_filter), labels
        )
        details = filter_by_labels(
            read_table(spark, data_dir, "flight_details").filter(snapshot_filter),
            labels,
        )
        lookups = Lookups.read(spark, data_dir, output_dir)
        publish_feed(
            feed, details, lookups, get_csv_target(spark, output_dir), compat=compat
        )


def backfill_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> str:
    """Publish stored snapshots that are missing or incomplete in `output_dir` (new by default), and return its path."""
    output_dir = output_dir or new_folder_path(spark, "published")
    feed = read_table(spark, data_dir, "flight_feed")
    publish_snapshots(
        get_csv_target(spark, output_dir).unfinished(get_snapshots(feed)),
        feed,
        data_dir,
        output_dir,
    )
    return output_dir


def read_published_facts(target: StarFolder, label: str | None = None) -> DataFrame:
    """Read the published facts back from their files, joined with their dimension attributes."""
    return target.read(label).described_facts("snapshot", *FACT_MEASURES)


def run_with_retry(name: str, task: Callable[[], T], delay_seconds: float) -> T:
    """Run a task, retrying once after a delay if it fails. Tasks overwrite their output, so retries are idempotent."""
    try:
        return task()
    except Exception:
        logger.exception(
            "The %s failed; trying once more in %s seconds", name, delay_seconds
        )
    time.sleep(delay_seconds)
    return task()


def feed_to_star(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fleet: Sequence[str] = FLEET_TYPES,
    compat: bool = False,
) -> DataFrame:
    """Publish five CSV tables for every snapshot in the feed, and return the facts read back from the output.

    `compat` reproduces the legacy job's star schema; see `build_star`.
    """
    target = get_csv_target(spark, output_dir or new_folder_path(spark, "published"))
    feed, details = (
        read_table(spark, data_dir, name) for name in ("flight_feed", "flight_details")
    )
    lookups = Lookups.read(spark, data_dir, output_dir)
    publish_feed(
        union_late_records(feed, output_dir), details, lookups, target, fleet, compat
    )
    return read_published_facts(target)


def scheduled_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime | str | None = None,
    fleet: Sequence[str] = FLEET_TYPES,
    compat: bool = False,
    retry_delay_seconds: float = RETRY_DELAY_SECONDS,
) -> DataFrame:
    """Run the half-hourly ETL job for one snapshot, and return its facts read back from the output.

    `run_time` selects the snapshot and defaults to the latest in the feed. The system clock is never read, so a rerun
    overwrites its own files. Older snapshots are neither backfilled nor modified.
    """
    feed, details = (
        read_table(spark, data_dir, name) for name in ("flight_feed", "flight_details")
    )
    run_time = run_time or feed.agg(F.max("snapshot_ts")).first()[0]
    snapshot_filter = (
        F.col("snapshot_ts") == utc_literal(run_time)
        if run_time
        else F.col("snapshot_ts").isNull()
    )
    feed, lookups = union_late_records(feed, output_dir, snapshot_filter), Lookups.read(
        spark, data_dir, output_dir
    )
    target = get_csv_target(spark, output_dir or new_folder_path(spark, "published"))

    with scratch_scope(spark):
        staging = StagingArea(spark, create_scratch_folder(spark))
        run_with_retry(
            "extraction",
            lambda: staging.extract(feed, details.filter(snapshot_filter), fleet),
            retry_delay_seconds,
        )
        run_with_retry(
            "transformation",
            lambda: staging.transform(lookups, compat),
            retry_delay_seconds,
        )
        published_label = run_with_retry(
            "load", lambda: staging.load(target), retry_delay_seconds
        ).first()
    if published_label is None:
        logger.warning("The feed holds no snapshot at %s", run_time)
        return read_published_facts(target).filter("false")
    return read_published_facts(target, published_label.snapshot)
