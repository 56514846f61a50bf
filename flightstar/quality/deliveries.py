"""Feed completeness and timeliness checks, and record count reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightstar.functions.times import (
    RUN_INTERVAL_SECONDS,
    epoch_to_utc,
    seconds_between,
    time_bucket,
)
from flightstar.operators.ordered import RunningAggregate, with_running_aggregates
from flightstar.sources.lookups import read_known_airports, join_airport
from flightstar.sources.tables import read_table
from flightstar.star.flights import (
    deduplicate_flights,
    get_fleet_flights,
    is_in_fleet,
    read_detailed_observations,
)
from flightstar.star.tables import AIRPORT_ROLES
from flightstar.storage import new_folder_path, write_table

DROP_REASONS = ("other_type", "duplicates", "unregistered")

VERY_LATE_SECONDS = 7200


def find_dropped_records(feed: DataFrame) -> DataFrame:
    """Return the original feed rows dropped during cleaning, each with the first applicable `reason`."""
    deduped_flights = deduplicate_flights(get_fleet_flights(feed)).selectExpr(
        "ingest_seq", "aircraft_registration IS NOT NULL AS kept"
    )
    reason = (
        F.when(~is_in_fleet(), "other_type")
        .when(F.isnull("kept"), "duplicates")
        .otherwise("unregistered")
    )
    return (
        feed.join(deduped_flights, "ingest_seq", "left")
        .filter("kept IS NOT TRUE")
        .withColumn("reason", reason)
        .drop("kept")
    )


def reconcile_record_counts(
    dropped_records: DataFrame, observations: DataFrame, airports: DataFrame
) -> DataFrame:
    """Count each snapshot's retained and dropped records, broken down by missing field and drop reason respectively."""
    enriched = observations
    for role in AIRPORT_ROLES:
        enriched = join_airport(enriched, airports, role, "left")
    null_checks = {
        "no_model": "aircraft_model",
        "no_airline": "airline_iata",
        "no_origin_key": "origin_name",
        "no_destination_key": "destination_name",
        "no_time_key": "time",
    }
    null_flags = enriched.selectExpr(
        "snapshot_ts",
        *(f"{column} IS NULL AS {flag}" for flag, column in null_checks.items()),
    )
    records = null_flags.unionByName(
        dropped_records.select("snapshot_ts", "reason"), allowMissingColumns=True
    )
    return records.groupBy("snapshot_ts").agg(
        F.expr("count(*) AS feed_rows"),
        *(
            F.expr(f"count_if(reason = '{reason}') AS {reason}")
            for reason in DROP_REASONS
        ),
        F.expr("count_if(reason IS NULL) AS fact_rows"),
        *(F.expr(f"count_if({flag}) AS {flag}") for flag in null_checks),
    )


def find_collection_gaps(
    feed: DataFrame, interval_seconds: int = RUN_INTERVAL_SECONDS
) -> DataFrame:
    """Return ranges of empty time buckets, with the row counts of the buckets just before and after each gap."""
    snapshot_counts = feed.groupBy("snapshot_ts").count()
    bucket_counts = snapshot_counts.groupBy(
        time_bucket("snapshot_ts", interval_seconds).alias("slot")
    ).agg(F.expr("sum(count) AS size"))
    gaps = with_running_aggregates(
        bucket_counts, "slot", last=RunningAggregate("max", "struct(slot, size)")
    ).filter("slot > last.slot + 1")
    return gaps.select(
        epoch_to_utc(f"(last.slot + 1) * {interval_seconds}").alias("gap_start"),
        epoch_to_utc(f"slot * {interval_seconds}").alias("gap_end"),
        F.expr("slot - last.slot - 1 AS missed"),
        F.expr("last.size AS rows_before"),
        F.expr("size AS rows_after"),
    )


def with_arrival_lag(feed: DataFrame) -> DataFrame:
    """Add `lag`: the whole seconds by which a record's `snapshot_ts` trailed the feed's high-water mark on arrival."""
    arrivals = with_running_aggregates(
        feed, "ingest_seq", newest=RunningAggregate("max", "snapshot_ts")
    )
    return arrivals.withColumn(
        "lag", seconds_between("snapshot_ts", "greatest(newest, snapshot_ts)")
    ).drop("newest")


def summarize_arrival_lags(feed: DataFrame) -> DataFrame:
    """Return the total and late record counts and the maximum arrival lag per snapshot."""
    return (
        with_arrival_lag(feed)
        .groupBy("snapshot_ts")
        .agg(
            F.expr("count(*) AS feed_rows"),
            F.expr("count_if(lag > 0) AS late_rows"),
            F.expr(f"count_if(lag > {VERY_LATE_SECONDS}) AS late_over_2h"),
            F.expr("max(lag) AS max_lag_seconds"),
        )
    )


def snapshot_reconciliation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile feed record counts for each run and quarantine dropped records with their drop reason."""
    quarantine_path = f"{output_dir or new_folder_path(spark, 'reconciliation')}/quarantine/feed_records"
    dropped_records = write_table(
        find_dropped_records(read_table(spark, data_dir, "flight_feed")),
        quarantine_path,
    )
    return reconcile_record_counts(
        dropped_records,
        read_detailed_observations(spark, data_dir),
        read_known_airports(spark, data_dir),
    )


def missed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which the half-hourly collection produced no records. These gaps are never backfilled."""
    return find_collection_gaps(read_table(spark, data_dir, "flight_feed"))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure arrival lag to determine how long a snapshot must stay open for reprocessing."""
    return summarize_arrival_lags(read_table(spark, data_dir, "flight_feed"))
