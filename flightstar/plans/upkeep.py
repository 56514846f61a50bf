"""Maintenance jobs for published history: atomic republishing, compaction and restatement."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightstar.functions.times import to_naive_utc
from flightstar.operators.joins import join_lookup
from flightstar.plans.late_feed import union_late_records
from flightstar.plans.runs import backfill_history, publish_snapshots
from flightstar.plans.tasks import get_csv_target
from flightstar.plans.upserts import upsert_airport_lookup
from flightstar.schemas import FACT_MEASURES, STAR_SCHEMAS
from flightstar.sinks.star_versions import VersionedStarFolder
from flightstar.sources.lookups import Lookups, get_known_airports
from flightstar.sources.tables import read_table
from flightstar.star.flights import (
    build_snapshot_filter,
    clean_stored_flights,
    get_fleet_flights,
    get_snapshots,
)
from flightstar.star.model import Star, build_star_from_feed
from flightstar.star.tables import AIRPORT_ROLES, build_airport_rows, with_airport_ids
from flightstar.storage import materialize, new_folder_path, scratch_scope

AIRPORT_COLUMNS = ["snapshot", *STAR_SCHEMAS["airports_dim"]]


def get_versioned_target(spark: SparkSession, output_dir: str) -> VersionedStarFolder:
    """Return the sink for the versioned CSV tables under `output_dir`."""
    return VersionedStarFolder(spark, f"{output_dir}/versions")


def publish_version(
    feed: DataFrame,
    details: DataFrame,
    lookups: Lookups,
    target: VersionedStarFolder,
    version: int,
) -> None:
    """Build and publish the feed snapshots that are not yet visible in this version."""
    with scratch_scope(target.spark):
        pending_snapshots = materialize(target.outdated(get_snapshots(feed), version))
        if not pending_snapshots.isEmpty():
            snapshot_filter = build_snapshot_filter(pending_snapshots)
            star = build_star_from_feed(
                feed.filter(snapshot_filter), details.filter(snapshot_filter), lookups
            )
            target.publish(star, pending_snapshots, version)


def publish_atomically(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, version: int = 1
) -> DataFrame:
    """Atomically publish a version of each snapshot and return counts of the data now visible to readers.

    Rerunning with the same version reprocesses only the snapshots that an interrupted run left incomplete.
    """
    output_dir = output_dir or new_folder_path(spark, "published")
    feed, details = (
        read_table(spark, data_dir, name) for name in ("flight_feed", "flight_details")
    )
    target = get_versioned_target(spark, output_dir)
    lookups = Lookups.read(spark, data_dir, output_dir)
    publish_version(
        union_late_records(feed, output_dir), details, lookups, target, version
    )
    return target.inventory()


def compact_history(
    spark: SparkSession, output_dir: str, cut_off: date | str | None = None
) -> DataFrame:
    """Compact the published files for days before `cut_off` into a few typed files and return all published facts.

    By default, all days except the latest published one are compacted. The `compacted` column indicates whether a
    fact was read from a compacted file.
    """
    target = get_csv_target(spark, output_dir)
    if cut_off := cut_off or target.labels().agg(F.max("snapshot_ts")).first()[0]:
        with scratch_scope(spark):
            target.compact(before=to_naive_utc(cut_off).date().isoformat())
    facts = target.read().described_facts("compacted", "snapshot", *FACT_MEASURES)
    return facts.select(*facts.columns[1:], "compacted")


def compact_star_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cut_off: date | str | None = None,
) -> DataFrame:
    """Backfill missing snapshots, then compact completed days with `compact_history`."""
    return compact_history(
        spark, backfill_history(spark, data_dir, output_dir), cut_off
    )


def restate(airports: DataFrame, data_dir: str, output_dir: str) -> DataFrame:
    """Republish the snapshots affected by a corrected `get_known_airports` result and return the changes.

    The corrected lookup is persisted with the output so that later runs use it. Snapshots left partially overwritten
    by an interrupted restatement are also republished.
    """
    spark = airports.sparkSession
    target = get_csv_target(spark, output_dir)
    feed = read_table(spark, data_dir, "flight_feed")
    airports = Lookups.correct_airports(airports, output_dir)
    labels = materialize(target.labels())
    old_airports = materialize(target.read()["airports_dim"].select(*AIRPORT_COLUMNS))

    observations = clean_stored_flights(
        get_fleet_flights(union_late_records(feed, output_dir))
    )
    new_airports = join_lookup(
        with_airport_ids(build_airport_rows(observations, airports)),
        labels,
        ["snapshot_ts"],
        "inner",
    )
    changed_rows = (
        new_airports.select(*AIRPORT_COLUMNS)
        .replace("", None)
        .union(old_airports)
        .groupBy(*AIRPORT_COLUMNS)
        .count()
        .filter("count = 1")
    )
    affected_snapshots = labels.join(
        changed_rows.select("snapshot").distinct(), "snapshot", "left_semi"
    )
    publish_snapshots(
        affected_snapshots.unionByName(labels.filter("NOT finished")),
        feed,
        data_dir,
        output_dir,
    )
    return diff_airports(old_airports, target.read())


def diff_airports(old_airports: DataFrame, new_star: Star) -> DataFrame:
    """Return the added, changed or renumbered airports per snapshot, with counts of the facts that reference them."""
    attributes_expr = f"struct({', '.join(name for name in STAR_SCHEMAS['airports_dim'] if name != 'id')})"
    old_rows = old_airports.selectExpr(
        "snapshot AS old_label",
        "airport_iata AS old_iata",
        "id AS old_id",
        f"{attributes_expr} AS old",
    )
    change_expr = f"CASE WHEN old IS NULL THEN 'added' WHEN old <> {attributes_expr} THEN 'changed' ELSE 'renumbered' END"
    changed_airports = (
        new_star["airports_dim"]
        .join(
            old_rows,
            F.expr("snapshot = old_label AND airport_iata <=> old_iata"),
            "left",
        )
        .selectExpr(
            "snapshot",
            "airport_iata",
            f"{change_expr} AS change",
            "old_id",
            "id AS new_id",
            "airport_name",
        )
        .filter("change <> 'renumbered' OR old_id <> new_id")
    )
    stack_args = ", ".join(f"'{role}', {role}_airport_id" for role in AIRPORT_ROLES)
    fact_counts = (
        new_star["flights_fact"]
        .selectExpr("snapshot", f"stack(2, {stack_args}) AS (role, new_id)")
        .groupBy("snapshot", "new_id")
        .agg(
            *(
                F.expr(f"count_if(role = '{role}') AS {role}_facts")
                for role in AIRPORT_ROLES
            )
        )
    )
    count_exprs = (
        f"coalesce({role}_facts, 0) AS {role}_facts" for role in AIRPORT_ROLES
    )
    return changed_airports.join(
        fact_counts, ["snapshot", "new_id"], "left"
    ).selectExpr(*changed_airports.columns, *count_exprs)


def restate_airports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the CSV updates to the airport lookup, restate the published history and return the changes.

    Missing snapshots are backfilled first. Only snapshots whose airports differ are rewritten and rekeyed.
    """
    output_dir = backfill_history(spark, data_dir, output_dir)
    corrected_lookup = upsert_airport_lookup(spark, data_dir, output_dir).withColumn(
        "lookup_seq", F.lit(0)
    )
    return restate(get_known_airports(corrected_lookup), data_dir, output_dir)
