"""Backfill feed files that arrived after their snapshots were published."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightstar.operators.joins import join_lookup
from flightstar.plans.late_feed import merge_late_records, union_late_records
from flightstar.plans.runs import publish_snapshots, read_published_facts
from flightstar.plans.tasks import get_csv_target
from flightstar.sinks.star_files import get_latest_snapshot_per_label
from flightstar.sources.feed_files import scan_feed_json
from flightstar.sources.tables import read_table
from flightstar.star.flights import get_snapshots
from flightstar.storage import materialize, new_folder_path


def backfill_late_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    compat: bool = False,
) -> DataFrame:
    """Merge late-arriving feed files into the published history, rebuilding only the affected snapshots.

    Stored snapshots missing from the output are published first. Returns all facts read back from the output, with
    `rebuilt` set to true for snapshots republished because of late files. The merge is idempotent.
    """
    output_dir = output_dir or new_folder_path(spark, "published")
    target = get_csv_target(spark, output_dir)
    feed = read_table(spark, data_dir, "flight_feed")
    stored_snapshots = materialize(get_snapshots(union_late_records(feed, output_dir)))
    publish_snapshots(
        target.unfinished(stored_snapshots), feed, data_dir, output_dir, compat
    )

    valid_records = scan_feed_json(spark, data_dir, output_dir).filter("status = 'ok'")
    merge_late_records(valid_records, output_dir)
    late_snapshots = get_snapshots(valid_records)
    affected_labels = materialize(
        get_latest_snapshot_per_label(stored_snapshots.union(late_snapshots)).join(
            late_snapshots, "snapshot_ts", "left_semi"
        )
    )
    publish_snapshots(affected_labels, feed, data_dir, output_dir, compat)

    rebuilt_flags = affected_labels.selectExpr("snapshot", "true AS rebuilt")
    return join_lookup(
        read_published_facts(target), rebuilt_flags, ["snapshot"]
    ).fillna(False, "rebuilt")
