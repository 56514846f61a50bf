"""Atomic publishing of all five star schema tables, even on storage without atomic folder renames:

    <root>/table=<name>/attempt=<n>/snapshot=<label>/   immutable CSV files
    <root>/attempts/attempt=<n>/                        manifest of the labels and version that the attempt publishes

An attempt writes to new folders and becomes visible through a single commit marker file. Readers resolve each label to
the committed attempt with its highest version, so they see either all five old tables or all five new ones.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightstar.concurrency import for_each_table, run_concurrently
from flightstar.operators.dedup import keep_first
from flightstar.operators.joins import join_lookup
from flightstar.schemas import STAR_SCHEMAS
from flightstar.sinks.partitioned import into_partitions
from flightstar.sinks.star_files import (
    LABEL_SCOPE,
    WRITE_OPTIONS,
    count_fields,
    build_empty_file_lines,
    get_latest_snapshot_per_label,
    get_labelled_rows,
    read_star_files,
)
from flightstar.star.model import Star
from flightstar.storage import (
    commit,
    iter_committed_numbers,
    materialize,
    next_folder_number,
    read_partition_folders,
    write_table,
)

VISIBLE_VERSION_SCHEMA = {"snapshot": "string", "version": "int", "attempt": "int"}


@dataclass(frozen=True)
class PublishAttempt:
    """A publish attempt in progress: its number and the labels it writes, each with its latest snapshot."""

    number: int
    labels: DataFrame


@dataclass(frozen=True)
class VersionedStarFolder:
    """A folder of versioned star schema tables. Supports one writer at a time and any number of concurrent readers."""

    spark: SparkSession
    root: str

    def outdated(self, snapshots: DataFrame, version: int) -> DataFrame:
        """Return the latest snapshot of each label that is not yet committed at `version` or higher."""
        return get_latest_snapshot_per_label(snapshots).join(
            self.visible().filter(F.col("version") >= version), "snapshot", "left_anti"
        )

    def publish(self, star: Star, snapshots: DataFrame, version: int) -> None:
        """Write a version of the given snapshots alongside the existing data, then commit it atomically."""
        attempt = self.begin(snapshots, version)
        empty_file_lines = build_empty_file_lines(
            star, attempt.labels, "csv"
        ).withColumn("attempt", F.lit(attempt.number))
        writes = [partial(self.write, attempt, star, name) for name in STAR_SCHEMAS]
        writes.append(
            partial(
                into_partitions(empty_file_lines, "table", "attempt", "snapshot").text,
                self.root,
            )
        )
        run_concurrently(self.spark, *writes)
        commit(self.spark, self._record(attempt.number))

    def begin(self, snapshots: DataFrame, version: int) -> PublishAttempt:
        """Allocate a number unused by any earlier attempt, committed or not, and write the attempt's manifest."""
        attempt_number = next_folder_number(
            self.spark, f"{self.root}/attempts", "attempt"
        )
        labels = get_latest_snapshot_per_label(snapshots).withColumn(
            "version", F.lit(version).cast("int")
        )
        return PublishAttempt(
            attempt_number, write_table(labels, self._record(attempt_number))
        )

    def write(self, attempt: PublishAttempt, star: Star, name: str) -> None:
        """Write one table of an attempt."""
        rows = get_labelled_rows(star, attempt.labels, name)
        writer = into_partitions(
            rows, "snapshot", order="place", gathered=name in star.gathered
        )
        writer.options(**WRITE_OPTIONS["csv"]).csv(
            f"{self.root}/table={name}/attempt={attempt.number}"
        )

    def visible(self) -> DataFrame:
        """Return each committed label with the `version` and `attempt` visible to readers."""
        path = f"{self.root}/attempts"
        folders = (
            f"attempt={number}"
            for number in iter_committed_numbers(self.spark, path, "attempt")
        )
        return keep_first(
            read_partition_folders(self.spark, path, folders, VISIBLE_VERSION_SCHEMA),
            ["snapshot"],
            "version DESC, attempt DESC",
        )

    def read(self) -> tuple[Star, DataFrame]:
        """Return a point-in-time view of the five tables and their `visible` labels, unaffected by later commits."""
        labels = materialize(self.visible())
        attempt_numbers = [
            number for (number,) in labels.select("attempt").distinct().collect()
        ]

        def read_table(name: str) -> DataFrame:
            table_path = f"{self.root}/table={name}"
            rows = read_star_files(
                self.spark,
                name,
                table_path,
                [f"{table_path}/attempt={number}" for number in attempt_numbers],
            )
            return (
                join_lookup(rows, labels, ["snapshot", "attempt"], "left_semi").drop(
                    "attempt"
                )
                if attempt_numbers
                else rows
            )

        return (
            Star(for_each_table(self.spark, STAR_SCHEMAS, read_table), LABEL_SCOPE),
            labels,
        )

    def inventory(self) -> DataFrame:
        """Count the data rows and empty fields currently visible to readers for each label and table."""
        return count_fields(*self.read()).select(
            "snapshot", "table_name", "version", "row_count", "empty_fields"
        )

    def _record(self, attempt_number: int) -> str:
        return f"{self.root}/attempts/attempt={attempt_number}"
