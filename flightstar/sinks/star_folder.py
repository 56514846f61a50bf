"""Star schema tables published at predictable paths that any tool can read:

    <root>/table=<name>/snapshot=<label>/          CSV or JSON Lines; JSON for the fact and aircraft tables is gzipped
    <root>/loads/load=<n>/                         manifest of the snapshots in each load
    <root>/compacted/<name>/run=<n>/date=<date>/   Parquet that supersedes the small files of completed days
    <root>/compacted/labels/run=<n>/               manifest of the snapshots, and their loads, in each compaction run

The five table writes are not atomic, so each load first writes a manifest of its snapshots and commits that manifest
last. A snapshot is finished once the latest load that includes it is committed. Republishing a snapshot overwrites
only its own files. Use `VersionedStarFolder` instead if readers must never see a load in progress.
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
from flightstar.sinks.partitioned import into_partitions, partition_overwrite_writer
from flightstar.sinks.star_files import (
    LABEL_SCOPE,
    WRITE_OPTIONS,
    FileFormat,
    count_fields,
    build_empty_file_lines,
    get_latest_snapshot_per_label,
    get_labelled_rows,
    read_star_files,
)
from flightstar.star.model import LARGE_TABLES, Star
from flightstar.storage import (
    COMPACT_CODEC,
    commit,
    iter_committed_numbers,
    exists,
    list_folder_numbers,
    is_committed,
    materialize,
    next_folder_number,
    read_partition_folders,
    read_or_empty,
    write_table,
)

LOAD_RECORD_SCHEMA = {
    "snapshot": "string",
    "snapshot_ts": "timestamp_ntz",
    "load": "bigint",
}
COMPACTED_LABEL_SCHEMA = {"snapshot": "string", "load": "bigint", "run": "bigint"}

LABEL_DATE_SQL = "substr(snapshot, 1, 10)"


@dataclass(frozen=True)
class PendingLoad:
    """A load in progress: its manifest path and the labels it publishes, each with its latest snapshot."""

    record: str
    labels: DataFrame


@dataclass(frozen=True)
class StarFolder:
    """A folder of published star schema tables. Supports only one writer at a time."""

    spark: SparkSession
    root: str
    file_format: FileFormat = "csv"

    def publish(self, star: Star, snapshots: DataFrame) -> DataFrame:
        """Publish the five star schema tables for the given snapshots, and return the labels written."""
        load = self.begin(snapshots)
        empty_file_writer = partition_overwrite_writer(
            build_empty_file_lines(star, load.labels, self.file_format),
            "table",
            "snapshot",
        )
        writes = [partial(self.write, load, star, name) for name in STAR_SCHEMAS]
        run_concurrently(
            self.spark, *writes, partial(empty_file_writer.text, self.root)
        )
        commit(self.spark, load.record)
        return load.labels

    def begin(self, snapshots: DataFrame) -> PendingLoad:
        """Start a load by writing its manifest. Its snapshots are unfinished until the load is committed."""
        manifest_path = f"{self.root}/loads/load={next_folder_number(self.spark, f'{self.root}/loads', 'load')}"
        return PendingLoad(
            manifest_path,
            write_table(get_latest_snapshot_per_label(snapshots), manifest_path),
        )

    def write(self, load: PendingLoad, star: Star, name: str) -> None:
        """Write one table of a load."""
        rows = get_labelled_rows(star, load.labels, name)
        writer = partition_overwrite_writer(
            rows, "snapshot", order="place", gathered=name in star.gathered
        )
        if self.file_format == "json" and name in LARGE_TABLES:
            # Every line repeats the column names, which makes these files several times as large as their values.
            writer = writer.option("compression", "gzip")
        writer.format(self.file_format).options(**WRITE_OPTIONS[self.file_format]).save(
            self._table(name)
        )

    def labels(self) -> DataFrame:
        """Return each label with its latest `load`, that load's snapshot timestamp, and a `finished` flag."""
        loads_path = f"{self.root}/loads"
        load_ids = list_folder_numbers(self.spark, loads_path, "load")
        uncommitted_ids = [
            load_id
            for load_id in load_ids
            if not is_committed(self.spark, f"{loads_path}/load={load_id}")
        ]
        latest = keep_first(
            read_or_empty(self.spark, loads_path, LOAD_RECORD_SCHEMA),
            ["snapshot"],
            "load DESC",
        )
        return latest.withColumn("finished", ~F.col("load").isin(uncommitted_ids))

    def unfinished(self, snapshots: DataFrame) -> DataFrame:
        """Return each label's latest snapshot if it was never published or its latest load is uncommitted."""
        return get_latest_snapshot_per_label(snapshots).join(
            self.labels().filter("finished"), "snapshot_ts", "left_anti"
        )

    def read(self, label: str | None = None) -> Star:
        """Read the full history, or the text files of one label. IDs are scoped by the `snapshot` column.

        The `compacted` column indicates whether a row came from Parquet or text files. A snapshot republished after its
        day was compacted is read from its text files again.
        """
        runs = (
            []
            if label
            else list(
                iter_committed_numbers(self.spark, self._compacted("labels"), "run")
            )
        )
        if not runs:
            return Star(
                for_each_table(
                    self.spark, STAR_SCHEMAS, partial(self._read_text, label=label)
                ),
                LABEL_SCOPE,
            )
        labels = materialize(self._labels_with_run())
        uncompacted = labels.filter("run IS NULL")
        is_uncompacted_day = F.expr(LABEL_DATE_SQL).isin(
            [
                day
                for (day,) in uncompacted.selectExpr(LABEL_DATE_SQL)
                .distinct()
                .collect()
            ]
        )

        def read_table(name: str) -> DataFrame:
            text_rows = join_lookup(
                self._read_text(name).filter(is_uncompacted_day),
                uncompacted,
                ["snapshot"],
                "left_semi",
            )
            compacted_rows = join_lookup(
                self._read_compacted(name, runs),
                labels,
                ["snapshot", "run"],
                "left_semi",
            )
            return text_rows.unionByName(compacted_rows.drop("run"))

        return Star(for_each_table(self.spark, STAR_SCHEMAS, read_table), LABEL_SCOPE)

    def inventory(self, labels: DataFrame) -> DataFrame:
        """Count the data rows and empty fields in each table's files for the given labels."""
        return count_fields(self.read(), labels.select("snapshot"))

    def compact(self, before: str) -> None:
        """Compact each day before an ISO date into a few Parquet files, and commit if the counts match the source.

        A single commit switches readers over. Superseded text files are no longer read and may be expired by storage
        lifecycle rules. Days that are already compacted or have an unfinished load are skipped.
        """
        labels = (
            self._labels_with_run()
            .withColumn("day", F.expr(LABEL_DATE_SQL))
            .filter(F.col("day") < before)
        )
        needs_compaction_sql = "every(finished) OVER (PARTITION BY day) AND any(run IS NULL) OVER (PARTITION BY day)"
        labels = materialize(
            labels.withColumn("due", F.expr(needs_compaction_sql))
            .filter("due")
            .select("snapshot", "load", "day")
        )
        if not (days := [day for (day,) in labels.select("day").distinct().collect()]):
            return
        run = next_folder_number(self.spark, self._compacted("labels"), "run")
        write_table(labels, manifest_path := f"{self._compacted('labels')}/run={run}")
        source_tables = {
            name: rows.filter(F.expr(LABEL_DATE_SQL).isin(days))
            for name, rows in self.read().tables.items()
        }

        def compact_table(name: str) -> DataFrame:
            rows = source_tables[name].selectExpr(
                "snapshot",
                *STAR_SCHEMAS[name],
                f"{LABEL_DATE_SQL} AS date",
                "snapshot AS place",
            )
            writer = into_partitions(rows, "date", order="place")
            writer.parquet(
                f"{self._compacted(name)}/run={run}", compression=COMPACT_CODEC
            )
            return self._read_compacted(name, [run])

        compacted_tables = for_each_table(self.spark, STAR_SCHEMAS, compact_table)
        expected, actual = (
            count_fields(Star(tables, LABEL_SCOPE), labels)
            for tables in (source_tables, compacted_tables)
        )
        if mismatch := expected.subtract(actual).first():
            raise OSError(
                f"The compacted {mismatch.table_name} of {mismatch.snapshot} differs from the published one"
            )
        commit(self.spark, manifest_path)

    def _labels_with_run(self) -> DataFrame:
        """Return `labels` with the latest compaction `run` that covers each label's latest load, or null if none does."""
        path = self._compacted("labels")
        folders = (
            f"run={run}" for run in iter_committed_numbers(self.spark, path, "run")
        )
        compactions = read_partition_folders(
            self.spark, path, folders, COMPACTED_LABEL_SCHEMA
        ).groupBy("snapshot", "load")
        return self.labels().join(
            compactions.agg(F.expr("max(run) AS run")), ["snapshot", "load"], "left"
        )

    def _read_text(self, name: str, label: str | None = None) -> DataFrame:
        path = (
            f"{self._table(name)}/snapshot={label.replace(':', '%3A')}"
            if label
            else self._table(name)
        )
        paths = [path] if exists(self.spark, path) else []
        rows = read_star_files(
            self.spark, name, self._table(name), paths, self.file_format
        )
        return rows.selectExpr("*", "false AS compacted")

    def _read_compacted(self, name: str, runs: list[int]) -> DataFrame:
        schema = {**STAR_SCHEMAS[name], "snapshot": "string", "run": "bigint"}
        rows = read_or_empty(self.spark, self._compacted(name), schema).filter(
            F.col("run").isin(runs)
        )
        return rows.selectExpr(*schema, "true AS compacted")

    def _table(self, name: str) -> str:
        return f"{self.root}/table={name}"

    def _compacted(self, name: str) -> str:
        return f"{self.root}/compacted/{name}"
