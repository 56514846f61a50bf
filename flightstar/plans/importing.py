"""Append landed files to the input tables of a data directory, importing each file exactly once.

    <data_dir>/<table>.parquet/[snapshot_ts=<time>/]cycle=<n>/   typed rows
    <data_dir>/quarantine/lines/cycle=<n>/                       rejected lines, with their source path and raw text
    <data_dir>/imports/cycle=<n>/                                each cycle's file manifest

A cycle first commits its manifest, which fixes the sequence number of every line, and writes its `_DONE` marker last.
An interrupted cycle is replayed from its manifest before any new file is imported, and overwrites its own partitions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightstar.concurrency import for_each_table
from flightstar.operators.joins import join_lookup
from flightstar.operators.ordered import (
    RunningAggregate,
    with_dense_ids,
    with_running_aggregates,
)
from flightstar.operators.sets import union_all
from flightstar.plans.late_feed import union_late_records
from flightstar.plans.runs import publish_feed
from flightstar.plans.tasks import get_csv_target
from flightstar.schemas import (
    AIRLINE_LOOKUP_SCHEMA,
    AIRPORT_LOOKUP_SCHEMA,
    INPUT_SCHEMAS,
    PUBLISHED_TABLES,
    STAR_SCHEMAS,
)
from flightstar.sinks.partitioned import partition_overwrite_writer
from flightstar.sources.feed_files import parse_detail_lines, parse_feed_lines
from flightstar.sources.files import (
    LOOKUP_FILES,
    SNAPSHOT_FILE_PATTERNS,
    FolderInbox,
    Inbox,
    LineInbox,
)
from flightstar.sources.lookups import Lookups, parse_lookup_lines
from flightstar.sources.zones import flatten_zone_tree, parse_zone_files
from flightstar.star.flights import build_snapshot_filter, get_snapshots
from flightstar.storage import (
    iter_committed_numbers,
    exists,
    make_folder,
    mark,
    materialize,
    new_folder_path,
    read_partition_folders,
    read_or_empty,
    scratch_scope,
    write_committed,
    write_table,
)

IMPORTED_TABLES = (
    *SNAPSHOT_FILE_PATTERNS,
    *LOOKUP_FILES,
    *PUBLISHED_TABLES,
    "zone_tree",
)
SEQUENCE_COLUMNS = {
    "flight_feed": "ingest_seq",
    "flight_details": "detail_seq",
    **dict.fromkeys(LOOKUP_FILES, "lookup_seq"),
}

PARSERS = {
    "flight_feed": parse_feed_lines,
    "flight_details": parse_detail_lines,
    "airline_lookup": partial(parse_lookup_lines, columns=AIRLINE_LOOKUP_SCHEMA),
    "airport_lookup": partial(parse_lookup_lines, columns=AIRPORT_LOOKUP_SCHEMA),
    "zone_tree": parse_zone_files,
    **{
        name: partial(parse_lookup_lines, columns=STAR_SCHEMAS[table])
        for name, table in PUBLISHED_TABLES.items()
    },
}

FILE_SCHEMA = {"table_name": "string", "file_path": "string"}
# A file's lines are numbered consecutively starting at `first_seq`.
IMPORTED_FILE_SCHEMA = {
    **FILE_SCHEMA,
    "first_seq": "bigint",
    "lines": "bigint",
    "cycle": "int",
}
QUARANTINE_SCHEMA = {
    **FILE_SCHEMA,
    "line_no": "bigint",
    "status": "string",
    "line_text": "string",
}
REPORT_COLUMNS = (
    *FILE_SCHEMA,
    "line_no",
    "status",
    "snapshot_ts",
    "latitude",
    "longitude",
)

FILE_LABEL_SQL = "split_part(file_path, '/', 2)"
# For most tables, the source file path can be derived from the row. The rest use one partition per source file.
SOURCE_FILE_SQL = {
    "flight_feed": "concat('feed/', left(string(snapshot_ts), 16), '/', aircraft_type, '.jsonl')",
    "flight_details": "concat('details/', left(string(snapshot_ts), 16), '/answers.jsonl')",
    **{
        name: f"concat('transformed_data/', folder, '/{table}.csv')"
        for name, table in PUBLISHED_TABLES.items()
    },
}
FOLDER_PER_FILE_TABLES = (*LOOKUP_FILES, "zone_tree")


@dataclass(frozen=True)
class Importer:
    """Imports files into a data directory's input tables. Only one job may import into a directory at a time."""

    spark: SparkSession
    data_dir: str

    def run_cycle(
        self, inbox: Inbox, publish: Callable[[list[str]], None] = lambda labels: None
    ) -> None:
        """Import an inbox's new files, call `publish` with the labels that gained rows, then mark the cycle done."""
        for name in IMPORTED_TABLES:
            if not exists(self.spark, self._table(name)):
                make_folder(self.spark, self._table(name))
        with scratch_scope(self.spark):
            last_cycle = next(
                iter_committed_numbers(self.spark, self._imports(), "cycle"), None
            )
            if last_cycle and not exists(
                self.spark, f"{self._imports()}/cycle={last_cycle}/_DONE"
            ):
                self._complete(
                    last_cycle,
                    inbox.new_lines(self.files().filter(f"cycle <> {last_cycle}")),
                    publish,
                )

            imported_files = self.files()
            lines = materialize(inbox.new_lines(imported_files))
            if not lines.isEmpty():
                self._complete(self._plan(lines, imported_files), lines, publish)

    def files(self) -> DataFrame:
        """Return the files listed in all committed manifests."""
        cycle_dirs = (
            f"cycle={cycle}"
            for cycle in iter_committed_numbers(self.spark, self._imports(), "cycle")
        )
        return read_partition_folders(
            self.spark, self._imports(), cycle_dirs, IMPORTED_FILE_SCHEMA
        )

    def read_snapshots(self, name: str, labels: list[str]) -> DataFrame:
        """Read the feed or detail rows of the given snapshots without listing or scanning other partitions."""
        partition_dirs = (
            f"snapshot_ts={label}:00".replace(":", "%3A") for label in labels
        )
        existing_dirs = (
            folder
            for folder in partition_dirs
            if exists(self.spark, f"{self._table(name)}/{folder}")
        )
        return read_partition_folders(
            self.spark, self._table(name), existing_dirs, INPUT_SCHEMAS[name]
        )

    def report(self) -> DataFrame:
        """Return the import status of every non-header, non-empty line, read back from the tables and quarantine.

        Stored lines include their snapshot and coordinates where available, with other values concatenated as `content`.
        """
        manifest = materialize(self.files())
        stored_lines = for_each_table(
            self.spark, IMPORTED_TABLES, lambda name: self._stored_lines(name, manifest)
        )
        rejected_lines = read_or_empty(
            self.spark, f"{self.data_dir}/quarantine/lines", QUARANTINE_SCHEMA
        ).drop("line_text", "cycle")
        return union_all([*stored_lines.values(), rejected_lines])

    def _plan(self, lines: DataFrame, imported_files: DataFrame) -> int:
        new_files = lines.groupBy("table_name", "file_path").agg(
            F.expr("min(line_seq) landed"), F.expr("count(*) lines")
        )
        new_files = materialize(new_files)
        for (name,) in (
            new_files.select("table_name")
            .subtract(imported_files.select("table_name"))
            .collect()
        ):
            if read_or_empty(
                self.spark, self._table(name), INPUT_SCHEMAS[name]
            ).inputFiles():
                raise ValueError(
                    f"{self._table(name)} was not made by importing, so nothing can be appended to it"
                )
        file_offsets = with_running_aggregates(
            new_files,
            "landed",
            tiers=["table_name"],
            before=RunningAggregate("sum", "lines"),
        )
        next_seq = imported_files.agg(F.expr("max(first_seq + lines)")).first()[0] or 0
        manifest = file_offsets.selectExpr(
            "table_name", "file_path", f"before + {next_seq} AS first_seq", "lines"
        )
        write_committed(manifest, self._imports(), "cycle")
        return next(iter_committed_numbers(self.spark, self._imports(), "cycle"))

    def _complete(
        self, cycle: int, lines: DataFrame, publish: Callable[[list[str]], None]
    ) -> None:
        manifest = read_partition_folders(
            self.spark, self._imports(), [f"cycle={cycle}"], IMPORTED_FILE_SCHEMA
        )
        file_offsets = manifest.select("file_path", "first_seq")
        indexed_lines = with_dense_ids(
            join_lookup(lines, file_offsets, ["file_path"], "inner"),
            "line_seq",
            ["file_path"],
            name="place",
        )
        sequenced_lines = materialize(
            indexed_lines.selectExpr(
                "table_name", "file_path", "first_seq + place line_seq", "line_text"
            )
        )
        expected_counts = dict(manifest.groupBy("table_name").sum("lines").collect())
        if sequenced_lines.count() != sum(expected_counts.values()):
            raise OSError(
                f"Files of the unfinished import {cycle} have changed or gone"
            )

        def import_table(name: str) -> DataFrame:
            parsed_lines = PARSERS[name](
                sequenced_lines.filter(F.col("table_name") == name).drop("table_name")
            )
            enriched_lines = materialize(
                join_lookup(parsed_lines, file_offsets, ["file_path"]).withColumns(
                    _metadata_columns(name, cycle)
                )
            )
            partition_keys = _partition_columns(name)
            valid_rows = enriched_lines.filter("status = 'ok'").select(
                *dict.fromkeys([*INPUT_SCHEMAS[name], *partition_keys])
            )
            partition_overwrite_writer(valid_rows, *partition_keys).parquet(
                self._table(name)
            )
            return enriched_lines.select(*QUARANTINE_SCHEMA)

        line_statuses = union_all(
            for_each_table(self.spark, expected_counts, import_table).values()
        )
        write_table(
            line_statuses.filter("status <> 'ok'"),
            f"{self.data_dir}/quarantine/lines/cycle={cycle}",
        )
        new_snapshot_lines = line_statuses.filter(
            F.col("table_name").isin(*SNAPSHOT_FILE_PATTERNS)
            & (F.col("status") == "ok")
        )
        publish(
            [
                label
                for (label,) in new_snapshot_lines.selectExpr(FILE_LABEL_SQL)
                .distinct()
                .collect()
            ]
        )
        mark(self.spark, f"{self._imports()}/cycle={cycle}/_DONE")

    def _stored_lines(self, name: str, manifest: DataFrame) -> DataFrame:
        schema = {
            **INPUT_SCHEMAS[name],
            **({"first_seq": "bigint"} if name in FOLDER_PER_FILE_TABLES else {}),
        }
        df = read_or_empty(self.spark, self._table(name), schema).select(*schema)
        file_offsets = manifest.select("file_path", "first_seq")
        if name in FOLDER_PER_FILE_TABLES:
            df = join_lookup(df, file_offsets, ["first_seq"])
        else:
            df = join_lookup(
                df.withColumn("file_path", F.expr(SOURCE_FILE_SQL[name])),
                file_offsets,
                ["file_path"],
            )
        if name in SEQUENCE_COLUMNS:
            df = df.withColumn(
                "line_no", F.expr(f"{SEQUENCE_COLUMNS[name]} - first_seq + 1")
            ).drop(SEQUENCE_COLUMNS[name])
        if name == "zone_tree":
            zones = flatten_zone_tree(df, "file_path")
            df = zones.selectExpr(
                "file_path", "north AS latitude", "west AS longitude", "zone_path"
            )

        df = df.withColumnsRenamed(
            {"airport_latitude": "latitude", "airport_longitude": "longitude"}
        )
        df = df.drop("first_seq").withColumns(
            {"table_name": F.lit(name), "status": F.lit("ok")}
        )
        content_values = F.array(
            *(
                F.col(column).cast("string")
                for column in df.columns
                if column not in REPORT_COLUMNS
            )
        )
        output_columns = (column for column in REPORT_COLUMNS if column in df.columns)
        return df.select(
            *output_columns, F.array_join(content_values, "|", "").alias("content")
        )

    def _table(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    def _imports(self) -> str:
        return f"{self.data_dir}/imports"


def run_publish_cycle(
    importer: Importer, inbox: Inbox, output_dir: str, lookup_dir: str | None = None
) -> None:
    """Import an inbox's new files and republish every snapshot that received new feed or detail rows."""
    spark = importer.spark

    def publish(labels: list[str]) -> None:
        feed, details = (
            importer.read_snapshots(name, labels) for name in SNAPSHOT_FILE_PATTERNS
        )
        if not feed.isEmpty():
            affected_snapshots = materialize(get_snapshots(feed))
            feed = union_late_records(
                feed, output_dir, build_snapshot_filter(affected_snapshots)
            )
            lookups = Lookups.read(spark, lookup_dir or importer.data_dir, output_dir)
            publish_feed(
                feed,
                details,
                lookups,
                get_csv_target(spark, output_dir),
                snapshots=affected_snapshots,
            )

    importer.run_cycle(inbox, publish)


def ingest_and_publish(
    spark: SparkSession,
    landing_dir: str,
    data_dir: str,
    output_dir: str,
    lookup_dir: str | None = None,
) -> DataFrame:
    """Run one incremental cycle: import newly landed files and publish the affected snapshots.

    There is no lateness cutoff, details may arrive before or after their flights, and a cycle without new files is a
    no-op. Lookups are read from `lookup_dir`, which defaults to `data_dir`. Returns the manifest of all imported files.
    """
    importer = Importer(spark, data_dir)
    run_publish_cycle(importer, FolderInbox(spark, landing_dir), output_dir, lookup_dir)
    return importer.files()


def import_files(spark: SparkSession, source_dir: str, data_dir: str) -> DataFrame:
    """Append new JSON and CSV files to the input tables, and report the status of every line processed so far."""
    importer = Importer(spark, data_dir)
    importer.run_cycle(FolderInbox(spark, source_dir))
    return importer.report()


def import_line_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Like `import_files`, but read files stored as raw line tables in `data_dir`. The output is a data directory."""
    importer = Importer(spark, output_dir or new_folder_path(spark, "imported"))
    importer.run_cycle(LineInbox.everything(spark, data_dir))
    return importer.report()


def _metadata_columns(name: str, cycle: int) -> dict[str, Column]:
    """Return the metadata columns needed to store or quarantine a parsed line."""
    column_exprs = {
        "table_name": f"'{name}'",
        "cycle": str(cycle),
        "folder": FILE_LABEL_SQL,
        "line_no": (
            "bigint(NULL)" if name == "zone_tree" else "line_seq - first_seq + 1"
        ),
        "line_text": "if(status = 'ok', NULL, line_text)",
        SEQUENCE_COLUMNS.get(name, "line_seq"): "line_seq",
    }
    return {column: F.expr(expr) for column, expr in column_exprs.items()}


def _partition_columns(name: str) -> list[str]:
    if name in FOLDER_PER_FILE_TABLES:
        return ["first_seq"]
    return ["snapshot_ts", "cycle"] if name in SNAPSHOT_FILE_PATTERNS else ["cycle"]
