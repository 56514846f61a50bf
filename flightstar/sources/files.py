"""Landed JSON and CSV files, read from a folder or from tables of raw lines and routed to input tables by path:

    feed/<label>/<aircraft type>.jsonl      becomes flight_feed
    details/<label>/answers.jsonl           becomes flight_details
    airlines.csv, airports.csv              become the two lookups
    zones.json                              becomes zone_tree
    transformed_data/<label>/<table>.csv    become the five published tables

Any other path, such as that of an incomplete upload, is ignored.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from typing import Protocol

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from flightstar.functions.times import parse_snapshot_label
from flightstar.operators.joins import join_lookup
from flightstar.operators.ordered import with_sort_position
from flightstar.operators.sets import union_all
from flightstar.schemas import PUBLISHED_TABLES
from flightstar.sources.feed_files import DETAIL_FILE_PATTERN, FEED_FILE_PATTERN
from flightstar.sources.tables import read_table
from flightstar.storage import get_path_depth, materialize

ZONE_FILE = "zones.json"

SNAPSHOT_FILE_PATTERNS = {
    "flight_feed": FEED_FILE_PATTERN,
    "flight_details": DETAIL_FILE_PATTERN,
}
LOOKUP_FILES = {"airline_lookup": "airlines.csv", "airport_lookup": "airports.csv"}


class Inbox(Protocol):
    """A landing zone where files arrive atomically and are never modified."""

    def new_lines(self, known_files: DataFrame) -> DataFrame:
        """Return `table_name`, `file_path`, `line_seq` and `line_text` for files whose path is not in `known_files`.

        `line_seq` increases within a file, and each file's minimum gives its arrival order within its table. A zone
        file is read as a single line.
        """


@dataclass(frozen=True)
class FolderInbox:
    """An inbox backed by a folder, using modification time as arrival order. Known files are not opened."""

    spark: SparkSession
    folder: str

    def new_lines(self, known_files: DataFrame) -> DataFrame:
        """See `Inbox`."""
        all_files = self._located(self._walk().format("binaryFile").load(self.folder))
        new_files = all_files.filter("table_name IS NOT NULL").join(
            known_files, "file_path", "left_anti"
        )
        is_new_file = F.col("_metadata.file_path").isin(
            [row.uri for row in new_files.select("uri").collect()]
        )
        is_zone_file = F.col("_metadata.file_name") == ZONE_FILE
        lines = union_all(
            self._located(
                self._walk()
                .text(self.folder, wholetext=whole_text)
                .filter(is_new_file & (is_zone_file == whole_text))
            )
            for whole_text in (False, True)
        )
        ordered = with_sort_position(
            lines.drop("uri"),
            ["landed", "file_path", "split_start", "within_split"],
            "line_seq",
        )
        return ordered.selectExpr(
            "table_name", "file_path", "line_seq", "value AS line_text"
        )

    def _walk(self) -> DataFrameReader:
        # List recursively because snapshot labels contain a colon, which breaks Hadoop glob matching.
        return self.spark.read.option("recursiveFileLookup", "true")

    def _located(self, df: DataFrame) -> DataFrame:
        prefix_pattern = (
            rf"\A[^/]*(//[^/]*)?/([^/]+/){{{get_path_depth(self.spark, self.folder)}}}"
        )
        return df.selectExpr(
            "*",
            "_metadata.file_path AS uri",
            f"url_decode(replace(regexp_replace(_metadata.file_path, r'{prefix_pattern}', ''), '+', '%2B')) AS file_path",
            "_metadata.file_modification_time AS landed",
            "_metadata.file_block_start AS split_start",
            "monotonically_increasing_id() AS within_split",
        ).withColumn("table_name", infer_table_name())


@dataclass(frozen=True)
class LineInbox:
    """An inbox backed by a DataFrame of `table_name`, `file_path`, `line_seq` and `line_text`."""

    lines: DataFrame

    @classmethod
    def collected(cls, spark: SparkSession, data_dir: str) -> LineInbox:
        """Create an inbox from the feed and detail files in `inbox_lines`."""
        return cls(
            _filter_lines_by_table(
                read_table(spark, data_dir, "inbox_lines"), *SNAPSHOT_FILE_PATTERNS
            )
        )

    @classmethod
    def everything(cls, spark: SparkSession, data_dir: str) -> LineInbox:
        """Create an inbox from the `collected` files plus those in `lookup_lines`, `export_lines` and `zone_file`."""
        lookups = read_table(spark, data_dir, "lookup_lines").withColumnRenamed(
            "file_name", "file_path"
        )
        zones = read_table(spark, data_dir, "zone_file").selectExpr(
            "'zone_tree' AS table_name",
            "file_name AS file_path",
            "file_text AS line_text",
        )
        sources = (
            cls.collected(spark, data_dir).lines,
            _filter_lines_by_table(lookups, *LOOKUP_FILES),
            _filter_lines_by_table(
                read_table(spark, data_dir, "export_lines"), *PUBLISHED_TABLES
            ),
            with_sort_position(zones, ["file_path"], "line_seq"),
        )
        return cls(union_all(sources))

    def new_lines(self, known_files: DataFrame) -> DataFrame:
        """See `Inbox`."""
        return join_lookup(
            self.lines, known_files.select("file_path"), ["file_path"], "left_anti"
        )


def infer_table_name() -> Column:
    """Return the name of the input table that `file_path` maps to, or null if none matches."""
    path = F.col("file_path")
    conditions = {
        **{
            name: parse_snapshot_label(F.regexp_extract(path, pattern, 1)).isNotNull()
            for name, pattern in SNAPSHOT_FILE_PATTERNS.items()
        },
        **{name: path == file_name for name, file_name in LOOKUP_FILES.items()},
        **{
            name: path.rlike(rf"\Atransformed_data/[^/]+/{table}\.csv\z")
            for name, table in PUBLISHED_TABLES.items()
        },
    }
    return reduce(
        lambda acc, name: acc.when(conditions[name], name),
        conditions,
        F.when(path == ZONE_FILE, "zone_tree"),
    )


def _filter_lines_by_table(lines: DataFrame, *table_names: str) -> DataFrame:
    """Keep lines from files that map to the given tables. Paths are matched once per file rather than per line."""
    # Materialize before filtering, or predicate pushdown would evaluate the filter on every line.
    files = materialize(
        lines.select("file_path")
        .distinct()
        .withColumn("table_name", infer_table_name())
    )
    matching_files = files.filter(F.col("table_name").isin(*table_names))
    return join_lookup(lines, matching_files, ["file_path"], "inner").select(
        *lines.columns, "table_name"
    )
