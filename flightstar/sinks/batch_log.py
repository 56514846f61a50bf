"""Parquet tables to which a stream appends only the changes from each micro-batch.

    <path>/part=<value>/write=<batch>-<kind>-<token>/    a batch's rows for one date or bucket
    <path>/_commits/batch=<batch>/token=<token>          commit marker identifying the batch's successful attempt

A batch becomes visible when its empty marker file is written, so commits don't rely on folder renames and output from
failed attempts is never read. Reading a subset of partitions lists only those partitions.
"""

from __future__ import annotations

import sys
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightstar.operators.dedup import keep_first
from flightstar.schemas import Schema
from flightstar.sinks.partitioned import into_partitions
from flightstar.storage import (
    COMPACT_CODEC,
    list_folder_numbers,
    mark,
    list_partition_values,
    read_partition_folders,
)

SNAPSHOT_DATE_SQL = "CAST(snapshot_ts AS DATE)"

ALL_BATCHES = range(sys.maxsize)

# A batch that spans at most this many partitions produces few enough files to skip the shuffle.
SMALL_PARTITION_COUNT = 4

# Compaction interval in batches. A keyed table fully rewrites the partitions that batch touches; readers start there.
COMPACT_EVERY = 32


@dataclass(frozen=True)
class BatchLog:
    """An append-only table. `partition_sql` computes each row's partition value, a date or bucket."""

    spark: SparkSession
    path: str
    columns: Schema
    partition_sql: str = SNAPSHOT_DATE_SQL

    def append(
        self,
        batch_id: int,
        rows: DataFrame,
        partitions: Sequence[str] = (),
        whole: bool = False,
    ) -> None:
        """Append a micro-batch idempotently. If `whole` is set, the rows supersede all earlier rows in their partitions.

        Pass the `partitions` that the rows belong to in order to skip the shuffle when there are only a few.
        """
        if self.has_batch(batch_id):
            return
        token = uuid.uuid4().hex
        write_id_sql = f"'{batch_id}-{'whole' if whole else 'more'}-{token}' AS write"
        output_rows = rows.selectExpr(
            *self.columns, f"{batch_id}L AS batch", self._part(), write_id_sql
        )
        writer = into_partitions(
            output_rows,
            "part",
            "write",
            gathered=0 < len(partitions) <= SMALL_PARTITION_COUNT,
        )
        writer.parquet(self.path, compression=COMPACT_CODEC)
        mark(self.spark, f"{self._commit(batch_id)}/token={token}")

    def has_batch(self, batch_id: int) -> bool:
        """Return whether a micro-batch has been committed."""
        return bool(self._tokens(batch_id))

    def last_batch(self) -> int:
        """Return the ID of the latest committed micro-batch, or -1 if there is none."""
        batch_ids = reversed(
            list_folder_numbers(self.spark, f"{self.path}/_commits", "batch")
        )
        return next(filter(self.has_batch, batch_ids), -1)

    def partitions(self) -> list[str]:
        """List the stored partition values."""
        return list_partition_values(self.spark, self.path, "part")

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the distinct partition values of `rows`."""
        return [row.part for row in rows.selectExpr(self._part()).distinct().collect()]

    def read(
        self, partitions: Sequence[str] | None = None, batches: range = ALL_BATCHES
    ) -> DataFrame:
        """Read committed rows, optionally limited to the given partitions and batches."""
        return self.read_with_batch(partitions, batches).drop("batch")

    def read_with_batch(
        self, partitions: Sequence[str] | None = None, batches: range = ALL_BATCHES
    ) -> DataFrame:
        """Like `read`, but include each row's batch ID in the `batch` column."""
        selected_partitions = self.partitions() if partitions is None else partitions
        folders = (
            folder
            for partition in selected_partitions
            for folder in self._folders(partition, batches)
        )
        return read_partition_folders(
            self.spark, self.path, folders, {**self.columns, "batch": "bigint"}
        )

    def _folders(self, partition: str, batches: range) -> Iterator[str]:
        writes = (
            name.split("-")
            for name in list_partition_values(
                self.spark, f"{self.path}/part={partition}", "write"
            )
        )
        for batch_id, kind, token in sorted(
            ((int(number), *rest) for number, *rest in writes), reverse=True
        ):
            if batch_id in batches and token in self._tokens(batch_id):
                yield f"part={partition}/write={batch_id}-{kind}-{token}"
                if kind == "whole":
                    return

    def _tokens(self, batch_id: int) -> list[str]:
        return list_partition_values(self.spark, self._commit(batch_id), "token")

    def _commit(self, batch_id: int) -> str:
        return f"{self.path}/_commits/batch={batch_id}"

    def _part(self) -> str:
        return f"CAST({self.partition_sql} AS STRING) AS part"


class KeyedTable:
    """A table with one row per key, stored as a changelog. The key must determine the partition.

    Reads deduplicate by key, keeping the first row by `order_sql`: by default, the most recently written one.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Schema,
        key: Sequence[str],
        partition_sql: str = SNAPSHOT_DATE_SQL,
        order_sql: str = "batch DESC, deleted",
    ) -> None:
        self.columns = list(columns)
        self.key = key
        self.order_sql = order_sql
        self.log = BatchLog(
            spark, path, {**columns, "deleted": "boolean"}, partition_sql
        )

    def read(self, partitions: Sequence[str] | None = None) -> DataFrame:
        """Read the current rows, optionally limited to the given partitions."""
        return self._current(self.log.read_with_batch(partitions)).select(*self.columns)

    def upsert(self, batch_id: int, rows: DataFrame) -> None:
        """Upsert rows by key, unless the micro-batch has already been applied."""
        self._apply(batch_id, self._flagged(rows, deleted=False))

    def replace(self, batch_id: int, old: DataFrame, new: DataFrame) -> None:
        """Replace the `old` rows with the `new` rows. Rows present in both are not rewritten."""
        combined = self._flagged(old, deleted=True).unionByName(
            self._flagged(new, deleted=False)
        )
        row_counts = combined.groupBy(*self.columns).agg(
            F.expr("every(deleted) AS deleted"), F.expr("count(*) AS sides")
        )
        self._apply(batch_id, row_counts.filter("sides = 1").drop("sides"))

    def _apply(self, batch_id: int, changes: DataFrame) -> None:
        if (batch_id + 1) % COMPACT_EVERY:
            self.log.append(batch_id, changes)
            return
        existing = self.log.read_with_batch(self.log.partitions_of(changes))
        merged = keep_first(
            existing.unionByName(changes.withColumn("batch", F.lit(batch_id))),
            self.key,
            self.order_sql,
        )
        # Keep this batch's tombstones so that a folder is still written for a partition whose rows were all deleted.
        self.log.append(
            batch_id, merged.filter(f"NOT deleted OR batch = {batch_id}"), whole=True
        )

    def _current(self, changes: DataFrame) -> DataFrame:
        return keep_first(changes, self.key, self.order_sql).filter("NOT deleted")

    def _flagged(self, rows: DataFrame, deleted: bool) -> DataFrame:
        return rows.select(*self.columns, F.lit(deleted).alias("deleted"))
