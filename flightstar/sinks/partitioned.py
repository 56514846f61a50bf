"""Writers for Hive-style partitioned tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter


def into_partitions(
    rows: DataFrame, *columns: str, order: str | None = None, gathered: bool = False
) -> DataFrameWriter:
    """Return an append-mode writer that writes one file per small partition and splits large ones across tasks.

    `order` names a column to sort each file by; it is dropped before writing. Set `gathered` to skip the shuffle when
    the rows are already sufficiently clustered by the partition columns.
    """
    balanced = rows if gathered else rows.hint("rebalance", *columns)
    if order:
        balanced = balanced.sortWithinPartitions(*columns, order).drop(order)
    return balanced.write.partitionBy(*columns).mode("append")


def partition_overwrite_writer(
    rows: DataFrame, *columns: str, order: str | None = None, gathered: bool = False
) -> DataFrameWriter:
    """Like `into_partitions`, but with dynamic partition overwrite: only partitions that receive rows are replaced."""
    writer = into_partitions(rows, *columns, order=order, gathered=gathered)
    return writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
