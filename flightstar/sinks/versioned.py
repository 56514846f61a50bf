"""A versioned Parquet table in which every update writes a complete new version."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from flightstar.schemas import Schema
from flightstar.storage import iter_committed_numbers, read_or_empty, write_committed


@dataclass(frozen=True)
class VersionedTable:
    """A table rewritten in full on each update. Suits dimensions, which are relatively small and change widely per load.

    Versions are committed atomically, so a failed load leaves the table unchanged. Earlier versions are retained.
    """

    spark: SparkSession
    path: str
    columns: Schema

    def version(self) -> int:
        """Return the current version number, or 0 if no version has been committed."""
        return next(iter_committed_numbers(self.spark, self.path, "version"), 0)

    def read(self) -> DataFrame:
        """Read the current version. The result is unaffected by later writes."""
        return read_or_empty(
            self.spark, f"{self.path}/version={self.version()}", self.columns
        )

    def write(self, rows: DataFrame) -> None:
        """Write and commit the rows as the new current version."""
        write_committed(rows.selectExpr(*self.columns), self.path, "version")
