"""Column expressions for text, time, geography and parsing, using only Spark's built-in functions."""

from __future__ import annotations

from pyspark.sql import Column

ColumnOrName = Column | str
