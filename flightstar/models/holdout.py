"""Time-based train/test split shared by all predictive models: train on earlier dates, hold out the latest."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from flightstar.functions.times import utc_literal
from flightstar.sources.tables import read_table


def is_on_latest_date(spark: SparkSession, data_dir: str) -> Column:
    """Return a predicate matching rows whose snapshot is on the latest date in the stored feed."""
    latest_ts = (
        read_table(spark, data_dir, "flight_feed").agg(F.max("snapshot_ts")).first()[0]
    )
    return (
        F.col("snapshot_ts") >= utc_literal(latest_ts.date())
        if latest_ts
        else F.lit(False)
    )
