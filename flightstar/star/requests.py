"""Per-request feed counts and limits. The collector makes one request per snapshot and aircraft type."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightstar.operators.joins import join_lookup
from flightstar.operators.ordered import (
    BLOCK_BITS,
    RunningAggregate,
    with_running_aggregates,
)
from flightstar.sources.tables import read_table
from flightstar.star.flights import FLEET_TYPES, is_in_fleet
from flightstar.storage import materialize

# Maximum number of flights that the tracking service returns per request.
REQUEST_CAP = 1500

REQUEST_KEY = ["snapshot_ts", "aircraft_type"]


def count_by_type(feed: DataFrame, fleet: Sequence[str] = FLEET_TYPES) -> DataFrame:
    """Count records per snapshot and fleet type, including zero counts and a total under the type 'ALL'."""
    conditions = {
        **{name: is_in_fleet([name]) for name in fleet},
        "ALL": is_in_fleet(fleet),
    }
    counts = feed.groupBy("snapshot_ts").agg(
        *(F.count_if(condition).alias(name) for name, condition in conditions.items())
    )
    return counts.unpivot("snapshot_ts", None, "aircraft_type", "flights")


def cap_requests(feed: DataFrame, cap: int = REQUEST_CAP) -> DataFrame:
    """Keep the first `cap` records of each request, adding their rank (`place`) and the uncapped count (`offered`).

    Running counts per `ingest_seq` block identify the block in which a request reaches its cap. Later blocks are
    dropped before sorting, so even a heavily skewed request ranks at most `cap` rows plus one block.
    """
    records = feed.withColumn("block", F.shiftright("ingest_seq", BLOCK_BITS[0]))
    block_counts = records.groupBy(*REQUEST_KEY, "block").agg(
        F.expr("count(*) AS records")
    )
    request_stats = (
        with_running_aggregates(
            block_counts,
            "block",
            REQUEST_KEY,
            earlier=RunningAggregate("sum", "records"),
        )
        .groupBy(*REQUEST_KEY)
        .agg(
            F.expr("sum(records) AS offered"),
            F.expr(f"max(block) FILTER (WHERE earlier < {cap:d}) AS last_block"),
        )
    )
    return (
        join_lookup(records, materialize(request_stats), REQUEST_KEY, "inner")
        .filter("block <= last_block")
        .withColumn(
            "place",
            F.row_number().over(Window.partitionBy(*REQUEST_KEY).orderBy("ingest_seq")),
        )
        .filter(F.col("place") <= cap)
        .select(*feed.columns, "place", "offered")
    )


def count_flights_by_type(
    spark: SparkSession, data_dir: str, fleet: Sequence[str] = FLEET_TYPES
) -> DataFrame:
    """Count the stored feed's records per snapshot and fleet type, before any cleaning."""
    return count_by_type(read_table(spark, data_dir, "flight_feed"), fleet)


def limit_per_type(
    spark: SparkSession, data_dir: str, caps: Sequence[int] = (REQUEST_CAP, 50)
) -> DataFrame:
    """Return the records that each request would keep under each of the given caps."""
    feed = read_table(spark, data_dir, "flight_feed").filter(is_in_fleet())
    capped = cap_requests(
        feed.selectExpr(*REQUEST_KEY, "ingest_seq", "id AS flight_id"), max(caps)
    )
    return capped.select(F.explode(F.lit(list(caps))).alias("cap"), "*").filter(
        "place <= cap"
    )
