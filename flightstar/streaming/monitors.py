"""Tables updated incrementally from the cleaning stream's observations.

Each micro-batch writes only the rows it changes. There is no watermark, so records update the results however late
they arrive. The tables themselves are the only state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightstar.functions.geo import is_valid_position
from flightstar.functions.times import epoch_to_utc
from flightstar.operators.dedup import keep_first
from flightstar.operators.joins import join_lookup
from flightstar.sinks.batch_log import KeyedTable
from flightstar.sources.lookups import read_airline_names
from flightstar.storage import materialize, new_folder_path
from flightstar.streaming.cleaning import (
    OBSERVATIONS_SCHEMA,
    Monitor,
    replay_observations,
)
from flightstar.streaming.runtime import NUM_DELIVERIES

POSITION_FIELDS = (
    "aircraft_registration",
    "ingest_seq",
    "snapshot_ts",
    "time",
    "flight_id",
    "airline_iata",
    "latitude",
    "longitude",
    "altitude",
    "onground",
)
LATEST_FIRST_SQL = "time DESC, ingest_seq"

WINDOW_KEY = ["window_start", "airline_iata"]
AIRLINE_WINDOW_SCHEMA = {
    "window_start": "timestamp_ntz",
    "airline_iata": "string",
    "airline_name": "string",
    "observations": "bigint",
    "airborne": "bigint",
    "mean_speed": "double",
}
# Per-observation expressions summed in each window. The last two are stored to update the mean incrementally.
WINDOW_SUMS = {
    "observations": "1",
    "airborne": "if(onground = 0, 1, 0)",
    "speed_sum": "if(onground = 0, ground_speed, NULL)",
    "speed_count": "if(onground = 0 AND ground_speed IS NOT NULL, 1, 0)",
}
WINDOW_LENGTH = "2 hours"
WINDOW_SLIDE = "30 minutes"

# Position times outside this range of epoch seconds are treated as invalid.
VALID_TIME_SQL = "time BETWEEN 0 AND 4000000000"


def latest_positions(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table of each aircraft's last known position.

    It uses a single partition because a typical batch updates much of the table.
    """
    schema = {name: OBSERVATIONS_SCHEMA[name] for name in POSITION_FIELDS}
    return KeyedTable(
        spark,
        f"{output_dir}/latest_positions",
        schema,
        ["aircraft_registration"],
        "0",
        LATEST_FIRST_SQL,
    )


def create_position_monitor(spark: SparkSession, output_dir: str) -> Monitor:
    """Create a monitor of each aircraft's latest position by event time, so late or stale reports can't overwrite it."""
    table = latest_positions(spark, output_dir)

    def merge_batch(observations: DataFrame, batch_id: int) -> None:
        valid_positions = observations.filter(is_valid_position() & F.isnotnull("time"))
        table.upsert(batch_id, keep_first(valid_positions, table.key, LATEST_FIRST_SQL))

    return Monitor(table, merge_batch)


def get_airline_windows_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table of each airline's traffic in sliding event-time windows."""
    schema = AIRLINE_WINDOW_SCHEMA | dict.fromkeys(WINDOW_SUMS, "bigint")
    return KeyedTable(
        spark,
        f"{output_dir}/airline_windows",
        schema,
        WINDOW_KEY,
        "CAST(window_start AS DATE)",
    )


def create_window_monitor(
    spark: SparkSession, output_dir: str, airline_names: DataFrame
) -> Monitor:
    """Create a monitor that aggregates each airline's observations in two-hour windows sliding every 30 minutes."""
    table = get_airline_windows_table(spark, output_dir)

    def merge_batch(observations: DataFrame, batch_id: int) -> None:
        batch_sums = materialize(
            observations.filter(f"airline_iata IS NOT NULL AND {VALID_TIME_SQL}")
            .withColumn("position_ts", epoch_to_utc("time"))
            .groupBy(
                F.window("position_ts", WINDOW_LENGTH, WINDOW_SLIDE), "airline_iata"
            )
            .agg(
                *(
                    F.expr(f"sum({expr}) AS {name}")
                    for name, expr in WINDOW_SUMS.items()
                )
            )
            .selectExpr("window.start AS window_start", "airline_iata", *WINDOW_SUMS)
        )
        existing_sums = (
            table.read(table.log.partitions_of(batch_sums))
            .join(batch_sums, WINDOW_KEY, "left_semi")
            .select(*batch_sums.columns)
        )
        merged_sums = (
            batch_sums.union(existing_sums)
            .groupBy(*WINDOW_KEY)
            .agg(*(F.sum(name).alias(name) for name in WINDOW_SUMS))
        )
        windows = merged_sums.withColumn(
            "mean_speed", F.try_divide("speed_sum", "speed_count")
        )
        table.upsert(batch_id, join_lookup(windows, airline_names, ["airline_iata"]))

    return Monitor(table, merge_batch)


def stream_latest_positions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = NUM_DELIVERIES,
) -> DataFrame:
    """Replay the stored feed as a stream and return each aircraft's last known position."""
    output_dir = output_dir or new_folder_path(spark, "live")
    replay_observations(
        spark,
        data_dir,
        output_dir,
        deliveries,
        create_position_monitor(spark, output_dir),
    )
    return latest_positions(spark, output_dir).read()


def stream_airline_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = NUM_DELIVERIES,
) -> DataFrame:
    """Replay the stored feed as a stream and return each airline's traffic in sliding two-hour windows."""
    output_dir = output_dir or new_folder_path(spark, "live")
    monitor = create_window_monitor(
        spark, output_dir, read_airline_names(spark, data_dir)
    )
    replay_observations(spark, data_dir, output_dir, deliveries, monitor)
    return monitor.table.read().select(*AIRLINE_WINDOW_SCHEMA)
