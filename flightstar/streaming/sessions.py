"""Sessionize each aircraft's observations into duty sessions separated by an inactivity gap.

Spark's `session_window` emits a session only after the watermark closes it, and can't count distinct flights on a
stream. Each session is therefore stored with its *legs*, the partial aggregates for each of its flights. New
observations start as separate sessions; merging them with the stored legs may extend a session or combine two.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightstar.functions.times import time_bucket
from flightstar.operators.joins import join_lookup
from flightstar.operators.sets import union_all
from flightstar.sinks.batch_log import KeyedTable
from flightstar.storage import materialize, new_folder_path
from flightstar.streaming.cleaning import Monitor, replay_observations
from flightstar.streaming.runtime import NUM_DELIVERIES

SESSION_GAP_MINUTES = 180

SPAN_SCHEMA = {
    "aircraft_registration": "string",
    "session_start": "timestamp_ntz",
    "session_end": "timestamp_ntz",
}
LEG_SCHEMA = {
    **SPAN_SCHEMA,
    "flight_id": "string",
    "observations": "bigint",
    "airborne": "bigint",
}
SESSION_SCHEMA = {
    **SPAN_SCHEMA,
    "observations": "bigint",
    "airborne": "bigint",
    "flights": "bigint",
}

# Partition by session end date, since a batch can't affect sessions that ended long before it.
END_DATE_SQL = "CAST(session_end AS DATE)"

TOTALS_SQL = ("sum(observations) AS observations", "sum(airborne) AS airborne")


def to_legs(
    observations_df: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Pre-aggregate observations into unmerged legs by gap-sized time bucket, which can never span two sessions."""
    bucket = (
        time_bucket("snapshot_ts", 60 * gap_minutes) if gap_minutes else "snapshot_ts"
    )
    legs_df = observations_df.groupBy("aircraft_registration", "flight_id", bucket).agg(
        F.expr("min(snapshot_ts) AS session_start"),
        F.expr("max(snapshot_ts) AS session_end"),
        F.expr("count(*) AS observations"),
        F.expr("count_if(onground = 0) AS airborne"),
    )
    return legs_df.select(*LEG_SCHEMA)


def merge_legs(legs_df: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Merge each aircraft's sessions that are at most `gap_minutes` apart, and re-aggregate their legs.

    The window functions run over distinct spans, so their input scales with the number of snapshots, not flights.
    """
    window_prefix_sql = "PARTITION BY aircraft_registration ORDER BY session_start, session_end ROWS BETWEEN UNBOUNDED PRECEDING"
    gap_exceeded_sql = f"session_start > max(session_end) OVER ({window_prefix_sql} AND 1 PRECEDING) + INTERVAL {gap_minutes:d} MINUTES"
    over_session_sql = "OVER (PARTITION BY aircraft_registration, spell)"
    spans_df = (
        legs_df.select(*SPAN_SCHEMA)
        .distinct()
        .withColumn("rested", F.expr(gap_exceeded_sql))
        .withColumn(
            "spell",
            F.expr(f"count_if(rested) OVER ({window_prefix_sql} AND CURRENT ROW)"),
        )
        .selectExpr(
            *SPAN_SCHEMA,
            f"min(session_start) {over_session_sql} AS new_start",
            f"max(session_end) {over_session_sql} AS new_end",
        )
    )
    return (
        join_lookup(legs_df, spans_df, list(SPAN_SCHEMA), "inner")
        .groupBy("aircraft_registration", "new_start", "new_end", "flight_id")
        .agg(*map(F.expr, TOTALS_SQL))
        .toDF(*LEG_SCHEMA)
    )


def read_duty_sessions(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read all stored sessions, including those still open."""
    return (
        _get_session_state_table(spark, output_dir)
        .read()
        .filter("NOT is_leg")
        .select(*SESSION_SCHEMA)
    )


def create_session_monitor(
    spark: SparkSession, output_dir: str, gap_minutes: int = SESSION_GAP_MINUTES
) -> Monitor:
    """Create a monitor that merges each micro-batch into the stored sessions, pruned by aircraft and end date."""
    state_table = _get_session_state_table(spark, output_dir)

    def merge_batch(observations_df: DataFrame, batch_id: int) -> None:
        new_legs_df = materialize(to_legs(observations_df, gap_minutes))
        earliest_start = new_legs_df.agg(F.min("session_start")).first()[0]
        cutoff_date = (
            earliest_start
            and (earliest_start - timedelta(minutes=gap_minutes)).date().isoformat()
        )
        recent_state_df = state_table.read(
            [
                end_date
                for end_date in state_table.log.partitions()
                if cutoff_date and end_date >= cutoff_date
            ]
        )
        aircraft_df = new_legs_df.select("aircraft_registration").distinct()
        old_state_df = materialize(
            join_lookup(
                recent_state_df, aircraft_df, ["aircraft_registration"], "left_semi"
            )
        )

        legs_df = materialize(
            merge_legs(
                old_state_df.filter("is_leg").select(*LEG_SCHEMA).union(new_legs_df),
                gap_minutes,
            )
        )
        sessions_df = legs_df.groupBy(*SPAN_SCHEMA).agg(
            *map(F.expr, TOTALS_SQL), F.expr("count(flight_id) AS flights")
        )
        new_state_df = union_all(
            [
                legs_df.withColumn("is_leg", F.lit(True)),
                sessions_df.withColumn("is_leg", F.lit(False)),
            ]
        )
        state_table.replace(batch_id, old_state_df, new_state_df)

    return Monitor(state_table, merge_batch)


def stream_aircraft_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    num_deliveries: int = NUM_DELIVERIES,
    gap_minutes: int = SESSION_GAP_MINUTES,
) -> DataFrame:
    """Replay the stored feed as a stream and return each aircraft's duty sessions."""
    output_dir = output_dir or new_folder_path(spark, "live")
    replay_observations(
        spark,
        data_dir,
        output_dir,
        num_deliveries,
        create_session_monitor(spark, output_dir, gap_minutes),
    )
    return read_duty_sessions(spark, output_dir)


def _get_session_state_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    schema = {**SESSION_SCHEMA, **LEG_SCHEMA, "is_leg": "boolean"}
    return KeyedTable(
        spark,
        f"{output_dir}/sessions",
        schema,
        [*SPAN_SCHEMA, "is_leg", "flight_id"],
        END_DATE_SQL,
    )
