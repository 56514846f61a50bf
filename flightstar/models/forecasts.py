"""Forecast each airline's airborne aircraft count for every snapshot of a day.

Traffic has a daily seasonality that varies with the airline's region. The forecast is a weighted mean of the airline's
historical counts around the same time of day, shrunk toward its overall mean.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightstar.functions.times import RUN_INTERVAL_SECONDS
from flightstar.models.holdout import is_on_latest_date
from flightstar.operators.joins import join_lookup
from flightstar.sources.tables import read_table
from flightstar.star.flights import read_observations, get_snapshots
from flightstar.storage import materialize

SLOTS_PER_DAY = 86_400 // RUN_INTERVAL_SECONDS
SLOT_SQL = (
    f"(hour(snapshot_ts) * 3600 + minute(snapshot_ts) * 60) DIV {RUN_INTERVAL_SECONDS}"
)

# Triangular kernel radius: a count has weight 1 in its own slot and linearly less in slots up to this far away.
SMOOTHING_RADIUS_SLOTS = 3

# Shrinkage toward the overall mean is stronger for small airlines, whose counts are mostly noise. The mean is also the
# fallback for times of day with no data.
MEAN_WEIGHT_SQL = "1 / (mean + 0.25D)"


def forecast_airborne(
    observations: DataFrame, snapshots: DataFrame, is_holdout: Column
) -> DataFrame:
    """Return `forecast` and `actual` counts for every airline seen in training, at each snapshot of the holdout day.

    A snapshot in which an airline has no aircraft counts as 0. These zeros only affect the denominator, so weights are
    summed over the snapshots alone, which avoids a cross join of airlines and historical snapshots.
    """
    snapshots = materialize(snapshots)
    counts = materialize(
        observations.filter("airline_iata IS NOT NULL")
        .groupBy("airline_iata", "snapshot_ts")
        .agg(F.expr("count_if(onground = 0) AS actual"))
    )
    train_counts = counts.filter(~is_holdout)
    train_snapshots = snapshots.filter(~is_holdout)
    weighted_counts = (
        _explode_weighted_slots(train_counts)
        .groupBy("airline_iata", "slot")
        .agg(F.expr("sum(weight * actual) AS weighted"))
    )
    slot_weights = (
        _explode_weighted_slots(train_snapshots)
        .groupBy("slot")
        .agg(F.expr("sum(weight) AS weight"))
    )

    forecast_grid = (
        train_counts.groupBy("airline_iata")
        .agg(F.expr("sum(actual) AS total"))
        .withColumn("mean", F.col("total") / train_snapshots.agg(F.count("*")).scalar())
        .withColumn(
            "runs",
            snapshots.filter(is_holdout).agg(F.collect_list("snapshot_ts")).scalar(),
        )
        .selectExpr("airline_iata", "mean", "explode(runs) AS snapshot_ts")
        .withColumn("slot", F.expr(SLOT_SQL))
    )
    joined = join_lookup(
        forecast_grid.join(weighted_counts, ["airline_iata", "slot"], "left"),
        slot_weights,
        ["slot"],
    )
    return joined.join(counts, ["airline_iata", "snapshot_ts"], "left").selectExpr(
        "airline_iata",
        "snapshot_ts",
        "coalesce(actual, 0) AS actual",
        f"(coalesce(weighted, 0) + {MEAN_WEIGHT_SQL} * mean) / (coalesce(weight, 0) + {MEAN_WEIGHT_SQL}) AS forecast",
    )


def forecast_airline_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each airline's airborne count for every snapshot of the latest date, training on earlier dates."""
    snapshots = get_snapshots(read_table(spark, data_dir, "flight_feed"))
    return forecast_airborne(
        read_observations(spark, data_dir),
        snapshots,
        is_on_latest_date(spark, data_dir),
    )


def _explode_weighted_slots(df: DataFrame) -> DataFrame:
    """Explode each row into one per `slot` in its smoothing window, with a `weight`. Slots wrap around midnight."""
    return df.selectExpr(
        "*",
        f"explode(sequence(-{SMOOTHING_RADIUS_SLOTS}, {SMOOTHING_RADIUS_SLOTS})) AS away",
    ).selectExpr(
        "*",
        f"pmod({SLOT_SQL} + away, {SLOTS_PER_DAY}) AS slot",
        f"1 - abs(away) / {SMOOTHING_RADIUS_SLOTS + 1} AS weight",
    )
