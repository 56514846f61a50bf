"""Predict the minutes until an airborne flight is next observed on the ground.

Distance divided by speed is only a rough estimate: aircraft accelerate and descend, and a landing is not observed until
the next half-hourly snapshot at the earliest. The model captures these effects by predicting the median outcome of
historical examples with similar distance, speed and climb. The median minimises absolute error and is robust to
outliers in the feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightstar.functions.geo import (
    POSITION,
    distance_km,
    point_columns,
    is_valid_position,
)
from flightstar.functions.times import epoch_micros
from flightstar.models.holdout import is_on_latest_date
from flightstar.operators.backoff import with_peer_statistics
from flightstar.sources.lookups import read_known_airports, join_airport
from flightstar.star.flights import read_observations
from flightstar.storage import materialize

# Distance buckets widen with the square root of the distance: 20 km wide at 100 km, 60 km wide at 1,000 km.
FEATURE_BUCKETS = {
    "distance_band": "try_cast(sqrt(km_to_go) AS INT)",
    "speed_band": "ground_speed DIV 40",
    "climb": "sign(vertical_speed)",
}
BACKOFF_LEVELS = (("distance_band", "speed_band", "climb"), ("distance_band",), ())
MIN_PEERS = 5


def build_landing_examples(observations: DataFrame, airports: DataFrame) -> DataFrame:
    """Build bucketed features for airborne observations with a known destination airport.

    The `actual_minutes` label is null if no landing was observed.
    """
    future_window = "PARTITION BY flight_id ORDER BY snapshot_ts DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    airborne = (
        observations.filter("flight_id IS NOT NULL")
        .withColumn(
            "landed_ts",
            F.expr(f"min(if(onground = 1, snapshot_ts, NULL)) OVER ({future_window})"),
        )
        .filter(is_valid_position() & F.expr("onground = 0"))
    )
    enriched = join_airport(airborne, airports, "destination").withColumns(
        {
            "km_to_go": distance_km(POSITION, point_columns("destination")),
            "actual_minutes": (epoch_micros("landed_ts") - epoch_micros("snapshot_ts"))
            / 60_000_000,
        }
    )
    bucket_exprs = (f"{expr} AS {name}" for name, expr in FEATURE_BUCKETS.items())
    return enriched.selectExpr(
        "snapshot_ts", "ingest_seq", "flight_id", "actual_minutes", *bucket_exprs
    )


def predict_landing_times(
    observations: DataFrame, airports: DataFrame, is_holdout: Column
) -> DataFrame:
    """Predict minutes to landing for the holdout rows, training on the remaining labelled rows.

    Each row's features are derived only from its own observation.
    """
    examples = materialize(build_landing_examples(observations, airports))
    train = examples.filter(~is_holdout & F.isnotnull("actual_minutes"))
    median_agg = {"predicted_minutes": "percentile_approx(actual_minutes, 0.5, 1000)"}
    predictions = with_peer_statistics(
        examples.filter(is_holdout), train, BACKOFF_LEVELS, median_agg, MIN_PEERS
    )
    return predictions.select(
        "ingest_seq", "flight_id", "actual_minutes", "predicted_minutes"
    )


def predict_time_to_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict minutes to landing for airborne flights on the latest date, training on earlier dates."""
    airports = read_known_airports(spark, data_dir)
    return predict_landing_times(
        read_observations(spark, data_dir), airports, is_on_latest_date(spark, data_dir)
    )
