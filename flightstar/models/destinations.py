"""Predict the destinations of airborne flights to impute those missing from the feed.

The prediction is the most frequent destination among the most similar historical flights. The strongest feature is the
*course*, the bearing from the origin airport to the aircraft. Prediction uses a few keyed lookups instead of scoring
each candidate, so its cost does not grow with the number of destinations an airport serves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightstar.functions.geo import POSITION, bearing, has_gps_fix, point_columns
from flightstar.models.holdout import is_on_latest_date
from flightstar.operators.backoff import with_peer_statistics
from flightstar.sources.lookups import read_known_airports, join_airport
from flightstar.star.flights import read_observations
from flightstar.star.tables import AIRPORT_ROLES
from flightstar.storage import materialize

FEATURES = (
    "origin_airport",
    "airline_iata",
    "callsign",
    "floor(course / 15) AS sector",
    "floor(course / 5) AS narrow_sector",
    "floor(heading / 30) AS direction",
    "floor(latitude / 4) AS cell_y",
    "floor(longitude / 4) AS cell_x",
)

# Grouping keys for matching similar flights, from the most predictive to the global fallback.
BACKOFF_LEVELS = (
    ("callsign", "origin_airport"),
    ("airline_iata", "origin_airport", "sector"),
    ("airline_iata", "cell_y", "cell_x", "direction"),
    ("origin_airport", "narrow_sector"),
    ("cell_y", "cell_x", "direction"),
    ("origin_airport",),
    (),
)


def build_destination_examples(
    observations: DataFrame, airports: DataFrame
) -> DataFrame:
    """Build features for airborne observations. The `actual` label is the destination, if it is a known airport."""
    airborne = observations.filter("onground = 0")
    for role in AIRPORT_ROLES:
        airborne = join_airport(airborne, airports, role, "left")
    label_sql = "if(destination_name IS NULL, NULL, destination_airport) AS actual"
    with_course = airborne.withColumn(
        "course", F.when(has_gps_fix(), bearing(point_columns("origin"), POSITION))
    )
    return with_course.selectExpr(
        "snapshot_ts", "ingest_seq", "flight_id", label_sql, *FEATURES
    )


def predict_destinations(
    observations: DataFrame, airports: DataFrame, is_holdout: Column
) -> DataFrame:
    """Predict destinations for the holdout rows, training on the remaining labelled rows."""
    examples = materialize(build_destination_examples(observations, airports))
    train = examples.filter(~is_holdout & F.isnotnull("actual"))
    mode_agg = {"predicted": "mode(actual, true)"}
    predictions = with_peer_statistics(
        examples.filter(is_holdout), train, BACKOFF_LEVELS, mode_agg, min_peers=1
    )
    return predictions.select(
        "ingest_seq", "flight_id", "origin_airport", "actual", "predicted"
    )


def predict_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict destinations for airborne flights on the latest date, training on earlier dates."""
    airports = read_known_airports(spark, data_dir)
    return predict_destinations(
        read_observations(spark, data_dir), airports, is_on_latest_date(spark, data_dir)
    )
