"""Health metrics for flight detail requests. Failures don't drop flights, so they go unnoticed unless counted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightstar.sources.details import parse_responses
from flightstar.sources.tables import read_table
from flightstar.star.flights import FLIGHT_KEY, get_fleet_flights


def summarize_request_outcomes(feed: DataFrame, details: DataFrame) -> DataFrame:
    """Count each snapshot's distinct flights by first response status, along with its unused responses.

    `repeated_answers` counts responses after a flight's first; `stray_answers` counts those matching no fleet flight.
    """
    flights = (
        get_fleet_flights(feed)
        .filter("flight_id IS NOT NULL")
        .selectExpr(*FLIGHT_KEY, "true AS asked")
        .distinct()
    )
    responses = (
        parse_responses(details, {"aircraft_model": "string"})
        .groupBy(*FLIGHT_KEY)
        .agg(
            F.expr("min_by(status, detail_seq) AS status"),
            F.expr("count(DISTINCT detail_seq) AS answers"),
        )
    )
    return (
        flights.join(responses, FLIGHT_KEY, "full")
        .groupBy("snapshot_ts")
        .agg(
            F.expr("count(asked) AS flights"),
            F.expr("count_if(asked AND status = 'ok') AS readable"),
            F.expr("count_if(asked AND status = 'missing') AS missing"),
            F.expr("count_if(asked AND status = 'malformed') AS malformed"),
            F.expr("count_if(status IS NULL) AS unanswered"),
            F.expr(
                "coalesce(sum(answers - 1) FILTER (WHERE asked), 0) AS repeated_answers"
            ),
            F.expr(
                "coalesce(sum(answers) FILTER (WHERE asked IS NULL), 0) AS stray_answers"
            ),
        )
    )


def detail_request_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count detail request outcomes per run to detect throttling or service failures."""
    feed, details = (
        read_table(spark, data_dir, name) for name in ("flight_feed", "flight_details")
    )
    return summarize_request_outcomes(feed, details)
