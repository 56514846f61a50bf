"""Run multiple streaming queries concurrently over one landing zone."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from flightstar.sources.lookups import read_airline_names
from flightstar.sources.zones import flatten_zones
from flightstar.streaming.answers import start_enrichment
from flightstar.streaming.cleaning import start_cleaning
from flightstar.streaming.crossings import start_zone_crossings
from flightstar.streaming.monitors import create_position_monitor, create_window_monitor
from flightstar.streaming.publishing import start_publishing
from flightstar.streaming.runtime import BATCH_BYTES, TRIGGER_INTERVAL, LandingZone
from flightstar.streaming.sessions import create_session_monitor

MONITOR_NAMES = ("latest_positions", "airline_windows", "sessions", "zone_crossings")
STREAM_NAMES = ("publishing", "answering", "cleaning", *MONITOR_NAMES)


def follow_feed(
    spark: SparkSession,
    landing_dir: str,
    data_dir: str,
    output_dir: str,
    streams: Sequence[str] = ("publishing",),
    interval: str = TRIGGER_INTERVAL,
    batch_bytes: int = BATCH_BYTES,
    once: bool = False,
) -> None:
    """Run streaming queries over the Parquet files arriving in `<landing_dir>/<table>` until one fails or is stopped.

    Available streams are publishing, answering, zone_crossings, cleaning, latest_positions, airline_windows and sessions;
    the last three also start cleaning. Each micro-batch reads up to `batch_bytes` of files and defers the rest.
    With `once`, each query processes all available files and then stops.
    """
    if not streams or not set(streams) <= set(STREAM_NAMES):
        raise ValueError(f"Choose one or more streams from {', '.join(STREAM_NAMES)}")
    landing = LandingZone(landing_dir, None if once else interval, batch_bytes)

    queries = []
    try:
        for query in _start_queries(spark, landing, data_dir, output_dir, streams):
            queries.append(query)
            if once:
                query.awaitTermination()
        while not any(query.awaitTermination(timeout=1) for query in queries):
            pass
    finally:
        for query in queries:
            query.stop()


def _start_queries(
    spark: SparkSession,
    landing: LandingZone,
    data_dir: str,
    output_dir: str,
    streams: Sequence[str],
) -> Iterator[StreamingQuery]:
    if "publishing" in streams:
        yield start_publishing(spark, landing, data_dir, output_dir)
    if "answering" in streams:
        yield start_enrichment(spark, landing, output_dir)
    if "zone_crossings" in streams:
        yield start_zone_crossings(
            spark, landing, output_dir, flatten_zones(spark, data_dir)
        )
    monitor_factories = {
        "latest_positions": lambda: create_position_monitor(spark, output_dir),
        "airline_windows": lambda: create_window_monitor(
            spark, output_dir, read_airline_names(spark, data_dir)
        ),
        "sessions": lambda: create_session_monitor(spark, output_dir),
    }
    monitors = [
        factory() for name, factory in monitor_factories.items() if name in streams
    ]
    if monitors or "cleaning" in streams:
        yield start_cleaning(spark, landing, output_dir, monitors)
