"""Structured Streaming jobs that read files from a landing zone. Late-arriving records are never dropped."""

from flightstar.streaming.answers import stream_details_join
from flightstar.streaming.cleaning import stream_clean_flights
from flightstar.streaming.crossings import stream_zone_crossings
from flightstar.streaming.live import follow_feed
from flightstar.streaming.monitors import (
    stream_airline_windows,
    stream_latest_positions,
)
from flightstar.streaming.publishing import stream_star_snapshots
from flightstar.streaming.sessions import stream_aircraft_sessions

__all__ = [
    "follow_feed",
    "stream_aircraft_sessions",
    "stream_airline_windows",
    "stream_clean_flights",
    "stream_details_join",
    "stream_latest_positions",
    "stream_star_snapshots",
    "stream_zone_crossings",
]
