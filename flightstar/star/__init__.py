"""Cleaning the feed and building the star schema: one fact table and four dimensions."""

from flightstar.star.flights import clean_flights
from flightstar.star.requests import count_flights_by_type, limit_per_type
from flightstar.star.tables import (
    aircrafts_dim,
    airlines_dim,
    airports_dim,
    datetimes_dim,
    flights_fact,
)

__all__ = [
    "aircrafts_dim",
    "airlines_dim",
    "airports_dim",
    "clean_flights",
    "count_flights_by_type",
    "datetimes_dim",
    "flights_fact",
    "limit_per_type",
]
