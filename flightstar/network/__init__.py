"""Graph analysis of airports and routes."""

from flightstar.network.journeys import earliest_arrivals

__all__ = [
    "earliest_arrivals",
]
