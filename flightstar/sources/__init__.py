"""Readers for the input tables and for landed JSON and CSV files."""

from flightstar.sources.details import airports_from_details, scan_flight_details
from flightstar.sources.feed_files import scan_feed_json
from flightstar.sources.legacy_facts import scan_legacy_fact_csv
from flightstar.sources.lookups import scan_airlines_csv, scan_airports_csv
from flightstar.sources.zones import flatten_zones

__all__ = [
    "airports_from_details",
    "flatten_zones",
    "scan_airlines_csv",
    "scan_airports_csv",
    "scan_feed_json",
    "scan_flight_details",
    "scan_legacy_fact_csv",
]
