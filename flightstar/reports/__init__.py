"""Reports on flights, aircraft and traffic."""

from flightstar.reports.aircraft import (
    aircraft_daily_utilisation,
    aircraft_operator_history,
    aircraft_turnarounds,
)
from flightstar.reports.flights import (
    destination_changes,
    flight_tracks,
    snapshot_changes,
)
from flightstar.reports.sketches import (
    approx_distinct_aircraft,
    approx_route_quantiles,
    frequent_routes,
)
from flightstar.reports.traffic import (
    airline_fleet_mix,
    airport_daily_traffic,
    calendar_rollup,
    top_routes_per_airline,
    type_flight_profile,
)

__all__ = [
    "aircraft_daily_utilisation",
    "aircraft_operator_history",
    "aircraft_turnarounds",
    "airline_fleet_mix",
    "airport_daily_traffic",
    "approx_distinct_aircraft",
    "approx_route_quantiles",
    "calendar_rollup",
    "destination_changes",
    "flight_tracks",
    "frequent_routes",
    "snapshot_changes",
    "top_routes_per_airline",
    "type_flight_profile",
]
