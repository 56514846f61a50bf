"""Models trained on flight observations."""

from flightstar.models.destinations import predict_destination
from flightstar.models.forecasts import forecast_airline_traffic
from flightstar.models.landings import predict_time_to_landing
from flightstar.models.paths import route_corridors, unusual_tracks
from flightstar.models.phases import cluster_flight_phases
from flightstar.models.speeds import speed_altitude_model

__all__ = [
    "cluster_flight_phases",
    "forecast_airline_traffic",
    "predict_destination",
    "predict_time_to_landing",
    "route_corridors",
    "speed_altitude_model",
    "unusual_tracks",
]
