"""Geospatial jobs: zone tagging, density grids, and nearest-airport and nearest-aircraft search."""

from flightstar.geo.airfields import ground_position_clusters
from flightstar.geo.airports import nearest_airport
from flightstar.geo.neighbours import nearest_aircraft
from flightstar.geo.positions import interpolate_tracks, traffic_density_grid
from flightstar.geo.zones import tag_zones

__all__ = [
    "ground_position_clusters",
    "interpolate_tracks",
    "nearest_aircraft",
    "nearest_airport",
    "tag_zones",
    "traffic_density_grid",
]
