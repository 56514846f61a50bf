"""Geometry on a spherical earth. Angles are in degrees and distances in km."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from flightstar.functions import ColumnOrName

EARTH_RADIUS_KM = 6371.0

# A (latitude, longitude) pair.
Point = tuple[ColumnOrName, ColumnOrName]

POSITION: Point = ("latitude", "longitude")


def point_columns(prefix: str) -> Point:
    """Return the column names `<prefix>_latitude` and `<prefix>_longitude`."""
    return f"{prefix}_latitude", f"{prefix}_longitude"


def is_valid_position(position: Point = POSITION) -> Column:
    """Check that latitude and longitude are in range. Null and NaN coordinates don't pass."""
    return (F.abs(position[0]) <= 90) & (F.abs(position[1]) <= 180)


def has_gps_fix() -> Column:
    """Check that a row's position is valid and not (0, 0), which a receiver reports before it has a fix."""
    return is_valid_position() & F.expr("latitude <> 0 OR longitude <> 0")


def distance_km(start: Point, end: Point) -> Column:
    """Compute the great-circle distance using the haversine formula."""
    lat1, lon1, lat2, lon2 = map(F.radians, (*start, *end))
    haversine = F.pow(F.sin((lat2 - lat1) / 2), 2) + F.cos(lat1) * F.cos(lat2) * F.pow(
        F.sin((lon2 - lon1) / 2), 2
    )
    # For antipodal points, floating-point error can push the haversine above 1, where asin returns NaN.
    return F.nanvl(F.asin(F.sqrt(F.abs(haversine))), F.lit(math.pi / 2)) * (
        2 * EARTH_RADIUS_KM
    )


def bearing(start: Point, end: Point) -> Column:
    """Compute the initial great-circle bearing from `start` to `end`, clockwise from north."""
    lat1, lon1, lat2, lon2 = map(F.radians, (*start, *end))
    east = F.sin(lon2 - lon1) * F.cos(lat2)
    north = F.cos(lat1) * F.sin(lat2) - F.sin(lat1) * F.cos(lat2) * F.cos(lon2 - lon1)
    return F.degrees(F.atan2(east, north))


def cross_track_km(position: Point, start: Point, end: Point) -> Column:
    """Compute the cross-track distance from the great circle `start` to `end`: positive right, negative left."""
    angular_distance = distance_km(start, position) / EARTH_RADIUS_KM
    bearing_delta = F.radians(bearing(start, position) - bearing(start, end))
    return F.asin(F.sin(angular_distance) * F.sin(bearing_delta)) * EARTH_RADIUS_KM


def cartesian_km(position: Point = POSITION) -> dict[str, Column]:
    """Convert a position to earth-centred x, y and z, which are continuous across the antimeridian and the poles."""
    latitude, longitude = map(F.radians, position)
    axis_distance = F.cos(latitude) * EARTH_RADIUS_KM
    return {
        "x": axis_distance * F.cos(longitude),
        "y": axis_distance * F.sin(longitude),
        "z": F.sin(latitude) * EARTH_RADIUS_KM,
    }
