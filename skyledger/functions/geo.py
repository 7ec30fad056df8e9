"""Coordinates and distances on a spherical Earth."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import asin, cos, radians, sin, sqrt, struct, when

EARTH_RADIUS_KM = 6371.0


def coordinate_error(latitude: Column, longitude: Column) -> Column:
    """Return 'missing', 'latitude' or 'longitude' for null or out-of-range coordinates, or null if they are valid."""
    return (
        when(latitude.isNull() | longitude.isNull(), "missing")
        .when(~latitude.between(-90, 90), "latitude")
        .when(~longitude.between(-180, 180), "longitude")
    )


def is_valid_coordinate(latitude: Column, longitude: Column) -> Column:
    """Check whether both coordinates are non-null and in range."""
    return coordinate_error(latitude, longitude).isNull()


def distance_km(
    latitude: Column, longitude: Column, to_latitude: Column, to_longitude: Column
) -> Column:
    """Compute the great-circle distance using the haversine formula."""
    lat_term = sin(radians(to_latitude - latitude) / 2) ** 2
    lon_term = sin(radians(to_longitude - longitude) / 2) ** 2
    haversine = lat_term + cos(radians(latitude)) * cos(radians(to_latitude)) * lon_term
    return (
        2 * EARTH_RADIUS_KM * asin(sqrt(when(haversine > 1, 1.0).otherwise(haversine)))
    )


def to_cartesian_km(latitude: Column, longitude: Column) -> Column:
    """Convert a point to Earth-centred x, y and z, which need no special handling at the poles or the date line."""
    axis_distance_km = EARTH_RADIUS_KM * cos(radians(latitude))
    return struct(
        (axis_distance_km * cos(radians(longitude))).alias("x"),
        (axis_distance_km * sin(radians(longitude))).alias("y"),
        (EARTH_RADIUS_KM * sin(radians(latitude))).alias("z"),
    )


def arc_to_chord_km(arc_km: float) -> float:
    """Return the straight-line distance between two points that are ``arc_km`` apart along the surface."""
    return 2 * EARTH_RADIUS_KM * math.sin(min(arc_km / EARTH_RADIUS_KM, math.pi) / 2)
