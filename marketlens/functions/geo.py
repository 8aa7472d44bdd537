"""Distances on a spherical Earth, from coordinates in degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    cos,
    greatest,
    least,
    lit,
    radians,
    sin,
    sqrt,
    when,
)

EARTH_RADIUS_KM = 6371.0


def degrees_as_double(degrees: Column) -> Column:
    """Convert a coordinate with 20 decimal places to a double, accurate to within one ULP.

    The JVM converts high-precision decimals via a string. Casting two lower-precision parts is several times faster.
    """
    high_part = degrees.cast("decimal(16,12)")
    return high_part.cast("double") + (degrees - high_part).cast("double")


def is_valid_coordinate(lat: Column, lng: Column) -> Column:
    """Return true if latitude and longitude are both in range, otherwise false or null."""
    return (F.abs(lat) <= 90) & (F.abs(lng) <= 180)


def great_circle_km(
    lat_a: Column, lng_a: Column, lat_b: Column, lng_b: Column
) -> Column:
    """Return the haversine distance: exactly 0 for identical points, null if any coordinate is null."""
    lat_term = F.pow(sin(radians(lat_b - lat_a) / 2), 2)
    lng_term = (
        cos(radians(lat_a))
        * cos(radians(lat_b))
        * F.pow(sin(radians(lng_b - lng_a) / 2), 2)
    )
    haversine = least(greatest(lat_term + lng_term, lit(0.0)), lit(1.0))
    has_coordinates = (
        lat_a.isNotNull() & lng_a.isNotNull() & lat_b.isNotNull() & lng_b.isNotNull()
    )
    return when(has_coordinates, 2 * EARTH_RADIUS_KM * asin(sqrt(haversine)))


def earth_centred_km(lat: Column, lng: Column) -> dict[str, Column]:
    """Convert to Earth-centred Cartesian coordinates, which avoid special cases at the poles and antimeridian."""
    axis_distance = EARTH_RADIUS_KM * cos(radians(lat))
    return {
        "x": axis_distance * cos(radians(lng)),
        "y": axis_distance * sin(radians(lng)),
        "z": EARTH_RADIUS_KM * sin(radians(lat)),
    }
