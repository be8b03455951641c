"""Geospatial distance expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

EARTH_RADIUS_KM = 6371.0


def great_circle_km(lat_a: str, lng_a: str, lat_b: str, lng_b: str) -> Column:
    """Return the haversine distance in km, given the names of coordinate columns in degrees.

    The result is exactly 0 for identical points, and null if any coordinate is null.
    """
    haversine = (
        f"pow(sin(radians({lat_b} - {lat_a}) / 2), 2) + cos(radians({lat_a}))"
        f" * cos(radians({lat_b})) * pow(sin(radians({lng_b} - {lng_a}) / 2), 2)"
    )
    # For antipodal points, rounding error can push the haversine above 1, making asin return NaN.
    return expr(f"{2 * EARTH_RADIUS_KM}D * nanvl(asin(sqrt({haversine})), pi() / 2)")
