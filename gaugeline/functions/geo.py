"""Geospatial helpers based on a spherical Earth model."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0


def grid_cell(cells_per_degree: int) -> dict[str, Column]:
    """Return a reading's ``cell_lat`` and ``cell_lon`` on a regular latitude/longitude grid."""
    return {
        "cell_lat": F.floor(F.col("latitude") * cells_per_degree),
        "cell_lon": F.floor(F.col("longitude") * cells_per_degree),
    }


def to_cartesian(latitude: Column | str, longitude: Column | str) -> dict[str, Column]:
    """Convert latitude and longitude to Earth-centred ``x``, ``y`` and ``z`` in metres.

    These coordinates need no special handling at the poles or the antimeridian.
    """
    lat_rad = F.radians(latitude)
    lon_rad = F.radians(longitude)
    return {
        "x": EARTH_RADIUS_M * F.cos(lat_rad) * F.cos(lon_rad),
        "y": EARTH_RADIUS_M * F.cos(lat_rad) * F.sin(lon_rad),
        "z": EARTH_RADIUS_M * F.sin(lat_rad),
    }


def chord_length(arc_m: float) -> float:
    """Convert a great-circle distance to a straight-line chord length, in metres."""
    return 2 * EARTH_RADIUS_M * math.sin(min(arc_m / EARTH_RADIUS_M, math.pi) / 2)


def arc_length(chord_m: Column) -> Column:
    """Convert a straight-line chord length to a great-circle distance, in metres."""
    return (
        2 * EARTH_RADIUS_M * F.asin(F.least(chord_m / (2 * EARTH_RADIUS_M), F.lit(1.0)))
    )
