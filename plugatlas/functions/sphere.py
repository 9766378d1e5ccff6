"""Geospatial helpers for coordinates and distances on a spherical Earth, and for latitude/longitude grids."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    asin,
    coalesce,
    col,
    cos,
    floor,
    lit,
    radians,
    sin,
    sqrt,
    when,
)

EARTH_RADIUS_KM = 6371.0
KM_PER_DEGREE = math.radians(EARTH_RADIUS_KM)


def has_coordinates_in_range(latitude: Column, longitude: Column) -> Column:
    """Check whether both coordinates are non-null and in range."""
    return coalesce(
        latitude.between(-90, 90) & longitude.between(-180, 180), lit(False)
    )


def has_valid_coordinates(latitude: Column, longitude: Column) -> Column:
    """Check whether coordinates are in range and not (0, 0), the placeholder submitted by an empty form."""
    return has_coordinates_in_range(latitude, longitude) & (
        (latitude != 0) | (longitude != 0)
    )


def distance_km(
    latitude: Column, longitude: Column, to_latitude: Column, to_longitude: Column
) -> Column:
    """Compute the great-circle distance using the haversine formula."""
    sin_half_dlat = sin(radians(to_latitude - latitude) / 2)
    sin_half_dlon = sin(radians(to_longitude - longitude) / 2)
    haversine = (
        sin_half_dlat**2
        + cos(radians(latitude)) * cos(radians(to_latitude)) * sin_half_dlon**2
    )
    clamped = when(haversine > 1, 1.0).when(haversine < 0, 0.0).otherwise(haversine)
    return 2 * EARTH_RADIUS_KM * asin(sqrt(clamped))


def to_cartesian(latitude: Column, longitude: Column) -> dict[str, Column]:
    """Convert a point to ``x``, ``y`` and ``z`` in kilometres from a corner of the Earth's bounding cube.

    Euclidean distance in this space ranks pairs in the same order as great-circle distance, and needs no
    special handling for the poles or the antimeridian.
    """
    lat_rad = radians(latitude)
    lon_rad = radians(longitude)
    unit_vector = {
        "x": cos(lat_rad) * cos(lon_rad),
        "y": cos(lat_rad) * sin(lon_rad),
        "z": sin(lat_rad),
    }
    return {axis: (value + 1) * EARTH_RADIUS_KM for axis, value in unit_vector.items()}


def chord_km(arc_km: float) -> float:
    """Convert a great-circle distance to the corresponding chord length."""
    return 2 * EARTH_RADIUS_KM * math.sin(arc_km / (2 * EARTH_RADIUS_KM))


def grid_cell(cells_per_degree: float) -> dict[str, Column]:
    """Compute the grid indices ``cell_y`` and ``cell_x`` from the ``latitude`` and ``longitude`` columns."""
    return {
        "cell_y": floor(col("latitude") * cells_per_degree).cast("int"),
        "cell_x": floor(col("longitude") * cells_per_degree).cast("int"),
    }


def cell_centre(cell_index: Column, cells_per_degree: float) -> Column:
    """Return the centre coordinate of a grid row or column."""
    return (cell_index + 0.5) / cells_per_degree
