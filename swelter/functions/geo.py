"""Distances and grid cells on a spherical Earth.

A *site* is a struct of ``latitude`` and ``longitude`` in degrees. Grid cells are cubes in Earth-centred
Cartesian coordinates, so the poles and the antimeridian need no special handling.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from swelter.functions.columns import ColumnOrName, as_column

EARTH_RADIUS_KM = 6371.0


def has_valid_coordinates() -> Column:
    """Check whether ``latitude`` and ``longitude`` are within their valid ranges."""
    return F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)


def distance_km(site_a: ColumnOrName, site_b: ColumnOrName) -> Column:
    """Compute the great-circle distance with the haversine formula; exactly 0 for identical sites."""
    (lat_a, lon_a), (lat_b, lon_b) = _lat_lon(site_a), _lat_lon(site_b)
    lat_term = F.sin(F.radians(lat_b - lat_a) / 2)
    lon_term = F.sin(F.radians(lon_b - lon_a) / 2)
    haversine = (
        lat_term * lat_term
        + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * lon_term * lon_term
    )
    return F.asin(F.sqrt(F.least(haversine, F.lit(1.0)))) * (2 * EARTH_RADIUS_KM)


def position_km(site: ColumnOrName) -> dict[str, Column]:
    """Convert a site to Earth-centred ``x``, ``y`` and ``z`` coordinates in kilometres."""
    latitude, longitude = map(F.radians, _lat_lon(site))
    xy_radius = F.cos(latitude) * EARTH_RADIUS_KM
    return {
        "x": xy_radius * F.cos(longitude),
        "y": xy_radius * F.sin(longitude),
        "z": F.sin(latitude) * EARTH_RADIUS_KM,
    }


def grid_cell(site: ColumnOrName, cell_size_km: float | Column) -> Column:
    """Return the grid cell containing a site, as a struct of its three indices."""
    return F.struct(
        *[
            F.floor(value / cell_size_km).alias(axis)
            for axis, value in position_km(site).items()
        ]
    )


def chord_km(arc_km: float) -> float:
    """Convert a great-circle distance to the corresponding chord length."""
    return 2 * EARTH_RADIUS_KM * math.sin(min(arc_km / EARTH_RADIUS_KM, math.pi) / 2)


def _lat_lon(site: ColumnOrName) -> tuple[Column, Column]:
    site = as_column(site)
    return site["latitude"], site["longitude"]
