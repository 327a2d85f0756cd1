"""Geospatial expressions for distances, angles and grid cells. Coordinates are in degrees."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.values import ColumnOrName, column, is_finite, nan_to_null

EARTH_RADIUS_KM = 6371.0
HALF_CIRCUMFERENCE_KM = math.pi * EARTH_RADIUS_KM


def haversine_km(
    lat1: ColumnOrName, lon1: ColumnOrName, lat2: ColumnOrName, lon2: ColumnOrName
) -> Column:
    """Return the haversine distance between two positions, or null if a coordinate is missing."""
    delta_lat = F.radians(column(lat2) - column(lat1))
    delta_lon = F.radians(column(lon2) - column(lon1))
    cos_lat_product = F.cos(F.radians(lat1)) * F.cos(F.radians(lat2))
    haversine = F.pow(F.sin(delta_lat / 2), 2) + cos_lat_product * F.pow(
        F.sin(delta_lon / 2), 2
    )
    # For antipodal points, floating-point error can push the haversine just above 1.
    central_angle = 2 * F.asin(F.sqrt(F.least(haversine, F.lit(1.0))))
    return F.when(is_finite(delta_lat + delta_lon), EARTH_RADIUS_KM * central_angle)


def cartesian_km(lat: ColumnOrName, lon: ColumnOrName) -> tuple[Column, Column, Column]:
    """Convert a position to Earth-centred Cartesian coordinates (x, y, z)."""
    lat, lon = F.radians(lat), F.radians(lon)
    xy_radius = EARTH_RADIUS_KM * F.cos(lat)
    return xy_radius * F.cos(lon), xy_radius * F.sin(lon), EARTH_RADIUS_KM * F.sin(lat)


def grid_cell(cell_degrees: float | Column = 1.0) -> list[Column]:
    """Return ``grid_lat`` and ``grid_lon``: the coordinates floor-divided by the cell size."""
    return [
        F.floor(nan_to_null("latitude") / cell_degrees).alias("grid_lat"),
        F.floor(nan_to_null("longitude") / cell_degrees).alias("grid_lon"),
    ]


def heading_change(from_heading: ColumnOrName, to_heading: ColumnOrName) -> Column:
    """Return the signed heading difference in (-180, 180]; positive is clockwise."""
    return 180 - F.pmod(180 - (column(to_heading) - column(from_heading)), F.lit(360.0))


def interpolate(start: ColumnOrName, end: ColumnOrName, share: Column) -> Column:
    """Linearly interpolate from ``start`` to ``end`` at the fraction ``share``."""
    return column(start) + (column(end) - column(start)) * share


def interpolate_longitude(
    start: ColumnOrName, end: ColumnOrName, share: Column
) -> Column:
    """Linearly interpolate longitude, crossing the antimeridian when that path is shorter."""
    delta = column(end) - column(start)
    unwrapped = column(start) + (delta - 360 * F.signum(delta)) * share
    wrapped = F.pmod(unwrapped + 180, F.lit(360.0)) - 180
    return F.when(F.abs(delta) > 180, wrapped).otherwise(interpolate(start, end, share))
