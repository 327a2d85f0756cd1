"""Spatial distance joins, implemented as equi-joins on a 3D Cartesian grid of cubes.

A Cartesian grid has no discontinuity at the antimeridian and no distortion near the poles. The
chord between two positions is never longer than the great-circle distance, so searching every
cube within the radius finds all matches.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import period_index, periods_between
from skyledger.functions.geo import EARTH_RADIUS_KM, cartesian_km, haversine_km
from skyledger.functions.values import (
    ColumnOrName,
    column,
    expand_struct_once,
    is_airborne,
    is_finite,
)
from skyledger.operators.cleaning import get_timestamped_reports
from skyledger.operators.crowds import salted_join
from skyledger.runtime import MAX_BROADCAST_ROWS, materialize_to_parquet

AIRPORT_RADIUS_KM = 50.0

# Pads the search radius so that floating-point error cannot drop a match on a cube boundary.
_TOLERANCE_KM = 1e-6

# Dot products that differ by less than this may rank sites in the wrong order.
_DOT_PRODUCT_TOLERANCE = 1e-6

# A cube is wider than a site's search diameter, so a site spans at most two cubes per axis.
_CUBES_PER_SITE = 8

_AXES = ("_x", "_y", "_z")


@dataclass(frozen=True)
class CubeGrid:
    """A 3D grid of cubes with edge length ``edge_km``, each identified by an integer ID."""

    edge_km: float

    def cube(self, *position: Column) -> Column:
        """Return the ID of the cube containing an (x, y, z) position."""
        return self._number(*map(self._index, position))

    def spread(self, df: DataFrame, radius_km: float) -> DataFrame:
        """Explode each row into one row per ``cube`` within ``radius_km`` of its position."""
        search_km = radius_km + _TOLERANCE_KM
        df = df.filter(is_finite("latitude") & is_finite("longitude"))
        df = df.withColumns(_axes("latitude", "longitude"))
        for axis in _AXES:
            indices = F.sequence(
                self._index(F.col(axis) - search_km),
                self._index(F.col(axis) + search_km),
            )
            df = df.withColumn(axis, F.explode(indices))
        return df.withColumn("cube", self._number(*map(F.col, _AXES))).drop(*_AXES)

    def _index(self, coordinate_km: Column) -> Column:
        return F.floor(coordinate_km / self.edge_km)

    def _number(self, x: Column, y: Column, z: Column) -> Column:
        cubes_per_axis = 2 * math.ceil(EARTH_RADIUS_KM / self.edge_km) + 5
        return (x * cubes_per_axis + y) * cubes_per_axis + z


class SiteIndex:
    """Spatial index for looking up the nearest site, such as an airport, within a radius.

    ``sites`` must have ``latitude``, ``longitude`` and the column named by ``code_col``. Distance
    ties go to the lowest ``rank_col`` value. The index maps each cube to the sites in range, so a
    lookup is a single equi-join with no fan-out or aggregation, and also works on streams.
    """

    def __init__(
        self,
        sites: DataFrame,
        code_col: str,
        rank_col: str,
        radius_km: float,
        max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    ):
        grid = CubeGrid(2 * (radius_km + 1))
        site = F.struct(
            F.col(rank_col).alias("rank"),
            F.col(code_col).alias("code"),
            "_lat",
            "_lon",
            *_AXES
        )
        self._axes = _axes("_lat", "_lon")
        self._own_cube = grid.cube(*map(F.col, _AXES))
        self._nearest = expand_struct_once(
            F.array_min(F.transform(_candidate_sites(), _site_with_distance))
        )
        self._closeness = F.transform("_sites", _dot_product)
        self._radius_km = radius_km

        sites_with_coords = self._placed(sites, "latitude", "longitude").withColumn(
            "site", site
        )
        sites_by_cube = (
            grid.spread(sites_with_coords, radius_km)
            .groupBy(F.col("cube").alias("_cube"))
            .agg(F.sort_array(F.collect_list("site")).alias("_sites"))
        )
        can_broadcast = sites.count() * _CUBES_PER_SITE <= max_broadcast_rows
        self._cubes = (
            F.broadcast(sites_by_cube) if can_broadcast else sites_by_cube.hint("merge")
        )

    @classmethod
    def of_airports(
        cls, airports: DataFrame, radius_km: float = AIRPORT_RADIUS_KM
    ) -> "SiteIndex":
        """Index the airport list; ties go to the airport listed first."""
        return cls(airports, "airport_icao", "list_position", radius_km)

    @classmethod
    def of_airfields(
        cls, airfields: DataFrame, radius_km: float = AIRPORT_RADIUS_KM
    ) -> "SiteIndex":
        """Index the airfield directory; ties go to the smallest code."""
        return cls(airfields, "airfield_code", "airfield_code", radius_km)

    def attach(
        self,
        df: DataFrame,
        lat: ColumnOrName,
        lon: ColumnOrName,
        code_alias: str,
        distance_alias: str | None = None,
    ) -> DataFrame:
        """Add the nearest site's code, and optionally its distance; null if none is in range."""
        in_range = F.col("_km") <= self._radius_km
        output_cols = {code_alias: "_code"} | (
            {distance_alias: "_km"} if distance_alias else {}
        )
        return (
            self._placed(df, lat, lon)
            .withColumn("_cube", self._own_cube)
            .join(self._cubes, "_cube", "left")
            .withColumn("_closeness", self._closeness)
            .select("*", self._nearest.alias("_km", "_rank", "_code"))
            .withColumns(
                {
                    alias: F.when(in_range, F.col(source))
                    for alias, source in output_cols.items()
                }
            )
            .drop(
                "_lat",
                "_lon",
                *_AXES,
                "_cube",
                "_sites",
                "_closeness",
                "_km",
                "_rank",
                "_code"
            )
        )

    def _placed(self, df: DataFrame, lat: ColumnOrName, lon: ColumnOrName) -> DataFrame:
        return df.withColumns({"_lat": column(lat), "_lon": column(lon)}).withColumns(
            self._axes
        )


def _axes(lat: str, lon: str) -> dict[str, Column]:
    return dict(zip(_AXES, cartesian_km(lat, lon), strict=True))


def _site_with_distance(site: Column) -> Column:
    distance = haversine_km("_lat", "_lon", site["_lat"], site["_lon"])
    return F.struct(
        distance.alias("km"), site["rank"].alias("rank"), site["code"].alias("code")
    )


def _dot_product(site: Column) -> Column:
    x, y, z = (site[axis] * F.col(axis) for axis in _AXES)
    return x + y + z


def _candidate_sites() -> Column:
    """Return the first site with the largest dot product, or all sites in case of a near tie.

    Dot products rank sites in the same order as distances and are much cheaper to compute.
    """
    largest = F.array_max("_closeness")
    second_largest = F.array_max(F.array_remove("_closeness", largest))
    nearest = F.slice("_sites", F.array_position("_closeness", largest).cast("int"), 1)
    return F.when(
        largest - second_largest < _DOT_PRODUCT_TOLERANCE, F.col("_sites")
    ).otherwise(nearest)


def detect_close_encounters(
    states: DataFrame, horizontal_km: float = 5.556, vertical_m: float = 300.0
) -> DataFrame:
    """Find pairs of airborne aircraft within both separation limits in the same poll.

    Reports are only compared within the same poll, cube and altitude layer. Cubes and layers are
    three times the separation limits, so each report is replicated to about eight buckets. The
    join is salted to distribute skewed buckets across tasks.
    """
    grid = CubeGrid(3 * horizontal_km)
    layer_m = 3 * vertical_m
    altitude = F.col("baro_altitude")
    reports = materialize_to_parquet(
        get_timestamped_reports(
            states, "latitude", "longitude", "baro_altitude", "on_ground"
        )
        .filter(is_airborne() & is_finite(altitude))
        .drop("on_ground")
    )
    cube_id = grid.cube(*cartesian_km("latitude", "longitude"))
    bucketed = reports.withColumns(
        {"cube": cube_id, "layer": F.floor(altitude / layer_m)}
    )
    layers = F.sequence(
        *(F.floor((altitude + sign * vertical_m) / layer_m) for sign in (-1, 1))
    )
    replicated = grid.spread(reports, horizontal_km).withColumn(
        "layer", F.explode(layers)
    )
    distance = haversine_km("a.latitude", "a.longitude", "b.latitude", "b.longitude")
    return (
        salted_join(bucketed, replicated, ["cube", "api_timestamp", "layer"])
        .filter(F.col("a.icao24") < F.col("b.icao24"))
        .select(
            "api_timestamp",
            F.col("a.icao24").alias("icao24_a"),
            F.col("b.icao24").alias("icao24_b"),
            distance.alias("distance_km"),
            F.abs(F.col("a.baro_altitude") - F.col("b.baro_altitude")).alias(
                "vertical_m"
            ),
        )
        .filter(
            (F.col("vertical_m") < vertical_m) & (F.col("distance_km") < horizontal_km)
        )
    )


def find_nearby_traffic(
    targets: DataFrame, traffic: DataFrame, radius_km: float, within_seconds: int
) -> DataFrame:
    """Find nearby aircraft and their minimum distance for each target aircraft and timestamp.

    ``targets`` is replicated to every cube and time slot in range, so it should be the smaller
    side of the join.
    """
    grid = CubeGrid(2 * radius_km)
    slot_seconds = 2 * within_seconds + 1
    timestamp = F.col("api_timestamp")
    slots = periods_between(
        timestamp - within_seconds, timestamp + within_seconds, slot_seconds
    )
    replicated = grid.spread(targets, radius_km).withColumn("slot", F.explode(slots))
    cube_id = grid.cube(*cartesian_km("latitude", "longitude"))
    bucketed = traffic.withColumns(
        {"cube": cube_id, "slot": period_index(timestamp, slot_seconds)}
    )
    time_diff = F.abs(F.col("a.api_timestamp") - F.col("b.api_timestamp"))
    distance = haversine_km("a.latitude", "a.longitude", "b.latitude", "b.longitude")
    return (
        salted_join(bucketed, replicated, ["cube", "slot"])
        .filter(
            (F.col("a.icao24") != F.col("b.icao24")) & (time_diff <= within_seconds)
        )
        .groupBy(
            "b.icao24", "b.api_timestamp", F.col("a.icao24").alias("nearby_icao24")
        )
        .agg(F.min(distance).alias("min_distance_km"))
        .filter(F.col("min_distance_km") <= radius_km)
    )
