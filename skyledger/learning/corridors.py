"""Trajectory clustering to identify traffic corridors and approach paths.

A track's shape is a vector of its positions at fixed progress fractions. Divisive clustering
starts with one cluster per origin-destination pair and repeatedly splits clusters that exceed the
spread threshold along their highest-variance coordinate. The number of corridors per route need
not be known in advance, and each iteration takes one aggregation and one join. Final approaches
are clustered the same way, starting from one cluster per airport.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from skyledger.functions.geo import (
    cartesian_km,
    haversine_km,
    interpolate,
    interpolate_longitude,
)
from skyledger.functions.values import expand_struct_once
from skyledger.operators.proximity import SiteIndex
from skyledger.operators.tracks import (
    CIRCUIT_KM,
    POSITION_COLUMNS,
    direct_km,
    build_flight_points,
    is_plausible_step,
)
from skyledger.runtime import materialize, materialize_to_parquet

# Progress fractions at which tracks are sampled; denser on departure and approach.
PROGRESS_FRACTIONS = (0.03, 0.1, 0.2, 0.35, 0.5, 0.65, 0.8, 0.9, 0.97)

# Half the width of an airway: four nautical miles.
MAX_SPREAD_KM = 7.4

APPROACH_KM = 25
MAX_APPROACH_SPREAD_KM = 2.5
ANY_ORIGIN = "*"

_COORDINATE_INDICES = range(3 * len(PROGRESS_FRACTIONS))


def build_track_shapes(
    points: DataFrame, airports: DataFrame, min_km: float = CIRCUIT_KM
) -> DataFrame:
    """Return each flight's ``origin``, ``destination`` and ``shape`` (x, y, z per sample point).

    ``points`` is the output of ``build_flight_points``. Endpoints are labelled by airport, falling
    back to their one-degree grid cell. Ground-only tracks and circuits, which end within
    ``min_km`` of their start, follow no corridor and are excluded.
    """
    flights = _find_stage_crossings(points, _route_progress, F.min).filter(
        direct_km() >= min_km
    )
    airport_index = SiteIndex.of_airports(airports)
    for endpoint, name in (("first", "origin"), ("last", "destination")):
        lat, lon = (F.col(endpoint)[axis] for axis in POSITION_COLUMNS)
        cell = F.format_string("(%d,%d)", F.floor(lat), F.floor(lon))
        flights = airport_index.attach(flights, lat, lon, name).withColumn(
            name, F.coalesce(name, cell)
        )

    def sample_position(crossing: Column, fraction: Column) -> Column:
        """Return the crossing position; interpolate between endpoints if bad track data hides it."""
        fallback = _interpolate_position(F.col("first"), F.col("last"), fraction)
        return F.when(crossing.isNull(), fallback).otherwise(
            _crossing_position(crossing)
        )

    shape = F.flatten(
        F.zip_with("passages", _progress_fractions_array(), sample_position)
    )
    return flights.select("flight_id", "origin", "destination", shape.alias("shape"))


def build_approach_shapes(points: DataFrame, airports: DataFrame) -> DataFrame:
    """Like ``build_track_shapes``, for the last ``APPROACH_KM`` of flights ending at an airport.

    The origin is set to ``ANY_ORIGIN`` so arrivals from different origins can share a cluster.
    After a hold or a go-around, the last attempt is used.
    """
    flights = _find_stage_crossings(points, _approach_progress, F.max).filter(
        F.forall("passages", F.isnotnull)
    )
    shape = F.flatten(F.transform("passages", _crossing_position))
    return (
        SiteIndex.of_airports(airports)
        .attach(flights, "last.latitude", "last.longitude", "destination")
        .filter(F.isnotnull("destination"))
        .select(
            "flight_id",
            F.lit(ANY_ORIGIN).alias("origin"),
            "destination",
            shape.alias("shape"),
        )
    )


def assign_corridors(
    shapes: DataFrame, max_spread_km: float = MAX_SPREAD_KM
) -> DataFrame:
    """Add ``corridor_id`` to shapes, splitting clusters until no spread exceeds ``max_spread_km``.

    The spread is the root mean square distance of the tracks from their centre line.
    """
    if max_spread_km <= 0:
        raise ValueError("a corridor needs some width")
    split_axis = F.array_position("variances", F.array_max("variances")).cast("int") - 1
    split_side = (F.col("shape")[F.col("axis")] > F.col("cut")).cast("int")
    pending = materialize(
        shapes.withColumn(
            "corridor_id", F.format_string("%s-%s/", "origin", "destination")
        )
    )
    converged = []
    while not converged or not pending.isEmpty():
        splits = (
            _summarize_corridors(pending.groupBy("corridor_id"))
            .filter(F.col("spread_km") > max_spread_km)
            .select(
                "corridor_id",
                split_axis.alias("axis"),
                F.col("centre")[split_axis].alias("cut"),
            )
        )
        shapes_with_side = materialize_to_parquet(
            pending.join(splits, "corridor_id", "left").select(
                *pending.columns, split_side.alias("side")
            )
        )
        converged.append(shapes_with_side.filter(F.isnull("side")).drop("side"))
        pending = (
            shapes_with_side.filter(F.isnotnull("side"))
            .withColumn("corridor_id", F.concat("corridor_id", "side"))
            .drop("side")
        )
    assignments = reduce(DataFrame.unionByName, converged)
    return assignments.withColumn(
        "corridor_id", F.regexp_replace("corridor_id", "/$", "")
    )


def learn_corridors(
    states: DataFrame,
    airports: DataFrame,
    max_spread_km: float = MAX_SPREAD_KM,
    max_approach_spread_km: float = MAX_APPROACH_SPREAD_KM,
) -> DataFrame:
    """Return one row per track cluster with its endpoints, flight count, spread and centre line.

    ``kind`` is ``route`` or ``approach``. Singleton clusters do not represent a recurring traffic
    pattern, so they are retained but flagged with ``is_unassigned``.
    """
    points = materialize_to_parquet(
        build_flight_points(states, POSITION_COLUMNS).filter(is_plausible_step())
    )
    routes = assign_corridors(build_track_shapes(points, airports), max_spread_km)
    approaches = assign_corridors(
        build_approach_shapes(points, airports), max_approach_spread_km
    )
    kind = (
        F.when(F.col("origin") == ANY_ORIGIN, "approach")
        .otherwise("route")
        .alias("kind")
    )
    clusters = routes.unionByName(approaches).groupBy(
        "corridor_id", kind, "origin", "destination"
    )
    corridors = _summarize_corridors(clusters).withColumn(
        "is_unassigned", F.col("num_flights") == 1
    )
    centre_points = F.array(
        *(F.slice("centre", i + 1, 3) for i in _COORDINATE_INDICES[::3])
    )
    latitudes = F.transform(
        centre_points, lambda xyz: F.degrees(F.atan2(xyz[2], F.hypot(xyz[0], xyz[1])))
    )
    longitudes = F.transform(
        centre_points, lambda xyz: F.degrees(F.atan2(xyz[1], xyz[0]))
    )
    centre_lines = corridors.withColumns(
        {"latitudes": latitudes, "longitudes": longitudes}
    )
    return centre_lines.drop("centre", "variances")


def _progress_fractions_array() -> Column:
    return F.lit(list(PROGRESS_FRACTIONS))


def _find_stage_crossings(
    points: DataFrame,
    progress_fn: Callable[[str, str], Column],
    agg_fn: Callable[[Column], Column],
) -> DataFrame:
    """Find the segment crossing each progress fraction per flight; ``agg_fn`` resolves repeats."""
    prev_progress = F.col("before")
    progress = F.col("now")
    target = F.col("goal")
    segment_progress = F.struct(
        progress_fn("previous.latitude", "previous.longitude").alias("before"),
        progress_fn(*POSITION_COLUMNS).alias("now"),
    )
    crossing = F.struct(
        "api_timestamp",
        ((target - prev_progress) / (progress - prev_progress)).alias("share"),
        "previous",
        *POSITION_COLUMNS,
    )
    crossing_aggs = (
        agg_fn(F.when(target == fraction, F.col("passage")))
        for fraction in PROGRESS_FRACTIONS
    )
    return (
        points.select("*", expand_struct_once(segment_progress))
        .withColumn(
            "goal",
            F.explode(
                F.filter(
                    _progress_fractions_array(),
                    lambda x: (prev_progress < x) & (x <= progress),
                )
            ),
        )
        .withColumn("passage", crossing)
        .groupBy("flight_id", "first", "last")
        .agg(F.array(*crossing_aggs).alias("passages"))
    )


def _crossing_position(passage: Column) -> Column:
    return _interpolate_position(passage["previous"], passage, passage["share"])


def _approach_progress(lat: str, lon: str) -> Column:
    return 1 - haversine_km(lat, lon, "last.latitude", "last.longitude") / APPROACH_KM


def _route_progress(lat: str, lon: str) -> Column:
    """Return distance-based progress from 0 (start) to 1 (end), ignoring waiting or holding time."""
    from_start_km = haversine_km("first.latitude", "first.longitude", lat, lon)
    return F.try_divide(
        from_start_km,
        from_start_km + haversine_km(lat, lon, "last.latitude", "last.longitude"),
    )


def _interpolate_position(start: Column, end: Column, fraction: Column) -> Column:
    lat = interpolate(start["latitude"], end["latitude"], fraction)
    lon = interpolate_longitude(start["longitude"], end["longitude"], fraction)
    return F.array(*cartesian_km(lat, lon))


def _summarize_corridors(corridors: GroupedData) -> DataFrame:
    """Compute each cluster's size, spread, and per-coordinate mean and variance."""

    def aggregate_coordinates(agg_name: str) -> Column:
        return F.expr(
            f"array({', '.join(f'{agg_name}(shape[{i}])' for i in _COORDINATE_INDICES)})"
        )

    total_variance = F.aggregate("variances", F.lit(0.0), lambda acc, x: acc + x)
    return corridors.agg(
        F.count("*").alias("num_flights"),
        aggregate_coordinates("avg").alias("centre"),
        aggregate_coordinates("var_pop").alias("variances"),
    ).withColumn("spread_km", F.sqrt(total_variance / len(PROGRESS_FRACTIONS)))
