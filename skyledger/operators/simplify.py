"""Track simplification using Douglas-Peucker with a time-synchronised distance metric.

A span is the section of a track between two retained points. A point's error is its distance from
the position linearly interpolated between the span's endpoints at the same timestamp. Each span is
recursively split at its maximum-error point until no error exceeds the tolerance.

Spans are independent of each other. Those too large for one task are split with joins and
aggregations; the rest are simplified in NumPy, vectorised over each Arrow batch.
"""

import sys
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.geo import (
    EARTH_RADIUS_KM,
    haversine_km,
    interpolate,
    interpolate_longitude,
)
from skyledger.operators.tracks import POSITION_COLUMNS, build_flight_points
from skyledger.runtime import broadcast_if_small, materialize, materialize_to_parquet

# Pickle this module by value so executors can run the NumPy step without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_SPAN_POINTS = 100_000

_POINT_COLUMNS = ("api_timestamp", *POSITION_COLUMNS)
_SPAN_KEY = ["flight_id", "span"]


def simplify_tracks(
    states: DataFrame, tolerance_km: float = 1.0, max_span_points: int = MAX_SPAN_POINTS
) -> DataFrame:
    """Return the points needed to reconstruct each flight's track within ``tolerance_km``.

    ``max_span_points`` only controls how the work is distributed; it does not affect the result.
    """
    if max_span_points < 2:
        raise ValueError("a span has at least two points")
    points = build_flight_points(states, POSITION_COLUMNS).select(
        "flight_id",
        F.col("first.api_timestamp").alias("span"),
        F.col("row_count").alias("span_points"),
        *_POINT_COLUMNS,
    )
    spans = (
        _split_long_spans(points, tolerance_km, max_span_points)
        .groupBy(*_SPAN_KEY)
        .agg(
            F.bool_or("opens_flight").alias("opens_flight"),
            F.sort_array(F.collect_list(F.struct(*_POINT_COLUMNS))).alias("points"),
        )
    )
    output_schema = points.select("flight_id", *_POINT_COLUMNS).schema
    return spans.mapInArrow(
        partial(_simplify_batches, tolerance_km=tolerance_km), output_schema
    )


def _split_long_spans(
    points: DataFrame, tolerance_km: float, max_points: int
) -> DataFrame:
    """Run distributed Douglas-Peucker iterations until no span exceeds ``max_points``."""
    within_limit = F.col("span_points") <= max_points
    points = materialize(
        points.withColumn("opens_flight", F.col("api_timestamp") == F.col("span"))
    )
    completed_dfs = []
    while True:
        completed_dfs.append(points.filter(within_limit))
        oversized_df = points.filter(~within_limit).drop("span_points")
        if oversized_df.isEmpty():
            return reduce(DataFrame.unionByName, completed_dfs)
        points = _split_at_max_error(oversized_df, tolerance_km)
        span_sizes = points.groupBy(*_SPAN_KEY).agg(F.count("*").alias("span_points"))
        points = materialize_to_parquet(
            points.join(broadcast_if_small(span_sizes), _SPAN_KEY)
        )


def _split_at_max_error(points: DataFrame, tolerance_km: float) -> DataFrame:
    """Split each span at its maximum error, or keep only its endpoints if within tolerance."""
    time = F.col("api_timestamp")
    span = F.col("span")
    split_time = F.col("cut")
    point = F.struct(*_POINT_COLUMNS)
    endpoints = points.groupBy(*_SPAN_KEY).agg(
        F.min(point).alias("start"), F.max(point).alias("end")
    )
    joined_df = points.join(broadcast_if_small(endpoints), _SPAN_KEY)
    is_endpoint = time.isin(span, F.col("end.api_timestamp"))
    split_points = (
        joined_df.filter(~is_endpoint & (_error_km() > tolerance_km))
        .groupBy(*_SPAN_KEY)
        .agg(F.max_by(time, F.struct(_error_km(), -time)).alias("cut"))
    )
    # The split point belongs to both new spans: it ends the first and starts the second.
    new_spans = F.when(time == split_time, F.array(span, split_time)).when(
        time > split_time, F.array(split_time)
    )
    return (
        joined_df.join(broadcast_if_small(split_points), _SPAN_KEY, "left")
        .filter(split_time.isNotNull() | is_endpoint)
        .withColumn("span", F.explode(new_spans.otherwise(F.array(span))))
        .select(*points.columns)
    )


def _error_km() -> Column:
    start, end = F.col("start"), F.col("end")
    fraction = F.try_divide(
        F.col("api_timestamp") - start["api_timestamp"],
        end["api_timestamp"] - start["api_timestamp"],
    )
    return haversine_km(
        *POSITION_COLUMNS,
        interpolate(start["latitude"], end["latitude"], fraction),
        interpolate_longitude(start["longitude"], end["longitude"], fraction),
    )


def _simplify_batches(
    batches: Iterator[pa.RecordBatch], tolerance_km: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = batch["points"].value_lengths().to_numpy()
        points = batch["points"].flatten()
        ends = np.cumsum(sizes) - 1
        starts = ends - sizes + 1
        columns = (points.field(name).to_numpy() for name in _POINT_COLUMNS)
        keep_mask = _douglas_peucker_mask(*columns, starts, ends, tolerance_km)
        # Adjacent spans share an endpoint, so only a flight's first span emits its start point.
        keep_mask[starts] = batch["opens_flight"].to_numpy(zero_copy_only=False)
        span_indices = np.repeat(np.arange(len(sizes)), sizes)[keep_mask]
        yield pa.RecordBatch.from_arrays(
            [
                batch["flight_id"].take(span_indices),
                *points.filter(keep_mask).flatten(),
            ],
            ["flight_id", *_POINT_COLUMNS],
        )


def _douglas_peucker_mask(
    time: np.ndarray,
    lat: np.ndarray,
    lon: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    tolerance_km: float,
) -> np.ndarray:
    """Return a mask of points to keep in concatenated spans, vectorised over all active spans."""
    keep_mask = np.zeros(len(time), dtype=bool)
    keep_mask[starts] = keep_mask[ends] = True
    while (has_interior := ends - starts > 1).any():
        starts = starts[has_interior]
        ends = ends[has_interior]
        sizes = ends - starts - 1
        offsets = np.cumsum(sizes) - sizes
        start = np.repeat(starts, sizes)
        end = np.repeat(ends, sizes)
        interior = start + 1 + np.arange(sizes.sum()) - np.repeat(offsets, sizes)

        fraction = (time[interior] - time[start]) / (time[end] - time[start])
        dlon = lon[end] - lon[start]
        dlon = np.where(np.abs(dlon) > 180, dlon - 360 * np.sign(dlon), dlon)
        interp_lat = lat[start] + (lat[end] - lat[start]) * fraction
        error = _distance_km(
            lat[interior], lon[interior], interp_lat, lon[start] + dlon * fraction
        )

        max_error = np.fmax.reduceat(error, offsets)
        is_max_error = error == np.repeat(max_error, sizes)
        first_max_indices = np.minimum.reduceat(
            np.where(is_max_error, interior, end), offsets
        )
        needs_split = max_error > tolerance_km
        split_indices = first_max_indices[needs_split]
        keep_mask[split_indices] = True
        starts = np.concatenate([starts[needs_split], split_indices])
        ends = np.concatenate([split_indices, ends[needs_split]])
    return keep_mask


def _distance_km(
    lat1: np.ndarray, lon1: np.ndarray, lat2: np.ndarray, lon2: np.ndarray
) -> np.ndarray:
    dlat = np.radians(lat2 - lat1)
    dlon = np.radians(lon2 - lon1)
    cos_lat_product = np.cos(np.radians(lat1)) * np.cos(np.radians(lat2))
    haversine = np.sin(dlat / 2) ** 2 + cos_lat_product * np.sin(dlon / 2) ** 2
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.clip(haversine, 0, 1)))
