"""Build and analyse flight tracks: the cleaned, time-ordered reports of each flight."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.clock import MINUTE, period_index, utc_date
from skyledger.functions.geo import haversine_km, interpolate, interpolate_longitude
from skyledger.functions.values import is_airborne
from skyledger.operators.cleaning import REPORT_KEY, clean_states
from skyledger.operators.flights import flight_id, is_flight, segmentation_rule

POSITION_COLUMNS = ("latitude", "longitude")

# Maximum plausible ground speed for a civil aircraft, in m/s.
MAX_SPEED = 350

# A flight that ends within this distance of its start is a circuit or a ground stay.
CIRCUIT_KM = 30

# Maps each array column of an assembled track to its source report column.
TRACK_ARRAY_COLUMNS = {
    "times": "api_timestamp",
    "latitudes": "latitude",
    "longitudes": "longitude",
    "altitudes": "baro_altitude",
}

# Maps each cruise average to its source report column.
CRUISE_MEASURES = {"cruise_altitude": "baro_altitude", "cruise_speed": "velocity"}

_SUM_COUNT_TYPE = "struct<total: double, readings: bigint>"


def build_flight_points(states: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return cleaned reports that belong to flights, with timestamp, ground flag and ``fields``.

    Each row also has its ``flight_id``, the flight's ``row_count``, and three report structs: the
    flight's ``first`` and ``last``, and ``previous``, which is null for the first point.
    """
    reports = clean_states(states, (*REPORT_KEY, "on_ground", *fields))
    points = segmentation_rule(fields).members(reports, keep=is_flight())
    return points.withColumnRenamed("run", "segment").withColumn(
        "flight_id", flight_id()
    )


def step_km() -> Column:
    """Return the great-circle distance from the flight's previous report."""
    return haversine_km("previous.latitude", "previous.longitude", *POSITION_COLUMNS)


def is_plausible_step() -> Column:
    """Return true if a previous report exists and the implied speed is at most ``MAX_SPEED``."""
    elapsed_seconds = F.col("api_timestamp") - F.col("previous.api_timestamp")
    return 1000 * step_km() <= MAX_SPEED * elapsed_seconds


def direct_km() -> Column:
    """Return the great-circle distance between a flight's first and last reports."""
    return haversine_km(
        "first.latitude", "first.longitude", "last.latitude", "last.longitude"
    )


def per_flight(value: Column) -> Column:
    """Aggregate a value that is constant within a flight, evaluating it only on the first point."""
    return F.max(F.when(F.isnull("previous"), value))


def compute_path_lengths(states: DataFrame) -> DataFrame:
    """Compute each flight's path length, longest step, direct distance and detour ratio."""
    direct_distance = F.col("direct_km")
    return (
        build_flight_points(states, POSITION_COLUMNS)
        .withColumn("step", step_km())
        .groupBy("flight_id")
        .agg(
            F.sum("step").alias("path_km"),
            F.max("step").alias("longest_step_km"),
            per_flight(direct_km()).alias("direct_km"),
        )
        .withColumn(
            "detour_ratio",
            F.when(direct_distance >= 1, F.col("path_km") / direct_distance),
        )
    )


def assemble_tracks(states: DataFrame) -> DataFrame:
    """Return one row per flight, with its track as four parallel arrays sorted by time.

    A track has at most one point per poll, so array size is bounded by flight duration.
    """
    track = F.sort_array(F.collect_list(F.struct(*TRACK_ARRAY_COLUMNS.values())))
    return (
        build_flight_points(states, ("callsign", *POSITION_COLUMNS, "baro_altitude"))
        .withColumn("flight_date", utc_date("first.api_timestamp"))
        .groupBy("flight_id", "first.callsign", "flight_date")
        .agg(track.alias("track"))
        .withColumns(
            {
                name: F.col("track")[source]
                for name, source in TRACK_ARRAY_COLUMNS.items()
            }
        )
        .drop("track")
    )


def resample_tracks(states: DataFrame, every: int = MINUTE) -> DataFrame:
    """Resample each flight's position at multiples of ``every`` seconds by linear interpolation.

    Each report generates the samples since the previous report, so no full track is collected.
    """
    time = F.col("api_timestamp")
    sample_time = F.col("sample_ts")
    previous_time = F.coalesce(F.col("previous.api_timestamp"), time - 1)
    first = (period_index(previous_time, every) + 1) * every
    last = period_index(time, every) * every
    fraction = (sample_time - previous_time) / (time - previous_time)

    def interpolate_field(name: str) -> Column:
        interpolate_fn = interpolate_longitude if name == "longitude" else interpolate
        interpolated = interpolate_fn(f"previous.{name}", name, fraction)
        return (
            F.when(sample_time == time, F.col(name)).otherwise(interpolated).alias(name)
        )

    fields = (*POSITION_COLUMNS, "baro_altitude")
    sample_times = F.when(first <= last, F.sequence(first, last, F.lit(every)))
    return (
        build_flight_points(states, fields)
        .withColumn("sample_ts", F.explode(sample_times))
        .select(
            "flight_id",
            "sample_ts",
            *map(interpolate_field, fields),
            F.when(sample_time == time, 0)
            .otherwise(time - previous_time)
            .alias("gap_seconds"),
        )
    )


def compute_flight_phases(
    states: DataFrame, level_rate: float = 2.5, layer_m: float = 300
) -> DataFrame:
    """Compute each flight's minutes per phase (climb, level, descent, ground) and cruise averages.

    Time since the previous report is attributed to the current report's phase, which is unknown if
    the ground flag is null. Unlike the flights table averages, which include climb and taxiing,
    cruise covers only level flight within two altitude layers of the top layer. To ignore a single
    altitude outlier, the top layer is the highest with more than one level report, falling back to
    the highest with any.
    """
    elapsed_seconds = F.col("api_timestamp") - F.col("previous.api_timestamp")
    altitude_delta = F.col("baro_altitude") - F.col("previous.baro_altitude")
    rate = F.coalesce("vertical_rate", altitude_delta / elapsed_seconds)
    phase = F.col("phase")
    airborne_phase = F.when(rate > level_rate, "climb").when(
        rate < -level_rate, "descent"
    )
    report_phase = F.when(F.col("on_ground"), "ground").when(
        is_airborne() & rate.isNotNull(), airborne_phase.otherwise("level")
    )
    phases = ("climb", "level", "descent", "ground", "unknown")
    measures = CRUISE_MEASURES.values()
    layer = F.when(
        phase == "level", F.floor(F.col("baro_altitude") / layer_m).cast("double")
    )
    layer_stats = (
        build_flight_points(states, ("baro_altitude", "velocity", "vertical_rate"))
        .filter(F.isnotnull("previous"))
        .withColumn("phase", report_phase.otherwise("unknown"))
        .groupBy("flight_id", layer.alias("layer"))
        .agg(
            (F.count_if(layer.isNotNull()) > 1).alias("is_held"),
            *(
                F.sum(F.when(phase == name, elapsed_seconds).otherwise(0)).alias(name)
                for name in phases
            ),
            *(
                F.struct(F.sum(name), F.count(name)).cast(_SUM_COUNT_TYPE).alias(name)
                for name in measures
            ),
        )
    )
    top_layer = F.max(F.struct("is_held", "layer")).over(
        Window.partitionBy("flight_id")
    )["layer"]

    def cruise_mean(name: str) -> Column:
        sum_count = F.when(F.col("is_cruise"), F.col(name))
        return F.try_divide(F.sum(sum_count["total"]), F.sum(sum_count["readings"]))

    return (
        layer_stats.withColumn("is_cruise", F.abs(F.col("layer") - top_layer) <= 2)
        .groupBy("flight_id")
        .agg(
            *((F.sum(name) / MINUTE).alias(f"{name}_min") for name in phases),
            *(
                cruise_mean(name).alias(output_col)
                for output_col, name in CRUISE_MEASURES.items()
            ),
        )
    )
