"""Score flights by how far they deviate from the baseline profile of their peer group.

A profile is a flight's altitude, speed and detour in each of five phases. Its peers are flights of
the same aircraft category on the same route or, if there are too few, over a similar distance.
Deviations are centred on the peer median and scaled by the interquartile range (IQR), both of
which are robust to outliers.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.geo import haversine_km
from skyledger.functions.values import (
    expand_struct_once,
    has_route,
    is_airborne,
    is_finite,
)
from skyledger.operators.flights import (
    add_flight_distance,
    attach_nearest_airports,
    flight_endpoint_columns,
)
from skyledger.operators.incidents import attribute_alerts
from skyledger.operators.proximity import SiteIndex
from skyledger.operators.routes import ROUTE_KEY
from skyledger.operators.tracks import (
    CIRCUIT_KM,
    POSITION_COLUMNS,
    direct_km,
    build_flight_points,
    is_plausible_step,
)
from skyledger.runtime import broadcast_if_small, materialize

NUM_PHASES = 5

# Minimum scale per measure (m, m/s, km), so near-identical peers do not inflate small deviations.
_MIN_SCALES = {"altitude": 300.0, "speed": 10.0, "detour": 5.0}

# A track that starts or ends above this altitude is partial, and is compared with partial tracks.
_ALOFT_THRESHOLD_M = 1500

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349

_FLIGHT_COLUMNS = (
    "flight_id",
    "icao24",
    "departure_ts",
    "arrival_ts",
    *ROUTE_KEY,
    "has_jumps",
)


def build_flight_profiles(states: DataFrame, airports: DataFrame) -> DataFrame:
    """Return the mean airborne ``value`` for each flight, ``phase`` and ``measure``.

    Phases are based on distance, so ground time does not shift them. Circuits end near their
    origin, so they use elapsed time instead. A report that follows an implausible step sets
    ``has_jumps`` and is excluded from the means.
    """
    flight_attributes = {
        **flight_endpoint_columns(),
        "category": F.col("first.category"),
        "found_aloft": (F.col("first.baro_altitude") > _ALOFT_THRESHOLD_M).eqNullSafe(
            True
        ),
        "lost_aloft": (F.col("last.baro_altitude") > _ALOFT_THRESHOLD_M).eqNullSafe(
            True
        ),
    }
    point_metrics = F.struct(
        haversine_km("origin_lat", "origin_lon", *POSITION_COLUMNS).alias("flown"),
        haversine_km(*POSITION_COLUMNS, "dest_lat", "dest_lon").alias("remaining"),
        is_plausible_step().alias("is_plausible"),
    )
    via_km = F.col("flown") + F.col("remaining")
    departure = F.col("departure_ts")
    time_progress = (F.col("api_timestamp") - departure) / (
        F.col("arrival_ts") - departure
    )
    progress = F.when(direct_km() >= CIRCUIT_KM, F.col("flown") / via_km).otherwise(
        time_progress
    )
    phase = F.least(F.floor(NUM_PHASES * progress) + 1, F.lit(NUM_PHASES)).cast("int")

    def airborne_mean(value: Column) -> Column:
        return F.avg(F.when(is_airborne() & F.col("is_plausible"), value))

    phases = (
        build_flight_points(
            states, (*POSITION_COLUMNS, "baro_altitude", "velocity", "category")
        )
        .withColumns(flight_attributes)
        .select("*", expand_struct_once(point_metrics))
        .groupBy("flight_id", "icao24", *flight_attributes, phase.alias("phase"))
        .agg(
            airborne_mean(F.col("baro_altitude")).alias("altitude"),
            airborne_mean(F.col("velocity")).alias("speed"),
            airborne_mean(via_km).alias("via_km"),
            F.count_if(~F.col("is_plausible")).alias("jumps"),
        )
        .withColumn(
            "has_jumps", F.max("jumps").over(Window.partitionBy("flight_id")) > 0
        )
    )
    id_columns = [
        *_FLIGHT_COLUMNS,
        "category",
        "found_aloft",
        "lost_aloft",
        "traveled_distance",
        "phase",
    ]
    return (
        attach_nearest_airports(
            add_flight_distance(phases), SiteIndex.of_airports(airports)
        )
        .withColumn("detour", F.col("via_km") - F.col("traveled_distance"))
        .unpivot(id_columns, list(_MIN_SCALES), "measure", "value")
        .filter(is_finite("value"))
    )


def score_trajectories(
    profiles: DataFrame, alerts: DataFrame, min_peers: int = 15, threshold: float = 3.0
) -> DataFrame:
    """Return the anomaly ``score`` and largest deviation for each flight with a profile.

    The score is the root mean square of the flight's robust z-scores. ``is_unusual`` flags scores
    above ``threshold`` on flights with no matching ``alerts`` and no position jumps. Jumps are
    excluded because they indicate bad data or a shared ICAO address.
    """
    deviation = F.col("deviation")
    max_deviation = F.max(F.struct(F.abs(deviation), "measure", "phase", deviation))
    scored = (
        _add_peer_deviations(materialize(profiles), min_peers)
        .groupBy(*_FLIGHT_COLUMNS)
        .agg(
            F.sqrt(F.avg(deviation * deviation)).alias("score"),
            *(
                max_deviation[name].alias(f"worst_{name}")
                for name in ("measure", "phase", "deviation")
            ),
        )
    )
    is_explained = F.col("fired_rule") | F.col("has_jumps")
    return (
        attribute_alerts(alerts, scored, "right")
        .groupBy(*scored.columns)
        .agg((F.count("anomaly_type") > 0).alias("fired_rule"))
        .withColumn("is_unusual", (F.col("score") > threshold) & ~is_explained)
    )


def _add_peer_deviations(profiles: DataFrame, min_peers: int) -> DataFrame:
    """Add each value's ``deviation`` from the most specific peer group that is large enough."""
    distance_bucket = F.floor(F.log2(F.col("traveled_distance") + 1))
    base_keys = ("phase", "measure", "found_aloft", "lost_aloft")
    peer_keys = [
        F.when(has_route(), F.xxhash64(F.lit(0), *base_keys, "category", *ROUTE_KEY)),
        F.xxhash64(F.lit(1), *base_keys, "category", distance_bucket),
        F.xxhash64(F.lit(2), *base_keys, distance_bucket),
    ]
    is_broadest = F.col("breadth") == len(peer_keys) - 1
    quartiles = F.percentile_approx("value", [0.25, 0.5, 0.75], 1000)
    baselines = broadcast_if_small(
        profiles.select(
            "value", F.posexplode(F.array(*peer_keys)).alias("breadth", "peers")
        )
        .filter(F.isnotnull("peers"))
        .groupBy("breadth", "peers")
        .agg(F.count("*").alias("flights"), quartiles.alias("quartiles"))
        .filter(is_broadest | (F.col("flights") >= min_peers))
        .select("peers", "quartiles")
    )
    profiles = profiles.withColumn("norm", F.lit(None))
    for peer_key in peer_keys:
        profiles = profiles.withColumn("peers", peer_key).join(
            baselines, "peers", "left"
        )
        profiles = profiles.withColumn("norm", F.coalesce("norm", "quartiles")).drop(
            "quartiles"
        )

    q1, median, q3 = (F.col("norm")[i] for i in range(3))
    min_scales = F.create_map(
        *(F.lit(item) for pair in _MIN_SCALES.items() for item in pair)
    )
    scale = F.greatest((q3 - q1) / _NORMAL_IQR, min_scales[F.col("measure")])
    return profiles.withColumn("deviation", (F.col("value") - median) / scale)
