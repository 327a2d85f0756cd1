"""Flight duration prediction at departure time.

A linear regression on route distance provides the baseline. Multiplicative corrections by route,
carrier and aircraft are then fitted in turn to the residual error. Factors based on few flights
are shrunk towards 1, giving a smooth fallback for rare and unseen values.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.geo import haversine_km
from skyledger.functions.values import carrier_code, is_finite
from skyledger.operators.routes import ROUTE_KEY
from skyledger.runtime import broadcast_if_small, materialize

# Grouping keys for each correction, and the flight count at which it gets half weight.
_CORRECTION_LEVELS = ((ROUTE_KEY, 3), (["carrier_code"], 10), (["icao24"], 5))


def predict_durations(
    training: DataFrame, departures: DataFrame, airports: DataFrame
) -> DataFrame:
    """Add ``predicted_min`` to departures using only aircraft, callsign, origin and destination.

    The result is empty if there is no training data.
    """
    positions = broadcast_if_small(
        airports.select("airport_icao", "latitude", "longitude")
    )
    actual = F.col("duration_min")
    estimate = F.col("predicted_min")
    train_df = materialize(
        _add_features(
            training.filter(is_finite(actual) & (actual > 0)), positions
        ).select(*ROUTE_KEY, "carrier_code", "icao24", "route_km", actual)
    )
    mean, slope, intercept = train_df.agg(
        F.avg(actual),
        F.regr_slope(actual, "route_km"),
        F.regr_intercept(actual, "route_km"),
    ).first()
    baseline = F.coalesce(
        F.lit(intercept) + F.lit(slope) * F.col("route_km"), F.lit(mean)
    )
    train_df, predictions = (
        df.filter(baseline.isNotNull()).withColumn(
            "predicted_min", F.greatest(baseline, F.lit(1.0))
        )
        for df in (train_df, _add_features(departures, positions))
    )
    for keys, prior_count in _CORRECTION_LEVELS:
        weight = F.count("*") / (F.count("*") + prior_count)
        median_ratio = F.percentile_approx(actual / estimate, 0.5, 1000)
        factors = broadcast_if_small(
            train_df.groupBy(*keys).agg(F.pow(median_ratio, weight).alias("factor"))
        )
        train_df, predictions = (
            _apply_correction(df, factors, keys) for df in (train_df, predictions)
        )
    return predictions.select(*departures.columns, estimate)


def _add_features(flights: DataFrame, positions: DataFrame) -> DataFrame:
    for airport_col in ROUTE_KEY:
        airport_lookup = positions.toDF(
            airport_col, f"{airport_col}_lat", f"{airport_col}_lon"
        )
        flights = flights.join(airport_lookup, airport_col, "left")
    coord_cols = (
        f"{airport_col}_{axis}" for airport_col in ROUTE_KEY for axis in ("lat", "lon")
    )
    return flights.withColumns(
        {"route_km": haversine_km(*coord_cols), "carrier_code": carrier_code()}
    )


def _apply_correction(
    flights: DataFrame, factors: DataFrame, join_keys: list[str]
) -> DataFrame:
    corrected = F.col("predicted_min") * F.coalesce("factor", F.lit(1.0))
    return (
        flights.join(factors, join_keys, "left")
        .withColumn("predicted_min", corrected)
        .drop("factor")
    )
