"""Daily airport movement forecasts using a linear trend and multiplicative weekday seasonality.

Outlier days, such as closures and traffic spikes, are excluded from the fit. Weekday factors for
low-traffic airports are shrunk towards the network-wide pattern, and slopes are shrunk towards
zero according to their statistical uncertainty.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.learning.holdout import HOLDOUT_DAYS, in_last_days
from skyledger.operators.airports import daily_movement_counts
from skyledger.runtime import materialize

# Prior weight of the network-wide weekday factor, as a pseudo-count of airport movements.
_NETWORK_PRIOR_WEIGHT = 500

# Slopes within this many standard errors of zero are ignored; shrinkage decreases beyond that.
_SLOPE_STANDARD_ERRORS = 2


def forecast_movements(history: DataFrame, targets: DataFrame) -> DataFrame:
    """Add ``predicted_movements`` to the airports and dates in ``targets``.

    ``history`` has ``total_movements`` for each ``airport_icao`` and ``flight_date``.
    """
    day_offset = F.unix_date("flight_date") - F.col("middle_day")
    prediction = (F.col("level") + F.col("slope") * day_offset) * F.col("factor")
    return (
        targets.withColumn("weekday", F.weekday("flight_date"))
        .join(_fit_seasonal_trend(history), ["airport_icao", "weekday"], "left")
        .select(
            *targets.columns,
            F.greatest(prediction, F.lit(0.0)).alias("predicted_movements")
        )
    )


def backtest_forecast(flights: DataFrame) -> DataFrame:
    """Forecast the last week from earlier days. Return no rows with under two weeks of data."""
    date_count = F.count("*").over(Window.partitionBy("airport_icao"))
    daily_counts = materialize(
        daily_movement_counts(flights)
        .withColumn("dates", date_count)
        .filter(F.col("dates") >= 2 * HOLDOUT_DAYS)
    )
    is_holdout = in_last_days(daily_counts)
    actuals = daily_counts.filter(is_holdout).select(
        "airport_icao",
        "flight_date",
        F.col("total_movements").alias("actual_movements"),
    )
    return forecast_movements(daily_counts.filter(~is_holdout), actuals)


def _fit_seasonal_trend(history: DataFrame) -> DataFrame:
    """Return one row per airport and weekday with its seasonal ``factor`` and the airport's trend."""
    movements = F.col("total_movements")
    network_factor = F.col("network_factor")
    airport_window = Window.partitionBy("airport_icao")
    weekday_window = Window.partitionBy("airport_icao", "weekday")
    history = history.withColumn("weekday", F.weekday("flight_date"))
    overall_mean = history.agg(F.avg(movements)).scalar()
    weekday_means = history.groupBy("weekday").agg(
        F.avg(movements).alias("weekday_mean")
    )

    expected = (
        F.median(F.try_divide(movements, network_factor)).over(airport_window)
        * network_factor
    )
    is_inlier = F.abs(movements - expected) <= 4 * F.sqrt(expected + 1) + expected / 3
    inlier_mean = F.when(
        F.isnotnull("ordinary"), F.avg("ordinary").over(airport_window)
    )
    factor = (
        F.zeroifnull(F.sum("ordinary").over(weekday_window))
        + _NETWORK_PRIOR_WEIGHT * network_factor
    ) / (F.zeroifnull(F.sum("counted").over(weekday_window)) + _NETWORK_PRIOR_WEIGHT)

    deseasonalized = F.try_divide("ordinary", "factor")
    day = F.unix_date("flight_date")
    r_squared = F.regr_r2(deseasonalized, day).over(airport_window)
    degrees_of_freedom = F.regr_count(deseasonalized, day).over(airport_window) - 2
    shrinkage = F.try_divide(
        _SLOPE_STANDARD_ERRORS**2 * (1 - r_squared), r_squared * degrees_of_freedom
    )
    slope = F.regr_slope(deseasonalized, day).over(airport_window) * F.greatest(
        1 - shrinkage, F.lit(0.0)
    )
    return (
        history.join(weekday_means, "weekday")
        .withColumn("network_factor", F.try_divide("weekday_mean", overall_mean))
        .withColumn("ordinary", F.when(is_inlier, movements))
        .withColumn("counted", inlier_mean)
        .withColumn("factor", factor)
        .select(
            "airport_icao",
            "weekday",
            "factor",
            F.regr_avgy(deseasonalized, day).over(airport_window).alias("level"),
            F.regr_avgx(deseasonalized, day).over(airport_window).alias("middle_day"),
            F.zeroifnull(slope).alias("slope"),
        )
        .distinct()
    )
