"""Airport traffic metrics from stored flights: trends, spikes, peaks and turnarounds."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    period_index,
    periods_between,
    utc_date,
)
from skyledger.operators.gold import explode_airport_movements
from skyledger.operators.timeline import with_previous
from skyledger.runtime import materialize


def daily_movement_counts(flights: DataFrame) -> DataFrame:
    """Count ``total_movements`` per airport and date, zero-filling over the full date range."""
    daily_counts = materialize(
        explode_airport_movements(flights)
        .groupBy("airport_icao", utc_date("departure_ts").alias("flight_date"))
        .count()
    )
    date_range = daily_counts.agg(
        F.sequence(F.min("flight_date"), F.max("flight_date"))
    ).scalar()
    return (
        daily_counts.select("airport_icao")
        .distinct()
        .withColumn("period", date_range)
        .select("airport_icao", F.explode("period").alias("flight_date"))
        .join(daily_counts, ["airport_icao", "flight_date"], "left")
        .select(
            "airport_icao",
            "flight_date",
            F.zeroifnull("count").alias("total_movements"),
        )
    )


def detect_traffic_spikes(
    flights: DataFrame, baseline_days: int = 7, z_threshold: float = 3
) -> DataFrame:
    """Classify daily airport traffic as spike, drop or normal by z-score against preceding days."""
    movements = F.col("total_movements")
    airport_window = Window.partitionBy("airport_icao").orderBy("flight_date")
    baseline_window = airport_window.rowsBetween(-baseline_days, -1)
    has_baseline = F.count("*").over(baseline_window) == baseline_days
    z_score = F.round("z_score", 6)
    verdict = F.when(z_score > z_threshold, "SPIKE").when(
        z_score < -z_threshold, "DROP"
    )
    return (
        daily_movement_counts(flights)
        .withColumn(
            "baseline_mean",
            F.when(has_baseline, F.avg(movements).over(baseline_window)),
        )
        .withColumn(
            "baseline_stddev",
            F.when(has_baseline, F.stddev(movements).over(baseline_window)),
        )
        .withColumn(
            "z_score",
            F.try_divide(movements - F.col("baseline_mean"), "baseline_stddev"),
        )
        .withColumn("verdict", verdict.when(z_score.isNotNull(), "NORMAL"))
    )


def growth_trend(flights: DataFrame) -> DataFrame:
    """Compute each airport's mean traffic, daily slope, variation and busiest weekday (Monday = 1)."""
    movements = F.col("total_movements")
    weekday_mean = F.avg(movements).over(Window.partitionBy("airport_icao", "weekday"))
    busiest_weekday = F.max_by("weekday", F.struct("weekday_mean", -F.col("weekday")))
    return (
        daily_movement_counts(flights)
        .withColumn("weekday", F.weekday("flight_date") + 1)
        .withColumn("weekday_mean", weekday_mean)
        .groupBy("airport_icao")
        .agg(
            F.avg(movements).alias("mean_movements"),
            F.regr_slope(movements, F.unix_date("flight_date")).alias("daily_slope"),
            F.try_divide(F.stddev(movements), F.avg(movements)).alias("variation"),
            F.count_if(movements > 0).alias("active_days"),
            busiest_weekday.alias("busiest_weekday"),
        )
    )


def peak_hours(flights: DataFrame, window_seconds: int = HOUR) -> DataFrame:
    """Find the busiest sliding window per airport and day, starting at one of that day's movements.

    In descending time order, a movement enters the window at its timestamp and leaves it after
    ``window_seconds``. The load is a running sum of those deltas, so the work per airport and day
    is bounded by the seconds in a day, regardless of traffic volume.
    """
    movement_ts = F.col("movement_ts")
    movement_count = F.col("moved")
    deltas = F.array(
        F.struct(movement_ts.alias("second"), F.lit(1).alias("change")),
        F.struct(
            (movement_ts - window_seconds).alias("second"), F.lit(-1).alias("change")
        ),
    )
    is_same_day_movement = (F.col("change") == 1) & (
        period_index(movement_ts, DAY) == F.col("day")
    )
    descending_window = Window.partitionBy("airport_icao", "day").orderBy(
        F.desc("second")
    )
    return (
        explode_airport_movements(flights)
        # Windows that start before midnight also count the movements just after it.
        .withColumn(
            "day",
            F.explode(
                periods_between(movement_ts - window_seconds + 1, movement_ts, DAY)
            ),
        )
        .select("airport_icao", "day", movement_ts, F.inline(deltas))
        .groupBy("airport_icao", "day", "second")
        .agg(
            F.sum("change").alias("change"),
            F.count_if(is_same_day_movement).alias("moved"),
        )
        .withColumn("load", F.sum("change").over(descending_window))
        .filter(movement_count > 0)
        .groupBy("airport_icao", "day")
        .agg(
            F.max_by("second", F.struct("load", -F.col("second"))).alias(
                "peak_start_ts"
            ),
            F.max("load").alias("peak_movements"),
            F.sum(movement_count).alias("day_movements"),
        )
        .withColumn("day", utc_date("peak_start_ts"))
        .withColumnRenamed("day", "movement_date")
    )


def turnarounds(flights: DataFrame, max_ground_time: int = 6 * HOUR) -> DataFrame:
    """Summarize the time between an aircraft's arrival and its next departure, per airport."""
    ground_time = F.col("departure_ts") - F.col("inbound.arrival_ts")
    is_same_airport = F.col("inbound.dest_airport") == F.col("origin_airport")
    outbound = with_previous(
        flights,
        ["icao24"],
        "departure_ts",
        {"inbound": F.struct("arrival_ts", "dest_airport")},
        tiebreak=("arrival_ts", "flight_id"),
        keep=is_same_airport & ground_time.between(1, max_ground_time),
        slices=(HOUR,),
    )
    return outbound.groupBy(F.col("origin_airport").alias("airport_icao")).agg(
        F.count("*").alias("turnarounds"),
        (F.min(ground_time) / MINUTE).alias("min_minutes"),
        (F.avg(ground_time) / MINUTE).alias("avg_minutes"),
        # The median keeps one counter per distinct value: at most max_ground_time for whole seconds.
        (F.median(ground_time) / MINUTE).alias("median_minutes"),
    )
