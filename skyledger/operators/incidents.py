"""Anomaly alert analytics by flight, route, carrier, day and episode."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.clock import (
    HOUR,
    MINUTE,
    period_index,
    periods_between,
    utc_date,
)
from skyledger.functions.geo import HALF_CIRCUMFERENCE_KM
from skyledger.functions.values import carrier_code, is_airborne, has_aircraft_position
from skyledger.operators.anomalies import SEVERITIES
from skyledger.operators.cleaning import REPORT_KEY, get_timestamped_reports
from skyledger.operators.proximity import SiteIndex
from skyledger.operators.quantiles import compute_exact_quantiles
from skyledger.operators.timeline import Runs
from skyledger.runtime import broadcast_if_small, materialize


def attribute_alerts(
    alerts: DataFrame, flights: DataFrame, how: str = "left"
) -> DataFrame:
    """Count alerts per aircraft, poll and type, and join them to the matching flight, if any.

    Flights are exploded into hourly buckets. This turns the range join into an equi-join, so each
    alert is only compared with the few flights of the same aircraft in the same hour. Set ``how``
    to ``right`` to keep unmatched flights instead of unmatched alerts.
    """
    alert_counts = alerts.groupBy(*REPORT_KEY, "anomaly_type").agg(
        F.count("*").alias("anomaly_count"),
        F.count_if(_is_critical()).alias("critical_count"),
    )
    flights_by_hour = flights.withColumnRenamed("icao24", "_aircraft").withColumn(
        "_hour", F.explode(periods_between("departure_ts", "arrival_ts", HOUR))
    )
    alert_ts = F.col("api_timestamp")
    join_condition = (
        (F.col("icao24") == F.col("_aircraft"))
        & (period_index(alert_ts, HOUR) == F.col("_hour"))
        & alert_ts.between(F.col("departure_ts"), F.col("arrival_ts"))
    )
    return (
        alert_counts.join(flights_by_hour.hint("merge"), join_condition, how)
        .withColumn("icao24", F.coalesce("icao24", "_aircraft"))
        .drop("_aircraft", "_hour")
    )


def count_anomalies_by_route(alerts: DataFrame, flights: DataFrame) -> DataFrame:
    """Count alerts per route and type. ``in_flight`` is false for alerts that match no flight."""
    return (
        attribute_alerts(alerts, flights)
        .withColumn("in_flight", F.isnotnull("flight_id"))
        .groupBy("in_flight", "origin_airport", "dest_airport", "anomaly_type")
        .agg(
            F.sum("anomaly_count").alias("anomaly_count"),
            F.sum("critical_count").alias("critical_count"),
            F.count_distinct("flight_id").alias("flights_affected"),
        )
    )


def compute_carrier_anomaly_rates(alerts: DataFrame, flights: DataFrame) -> DataFrame:
    """Compute alerts per 100 flight hours for each carrier, identified by the flight's callsign."""
    return (
        attribute_alerts(alerts, flights.filter(F.isnotnull("callsign")), "right")
        .groupBy("flight_id", "callsign", "departure_ts", "arrival_ts")
        .agg(F.sum("anomaly_count").alias("alerts"))
        .groupBy(carrier_code().alias("carrier_code"))
        .agg(
            F.count("*").alias("num_flights"),
            (F.sum(F.col("arrival_ts") - F.col("departure_ts")) / HOUR).alias(
                "flight_hours"
            ),
            F.sum(F.zeroifnull("alerts")).alias("anomaly_count"),
            F.count("alerts").alias("flights_affected"),
        )
        .withColumn(
            "anomalies_per_100h",
            F.try_divide(100 * F.col("anomaly_count"), "flight_hours"),
        )
    )


def compute_anomaly_daily_trend(alerts: DataFrame, states: DataFrame) -> DataFrame:
    """Compute alert counts and rates per 1,000 reports by event date, type and severity."""
    event_date = utc_date("api_timestamp").alias("event_date")
    report_counts = states.groupBy(event_date).agg(F.count("*").alias("reports"))
    alert_counts = alerts.groupBy(event_date, "anomaly_type", "anomaly_severity").agg(
        F.count("*").alias("occurrence_count"),
        F.count_distinct("icao24").alias("aircraft_count"),
    )
    return alert_counts.join(report_counts, "event_date").select(
        *alert_counts.columns,
        (1000 * F.col("occurrence_count") / F.col("reports")).alias("per_1000_reports"),
        F.bool_or(_is_critical())
        .over(Window.partitionBy("event_date"))
        .alias("high_alert_day"),
    )


def build_anomaly_episodes(alerts: DataFrame, max_gap: int = 5 * MINUTE) -> DataFrame:
    """Sessionize alerts into episodes per aircraft and type, splitting on gaps over ``max_gap``."""

    def exceeds_max_gap(previous: Column, current: Column) -> Column:
        return current["api_timestamp"] - previous["api_timestamp"] > max_gap

    keys = ("icao24", "anomaly_type")
    severity_by_poll = (
        alerts.filter(F.isnotnull("icao24") & F.isnotnull("api_timestamp"))
        .groupBy(*keys, "api_timestamp")
        .agg(F.max(_severity_rank()).alias("severity"))
    )
    episodes = Runs(keys, [], exceeds_max_gap).summarize(
        severity_by_poll, {"worst": (F.max, F.col("severity"))}
    )
    return episodes.select(
        *keys,
        F.col("first.api_timestamp").alias("start_ts"),
        F.col("last.api_timestamp").alias("end_ts"),
        F.col("row_count").alias("poll_count"),
        _severity_name(F.col("worst")).alias("worst_severity"),
    )


def build_anomaly_feed(
    alerts: DataFrame, airports: DataFrame, top_n: int = 20
) -> DataFrame:
    """Return each day's top alerts by severity, then recency, with the nearest airport.

    Alerts without a position are excluded. Spark applies the rank limit before the shuffle, so no
    task sorts a whole day.
    """
    most_severe = F.min(
        F.struct((-_severity_rank()).alias("mildness"), "latitude", "longitude")
    )
    rank_window = Window.partitionBy("event_date").orderBy(
        "mildness", F.desc("api_timestamp"), "icao24", "anomaly_type"
    )
    feed = (
        alerts.filter(has_aircraft_position() & F.isnotnull("api_timestamp"))
        .groupBy(*REPORT_KEY, "anomaly_type")
        .agg(most_severe.alias("kept"))
        .select("*", "kept.*", utc_date("api_timestamp").alias("event_date"))
        .withColumn("feed_rank", F.row_number().over(rank_window))
        .filter(F.col("feed_rank") <= top_n)
    )
    airport_index = SiteIndex.of_airports(airports, HALF_CIRCUMFERENCE_KM)
    return airport_index.attach(
        feed, "latitude", "longitude", "nearest_airport", "distance_km"
    ).select(
        "event_date",
        "feed_rank",
        *REPORT_KEY,
        "anomaly_type",
        _severity_name(-F.col("mildness")).alias("anomaly_severity"),
        "nearest_airport",
        "distance_km",
    )


def detect_speed_outliers(
    states: DataFrame,
    band_m: float = 1000,
    min_reports: int = 20,
    iqr_multiplier: float = 3,
) -> DataFrame:
    """Find speeds over ``iqr_multiplier`` IQRs outside the quartiles of their altitude band."""
    speed = F.col("velocity")
    q1 = F.col("q1")
    q3 = F.col("q3")
    band = F.floor(F.col("baro_altitude") / band_m).alias("altitude_band")
    reports = materialize(
        get_timestamped_reports(states, "on_ground", "baro_altitude", "velocity")
        .filter(is_airborne() & speed.isNotNull() & F.isnotnull("baro_altitude"))
        .select(*REPORT_KEY, band, speed)
    )
    quartiles = compute_exact_quantiles(
        reports,
        ["altitude_band"],
        "velocity",
        {"q1": 0.25, "q3": 0.75},
        block_width=1.0,
    )
    speed_bounds = quartiles.filter(F.col("row_count") >= min_reports).withColumns(
        {
            "slowest": F.round(q1 - iqr_multiplier * (q3 - q1), 2),
            "fastest": F.round(q3 + iqr_multiplier * (q3 - q1), 2),
        }
    )
    direction = F.when(speed < F.col("slowest"), "SLOW").when(
        speed > F.col("fastest"), "FAST"
    )
    return (
        reports.join(broadcast_if_small(speed_bounds), "altitude_band")
        .select(*reports.columns, q1, q3, direction.alias("direction"))
        .filter(F.isnotnull("direction"))
    )


def _is_critical() -> Column:
    return F.col("anomaly_severity") == "CRITICAL"


def _severity_rank() -> Column:
    return F.array_position(F.lit(list(SEVERITIES)), F.col("anomaly_severity")).cast(
        "int"
    )


def _severity_name(rank: Column) -> Column:
    return F.element_at(F.lit(list(SEVERITIES)), rank)
