"""Queries that detect, enrich and aggregate anomalies."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import anomalies, incidents
from skyledger.operators.anomalies import AnomalyRule, detect_anomalies
from skyledger.operators.flights import build_flights, summarize_flights
from skyledger.plans.silver import run_anomalies
from skyledger.queries import sql
from skyledger.queries.flights import SILVER_FLIGHTS_SQL
from skyledger.queries.reports import LOCATED_SQL, REPORT_ORDER_SQL, TIMED_STATES_SQL
from skyledger.sources.inputs import InputTables
from skyledger.sources.warehouse import Warehouse

# Use a fixed run time for the nightly jobs so that query results are reproducible.
BATCH_RUN_TIME = datetime(2025, 3, 17, 2, tzinfo=UTC)

_ALERT_COLUMNS_SQL = (
    "icao24, callsign, latitude, longitude, baro_altitude, api_timestamp"
)
_RAW_AIRCRAFT_WINDOW = f"PARTITION BY icao24 ORDER BY api_timestamp, {REPORT_ORDER_SQL}"
_SEVERITY_RANK = "list_position(['MEDIUM', 'HIGH', 'CRITICAL'], anomaly_severity)"


def _build_alerts(spark: SparkSession, data_dir: str, *rules: AnomalyRule) -> DataFrame:
    return detect_anomalies(InputTables(spark, data_dir).states(), rules)


def detect_emergency_squawk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect reports with a hijack, radio-failure or general-emergency squawk code."""
    return _build_alerts(spark, data_dir, anomalies.emergency_squawk_rule())


DETECT_EMERGENCY_SQUAWK_SQL = f"""
SELECT {_ALERT_COLUMNS_SQL}, 'EMERGENCY_SQUAWK' AS anomaly_type, 'CRITICAL' AS anomaly_severity,
       'Squawk ' || squawk || ' detected — ' || CASE squawk
           WHEN '7500' THEN 'Hijack in progress'
           WHEN '7600' THEN 'Radio communication failure'
           ELSE 'General emergency declared' END AS detail
FROM live_states WHERE squawk IN ('7500', '7600', '7700')
"""


def detect_rapid_altitude_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect airborne reports more than 500 m below the aircraft's previous altitude reading."""
    return _build_alerts(spark, data_dir, anomalies.rapid_altitude_drop_rule())


DETECT_RAPID_ALTITUDE_DROP_SQL = f"""
SELECT {_ALERT_COLUMNS_SQL}, 'RAPID_ALTITUDE_DROP' AS anomaly_type, 'HIGH' AS anomaly_severity,
       'Rapid altitude drop detected — from ' || earlier || 'm to ' || baro_altitude || 'm'
           AS detail
FROM (
    SELECT *, lag(baro_altitude) OVER ({_RAW_AIRCRAFT_WINDOW}) AS earlier
    FROM live_states WHERE api_timestamp IS NOT NULL AND NOT isnan(baro_altitude)
)
WHERE NOT on_ground AND baro_altitude > 1000 AND baro_altitude - earlier < -500
"""


def detect_extreme_vertical_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect airborne reports with a climb or descent rate above 25 m/s."""
    return _build_alerts(spark, data_dir, anomalies.extreme_vertical_rate_rule())


DETECT_EXTREME_VERTICAL_RATE_SQL = f"""
SELECT {_ALERT_COLUMNS_SQL}, 'EXTREME_VERTICAL_RATE' AS anomaly_type,
       CASE WHEN abs(vertical_rate) > 40 THEN 'CRITICAL' ELSE 'HIGH' END AS anomaly_severity,
       'Extreme vertical rate detected — ' || abs(vertical_rate) || 'm/s' AS detail
FROM live_states WHERE NOT on_ground AND abs(vertical_rate) > 25 AND NOT isnan(vertical_rate)
"""


def detect_unusual_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect airborne reports whose speed is too high, or too low for their altitude."""
    return _build_alerts(spark, data_dir, anomalies.unusual_speed_rule())


DETECT_UNUSUAL_SPEED_SQL = f"""
SELECT {_ALERT_COLUMNS_SQL}, 'UNUSUAL_SPEED' AS anomaly_type, 'MEDIUM' AS anomaly_severity,
       'Unusual speed detected — velocity ' || velocity || CASE
           WHEN velocity > 350 THEN ' m/s exceeds maximum threshold'
           ELSE ' m/s too low at ' || baro_altitude || 'm altitude' END AS detail
FROM live_states
WHERE NOT on_ground AND NOT isnan(velocity) AND NOT isnan(baro_altitude)
  AND (velocity > 350 OR (velocity < 50 AND baro_altitude > 6000))
"""


def detect_signal_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect aircraft that reappear airborne after a reporting gap of 5 to 60 minutes."""
    return _build_alerts(spark, data_dir, anomalies.signal_gap_rule())


DETECT_SIGNAL_GAP_SQL = f"""
SELECT {_ALERT_COLUMNS_SQL}, 'SIGNAL_GAP' AS anomaly_type, 'MEDIUM' AS anomaly_severity,
       'Signal gap detected — ' || gap || ' since last contact' AS detail
FROM (
    SELECT *, api_timestamp - lag(api_timestamp) OVER ({_RAW_AIRCRAFT_WINDOW}) AS gap
    FROM live_states WHERE api_timestamp IS NOT NULL
)
WHERE NOT on_ground AND gap > 300 AND gap < 3600
"""

ALERTS_SQL = "UNION ALL".join(
    (
        DETECT_EMERGENCY_SQUAWK_SQL,
        DETECT_RAPID_ALTITUDE_DROP_SQL,
        DETECT_EXTREME_VERTICAL_RATE_SQL,
        DETECT_UNUSUAL_SPEED_SQL,
        DETECT_SIGNAL_GAP_SQL,
    )
)


def silver_anomalies(
    spark: SparkSession, data_dir: str, run_time: datetime = BATCH_RUN_TIME
) -> DataFrame:
    """Overwrite the anomaly table with alerts from all five rules and read it back."""
    target = Warehouse.scratch(spark).anomalies
    run_anomalies(InputTables(spark, data_dir).bronze, target, run_time)
    return target.read()


SILVER_ANOMALIES_SQL = f"""
SELECT *, TIMESTAMP '{BATCH_RUN_TIME:%F %T}' AS detected_at, DATE '{BATCH_RUN_TIME:%F}' AS detection_date
FROM ({ALERTS_SQL})
"""


def anomalies_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join anomalies to the flights they occurred on and count them by route and type."""
    inputs = InputTables(spark, data_dir)
    flights = build_flights(inputs.states(), inputs.airports())
    return incidents.count_anomalies_by_route(_build_alerts(spark, data_dir), flights)


ANOMALIES_BY_ROUTE_SQL = f"""
SELECT flight_id IS NOT NULL AS in_flight, origin_airport, dest_airport, anomaly_type,
       count(*) AS anomaly_count, count(*) FILTER (anomaly_severity = 'CRITICAL') AS critical_count,
       count(DISTINCT flight_id) AS flights_affected
FROM ({ALERTS_SQL}) a LEFT JOIN ({SILVER_FLIGHTS_SQL}) f
  ON a.icao24 = f.icao24 AND api_timestamp BETWEEN departure_ts AND arrival_ts
GROUP BY ALL
"""


def carrier_anomaly_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute anomalies per 100 flight hours for each carrier."""
    flights = summarize_flights(InputTables(spark, data_dir).states())
    return incidents.compute_carrier_anomaly_rates(
        _build_alerts(spark, data_dir), flights
    )


CARRIER_ANOMALY_RATES_SQL = f"""
WITH per_flight AS (
    SELECT flight_id, f.callsign, duration_min, count(anomaly_type) AS alerts
    FROM ({SILVER_FLIGHTS_SQL}) f LEFT JOIN ({ALERTS_SQL}) a
      ON a.icao24 = f.icao24 AND api_timestamp BETWEEN departure_ts AND arrival_ts
    WHERE f.callsign IS NOT NULL GROUP BY ALL
)
SELECT callsign[:3] AS carrier_code, count(*) AS num_flights,
       sum(duration_min) / 60 AS flight_hours,
       sum(alerts)::BIGINT AS anomaly_count, count(*) FILTER (alerts > 0) AS flights_affected,
       100 * anomaly_count / flight_hours AS anomalies_per_100h
FROM per_flight GROUP BY carrier_code
"""


def anomaly_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute anomaly counts and rates per 1,000 reports by event date."""
    return incidents.compute_anomaly_daily_trend(
        _build_alerts(spark, data_dir), InputTables(spark, data_dir).states()
    )


ANOMALY_DAILY_TREND_SQL = f"""
WITH traffic AS (
    SELECT {sql.utc_date("api_timestamp")} AS event_date, count(*) AS reports
    FROM live_states GROUP BY ALL
), counts AS (
    SELECT {sql.utc_date("api_timestamp")} AS event_date, anomaly_type, anomaly_severity,
           count(*) AS occurrence_count, count(DISTINCT icao24) AS aircraft_count
    FROM ({ALERTS_SQL}) GROUP BY ALL
)
SELECT counts.*, 1000 * occurrence_count / reports AS per_1000_reports,
       bool_or(anomaly_severity = 'CRITICAL') OVER (PARTITION BY event_date) AS high_alert_day
FROM counts JOIN traffic USING (event_date)
"""


def anomaly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize consecutive alerts into episodes so that each incident is counted once."""
    return incidents.build_anomaly_episodes(_build_alerts(spark, data_dir))


ANOMALY_EPISODES_SQL = f"""
WITH paused AS (
    SELECT *, api_timestamp - lag(api_timestamp) OVER (
        PARTITION BY icao24, anomaly_type ORDER BY api_timestamp) AS pause
    FROM ({ALERTS_SQL}) WHERE icao24 IS NOT NULL AND api_timestamp IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause > 300) OVER (
        PARTITION BY icao24, anomaly_type ORDER BY api_timestamp) AS episode
    FROM paused
)
SELECT icao24, anomaly_type, min(api_timestamp) AS start_ts, max(api_timestamp) AS end_ts,
       count(DISTINCT api_timestamp) AS poll_count,
       arg_max(anomaly_severity, {_SEVERITY_RANK}) AS worst_severity
FROM numbered GROUP BY icao24, anomaly_type, episode
"""


def anomaly_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 anomalies per day by severity and recency, with the nearest airport."""
    return incidents.build_anomaly_feed(
        _build_alerts(spark, data_dir), InputTables(spark, data_dir).airports()
    )


ANOMALY_FEED_SQL = f"""
WITH kept AS (
    SELECT *, {sql.utc_date("api_timestamp")} AS event_date
    FROM ({ALERTS_SQL}) WHERE {LOCATED_SQL} AND api_timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY icao24, api_timestamp, anomaly_type
                               ORDER BY {_SEVERITY_RANK} DESC, latitude, longitude) = 1
), feed AS (
    SELECT *, row_number() OVER (PARTITION BY event_date
        ORDER BY {_SEVERITY_RANK} DESC, api_timestamp DESC, icao24, anomaly_type)::INT AS feed_rank
    FROM kept QUALIFY feed_rank <= 20
)
SELECT event_date, feed_rank, icao24, api_timestamp, anomaly_type, anomaly_severity,
       airport_icao AS nearest_airport,
       {sql.km("f.latitude", "f.longitude", "a.latitude", "a.longitude")} AS distance_km
FROM feed f, airports a
QUALIFY row_number() OVER (
    PARTITION BY event_date, feed_rank ORDER BY distance_km, list_position) = 1
"""


def speed_outliers_by_altitude(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect speed outliers within each altitude band using the interquartile range."""
    return incidents.detect_speed_outliers(InputTables(spark, data_dir).states())


SPEED_OUTLIERS_BY_ALTITUDE_SQL = f"""
WITH reports AS (
    SELECT icao24, api_timestamp, floor(baro_altitude / 1000)::BIGINT AS altitude_band, velocity
    FROM ({TIMED_STATES_SQL}) WHERE NOT on_ground AND velocity IS NOT NULL
), bands AS (
    SELECT altitude_band,
           list(velocity ORDER BY velocity)[ceil(count(*) / 4)::BIGINT] AS q1,
           list(velocity ORDER BY velocity)[ceil(3 * count(*) / 4)::BIGINT] AS q3
    FROM reports GROUP BY altitude_band HAVING count(*) >= 20
)
SELECT *, CASE WHEN velocity < round(q1 - 3 * (q3 - q1), 2) THEN 'SLOW'
               WHEN velocity > round(q3 + 3 * (q3 - q1), 2) THEN 'FAST' END AS direction
FROM reports JOIN bands USING (altitude_band) WHERE direction IS NOT NULL
"""
