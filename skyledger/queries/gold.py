"""Queries that build the gold tables and marts, individually or as a full nightly batch."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans.feed import run_feed_to_marts
from skyledger.plans.gold import run_airport_stats, run_carrier_stats, run_congestion
from skyledger.plans.inventory import count_rows_by_date, compute_totals_by_date
from skyledger.plans.marts import (
    AIRPORT_MART,
    ANOMALY_MART,
    check_marts,
    register_marts,
)
from skyledger.plans.nightly import run_nightly
from skyledger.plans.silver import run_anomalies
from skyledger.queries import sql
from skyledger.queries.anomalies import BATCH_RUN_TIME, SILVER_ANOMALIES_SQL
from skyledger.queries.flights import SILVER_FLIGHTS_SQL
from skyledger.queries.reports import INGESTED_STATES_SQL
from skyledger.runtime import new_temp_path
from skyledger.sources.bronze import scan_states
from skyledger.sources.inputs import InputTables
from skyledger.sources.warehouse import Warehouse


def _register_flight_log(warehouse: Warehouse, data_dir: str) -> str:
    return warehouse.link(
        "flight_log", InputTables(warehouse.spark, data_dir).location("flight_log")
    )


def daily_airport_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of daily departures, arrivals, aircraft and averages per airport."""
    warehouse = Warehouse.scratch(spark)
    run_airport_stats(
        _register_flight_log(warehouse, data_dir), warehouse.airport_stats
    )
    return warehouse.airport_stats.read()


MOVEMENTS_SQL = """
SELECT * FROM (
    SELECT *, origin_airport AS airport_icao, true AS is_departure, departure_ts AS movement_ts
    FROM flight_log
    UNION ALL SELECT *, dest_airport, false, arrival_ts FROM flight_log
) WHERE airport_icao IS NOT NULL
"""

DAILY_AIRPORT_STATS_SQL = f"""
SELECT {sql.utc_date("departure_ts")} AS flight_date, airport_icao,
       count(*) FILTER (is_departure) AS num_departures,
       count(*) FILTER (NOT is_departure) AS num_arrivals, count(*) AS total_movements,
       avg({sql.nan_to_null("duration_min")}) AS avg_duration,
       avg({sql.nan_to_null("traveled_distance")}) AS avg_distance,
       avg({sql.nan_to_null("avg_altitude")}) AS avg_cruise_altitude,
       avg({sql.nan_to_null("avg_speed")}) AS avg_cruise_speed,
       nullif(count(DISTINCT icao24) FILTER (NOT is_departure), 0) AS arriving_aircraft,
       nullif(count(DISTINCT icao24) FILTER (is_departure), 0) AS departing_aircraft,
       count(DISTINCT icao24) AS unique_aircraft
FROM ({MOVEMENTS_SQL}) GROUP BY 1, 2
"""


def carrier_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of daily flights, averages and efficiency score per carrier and country."""
    warehouse = Warehouse.scratch(spark)
    run_carrier_stats(
        _register_flight_log(warehouse, data_dir), warehouse.carrier_stats
    )
    return warehouse.carrier_stats.read()


CARRIER_PERFORMANCE_SQL = f"""
SELECT *, avg_speed * avg_distance / nullif(avg_duration * avg_altitude, 0) AS efficiency_score
FROM (
    SELECT {sql.utc_date("departure_ts")} AS flight_date, callsign[:3] AS carrier_code,
           origin_country, count(*) AS num_flights,
           avg({sql.nan_to_null("duration_min")}) AS avg_duration,
           avg({sql.nan_to_null("traveled_distance")}) AS avg_distance,
           avg({sql.nan_to_null("avg_altitude")}) AS avg_altitude,
           avg({sql.nan_to_null("avg_speed")}) AS avg_speed
    FROM flight_log WHERE callsign IS NOT NULL GROUP BY 1, 2, 3 HAVING count(*) >= 3
)
"""


def airspace_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of hourly aircraft counts and congestion levels per one-degree cell."""
    target = Warehouse.scratch(spark).congestion
    run_congestion(InputTables(spark, data_dir).bronze, target)
    return target.read()


CELL_SQL = f"""
floor({sql.nan_to_null("latitude")})::BIGINT AS grid_lat,
floor({sql.nan_to_null("longitude")})::BIGINT AS grid_lon
"""

CONGESTION_LEVEL_SQL = """
CASE WHEN aircraft_count > 50 THEN 'HIGH' WHEN aircraft_count > 20 THEN 'MEDIUM' ELSE 'LOW' END
"""

AIRSPACE_CONGESTION_SQL = f"""
SELECT *, {CONGESTION_LEVEL_SQL} AS congestion_level FROM (
    SELECT {sql.utc_date("api_timestamp")} AS hour_date, ingest_hour, {CELL_SQL},
           count(DISTINCT icao24) AS aircraft_count,
           avg({sql.nan_to_null("baro_altitude")}) AS avg_altitude,
           avg({sql.nan_to_null("velocity")}) AS avg_speed
    FROM live_states WHERE NOT on_ground GROUP BY ALL
)
"""


def fct_airport_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the airport mart: daily statistics with a rolling average and day-over-day change."""
    warehouse = Warehouse.scratch(spark)
    run_airport_stats(
        _register_flight_log(warehouse, data_dir), warehouse.airport_stats
    )
    AIRPORT_MART.register(warehouse, warehouse.airport_stats)
    return AIRPORT_MART.read(warehouse)


FCT_AIRPORT_DAILY_SQL = f"""
SELECT *, avg(total_movements) OVER (dated ROWS 6 PRECEDING) AS rolling_avg,
       total_movements - lag(total_movements) OVER dated AS day_over_day_change
FROM ({DAILY_AIRPORT_STATS_SQL}) WINDOW dated AS (PARTITION BY airport_icao ORDER BY flight_date)
"""


def fct_anomaly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the anomaly mart: counts per date, type and severity, with a high-alert flag."""
    warehouse = Warehouse.scratch(spark)
    run_anomalies(
        InputTables(spark, data_dir).bronze, warehouse.anomalies, BATCH_RUN_TIME
    )
    ANOMALY_MART.register(warehouse, warehouse.anomalies)
    return ANOMALY_MART.read(warehouse)


FCT_ANOMALY_SUMMARY_SQL = f"""
WITH alerts AS ({SILVER_ANOMALIES_SQL})
SELECT detection_date, anomaly_type, anomaly_severity, count(*) AS occurrence_count,
       detection_date IN (SELECT detection_date FROM alerts WHERE anomaly_severity = 'CRITICAL')
           AS high_alert_day
FROM alerts GROUP BY 1, 2, 3
"""


def mart_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and register both marts, and return the results of their six data quality tests."""
    warehouse = Warehouse.scratch(spark)
    run_airport_stats(
        _register_flight_log(warehouse, data_dir), warehouse.airport_stats
    )
    run_anomalies(
        InputTables(spark, data_dir).bronze, warehouse.anomalies, BATCH_RUN_TIME
    )
    register_marts(warehouse)
    return check_marts(warehouse)


MART_TESTS_SQL = f"""
WITH airport AS ({FCT_AIRPORT_DAILY_SQL}), anomaly AS ({FCT_ANOMALY_SUMMARY_SQL})
SELECT *, failures = 0 AS passed FROM (
    SELECT 'fct_airport_daily' AS mart_name, 'not_null' AS test_name, 'flight_date' AS column_names,
           count(*) AS rows_checked, count(*) - count(flight_date) AS failures FROM airport
    UNION ALL SELECT 'fct_airport_daily', 'not_null', 'airport_icao',
           count(*), count(*) - count(airport_icao) FROM airport
    UNION ALL SELECT 'fct_airport_daily', 'unique', 'airport_icao,flight_date',
           coalesce(sum(n), 0)::BIGINT, count(*) FILTER (n > 1)
           FROM (SELECT count(*) AS n FROM airport GROUP BY airport_icao, flight_date)
    UNION ALL SELECT 'fct_anomaly_summary', 'not_null', 'detection_date',
           count(*), count(*) - count(detection_date) FROM anomaly
    UNION ALL SELECT 'fct_anomaly_summary', 'not_null', 'anomaly_type',
           count(*), count(*) - count(anomaly_type) FROM anomaly
    UNION ALL SELECT 'fct_anomaly_summary', 'accepted_values', 'anomaly_severity', count(*),
           count(DISTINCT anomaly_severity)
               FILTER (anomaly_severity NOT IN ('CRITICAL', 'HIGH', 'MEDIUM')) FROM anomaly
)
"""


def nightly_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly batch in a new warehouse and count rows by date for each table and mart."""
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    airports = inputs.airports()
    run_nightly(
        inputs.bronze,
        airports,
        warehouse,
        BATCH_RUN_TIME,
        min_rows=0,
        retry_delay=timedelta(),
    )
    return count_rows_by_date(warehouse)


_TABLE_TOTALS_SQL = sql.over(
    f"""
    SELECT table_name, table_date, count(*) AS row_count, sum(measure)::BIGINT AS measure_sum FROM (
        SELECT 'silver_flights', flight_date, state_count FROM flight_log
        UNION ALL SELECT 'silver_anomalies', detection_date, NULL FROM ({SILVER_ANOMALIES_SQL})
        UNION ALL SELECT 'daily_airport_stats', flight_date, total_movements
                  FROM ({DAILY_AIRPORT_STATS_SQL})
        UNION ALL SELECT 'carrier_performance', flight_date, num_flights
                  FROM ({CARRIER_PERFORMANCE_SQL})
        UNION ALL SELECT 'airspace_congestion', hour_date, aircraft_count
                  FROM ({AIRSPACE_CONGESTION_SQL})
        UNION ALL SELECT 'fct_airport_daily', flight_date, total_movements
                  FROM ({FCT_AIRPORT_DAILY_SQL})
        UNION ALL SELECT 'fct_anomaly_summary', detection_date, occurrence_count
                  FROM ({FCT_ANOMALY_SUMMARY_SQL})
    ) dated(table_name, table_date, measure) GROUP BY ALL
    """,
    flight_log=SILVER_FLIGHTS_SQL,
)

NIGHTLY_BATCH_SQL = f"SELECT * EXCLUDE (measure_sum) FROM ({_TABLE_TOTALS_SQL})"

# The first nightly run time after all sample API responses have landed.
FEED_RUN_TIME = datetime(2025, 3, 19, 2, tzinfo=UTC)


def feed_to_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and publish API responses with history, run the nightly batch, and return totals."""
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    root = new_temp_path(spark, "feed")
    paths = {
        name: f"{root}/{name}"
        for name in ("landing", "bronze", "checkpoint", "published")
    }
    inputs.snapshots().write.parquet(paths["landing"])
    run_feed_to_marts(
        **paths,
        airports=inputs.airports(),
        warehouse=warehouse,
        history=[inputs.bronze],
        clock=FEED_RUN_TIME,
        min_rows=0,
        retries=0,
    )
    return compute_totals_by_date(
        warehouse, live_states=scan_states(spark, paths["published"])
    )


FEED_TO_MARTS_SQL = sql.over(
    f"""
    SELECT * REPLACE (
        if(table_name LIKE '%anomal%', DATE '{FEED_RUN_TIME.date()}', table_date) AS table_date)
    FROM ({_TABLE_TOTALS_SQL})
    UNION ALL SELECT 'live_states', ingest_date, count(*), NULL FROM live_states GROUP BY ALL
    """,
    live_states=f"FROM live_states UNION ALL BY NAME FROM ({INGESTED_STATES_SQL})",
)
