"""Queries that compute airport, route, carrier and fleet metrics from stored flights."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import airports, fleet, routes
from skyledger.queries import sql
from skyledger.queries.gold import DAILY_AIRPORT_STATS_SQL, MOVEMENTS_SQL
from skyledger.sources.inputs import InputTables

_WEEK_START = "date_trunc('week', flight_date)::DATE"

MOVEMENT_SERIES_SQL = f"""
WITH stats AS ({DAILY_AIRPORT_STATS_SQL}), dates AS (
    SELECT unnest(generate_series(min(flight_date), max(flight_date), INTERVAL 1 DAY))::DATE
        AS flight_date
    FROM stats
)
SELECT airport_icao, flight_date, coalesce(total_movements, 0) AS total_movements
FROM (SELECT DISTINCT airport_icao FROM stats) CROSS JOIN dates
LEFT JOIN stats USING (airport_icao, flight_date)
"""

_DELAYS_SQL = """
SELECT *, arrival_ts - departure_ts
          - median(arrival_ts - departure_ts) OVER (PARTITION BY origin_airport, dest_airport)
          AS delay
FROM flight_log WHERE origin_airport <> dest_airport
"""


def airport_traffic_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag spikes and drops in each airport's daily traffic against the previous seven days."""
    return airports.detect_traffic_spikes(InputTables(spark, data_dir).flights())


AIRPORT_TRAFFIC_SPIKES_SQL = f"""
SELECT *, (total_movements - baseline_mean) / nullif(baseline_stddev, 0) AS z_score,
       CASE WHEN round(z_score, 6) > 3 THEN 'SPIKE' WHEN round(z_score, 6) < -3 THEN 'DROP'
            WHEN z_score IS NOT NULL THEN 'NORMAL' END AS verdict
FROM (
    SELECT * EXCLUDE (past), if(len(past) = 7, list_avg(past), NULL) AS baseline_mean,
           if(len(past) = 7, list_stddev_samp(past), NULL) AS baseline_stddev
    FROM (
        SELECT *, list(total_movements) OVER (PARTITION BY airport_icao ORDER BY flight_date
                                              ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS past
        FROM ({MOVEMENT_SERIES_SQL})
    )
)
"""


def airport_growth_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the linear trend and coefficient of variation of each airport's daily movements."""
    return airports.growth_trend(InputTables(spark, data_dir).flights())


AIRPORT_GROWTH_TREND_SQL = f"""
SELECT airport_icao, avg(total_movements) AS mean_movements,
       if(count(*) > 1, regr_slope(total_movements, julian(flight_date)), NULL) AS daily_slope,
       stddev_samp(total_movements) / avg(total_movements) AS variation,
       count(*) FILTER (total_movements > 0) AS active_days,
       first(isodow(flight_date) ORDER BY usual DESC, isodow(flight_date))::INT AS busiest_weekday
FROM (
    SELECT *, avg(total_movements) OVER (PARTITION BY airport_icao, isodow(flight_date)) AS usual
    FROM ({MOVEMENT_SERIES_SQL})
) GROUP BY airport_icao
"""


def airport_peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the busiest rolling 60-minute window per airport and day."""
    return airports.peak_hours(InputTables(spark, data_dir).flights())


AIRPORT_PEAK_HOUR_SQL = f"""
SELECT airport_icao, {sql.utc_date("movement_ts")} AS movement_date,
       first(movement_ts ORDER BY ahead DESC, movement_ts) AS peak_start_ts,
       max(ahead) AS peak_movements, count(*) AS day_movements
FROM (
    SELECT *, count(*) OVER (PARTITION BY airport_icao ORDER BY movement_ts
                             RANGE BETWEEN CURRENT ROW AND 3599 FOLLOWING) AS ahead
    FROM ({MOVEMENTS_SQL})
) GROUP BY 1, 2
"""


def aircraft_turnarounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise aircraft turnaround times (arrival to next departure) per airport."""
    return airports.turnarounds(InputTables(spark, data_dir).flights())


AIRCRAFT_TURNAROUNDS_SQL = """
SELECT origin_airport AS airport_icao, count(*) AS turnarounds, min(stay / 60) AS min_minutes,
       avg(stay / 60) AS avg_minutes, median(stay / 60) AS median_minutes
FROM (
    SELECT *, departure_ts - lag(arrival_ts) OVER legs AS stay,
           lag(dest_airport) OVER legs AS came_to
    FROM flight_log
    WINDOW legs AS (PARTITION BY icao24 ORDER BY departure_ts, arrival_ts, flight_id)
)
WHERE came_to = origin_airport AND stay > 0 AND stay <= 21600 GROUP BY ALL
"""


def airport_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute arrival delays per airport and day, relative to each route's median duration."""
    return routes.compute_airport_delays(InputTables(spark, data_dir).flights())


AIRPORT_DELAYS_SQL = f"""
SELECT dest_airport AS airport_icao, flight_date, count(*) AS num_arrivals,
       count(*) FILTER (delay > 900) AS delayed_arrivals,
       avg(greatest(delay, 0)) / 60 AS avg_delay_min, max(greatest(delay, 0)) / 60 AS max_delay_min
FROM ({_DELAYS_SQL}) GROUP BY ALL
"""


def carrier_on_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank carriers by weekly on-time rate: the share of flights at most 15 minutes late."""
    return routes.rank_carriers_by_on_time_rate(InputTables(spark, data_dir).flights())


CARRIER_ON_TIME_SQL = f"""
SELECT *, rank() OVER (PARTITION BY week_start ORDER BY on_time_share DESC)::INT AS week_rank FROM (
    SELECT {_WEEK_START} AS week_start, callsign[:3] AS carrier_code, count(*) AS num_flights,
           count(*) FILTER (delay <= 900) AS on_time_flights,
           on_time_flights / num_flights AS on_time_share
    FROM ({_DELAYS_SQL}) WHERE callsign IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 3
)
"""


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten busiest routes per week, with the top carrier on each."""
    return routes.find_top_routes(InputTables(spark, data_dir).flights())


TOP_ROUTES_SQL = f"""
WITH routed AS (
    SELECT *, {_WEEK_START} AS week_start, callsign[:3] AS carrier,
           count(callsign) OVER (
               PARTITION BY week_start, origin_airport, dest_airport, carrier) AS flown
    FROM flight_log WHERE origin_airport <> dest_airport
)
SELECT week_start, row_number() OVER (
           PARTITION BY week_start ORDER BY count(*) DESC, origin_airport, dest_airport
       )::INT AS route_rank,
       origin_airport, dest_airport, count(*) AS num_flights,
       count(DISTINCT icao24) AS unique_aircraft, avg(duration_min) AS avg_duration,
       first(carrier ORDER BY flown DESC, carrier) AS top_carrier
FROM routed GROUP BY week_start, origin_airport, dest_airport QUALIFY route_rank <= 10
"""


def traffic_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of flight totals by week, carrier and origin, including subtotals."""
    return routes.build_traffic_cube(InputTables(spark, data_dir).flights())


TRAFFIC_CUBE_SQL = f"""
SELECT grouping(week_start, carrier_code, origin_airport)::INT AS rolled_up,
       week_start, carrier_code, origin_airport, count(*) AS num_flights,
       count(DISTINCT icao24) AS unique_aircraft, sum(traveled_distance) AS total_km
FROM (SELECT *, {_WEEK_START} AS week_start, callsign[:3] AS carrier_code FROM flight_log)
GROUP BY CUBE (week_start, carrier_code, origin_airport) HAVING count(*) > 0
"""


def overlapping_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of stored flights by the same aircraft that overlap in time."""
    return fleet.find_overlapping_flights(InputTables(spark, data_dir).flights())


OVERLAPPING_FLIGHTS_SQL = """
SELECT a.flight_id AS flight_id_a, b.flight_id AS flight_id_b, icao24,
       least(a.arrival_ts, b.arrival_ts) - greatest(a.departure_ts, b.departure_ts)
           AS overlap_seconds,
       a.departure_ts = b.departure_ts AND a.arrival_ts = b.arrival_ts AS same_span
FROM flight_log a JOIN flight_log b USING (icao24)
WHERE a.flight_id < b.flight_id AND overlap_seconds >= 0
"""


def fleet_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each carrier's daily active fleet size and flight hours per aircraft."""
    return fleet.compute_fleet_utilization(InputTables(spark, data_dir).flights())


FLEET_UTILIZATION_SQL = f"""
WITH busy AS (
    SELECT DISTINCT callsign[:3] AS carrier_code, icao24,
           unnest(range(departure_ts, arrival_ts)) AS busy_ts
    FROM flight_log WHERE callsign IS NOT NULL
)
SELECT carrier_code, {sql.utc_date("busy_ts")} AS activity_date,
       count(DISTINCT icao24) AS fleet_size, count(*) / 3600 AS busy_hours,
       busy_hours / fleet_size AS hours_per_aircraft
FROM busy GROUP BY 1, 2
"""
