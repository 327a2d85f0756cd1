"""Queries that reconstruct flights and their tracks from position reports."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import flights, simplify, tracks
from skyledger.plans.silver import run_flights
from skyledger.queries import sql
from skyledger.queries.reports import CLEAN_STATES_SQL
from skyledger.runtime import new_temp_path
from skyledger.sources.exports import read_tracks, write_tracks
from skyledger.sources.inputs import InputTables
from skyledger.sources.warehouse import Warehouse


def segment_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each cleaned report to a flight, splitting at take-offs and reporting gaps."""
    return flights.segment_states(InputTables(spark, data_dir).states())


_SEGMENTS_SQL = f"""
SELECT *, icao24 || '_' || segment AS flight_id FROM (
    SELECT *, (sum(is_new_flight::INT) OVER history)::BIGINT AS segment FROM (
        SELECT *, lag(on_ground) OVER history AS prev_onground,
               lag(api_timestamp) OVER history AS prev_api_timestamp,
               coalesce(prev_api_timestamp IS NULL OR (prev_onground AND NOT on_ground)
                        OR api_timestamp - prev_api_timestamp > {{gap}}, false) AS is_new_flight
        FROM ({CLEAN_STATES_SQL})
        WINDOW history AS (PARTITION BY icao24 ORDER BY api_timestamp NULLS FIRST)
    )
    WINDOW history AS (PARTITION BY icao24 ORDER BY api_timestamp NULLS FIRST)
)
"""

SEGMENT_STATES_SQL = f"""
SELECT icao24, api_timestamp, on_ground, prev_onground, prev_api_timestamp, is_new_flight,
       segment, flight_id
FROM ({_SEGMENTS_SQL.format(gap=600)})
"""


def silver_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the flights table from bronze, with airports and distance, and read it back."""
    inputs = InputTables(spark, data_dir)
    target = Warehouse.scratch(spark).flights
    run_flights(inputs.bronze, inputs.airports(), target)
    return target.read()


_FLIGHTS_OF_POINTS_SQL = f"""
SELECT *, {sql.nearest_airport("origin_lat", "origin_lon")} AS origin_airport,
       {sql.nearest_airport("dest_lat", "dest_lon")} AS dest_airport,
       {sql.km("origin_lat", "origin_lon", "dest_lat", "dest_lon")} AS traveled_distance
FROM (
    SELECT flight_id, icao24, arg_min_null(callsign, api_timestamp) AS callsign,
           min(api_timestamp) AS departure_ts, max(api_timestamp) AS arrival_ts,
           avg(baro_altitude) AS avg_altitude, max(baro_altitude) AS max_altitude,
           avg(velocity) AS avg_speed, max(velocity) AS max_speed,
           arg_min_null(origin_country, api_timestamp) AS origin_country,
           arg_min(latitude, api_timestamp) AS origin_lat,
           arg_min(longitude, api_timestamp) AS origin_lon,
           arg_max(latitude, api_timestamp) AS dest_lat,
           arg_max(longitude, api_timestamp) AS dest_lon,
           count(*) AS state_count, (arrival_ts - departure_ts) / 60 AS duration_min,
           {sql.utc_date("departure_ts")} AS flight_date
    FROM points GROUP BY flight_id, icao24
    HAVING arrival_ts - departure_ts >= 300 AND state_count >= 10
)
"""

SILVER_FLIGHTS_SQL = (
    f"WITH points AS ({_SEGMENTS_SQL.format(gap=600)}) {_FLIGHTS_OF_POINTS_SQL}"
)

FLIGHT_POINTS_SQL = f"""
SELECT * FROM ({_SEGMENTS_SQL.format(gap=600)})
WINDOW flight AS (PARTITION BY flight_id)
QUALIFY count(*) OVER flight >= 10
    AND max(api_timestamp) OVER flight - min(api_timestamp) OVER flight >= 300
"""


def flights_refined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build mostly airborne flights, trimmed at landing, allowing three-hour oceanic gaps."""
    inputs = InputTables(spark, data_dir)
    return flights.build_refined_flights(inputs.states(), inputs.airports())


FLIGHTS_REFINED_SQL = f"""
WITH flown AS (
    SELECT *, bool_or(NOT on_ground) OVER (PARTITION BY flight_id ORDER BY api_timestamp) AS flew
    FROM ({_SEGMENTS_SQL.format(gap=10800)})
), points AS (
    SELECT *,
           min(api_timestamp) FILTER (on_ground AND flew) OVER (PARTITION BY flight_id) AS landing
    FROM flown QUALIFY landing IS NULL OR api_timestamp <= landing
), mostly_airborne AS (
    SELECT flight_id, count(landing) > 0 AS landed FROM points GROUP BY ALL
    HAVING 2 * count(*) FILTER (on_ground) <= count(*)
)
SELECT * FROM ({_FLIGHTS_OF_POINTS_SQL}) JOIN mostly_airborne USING (flight_id)
"""


def flight_path_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each flight's path length and compare it with the direct distance."""
    return tracks.compute_path_lengths(InputTables(spark, data_dir).states())


FLIGHT_PATH_LENGTH_SQL = f"""
WITH steps AS (
    SELECT *, lag(latitude) OVER flight AS lat0, lag(longitude) OVER flight AS lon0
    FROM ({FLIGHT_POINTS_SQL}) WINDOW flight AS (PARTITION BY flight_id ORDER BY api_timestamp)
), lengths AS (
    SELECT flight_id, {sql.km("lat0", "lon0", "latitude", "longitude")} AS km
    FROM steps WHERE lat0 IS NOT NULL
)
SELECT flight_id, sum(km) AS path_km, max(km) AS longest_step_km, traveled_distance AS direct_km,
       CASE WHEN traveled_distance >= 1 THEN sum(km) / traveled_distance END AS detour_ratio
FROM lengths JOIN ({SILVER_FLIGHTS_SQL}) USING (flight_id)
GROUP BY flight_id, traveled_distance
"""


def flight_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute climb, level, descent and ground time per flight, plus cruise altitude and speed."""
    return tracks.compute_flight_phases(InputTables(spark, data_dir).states())


FLIGHT_PHASES_SQL = f"""
WITH steps AS (
    SELECT *, api_timestamp - lag(api_timestamp) OVER flight AS gap,
           coalesce(vertical_rate, (baro_altitude - lag(baro_altitude) OVER flight) / gap) AS rate,
           CASE WHEN on_ground THEN 'ground' WHEN rate IS NULL OR on_ground IS NULL THEN 'unknown'
                WHEN rate > 2.5 THEN 'climb' WHEN rate < -2.5 THEN 'descent'
                ELSE 'level' END AS phase,
           if(phase = 'level' AND gap IS NOT NULL, floor(baro_altitude / 300), NULL) AS layer
    FROM ({FLIGHT_POINTS_SQL}) WINDOW flight AS (PARTITION BY flight_id ORDER BY api_timestamp)
), tops AS (
    SELECT flight_id, coalesce(max(layer) FILTER (readings > 1), max(layer)) AS top
    FROM (SELECT flight_id, layer, count(*) AS readings FROM steps GROUP BY ALL) GROUP BY flight_id
)
SELECT flight_id, sum(if(phase = 'climb', gap, 0)) / 60 AS climb_min,
       sum(if(phase = 'level', gap, 0)) / 60 AS level_min,
       sum(if(phase = 'descent', gap, 0)) / 60 AS descent_min,
       sum(if(phase = 'ground', gap, 0)) / 60 AS ground_min,
       sum(if(phase = 'unknown', gap, 0)) / 60 AS unknown_min,
       avg(baro_altitude) FILTER (abs(layer - top) <= 2) AS cruise_altitude,
       avg(velocity) FILTER (abs(layer - top) <= 2) AS cruise_speed
FROM steps JOIN tops USING (flight_id) WHERE gap IS NOT NULL GROUP BY flight_id
"""


def flight_track_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export full tracks as JSON Lines, one record per flight, and read them back."""
    export_dir = new_temp_path(spark, "tracks")
    write_tracks(
        tracks.assemble_tracks(InputTables(spark, data_dir).states()), export_dir
    )
    return read_tracks(spark, export_dir)


FLIGHT_TRACK_EXPORT_SQL = f"""
SELECT flight_id, arg_min_null(callsign, api_timestamp) AS callsign,
       {sql.utc_date("min(api_timestamp)")} AS flight_date,
       list(api_timestamp ORDER BY api_timestamp) AS times,
       list(latitude ORDER BY api_timestamp) AS latitudes,
       list(longitude ORDER BY api_timestamp) AS longitudes,
       list(baro_altitude ORDER BY api_timestamp) AS altitudes
FROM ({FLIGHT_POINTS_SQL}) GROUP BY flight_id
"""


def track_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each flight's position and altitude at one-minute intervals."""
    return tracks.resample_tracks(InputTables(spark, data_dir).states())


TRACK_RESAMPLE_SQL = f"""
WITH points AS ({FLIGHT_POINTS_SQL}), samples AS (
    SELECT flight_id,
           unnest(range(ceil(min(api_timestamp) / 60)::BIGINT * 60, max(api_timestamp) + 1, 60))
               AS sample_ts
    FROM points GROUP BY flight_id
), framed AS (
    SELECT s.*, a, b, b.api_timestamp - a.api_timestamp AS gap, b.longitude - a.longitude AS east,
           CASE WHEN gap = 0 THEN 0 ELSE (sample_ts - a.api_timestamp) / gap END AS part
    FROM samples s
    ASOF JOIN points a ON s.flight_id = a.flight_id AND sample_ts >= a.api_timestamp
    ASOF JOIN points b ON s.flight_id = b.flight_id AND sample_ts <= b.api_timestamp
)
SELECT flight_id, sample_ts, a.latitude + (b.latitude - a.latitude) * part AS latitude,
       CASE WHEN abs(east) <= 180 THEN a.longitude + east * part
            ELSE (a.longitude + (east - 360 * sign(east)) * part + 540) % 360 - 180
       END AS longitude,
       a.baro_altitude + (b.baro_altitude - a.baro_altitude) * part AS baro_altitude,
       gap AS gap_seconds
FROM framed
"""


def track_simplify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify each flight's track to the points needed to replay it within a 1 km tolerance."""
    return simplify.simplify_tracks(InputTables(spark, data_dir).states())
