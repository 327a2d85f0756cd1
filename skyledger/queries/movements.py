"""Queries that derive aircraft movements from consecutive position reports."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import movements
from skyledger.queries import sql
from skyledger.queries.reports import TIMED_STATES_SQL
from skyledger.sources.inputs import InputTables

_AIRCRAFT_WINDOW = "(PARTITION BY icao24 ORDER BY api_timestamp)"

# Clean reports matching the ``among`` predicate, each with the aircraft's previous matching
# report as the struct ``p``.
STEPS_SQL = f"""
SELECT *, api_timestamp - p.api_timestamp AS gap FROM (
    SELECT *, lag(report) OVER {_AIRCRAFT_WINDOW} AS p FROM ({TIMED_STATES_SQL}) report WHERE {{among}}
)
"""


def takeoff_landing_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect takeoffs and landings and match each to its airport."""
    inputs = InputTables(spark, data_dir)
    return movements.detect_takeoffs_and_landings(inputs.states(), inputs.airports())


TAKEOFF_LANDING_EVENTS_SQL = f"""
SELECT icao24, api_timestamp, if(on_ground, 'LANDING', 'TAKEOFF') AS event_type,
       callsign, latitude, longitude,
       {sql.nearest_airport("ground_lat", "ground_lon")} AS airport_icao
FROM (
    SELECT *, if(on_ground, latitude, p.latitude) AS ground_lat,
           if(on_ground, longitude, p.longitude) AS ground_lon
    FROM ({STEPS_SQL.format(among="on_ground IS NOT NULL")})
    WHERE on_ground <> p.on_ground AND gap <= 600
)
"""


def ground_dwells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect periods of at least five minutes on the ground and match each to its airport."""
    inputs = InputTables(spark, data_dir)
    return movements.detect_ground_dwells(inputs.states(), inputs.airports())


GROUND_DWELLS_SQL = f"""
WITH numbered AS (
    SELECT *, count(*) FILTER (NOT on_ground OR gap > 600) OVER {_AIRCRAFT_WINDOW} AS stay
    FROM ({STEPS_SQL.format(among="on_ground IS NOT NULL")})
), stays AS (
    SELECT icao24, min(api_timestamp) AS start_ts, max(api_timestamp) AS end_ts,
           end_ts - start_ts AS dwell_seconds, count(*) AS state_count,
           arg_min(latitude, api_timestamp) AS lat, arg_min(longitude, api_timestamp) AS lon
    FROM numbered WHERE on_ground GROUP BY icao24, stay
)
SELECT * EXCLUDE (lat, lon), {sql.nearest_airport("lat", "lon")} AS airport_icao
FROM stays WHERE dwell_seconds >= 300
"""


def callsign_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each aircraft's callsign history as validity intervals (SCD Type 2)."""
    return movements.callsign_history(InputTables(spark, data_dir).states())


CALLSIGN_HISTORY_SQL = f"""
WITH numbered AS (
    SELECT *, count(*) FILTER (callsign <> p.callsign) OVER {_AIRCRAFT_WINDOW} AS changes
    FROM ({STEPS_SQL.format(among="callsign <> ''")})
)
SELECT icao24, min(api_timestamp) AS valid_from,
       lead(min(api_timestamp)) OVER (PARTITION BY icao24 ORDER BY changes) AS valid_to,
       max(api_timestamp) AS last_seen, callsign, count(*) AS state_count
FROM numbered GROUP BY icao24, changes, callsign
"""


def position_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect impossible position jumps, a sign of decoding errors, spoofing or a shared address."""
    return movements.detect_position_jumps(InputTables(spark, data_dir).states())


POSITION_JUMPS_SQL = f"""
SELECT icao24, api_timestamp, latitude, longitude, gap AS gap_seconds,
       {sql.km("p.latitude", "p.longitude", "latitude", "longitude")} AS jump_km,
       1000 * jump_km / gap AS implied_speed
FROM ({STEPS_SQL.format(among="true")}) WHERE implied_speed > 350
"""


def go_arounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect approaches aborted at low altitude near an airport, which no anomaly rule covers."""
    inputs = InputTables(spark, data_dir)
    return movements.detect_go_arounds(inputs.states(), inputs.airports())


GO_AROUNDS_SQL = f"""
SELECT icao24, api_timestamp, callsign, airport_icao, p.baro_altitude AS lowest_m
FROM (
    SELECT *, {sql.km("p.latitude", "p.longitude", "a.latitude", "a.longitude")} AS km
    FROM ({STEPS_SQL.format(among="on_ground OR (NOT on_ground AND abs(vertical_rate) >= 2)")}) s,
         airports a
    WHERE gap <= 180 AND NOT on_ground AND vertical_rate > 0
      AND NOT p.on_ground AND p.vertical_rate < 0 AND p.baro_altitude < 1000
      AND callsign IS NOT DISTINCT FROM p.callsign
      AND abs(baro_altitude - p.baro_altitude) <= 25 * gap
      AND 1000 * {sql.km("p.latitude", "p.longitude", "s.latitude", "s.longitude")} <= 180 * gap
)
WHERE km <= 15
QUALIFY row_number() OVER (PARTITION BY icao24, api_timestamp ORDER BY km, list_position) = 1
"""


def heading_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect abrupt heading changes between consecutive airborne reports."""
    return movements.detect_sharp_turns(InputTables(spark, data_dir).states())


_TURNS_SQL = f"""
SELECT *, CASE WHEN gap <= 120 AND NOT on_ground AND NOT p.on_ground
               THEN round(delta - 360 * ceil((delta - 180) / 360), 2) END AS turn
FROM (SELECT *, true_track - p.true_track AS delta FROM ({STEPS_SQL.format(among="true")}))
"""

HEADING_BREAKS_SQL = f"""
SELECT icao24, api_timestamp, latitude, longitude, p.true_track AS prev_track, true_track,
       abs(turn) AS turn_degrees
FROM ({_TURNS_SQL}) WHERE abs(turn) > 120
"""


def holding_loops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect holding patterns: sustained turns in one direction totalling at least 360 degrees."""
    return movements.detect_holding_patterns(InputTables(spark, data_dir).states())


HOLDING_LOOPS_SQL = f"""
WITH sided AS (
    SELECT *, if(abs(turn) BETWEEN 20 AND 120, if(turn > 0, 'RIGHT', 'LEFT'), '') AS direction
    FROM ({_TURNS_SQL})
), chained AS (
    SELECT *, row_number() OVER {_AIRCRAFT_WINDOW}
              - row_number() OVER (PARTITION BY icao24, direction ORDER BY api_timestamp) AS hold_id
    FROM sided
)
SELECT icao24, min(p.api_timestamp) AS start_ts, max(api_timestamp) AS end_ts,
       arg_min(p.latitude, api_timestamp) AS latitude,
       arg_min(p.longitude, api_timestamp) AS longitude, direction,
       round(abs(sum(turn)), 2) AS turn_degrees, floor(turn_degrees / 360)::INT AS full_loops
FROM chained WHERE direction <> '' GROUP BY icao24, direction, hold_id HAVING turn_degrees >= 360
"""
