"""Queries that replay a stored table through a streaming job and return its final result."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.cleaning import Box
from skyledger.queries import sql
from skyledger.queries.anomalies import ALERTS_SQL
from skyledger.queries.flights import SILVER_FLIGHTS_SQL
from skyledger.queries.gold import CELL_SQL, CONGESTION_LEVEL_SQL
from skyledger.queries.health import INGESTED_MICROS_SQL
from skyledger.queries.reports import (
    CLEAN_STATES_SQL,
    INGESTED_STATES_SQL,
    LOCATED_SQL,
    PARSED_STATES_SQL,
    SNAPSHOT_QUARANTINE_SQL,
)
from skyledger.runtime import new_temp_path
from skyledger.sources.bronze import scan_states
from skyledger.sources.inputs import InputTables
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming import alerts, flights, ingest, reports, traffic
from skyledger.streaming.replay import replay_reports, replay_snapshots

TIMELY_STATES_SQL = f"""
SELECT * FROM live_states
WHERE {INGESTED_MICROS_SQL} // 1000000 - api_timestamp BETWEEN 0 AND 3600
"""


def _create_stream_dirs(spark: SparkSession) -> tuple[str, str, str]:
    """Return landing, output and checkpoint paths under a new temporary root."""
    root = new_temp_path(spark, "stream")
    return f"{root}/landing", f"{root}/output", f"{root}/checkpoint"


def stream_ingest_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream feed snapshots into a new bronze table and return its contents."""
    landing, bronze, checkpoint = _create_stream_dirs(spark)
    start_query = partial(ingest.start_ingest, spark, landing, bronze, checkpoint)
    replay_snapshots(InputTables(spark, data_dir).snapshots(), landing, start_query)
    return scan_states(spark, bronze)


STREAM_INGEST_BRONZE_SQL = INGESTED_STATES_SQL


def stream_ingest_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest reports inside a bounding box and reconcile stored and dropped row counts per hour.

    The box covers 45 to 53 degrees north, east of the prime meridian.
    """
    (landing, bronze, checkpoint), ledger = _create_stream_dirs(spark), new_temp_path(
        spark, "ledger"
    )
    bbox = Box(lamin=45, lamax=53, lomin=0)
    start_query = partial(
        ingest.start_audited_ingest,
        spark,
        landing,
        bronze,
        ledger,
        checkpoint,
        box=bbox,
    )
    replay_snapshots(InputTables(spark, data_dir).snapshots(), landing, start_query)
    return ingest.reconcile_hourly_ingest(spark, bronze, ledger)


STREAM_INGEST_REGION_SQL = f"""
WITH inside AS (
    SELECT snapshot_id, count(*) AS stored, list(icao24) AS addresses FROM ({PARSED_STATES_SQL})
    WHERE latitude BETWEEN 45 AND 53 AND longitude >= 0 AND NOT isnan(longitude) GROUP BY ALL
)
SELECT make_timestamp(epoch_us(fetched_at))::DATE AS ingest_date,
       hour(make_timestamp(epoch_us(fetched_at)))::INT AS ingest_hour,
       count(*) AS snapshot_count, count(*) FILTER (outcome = 'MALFORMED') AS malformed_count,
       count(*) FILTER (outcome IN ('MALFORMED', 'SKIPPED_STATES')) AS quarantined_count,
       sum(states_skipped)::BIGINT AS states_skipped,
       sum(states_kept - coalesce(stored, 0))::BIGINT AS states_outside,
       sum(coalesce(stored, 0))::BIGINT AS rows_stored,
       list_unique(flatten(list(coalesce(addresses, []))))::BIGINT AS aircraft_count
FROM feed_snapshots JOIN ({SNAPSHOT_QUARANTINE_SQL}) USING (snapshot_id)
LEFT JOIN inside USING (snapshot_id) GROUP BY ALL
"""


def stream_ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the snapshots and records the stream ingests per minute."""
    landing, _, checkpoint = _create_stream_dirs(spark)
    target = Warehouse.scratch(spark).table("ingest_counts", ingest.INGEST_COUNTS_SPEC)
    start_query = partial(ingest.start_ingest_counts, landing, target, checkpoint)
    replay_snapshots(InputTables(spark, data_dir).snapshots(), landing, start_query)
    return target.read().drop(*target.layout.partition_by)


STREAM_INGEST_COUNTS_SQL = f"""
SELECT date_trunc('minute', make_timestamp(epoch_us(fetched_at))) AS fetch_minute,
       count(*) AS snapshot_count, count(*) FILTER (states_kept = 0) AS empty_count,
       sum(states_kept)::BIGINT AS record_count
FROM feed_snapshots JOIN ({SNAPSHOT_QUARANTINE_SQL}) USING (snapshot_id) GROUP BY ALL
"""


def stream_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the live map table of each aircraft's latest known position from raw snapshots."""
    landing, _, checkpoint = _create_stream_dirs(spark)
    target = Warehouse.scratch(spark).table("live_map", ingest.LIVE_MAP_SPEC)
    start_query = partial(ingest.start_live_map, landing, target, checkpoint)
    replay_snapshots(InputTables(spark, data_dir).snapshots(), landing, start_query)
    return target.read().drop(*target.layout.partition_by)


STREAM_LATEST_STATE_SQL = f"""
SELECT icao24, api_timestamp, snapshot_id, callsign, latitude, longitude, baro_altitude,
       on_ground, velocity, true_track, squawk
FROM ({PARSED_STATES_SQL}) WHERE {LOCATED_SQL} AND api_timestamp IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY icao24 ORDER BY api_timestamp DESC, snapshot_id DESC, state_position DESC) = 1
"""


def stream_dedupe_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate streaming reports that arrive within the allowed lateness."""
    landing, output, checkpoint = _create_stream_dirs(spark)
    start_query = partial(reports.start_dedupe, spark, landing, output, checkpoint)
    replay_reports(InputTables(spark, data_dir).states(), landing, start_query)
    return reports.read_deduped(spark, output)


STREAM_DEDUPE_STATES_SQL = sql.over(
    f"SELECT {', '.join(reports.CLEAN_COLUMNS)} FROM ({CLEAN_STATES_SQL})",
    live_states=TIMELY_STATES_SQL,
)


def stream_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect all five anomaly types in streaming reports within the allowed lateness."""
    landing, output, checkpoint = _create_stream_dirs(spark)
    start_query = partial(alerts.start_anomalies, spark, landing, output, checkpoint)
    replay_reports(InputTables(spark, data_dir).states(), landing, start_query)
    return alerts.read_alerts(spark, output)


STREAM_ANOMALIES_SQL = sql.over(ALERTS_SQL, live_states=TIMELY_STATES_SQL)


def stream_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct flights incrementally from streaming reports within the allowed lateness."""
    inputs, (landing, _, checkpoint) = InputTables(
        spark, data_dir
    ), _create_stream_dirs(spark)
    target = Warehouse.scratch(spark).table("live_flights", flights.LIVE_FLIGHTS_SPEC)
    start_query = partial(
        flights.start_flights, landing, inputs.airports(), target, checkpoint
    )
    replay_reports(inputs.states(), landing, start_query)
    return target.read().drop("batch_id")


STREAM_FLIGHTS_SQL = sql.over(
    f"SELECT * EXCLUDE (flight_id) FROM ({SILVER_FLIGHTS_SQL})",
    live_states=TIMELY_STATES_SQL,
)


def stream_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a streaming aggregate of congestion per grid cell and event-time hour."""
    landing, _, checkpoint = _create_stream_dirs(spark)
    target = Warehouse.scratch(spark).table(
        "live_congestion", traffic.LIVE_CONGESTION_SPEC
    )
    start_query = partial(traffic.start_congestion, landing, target, checkpoint)
    replay_reports(InputTables(spark, data_dir).states(), landing, start_query)
    return target.read().drop(*target.layout.partition_by)


STREAM_CONGESTION_SQL = f"""
SELECT *, {CONGESTION_LEVEL_SQL} AS congestion_level FROM (
    SELECT {sql.hour_start("api_timestamp")} AS hour_start, {CELL_SQL},
           count(DISTINCT icao24) AS aircraft_count, count(*) AS report_count
    FROM live_states WHERE NOT on_ground AND {LOCATED_SQL} AND api_timestamp IS NOT NULL
    GROUP BY ALL
)
"""


def stream_airport_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count airborne aircraft near each airport over 15-minute sliding windows of the stream."""
    inputs, (landing, output, checkpoint) = InputTables(
        spark, data_dir
    ), _create_stream_dirs(spark)
    start_query = partial(
        traffic.start_airport_load,
        spark,
        landing,
        inputs.airports(),
        output,
        checkpoint,
    )
    replay_reports(inputs.states(), landing, start_query)
    return spark.read.schema(traffic.AIRPORT_LOAD_SCHEMA).parquet(output)


STREAM_AIRPORT_LOAD_SQL = f"""
WITH near AS (
    SELECT icao24, api_timestamp, {sql.nearest_airport("r.latitude", "r.longitude")} AS airport_icao
    FROM ({TIMELY_STATES_SQL}) r WHERE NOT on_ground AND {LOCATED_SQL}
)
SELECT airport_icao, {sql.utc_timestamp("(floor(api_timestamp / 300) - back) * 300")} AS window_start,
       count(DISTINCT icao24) AS aircraft_count, count(*) AS report_count
FROM near, range(3) windows(back) WHERE airport_icao IS NOT NULL GROUP BY ALL
"""


def stream_emergency_nearby(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each emergency squawk in the stream to airborne traffic within 20 km and two minutes."""
    landing, output, checkpoint = _create_stream_dirs(spark)
    start_query = partial(
        alerts.start_emergency_nearby, spark, landing, output, checkpoint
    )
    replay_reports(InputTables(spark, data_dir).states(), landing, start_query)
    return alerts.read_nearby_traffic(spark, output)


STREAM_EMERGENCY_NEARBY_SQL = f"""
WITH located AS (SELECT * FROM ({TIMELY_STATES_SQL}) WHERE {LOCATED_SQL})
SELECT e.icao24, e.api_timestamp, t.icao24 AS nearby_icao24,
       min({sql.km("e.latitude", "e.longitude", "t.latitude", "t.longitude")}) AS min_distance_km
FROM located e JOIN located t
  ON t.api_timestamp BETWEEN e.api_timestamp - 120 AND e.api_timestamp + 120
WHERE e.squawk IN ('7500', '7600', '7700') AND NOT t.on_ground AND e.icao24 <> t.icao24
GROUP BY ALL HAVING min_distance_km <= 20
"""
