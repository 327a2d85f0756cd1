"""Queries that parse, store, filter and clean position reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators import cleaning, snapshots
from skyledger.plans.ingest import run_backfill, run_quarantine
from skyledger.queries import sql
from skyledger.runtime import new_temp_path
from skyledger.sources.bronze import (
    BRONZE_PARTITION_COLUMNS,
    append_states,
    scan_states,
)
from skyledger.sources.inputs import InputTables


def parse_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw feed snapshots into typed position reports."""
    return snapshots.parse_snapshots(InputTables(spark, data_dir).snapshots())


_BODIES_SQL = """
SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS body FROM feed_snapshots
"""

_ENTRIES_SQL = f"""
SELECT snapshot_id, fetched_at, TRY_CAST(body ->> '$.time' AS BIGINT) AS api_timestamp,
       unnest(json_extract(body, '$.states[*]')) AS s,
       generate_subscripts(json_extract(body, '$.states[*]'), 1) AS state_position
FROM ({_BODIES_SQL})
WHERE json_type(body, '$.states') = 'ARRAY'
"""

PARSED_STATES_SQL = rf"""
SELECT s ->> 0 AS icao24,
       regexp_replace(nullif(s ->> 1, ''), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS callsign,
       s ->> 2 AS origin_country,
       TRY_CAST(s ->> 3 AS BIGINT) AS time_position,
       TRY_CAST(s ->> 4 AS BIGINT) AS last_contact,
       TRY_CAST(s ->> 5 AS DOUBLE) AS longitude,
       TRY_CAST(s ->> 6 AS DOUBLE) AS latitude,
       TRY_CAST(s ->> 7 AS DOUBLE) AS baro_altitude,
       TRY_CAST(s ->> 8 AS BOOLEAN) AS on_ground,
       TRY_CAST(s ->> 9 AS DOUBLE) AS velocity,
       TRY_CAST(s ->> 10 AS DOUBLE) AS true_track,
       TRY_CAST(s ->> 11 AS DOUBLE) AS vertical_rate,
       CASE WHEN json_type(s -> 12) = 'ARRAY' THEN TRY_CAST(s -> 12 AS INT[])
            WHEN TRY_CAST(s ->> 12 AS INT) IS NOT NULL THEN [(s ->> 12)::INT] END AS sensors,
       TRY_CAST(s ->> 13 AS DOUBLE) AS geo_altitude,
       s ->> 14 AS squawk,
       TRY_CAST(s ->> 15 AS BOOLEAN) AS spi,
       TRY_CAST(s ->> 16 AS INT) AS position_source,
       TRY_CAST(s ->> 17 AS INT) AS category,
       api_timestamp,
       replace(strftime(make_timestamp(epoch_us(fetched_at)), '%Y-%m-%dT%H:%M:%S.%fZ'),
               '.000000', '') AS ingested_at,
       snapshot_id, state_position
FROM ({_ENTRIES_SQL})
WHERE json_array_length(s) >= 18
"""

PARSE_SNAPSHOTS_SQL = (
    f"SELECT * EXCLUDE (snapshot_id, state_position) FROM ({PARSED_STATES_SQL})"
)

INGESTED_STATES_SQL = f"""
SELECT *, ingested_at[:10]::DATE AS ingest_date, ingested_at[12:13]::INT AS ingest_hour
FROM ({PARSE_SNAPSHOTS_SQL})
"""


def snapshot_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot's parse outcome and write invalid ones to a quarantine directory."""
    return run_quarantine(
        InputTables(spark, data_dir).snapshots(), new_temp_path(spark, "quarantine")
    )


SNAPSHOT_QUARANTINE_SQL = f"""
WITH counts AS (
    SELECT snapshot_id, count(*) AS listed, count(*) FILTER (json_array_length(s) >= 18) AS kept
    FROM ({_ENTRIES_SQL}) GROUP BY ALL
)
SELECT snapshot_id,
       CASE WHEN coalesce(payload, '') = '' THEN 'NO_PAYLOAD'
            WHEN json_type(body) IS DISTINCT FROM 'OBJECT'
              OR json_type(body, '$.states') NOT IN ('NULL', 'ARRAY') THEN 'MALFORMED'
            WHEN listed IS NULL THEN 'NO_STATES'
            WHEN listed > kept THEN 'SKIPPED_STATES'
            ELSE 'OK' END AS outcome,
       coalesce(kept, 0) AS states_kept, coalesce(listed - kept, 0) AS states_skipped
FROM ({_BODIES_SQL}) LEFT JOIN counts USING (snapshot_id)
"""


def bronze_backfill_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill feed snapshots into a copy of the bronze table and summarise each partition."""
    inputs = InputTables(spark, data_dir)
    bronze_path = new_temp_path(spark, "bronze")
    append_states(inputs.states(), bronze_path)
    run_backfill(inputs.snapshots(), bronze_path)
    return (
        scan_states(spark, bronze_path)
        .groupBy(*BRONZE_PARTITION_COLUMNS)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("icao24").alias("aircraft_count"),
            F.min("api_timestamp").alias("first_ts"),
            F.max("api_timestamp").alias("last_ts"),
        )
    )


BRONZE_BACKFILL_APPEND_SQL = f"""
SELECT ingest_date, ingest_hour, count(*) AS row_count, count(DISTINCT icao24) AS aircraft_count,
       min(api_timestamp) AS first_ts, max(api_timestamp) AS last_ts
FROM (SELECT * FROM live_states UNION ALL {INGESTED_STATES_SQL})
GROUP BY ALL
"""


def bronze_day_scan(
    spark: SparkSession, data_dir: str, ingest_date: date | None = date(2025, 3, 16)
) -> DataFrame:
    """Write the reports to a partitioned bronze table and read back one ingest date."""
    bronze_path = new_temp_path(spark, "bronze")
    append_states(InputTables(spark, data_dir).states(), bronze_path)
    return scan_states(spark, bronze_path, ingest_date)


BRONZE_DAY_SCAN_SQL = "SELECT * FROM live_states WHERE ingest_date = DATE '2025-03-16'"


def filter_bbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw reports between 45 and 53 degrees north and east of the prime meridian."""
    return cleaning.filter_bbox(
        InputTables(spark, data_dir).states(), lamin=45, lamax=53, lomin=0
    )


FILTER_BBOX_SQL = """
SELECT * FROM live_states
WHERE latitude BETWEEN 45 AND 53 AND longitude >= 0 AND NOT isnan(longitude)
"""


def clean_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reports that have a position, deduplicated by aircraft and poll timestamp."""
    return cleaning.clean_states(InputTables(spark, data_dir).states())


LOCATED_SQL = "icao24 IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)"

REPORT_ORDER_SQL = ", ".join(f"{name} NULLS FIRST" for name in cleaning.REPORT_ORDER)

CLEAN_STATES_SQL = f"""
SELECT * REPLACE (
    {sql.nan_to_null("baro_altitude")} AS baro_altitude, {sql.nan_to_null("velocity")} AS velocity,
    {sql.nan_to_null("true_track")} AS true_track, {sql.nan_to_null("vertical_rate")} AS vertical_rate,
    {sql.nan_to_null("geo_altitude")} AS geo_altitude
)
FROM (
    SELECT * FROM live_states WHERE {LOCATED_SQL}
    QUALIFY row_number() OVER (PARTITION BY icao24, api_timestamp ORDER BY {REPORT_ORDER_SQL}) = 1
)
"""

TIMED_STATES_SQL = f"SELECT * FROM ({CLEAN_STATES_SQL}) WHERE api_timestamp IS NOT NULL"
