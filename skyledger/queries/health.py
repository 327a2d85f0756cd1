"""Data quality and health checks for the bronze layer and its upstream feed."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from skyledger import schemas
from skyledger.operators import feed_health, quality
from skyledger.queries import sql
from skyledger.queries.anomalies import BATCH_RUN_TIME
from skyledger.queries.reports import CLEAN_STATES_SQL, LOCATED_SQL
from skyledger.sources.inputs import InputTables

INGESTED_MICROS_SQL = "epoch_us(TRY_CAST(ingested_at AS TIMESTAMPTZ))"


def bronze_volume_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the previous day's partition meets the minimum row count for each nightly run."""
    return quality.check_partition_volume(InputTables(spark, data_dir).states())


BRONZE_VOLUME_GATE_SQL = """
WITH dates AS (
    SELECT unnest(generate_series(min(ingest_date), max(ingest_date) + 1, INTERVAL 1 DAY))::DATE
        AS checked_date
    FROM live_states
)
SELECT checked_date + 1 AS run_date, checked_date, count(ingest_date) AS row_count,
       row_count >= 10000 AS passed
FROM dates LEFT JOIN live_states ON ingest_date = checked_date GROUP BY checked_date
"""


def check_freshness(
    spark: SparkSession, data_dir: str, as_of: datetime = BATCH_RUN_TIME
) -> DataFrame:
    """Check the age of the latest bronze report at ``as_of`` (default: the nightly run time)."""
    return feed_health.check_freshness(InputTables(spark, data_dir).states(), as_of)


CHECK_FRESHNESS_SQL = f"""
SELECT TIMESTAMP '{BATCH_RUN_TIME:%F %T}' AS checked_at, coalesce(min(age) // 1000000, -1) AS age_seconds,
       age_seconds BETWEEN 0 AND 299 AS healthy,
       if(healthy, 'stream_ok', 'restart_stream') AS next_action
FROM (SELECT epoch_us(TIMESTAMP '{BATCH_RUN_TIME:%F %T}') - {INGESTED_MICROS_SQL} AS age FROM live_states)
WHERE age >= 0
"""


def stream_health_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the freshness check at ten-minute intervals to flag when ingestion needs a restart."""
    return feed_health.replay_freshness_checks(InputTables(spark, data_dir).states())


STREAM_HEALTH_MONITOR_SQL = f"""
WITH stored AS (SELECT DISTINCT {INGESTED_MICROS_SQL} AS micros FROM live_states), checks AS (
    SELECT 600000000 * unnest(generate_series(
        (min(micros) - 1) // 600000000, max(micros) // 600000000 + 1)) AS checked
    FROM stored
)
SELECT make_timestamp(checked) AS checked_at,
       coalesce((checked - micros) // 1000000, -1) AS age_seconds,
       age_seconds BETWEEN 0 AND 299 AS healthy,
       if(healthy, 'stream_ok', 'restart_stream') AS next_action
FROM checks ASOF LEFT JOIN stored ON checked >= micros
"""


def bronze_quality_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run not-null, uniqueness and accepted-values tests on raw bronze data per ingest date."""
    return feed_health.run_daily_bronze_tests(InputTables(spark, data_dir).states())


_NOT_NULL_SQL = """
SELECT ingest_date, 'not_null', '{0}', count(*), count(*) - count({0}), count(*) - count({0})
FROM live_states GROUP BY ingest_date
"""

_ACCEPTED_SQL = """
SELECT ingest_date, 'accepted_values', '{0}', count(*),
       count(DISTINCT {0}) FILTER ({0} NOT BETWEEN {1} AND {2}),
       count(*) FILTER ({0} NOT BETWEEN {1} AND {2})
FROM live_states GROUP BY ingest_date
"""

BRONZE_QUALITY_TESTS_SQL = f"""
SELECT *, failures = 0 AS passed FROM (
    SELECT ingest_date, 'unique' AS test_name, 'icao24,api_timestamp' AS column_names,
           sum(n)::BIGINT AS rows_checked, count(*) FILTER (n > 1) AS failures,
           sum(if(n > 1, n, 0))::BIGINT AS failing_rows
    FROM (SELECT ingest_date, icao24, api_timestamp, count(*) AS n FROM live_states GROUP BY ALL)
    GROUP BY ingest_date
    UNION ALL {_NOT_NULL_SQL.format("icao24")}
    UNION ALL {_NOT_NULL_SQL.format("api_timestamp")}
    UNION ALL {_NOT_NULL_SQL.format("latitude")}
    UNION ALL {_NOT_NULL_SQL.format("longitude")}
    UNION ALL {_ACCEPTED_SQL.format("position_source", 0, 3)}
    UNION ALL {_ACCEPTED_SQL.format("category", 2, 20)}
)
"""


def bronze_duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify duplicate bronze reports as exact copies, redeliveries or conflicts."""
    return feed_health.audit_duplicates(InputTables(spark, data_dir).states())


BRONZE_DUPLICATE_AUDIT_SQL = f"""
SELECT icao24, api_timestamp, count(*) AS copies,
       count(DISTINCT ({", ".join(schemas.FEED_STATE_SCHEMA.names)})) AS versions,
       count(DISTINCT ingested_at) AS deliveries,
       CASE WHEN versions > 1 THEN 'CONFLICT' WHEN deliveries > 1 THEN 'REDELIVERED'
            ELSE 'EXACT' END AS duplicate_kind
FROM live_states WHERE icao24 IS NOT NULL AND api_timestamp IS NOT NULL
GROUP BY icao24, api_timestamp HAVING count(*) > 1
"""


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect feed-wide outages and count the aircraft airborne before and across each one."""
    return feed_health.detect_feed_outages(InputTables(spark, data_dir).states())


FEED_OUTAGES_SQL = """
WITH polls AS (
    SELECT api_timestamp,
           coalesce(list(DISTINCT icao24) FILTER (NOT on_ground AND icao24 IS NOT NULL), [])
               AS airborne
    FROM live_states WHERE api_timestamp IS NOT NULL GROUP BY api_timestamp
)
SELECT api_timestamp AS last_ts, lead(api_timestamp) OVER timed AS resumed_ts,
       resumed_ts - last_ts AS gap_seconds, len(airborne) AS airborne_before,
       len(list_intersect(airborne, lead(airborne) OVER timed)) AS airborne_both
FROM polls WINDOW timed AS (ORDER BY api_timestamp) QUALIFY gap_seconds > 300
"""


def receiver_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ground receiver's coverage, including how many reports only it received."""
    return feed_health.compute_receiver_coverage(InputTables(spark, data_dir).states())


RECEIVER_COVERAGE_SQL = f"""
SELECT sensor_id, count(*) AS report_count, count(DISTINCT icao24) AS aircraft_count,
       count(*) FILTER (list_unique(sensors) = 1) AS sole_reports,
       min(api_timestamp) AS first_ts, max(api_timestamp) AS last_ts
FROM (SELECT *, unnest(list_distinct(sensors)) AS sensor_id FROM ({CLEAN_STATES_SQL}))
GROUP BY sensor_id
"""


def approx_ingest_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate bronze ingest latency percentiles, used to choose streaming watermark delays."""
    return feed_health.compute_ingest_latency(InputTables(spark, data_dir).states())


def approx_heavy_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transponder addresses that account for at least 0.5% of all reports (heavy hitters)."""
    return feed_health.find_frequent_addresses(InputTables(spark, data_dir).states())


APPROX_HEAVY_ADDRESSES_SQL = """
SELECT icao24, count(*) AS estimated_reports, (sum(count(*)) OVER ())::BIGINT AS total_reports
FROM live_states WHERE icao24 IS NOT NULL GROUP BY icao24
QUALIFY estimated_reports * 200 >= total_reports
"""


def shared_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transponder addresses used by multiple aircraft at once, regardless of report volume."""
    return feed_health.find_shared_addresses(InputTables(spark, data_dir).states())


SHARED_ADDRESSES_SQL = f"""
WITH placed AS (
    SELECT icao24, api_timestamp, cos(radians(latitude)) * cos(radians(longitude)) AS x,
           cos(radians(latitude)) * sin(radians(longitude)) AS y, sin(radians(latitude)) AS z
    FROM live_states WHERE {LOCATED_SQL}
), polls AS (
    SELECT icao24, api_timestamp, 6371 * max(greatest(a.x - b.x, a.y - b.y, a.z - b.z)) AS km
    FROM placed a JOIN placed b USING (icao24, api_timestamp) GROUP BY ALL
)
SELECT icao24, count(*) AS poll_count, count(*) FILTER (km > 10) AS split_polls,
       max(km) AS max_extent_km, min(api_timestamp) FILTER (km > 10) AS first_split_ts,
       max(api_timestamp) FILTER (km > 10) AS last_split_ts
FROM polls GROUP BY icao24 HAVING split_polls > 0
"""


def position_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far positions lag the poll timestamp, which every job uses as event time."""
    return feed_health.compute_position_staleness(InputTables(spark, data_dir).states())


POSITION_STALENESS_SQL = f"""
SELECT {sql.utc_date("api_timestamp")} AS event_date, position_source, count(*) AS report_count,
       count(*) FILTER (age > 15) AS stale_reports,
       count(DISTINCT icao24) FILTER (age > 15) AS stale_aircraft,
       avg(age) AS avg_age_seconds, max(age) AS max_age_seconds
FROM (SELECT *, api_timestamp - time_position AS age FROM live_states WHERE {LOCATED_SQL})
WHERE age IS NOT NULL GROUP BY ALL
"""
