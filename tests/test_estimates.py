"""Tests that approximate aggregates stay within their error bounds."""

from skyledger.operators.airspace import (
    estimate_cell_aircraft,
    build_daily_cell_sketches,
)
from skyledger.queries import sql
from skyledger.queries.airspace import approx_cell_aircraft
from skyledger.queries.gold import CELL_SQL
from skyledger.queries.health import INGESTED_MICROS_SQL, approx_ingest_lateness
from skyledger.queries.reports import LOCATED_SQL
from tests.builders import NOON, values
from tests.comparison import fetch_sql_rows

EXACT_CELL_AIRCRAFT_SQL = f"""
SELECT DISTINCT event_date, grid_lat, grid_lon, count(*) OVER today AS reports,
       count(DISTINCT icao24) OVER today AS in_day, count(DISTINCT icao24) OVER seven AS in_week
FROM (
    SELECT {sql.utc_date("api_timestamp")} AS event_date, {CELL_SQL}, icao24 FROM live_states
    WHERE NOT on_ground AND {LOCATED_SQL} AND api_timestamp IS NOT NULL
)
WINDOW today AS (PARTITION BY grid_lat, grid_lon, event_date),
       seven AS (PARTITION BY grid_lat, grid_lon
                 ORDER BY event_date RANGE INTERVAL 6 DAYS PRECEDING)
"""

EXACT_LATENESS_SQL = f"""
SELECT ingest_date, list(late) AS late FROM (
    SELECT ingest_date, {INGESTED_MICROS_SQL} // 1000000 - api_timestamp AS late FROM live_states
) WHERE late IS NOT NULL GROUP BY ingest_date
"""


def test_cell_estimates_are_close_to_exact_counts(spark, awkward_dir):
    exact = sorted(fetch_sql_rows(EXACT_CELL_AIRCRAFT_SQL, awkward_dir))
    approx = sorted(approx_cell_aircraft(spark, awkward_dir).collect())
    assert [row[:4] for row in approx] == [row[:4] for row in exact]
    for row, exact_row in zip(approx, exact, strict=True):
        for estimate, count in zip(row[4:], exact_row[4:], strict=True):
            assert abs(estimate - count) <= max(2, 0.05 * count)


def test_high_cardinality_sketches_are_compact_and_mergeable(spark):
    # Each day has 50,000 aircraft, half of which also appear on the previous day.
    reports = spark.range(400_000).selectExpr(
        "string(id div 50000 * 25000 + id % 50000) AS icao24",
        f"{NOON} + id div 50000 * 86400 AS api_timestamp",
        "false AS on_ground",
        "50.5d AS latitude",
        "10.5d AS longitude",
    )
    sketches = build_daily_cell_sketches(reports)
    assert max(map(len, values(sketches, "aircraft"))) < 10_000
    approx = values(
        estimate_cell_aircraft(sketches), "event_date", "day_aircraft", "week_aircraft"
    )
    for day_index, (_, daily_count, weekly_count) in enumerate(approx):
        assert abs(daily_count / 50_000 - 1) < 0.05
        assert abs(weekly_count / (50_000 + 25_000 * min(day_index, 6)) - 1) < 0.05


def test_lateness_percentiles_have_a_small_rank_error(spark, awkward_dir):
    exact = dict(fetch_sql_rows(EXACT_LATENESS_SQL, awkward_dir))
    approx = approx_ingest_lateness(spark, awkward_dir).collect()
    assert sorted(row.ingest_date for row in approx) == sorted(exact)
    for ingest_date, count, max_delay, over_hour, *percentiles in approx:
        delays = exact[ingest_date]
        assert (count, max_delay, over_hour) == (
            len(delays),
            max(delays),
            sum(s > 3600 for s in delays),
        )
        for quantile, estimate in zip((0.5, 0.95, 0.99), percentiles, strict=True):
            assert estimate in delays
            assert (
                sum(seconds < estimate for seconds in delays) / count
                <= quantile + 0.005
            )
            assert (
                sum(seconds <= estimate for seconds in delays) / count
                >= quantile - 0.005
            )
