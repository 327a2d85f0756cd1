"""Tests for the gold aggregates and marts, using hand-computed expected results."""

from datetime import date

from skyledger.operators.gold import (
    airspace_congestion,
    carrier_performance,
    daily_airport_stats,
)
from skyledger.operators.marts import fct_airport_daily, fct_anomaly_summary
from tests.builders import (
    MIDNIGHT,
    NAN,
    make_flight,
    flights,
    report,
    states,
    table,
    values,
)

SUN, MON = date(2025, 3, 9), date(2025, 3, 10)


def test_daily_airport_stats_handles_round_trips_overnight_flights_and_null_airports(
    spark,
):
    rows = [
        make_flight("a_1", MIDNIGHT - 600, seconds=1800, avg_altitude=NAN),
        make_flight(
            "a_2", MIDNIGHT - 9000, dest_airport="QWST", traveled_distance=20.0
        ),
        make_flight("b_1", origin_airport=None, dest_airport=None),
    ]
    assert sorted(daily_airport_stats(flights(spark, rows)).collect()) == [
        (SUN, "QEST", 0, 1, 1, 30, 80, None, 200, 1, None, 1),
        (SUN, "QWST", 2, 1, 3, 50, 40, 8000, 200, 1, 1, 1),
    ]


def test_carrier_performance_requires_three_flights_per_country_and_avoids_division_by_zero(
    spark,
):
    groups = [
        (3, {"callsign": "QAA7"}),
        (2, {"callsign": "QAA7", "origin_country": None}),
        (3, {"callsign": "", "avg_altitude": 0.0}),
        (3, {"callsign": None}),
    ]
    rows = [
        make_flight("a_1", **overrides)
        for count, overrides in groups
        for _ in range(count)
    ]
    result = carrier_performance(flights(spark, rows))
    assert values(result, "carrier_code", "num_flights", "efficiency_score") == [
        ("", 3, None),
        ("QAA", 3, 200 * 80 / (60 * 8000)),
    ]


def test_congestion_levels_and_cell_keys(spark):
    rows = [
        report(icao24=str(i), latitude=count + 0.5, longitude=-0.4)
        for count in (20, 21, 50, 51)
        for i in range(count)
    ]
    ingested_next_day = report(MIDNIGHT - 1, icao24=None, latitude=NAN)
    result = airspace_congestion(states(spark, [*rows, *rows, ingested_next_day]))
    assert values(result, *result.columns[:5], "congestion_level") == [
        (SUN, 0, None, 10, 0, "LOW"),
        (MON, 12, 20, -1, 20, "LOW"),
        (MON, 12, 21, -1, 21, "MEDIUM"),
        (MON, 12, 50, -1, 50, "MEDIUM"),
        (MON, 12, 51, -1, 51, "HIGH"),
    ]


def test_airport_mart_uses_row_based_windows_across_date_gaps(spark):
    days = [(date(2025, 3, 3 * step), "QWST", 10 * step) for step in range(1, 9)]
    stats = table(
        spark, days, "flight_date date, airport_icao string, total_movements long"
    )
    result = values(fct_airport_daily(stats), "rolling_avg", "day_over_day_change")
    assert result == [
        (10, None),
        *((mean, 10) for mean in (15, 20, 25, 30, 35, 40, 50)),
    ]


def test_single_critical_alert_flags_high_alert_day(spark):
    alerts = [
        (SUN, "A", "HIGH"),
        (SUN, "A", "HIGH"),
        (MON, "A", "HIGH"),
        (MON, "B", "CRITICAL"),
    ]
    ddl = "detection_date date, anomaly_type string, anomaly_severity string"
    assert sorted(fct_anomaly_summary(table(spark, alerts, ddl)).collect()) == [
        (SUN, "A", "HIGH", 2, False),
        (MON, "A", "HIGH", 1, True),
        (MON, "B", "CRITICAL", 1, True),
    ]
