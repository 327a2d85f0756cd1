"""Tests for the anomaly rules, covering both sides of each threshold."""

from datetime import UTC, date, datetime

from pyspark.sql import functions as F

from skyledger.operators.anomalies import (
    detect_anomalies,
    add_detection_time,
    unusual_speed_rule,
)
from tests.builders import (
    MIDNIGHT,
    NAN,
    NOON,
    make_cruise_reports,
    report,
    states,
    values,
)


def alerts(spark, rows):
    return values(detect_anomalies(states(spark, rows)), "anomaly_severity", "detail")


def test_normal_flight_produces_no_alerts(spark):
    assert alerts(spark, make_cruise_reports()) == []


def test_emergency_squawks_always_alert_and_are_not_deduplicated(spark):
    unidentified = report(None, icao24=None, latitude=None, squawk="7600")
    rows = [
        report(squawk="7500", on_ground=True),
        unidentified,
        unidentified,
        report(squawk="7700"),
    ]
    assert alerts(spark, [*rows, report(squawk="7700 "), report(squawk=None)]) == [
        ("CRITICAL", "Squawk 7500 detected — Hijack in progress"),
        ("CRITICAL", "Squawk 7600 detected — Radio communication failure"),
        ("CRITICAL", "Squawk 7600 detected — Radio communication failure"),
        ("CRITICAL", "Squawk 7700 detected — General emergency declared"),
    ]


def test_vertical_rate_thresholds_and_number_format(spark):
    rows = [
        report(vertical_rate=rate)
        for rate in (25, -25, -25.5, 40, -40.5, 1e7, NAN, None)
    ]
    rows += [report(vertical_rate=99, on_ground=flag) for flag in (True, None)]
    assert alerts(spark, rows) == [
        ("CRITICAL", "Extreme vertical rate detected — 1.0E7m/s"),
        ("CRITICAL", "Extreme vertical rate detected — 40.5m/s"),
        ("HIGH", "Extreme vertical rate detected — 25.5m/s"),
        ("HIGH", "Extreme vertical rate detected — 40.0m/s"),
    ]


def test_speed_thresholds(spark):
    cases = (
        (350, 100),
        (350.5, 100),
        (400, None),
        (NAN, 100),
        (50, 7000),
        (9, 6000),
        (5e-4, 6001),
    )
    rows = [
        report(None, velocity=speed, baro_altitude=altitude)
        for speed, altitude in cases
    ]
    assert alerts(spark, rows) == [
        (
            "MEDIUM",
            "Unusual speed detected — velocity 350.5 m/s exceeds maximum threshold",
        ),
        (
            "MEDIUM",
            "Unusual speed detected — velocity 5.0E-4 m/s too low at 6001.0m altitude",
        ),
    ]


def test_altitude_drop_uses_last_valid_reading_regardless_of_age(spark):
    altitudes = (9000, 8500, None, NAN, 7999.5, 1000, 8000, 1200)
    rows = [
        report(NOON + 90_000 * i, baro_altitude=alt) for i, alt in enumerate(altitudes)
    ]
    assert alerts(spark, [*rows, rows[-1], report(None, baro_altitude=20_000)]) == [
        ("HIGH", "Rapid altitude drop detected — from 8000.0m to 1200.0m"),
        ("HIGH", "Rapid altitude drop detected — from 8500.0m to 7999.5m"),
    ]


def test_signal_gap_thresholds(spark):
    rows = [
        report(time, icao24=str(gap))
        for gap in (300, 301, 3599, 3600)
        for time in (MIDNIGHT - 100, MIDNIGHT - 100 + gap)
    ]
    assert alerts(spark, rows * 2) == [
        ("MEDIUM", "Signal gap detected — 301 since last contact"),
        ("MEDIUM", "Signal gap detected — 3599 since last contact"),
    ]


def test_thresholds_are_configurable(spark):
    assert (
        detect_anomalies(
            states(spark, make_cruise_reports()), [unusual_speed_rule(max_speed=199)]
        ).count()
        == 12
    )


def test_detection_time_accepts_datetime_or_column(spark):
    df = states(spark, [report(MIDNIGHT)])
    from_datetime = add_detection_time(df, datetime(2025, 4, 1, 0, 30, tzinfo=UTC))
    from_column = add_detection_time(df, F.timestamp_seconds("api_timestamp"))
    assert values(from_datetime, "detection_date") == [date(2025, 4, 1)]
    assert values(from_column, "detection_date") == [date(2025, 3, 10)]
