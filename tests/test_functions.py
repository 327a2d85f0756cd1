"""Tests for the distance, angle and UTC date/time functions."""

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from skyledger.functions import clock, geo
from tests.builders import MIDNIGHT, NAN, table


def evaluate(spark, expression, ddl, *rows):
    return [row[0] for row in table(spark, rows, ddl).select(expression).collect()]


def test_great_circle_distance(spark):
    result = evaluate(
        spark,
        geo.haversine_km(*"abcd"),
        "a double, b double, c double, d double",
        (49.0097, 2.5478, 51.4775, -0.4614),
        (0, 179.5, 0, -179.5),
        (12.34, 56.78, -12.34, -123.22),
        (1, 2, 1, 2),
        (None, 2, 1, 2),
        (1, 2, 1, NAN),
    )
    assert result[0] == pytest.approx(347.9, abs=0.1)
    assert result[1:4] == pytest.approx([6371 * math.pi / 180, 6371 * math.pi, 0])
    assert result[4:] == [None, None]


def test_heading_change_returns_shortest_signed_angle(spark):
    headings = (350, 10), (10, 350), (0, 180), (180, 0), (10, 730)
    result = evaluate(
        spark, geo.heading_change("a", "b"), "a double, b double", *headings
    )
    assert result == [20, -20, 180, 180, 0]


def test_interpolates_longitude_across_antimeridian(spark):
    midpoint = geo.interpolate_longitude("a", "b", F.lit(0.5))
    result = evaluate(
        spark, midpoint, "a double, b double", (10, 20), (179, -177), (-179, 179)
    )
    assert result == [15, -179, -180]


def test_utc_date_and_hour_ignore_session_time_zone(spark):
    date_hour = F.struct(clock.utc_date("t"), clock.utc_hour("t"))
    assert evaluate(
        spark, date_hour, "t bigint", (MIDNIGHT - 1,), (MIDNIGHT,), (-1,), (None,)
    ) == [
        (date(2025, 3, 9), 23),
        (date(2025, 3, 10), 0),
        (date(1969, 12, 31), 23),
        (None, None),
    ]


def test_instant_parse_and_format_round_trip(spark):
    # The second and third values have the same local time in the session time zone as DST ends.
    valid = [
        "2025-03-17T00:01:02.000300Z",
        "2025-11-02T04:00:00Z",
        "2025-11-02T05:00:00Z",
    ]
    invalid = ["", "2025-03-17", "2025-03-17T00:01:02", "2025-13-01T00:00:00Z", None]
    round_trip = clock.format_instant(clock.parse_instant("t"))
    result = evaluate(
        spark, round_trip, "t string", *((text,) for text in valid + invalid)
    )
    assert result == valid + [None] * len(invalid)
