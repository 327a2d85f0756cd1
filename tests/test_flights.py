"""Tests for cleaning state reports and segmenting them into flights."""

from collections import defaultdict
from datetime import date

import pytest

from skyledger.operators.cleaning import clean_states, filter_bbox
from skyledger.operators.flights import (
    build_flights,
    build_refined_flights,
    segment_states,
)
from skyledger.operators.simplify import simplify_tracks
from skyledger.queries.flights import FLIGHT_POINTS_SQL, track_simplify
from tests.brute_force import distance_km, douglas_peucker
from tests.builders import (
    MIDNIGHT,
    NAN,
    NOON,
    airports,
    make_cruise_reports,
    report,
    states,
    values,
)
from tests.comparison import fetch_sql_rows


def test_deduplication_keeps_first_report_with_position(spark):
    expected = report(late=5, callsign=None, velocity=NAN)
    rows = [
        report(late=1, latitude=NAN),
        report(late=1, longitude=None),
        report(late=5, callsign="QAA1"),
        expected,
        expected,
        report(late=9, callsign=None),
        report(icao24=None),
    ]
    (row,) = clean_states(states(spark, rows)).collect()
    assert row.asDict() == expected | {"velocity": None}


def test_bbox_bounds_are_optional_and_inclusive(spark):
    df = states(
        spark, [report(longitude=lon) for lon in (None, -0.1, 0.0, 5.0, 5.1, NAN)]
    )
    assert filter_bbox(df).count() == 6
    assert values(filter_bbox(df, lomin=0), "longitude") == [0, 5, 5.1]
    assert values(filter_bbox(df, lamin=50, lamax=50, lomax=5), "longitude") == [
        -0.1,
        0,
        5,
    ]


def test_segments_start_at_takeoffs_and_after_long_gaps(spark):
    history = [
        (None, False, 1),
        (MIDNIGHT - 120, True, 2),
        (MIDNIGHT - 60, False, 3),
        (MIDNIGHT + 540, False, 3),
        (MIDNIGHT + 1141, False, 4),
        (MIDNIGHT + 1200, True, 4),
        (MIDNIGHT + 1260, None, 4),
        (MIDNIGHT + 1320, False, 4),
    ]
    df = states(spark, [report(time, on_ground=flag) for time, flag, _ in history])
    result = values(segment_states(df), "api_timestamp", "on_ground", "flight_id")
    assert result == [
        (time, flag, f"a00001_{segment}") for time, flag, segment in history
    ]


def test_flight_starts_at_takeoff_and_includes_ground_reports_after_landing(spark):
    parked = {"on_ground": True, "baro_altitude": 0.0, "velocity": 0.0}
    rows = [
        report(MIDNIGHT - 360, **parked),
        report(
            MIDNIGHT - 300,
            callsign=None,
            latitude=50.5,
            baro_altitude=NAN,
            velocity=None,
        ),
        *make_cruise_reports(MIDNIGHT - 240, count=9),
        report(MIDNIGHT + 300, longitude=11.1, **parked),
    ]
    (flight,) = build_flights(states(spark, rows), airports(spark)).collect()
    assert flight.asDict() == {
        "flight_id": "a00001_2",
        "icao24": "a00001",
        "callsign": None,
        "departure_ts": MIDNIGHT - 300,
        "arrival_ts": MIDNIGHT + 300,
        "avg_altitude": 2700,
        "max_altitude": 3000,
        "avg_speed": 180,
        "max_speed": 200,
        "origin_country": "Norland",
        "origin_lat": 50.5,
        "origin_lon": 10,
        "dest_lat": 50,
        "dest_lon": 11.1,
        "state_count": 11,
        "duration_min": 10,
        "flight_date": date(2025, 3, 9),
        "origin_airport": None,
        "dest_airport": "QEST",
        "traveled_distance": pytest.approx(distance_km(50.5, 10, 50, 11.1)),
    }


def test_drops_short_and_sparse_segments(spark):
    def make_segment(icao24, seconds, count):
        return [
            *make_cruise_reports(NOON, count - 1, 1, icao24=icao24),
            report(NOON + seconds, icao24=icao24),
        ]

    rows = (
        make_segment("enough", 300, 10)
        + make_segment("short", 299, 10)
        + make_segment("sparse", 300, 9) * 2
    )
    assert values(build_flights(states(spark, rows), airports(spark)), "icao24") == [
        "enough"
    ]


def test_refined_flights_span_coverage_gaps_and_end_at_landing(spark):
    rows = [
        *make_cruise_reports(NOON - 1200, on_ground=True),
        *make_cruise_reports(NOON, count=6),
        *make_cruise_reports(NOON + 7200, count=6),
        *make_cruise_reports(NOON + 7560, count=30, on_ground=True),
        *make_cruise_reports(icao24="b00002"),
    ]
    result = build_refined_flights(states(spark, rows), airports(spark))
    assert values(result, "flight_id", "arrival_ts", "state_count", "landed") == [
        ("a00001_2", NOON + 7560, 13, True),
        ("b00002_1", NOON + 660, 12, False),
    ]


def test_simplified_tracks_match_recursive_douglas_peucker(spark, awkward_dir):
    columns = "flight_id, api_timestamp, latitude, longitude"
    points = fetch_sql_rows(
        f"SELECT {columns} FROM ({FLIGHT_POINTS_SQL}) ORDER BY ALL", awkward_dir
    )
    tracks = defaultdict(list)
    for flight_id, *point in points:
        tracks[flight_id].append(point)
    expected = [
        (track_id, *vertex)
        for track_id, track in tracks.items()
        for vertex in douglas_peucker(track)
    ]
    assert sorted(map(tuple, track_simplify(spark, awkward_dir).collect())) == expected


def test_tracks_exceeding_max_span_points_match_douglas_peucker(spark):
    track = [
        (
            NOON + 60 * step,
            abs(step - 25) / 20 + (step == 45) / 10,
            (358 + step / 10) % 360 - 180,
        )
        for step in range(60)
    ]
    df = states(
        spark, [report(time, latitude=lat, longitude=lon) for time, lat, lon in track]
    )
    result = simplify_tracks(df, max_span_points=22)
    assert values(result, "api_timestamp", "latitude", "longitude") == douglas_peucker(
        track
    )
