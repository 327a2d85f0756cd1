"""Tests for the more complex analytics operators, using hand-computed expected results."""

from datetime import date

from skyledger.operators.airports import peak_hours
from skyledger.operators.airspace import join_sectors
from skyledger.operators.fleet import (
    compute_fleet_utilization,
    find_overlapping_flights,
)
from skyledger.operators.movements import detect_go_arounds, detect_holding_patterns
from skyledger.operators.quantiles import compute_exact_quantiles
from skyledger.operators.tracks import compute_flight_phases
from tests.builders import (
    MIDNIGHT,
    airports,
    make_cruise_reports,
    make_flight,
    flights,
    report,
    states,
    table,
    values,
)

SUN, MON = date(2025, 3, 9), date(2025, 3, 10)


def test_peak_hour_spans_midnight_and_is_end_exclusive(spark):
    offsets = (-7200, -600, -600, 2999, 3000)
    rows = [
        make_flight(f"a_{offset}", MIDNIGHT + offset, dest_airport=None)
        for offset in offsets
    ]
    assert sorted(peak_hours(flights(spark, rows)).collect()) == [
        ("QWST", SUN, MIDNIGHT - 600, 3, 3),
        ("QWST", MON, MIDNIGHT + 2999, 2, 2),
    ]


def test_overlapping_flights_are_reported_and_not_double_counted(spark):
    outer = make_flight("a_9", MIDNIGHT - 3600, 4 * 3600)
    inner = make_flight("a_10", MIDNIGHT + 3600, 600)
    df = flights(spark, [outer, inner, make_flight("a_11", MIDNIGHT + 3 * 3600)])
    assert sorted(find_overlapping_flights(df).collect()) == [
        ("a_10", "a_9", "a", 600, False),
        ("a_11", "a_9", "a", 0, False),
    ]
    assert values(compute_fleet_utilization(df), "activity_date", "busy_hours") == [
        (SUN, 1),
        (MON, 4),
    ]


def test_sector_includes_only_south_west_and_floor_boundaries(spark):
    square = [{"lat": lat, "lon": lon} for lat, lon in ((0, 0), (0, 4), (4, 4), (4, 0))]
    ddl = "sector_id long, floor_m double, ceiling_m double, boundary array<struct<%s>>"
    sectors = table(spark, [(1, 100, 200, square)], ddl % "lat: double, lon: double")
    inside = [(0, 2, 150), (2, 0, 150), (2, 2, 100)]
    outside = [(4, 2, 150), (2, 4, 150), (2, 2, 200)]
    reports = table(
        spark,
        inside + outside,
        "latitude double, longitude double, baro_altitude double",
    )
    assert values(join_sectors(reports, sectors), *reports.columns) == inside


def test_holding_pattern_requires_full_circle_in_one_direction(spark):
    def make_turn(icao24, tracks):
        times = range(MIDNIGHT - 120, MIDNIGHT + 600, 60)
        return [
            report(time, icao24=icao24, true_track=track)
            for time, track in zip(times, tracks)
        ]

    rows = make_turn("holds", [0, 270, 180, 90, 0, 0]) + make_turn(
        "short", [0, 90, 180, 270, 359.99]
    )
    rows += make_turn("weaves", [0, 100, 0, 100, 0, 100])
    assert detect_holding_patterns(states(spark, rows)).collect() == [
        ("holds", MIDNIGHT - 120, MIDNIGHT + 120, 50, 10, "LEFT", 360, 1)
    ]


def test_go_arounds_exclude_touch_and_go_landings(spark):
    def make_approach(icao24, touches_down):
        profile = [(-4.0, False), (0.0, touches_down), (8.0, False)]
        fields = {"icao24": icao24, "baro_altitude": 200.0}
        return [
            report(
                MIDNIGHT + 60 * step, vertical_rate=rate, on_ground=on_ground, **fields
            )
            for step, (rate, on_ground) in enumerate(profile)
        ]

    rows = make_approach("missed", False) + make_approach("landed", True)
    for other_aircraft in (
        {"callsign": "QBB2"},
        {"latitude": 50.3},
        {"baro_altitude": 3300.0},
    ):
        *descent, climb = make_approach(f"shared {other_aircraft}", False)
        rows += [*descent, climb | other_aircraft]
    result = detect_go_arounds(states(spark, rows), airports(spark))
    assert result.collect() == [("missed", MIDNIGHT + 120, "QAA101", "QWST", 200)]


def test_cruise_requires_level_flight_near_peak_altitude_and_non_null_on_ground(spark):
    profile = (
        [(500, 0)] * 3
        + [(5000, 9)]
        + [(9000, 0)] * 2
        + [(30_000, 0)]
        + [(9600, 2.5)] * 2
    )
    rows = [
        row
        | {"baro_altitude": altitude, "vertical_rate": rate, "velocity": altitude / 40}
        for row, (altitude, rate) in zip(
            make_cruise_reports(), [*profile, (4000, -2.6)]
        )
    ]
    rows += make_cruise_reports(
        icao24="parked", on_ground=None, baro_altitude=0.0, velocity=5.0
    )
    assert sorted(compute_flight_phases(states(spark, rows)).collect()) == [
        ("a00001_1", 1, 7, 1, 0, 0, 9300, 232.5),
        ("parked_1", 0, 0, 0, 0, 11, None, None),
    ]


def test_exact_quantiles_use_nearest_rank(spark):
    rows = (
        [("a", value / 4) for value in range(1, 11)] + [("b", 7.0)] * 5 + [("b", -1.0)]
    )
    df = table(spark, rows, "key string, value double")
    result = compute_exact_quantiles(
        df, ["key"], "value", {"low": 0.25, "top": 1.0}, block_width=1
    )
    assert sorted(result.collect()) == [("a", 10, 0.75, 2.5), ("b", 6, 7, 7)]
