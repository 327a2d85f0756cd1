"""One small, hand-computed test case per built-in query, covering thresholds, ties and nulls."""

import math
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pytest import approx

from skyledger import schemas
from skyledger.functions.clock import DAY
from skyledger.queries import (
    airspace,
    anomalies,
    flights,
    health,
    movements,
    streams,
    traffic,
)
from skyledger.runtime import SHUFFLE_PARTITIONS, setting
from tests.builders import (
    AIRPORT_SCHEMA,
    MIDNIGHT,
    NAN,
    NOON,
    make_cruise_reports,
    make_flight,
    report,
    values,
)

SUN, MON = date(2025, 3, 9), date(2025, 3, 10)
KM_PER_DEGREE = 6371 * math.pi / 180
BBOX_FIELDS = dict.fromkeys(["lamin", "lamax", "lomin", "lomax"], schemas.DOUBLE)
TABLE_SCHEMAS = {
    "live_states": schemas.BRONZE_SCHEMA,
    "flight_log": schemas.FLIGHT_SCHEMA,
    "airports": AIRPORT_SCHEMA,
    "watch_boxes": schemas.schema(box_id=schemas.BIGINT, **BBOX_FIELDS),
}
AIRPORTS = [
    dict(zip(AIRPORT_SCHEMA.names, row))
    for row in [("QWST", 50, 10, 1), ("QEST", 50, 11.1, 2)]
]


@pytest.fixture
def ask(spark, tmp_path):
    """Provide a function that runs a query on the given rows and returns the sorted result."""

    def run_query(query, **tables) -> list[tuple]:
        for name, rows in (tables | {"airports": AIRPORTS}).items():
            arrow_table = pa.Table.from_pylist(
                rows, to_arrow_schema(TABLE_SCHEMAS[name])
            )
            pq.write_table(arrow_table, tmp_path / f"{name}.parquet")
        with setting(spark, SHUFFLE_PARTITIONS, 2):
            result = query(spark, str(tmp_path))
            return values(result, *result.columns)

    return run_query


def departures(**counts_per_day: list[int]) -> list[dict]:
    return [
        make_flight(
            f"a_{code}{day}-{i}",
            NOON + day * DAY,
            origin_airport=code,
            dest_airport=None,
        )
        for code, counts in counts_per_day.items()
        for day, count in enumerate(counts)
        for i in range(count)
    ]


def make_colocated_reports(count: int, time: int = NOON, **overrides) -> list[dict]:
    return [report(time, icao24=f"{i:02}", **overrides) for i in range(count)]


def test_traffic_spike_exceeds_three_stddevs_from_prior_week(ask):
    baseline = [4, 6, 4, 6, 4, 6, 5]
    flight_log = departures(
        CLOSED=baseline, EDGE=[*baseline, 8], FLAT=[1] * 8, FULL=[*baseline, 9]
    )
    actual = ask(traffic.airport_traffic_spikes, flight_log=flight_log)
    assert [row[2:] for row in actual if row[3] is not None] == [
        approx((0, 5, 1, -5, "DROP")),
        approx((8, 5, 1, 3, "NORMAL")),
        (1, 1, 0, None, None),
        approx((9, 5, 1, 4, "SPIKE")),
    ]
    assert len(actual) == 4 * 8


def test_growth_trend_includes_zero_traffic_days_and_breaks_ties_by_first_weekday(ask):
    actual = ask(
        traffic.airport_growth_trend, flight_log=departures(A=[3, 0, 3], B=[0, 0, 0, 1])
    )
    assert actual == [
        approx(("A", 1.5, -0.6, 3**0.5 / 1.5, 2, 1)),
        approx(("B", 0.25, 0.3, 2, 1, 4)),
    ]


def test_turnaround_requires_consecutive_flights_within_six_hours(ask):
    flight_log = [
        make_flight(
            "120_between", NOON + 3660, 300, origin_airport=None, dest_airport=None
        )
    ]
    for gap in (0, 60, 120, 600, 1200, 21_600, 21_601):
        flight_log += [
            make_flight(f"{gap}_1"),
            make_flight(f"{gap}_2", NOON + 3600 + gap, origin_airport="QEST"),
        ]
    assert ask(traffic.aircraft_turnarounds, flight_log=flight_log) == [
        ("QEST", 4, 1, 97.75, 15)
    ]


def test_delayed_flight_exceeds_median_duration_by_over_15_minutes(ask):
    flight_log = [
        make_flight(f"a_{seconds}", NOON, seconds)
        for seconds in (900, 1000, 1400, 1600, 2400, 2401)
    ]
    actual = ask(
        traffic.airport_delays,
        flight_log=[*flight_log, make_flight("b_1", dest_airport="QWST")],
    )
    assert actual == [("QEST", MON, 6, 1, approx(1901 / 6 / 60), approx(901 / 60))]


def test_carriers_with_equal_on_time_rates_share_rank(ask):
    last_durations = {"QAA": 3600, "QBB": 4500, "qaa": 4501, None: 3600}
    flight_log = [
        make_flight(f"a_{callsign}{i}", NOON + 6 * DAY, seconds, callsign=callsign)
        for callsign, last_duration in last_durations.items()
        for i, seconds in enumerate([3600, 3600, last_duration])
    ]
    flight_log += [
        make_flight("b_1", callsign="QCC1"),
        make_flight("b_2", callsign="QCC2"),
    ]
    assert ask(traffic.carrier_on_time, flight_log=flight_log) == [
        (MON, "QAA", 3, 3, 1, 1),
        (MON, "QBB", 3, 3, 1, 1),
        (MON, "qaa", 3, 2, approx(2 / 3), 3),
    ]


def test_top_routes_breaks_route_and_carrier_ties_by_name(ask):
    flight_log = [
        make_flight(f"a_{n}", dest_airport=f"D{n:02}", callsign=None) for n in range(11)
    ]
    flight_log += [
        make_flight(f"b_{callsign}", NOON, 900, dest_airport="D10", callsign=callsign)
        for callsign in ("Q", "")
    ]
    assert ask(traffic.top_routes, flight_log=flight_log) == [
        (MON, 1, "QWST", "D10", 3, 2, 30, ""),
        *((MON, n + 2, "QWST", f"D{n:02}", 1, 1, 60, None) for n in range(9)),
    ]


def test_traffic_cube_distinguishes_subtotals_from_nulls(ask):
    flight_log = [
        make_flight("a_1"),
        make_flight("a_2", callsign=None, origin_airport=None),
    ]
    actual = ask(traffic.traffic_cube, flight_log=flight_log)
    assert len(actual) == 14
    assert actual[-3:] == [
        (6, None, None, None, 1, 1, 80),
        (6, None, None, "QWST", 1, 1, 80),
        (7, None, None, None, 2, 1, 160),
    ]


def test_heatmap_cells_round_down_at_every_zoom(ask):
    rows = [
        report(latitude=-0.1),
        report(None, latitude=-0.1),
        report(NOON + 1, on_ground=None),
    ]
    rows += make_colocated_reports(1, latitude=0.3, baro_altitude=None)
    assert ask(airspace.airspace_heatmap, live_states=rows) == [
        cell
        for zoom, grid_lat, grid_lon in [(0, 0, 2), (1, 0, 10), (2, 1, 40)]
        for cell in [
            (zoom, -1, grid_lon, 2, 1, 3000, 1),
            (zoom, grid_lat, grid_lon, 1, 1, None, 0.5),
        ]
    ]


def test_coverage_gap_is_over_five_minutes_and_at_most_three_hours(ask):
    rows = [report(NOON + offset) for offset in (0, 300, 601, 11_401, 22_202)]
    actual = ask(airspace.coverage_holes, live_states=rows)
    assert actual == [(50, 10, 3, 2, approx(2 / 3), 1, 5550.5)]


def test_watch_box_bounds_are_inclusive_and_do_not_wrap(ask):
    bounds = [
        {"lamin": 50, "lamax": 50},
        {"lamax": 0},
        {"lomin": 11, "lomax": 9},
        {"lomin": NAN},
    ]
    boxes = [{"box_id": box_id, **box} for box_id, box in enumerate(bounds)]
    rows = [report(), report(NOON + 60, on_ground=None)]
    actual = ask(airspace.watch_box_traffic, live_states=rows, watch_boxes=boxes)
    assert actual == [
        (0, MON, 2, 1, 1),
        (1, None, 0, 0, 0),
        (2, None, 0, 0, 0),
        (3, MON, 2, 1, 1),
    ]


def test_close_encounter_thresholds_are_exclusive(ask):
    positions = {
        "a": (50, 3000),
        "b": (50, 3300),
        "c": (50.0499, 2701),
        "d": (49.95, 3000),
    }
    rows = [
        report(icao24=icao24, latitude=pos[0], baro_altitude=pos[1])
        for icao24, pos in positions.items()
    ]
    actual = ask(airspace.close_encounters, live_states=[*rows, report(NOON + 1)])
    assert actual == [(NOON, "a", "c", approx(0.0499 * KM_PER_DEGREE), 299)]


def test_congested_cells_merge_diagonally_across_antimeridian(ask):
    rows = make_colocated_reports(21, latitude=0.5, longitude=179.5)
    for lat, count in ((1, 21), (2, 20), (3, 22)):
        rows += make_colocated_reports(count, NOON + lat, latitude=lat, longitude=-180)
    actual = [row[1:] for row in ask(airspace.congestion_regions, live_states=rows)]
    assert actual == [(0, 179, 2, 21, 21), (3, -180, 1, 22, 22)]


def test_new_airfield_requires_ten_ground_reports_away_from_known_airports(ask):
    sites = [(5, 0, 179.99), (5, 0.02, -180), (9, 30, 30), (10, 50.4, 10)]
    rows = [
        row
        for i, (count, lat, lon) in enumerate(sites)
        for row in make_colocated_reports(
            count, NOON + i, latitude=lat, longitude=lon, on_ground=True
        )
    ]
    assert ask(airspace.discover_airfields, live_states=rows) == [(0, 11_519, 2, 10, 5)]


def test_airport_load_counts_on_time_reports_in_three_sliding_windows(ask):
    rows = [report(), report(), report(NOON + 299, 3600, icao24="b")]
    rows += [report(NOON + 300, icao24="c"), report(NOON, 3601, icao24="too late")]
    actual = [row[2:] for row in ask(streams.stream_airport_load, live_states=rows)]
    assert actual == [(2, 3), (3, 4), (3, 4), (1, 1)]


def test_takeoff_skips_null_flags_and_reports_departure_airport(ask):
    samples = [(0, True, 10), (300, None, 10), (600, False, 11.1), (1201, True, 11.1)]
    rows = [
        report(NOON + offset, on_ground=flag, longitude=lon)
        for offset, flag, lon in samples
    ]
    actual = ask(movements.takeoff_landing_events, live_states=rows)
    assert actual == [("a00001", NOON + 600, "TAKEOFF", "QAA101", 50, 11.1, "QWST")]


def test_ground_dwell_spans_midnight_and_ends_on_long_gap_or_takeoff(ask):
    flags = {
        -100: True,
        0: None,
        200: True,
        801: True,
        1100: True,
        1150: False,
        1200: True,
    }
    rows = [report(MIDNIGHT + offset, on_ground=flag) for offset, flag in flags.items()]
    actual = ask(movements.ground_dwells, live_states=rows)
    assert actual == [("a00001", MIDNIGHT - 100, MIDNIGHT + 200, 300, 2, "QWST")]


def test_callsign_stays_valid_across_gaps_until_changed(ask):
    later = NOON + 9 * DAY
    callsigns = {
        NOON: "A",
        NOON + 1: "",
        NOON + 2: None,
        later: "A",
        later + 1: "a",
        later + 2: "A",
    }
    rows = [report(time, callsign=callsign) for time, callsign in callsigns.items()]
    assert [row[1:] for row in ask(movements.callsign_history, live_states=rows)] == [
        (NOON, later + 1, later, "A", 2),
        (later + 1, later + 2, later + 1, "a", 1),
        (later + 2, None, later + 2, "A", 1),
    ]


def test_position_jump_exceeds_350_metres_per_second(ask):
    longitudes = [179.9, -179.912, -179.723]
    rows = [
        report(NOON + 60 * n, latitude=0, longitude=lon)
        for n, lon in enumerate(longitudes)
    ]
    jump_km = 0.189 * KM_PER_DEGREE
    expected = (
        "a00001",
        NOON + 120,
        0,
        -179.723,
        60,
        approx(jump_km),
        approx(jump_km / 0.06),
    )
    assert ask(movements.position_jumps, live_states=rows) == [expected]


def test_sharp_turn_exceeds_120_degrees_within_two_minutes(ask):
    tracks = {0: 350, 60: 110, 180: 590.01, 200: None, 220: 50, 341: 230}
    rows = [report(NOON + offset, true_track=track) for offset, track in tracks.items()]
    actual = ask(movements.heading_breaks, live_states=rows)
    assert actual == [("a00001", NOON + 180, 50, 10, 110, 590.01, 120.01)]


def test_anomalies_by_route_includes_alerts_at_flight_boundaries(ask):
    first, *middle, last = make_cruise_reports()
    emergency_reports = [
        row | {"squawk": "7700"} for row in (first, last, last, report(icao24=None))
    ]
    assert ask(
        anomalies.anomalies_by_route, live_states=emergency_reports + middle
    ) == [
        (False, None, None, "EMERGENCY_SQUAWK", 1, 1, 0),
        (True, "QWST", "QEST", "EMERGENCY_SQUAWK", 3, 3, 1),
    ]


def test_alert_is_attributed_to_flight_carrier(ask):
    rows = (
        make_cruise_reports(count=11)
        + make_cruise_reports(count=11, icao24="b")
        + make_cruise_reports(icao24="c", callsign=None)
    )
    rows += make_cruise_reports(count=11, icao24="d", callsign="")
    rows[5] |= {"squawk": "7500", "callsign": "QZZ1"}
    actual = ask(anomalies.carrier_anomaly_rates, live_states=rows)
    assert actual == [
        approx(("", 1, 1 / 6, 0, 0, 0)),
        approx(("QAA", 2, 1 / 3, 1, 1, 300)),
    ]


def test_late_alerts_are_counted_by_event_date(ask):
    rows = [report(MIDNIGHT - 1, late=DAY, velocity=351)] + [report(squawk="7600")] * 2
    rows += [report(icao24=None, velocity=351), report(icao24="b")]
    assert ask(anomalies.anomaly_daily_trend, live_states=rows) == [
        (SUN, "UNUSUAL_SPEED", "MEDIUM", 1, 1, 1000, False),
        (MON, "EMERGENCY_SQUAWK", "CRITICAL", 2, 1, 500, True),
        (MON, "UNUSUAL_SPEED", "MEDIUM", 1, 0, 250, True),
    ]


def test_episode_groups_alerts_at_most_five_minutes_apart(ask):
    rates = [(0, 26), (100, 0), (300, 41), (300, 26), (400, 0), (601, 26)]
    rows = [report(NOON + offset, vertical_rate=rate) for offset, rate in rates]
    actual = [row[2:] for row in ask(anomalies.anomaly_episodes, live_states=rows)]
    assert actual == [
        (NOON, NOON + 300, 2, "CRITICAL"),
        (NOON + 601, NOON + 601, 1, "HIGH"),
    ]


def test_anomaly_feed_returns_top_20_by_severity_then_recency(ask):
    rows = [report(NOON - 60, squawk="7700", latitude=lat) for lat in (52, 51)]
    first, *rest = ask(
        anomalies.anomaly_feed,
        live_states=rows + make_colocated_reports(21, velocity=351),
    )
    assert first[3:] == (
        NOON - 60,
        "EMERGENCY_SQUAWK",
        "CRITICAL",
        "QWST",
        approx(KM_PER_DEGREE),
    )
    assert [row[1:3] for row in rest] == [(i + 2, f"{i:02}") for i in range(19)]


def test_speed_outliers_use_iqr_bounds_and_require_20_reports_per_band(ask):
    speeds = [169, 170, *[200] * 8, *[210] * 8, 240, 241]
    rows = [report(NOON + i, velocity=speed) for i, speed in enumerate(speeds)]
    rows += [row | {"icao24": "b", "baro_altitude": 2999} for row in rows[1:]]
    assert ask(anomalies.speed_outliers_by_altitude, live_states=rows) == [
        ("a00001", NOON, 3, 169, 200, 210, "SLOW"),
        ("a00001", NOON + 19, 3, 241, 200, 210, "FAST"),
    ]


def test_round_trip_across_antimeridian_has_null_detour_ratio(ask):
    outbound = [179.8, 179.9, -180, -179.9, -179.7]
    rows = [
        row | {"latitude": 0, "longitude": lon}
        for row, lon in zip(make_cruise_reports(), outbound + outbound[::-1])
    ]
    actual = ask(flights.flight_path_length, live_states=rows)
    assert actual == [
        ("a00001_1", approx(KM_PER_DEGREE), approx(0.2 * KM_PER_DEGREE), 0, None)
    ]


def test_track_export_preserves_missing_altitudes_and_empty_callsign(ask):
    rows = make_cruise_reports(count=10, callsign="") + make_cruise_reports(
        icao24="b", callsign=None
    )
    rows[1] |= {"baro_altitude": NAN}
    empty_callsign_track, null_callsign_track = ask(
        flights.flight_track_export, live_states=rows[::-1]
    )
    times = list(range(NOON, NOON + 600, 60))
    longitudes = [10 + n / 10 for n in range(10)]
    assert empty_callsign_track == (
        "a00001_1",
        "",
        MON,
        times,
        [50] * 10,
        longitudes,
        [3000, None, *[3000] * 8],
    )
    assert null_callsign_track[1] is None


def test_resampling_interpolates_across_antimeridian_and_keeps_null_altitude(ask):
    rows = [report(NOON - 30, longitude=179.9, baro_altitude=None)]
    rows += make_cruise_reports(NOON + 60, count=9, longitude=-179.3)
    actual = [row[1:] for row in ask(flights.track_resample, live_states=rows)]
    assert actual[:2] == [
        (NOON, 50, approx(-179.83333), None, 90),
        (NOON + 60, 50, -179.3, 3000, 0),
    ]
    assert len(actual) == 10


def test_duplicates_are_classified_as_exact_redelivered_or_conflict(ask):
    rows = [report(icao24="a", velocity=NAN)] * 2 + [report(icao24=None)] * 2
    rows += [report(icao24="b"), report(icao24="b", late=DAY), report(icao24="single")]
    rows += [report(icao24="c", velocity=NAN), report(icao24="c", velocity=None)]
    assert ask(health.bronze_duplicate_audit, live_states=rows) == [
        ("a", NOON, 2, 1, 1, "EXACT"),
        ("b", NOON, 2, 1, 2, "REDELIVERED"),
        ("c", NOON, 2, 2, 1, "CONFLICT"),
    ]


def test_feed_outage_requires_poll_gap_over_five_minutes(ask):
    rows = [
        report(NOON - 300, late=DAY),
        *make_colocated_reports(3),
        *make_colocated_reports(1, NOON + 301),
    ]
    rows += [report(NOON + 301, icao24="01", on_ground=None), report(icao24=None)]
    assert ask(health.feed_outages, live_states=rows) == [(NOON, NOON + 301, 301, 3, 1)]


def test_receiver_coverage_deduplicates_sensors_per_report(ask):
    sensors_by_time = {NOON: [7, 7, None], None: [8, 7], NOON + 1: [], NOON + 2: None}
    rows = [report(time, sensors=sensors) for time, sensors in sensors_by_time.items()]
    actual = ask(health.receiver_coverage, live_states=rows)
    assert actual == [(7, 2, 1, 1, NOON, NOON), (8, 1, 1, 0, None, None)]


def test_address_with_half_percent_of_reports_is_heavy_hitter(ask):
    rows = [report()] * 3 + make_colocated_reports(597) + [report(icao24=None)] * 50
    assert ask(health.approx_heavy_addresses, live_states=rows) == [("a00001", 3, 600)]


def test_shared_address_requires_positions_over_10_km_apart_in_one_poll(ask):
    positions = [
        (NOON, 0),
        (NOON, 0.08),
        (NOON + 60, -0.05),
        (NOON + 60, 0.05),
        (NOON + 120, 40),
    ]
    rows = [
        report(time, latitude=lat) for time, lat in positions
    ] + make_colocated_reports(2)
    expected = ("a00001", 3, 1, approx(0.1 * KM_PER_DEGREE), NOON + 60, NOON + 60)
    assert ask(health.shared_addresses, live_states=rows) == [expected]


def test_position_is_stale_after_15_seconds(ask):
    rows = [report(time_position=NOON - age) for age in (1, 15, 16, 40)]
    actual = ask(
        health.position_staleness, live_states=[*rows, report(time_position=None)]
    )
    assert actual == [(MON, 0, 4, 2, 1, 18, 40)]
