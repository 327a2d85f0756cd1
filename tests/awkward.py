"""Edge-case test data covering thresholds, midnight, the poles and the antimeridian.

All rows are synthetic, including the deliberately corrupted payloads.
"""

import json
import random
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.builders import (
    MIDNIGHT,
    NAN,
    NOON,
    make_feed_state,
    make_flight,
    report,
    make_snapshot,
)

EDGE_CASE_COORDINATES = [
    (89.97, 30.0),
    (-89.99, -100.0),
    (-29.0, 179.98),
    (-29.0, -179.99),
    (0.0, 0.0),
    (49.6, 0.0),
]
REPORT_GAPS = [
    1,
    59,
    120,
    121,
    299,
    300,
    301,
    600,
    601,
    3599,
    3600,
    10_800,
    10_801,
    90_000,
]
INGEST_DELAYS = [0, 0.5, 61, 1800, 3600, 3600.9, 3601, -1, 200_000]
EDGE_CASE_VALUES = {
    "icao24": [None, "", "AW0001"],
    "callsign": [None, "", "q", "qaa101", " QAA101", "Ωμέγα"],
    "origin_country": [None, "Côte d'Azur, Isles of"],
    "latitude": [None, NAN, 0.0, 90.0],
    "longitude": [None, NAN, 180.0, -180.0],
    "baro_altitude": [None, NAN, -30.0, 1000.0, 1500.0, 1500.5, 6000.0, 6000.5],
    "on_ground": [None, True, False],
    "velocity": [None, NAN, 49.5, 50.0, 350.0, 350.5],
    "true_track": [None, NAN, 0.0, 180.0, 360.0, -10.0, 725.0],
    "vertical_rate": [None, NAN, 25.0, -25.5, 40.0, -40.5],
    "sensors": [[], [1], [1, 1], [2, 1], [None], [1, None]],
    "geo_altitude": [None, NAN],
    "squawk": [None, "7500", "7600", "7700", " 7700"],
    "position_source": [None, -1, 4],
    "category": [None, 0, 21],
    "api_timestamp": [None],
    "ingested_at": ["not a time"],
}


def make_edge_case_reports(seed: int = 0) -> list[dict]:
    rng = random.Random(seed)
    rows = [
        row
        for aircraft_index in range(24)
        for row in _generate_noisy_track(rng, aircraft_index)
    ]
    rows += [
        *_generate_multi_day_flight(),
        *_generate_midnight_holding_pattern(),
        *_generate_congested_cells(),
        *_generate_antimeridian_ground_track(),
    ]
    rows += _generate_missed_approach()
    rng.shuffle(rows)
    return rows


def _generate_noisy_track(rng: random.Random, aircraft_index: int) -> Iterator[dict]:
    """Yield a track starting near midnight, with frequent edge-case values and duplicates."""
    icao24 = "000000" if aircraft_index % 3 == 0 else f"aw{aircraft_index:04}"
    lat, lon = rng.choice(EDGE_CASE_COORDINATES)
    timestamp = MIDNIGHT - 60 * rng.randrange(40)
    altitude = 2000.0
    track = 0.0
    on_ground = aircraft_index % 2 == 0
    for _ in range(150):
        timestamp += rng.choice(REPORT_GAPS) if rng.random() < 0.06 else 60
        on_ground ^= rng.random() < 0.05
        lat = round(max(-90, min(90, lat + rng.uniform(-0.02, 0.02))), 4)
        lon = round((lon + rng.uniform(-0.03, 0.03) + 180) % 360 - 180, 4)
        altitude = abs(altitude + rng.choice([0, 0, 300, 300, -500, -500.5]))
        track = (track + rng.choice([0, 19.5, 20, 70, 90, 120, 120.5, -60])) % 360
        state = {
            "icao24": icao24,
            "latitude": lat,
            "longitude": lon,
            "on_ground": on_ground,
        }
        state |= {"baro_altitude": altitude, "true_track": track}
        for _ in range(rng.choice([1, 1, 1, 1, 2, 3])):
            overrides = {
                name: rng.choice(values)
                for name, values in EDGE_CASE_VALUES.items()
                if rng.random() < 0.03
            }
            row = report(
                timestamp,
                rng.choice(INGEST_DELAYS) if rng.random() < 0.2 else 2,
                **state | overrides,
            )
            yield from [row] * rng.choice([1, 1, 1, 2])


def _generate_multi_day_flight() -> Iterator[dict]:
    """Yield a three-day flight with reports spaced at the maximum gap that does not split it."""
    for step in range(450):
        lon = (170.25 + step + 180) % 360 - 180
        yield report(
            MIDNIGHT + 600 * step,
            icao24="balloon",
            latitude=step % 7 / 4,
            longitude=lon,
        )


def _generate_midnight_holding_pattern() -> Iterator[dict]:
    for step in range(-6, 7):
        yield report(
            MIDNIGHT + 60 * step, icao24="circler", true_track=-60.0 * step % 360
        )


def _generate_missed_approach() -> Iterator[dict]:
    """Yield a go-around followed by a touch-and-go at the polar airport, spanning midnight."""
    for step, rate in enumerate((-4.0, 0.0, 8.0, -4.0, None, 8.0), start=-1):
        vertical_state = {
            "baro_altitude": 200.0,
            "vertical_rate": rate,
            "on_ground": rate is None,
        }
        yield report(
            MIDNIGHT + 60 * step, icao24="missed", latitude=89.99, **vertical_state
        )


def _generate_congested_cells() -> Iterator[dict]:
    """Yield reports for cells at and just above the congestion thresholds.

    The cells are adjacent diagonally and across the antimeridian.
    """
    aircraft_per_cell = {
        (10, 178): 21,
        (11, 179): 51,
        (12, -180): 21,
        (12, -179): 20,
        (12, -178): 50,
    }
    for cell_index, ((lat, lon), aircraft_count) in enumerate(
        aircraft_per_cell.items()
    ):
        for aircraft_index in range(aircraft_count):
            position = {"latitude": lat + aircraft_index / 64, "longitude": lon + 0.5}
            yield report(
                NOON + 60 * cell_index,
                icao24=f"cr{aircraft_index + 5 * cell_index:04}",
                **position,
            )


def _generate_antimeridian_ground_track() -> Iterator[dict]:
    for step in range(300):
        position = {
            "latitude": 5 + step / 64,
            "longitude": (358 + step / 64) % 360 - 180,
        }
        yield report(NOON + 60 * step, icao24="vehicle", on_ground=True, **position)


def make_edge_case_flights(seed: int = 0) -> list[dict]:
    rng = random.Random(seed)
    base_ts = MIDNIGHT - 21 * 86_400
    airport_codes = [None, "QWST", "QEST", "qest", ""]

    def make_random_flight(index: int) -> dict:
        (origin_lat, origin_lon), (dest_lat, dest_lon) = rng.sample(
            [*EDGE_CASE_COORDINATES, (NAN, 1.0)], 2
        )
        return make_flight(
            f"{rng.choice(['000000', '000000', 'aw1', 'aw2', 'AW2'])}_x{index}",
            departure=base_ts
            + 1800 * rng.randrange(-200, 200)
            + rng.choice([0, 0, 1, -1]),
            seconds=rng.choice(
                [300, 900, 1800, 1801, 2700, 3600, 7200] * 8 + [200_000]
            ),
            callsign=rng.choice([*EDGE_CASE_VALUES["callsign"], "QAA1", "QAA2"]),
            origin_country=rng.choice([None, "Norland"]),
            avg_altitude=rng.choice([None, NAN, 0.0, 0.0, 5000.0]),
            avg_speed=rng.choice([None, NAN, 100.0]),
            origin_airport=rng.choice(airport_codes),
            dest_airport=rng.choice(airport_codes),
            origin_lat=origin_lat,
            origin_lon=origin_lon,
            dest_lat=dest_lat,
            dest_lon=dest_lon,
        )

    return [make_random_flight(index) for index in range(400)]


def make_edge_case_snapshots() -> list[dict]:
    state = make_feed_state(icao24="aw0001")
    valid_payload = json.dumps({"time": NOON, "states": [state]})
    payloads = [
        None,
        "",
        " ",
        "null",
        "42",
        '"text"',
        "[]",
        f"[{valid_payload}]",
        valid_payload[:-5],
        valid_payload + valid_payload,
        valid_payload + ", 1",
        valid_payload + " trailing",
        f"\n {valid_payload} \n",
        "<html>Busy</html>",
        {},
        {"time": NOON, "states": None},
        {"time": NOON, "states": []},
        {"time": NOON, "states": "[]"},
        {"time": NOON, "states": {"a": 1}},
        {"time": NOON, "states": 0},
        {"states": [state], "more": {"states": []}},
        {"time": "soon", "states": [state]},
        json.dumps({"states": [state, state], "time": NOON}, indent=2),
        [
            state[:17],
            [],
            None,
            7,
            "text",
            json.dumps(state),
            {"a": 1},
            [*state, "extra"],
        ],
        [
            make_feed_state(callsign=callsign)
            for callsign in ("", "   ", "\tQAA 1 ", " QAA2\n", None)
        ],
        [
            make_feed_state(sensors=sensors)
            for sensors in (7, [], [3, 3, 1], [1, None], "none")
        ],
        [
            make_feed_state(velocity=speed)
            for speed in (250, "250.5", "n/a", "", 1e21, 1e-7, [1])
        ],
        [
            make_feed_state(
                on_ground="maybe", category=2**40, last_contact="never", icao24="001e10"
            )
        ],
    ]
    return [
        make_snapshot(10**6 + index, payload, NOON + 20.5 * index)
        for index, payload in enumerate(payloads)
    ]


def _make_polygon(*vertices: tuple) -> list[dict]:
    return [{"lat": lat, "lon": lon} for lat, lon in vertices]


def write_edge_case_tables(sample_dir: Path, folder: Path, seed: int = 0) -> None:
    """Copy the tables in ``sample_dir`` to ``folder``, appending edge-case rows to each."""
    concave_polygon = _make_polygon((-1, -1), (-1, 1), (1, 1), (0, 0), (1, -1))
    rows_by_table = {
        "live_states": make_edge_case_reports(seed),
        "flight_log": make_edge_case_flights(seed),
        "feed_snapshots": make_edge_case_snapshots(),
        "airports": [
            {
                "airport_icao": "QZPO",
                "latitude": 89.9,
                "longitude": -150.0,
                "list_position": 101,
            },
            {
                "airport_icao": "QAPO",
                "latitude": 89.9,
                "longitude": -150.0,
                "list_position": 102,
            },
        ],
        "airfields": [
            {"airfield_code": "pole", "latitude": -90.0, "longitude": 0.0},
            {"airfield_code": "POLE", "latitude": -90.0, "longitude": 0.0},
            {"airfield_code": "SEAM", "latitude": -29.0, "longitude": -180.0},
            {"airfield_code": "LOST", "latitude": NAN, "longitude": 0.0},
        ],
        "watch_boxes": [
            {"box_id": 1001, "lamin": NAN, "lamax": 0.0, "lomin": 179.0, "lomax": NAN},
            {"box_id": 1002, "lamin": 90.0, "lamax": 90.0},
            {"box_id": 1003, "lamin": 1.0, "lamax": -1.0},
        ],
        "airspace_sectors": [
            {
                "sector_id": 1001,
                "boundary": concave_polygon,
                "floor_m": 1500.0,
                "ceiling_m": 6000.0,
            },
            {"sector_id": 1002, "boundary": concave_polygon[::-1]},
            {
                "sector_id": 1003,
                "boundary": _make_polygon((80, -180), (80, 180), (90, 180), (90, -180)),
            },
            {
                "sector_id": 1004,
                "boundary": [*concave_polygon, {"lat": None, "lon": 0.0}],
            },
            {
                "sector_id": 1005,
                "boundary": [*concave_polygon, {"lat": 0.0, "lon": NAN}],
            },
            {"sector_id": 1006, "boundary": []},
        ],
    }
    for name, rows in rows_by_table.items():
        sample_table = pq.read_table(sample_dir / f"{name}.parquet")
        combined_table = pa.concat_tables(
            [sample_table, pa.Table.from_pylist(rows, sample_table.schema)]
        )
        pq.write_table(combined_table, folder / f"{name}.parquet")
