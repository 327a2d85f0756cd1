"""Tests for nearest-site lookup and close-encounter detection against brute-force search."""

import random
from itertools import combinations

import pytest

from skyledger.functions.geo import HALF_CIRCUMFERENCE_KM
from skyledger.operators.proximity import SiteIndex, detect_close_encounters
from tests.brute_force import distance_km
from tests.builders import NAN, airports, report, states, table, values


def make_random_positions(rng, count):
    """Generate random positions near the North Pole, the antimeridian and (0, 0)."""
    bounding_boxes = [(88.5, 90, -180, 180), (-1, 1, 179, 181), (-1, 1, -1, 1)]
    return [
        (rng.uniform(south, north), (rng.uniform(west, east) + 180) % 360 - 180)
        for south, north, west, east in rng.choices(bounding_boxes, k=count)
    ]


@pytest.mark.parametrize(
    ("radius", "broadcast_rows"),
    [(15, 10_000), (50, 0), (HALF_CIRCUMFERENCE_KM, 10_000)],
)
def test_site_index_matches_brute_force(spark, radius, broadcast_rows):
    rng = random.Random(2)
    sites, points = make_random_positions(rng, 150), [
        *make_random_positions(rng, 600),
        (-60.0, 60.0),
    ]
    expected = []
    for point_id, point in enumerate(points):
        km, site_id = min(
            (distance_km(*point, *site), site_id) for site_id, site in enumerate(sites)
        )
        expected.append(
            (point_id, site_id, pytest.approx(km))
            if km <= radius
            else (point_id, None, None)
        )

    ddl = "id int, latitude double, longitude double"
    sites, points = (
        table(spark, [(i, *position) for i, position in enumerate(positions)], ddl)
        for positions in (sites, points)
    )
    index = SiteIndex(sites, "id", "id", radius, broadcast_rows)
    result_df = index.attach(points, "latitude", "longitude", "site", "km")
    assert values(result_df, "id", "site", "km") == expected


def test_site_index_handles_ties_radius_boundary_and_missing_coordinates(spark):
    index = SiteIndex.of_airports(
        airports(spark, QZZZ=(0, 10.25), QAAA=(0, 9.75), QBBB=(0, 10.25))
    )
    points = [(0, 10), (0, 10.25), (0.449, 9.75), (0.45, 9.75), (None, 10), (0, NAN)]
    rows = [(point_id, *point) for point_id, point in enumerate(points)]
    points_df = table(spark, rows, "id int, a double, b double")
    matches = values(index.attach(points_df, "a", "b", "airport"), "id", "airport")
    assert [airport for _, airport in matches] == [
        "QZZZ",
        "QZZZ",
        "QAAA",
        None,
        None,
        None,
    ]


def test_close_encounters_match_brute_force_at_pole_and_antimeridian(spark):
    rng = random.Random(3)
    polar_points = [(rng.uniform(89.8, 90), rng.uniform(-180, 180)) for _ in range(100)]
    antimeridian_points = [
        (rng.uniform(0.01, 0.1), rng.uniform(179.93, 180.01)) for _ in range(700)
    ]
    positions = {
        f"{i:03}": (lat, (lon + 180) % 360 - 180, rng.uniform(2690, 3500))
        for i, (lat, lon) in enumerate(polar_points + antimeridian_points)
    }
    expected = [
        (a, b)
        for (a, pos_a), (b, pos_b) in combinations(positions.items(), 2)
        if abs(pos_a[2] - pos_b[2]) < 300
        and distance_km(*pos_a[:2], *pos_b[:2]) < 5.556
    ]
    rows = [
        report(icao24=icao24, latitude=lat, longitude=lon, baro_altitude=altitude)
        for icao24, (lat, lon, altitude) in positions.items()
    ]
    assert (
        values(detect_close_encounters(states(spark, rows)), "icao24_a", "icao24_b")
        == expected
    )
