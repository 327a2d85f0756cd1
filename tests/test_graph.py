"""Tests for the graph algorithms against reference implementations."""

import random
from collections import Counter, defaultdict

import pytest

from skyledger.operators.graph import (
    connected_components,
    compute_shortest_paths,
    compute_page_rank,
)
from skyledger.queries.network import FLOWN_LINKS_SQL, airfield_rank
from tests import brute_force
from tests.builders import table, values
from tests.comparison import fetch_sql_rows


def test_connected_components_match_brute_force(spark):
    rng = random.Random(3)
    edges = [(node, node + 1) for node in range(200)] + [
        (300, node) for node in range(300, 400)
    ]
    edges += [tuple(rng.choices(range(400, 700), k=2)) for _ in range(150)]
    nodes = spark.range(700).toDF("node")
    groups = defaultdict(set)
    result_df = connected_components(
        nodes, table(spark, edges, "source long, target long")
    )
    for row in result_df.collect():
        groups[row.component].add(row.node)
    assert set(map(frozenset, groups.values())) == brute_force.components(
        range(700), edges
    )


def test_long_chain_converges_to_single_component(spark):
    nodes = spark.range(50_001).toDF("node")
    chain = spark.range(50_000).selectExpr("id AS source", "id + 1 AS target")
    assert (
        connected_components(nodes, chain).select("component").distinct().count() == 1
    )


def test_shortest_paths_respect_edge_direction_and_handle_cycles(spark):
    edges = table(
        spark, ["ab", "bc", "ca", "cd", "ad", "ea"], "source string, target string"
    )
    result_df = compute_shortest_paths(table(spark, "bd", "start string"), edges)
    assert values(result_df, "start", "node", "hops") == [
        ("b", "a", 2),
        ("b", "b", 0),
        ("b", "c", 1),
        ("b", "d", 2),
        ("d", "d", 0),
    ]


@pytest.mark.parametrize(
    "edges", [[], [("a", "b", 3), ("b", "a", 1), ("c", "a", 1), ("c", "d", 4)]]
)
def test_page_rank_handles_cycle_and_dangling_node(spark, edges):
    result_df = compute_page_rank(
        table(spark, edges, "source string, target string, weight long")
    )
    expected = brute_force.page_rank(edges) if edges else {}
    assert dict(values(result_df, "node", "score")) == pytest.approx(expected, rel=1e-7)


def test_airfield_rank_matches_reference_page_rank(spark, awkward_dir):
    edges = fetch_sql_rows(FLOWN_LINKS_SQL, awkward_dir)
    departures, arrivals = Counter(), Counter()
    for origin, destination, flight_count in edges:
        departures[origin] += flight_count
        arrivals[destination] += flight_count
    assert {row[0]: row[1:] for row in airfield_rank(spark, awkward_dir).collect()} == {
        code: (departures[code], arrivals[code], pytest.approx(score, rel=1e-7))
        for code, score in brute_force.page_rank(edges).items()
    }
