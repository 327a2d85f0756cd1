"""Build and analyze the airfield route graph from stored flights."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.graph import compute_shortest_paths, compute_page_rank
from skyledger.operators.proximity import SiteIndex
from skyledger.runtime import broadcast_if_small, materialize


def find_nearest_airfields(flights: DataFrame, airfields: DataFrame) -> DataFrame:
    """Find the nearest in-range airfield and its distance for each origin and destination."""
    index = SiteIndex.of_airfields(airfields)
    for endpoint in ("origin", "dest"):
        flights = index.attach(
            flights,
            f"{endpoint}_lat",
            f"{endpoint}_lon",
            f"{endpoint}_airfield",
            f"{endpoint}_km",
        )
    return flights.select(
        "flight_id", "origin_airfield", "origin_km", "dest_airfield", "dest_km"
    )


def build_route_edges(flights: DataFrame, airfields: DataFrame) -> DataFrame:
    """Build directed edges between different airfields, with the flight count as ``weight``."""
    return (
        find_nearest_airfields(flights, airfields)
        .filter(F.col("origin_airfield") != F.col("dest_airfield"))
        .groupBy(
            F.col("origin_airfield").alias("source"),
            F.col("dest_airfield").alias("target"),
        )
        .agg(F.count("*").alias("weight"))
    )


def rank_airfields(flights: DataFrame, airfields: DataFrame) -> DataFrame:
    """Compute departures, arrivals and PageRank for each airfield in the route graph."""
    edges = materialize(build_route_edges(flights, airfields))
    ranked = compute_page_rank(edges)
    for endpoint, count_col in (("source", "departures"), ("target", "arrivals")):
        totals = edges.groupBy(F.col(endpoint).alias("node")).agg(
            F.sum("weight").alias(count_col)
        )
        ranked = ranked.join(totals, "node", "left").fillna(0, [count_col])
    return ranked.select(
        F.col("node").alias("airfield_code"), "departures", "arrivals", "score"
    )


def find_reachable_airfields(
    flights: DataFrame, airfields: DataFrame, airports: DataFrame
) -> DataFrame:
    """Find the fewest legs from each main airport in the graph to every reachable airfield."""
    edges = broadcast_if_small(build_route_edges(flights, airfields))
    nodes = edges.select(
        F.explode(F.array("source", "target")).alias("start")
    ).distinct()
    start_nodes = airports.select(F.col("airport_icao").alias("start")).join(
        nodes, "start", "left_semi"
    )
    return compute_shortest_paths(start_nodes, edges).toDF(
        "airport_icao", "airfield_code", "min_legs"
    )
