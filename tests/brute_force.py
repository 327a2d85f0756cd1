"""Brute-force reference implementations of algorithms that cannot be expressed in SQL."""

import math

import numpy as np


def distance_km(lat1: float, lon1: float, lat2: float, lon2: float) -> float:
    lat1, lon1, lat2, lon2 = map(math.radians, (lat1, lon1, lat2, lon2))
    lon_term = math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return (
        2
        * 6371
        * math.asin(min(1, math.sqrt(math.sin((lat2 - lat1) / 2) ** 2 + lon_term)))
    )


def douglas_peucker(points: list[tuple], tolerance_km: float = 1.0) -> list[tuple]:
    """Simplify a track of (time, latitude, longitude) by recursion."""
    (start, lat1, lon1), (end, lat2, lon2) = points[0], points[-1]
    delta_lon = min((lon2 - lon1 + offset for offset in (0, 360, -360)), key=abs)

    def error_km(index: int) -> float:
        time, lat, lon = points[index]
        fraction = (time - start) / (end - start)
        return distance_km(
            lat, lon, lat1 + (lat2 - lat1) * fraction, lon1 + delta_lon * fraction
        )

    split_index = max(range(1, len(points) - 1), key=error_km, default=None)
    if split_index is None or error_km(split_index) <= tolerance_km:
        return [points[0], points[-1]]
    left = douglas_peucker(points[: split_index + 1], tolerance_km)
    return left[:-1] + douglas_peucker(points[split_index:], tolerance_km)


def page_rank(edges: list[tuple], damping: float = 0.85) -> dict:
    """Compute PageRank for (source, target, weight) edges by solving the linear system."""
    node_index = {
        node: i for i, node in enumerate({node for edge in edges for node in edge[:2]})
    }
    size = len(node_index)
    transitions = np.zeros((size, size))
    for source, target, weight in edges:
        transitions[node_index[source], node_index[target]] += weight
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(size) - damping * transitions.T, np.full(size, (1 - damping) / size)
    )
    return dict(zip(node_index, scores, strict=True))


def components(nodes: range, edges: list[tuple]) -> set[frozenset]:
    """Find connected components by merging the components of each edge's endpoints."""
    component_by_node = {node: frozenset([node]) for node in nodes}
    for source, target in edges:
        merged = component_by_node[source] | component_by_node[target]
        component_by_node |= dict.fromkeys(merged, merged)
    return set(component_by_node.values())
