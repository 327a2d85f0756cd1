"""Iterative graph algorithms using joins and aggregates over ``source`` and ``target`` columns.

Each algorithm runs to convergence rather than for a fixed number of iterations, and checkpoints as
it goes so that a lost executor costs at most one loop iteration.
"""

import math
from functools import partial, reduce
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.runtime import materialize, materialize_to_parquet

# Number of PageRank iterations between checkpoints.
_ITERATIONS_PER_ROUND = 12


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, the id of a representative node in it.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each node maps to the node with
    the lowest hash among itself and its neighbours, and this repeats on the contracted graph. The
    graph shrinks by a constant fraction per iteration regardless of topology, so even long chains
    take O(log n) iterations.
    """
    contractions = []
    for seed in count():
        edges = materialize_to_parquet(_symmetrize_edges(edges))
        if edges.isEmpty():
            break
        representatives = materialize(_select_representatives(edges, seed))
        contractions.append(representatives)
        edges = _relabel(
            _relabel(edges, "source", representatives), "target", representatives
        )
    labelled = nodes.withColumn("component", F.col("node"))
    if not contractions:
        return labelled
    # Compose the contractions in reverse, smallest first, so the large ones are joined only once.
    components = reduce(
        lambda acc, mapping: _relabel(mapping, "leader", acc), contractions[::-1]
    )
    return _relabel(labelled, "component", components)


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reversed_edge = F.struct(
        F.col("target").alias("source"), F.col("source").alias("target")
    )
    non_loop_edges = edges.filter(F.col("source") != F.col("target"))
    return non_loop_edges.select(
        F.inline(F.array(F.struct("source", "target"), reversed_edge))
    ).distinct()


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(node_col: str) -> Column:
        return F.xxhash64(node_col, F.lit(seed))

    representative = F.when(hash_node("best") < hash_node("member"), F.col("best"))
    return (
        edges.groupBy(F.col("source").alias("member"))
        .agg(F.min_by("target", hash_node("target")).alias("best"))
        .select("member", representative.otherwise(F.col("member")).alias("leader"))
    )


def _relabel(df: DataFrame, node_col: str, representatives: DataFrame) -> DataFrame:
    """Replace each node in ``node_col`` with its representative, if it has one."""
    lookup = representatives.select(
        F.col("member").alias(node_col), F.col("leader").alias("_leader")
    )
    joined = df.join(lookup, node_col, "left")
    return joined.withColumn(node_col, F.coalesce("_leader", node_col)).drop("_leader")


def compute_shortest_paths(starts: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the minimum ``hops`` from each ``start`` to every reachable ``node``.

    Runs a breadth-first search over directed edges from all starts at once. Each iteration
    materializes only the newly reached nodes.
    """
    start_nodes = starts.select(
        "start", F.col("start").alias("node"), F.lit(0).alias("hops")
    )
    visited = frontier = materialize_to_parquet(start_nodes.distinct())
    while not frontier.isEmpty():
        out_edges = frontier.join(edges, F.col("node") == F.col("source"))
        candidates = out_edges.select("start", "target", F.col("hops") + 1).toDF(
            *start_nodes.columns
        )
        frontier = materialize_to_parquet(
            candidates.distinct().join(visited, ["start", "node"], "left_anti")
        )
        visited = visited.union(frontier)
    return visited


def compute_page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-7
) -> DataFrame:
    """Compute the PageRank ``score`` of every ``node`` from edges with a ``weight`` column.

    Dangling nodes (no outgoing edges) distribute their score uniformly. That only scales the
    solution, so the iterations omit it and the scores are normalised once at the end. Iteration
    stops when the residual across all scores is within ``tolerance``, relative to the lowest score.
    """
    transitions = materialize(_build_transitions(edges, damping))
    scores = transitions.filter("stays").select(
        F.col("source").alias("node"), F.lit(1.0).alias("s0")
    )
    residual = math.inf
    while residual > tolerance:
        history = materialize(
            reduce(
                partial(_propagate_scores, transitions),
                range(_ITERATIONS_PER_ROUND),
                scores,
            )
        )
        weights, residual = _extrapolate(history)
        extrapolated_score = sum(
            weight * F.col(f"s{i + 1}") for i, weight in enumerate(weights)
        )
        scores = history.select("node", extrapolated_score.alias("s0"))
    return scores.select(
        "node", (F.col("s0") / scores.agg(F.sum("s0")).scalar()).alias("score")
    )


def _build_transitions(edges: DataFrame, damping: float) -> DataFrame:
    """Return damped transition probabilities, plus a self-loop per node for its score history."""
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("total"))
    probability = damping * F.col("weight") / F.col("total")
    transitions = edges.join(out_weights, "source").select(
        "source", "target", probability, F.lit(False)
    )
    nodes = edges.select(
        F.explode(F.array("source", "target")).alias("node")
    ).distinct()
    self_loops = nodes.select("node", "node", F.lit(0.0), F.lit(True))
    return transitions.union(self_loops).toDF("source", "target", "share", "stays")


def _propagate_scores(
    transfers: DataFrame, scores: DataFrame, number: int
) -> DataFrame:
    """Run one PageRank iteration, adding the next score column after ``s<number>``."""
    history = (F.expr(f"sum(if(stays, s{n}, 0)) AS s{n}") for n in range(number + 1))
    return (
        transfers.join(scores.hint("shuffle_hash"), F.expr("source = node"))
        .groupBy(F.col("target").alias("node"))
        .agg(*history, F.expr(f"1 + sum(share * s{number}) AS s{number + 1}"))
    )


def _extrapolate(history: DataFrame) -> tuple[list[float], float]:
    """Return the iteration weights that minimise the residual, and the norm of that residual.

    The weighted sum is much closer to the fixed point than the last iteration alone (reduced rank
    extrapolation), and finding it requires only the Gram matrix of the score deltas.
    """
    deltas = [f"(s{i + 1} - s{i})" for i in range(_ITERATIONS_PER_ROUND)]
    upper_indices = np.triu_indices(_ITERATIONS_PER_ROUND)
    inner_products = history.selectExpr(
        *(
            f"sum({deltas[row]} * {deltas[column]})"
            for row, column in zip(*upper_indices, strict=True)
        )
    ).first()
    if not any(inner_products):
        return [1.0], 0.0
    gram = np.zeros((_ITERATIONS_PER_ROUND, _ITERATIONS_PER_ROUND))
    gram[upper_indices] = gram.T[upper_indices] = inner_products
    gram += 1e-15 * gram.trace() * np.eye(_ITERATIONS_PER_ROUND)
    weights = np.linalg.solve(gram, np.ones(_ITERATIONS_PER_ROUND))
    weights /= weights.sum()
    return weights.tolist(), math.sqrt(abs(weights @ gram @ weights))
