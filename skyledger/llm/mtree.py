"""Exact top-k inner product search over a forest of M-trees (Ciaccia, Patella and Zezula, 1997).

The inner product is not a metric, so each vector is augmented with one dimension that raises its
norm to the tree's maximum norm, ``reach``. The query gets a 0 in that dimension (Bachrach et al.,
2014). Then

    distance^2 = |query|^2 + reach^2 - 2 * score,

so the nearest vectors are those with the highest scores, and the triangle inequality applies.

The index is a table of pages. Vectors are clustered into regions (see ``mtree_regions``), and each
region is hash-partitioned into trees of bounded size. A query first probes one tree in its
best-scoring region. The k-th score there becomes its score threshold (``floor``), which is used to
prune the remaining trees. Queries are processed in blocks, and the per-tree results are merged.
"""

import heapq
import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from skyledger.llm.mtree_regions import (
    TOLERANCE,
    Regions,
    as_matrix,
    lookup_region_count,
    covering_radius,
    nearest_pivots,
    partitions_per_region,
    sample_pivots,
)
from skyledger.runtime import without_working_tables, materialize_to_parquet


class TreePage(NamedTuple):
    """An M-tree node. ``targets`` holds vector ids in a leaf and child page numbers otherwise."""

    is_leaf: bool
    targets: np.ndarray
    vectors: np.ndarray
    covering_radii: np.ndarray
    parent_distances: np.ndarray


@without_working_tables
def build_index(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    tree_size: int = 8192,
    page_size: int = 256,
    max_pivots: int = 1024,
) -> DataFrame:
    """Index all valid rows in trees of about ``tree_size`` vectors and return one row per page.

    Region pivots are sampled at a rate of one vector per tree, up to ``max_pivots``. They affect
    pruning efficiency but never the search results.

    Rows with a null integer id, a null vector, or a null or non-finite component are dropped.
    Identical rows are deduplicated, and shorter vectors are zero-padded. Integer vectors are
    scored exactly, as long as the scores fit into 64 bits; others are scored as doubles.
    """
    if page_size < 2:
        raise ValueError("a page has room for at least two entries")
    valid_df = _select_valid_vectors(vectors, id_column, vector_column)
    pivots = sample_pivots(valid_df, min(max_pivots, vectors.count() // tree_size))
    broadcast_pivots = vectors.sparkSession.sparkContext.broadcast(pivots)

    @F.arrow_udf("int")
    def assign_region(batch: pa.Array) -> pa.Array:
        return pa.array(nearest_pivots(batch, broadcast_pivots.value), pa.int32())

    def build_tree(tree_rows: pa.Table) -> pa.Table:
        return _build_tree_table(
            tree_rows.sort_by("id"), broadcast_pivots.value, page_size
        )

    assigned_df = materialize_to_parquet(
        valid_df.withColumn("region", assign_region("vector"))
    )
    tree_id = F.pmod(
        F.xxhash64("id", "vector"), partitions_per_region(assigned_df, tree_size)
    )
    schema = (
        "region int, tree long, pivot array<double>, pivot_radius double, reach double, "
        f"page long, is_leaf boolean, targets array<long>, vectors {dict(valid_df.dtypes)['vector']}, "
        "covering_radii array<double>, parent_distances array<double>"
    )
    deduplicated_df = assigned_df.withColumn("tree", tree_id).distinct()
    return deduplicated_df.groupBy("region", "tree").applyInArrow(build_tree, schema)


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    skip_own_id: bool = True,
    block_size: int = 8192,
) -> DataFrame:
    """Return up to ``k`` top-scoring matches per query: query_id, rank, the id column and score.

    Ties are broken by the smaller id. Queries are validated like indexed rows and deduplicated by
    id, keeping the lexicographically smallest vector. The result is empty if either input is.
    """
    if k < 1:
        raise ValueError("k is at least 1")
    valid_queries = _select_valid_vectors(queries, id_column, vector_column)
    is_integer = (
        dict(valid_queries.dtypes)["vector"]
        == dict(index.dtypes)["vectors"]
        == "array<bigint>"
    )
    valid_queries = valid_queries.groupBy("id").agg(F.min("vector").alias("vector"))
    forest = MTreeForest(
        index, k, skip_own_id, block_size, pa.int64() if is_integer else pa.float64()
    )
    first_visits = forest.first_visits(valid_queries)
    first_matches = materialize_to_parquet(forest.visit(first_visits))
    matches = first_matches.union(
        forest.visit(forest.later_visits(first_visits, first_matches))
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    ranked_df = matches.select(
        "query_id", rank.alias("rank"), F.col("id").alias(id_column), "score"
    )
    return ranked_df.where(F.col("rank") <= k)


class MTreeForest:
    """Routes queries to trees and runs the stages of a single top-k search.

    Each row of a visits DataFrame holds a query's ``id``, ``vector`` and score threshold
    (``floor``), plus the ``region`` and the ``trees`` within it to search.
    """

    def __init__(
        self,
        index: DataFrame,
        k: int,
        skip_own_id: bool,
        block_size: int,
        score: pa.DataType,
    ):
        self.index = index
        self.k = k
        self.skip_own_id = skip_own_id
        self.block_size = block_size
        self.winner = pa.struct(
            {"query_id": pa.int64(), "id": pa.int64(), "score": score}
        )
        regions = Regions.of_index(index)
        self.is_empty = not len(regions.numbers)
        self.regions = index.sparkSession.sparkContext.broadcast(regions)
        self.tree_count = lookup_region_count(regions.numbers, regions.tree_counts)

    def first_visits(self, queries: DataFrame) -> DataFrame:
        """Route each query to one tree in its best-scoring region, with no score threshold."""
        regions, k = self.regions, self.k

        @F.arrow_udf("int")
        def find_best_region(batch: pa.Array) -> pa.Array:
            return pa.array(regions.value.most_promising(batch, k))

        routed_df = queries.where(F.lit(not self.is_empty)).select(
            "id", "vector", find_best_region("vector").alias("region")
        )
        trees = F.array(F.pmod(F.hash("id"), self.tree_count))
        min_score = F.lit(None).cast(from_arrow_type(self.winner["score"].type))
        return materialize_to_parquet(
            routed_df.withColumns({"trees": trees, "floor": min_score})
        )

    def later_visits(
        self, first_visits: DataFrame, first_matches: DataFrame
    ) -> DataFrame:
        """Route each query to unvisited trees in regions that may reach its current k-th score."""
        regions = self.regions

        @F.arrow_udf("array<int>")
        def find_candidate_regions(batch: pa.Array, min_scores: pa.Array) -> pa.Array:
            return pa.array(
                regions.value.reaching(batch, min_scores), pa.list_(pa.int32())
            )

        min_score = F.when(F.count("*") == self.k, F.min("score")).alias("floor")
        min_scores_df = first_matches.groupBy(F.col("query_id").alias("id")).agg(
            min_score
        )
        queries = first_visits.select(
            "id", "vector", F.struct("region", "trees").alias("first")
        )
        routed_df = queries.join(min_scores_df, "id", "left").withColumn(
            "to", find_candidate_regions("vector", "floor")
        )
        visited = F.when(F.col("region") == F.col("first.region"), F.col("first.trees"))
        trees = F.array_except(
            _index_sequence(self.tree_count), visited.otherwise(F.array())
        )
        visits = materialize_to_parquet(routed_df).withColumn("region", F.explode("to"))
        return visits.select("id", "vector", "region", trees.alias("trees"), "floor")

    def visit(self, visits: DataFrame) -> DataFrame:
        """Return the top-k matches per query and tree, without shuffling unvisited regions."""
        k = self.k
        skip_own_id = self.skip_own_id
        match_type = self.winner

        def search_block(block: pa.Table, pages: pa.Table) -> pa.Table:
            matches = (
                _search_block(block, pages, k, skip_own_id) if block and pages else ()
            )
            return pa.Table.from_struct_array(pa.array(matches, match_type))

        block_count = partitions_per_region(visits, self.block_size)
        group_keys = ("region", "tree", "block")
        queries = (
            visits.withColumn(
                "block", F.pmod(F.xxhash64("id"), block_count).cast("int")
            )
            .withColumn("tree", F.explode(F.col("trees").cast("array<long>")))
            .drop("trees")
        )
        pages = self.index.drop("pivot").withColumn(
            "block", F.explode(_index_sequence(block_count))
        )
        cogrouped = queries.groupBy(*group_keys).cogroup(pages.groupBy(*group_keys))
        return cogrouped.applyInArrow(search_block, from_arrow_type(match_type))


def bulk_load(
    ids: np.ndarray, vectors: np.ndarray, page_size: int
) -> tuple[list[TreePage], float]:
    """Build a tree by clustering on sampled pivots. Return its pages (root last) and max norm."""
    points = vectors.astype(np.float64)
    squared_norms = (points**2).sum(axis=1)
    points = np.column_stack([points, np.sqrt(squared_norms.max() - squared_norms)])
    pages, rng = [], np.random.default_rng(0)

    def compute_distances(members: np.ndarray, pivot: int) -> np.ndarray:
        return np.linalg.norm(points[members] - points[pivot], axis=1)

    def add_page(members: np.ndarray, parent: int) -> int:
        if is_leaf := len(members) <= page_size:
            entries, targets, radii = members, ids[members], np.zeros(len(members))
        else:
            fan_out = min(page_size, math.ceil(1.5 * len(members) / page_size))
            entries, groups = _group_by_nearest_pivot(
                points, members, rng.choice(members, fan_out, False)
            )
            targets = np.array(list(map(add_page, groups, entries)))
            radii = np.array(
                [
                    distances.max()
                    for distances in map(compute_distances, groups, entries)
                ]
            )
        pages.append(
            TreePage(
                is_leaf,
                targets,
                vectors[entries],
                radii,
                compute_distances(entries, parent),
            )
        )
        return len(pages) - 1

    root = pages[add_page(np.arange(len(ids)), 0)]
    # The root has no parent, so zero its distances to disable parent-distance pruning.
    root.parent_distances[:] = 0
    return pages, math.sqrt(squared_norms.max())


def best_first_search(
    pages: list[TreePage],
    max_norm: float,
    query: np.ndarray,
    k: int,
    excluded_id: int | None = None,
    min_score: float | None = None,
) -> tuple[list[tuple[int, float]], int]:
    """Return top-k ``(id, score)`` pairs at or above ``min_score``, and the dot product count."""
    query_norm = float(np.linalg.norm(query))
    tolerance = TOLERANCE * (query_norm + max_norm)

    def score_to_distance(scores: np.ndarray | float) -> np.ndarray:
        return np.sqrt(np.maximum(query_norm**2 + max_norm**2 - 2.0 * scores, 0))

    threshold = -math.inf if min_score is None else min_score
    top_k = []
    radius = score_to_distance(threshold) + tolerance
    scored_count = 0
    heap = [(0.0, len(pages) - 1, 0.0)]
    while heap and heap[0][0] <= radius:
        _, page_number, parent_distance = heapq.heappop(heap)
        page = pages[page_number]
        # Prune entries by their precomputed distances before scoring their vectors.
        is_candidate = (
            np.abs(page.parent_distances - parent_distance) - page.covering_radii
            <= radius
        )
        targets, scores = page.targets[is_candidate], page.vectors[is_candidate] @ query
        scored_count += len(scores)
        if not page.is_leaf:
            distances = score_to_distance(scores)
            lower_bounds = distances - page.covering_radii[is_candidate]
            for child in zip(
                lower_bounds.tolist(), targets.tolist(), distances.tolist()
            ):
                heapq.heappush(heap, child)
        elif (meets_threshold := scores >= threshold).any():
            matches = zip(
                targets[meets_threshold].tolist(), scores[meets_threshold].tolist()
            )
            top_k += [pair for pair in matches if pair[0] != excluded_id]
            top_k = sorted(top_k, key=lambda pair: (-pair[1], pair[0]))[:k]
            if len(top_k) == k:
                threshold = top_k[-1][1]
                radius = score_to_distance(threshold) + tolerance
    return top_k, scored_count


def _select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    df = df.select(
        F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("v")
    )
    is_integer = dict(df.dtypes)["v"].endswith("int>")
    is_finite = F.forall(
        F.col("v").cast("array<double>"), lambda x: F.abs(x) < math.inf
    )
    vector = F.col("v").cast("array<long>" if is_integer else "array<double>")
    return df.where(F.col("id").isNotNull() & is_finite).select(
        "id", vector.alias("vector")
    )


def _group_by_nearest_pivot(
    points: np.ndarray, members: np.ndarray, pivots: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Group members by nearest pivot and return the pivots and members of non-empty groups."""
    nearest = (points[members] @ points[pivots].T).argmax(axis=1)
    used_pivots, group_sizes = np.unique(nearest, return_counts=True)
    if group_sizes.max() <= 0.9 * len(members):
        return pivots[used_pivots], [members[nearest == pivot] for pivot in used_pivots]
    # Pivots cannot separate duplicate vectors, so fall back to an even split.
    similarities = points[members] @ points[pivots[0]]
    groups = np.array_split(
        members[np.argsort(similarities, kind="stable")], len(pivots)
    )
    return np.array([group[0] for group in groups]), groups


def _index_sequence(count: Column) -> Column:
    return F.sequence(F.lit(0), count - 1)


def _build_tree_table(
    tree_rows: pa.Table, pivots: np.ndarray, page_size: int
) -> pa.Table:
    vectors = as_matrix(tree_rows["vector"])
    region = tree_rows["region"][0]
    pages, max_norm = bulk_load(tree_rows["id"].to_numpy(), vectors, page_size)
    pivot = pivots[region.as_py()]
    tree_metadata = {
        "region": region,
        "tree": tree_rows["tree"][0],
        "pivot": pivot,
        "pivot_radius": covering_radius(vectors, pivot),
        "reach": max_norm,
    }
    return pa.Table.from_pylist(
        [
            tree_metadata
            | {"page": number}
            | page._replace(vectors=page.vectors.ravel())._asdict()
            for number, page in enumerate(pages)
        ]
    )


def _read_page(stored: pa.Table, number: int) -> TreePage:
    targets, flat_vectors, *bounds = (
        stored[name][number].values.to_numpy() for name in TreePage._fields[1:]
    )
    vectors = flat_vectors.reshape(len(targets), len(flat_vectors) // len(targets))
    return TreePage(stored["is_leaf"][number].as_py(), targets, vectors, *bounds)


def _search_block(
    block: pa.Table, stored: pa.Table, k: int, skip_own_id: bool
) -> Iterator[tuple]:
    pages = list(
        map(partial(_read_page, stored.sort_by("page")), range(stored.num_rows))
    )
    max_norm = stored["reach"][0].as_py()
    queries = as_matrix(block["vector"], pages[0].vectors.shape[1])
    for query_id, min_score, query in zip(
        block["id"].to_pylist(), block["floor"].to_pylist(), queries
    ):
        top_k, _ = best_first_search(
            pages, max_norm, query, k, query_id if skip_own_id else None, min_score
        )
        yield from ((query_id, *pair) for pair in top_k)
