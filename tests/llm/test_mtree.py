"""Tests comparing M-tree search with brute-force k-NN."""

import numpy as np
import pyarrow as pa
import pytest

from skyledger.llm.mtree import (
    MTreeForest,
    best_first_search,
    build_index,
    bulk_load,
    search,
)
from tests.builders import table, values


def clustered(count: int) -> np.ndarray:
    """Generate integer vectors in 20 clusters with widely varying norms; a third are identical."""
    rng = np.random.default_rng(1)
    centres = rng.integers(-1000, 1000, (20, 6)) * rng.integers(1, 4, (20, 1))
    vectors = centres[rng.integers(20, size=count)] + rng.integers(-9, 10, (count, 6))
    vectors[::3] = vectors[0]
    return vectors


def brute_force_knn(
    vectors: np.ndarray, query_id: int, k: int
) -> list[tuple[int, int]]:
    scored = [
        pair for pair in enumerate(vectors @ vectors[query_id]) if pair[0] != query_id
    ]
    return sorted(scored, key=lambda pair: (-pair[1], pair[0]))[:k]


def test_tree_search_is_exact_and_skips_most_inner_products():
    vectors = clustered(3000)
    pages, max_norm = bulk_load(np.arange(3000), vectors, page_size=16)
    assert max(len(page.targets) for page in pages) <= 16
    product_counts = []
    for query_id in range(60):
        top_k, num_products = best_first_search(
            pages, max_norm, vectors[query_id], 10, query_id
        )
        assert top_k == brute_force_knn(vectors, query_id, 10)
        product_counts.append(num_products)
    assert np.median(product_counts) < 3000 / 4


def test_batched_forest_search_has_full_recall(spark):
    vectors = clustered(400)
    df = table(spark, enumerate(vectors.tolist()), "vec_id long, embedding array<long>")
    index = build_index(df, tree_size=100, page_size=8)
    result = search(index, df.filter("vec_id % 20 = 0"), k=5, block_size=8)
    assert values(result, "query_id", "rank", "vec_id", "score") == [
        (query_id, rank, *pair)
        for query_id in range(0, 400, 20)
        for rank, pair in enumerate(brute_force_knn(vectors, query_id, 5), start=1)
    ]


def test_min_score_keeps_ties_without_extra_inner_products():
    vectors = clustered(3000)
    pages, max_norm = bulk_load(np.arange(3000), vectors, page_size=16)
    for query_id in range(30):
        top_k, cost = best_first_search(
            pages, max_norm, vectors[query_id], 10, query_id
        )
        pruned, pruned_cost = best_first_search(
            pages, max_norm, vectors[query_id], 10, query_id, top_k[-1][1]
        )
        assert pruned == top_k and pruned_cost <= cost
        assert not best_first_search(
            pages, max_norm, vectors[query_id], 10, query_id, top_k[0][1] + 1
        )[0]


def test_search_prunes_most_trees_for_clustered_vectors(spark):
    vectors = clustered(4000)
    df = table(spark, enumerate(vectors.tolist()), "id long, vector array<long>")
    index = build_index(df, "id", "vector", tree_size=64, page_size=8)
    queries = df.filter("id % 100 = 0")
    result = search(index, queries, 5, "id", "vector", block_size=4)
    assert values(result, "query_id", "rank", "id", "score") == [
        (query_id, rank, *pair)
        for query_id in range(0, 4000, 100)
        for rank, pair in enumerate(brute_force_knn(vectors, query_id, 5), start=1)
    ]
    forest = MTreeForest(index, 5, True, 4, pa.int64())
    initial = forest.first_visits(queries)
    visited = sum(
        map(len, values(forest.later_visits(initial, forest.visit(initial)), "trees"))
    )
    sizes = index.filter("is_leaf").selectExpr(
        "region", "tree", "size(targets) AS size"
    )
    sizes = values(sizes.groupBy("region", "tree").sum("size"), "sum(size)")
    assert visited < queries.count() * len(sizes) / 4
    assert sum(sizes) == 4000 and max(sizes) < 2 * 64


def test_search_handles_mixed_dimensions_across_regions(spark):
    rng = np.random.default_rng(2)
    dims = rng.integers(0, 5, 80)
    vectors = rng.integers(-3, 4, (80, 4)) * (np.arange(4) < dims[:, None])
    truncated = [vector[:dim] for vector, dim in zip(vectors.tolist(), dims)]
    df = table(spark, enumerate(truncated), "vec_id long, embedding array<long>")
    result = search(build_index(df, tree_size=8, page_size=2), df, k=3)
    assert values(result, "query_id", "rank", "vec_id", "score") == [
        (query_id, rank, *pair)
        for query_id in range(80)
        for rank, pair in enumerate(brute_force_knn(vectors, query_id, 3), start=1)
    ]


def test_handles_duplicate_empty_and_invalid_vectors(spark):
    valid = [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (2, [0.5]),
        (3, []),
        (4, [0.0, 0.25, 9.0]),
    ]
    invalid = [
        (None, [1.0]),
        (5, None),
        (6, [None]),
        (7, [float("nan")]),
        (8, [float("-inf")]),
    ]
    df = table(spark, valid + invalid, "vec_id long, embedding array<float>")
    df = df.selectExpr("*", "1 AS id", "2 AS vector", "3 AS tree")
    index = build_index(df)
    result = search(index, df.filter("vec_id = 1 OR vec_id > 4"))
    assert values(result, "rank", "vec_id", "score") == [
        (1, 2, 0.5),
        (2, 4, 0.5),
        (3, 3, 0.0),
    ]
    assert search(index, df.limit(0)).isEmpty()
    assert search(build_index(df.limit(0)), df).isEmpty()
    with pytest.raises(ValueError):
        search(index, df, k=0)
