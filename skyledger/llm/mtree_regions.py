"""The top level of the vector index: regions around pivots, each with a covering radius.

A region holds the vectors nearest to its pivot, split across one or more trees. The region table
has at most one row per pivot, so it is small enough to broadcast for query routing.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.frames import deterministic_sample

# Distances are only used for pruning. This relative tolerance keeps rounding errors from pruning
# a true top-k match.
TOLERANCE = 1e-6


@dataclass(frozen=True)
class Regions:
    """Per-region metadata: pivot, covering radius, max vector norm, and vector and tree counts."""

    numbers: np.ndarray
    pivots: np.ndarray
    radii: np.ndarray
    reaches: np.ndarray
    sizes: np.ndarray
    tree_counts: np.ndarray

    @classmethod
    def of_index(cls, index: DataFrame) -> "Regions":
        """Aggregate the pages of an index into per-region metadata."""
        summary_df = index.groupBy("region").agg(
            F.first("pivot"),
            F.max("pivot_radius"),
            F.max("reach"),
            F.sum(F.when(F.col("is_leaf"), F.size("targets"))),
            F.max("tree") + 1,
        )
        region_ids, pivots, *stats = summary_df.toArrow().sort_by("region").columns
        return cls(
            region_ids.to_numpy(),
            as_matrix(pivots),
            *(stat.to_numpy() for stat in stats)
        )

    def most_promising(self, queries: pa.Array, k: int) -> np.ndarray:
        """Return the region with the highest-scoring pivot for each query.

        Only regions with more than ``k`` vectors are eligible, or the largest if there are none.
        """
        is_eligible = self.sizes >= min(k + 1, self.sizes.max())
        scores = as_matrix(queries, self.pivots.shape[1]) @ self.pivots[is_eligible].T
        return self.numbers[is_eligible][scores.argmax(axis=1)]

    def reaching(self, queries: pa.Array, min_scores: pa.Array) -> list[np.ndarray]:
        """Return the regions that may meet each query's minimum score, or all if it is null.

        A vector's score exceeds its pivot's by at most their distance times the query norm.
        """
        norms = np.linalg.norm(as_matrix(queries), axis=1)
        min_scores = (
            min_scores.cast(pa.float64(), safe=False).fill_null(-np.inf).to_numpy()
        )
        candidate_regions = []
        for query, norm, min_score in zip(
            as_matrix(queries, self.pivots.shape[1]), norms, min_scores
        ):
            upper_bounds = np.minimum(
                self.pivots @ query + norm * self.radii, norm * self.reaches
            )
            tolerance = TOLERANCE * norm * (self.radii + self.reaches)
            candidate_regions.append(
                self.numbers[~(upper_bounds + tolerance < min_score)]
            )
        return candidate_regions


def sample_pivots(df: DataFrame, count: int) -> np.ndarray:
    """Return the origin plus a sample of up to ``count`` distinct ``vector`` values.

    Outliers far from all other pivots are assigned to the origin, keeping other regions compact.
    """
    sample = deterministic_sample(
        df.select("vector"), F.col("vector"), count
    ).toArrow()["vector"]
    pivots = as_matrix(sample)
    return np.vstack([np.zeros(pivots.shape[1]), pivots])


def nearest_pivots(vectors: pa.Array, pivots: np.ndarray) -> np.ndarray:
    """Return the index of the nearest pivot for each vector."""
    similarities = as_matrix(vectors, pivots.shape[1]) @ pivots.T
    similarities -= (pivots**2).sum(axis=1) / 2
    return similarities.argmax(axis=1)


def covering_radius(vectors: np.ndarray, pivot: np.ndarray) -> float:
    """Return the maximum distance from the pivot to any vector, zero-padding missing components."""
    offsets = np.zeros((len(vectors), max(vectors.shape[1], len(pivot))))
    offsets[:, : vectors.shape[1]] = vectors
    offsets[:, : len(pivot)] -= pivot
    return float(np.linalg.norm(offsets, axis=1).max())


def partitions_per_region(df: DataFrame, partition_size: int) -> Column:
    """Return the number of ``partition_size``-row partitions needed for each row's ``region``."""
    counts_df = df.groupBy("region").agg(F.ceil(F.count("*") / partition_size))
    return lookup_region_count(
        *(column.to_numpy() for column in counts_df.toArrow().columns)
    )


def lookup_region_count(numbers: np.ndarray, counts: np.ndarray) -> Column:
    """Look up the count for each row's ``region``, or null if the region is not in ``numbers``."""
    counts_by_region = np.bincount(numbers, counts, minlength=1).astype(int).tolist()
    return F.nullifzero(F.get(F.lit(counts_by_region), F.col("region")))


def as_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Convert vectors to matrix rows, zero-padded or truncated to ``width``."""
    lengths = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=width or 0)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :width]
