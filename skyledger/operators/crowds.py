"""Salted many-to-many equi-joins that spread skewed keys across tasks.

Adaptive query execution detects skew by size in bytes. A key with a few thousand rows stays below
that threshold but still produces millions of pairs.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.runtime import broadcast_if_small, get_shuffle_partitions

TILE_ROWS = 500


def salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    rows_per_salt: int = TILE_ROWS,
) -> DataFrame:
    """Inner join ``left_df`` (aliased ``a``) to ``right_df`` (aliased ``b``), salting skewed keys.

    Keys with more than ``rows_per_salt`` rows in ``left_df`` get a two-dimensional salt. Each side
    is hashed on one dimension and replicated across the other, so each pair matches exactly once.
    """
    salt_counts = left_df.groupBy(*keys).agg(
        F.ceil(F.count("*") / rows_per_salt).alias("_tiles")
    )
    skewed_keys = broadcast_if_small(salt_counts.filter(F.col("_tiles") > 1))
    num_salts = F.coalesce("_tiles", F.lit(1))
    salted_keys = [*keys, "_line", "_column"]

    def add_salt(df: DataFrame, hashed_col: str, replicated_col: str) -> DataFrame:
        return (
            df.join(skewed_keys, list(keys), "left")
            .withColumn(hashed_col, F.pmod(F.xxhash64(*df.columns), num_salts))
            .withColumn(replicated_col, F.explode(F.sequence(F.lit(0), num_salts - 1)))
            .drop("_tiles")
            # An explicit partition count stops AQE from coalescing the small salted partitions.
            .repartition(get_shuffle_partitions(df.sparkSession), *salted_keys)
        )

    left = add_salt(left_df, "_line", "_column")
    right = add_salt(right_df, "_column", "_line")
    return left.alias("a").join(right.hint("merge").alias("b"), salted_keys)
