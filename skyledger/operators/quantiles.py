"""Exact quantiles of groups that may be too large to sort in one task."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def compute_exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
    block_width: float,
) -> DataFrame:
    """Return each group's ``row_count`` and nearest-rank quantiles.

    The quantile for probability ``p`` is the value at rank ``ceil(p * row_count)``. Values are
    binned into blocks of ``block_width``. Cumulative block counts identify the blocks containing
    the target ranks, and only the distinct values in those blocks are sorted. Keys and values
    must not be null.
    """
    value_counts = (
        df.groupBy(*keys, value_col)
        .count()
        .withColumn("_block", F.floor(F.col(value_col) / block_width))
    )
    group_window = Window.partitionBy(*keys)
    target_ranks = {
        name: F.ceil(F.col("row_count") * p) for name, p in probabilities.items()
    }
    offset, size = F.col("_before"), F.col("_size")
    target_blocks = (
        value_counts.groupBy(*keys, "_block")
        .agg(F.sum("count").alias("_size"))
        .withColumn("row_count", F.sum(size).over(group_window))
        .withColumn("_before", F.sum(size).over(group_window.orderBy("_block")) - size)
        .filter(
            reduce(
                or_,
                (
                    rank.between(offset + 1, offset + size)
                    for rank in target_ranks.values()
                ),
            )
        )
    )
    cumulative_count = offset + F.sum("count").over(
        Window.partitionBy(*keys, "_block").orderBy(value_col)
    )
    quantile_exprs = (
        F.min(F.when(F.col("_reached") >= rank, F.col(value_col))).alias(name)
        for name, rank in target_ranks.items()
    )
    return (
        value_counts.join(target_blocks, [*keys, "_block"])
        .withColumn("_reached", cumulative_count)
        .groupBy(*keys, "row_count")
        .agg(*quantile_exprs)
    )
