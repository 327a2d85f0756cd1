"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from skyledger.runtime import broadcast_if_small, materialize_to_parquet

_BROADCAST_HIT_BYTES = 32 << 20


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def add_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each struct field as a top-level column, replacing any column of the same name."""
    struct_column = unique_column_name(df, "fields")
    df = df.withColumn(struct_column, struct)
    field_names = df.schema[struct_column].dataType.names
    return df.withColumns(
        {name: F.col(struct_column)[name] for name in field_names}
    ).drop(struct_column)


def uniform(*keys: Column) -> Column:
    """Hash the keys to a deterministic, uniformly distributed value in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*keys), 12) + 0.5) / 2.0**52


def hash_exponential(*keys: Column) -> Column:
    """Like ``uniform``, but exponentially distributed with mean 1."""
    return -F.ln(uniform(*keys))


def deterministic_sample(df: DataFrame, key: Column, limit: int) -> DataFrame:
    """Sample at most ``limit`` distinct rows by key hash, so the result is reproducible."""
    key_hash = uniform(key)
    candidates = df.filter(key_hash < 2 * limit / max(df.count(), 1))
    return candidates.distinct().orderBy(key_hash).limit(limit)


def join_aggregate_skew_safe(
    df: DataFrame, aggregate_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to an aggregate with one row per key, tolerating skewed join keys.

    Adaptive query execution cannot split a skewed key in a stage that also runs the final
    aggregation, so the aggregate is materialised first.
    """
    return df.join(materialize_to_parquet(aggregate_df), key, how)


def add_exclusive_prefix_sum(
    df: DataFrame,
    output_column: str,
    value: Column,
    group: Column,
    bucket: Column,
    order: Column,
) -> DataFrame:
    """Add the sum of ``value`` over the preceding rows of each group, sorted by bucket and order.

    To avoid processing a whole group in one task, rows are sorted within their bucket and only
    bucket totals are combined per group. Null is treated as a regular group key.
    """
    bucket_key = unique_column_name(df, "place")
    offset_column = unique_column_name(df, "offset")
    df = df.withColumn(
        bucket_key, F.struct(group.alias("group"), bucket.alias("bucket"))
    )
    group_window = Window.partitionBy(f"{bucket_key}.group").orderBy(
        f"{bucket_key}.bucket"
    )
    offsets = (
        df.groupBy(bucket_key)
        .agg(F.sum(value).alias(offset_column))
        .withColumn(
            offset_column,
            F.sum(offset_column).over(group_window) - F.col(offset_column),
        )
    )
    bucket_window = (
        Window.partitionBy(bucket_key)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sum = F.col(offset_column) + F.sum(value).over(bucket_window) - value
    return (
        df.join(offsets, bucket_key)
        .withColumn(output_column, prefix_sum)
        .drop(bucket_key, offset_column)
    )


def add_row_index(df: DataFrame, output_column: str, order: Column) -> DataFrame:
    """Add a zero-based row index in the given order, without shuffling to a single partition."""
    partition_column = unique_column_name(df, "part")
    partitioned = materialize_to_parquet(
        df.repartitionByRange(order).withColumn(
            partition_column, F.spark_partition_id()
        )
    )
    return add_exclusive_prefix_sum(
        partitioned, output_column, F.lit(1), F.lit(0), F.col(partition_column), order
    ).drop(partition_column)


@dataclass(frozen=True)
class Matcher:
    """Specification for matching each row against broadcast patterns.

    ``search`` takes one shard of the patterns and an array of hits from the other shards (or null),
    and returns the combined result, of type ``finding``. The result must depend only on the
    ``subject`` text. ``is_hit`` checks whether a result contains any match.
    """

    subject: Column
    search: Callable[[list[Row], Column], Column]
    finding: DataType
    is_hit: Callable[[Column], Column]


def match_in_passes(
    df: DataFrame,
    output_column: str,
    matcher: Matcher,
    patterns: DataFrame,
    size: Column,
    limit: int,
) -> DataFrame:
    """Apply ``matcher`` to each row and add the result as ``output_column``.

    Patterns whose total ``size`` is at most ``limit`` take a single pass. Larger sets are split
    into shards of that size, one pass each. Intermediate passes read only the subject and store
    only hits, so input rows are never copied. The final pass joins in the hits from all the others.
    """
    *previous_shards, last_shard = _split_by_size(patterns, size, limit)
    join_key = unique_column_name(df, f"{output_column}_key")
    digest = F.sha2(matcher.subject, 256)
    null_hits = F.lit(None).cast(ArrayType(matcher.finding))

    def find_hits(shard: DataFrame) -> DataFrame:
        # A plain filter would make Spark evaluate the search twice.
        hit = F.explode(
            F.filter(
                F.array(matcher.search(shard.collect(), null_hits)), matcher.is_hit
            )
        )
        return materialize_to_parquet(
            df.select(digest.alias(join_key), hit.alias(output_column)).distinct()
        )

    previous_hits = null_hits
    if previous_shards:
        hits = reduce(DataFrame.union, map(find_hits, previous_shards))
        hits_by_key = hits.groupBy(join_key).agg(
            F.collect_list(output_column).alias(output_column)
        )
        row_bytes = F.octet_length(F.to_json(F.struct(join_key, output_column)))
        hits_by_key = broadcast_if_small(hits_by_key, row_bytes, _BROADCAST_HIT_BYTES)
        df, previous_hits = df.join(
            hits_by_key, digest == F.col(join_key), "left"
        ).drop(join_key), F.col(output_column)
    return df.withColumn(
        output_column, matcher.search(last_shard.collect(), previous_hits)
    )


def _split_by_size(df: DataFrame, size: Column, limit: int) -> list[DataFrame]:
    """Split ``df`` into shards that may exceed ``limit`` by less than their last row's size."""
    total_size = df.agg(F.sum(size)).first()[0] or 0
    if total_size <= limit:
        return [df]
    offset_column = unique_column_name(df, "before")
    order = F.xxhash64(*df.columns)
    with_offsets = materialize_to_parquet(
        add_exclusive_prefix_sum(
            df, offset_column, size, F.lit(0), F.pmod(order, 4096), order
        )
    )
    return [
        with_offsets.filter(
            F.col(offset_column).between(start, start + limit - 1)
        ).drop(offset_column)
        for start in range(0, total_size, limit)
    ]
