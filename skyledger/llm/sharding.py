"""Sharding by weighted rendezvous hashing (Thaler and Ravishankar, 1998), in built-in functions.

Every shard draws an exponential waiting time for a record, from the hash of the record's key and
the shard's number, and divides it by its weight. The shortest time wins. A new or heavier shard
therefore only takes records into itself, and a removed shard gives up only its own.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.frames import add_exclusive_prefix_sum, hash_exponential

# A number of equal shards counted from 0, or the weight of each shard number.
ShardSpec = int | Mapping[int, float]


def shard_for_key(key: Column, shards: ShardSpec, seed: int = 0) -> Column:
    """The shard that wins a key. Keys are hashed as text, and all null keys share one shard."""
    weights = _parse_shard_weights(shards)
    key_hash = F.xxhash64(key.cast("string"), F.lit(seed))

    def draw(shard: Column, weight: Column) -> Column:
        return F.struct(
            (hash_exponential(key_hash, shard) / weight).alias("wait"),
            shard.alias("shard"),
        )

    draws = F.zip_with(F.lit(list(weights)), F.lit(list(weights.values())), draw)
    return F.array_min(draws)["shard"]


def assign_shards(
    rows: DataFrame,
    shards: ShardSpec,
    key_column: str = "doc_id",
    seed: int = 0,
    sort_ranges: int = 65_536,
) -> DataFrame:
    """Add to every row its ``shard`` and its ``slot`` there, counted from 0 without gaps.

    Slots follow a hash of the row, so each shard is shuffled and reruns agree. Rows with one key,
    null included, share a shard, and even identical rows get slots of their own. The slots are
    numbered in about ``sort_ranges`` separate ranges, so a shard need not fit into a task. An
    empty table stays empty.
    """
    ranges = max(1, sort_ranges // len(_parse_shard_weights(shards)))
    hashable = [
        F.col(f"`{name.replace('`', '``')}`")
        for name, kind in rows.drop("shard", "slot").dtypes
        if "map<" not in kind and "variant" not in kind
    ]
    order = F.xxhash64(F.lit(seed), *hashable)
    placed = rows.withColumn("shard", shard_for_key(F.col(key_column), shards, seed))
    return add_exclusive_prefix_sum(
        placed, "slot", F.lit(1), F.col("shard"), F.pmod(order, ranges), order
    )


def find_reassigned_rows(
    assigned: DataFrame, shards: ShardSpec, key_column: str = "doc_id", seed: int = 0
) -> DataFrame:
    """The assigned rows that other ``shards`` would place elsewhere, with their ``new_shard``."""
    placed = assigned.withColumn(
        "new_shard", shard_for_key(F.col(key_column), shards, seed)
    )
    return placed.filter(F.col("new_shard") != F.col("shard"))


def write_shards(
    assigned: DataFrame, folder: str, rows_per_file: int = 250_000
) -> None:
    """Write assigned rows to a new folder: a subfolder per shard, each file in slot order."""
    run = F.floor(F.col("slot") / rows_per_file)
    ordered = assigned.repartition("shard", run).sortWithinPartitions("shard", "slot")
    ordered.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "shard"
    ).parquet(folder)


def _parse_shard_weights(shards: ShardSpec) -> dict[int, float]:
    weights = dict.fromkeys(range(shards), 1) if isinstance(shards, int) else shards
    if not weights or not all(weight > 0 for weight in weights.values()):
        raise ValueError("there must be a shard, and every weight must be positive")
    return {shard: float(weight) for shard, weight in weights.items()}
