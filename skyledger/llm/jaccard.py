"""Exact Jaccard similarity self-join over word shingles, using parity sketches.

1. Sketch each text once per size band (see ``parity``) and deduplicate identical shingle sets to
   one representative.
2. Use the sketch cells as join keys, since similar sets share at least one. Count keys across the
   corpus and prune each set's most frequent redundant keys, so that a common passage does not put
   all of its documents in one bucket. All sets rank keys in the same order, so two similar sets
   both retain the rarest key they share.
3. Bucket sets by their remaining keys. Filter each bucket's candidate pairs by the Hamming bound
   on their bit sketches, then verify them against the full shingle sets.

Text is split on ASCII whitespace, with A-Z lower-cased. Shingles are compared by 64-bit hashes.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from xxhash import xxh3_128_digest

from skyledger.llm.batches import iter_utf8_values
from skyledger.llm.frames import join_aggregate_skew_safe, unique_column_name
from skyledger.llm.parity import (
    BAND_MASK,
    bit_sketch,
    fold_sketch,
    hamming_distance,
    build_join_keys,
    max_symmetric_difference,
    hash_shingles,
)
from skyledger.operators.graph import connected_components
from skyledger.runtime import (
    broadcast_if_small,
    setting,
    without_working_tables,
    materialize_to_parquet,
)

_BAND_TYPE = pa.struct(
    {"band": pa.int64(), "spare": pa.int64(), "keys": pa.list_(pa.int64())}
)
_PROFILE_TYPE = pa.struct(
    {"size": pa.int64(), "fingerprint": pa.binary(), "bands": pa.list_(_BAND_TYPE)}
)
_SHINGLE_SET_TYPE = pa.struct(
    {"size": pa.int64(), "sketch": pa.binary(), "shingles": pa.list_(pa.int64())}
)

# Cap the Arrow batch size: shingle sets are larger than the input texts, and are held in memory
# twice while being returned to Spark.
_BATCH_BYTES = 4 << 20


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for the Jaccard similarity join.

    Documents match when the Jaccard index of their ``width``-word shingles is at least ``threshold``.

    The other two settings only control how work is partitioned. A bucket with up to ``joined_pairs``
    candidate pairs is joined directly; a larger one is split into tiles of ``tile_size`` sets per side.
    """

    threshold: float = 0.8
    width: int = 5
    joined_pairs: int = 256
    tile_size: int = 1024

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.width < 1:
            raise ValueError(
                "the threshold lies in (0, 1], and a shingle has at least one word"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, to avoid rounding errors for pairs exactly at the threshold."""
        return Fraction(self.threshold).limit_denominator(1_000_000)


@without_working_tables
def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cluster near-duplicate documents into connected components.

    Returns each row's id, ``n_shingles`` and ``component_id``, the minimum id in its component.

    The cost of a duplicate group is linear in its size. Each set is first compared with its bucket
    leaders, which connects most of a group. A second pass compares all sets that share a bucket but
    are still in different groups, so no edge that would merge two groups is missed.

    A text shorter than the shingle width yields one shingle. A null or blank text yields none and
    never matches. Ids must be integers. Rows with the same id are treated as one document, which can
    match on any of its texts, and a row with a null id gets a null component. Other columns are
    ignored, and empty input returns an empty result.
    """
    join = _SketchJoin(docs, similarity, id_column, text_column)
    nodes = join.profiles.select(F.col("id").alias("node")).dropna().distinct()
    initial_edges = join.leader_links().union(join.copies).toDF("source", "target")
    groups = materialize_to_parquet(
        connected_components(nodes, initial_edges).select("node", "component")
    )
    groups = groups.toDF("id", "group")

    group_edges = _join_pair_attributes(join.links_across(groups), groups).select(
        "left_group", "right_group"
    )
    merged = connected_components(
        groups.toDF("id", "node"), group_edges.toDF("source", "target")
    )
    min_ids = merged.groupBy("component").agg(F.min("id").alias("component_id"))
    labelled = join.profiles.join(
        join_aggregate_skew_safe(merged, min_ids, "component"), "id", "left"
    )
    output_columns = F.col("id").alias(id_column), F.col("size").alias("n_shingles")
    return labelled.select(*output_columns, "component_id")


@without_working_tables
def similar_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return matching pairs as ``left_id``, ``right_id`` and ``jaccard``, with ``left_id < right_id``.

    Documents with identical shingle sets are paired only with the one that has the lowest id, which
    represents them in matches with other sets. Edge cases are handled as in ``near_duplicate_groups``.
    """
    join = _SketchJoin(docs, similarity, id_column, text_column)
    singleton_groups = join.buckets.select("id", F.col("id").alias("group")).distinct()
    return join.links_across(singleton_groups).union(
        join.copies.withColumn("jaccard", F.lit(1.0))
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate group, with its columns unchanged.

    Ties on id are broken by the text that sorts first. Rows with a null id are always kept.
    """
    groups = near_duplicate_groups(docs, similarity, id_column, text_column)
    key_column = unique_column_name(docs, "id")
    keep_column = unique_column_name(docs, "stays")
    duplicate_ids = (
        groups.toDF(key_column, "size", "component")
        .groupBy(
            key_column, (F.col(key_column) == F.col("component")).alias(keep_column)
        )
        .count()
        .where(~F.col(keep_column) | (F.col("count") > 1))
        .drop("count")
    )
    duplicate_ids = broadcast_if_small(duplicate_ids)
    join_condition = F.col(id_column) == F.col(key_column)
    tied_rows = docs.join(duplicate_ids.where(keep_column), join_condition, "left_semi")
    first_row = F.min_by(F.struct("*"), F.struct(text_column)).alias(key_column)
    deduplicated = tied_rows.groupBy(id_column).agg(first_row).select(f"{key_column}.*")
    return docs.join(duplicate_ids, join_condition, "left_anti").union(deduplicated)


class _SketchJoin:
    """Intermediate tables for one similarity join, materialized once to shared storage and reused."""

    def __init__(
        self,
        docs: DataFrame,
        similarity: SimilarityConfig,
        id_column: str,
        text_column: str,
    ):
        self.similarity = similarity
        texts = docs.select(
            F.col(id_column).cast("long"), F.col(text_column).cast("string")
        )
        texts = texts.toDF("id", "text")
        self.profiles = _write_shingle_features(
            texts, _PROFILE_TYPE, _build_profile, similarity
        )
        valid_profiles = self.profiles.where("id IS NOT NULL AND size > 0")
        min_ids = valid_profiles.groupBy("fingerprint").agg(
            F.min("id").alias("left_id")
        )
        members = join_aggregate_skew_safe(valid_profiles, min_ids, "fingerprint")
        exact_duplicates = members.where("left_id < id").select(
            "left_id", F.col("id").alias("right_id")
        )
        self.copies = exact_duplicates.distinct()
        self.buckets = _build_candidate_buckets(
            valid_profiles, representatives=members.where("left_id = id")
        )
        candidate_ids = broadcast_if_small(self.buckets.select("id").distinct())
        candidates = texts.join(candidate_ids, "id", "left_semi").distinct()
        self.sets = _write_shingle_features(
            candidates, _SHINGLE_SET_TYPE, _build_shingle_record, similarity
        )

    def leader_links(self) -> DataFrame:
        """Return verified edges between each set and its two nearest bucket leaders by sketch distance."""
        pairs = self.buckets.where("leader < id").select("leader", "id").distinct()
        distance_window = Window.partitionBy("right_id").orderBy("distance", "left_id")
        ranked = self._plausible(pairs).withColumn(
            "rank", F.row_number().over(distance_window)
        )
        return self._verified(ranked.where("rank <= 2")).drop("jaccard")

    def links_across(self, groups: DataFrame) -> DataFrame:
        """Return all matching pairs whose ids have different ``group`` values.

        At least one side of such a pair is outside its bucket's largest group. Only those sets are
        compared with the bucket's members, which avoids comparisons within the largest group.
        """
        members = self.buckets.join(groups, "id").select("key", "id", "group")
        bucket_stats = (
            members.groupBy("key", "group")
            .count()
            .groupBy("key")
            .agg(
                F.sum("count").alias("members"),
                (F.sum("count") - F.max("count")).alias("outsiders"),
                F.max(F.struct("count", "group"))["group"].alias("largest"),
            )
        )
        members = materialize_to_parquet(
            join_aggregate_skew_safe(
                members, bucket_stats.where("outsiders > 0"), "key"
            )
        )
        is_small = F.col("outsiders") <= self.similarity.joined_pairs / F.col("members")
        pairs = _join_candidate_pairs(members.where(is_small)).union(
            self._tiled(members.where(~is_small))
        )
        canonical_pairs = pairs.select(
            F.least(*pairs.columns), F.greatest(*pairs.columns)
        ).distinct()
        return self._verified(self._plausible(canonical_pairs))

    def _tiled(self, members: DataFrame) -> DataFrame:
        """Compare bit sketches tile by tile and return the pairs within the Hamming bound."""
        ratio = self.similarity.ratio
        n_rows, n_columns = (
            F.ceil(F.col(name) / self.similarity.tile_size)
            for name in ("outsiders", "members")
        )
        members = members.join(self.sets.drop("shingles"), "id")

        def group_by_tile(sets: DataFrame, row: Column, column: Column) -> GroupedData:
            tiled = sets.withColumn("row", row).withColumn("column", column)
            tile_keys = ["key", "row", "column"]
            return tiled.select(*tile_keys, "id", "group", "size", "sketch").groupBy(
                *tile_keys
            )

        def hash_to_tile(n_tiles: Column) -> Column:
            return F.pmod(F.xxhash64("id"), n_tiles)

        def explode_tiles(n_tiles: Column) -> Column:
            return F.explode(F.sequence(F.lit(0), n_tiles - 1))

        probe_tiles = group_by_tile(
            members.where("group != largest"),
            hash_to_tile(n_rows),
            explode_tiles(n_columns),
        )
        member_tiles = group_by_tile(
            members.toDF(*members.columns),
            explode_tiles(n_rows),
            hash_to_tile(n_columns),
        )
        return probe_tiles.cogroup(member_tiles).applyInArrow(
            lambda left, right: _compare_tile(left, right, ratio),
            "id long, other_id long",
        )

    def _plausible(self, pairs: DataFrame) -> DataFrame:
        """Filter candidate pairs by the size and Hamming bounds, and add the sketch ``distance``."""

        @F.arrow_udf("long")
        def compute_distances(left: pa.Array, right: pa.Array) -> pa.Array:
            return pa.array(
                map(hamming_distance, iter_utf8_values(left), iter_utf8_values(right)),
                "int64",
            )

        sketched = _join_pair_attributes(
            pairs.toDF("left_id", "right_id"), self.sets.drop("shingles")
        )
        sketches = ("left_sketch", "right_sketch")
        # Filtering before the write would make Spark evaluate the UDF twice, in two processes.
        scored = materialize_to_parquet(
            sketched.withColumn("distance", compute_distances(*sketches)).drop(
                *sketches
            )
        )
        size_sum = F.expr("left_size + right_size")
        size_diff = F.expr("abs(left_size - right_size)")
        candidates = scored.where(
            self._links(size_sum, F.greatest(size_diff, "distance"))
        )
        return candidates.select("left_id", "right_id", "distance")

    def _verified(self, pairs: DataFrame) -> DataFrame:
        scored = _join_pair_attributes(pairs, self.sets.drop("sketch")).select(
            "left_id",
            "right_id",
            F.expr("left_size + right_size AS sizes"),
            F.expr(
                "bigint(size(array_intersect(left_shingles, right_shingles))) AS shared"
            ),
        )
        size_sum = F.col("sizes")
        overlap = F.col("shared")
        matches = materialize_to_parquet(scored).where(
            self._links(size_sum, size_sum - 2 * overlap)
        )
        return matches.select(
            "left_id", "right_id", (overlap / (size_sum - overlap)).alias("jaccard")
        )

    def _links(self, size_sum: Column, symmetric_diff: Column) -> Column:
        numerator, denominator = self.similarity.ratio.as_integer_ratio()
        return symmetric_diff * (denominator + numerator) <= size_sum * (
            denominator - numerator
        )


def _build_profile(shingles: np.ndarray, ratio: Fraction) -> tuple:
    return len(shingles), xxh3_128_digest(shingles), build_join_keys(shingles, ratio)


def _build_shingle_record(shingles: np.ndarray, _: Fraction) -> tuple:
    return len(shingles), bit_sketch(shingles), shingles.view(np.int64)


def _write_shingle_features(
    texts: DataFrame,
    schema: pa.StructType,
    build_record: Callable[[np.ndarray, Fraction], tuple],
    similarity: SimilarityConfig,
) -> DataFrame:
    """Materialize each text's id and the fields that ``build_record`` computes from its shingle set."""
    width, ratio = similarity.width, similarity.ratio

    @F.arrow_udf(from_arrow_type(schema))
    def compute_features(batch: pa.Array) -> pa.Array:
        shingle_sets = (hash_shingles(text, width) for text in iter_utf8_values(batch))
        return pa.array(
            [build_record(shingles, ratio) for shingles in shingle_sets], schema
        )

    with setting(
        texts.sparkSession, "spark.sql.execution.arrow.maxBytesPerBatch", _BATCH_BYTES
    ):
        return materialize_to_parquet(
            texts.select("id", compute_features("text").alias("set")).select(
                "id", "set.*"
            )
        )


def _build_candidate_buckets(
    profiles: DataFrame, representatives: DataFrame
) -> DataFrame:
    """Return ``key``, ``id`` and ``leader`` rows for keys retained by multiple representatives.

    A bucket's ``leader`` is its minimum id.
    """
    join_keys = profiles.select("id", F.explode("bands.keys").alias("keys"))
    join_keys = join_keys.select("id", F.explode("keys").alias("key"))
    shared_keys = materialize_to_parquet(
        join_keys.groupBy("key").count().where("count > 1")
    )
    prune_limits = (
        representatives.select(
            "id", F.inline(F.arrays_zip("bands.band", "bands.spare"))
        )
        .groupBy("id", "band")
        .agg(F.min("spare").alias("spare"))
    )
    frequency_window = Window.partitionBy("id", "band").orderBy(F.desc("count"), "key")
    retained = materialize_to_parquet(
        materialize_to_parquet(join_keys.join(shared_keys, "key"))
        .withColumn("band", F.col("key").bitwiseAND(BAND_MASK))
        .join(prune_limits, ["id", "band"])
        .withColumn("rank", F.dense_rank().over(frequency_window))
        .where("rank > spare")
        .select("key", "id")
    )
    leaders = retained.groupBy("key").agg(
        F.min("id").alias("leader"), F.max("id").alias("last")
    )
    return materialize_to_parquet(
        join_aggregate_skew_safe(
            retained, leaders.where("leader < last").drop("last"), "key"
        )
    )


def _join_pair_attributes(pairs: DataFrame, attributes: DataFrame) -> DataFrame:
    """Join ``attributes`` to both sides of each pair. The left id may be skewed, so it is joined last."""
    for side in ("right", "left"):
        pairs = pairs.join(
            attributes.toDF(*(f"{side}_{name}" for name in attributes.columns)),
            f"{side}_id",
        )
    return pairs


def _join_candidate_pairs(members: DataFrame) -> DataFrame:
    others = members.select("key", "id", "group").toDF("key", "other_id", "other_group")
    pairs = members.where("group != largest").join(others, "key")
    return pairs.where("other_group = largest OR other_group < group").select(
        "id", "other_id"
    )


def _compare_tile(probes: pa.Table, members: pa.Table, ratio: Fraction) -> pa.Table:
    ids, other_ids = [], []
    if probes.num_rows and members.num_rows:
        sketches = members["sketch"].to_pylist()
        min_length = min(map(len, sketches + probes["sketch"].to_pylist()))
        bits = np.array([fold_sketch(sketch, min_length) for sketch in sketches])
        member_ids, groups, sizes = (
            members[name].to_numpy() for name in ("id", "group", "size")
        )
        for probe in probes.select(["id", "group", "size", "sketch"]).to_pylist():
            distances = np.bitwise_count(
                bits ^ fold_sketch(probe["sketch"], min_length)
            ).sum(axis=1)
            within_bound = distances <= max_symmetric_difference(
                sizes, probe["size"], ratio
            )
            candidate_ids = member_ids[
                within_bound & (groups != probe["group"])
            ].tolist()
            ids += [probe["id"]] * len(candidate_ids)
            other_ids += candidate_ids
    return pa.table(
        {"id": pa.array(ids, "int64"), "other_id": pa.array(other_ids, "int64")}
    )
