"""Tests for rendezvous sharding: balance, minimal reassignment and contiguous slots."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from skyledger.llm.sharding import (
    assign_shards,
    find_reassigned_rows,
    shard_for_key,
    write_shards,
)
from tests.builders import values
from tests.llm.corpus import documents


@pytest.fixture
def records(spark):
    return spark.range(20_000).toDF("doc_id")


def assert_contiguous_slots(assigned) -> None:
    shard_slots = values(assigned, "shard", "slot")
    sizes = Counter(shard for shard, _ in shard_slots)
    assert shard_slots == [
        (shard, slot) for shard in sorted(sizes) for slot in range(sizes[shard])
    ]


def test_shard_assignment_is_weighted_and_independent_of_partitioning(records):
    weights = {0: 1, 3: 3, 7: 6}
    assigned = assign_shards(records, weights, sort_ranges=30)
    sizes = Counter(values(assigned, "shard"))
    assert sizes == pytest.approx({0: 2000, 3: 6000, 7: 12_000}, rel=0.06)
    assert_contiguous_slots(assigned)
    repartitioned = assign_shards(records.repartition(7), weights, sort_ranges=30)
    assert sorted(repartitioned.collect()) == sorted(assigned.collect())
    plan = assigned._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_resharding_only_moves_records_to_or_from_changed_shard(records):
    assigned = records.withColumn("shard", shard_for_key(F.col("doc_id"), 9))
    new_shards = values(find_reassigned_rows(assigned, 10), "new_shard")
    assert set(new_shards) == {9} and len(new_shards) == pytest.approx(2000, rel=0.06)
    assert set(
        values(find_reassigned_rows(assigned, dict.fromkeys(range(1, 9), 1)), "shard")
    ) == {0}
    new_weights = dict.fromkeys(range(9), 1) | {4: 2}
    assert set(values(find_reassigned_rows(assigned, new_weights), "new_shard")) == {4}


def test_assigns_slots_to_null_duplicate_and_large_rows(spark):
    rows = [
        (None, "a"),
        (None, None),
        (1, ""),
        (1, ""),
        (1, "x" * 2_000_000),
        (2, None),
    ]
    docs = documents(spark, rows, slot="old", _place="kept").withColumn(
        "a.b", F.expr("map(1, 2)")
    )
    assigned = assign_shards(docs, 4)
    assert_contiguous_slots(assigned)
    assert len(set(values(assigned, "doc_id", "shard"))) == 3
    assert values(assigned, "_place") == ["kept"] * 6
    assert assign_shards(docs.limit(0), 4).isEmpty()
    with pytest.raises(ValueError):
        assign_shards(docs, {0: 0})


def test_written_shards_are_in_slot_order(records, tmp_path):
    write_shards(
        assign_shards(records, 2), str(tmp_path / "shards"), rows_per_file=4000
    )
    for shard in (tmp_path / "shards").glob("shard=*"):
        file_slots = sorted(
            pq.read_table(file)["slot"].to_pylist() for file in shard.glob("*.parquet")
        )
        assert len(file_slots) == 3 and sum(file_slots, []) == list(
            range(sum(map(len, file_slots)))
        )
