"""Tests for catalog table replacement and upserts, and for bronze writes and compaction."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from skyledger.schemas import DATE, INT, STRING, schema
from skyledger.sources.bronze import (
    append_states,
    get_partition_stats,
    compact_states,
    scan_states,
)
from skyledger.sources.tables import DuplicateKeyError, TableSpec
from tests.builders import MIDNIGHT, NAN, NOON, report, states, table, values
from tests.comparison import assert_same_rows
from tests.tasks import measure_shuffle_write_bytes

TABLE_SPEC = TableSpec(
    schema(id=STRING, day=DATE, value=INT), partition_by=("day",), key=("id",)
)
MON, TUE, WED = (date(2025, 3, day) for day in (10, 11, 12))


@pytest.fixture
def target(warehouse):
    return warehouse.table("things", TABLE_SPEC)


def rows(target, *records):
    return table(target.spark, records, TABLE_SPEC.schema.toDDL())


def stored(target):
    return values(target.read(), "id", "day", "value")


def test_upsert_updates_inserts_and_matches_null_keys(target):
    target.upsert(rows(target, ("a", MON, 1), ("b", MON, 1), (None, None, 1)))
    for _ in range(2):
        target.upsert(rows(target, ("b", MON, 2), ("c", TUE, 2), (None, None, 2)))
        assert stored(target) == [
            (None, None, 2),
            ("a", MON, 1),
            ("b", MON, 2),
            ("c", TUE, 2),
        ]


def test_upsert_clears_emptied_partitions_and_preserves_unaffected_ones(target):
    target.upsert(rows(target, ("a", MON, 1), ("b", None, 1), ("c", WED, 1)))
    (unchanged_file,) = (
        path for path in target.read().inputFiles() if str(WED) in path
    )
    target.upsert(rows(target, ("a", TUE, 2)), delete=rows(target, ("b", None, None)))
    assert unchanged_file in target.read().inputFiles()

    # Re-registering the table after it is dropped from the catalog must not restore stale rows.
    target.spark.sql(f"DROP TABLE {target.name}")
    assert stored(target) == [("a", TUE, 2), ("c", WED, 1)]


def test_upsert_rejects_duplicate_keys(target):
    with pytest.raises(DuplicateKeyError, match="1 values of"):
        target.upsert(rows(target, (None, MON, 1), (None, TUE, 2), ("a", MON, 3)))
    assert stored(target) == []


def test_replace_removes_stale_partitions(target):
    target.replace(rows(target, ("a", MON, 1), ("b", TUE, 1), ("c", None, 1)))
    target.replace(rows(target, ("d", TUE, 2)))
    assert stored(target) == [("d", TUE, 2)]
    target.replace(rows(target))
    assert stored(target) == []


def test_failed_write_leaves_table_unchanged(target):
    target.replace(rows(target, ("a", MON, 1)))
    failing_df = target.read().withColumn(
        "value", F.raise_error("made to fail").cast("int")
    )
    with pytest.raises(Exception, match="made to fail"):
        target.overwrite_partitions(failing_df)
    assert stored(target) == [("a", MON, 1)]


def test_upsert_rejects_table_location_mismatch(target, tmp_path):
    target.replace(rows(target, ("a", MON, 1)))
    with pytest.raises(ValueError, match="is not the table at"):
        replace(target, location=str(tmp_path)).upsert(rows(target, ("b", MON, 2)))
    assert stored(target) == [("a", MON, 1)]


def test_link_registers_partitioned_data_by_name(warehouse, target):
    target.replace(rows(target, ("a", MON, 1)))
    linked_df = warehouse.spark.table(warehouse.link("linked", target.location))
    assert values(linked_df, "id", "day") == [("a", MON)]


def test_bronze_preserves_values_and_filters_by_date(spark, tmp_path):
    edge_case = report(
        icao24="001e10", callsign="", velocity=NAN, sensors=[], squawk=None
    )
    monday_df = states(spark, [edge_case, edge_case, report(MIDNIGHT - 1)])
    for batch in (states(spark, [report(MIDNIGHT - 60)]), monday_df):
        append_states(batch, str(tmp_path))
    assert_same_rows(scan_states(spark, str(tmp_path), MON), monday_df)
    assert scan_states(spark, str(tmp_path), TUE).isEmpty()
    assert scan_states(spark, str(tmp_path)).count() == 4


def test_compaction_merges_files_and_is_idempotent(spark, tmp_path):
    source = str(tmp_path / "bronze")
    compacted = str(tmp_path / "bronze-published")
    for time in (NOON, NOON, NOON + 60):
        append_states(states(spark, [report(time)]), source)
    original_paths = sorted(Path(source).rglob("*"))
    for _ in range(2):
        compact_states(spark, source, compacted)
    assert get_partition_stats(spark, source).collect() == [(MON, 12, 3, 2, 3)]
    assert get_partition_stats(spark, compacted).collect() == [(MON, 12, 3, 2, 1)]
    assert sorted(Path(source).rglob("*")) == original_paths


@pytest.mark.parametrize("target", ["bronze", "bronze/copy", "."])
def test_compaction_rejects_overlapping_paths(spark, tmp_path, target):
    with pytest.raises(ValueError, match="one contains the other"):
        compact_states(spark, str(tmp_path / "bronze"), f"file:{tmp_path / target}")


def test_recompaction_drops_partitions_missing_from_source(spark, tmp_path):
    old_source, new_source, compacted = (
        str(tmp_path / name) for name in ("before", "after", "published")
    )
    retained_report = report(NOON)
    next_day_report = report(NOON + 86_400)
    append_states(
        states(spark, [retained_report, report(NOON + 3600), next_day_report]),
        old_source,
    )
    append_states(states(spark, [retained_report]), new_source)
    compact_states(spark, old_source, compacted)
    compact_states(spark, new_source, compacted, MON)
    assert_same_rows(
        scan_states(spark, compacted), states(spark, [retained_report, next_day_report])
    )
    compact_states(spark, new_source, compacted)
    assert_same_rows(scan_states(spark, compacted), states(spark, [retained_report]))


def test_large_partitions_are_compacted_and_counted_without_full_shuffle(
    spark, tmp_path
):
    source_a, source_b, compacted = (
        str(tmp_path / name) for name in ("first", "second", "published")
    )
    hourly_df = states(spark, [report(NOON), report(NOON + 3600), report(NOON + 7200)])
    hourly_df = hourly_df.withColumn("ingest_hour", F.nullif("ingest_hour", F.lit(14)))
    sensors = F.expr("transform(sequence(1, 200), n -> hash(id, n))")
    large_df = spark.range(600).crossJoin(hourly_df).withColumn("sensors", sensors)
    for squawk, source in (("1000", source_a), ("2000", source_a), ("3000", source_b)):
        append_states(large_df.withColumn("squawk", F.lit(squawk)), source)
    append_states(
        states(spark, [report(NOON), report(NOON), report(NOON - 3600)]), source_b
    )
    source_bytes = sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
    partition_stats = []

    def compact_twice_and_collect_stats() -> None:
        for _ in range(2):
            compact_states(spark, [source_a, source_b], compacted)
        partition_stats.extend(sorted(get_partition_stats(spark, compacted).collect()))

    assert (
        measure_shuffle_write_bytes(spark, compact_twice_and_collect_stats)
        < source_bytes / 10
    )
    assert partition_stats == [
        (MON, 11, 1, 1, 1),
        (MON, 12, 1802, 1801, 1),
        (MON, 13, 1800, 1800, 1),
    ]
    expected = scan_states(spark, source_a).union(scan_states(spark, source_b))
    actual = scan_states(spark, compacted)
    assert actual.exceptAll(expected).isEmpty() and expected.exceptAll(actual).isEmpty()


def test_partition_stats_count_hash_collisions_as_distinct_rows(spark, tmp_path):
    """Spark's hash skips nulls, so rows with the same value in different columns can collide."""
    colliding_reports = [
        report(velocity=1.0, true_track=None),
        report(velocity=None, true_track=1.0),
    ]
    duplicate_reports = [
        report(velocity=speed) for speed in (NAN, NAN, None, None, 0.0, -0.0)
    ]
    append_states(states(spark, colliding_reports + duplicate_reports), str(tmp_path))
    assert get_partition_stats(spark, str(tmp_path)).collect() == [(MON, 12, 8, 5, 1)]
