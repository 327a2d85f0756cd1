"""Tests that an upsert recovers without data loss from a crash during the partition swap."""

import pytest
from pyspark.sql.types import StructType

from skyledger.sources.tables import TableSpec, Table
from tests.builders import table, values

TABLE_SCHEMA = "id int, note string, day int"


@pytest.fixture
def interrupted(spark, warehouse, tmp_path, monkeypatch) -> Table:
    """Return a table whose upsert moving row 2 from day 2 to day 1 crashed just after clearing day 1."""
    spec = TableSpec(StructType.fromDDL(TABLE_SCHEMA), ("day",), ("id",))
    notes_table = Table(
        spark, f"{warehouse.flights.name}_notes", str(tmp_path / "notes [1]"), spec
    )
    notes_table.upsert(table(spark, [(1, "archived", 1), (2, "old", 2)], TABLE_SCHEMA))

    def crash(self: Table, _) -> None:
        self._clear([("1",)])
        raise OSError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr(Table, "_overwrite", crash)
        notes_table.upsert(table(spark, [(2, "new", 1)], TABLE_SCHEMA))
    assert values(notes_table.read(), "note") == ["old"]
    return notes_table


def test_retry_after_crash_matches_uninterrupted_upsert(spark, interrupted):
    interrupted.upsert_changes(table(spark, [(2, "new", 1)], TABLE_SCHEMA))
    assert values(interrupted.read(), "id", "note", "day") == [
        (1, "archived", 1),
        (2, "new", 1),
    ]


def test_swap_is_recovered_once_and_successful_swap_cleans_up_staging(
    spark, interrupted, tmp_path
):
    interrupted.upsert(table(spark, [(2, "newer", 1)], TABLE_SCHEMA))
    interrupted.recover()
    assert values(interrupted.read(), "note") == ["archived", "newer"]
    assert len(list(tmp_path.rglob("_staged-*"))) == 1
