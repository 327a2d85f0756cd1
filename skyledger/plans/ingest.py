"""Batch ingestion of a backlog of feed responses."""

from pyspark.sql import DataFrame

from skyledger.operators.cleaning import GLOBAL_BBOX, Box
from skyledger.operators.snapshots import (
    add_ingest_partitions,
    is_quarantined,
    build_ledger_entries,
    parse_snapshots,
)
from skyledger.runtime import materialize
from skyledger.sources.bronze import append_states


def run_backfill(snapshots: DataFrame, bronze: str, box: Box = GLOBAL_BBOX) -> None:
    """Parse a backlog of feed responses and append the reports inside ``box`` to bronze."""
    append_states(
        add_ingest_partitions(parse_snapshots(snapshots).filter(box.holds())), bronze
    )


def run_quarantine(snapshots: DataFrame, quarantine_path: str) -> DataFrame:
    """Quarantine responses that are malformed or have skipped states, and return all outcomes.

    Rows are appended to ``quarantine_path``, partitioned by outcome. Payloads are stored unchanged
    so they can be inspected and reprocessed.
    """
    ledger_df = materialize(build_ledger_entries(snapshots))
    ledger_df.filter(is_quarantined()).write.mode("append").partitionBy(
        "outcome"
    ).parquet(quarantine_path)
    return ledger_df.select("snapshot_id", "outcome", "states_kept", "states_skipped")
