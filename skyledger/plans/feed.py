"""End-to-end pipeline from landed feed responses to validated marts."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from skyledger.operators.quality import MIN_DAILY_ROWS
from skyledger.plans.nightly import RETRIES, run_nightly
from skyledger.plans.silver import require_bronze_schema
from skyledger.sources.bronze import compact_states
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming.control import await_record_counts
from skyledger.streaming.ingest import start_ingest


def run_feed_to_marts(
    landing: str,
    bronze: str,
    checkpoint: str,
    published_path: str,
    airports: DataFrame,
    warehouse: Warehouse,
    history: Sequence[str] = (),
    clock: datetime | None = None,
    min_rows: int = MIN_DAILY_ROWS,
    retries: int = RETRIES,
    raw: bool = False,
) -> None:
    """Ingest new responses, publish a compacted copy of bronze, and run the nightly pipeline on it.

    The streaming sink owns the ``bronze`` directory. ``history`` lists directories of reports that
    predate the stream, which are included in the published copy. A failed stage stops downstream
    stages, and rerunning with no new input leaves all rows unchanged.
    """
    spark = warehouse.spark
    sources = [*history, bronze]
    await_record_counts(
        start_ingest(spark, landing, bronze, checkpoint, drain=True, raw=raw)
    )
    # Compaction always writes the expected schema, so check the sources for schema drift first.
    for source in sources:
        require_bronze_schema(spark, source)
    compact_states(spark, sources, published_path)
    run_nightly(published_path, airports, warehouse, clock, min_rows, retries)
