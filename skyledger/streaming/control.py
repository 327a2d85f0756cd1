"""Helpers for starting streams, tracking progress, and persisting state between micro-batches."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import (
    DataStreamWriter,
    StreamingQuery,
    StreamingQueryListener,
)
from pyspark.sql.streaming.listener import QueryProgressEvent, StreamingQueryProgress
from pyspark.sql.types import StructType

from skyledger.runtime import ADAPTIVE_EXECUTION, cached, get_parallelism, setting

log = logging.getLogger(__name__)

TRIGGER_SECONDS = 60

# Input size limit per core for each micro-batch of a stream without a watermark.
BATCH_BYTES_PER_CORE = 128 << 20

_INTAKE = "intake"


def get_rate_limit_options(spark: SparkSession) -> dict[str, int]:
    """Return reader options that split a backlog into micro-batches, oldest files first."""
    return {"maxBytesPerTrigger": BATCH_BYTES_PER_CORE * get_parallelism(spark)}


def build_stream_writer(
    stream: DataFrame, checkpoint: str, drain: bool
) -> DataStreamWriter:
    """Build a checkpointed writer with a one-minute trigger, or ``availableNow`` if ``drain``."""
    trigger = (
        {"availableNow": True}
        if drain
        else {"processingTime": f"{TRIGGER_SECONDS} seconds"}
    )
    return stream.writeStream.option("checkpointLocation", checkpoint).trigger(
        **trigger
    )


def for_each_batch(
    stream_writer: DataStreamWriter, process_batch: Callable[[DataFrame, int], None]
) -> StreamingQuery:
    """Start a ``foreachBatch`` query that caches each micro-batch to avoid recomputing it.

    After a crash Spark retries the last batch with the same id, so ``process_batch`` must be
    idempotent.
    """

    def process_cached_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Stateful streams disable AQE. Re-enabling it is safe: the streaming plan is already fixed.
        with setting(batch_df.sparkSession, ADAPTIVE_EXECUTION, True), cached(
            batch_df
        ) as cached_df:
            process_batch(cached_df, batch_id)

    return stream_writer.foreachBatch(process_cached_batch).start()


def observe_record_counts(
    stream: DataFrame, records_per_row: Column | None = None, **conditions: Column
) -> DataFrame:
    """Add the record count to each micro-batch's observed metrics, without an extra pass.

    Each entry in ``conditions`` adds a metric of the same name that counts the matching rows.
    """
    record_count = F.sum(
        F.lit(1) if records_per_row is None else records_per_row.cast("long")
    )
    conditional_counts = (
        F.count_if(condition).alias(name) for name, condition in conditions.items()
    )
    return stream.observe(
        _INTAKE,
        F.coalesce(record_count, F.lit(0)).alias("records"),
        *conditional_counts,
    )


class _BatchMetricsLogger(StreamingQueryListener):
    """Logs and collects the per-batch ``observe_record_counts`` metrics of one query run."""

    def __init__(self, query: StreamingQuery):
        self.run_id = str(query.runId)
        self.counts: dict[int, dict[str, int]] = {}

    def note(self, progress: StreamingQueryProgress) -> None:
        # An idle trigger also reports progress, but runs no batch.
        is_executed_batch = (
            str(progress.runId) == self.run_id and "addBatch" in progress.durationMs
        )
        if is_executed_batch and progress.batchId not in self.counts:
            metrics = progress.observedMetrics.get(_INTAKE)
            self.counts[progress.batchId] = (
                metrics.asDict() if metrics else {"records": 0}
            )
            log.info("batch %d: %s", progress.batchId, self.counts[progress.batchId])

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        self.note(event.progress)

    def onQueryStarted(self, event: object) -> None:
        pass

    def onQueryTerminated(self, event: object) -> None:
        pass


def await_batch_metrics(
    query: StreamingQuery, *other_queries: StreamingQuery
) -> dict[int, dict[str, int]]:
    """Wait for all queries to terminate; log and return the per-batch metrics of ``query``.

    If any query fails, the others are stopped.
    """
    listener = _BatchMetricsLogger(query)
    query_manager = SparkSession.active().streams
    active_queries = [query, *other_queries]
    query_manager.addListener(listener)
    try:
        while active_queries:
            active_queries = [q for q in active_queries if not q.awaitTermination(1)]
        # Include batches that finished before the listener was added, or whose events are pending.
        for progress in query.recentProgress:
            listener.note(progress)
    finally:
        query_manager.removeListener(listener)
        for q in (query, *other_queries):
            q.stop()
    return listener.counts


def await_record_counts(
    query: StreamingQuery, *other_queries: StreamingQuery
) -> dict[int, int]:
    """Like ``await_batch_metrics``, but return only the record count of each batch."""
    return {
        batch_id: metrics["records"]
        for batch_id, metrics in await_batch_metrics(query, *other_queries).items()
    }


@dataclass(frozen=True)
class BatchStateStore:
    """State persisted between micro-batches, stored under the query's checkpoint directory.

    Writes alternate between two directories, so a retried batch reads the same input state. Every
    batch must write its state, even if it is unchanged.
    """

    checkpoint: str
    schema: StructType

    def read(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Read the state written by the batch before ``batch_id``."""
        paths = [self._folder(batch_id - 1)] if batch_id else []
        return spark.read.schema(self.schema).parquet(*paths)

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write the state for the batch after ``batch_id`` to read."""
        df.select(*self.schema.names).write.mode("overwrite").parquet(
            self._folder(batch_id)
        )

    def _folder(self, batch_id: int) -> str:
        return f"{self.checkpoint}/handover/{batch_id % 2}"
