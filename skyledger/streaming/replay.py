"""Replay historical data through a streaming job, for backfills and validation.

The data is split by arrival time and landed one step at a time. After each step the job resumes
from its checkpoint and processes all available input, which bounds its state size.
"""

import math
from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.functions.values import expand_struct_once
from skyledger.runtime import SHUFFLE_PARTITIONS, get_parallelism, setting
from skyledger.sources import files
from skyledger.streaming.control import await_record_counts
from skyledger.streaming.reports import (
    LIVE_COLUMNS,
    signal_end_of_input,
    ingested_seconds,
)

MIN_REPLAY_STEPS = 2

# Target rows per core in each replay step. A snapshot holds up to about 10,000 reports.
REPORTS_PER_CORE = 500_000
SNAPSHOTS_PER_CORE = 20_000

# One of the ``start_`` functions, with every argument except ``drain`` already bound.
StreamingJob = Callable[..., StreamingQuery | tuple[StreamingQuery, ...]]


def replay_snapshots(
    snapshots: DataFrame,
    landing: str,
    job: StreamingJob,
    deliveries: int = MIN_REPLAY_STEPS,
) -> dict[int, int]:
    """Replay snapshots in at least ``deliveries`` steps and return the record count per batch."""
    record_counts = {}
    arrival_ts = F.unix_seconds("fetched_at")
    for _ in land_in_batches(
        snapshots, arrival_ts, landing, deliveries, SNAPSHOTS_PER_CORE
    ):
        record_counts |= _drain(snapshots.sparkSession, job)
    return record_counts


def replay_reports(
    states: DataFrame,
    landing: str,
    job: StreamingJob,
    deliveries: int = MIN_REPLAY_STEPS,
) -> None:
    """Replay reports in at least ``deliveries`` steps, then flush the job's buffered state."""
    reports = states.select(*LIVE_COLUMNS)
    for is_last in land_in_batches(
        reports, ingested_seconds(), landing, deliveries, REPORTS_PER_CORE
    ):
        if is_last:
            signal_end_of_input(states.sparkSession, landing)
        _drain(states.sparkSession, job)


def land_in_batches(
    df: DataFrame, arrival_ts: Column, landing: str, at_least: int, rows_per_core: int
) -> Iterator[bool]:
    """Land rows by arrival time in roughly equal steps, yielding whether each step is the last."""
    spark = df.sparkSession
    num_steps = max(
        at_least, math.ceil(df.count() / (rows_per_core * get_parallelism(spark)))
    )
    probabilities = [step / num_steps for step in range(1, num_steps + 1)]
    upper_bounds = df.agg(
        F.percentile_approx(arrival_ts, probabilities, 100 * num_steps)
    ).first()[0] or [0]
    boundaries = F.lit(upper_bounds[:-1]).cast("array<bigint>")
    step_column = F.size(
        F.filter(boundaries, lambda boundary: boundary < F.col("arrival"))
    )

    # Streams ignore underscore-prefixed directories, and a move publishes each step atomically.
    staging = f"{landing}/_deliveries"
    with_arrival = df.select(
        "*", expand_struct_once(F.struct(arrival_ts.alias("arrival")))
    )
    with_arrival.withColumn("step", step_column).drop("arrival").write.partitionBy(
        "step"
    ).parquet(staging)
    for step in range(num_steps):
        if files.exists(spark, f"{staging}/step={step}"):
            files.move_dir(
                spark, f"{staging}/step={step}", f"{landing}/delivery-{step}"
            )
        yield step == num_steps - 1


def _drain(spark: SparkSession, job: StreamingJob) -> dict[int, int]:
    # A stream's shuffle partition count is fixed on its first run. Default to one per core.
    num_partitions = spark.conf.get(SHUFFLE_PARTITIONS, None) or get_parallelism(spark)
    with setting(spark, SHUFFLE_PARTITIONS, num_partitions):
        queries = job(drain=True)
    return (
        await_record_counts(*queries)
        if isinstance(queries, tuple)
        else await_record_counts(queries)
    )
