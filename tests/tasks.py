"""Helpers for measuring task skew and shuffle volume."""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from skyledger.runtime import setting


def measure_max_task_shuffle_records(
    operator: Callable[[DataFrame], DataFrame], df: DataFrame
) -> int:
    """Run an operator and return the maximum number of shuffle records read by a single task."""
    sc = df.sparkSession.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    # Prevent AQE from coalescing partitions just because the test data is small.
    with setting(
        df.sparkSession, "spark.sql.adaptive.coalescePartitions.enabled", False
    ):
        operator(df).write.format("noop").mode("overwrite").save()
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    max_records = 0
    for job_id in tracker.getJobIdsForGroup(job_group):
        for stage_id in tracker.getJobInfo(job_id).stageIds:
            tasks = store.taskList(stage_id, 0, 1000)
            for task in map(tasks.apply, range(tasks.size())):
                if task.taskMetrics().isDefined():
                    max_records = max(
                        max_records,
                        task.taskMetrics().get().shuffleReadMetrics().recordsRead(),
                    )
    return max_records


def measure_shuffle_write_bytes(
    spark: SparkSession, action: Callable[[], object]
) -> int:
    """Run an action and return the total shuffle bytes written across its stages."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    action()
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    return sum(
        store.lastStageAttempt(stage_id).shuffleWriteBytes() for stage_id in stage_ids
    )
