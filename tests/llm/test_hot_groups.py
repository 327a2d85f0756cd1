"""Data skew tests: a source, key or duplicate group with half the rows must not overload a task."""

from contextlib import ExitStack

import pytest
from pyspark.sql import functions as F

from skyledger.llm import warc
from skyledger.llm.jaccard import near_duplicate_groups
from skyledger.llm.mixing import mix_sources
from skyledger.llm.queries import build_rotating_mix_config
from skyledger.llm.sharding import assign_shards
from skyledger.runtime import SHUFFLE_PARTITIONS, new_temp_path, setting
from tests.tasks import measure_max_task_shuffle_records

NUM_ROWS = 24_000

# Make Spark plan this small input as it would a large table.
LARGE_SCALE_CONF = {
    SHUFFLE_PARTITIONS: 12,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
}


def mix(docs):
    return mix_sources(docs, build_rotating_mix_config(docs))


def shard_by_source(docs):
    """Shard by source using far fewer sort ranges than rows, as on a large table."""
    return assign_shards(docs, 2, key_column="source", sort_ranges=NUM_ROWS // 100)


def archive(docs):
    archive_dir = new_temp_path(docs.sparkSession, "archive")
    index = warc.write_archive(
        docs, archive_dir, "doc_id", "source", "text", min_revisit_bytes=0
    )
    return warc.read_pages(index, index)


@pytest.mark.parametrize(
    "operator", [mix, shard_by_source, archive, near_duplicate_groups]
)
def test_each_task_reads_under_one_third_of_skewed_input(spark, operator):
    skewed_key = F.when(F.col("id") % 2 == 0, "hot").otherwise(
        F.col("id").cast("string")
    )
    docs = spark.range(NUM_ROWS, numPartitions=8).select("id", skewed_key, skewed_key)
    with ExitStack() as stack:
        for key, value in LARGE_SCALE_CONF.items():
            stack.enter_context(setting(spark, key, value))
        assert (
            0
            < measure_max_task_shuffle_records(
                operator, docs.toDF("doc_id", "source", "text")
            )
            < NUM_ROWS / 3
        )
