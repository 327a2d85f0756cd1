"""Durable staging of merged partitions until they have been swapped into the target table.

Spark swaps a partition by deleting the old one and moving the new one in. A crash in between would
lose existing rows that no job can rebuild. The staged copy lets the next writer finish the swap.
"""

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from skyledger.runtime import get_hadoop_fs_and_path
from skyledger.sources import files

# Table readers ignore names that start with an underscore.
_STAGING_PREFIX = "_staged-"
_COMPLETE, _SWAPPED = "complete", "swapped"


def stage_and_swap(
    spark: SparkSession,
    table_path: str,
    datasets: Mapping[str, DataFrame],
    swap: Callable[[str], None],
) -> None:
    """Write ``datasets`` to a new staging directory, call ``swap`` on it, and then delete it."""
    staging_dir = f"{table_path}/{_STAGING_PREFIX}{uuid.uuid4().hex}"
    for name, df in datasets.items():
        df.write.parquet(f"{staging_dir}/{name}")
    files.make_dir(spark, f"{staging_dir}/{_COMPLETE}")
    swap(staging_dir)
    # Delete the marker first, so that a partially deleted copy is never treated as complete.
    for location in (f"{staging_dir}/{_COMPLETE}", staging_dir):
        fs, path = get_hadoop_fs_and_path(spark, location)
        fs.delete(path, True)


def recover_interrupted_swaps(
    spark: SparkSession, table_path: str, swap: Callable[[str], None]
) -> None:
    """Retry interrupted swaps. Their staging directories are marked as swapped, but not deleted."""
    for staging_dir in files.glob_paths(
        spark, f"{files.escape_glob(table_path)}/{_STAGING_PREFIX}*"
    ):
        swapped_marker = f"{staging_dir}/{_SWAPPED}"
        if files.exists(spark, f"{staging_dir}/{_COMPLETE}") and not files.exists(
            spark, swapped_marker
        ):
            swap(staging_dir)
            files.make_dir(spark, swapped_marker)
