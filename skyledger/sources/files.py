"""File system and partitioned write helpers for any Hadoop-compatible storage."""

import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date
from functools import reduce
from itertools import batched
from operator import itemgetter

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from skyledger.runtime import (
    ADAPTIVE_EXECUTION,
    get_parallelism,
    get_hadoop_fs_and_path,
    setting,
)

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Below this on-disk size, shuffling a partition is cheaper than planning a dedicated scan for it.
_DEDICATED_SCAN_MIN_BYTES = 1 << 20
_TARGET_FILE_BYTES = 32 << 20
_SCANS_PER_CORE = 4


@contextmanager
def compact_writer(
    rows: DataFrame, partition_by: Sequence[str]
) -> Iterator[DataFrameWriter]:
    """Yield a rebalanced writer that writes one file per small partition and splits large ones.

    Opening a small file costs more than writing it, so even small inputs are spread over all cores.
    """
    spark = rows.sparkSession
    with (
        setting(spark, ADAPTIVE_EXECUTION, True),
        setting(spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k"),
    ):
        yield rows.hint("rebalance", *partition_by).write


def overwrite_partitions(
    rows: DataFrame, folder: str, partition_by: Sequence[str]
) -> None:
    """Overwrite only the partitions of a Parquet directory that are present in ``rows``."""
    with compact_writer(rows, partition_by) as writer:
        _overwrite(writer, folder, partition_by)


def compact_partitions(
    scans: Sequence[DataFrame], folder: str, partition_by: Sequence[str]
) -> None:
    """Like ``overwrite_partitions``, for file scans that already have the target's partitioning.

    Only small partitions are shuffled. Large ones are coalesced without a shuffle, which never
    increases their file count, and are overwritten in batches.
    """
    spark = scans[0].sparkSession
    source_df = reduce(DataFrame.unionByName, scans)
    partition_key = F.struct(*partition_by).cast("string")
    file_metadata_dfs = (
        scan.select(
            partition_key.alias("name"), "_metadata.file_path", "_metadata.file_size"
        )
        for scan in scans
    )
    total_bytes = F.sum("file_size")
    in_partition_dir = F.col("file_path").contains(f"/{partition_by[-1]}=")
    partition_stats = (
        reduce(DataFrame.union, (df.distinct() for df in file_metadata_dfs))
        .groupBy("name")
        .agg(
            total_bytes.alias("size"),
            F.least(F.count("*"), F.ceil(total_bytes / _TARGET_FILE_BYTES)).alias(
                "files"
            ),
            F.every(in_partition_dir).alias("in_folders"),
        )
        .collect()
    )
    # Files outside partition directories cannot be pruned, so every scan would reread them.
    can_prune = all(part.in_folders for part in partition_stats)
    large_partitions = [
        part
        for part in partition_stats
        if can_prune and part.size >= _DEDICATED_SCAN_MIN_BYTES
    ]
    is_large = partition_key.isin([part.name for part in large_partitions])
    overwrite_partitions(source_df.filter(~is_large), folder, partition_by)
    with (
        # Otherwise Spark runs all single-partition scans in one task and recompiles code for each.
        setting(spark, "spark.sql.unionOutputPartitioning", False),
        setting(spark, "spark.sql.codegen.useIdInClassName", False),
    ):
        for batch in batched(
            sorted(large_partitions, key=itemgetter("size")),
            _SCANS_PER_CORE * get_parallelism(spark),
        ):
            coalesced_dfs = (
                source_df.filter(partition_key == part.name).coalesce(part.files)
                for part in batch
            )
            _overwrite(
                reduce(DataFrame.union, coalesced_dfs).write, folder, partition_by
            )


def _overwrite(
    writer: DataFrameWriter, folder: str, partition_by: Sequence[str]
) -> None:
    dynamic_writer = writer.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    )
    dynamic_writer.partitionBy(*partition_by).parquet(folder)


def get_partition_path(
    table_path: str, partition_spec: Mapping[str, date | int | None]
) -> str:
    """Return the Hive-style directory path of a partition."""
    path_values = (
        _NULL_PARTITION if value is None else value for value in partition_spec.values()
    )
    return "/".join([table_path, *map("{}={}".format, partition_spec, path_values)])


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists."""
    fs, path = get_hadoop_fs_and_path(spark, location)
    return fs.exists(path)


def has_data(spark: SparkSession, location: str) -> bool:
    """Return whether a location is non-empty, ignoring hidden files such as markers and logs."""
    fs, path = get_hadoop_fs_and_path(spark, location)
    return fs.exists(path) and any(
        not child.getPath().getName().startswith(("_", "."))
        for child in fs.listStatus(path)
    )


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, path = get_hadoop_fs_and_path(spark, pattern)
    return [match.getPath().toString() for match in fs.globStatus(path) or ()]


def escape_glob(location: str) -> str:
    """Escape glob metacharacters so that a path matches literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", location)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including its scheme, so equivalent paths compare equal."""
    fs, path = get_hadoop_fs_and_path(spark, location)
    return fs.makeQualified(path).toString()


def make_dir(spark: SparkSession, location: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, path = get_hadoop_fs_and_path(spark, location)
    fs.mkdirs(path)


def move_dir(spark: SparkSession, source: str, target: str) -> None:
    """Move a directory, raising ``FileExistsError`` if the target already exists."""
    fs, source_path = get_hadoop_fs_and_path(spark, source)
    _, target_path = get_hadoop_fs_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")
