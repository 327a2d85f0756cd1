"""The bronze layer: raw position reports in Parquet, partitioned by ingest date and hour."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.runtime import broadcast_if_small
from skyledger.sources import files

BRONZE_PARTITION_COLUMNS = ("ingest_date", "ingest_hour")

# A streaming file sink logs its committed files here, and readers ignore any unlisted files.
_STREAM_METADATA_DIR = "_spark_metadata"


def scan_states(
    spark: SparkSession, bronze_path: str, ingest_date: date | None = None
) -> DataFrame:
    """Read all of bronze, or one ingest date, avoiding a full file listing where possible."""
    reader = spark.read.schema(schemas.BRONZE_SCHEMA)
    if ingest_date is None:
        return reader.parquet(bronze_path)
    date_path = f"{bronze_path}/ingest_date={ingest_date}"
    if files.exists(spark, date_path) and not _is_streaming_sink(spark, bronze_path):
        states_df = reader.option("basePath", bronze_path).parquet(date_path)
    else:
        states_df = reader.parquet(bronze_path)
    return states_df.filter(F.col("ingest_date") == ingest_date)


def append_states(states_df: DataFrame, bronze_path: str) -> None:
    """Append reports to bronze without deduplicating or modifying existing rows."""
    _require_batch_dir(states_df.sparkSession, bronze_path)
    with files.compact_writer(
        states_df.select(*schemas.BRONZE_SCHEMA.names), BRONZE_PARTITION_COLUMNS
    ) as writer:
        writer.partitionBy(*BRONZE_PARTITION_COLUMNS).parquet(
            bronze_path, mode="append"
        )


def compact_states(
    spark: SparkSession,
    source: str | Sequence[str],
    target: str,
    ingest_date: date | None = None,
) -> None:
    """Compact one or more bronze directories into ``target``, optionally for one ingest date.

    Afterwards the target, or that date within it, contains exactly the source rows. Each partition
    is overwritten, and partitions no longer in the sources are emptied. The operation is not
    atomic: a failed run may have replaced some partitions, and rerunning it completes the copy.
    """
    sources = [source] if isinstance(source, str) else source
    for folder in sources:
        parent, child = sorted(
            f"{files.qualify_path(spark, path)}/" for path in (folder, target)
        )
        if child.startswith(parent):
            raise ValueError(
                f"cannot publish {folder} to {target}: one contains the other"
            )
    _require_batch_dir(spark, target)
    scans = [scan_states(spark, path, ingest_date) for path in sources]
    files.compact_partitions(scans, target, BRONZE_PARTITION_COLUMNS)

    states_df = reduce(DataFrame.unionByName, scans)
    target_partitions_df = (
        scan_states(spark, target, ingest_date)
        .select(*BRONZE_PARTITION_COLUMNS)
        .distinct()
    )
    empty_df = states_df.drop(*BRONZE_PARTITION_COLUMNS).limit(0)
    for stale_partition in target_partitions_df.subtract(
        states_df.select(*BRONZE_PARTITION_COLUMNS).distinct()
    ).collect():
        empty_df.write.parquet(
            files.get_partition_path(target, stale_partition.asDict()), mode="overwrite"
        )


def get_partition_stats(spark: SparkSession, bronze_path: str) -> DataFrame:
    """Return the row count, distinct row count and data file count of each bronze partition.

    Full-row comparison is limited to rows whose hash occurs more than once.
    """
    states_df = scan_states(spark, bronze_path)
    counts_df = states_df.groupBy(*BRONZE_PARTITION_COLUMNS).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("_metadata.file_name").alias("file_count"),
    )
    hashed_df = states_df.withColumn("hash", F.xxhash64(*states_df.columns))
    duplicate_hashes_df = (
        hashed_df.groupBy("hash").count().filter(F.col("count") > 1).select("hash")
    )
    duplicate_counts_df = (
        hashed_df.join(broadcast_if_small(duplicate_hashes_df), "hash", "left_semi")
        .groupBy(*hashed_df.columns)
        .count()
        .groupBy(*BRONZE_PARTITION_COLUMNS)
        .agg(F.sum(F.col("count") - 1).alias("repeats"))
    )
    distinct_count = (F.col("row_count") - F.coalesce("repeats", F.lit(0))).alias(
        "distinct_rows"
    )
    return (
        counts_df.dropna(subset=BRONZE_PARTITION_COLUMNS)
        .join(duplicate_counts_df, list(BRONZE_PARTITION_COLUMNS), "left")
        .select(*BRONZE_PARTITION_COLUMNS, "row_count", distinct_count, "file_count")
    )


def _is_streaming_sink(spark: SparkSession, folder: str) -> bool:
    return files.exists(spark, f"{folder}/{_STREAM_METADATA_DIR}")


def _require_batch_dir(spark: SparkSession, folder: str) -> None:
    if _is_streaming_sink(spark, folder):
        raise ValueError(
            f"{folder} belongs to a stream; readers would not see a batch write"
        )
