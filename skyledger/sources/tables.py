"""Partitioned Parquet catalog tables with overwrite and upsert support.

Every write is a dynamic partition overwrite: Spark stages the new files and swaps them in only
after all tasks have succeeded, so a failed job leaves the table unchanged and can be retried.
The swap itself is not atomic across partitions, so an upsert keeps a copy of the merged rows
until it completes (see ``staging``). Concurrent writers are not supported.
"""

import json
from collections.abc import Collection
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from skyledger.runtime import cached, create_local_df, materialize_to_parquet
from skyledger.sources import files, staging

# Partition values as strings, because a corrupt timestamp can yield a date outside Python's range.
Partition = tuple[str | None, ...]


class DuplicateKeyError(ValueError):
    """Raised when the source rows contain duplicate keys, making an upsert ambiguous."""


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, partition columns and upsert key."""

    schema: StructType
    partition_by: tuple[str, ...]
    key: tuple[str, ...] = ()


@dataclass(frozen=True)
class Table:
    """A table in the session's catalog, with its files at ``location``."""

    spark: SparkSession
    name: str
    location: str
    layout: TableSpec

    def register(self) -> None:
        """Register the table and any existing partitions, unless it is already in the catalog."""
        if self.spark.catalog.tableExists(self.name):
            self._require_own_entry()
            return
        files.make_dir(self.spark, self.location)
        self.spark.sql(
            f"CREATE TABLE {self.name} ({self.layout.schema.toDDL()}) USING parquet"
            " OPTIONS (partitionOverwriteMode 'dynamic')"
            f" PARTITIONED BY ({', '.join(self.layout.partition_by)})"
            f" LOCATION {sql_literal(files.qualify_path(self.spark, self.location))}"
        )
        if files.has_data(self.spark, self.location):
            self.spark.catalog.recoverPartitions(self.name)

    def read(self) -> DataFrame:
        """Read the table from the catalog, with columns in schema order."""
        self.register()
        return self.spark.table(self.name).select(*self.layout.schema.names)

    def recover(self) -> None:
        """Complete an upsert that was interrupted by a crash. Called before every write."""
        staging.recover_interrupted_swaps(self.spark, self.location, self._swap_in)

    def overwrite_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions that are present in ``df``."""
        self.recover()
        self._overwrite(df)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table, dropping partitions that are not present in ``df``."""
        self.recover()
        if self._is_empty():
            self._overwrite(df)
            return
        with cached(df) as df:
            stale_partitions = self._partitions_of(self.read()) - self._partitions_of(
                df
            )
            self._overwrite(df)
        self._clear(stale_partitions)

    def upsert(self, df: DataFrame, delete: DataFrame | None = None) -> None:
        """Update existing rows and insert new ones, using null-safe key matching.

        Only partitions with added or removed rows are rewritten. Only the keys listed in
        ``delete`` are deleted. The operation is idempotent.
        """
        self.recover()
        with cached(df) as df:
            source_partitions = self._partitions_of_unique(df)
            if self._is_empty():
                self._overwrite(df)
                return
            removed_keys_df = df.select(*self.layout.key)
            if delete is not None:
                removed_keys_df = removed_keys_df.union(
                    delete.select(*self.layout.key)
                ).distinct()
            is_partition_local = delete is None and set(
                self.layout.partition_by
            ) <= set(self.layout.key)
            matched_partitions = (
                {} if is_partition_local else self._partitions_losing(removed_keys_df)
            )
            if affected_partitions := source_partitions | set(matched_partitions):
                existing_df = (
                    self.read()
                    .filter(self._within(affected_partitions))
                    .alias("stored")
                )
                retained_df = existing_df.join(
                    removed_keys_df.alias("gone"), self._same_key(), "left_anti"
                )
                emptied_partitions = {
                    partition
                    for partition, is_empty in matched_partitions.items()
                    if is_empty
                } - source_partitions
                self._rewrite(
                    retained_df.unionByName(df.select(*retained_df.columns)),
                    emptied_partitions,
                )

    def upsert_changes(self, df: DataFrame) -> None:
        """Upsert only new or changed rows, for inputs that mostly match the existing data.

        Partitions without changes are not rewritten. Doubles are compared with a relative
        tolerance, to ignore floating-point differences caused by summation order.
        """
        self.recover()
        if self._is_empty():
            self.upsert(df)
            return
        with cached(df) as df:
            if source_partitions := self._partitions_of_unique(df):
                existing_df = (
                    self.read().filter(self._within(source_partitions)).alias("stored")
                )
                is_unchanged = reduce(and_, map(_is_unchanged, self.layout.schema))
                self.upsert(
                    materialize_to_parquet(
                        df.alias("new").join(existing_df, is_unchanged, "left_anti")
                    )
                )

    def _overwrite(self, df: DataFrame) -> None:
        self.register()
        table_columns = self.spark.table(self.name).columns
        with files.compact_writer(
            df.select(*table_columns), self.layout.partition_by
        ) as writer:
            writer.insertInto(self.name, overwrite=True)
        # A micro-batch writes through its own session, leaving this session's file listing stale.
        self.spark.catalog.refreshTable(self.name)

    def _rewrite(
        self, merged_df: DataFrame, emptied_partitions: Collection[Partition]
    ) -> None:
        datasets = {"merged": merged_df}
        if emptied_partitions:
            partition_ddl = ", ".join(
                f"{name} string" for name in self.layout.partition_by
            )
            datasets["emptied"] = create_local_df(
                self.spark, emptied_partitions, partition_ddl
            )
        staging.stage_and_swap(self.spark, self.location, datasets, self._swap_in)

    def _swap_in(self, staging_dir: str) -> None:
        escaped_dir = files.escape_glob(staging_dir)
        self._overwrite(
            self.spark.read.schema(self.layout.schema).parquet(f"{escaped_dir}/merged")
        )
        if files.exists(self.spark, f"{staging_dir}/emptied"):
            self._clear(self.spark.read.parquet(f"{escaped_dir}/emptied").collect())

    def _require_own_entry(self) -> None:
        """Validate that the catalog entry has this location and uses dynamic partition overwrite.

        In static mode, an overwrite would truncate the whole table.
        """
        describe_rows = self.spark.sql(
            f"DESCRIBE EXTENDED {self.name} AS JSON"
        ).collect()
        metadata = json.loads(describe_rows[0][0])
        locations = {
            files.qualify_path(self.spark, path)
            for path in (self.location, metadata["location"])
        }
        overwrite_mode = metadata.get("storage_properties", {}).get(
            "partitionOverwriteMode"
        )
        if len(locations) > 1 or overwrite_mode != "dynamic":
            raise ValueError(
                f"the catalog's {self.name} is not the table at {self.location}"
            )

    def _is_empty(self) -> bool:
        return not files.has_data(self.spark, self.location)

    def _same_key(self) -> Column:
        key_pairs = (
            (F.col(f"stored.{name}"), F.col(f"gone.{name}")) for name in self.layout.key
        )
        return reduce(and_, (left.eqNullSafe(right) for left, right in key_pairs))

    def _within(self, partitions: Collection[Partition]) -> Column:
        """Build a partition pruning predicate that filters each partition column independently."""
        predicates = []
        for name, values in zip(
            self.layout.partition_by, zip(*partitions), strict=True
        ):
            dtype = self.layout.schema[name].dataType
            in_values = F.col(name).isin(
                *(F.lit(value).cast(dtype) for value in set(values) - {None})
            )
            predicates.append(
                in_values | F.isnull(name) if None in values else in_values
            )
        return reduce(and_, predicates)

    def _partitions_of(self, df: DataFrame) -> set[Partition]:
        return set(self._per_partition(df, F.count("*")))

    def _partitions_of_unique(self, df: DataFrame) -> set[Partition]:
        """Return the partitions in ``df``, validating key uniqueness in the same pass."""
        key = self.layout.key
        partition_aggs = (
            F.min(name).alias(name)
            for name in self.layout.partition_by
            if name not in key
        )
        key_counts_df = df.groupBy(*key).agg(
            F.count("*").alias("copies"), *partition_aggs
        )
        duplicates_by_partition = self._per_partition(
            key_counts_df, F.count_if(F.col("copies") > 1)
        )
        if duplicate_count := sum(duplicates_by_partition.values()):
            raise DuplicateKeyError(
                f"{self.name}: {duplicate_count} values of {key} are repeated"
            )
        return set(duplicates_by_partition)

    def _partitions_losing(self, removed_keys_df: DataFrame) -> dict[Partition, bool]:
        """Map each partition containing any of the keys to whether removing them would empty it."""
        flagged_keys_df = removed_keys_df.withColumn("_gone", F.lit(True)).alias("gone")
        joined_df = (
            self.read().alias("stored").join(flagged_keys_df, self._same_key(), "left")
        )
        counts = self._per_partition(
            joined_df.select("stored.*", "_gone"),
            F.struct(F.count("_gone"), F.count("*")),
        )
        return {
            partition: matched == total
            for partition, (matched, total) in counts.items()
            if matched
        }

    def _per_partition(self, df: DataFrame, agg_expr: Column) -> dict:
        """Aggregate ``df`` by table partition and collect the results to the driver."""
        partition_strings = (
            F.col(name).cast("string") for name in self.layout.partition_by
        )
        aggregated_df = df.groupBy(*self.layout.partition_by).agg(
            agg_expr.alias("_value")
        )
        return {
            row[:-1]: row[-1]
            for row in aggregated_df.select(*partition_strings, "_value").collect()
        }

    def _clear(self, partitions: Collection[Partition]) -> None:
        """Truncate and drop partitions, since a dynamic overwrite skips those with no input rows."""
        partition_columns = self.layout.partition_by
        null_literals = ", ".join(
            "NULL" for name in self.layout.schema.names if name not in partition_columns
        )
        for partition in partitions:
            spec = ", ".join(
                f"{name} = {sql_literal(value)}"
                for name, value in zip(partition_columns, partition, strict=True)
            )
            self.spark.sql(
                f"INSERT OVERWRITE {self.name} PARTITION ({spec}) SELECT {null_literals} WHERE false"
            )
            self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS PARTITION ({spec})")


def _is_unchanged(field: StructField) -> Column:
    existing = F.col(f"stored.{field.name}")
    new = F.col(f"new.{field.name}")
    if field.dataType != DoubleType():
        return existing.eqNullSafe(new)
    return existing.eqNullSafe(new) | (F.abs(F.try_divide(existing, new) - 1) < 1e-12)


def sql_literal(value: object) -> str:
    """Format a value as an escaped SQL literal, for clauses that do not support parameters."""
    if value is None:
        return "NULL"
    escaped = str(value).replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
