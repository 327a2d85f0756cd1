"""Silver and gold table definitions and their storage locations."""

import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

from skyledger import schemas
from skyledger.runtime import new_temp_path
from skyledger.sources import files
from skyledger.sources.tables import TableSpec, Table, sql_literal

FLIGHTS_SPEC = TableSpec(schemas.FLIGHT_SCHEMA, ("flight_date",), key=("flight_id",))
ANOMALIES_SPEC = TableSpec(schemas.ANOMALY_SCHEMA, ("detection_date",))
AIRPORT_STATS_SPEC = TableSpec(schemas.AIRPORT_DAY_SCHEMA, ("flight_date",))
CARRIER_STATS_SPEC = TableSpec(schemas.CARRIER_DAY_SCHEMA, ("flight_date",))
CONGESTION_SPEC = TableSpec(
    schemas.CONGESTION_CELL_SCHEMA,
    ("hour_date",),
    key=("hour_date", "ingest_hour", "grid_lat", "grid_lon"),
)
CELL_SKETCHES_SPEC = TableSpec(schemas.CELL_SKETCH_SCHEMA, ("event_date",))


@dataclass(frozen=True)
class Warehouse:
    """A catalog database whose tables are stored under one root directory."""

    spark: SparkSession
    database: str
    folder: str

    @classmethod
    def open(cls, spark: SparkSession, database: str, folder: str) -> "Warehouse":
        """Open a warehouse, creating its database if it does not exist."""
        folder = files.qualify_path(spark, folder)
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {sql_literal(folder)}"
        )
        return cls(spark, database, folder)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty scratch warehouse under the session's checkpoint directory."""
        database = f"skyledger_{uuid.uuid4().hex[:12]}"
        return cls.open(spark, database, new_temp_path(spark, "warehouse"))

    def name_of(self, name: str) -> str:
        """Return the database-qualified name of a table or view."""
        return f"{self.database}.{name}"

    def table_names(self) -> list[str]:
        """List the tables and views in this warehouse, excluding temporary views."""
        tables = self.spark.sql(f"SHOW TABLES IN {self.database}").collect()
        return [row.tableName for row in tables if not row.isTemporary]

    def table(self, name: str, spec: TableSpec) -> Table:
        """Return a handle to a table in this warehouse, whether or not it exists yet."""
        return Table(self.spark, self.name_of(name), f"{self.folder}/{name}", spec)

    def link(self, name: str, location: str) -> str:
        """Register existing Parquet data as an external table and return its qualified name."""
        catalog = self.spark.catalog
        qualified_name = self.name_of(name)
        catalog.createTable(
            qualified_name, files.qualify_path(self.spark, location), "parquet"
        )
        if files.glob_paths(self.spark, f"{location}/*=*"):
            catalog.recoverPartitions(qualified_name)
        return qualified_name

    @property
    def flights(self) -> Table:
        """One row per reconstructed flight."""
        return self.table("silver_flights", FLIGHTS_SPEC)

    @property
    def anomalies(self) -> Table:
        """One row per position report and triggered anomaly rule."""
        return self.table("silver_anomalies", ANOMALIES_SPEC)

    @property
    def airport_stats(self) -> Table:
        """One row per day and airport."""
        return self.table("daily_airport_stats", AIRPORT_STATS_SPEC)

    @property
    def carrier_stats(self) -> Table:
        """One row per day, carrier and country."""
        return self.table("carrier_performance", CARRIER_STATS_SPEC)

    @property
    def congestion(self) -> Table:
        """One row per day, hour and one-degree grid cell."""
        return self.table("airspace_congestion", CONGESTION_SPEC)

    @property
    def cell_sketches(self) -> Table:
        """One mergeable sketch of distinct aircraft per day and one-degree grid cell."""
        return self.table("cell_aircraft_sketches", CELL_SKETCHES_SPEC)
