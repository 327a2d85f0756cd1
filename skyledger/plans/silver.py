"""Silver-layer jobs that build the flights and anomaly tables from bronze."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.anomalies import detect_anomalies, add_detection_time
from skyledger.operators.flights import GAP_SECONDS, build_flights, diff_flights
from skyledger.operators.quality import require_schema
from skyledger.runtime import broadcast_if_small, materialize
from skyledger.sources.bronze import scan_states
from skyledger.sources.footers import read_file_schemas
from skyledger.sources.tables import Table


def require_bronze_schema(spark: SparkSession, bronze_path: str) -> None:
    """Validate each file against the bronze schema; on a mismatch, raise with the file path."""
    for file_path, file_schema in read_file_schemas(spark, bronze_path).items():
        require_schema(file_schema, where=file_path)


def read_validated_states(spark: SparkSession, bronze_path: str) -> DataFrame:
    """Read bronze states, raising if any file does not match the bronze schema."""
    require_bronze_schema(spark, bronze_path)
    return scan_states(spark, bronze_path)


def upsert_flights(
    states: DataFrame,
    airports: DataFrame,
    target: Table,
    gap_seconds: int = GAP_SECONDS,
) -> None:
    """Rebuild flights from raw reports and upsert them by flight ID.

    Stored flights that are missing from the rebuild are not deleted, including IDs made obsolete
    by late-arriving reports. Use ``refresh_flights`` to remove those.
    """
    target.upsert_changes(build_flights(states, airports, gap_seconds))


def run_flights(
    bronze_path: str, airports: DataFrame, target: Table, gap_seconds: int = GAP_SECONDS
) -> None:
    """Validate the bronze schema and upsert flights built from all bronze data."""
    upsert_flights(
        read_validated_states(target.spark, bronze_path), airports, target, gap_seconds
    )


def replace_anomalies(
    states: DataFrame, target: Table, run_time: datetime | None = None
) -> None:
    """Overwrite the anomaly table with alerts from all five rules, stamped with ``run_time``."""
    target.replace(add_detection_time(detect_anomalies(states), run_time))


def run_anomalies(
    bronze_path: str, target: Table, run_time: datetime | None = None
) -> None:
    """Validate the bronze schema and rebuild the anomaly table from all bronze data."""
    replace_anomalies(
        read_validated_states(target.spark, bronze_path), target, run_time
    )


def refresh_flights(
    states: DataFrame, new_states: DataFrame, airports: DataFrame, target: Table
) -> DataFrame:
    """Incrementally rebuild flights for the aircraft in ``new_states`` and return the changes.

    A late-arriving report can renumber all of an aircraft's later flights, so each affected
    aircraft is rebuilt from its full history in ``states`` and its obsolete flight IDs are deleted.
    """
    target.recover()
    aircraft = broadcast_if_small(new_states.select("icao24").distinct())
    rebuilt = materialize(
        build_flights(states.join(aircraft, "icao24", "left_semi"), airports)
    )
    existing = target.read().join(aircraft, "icao24", "left_semi")
    changes = materialize(diff_flights(existing, rebuilt))
    # Skip unchanged rows to avoid rewriting most historical partitions.
    version_counts = existing.unionByName(rebuilt).groupBy(*rebuilt.columns).count()
    changed_ids = materialize(
        version_counts.filter(F.col("count") == 1).select("flight_id")
    )
    target.upsert(
        rebuilt.join(changed_ids, "flight_id", "left_semi"), delete=changed_ids
    )
    return changes
