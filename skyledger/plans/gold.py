"""Gold jobs that build the airport, carrier and congestion tables from flights and bronze."""

from pyspark.sql import DataFrame

from skyledger.operators.gold import (
    airspace_congestion,
    carrier_performance,
    daily_airport_stats,
)
from skyledger.sources.bronze import scan_states
from skyledger.sources.tables import Table
from skyledger.sources.warehouse import Warehouse


def run_airport_stats(flights_table: str, target: Table) -> None:
    """Overwrite the airport table with daily statistics computed from ``flights_table``."""
    target.replace(daily_airport_stats(target.spark.table(flights_table)))


def run_carrier_stats(flights_table: str, target: Table) -> None:
    """Overwrite the carrier table with statistics computed from ``flights_table``."""
    target.replace(carrier_performance(target.spark.table(flights_table)))


def upsert_congestion(states: DataFrame, target: Table) -> None:
    """Upsert congestion cells computed from raw reports, preserving rows for archived dates."""
    target.upsert_changes(airspace_congestion(states))


def run_congestion(bronze: str, target: Table) -> None:
    """Refresh the congestion table from a full scan of bronze."""
    upsert_congestion(scan_states(target.spark, bronze), target)


def run_gold(
    flights_table: str,
    bronze: str,
    airport_stats: Table,
    carrier_stats: Table,
    congestion: Table,
) -> None:
    """Refresh all three gold tables."""
    run_airport_stats(flights_table, airport_stats)
    run_carrier_stats(flights_table, carrier_stats)
    run_congestion(bronze, congestion)


def run_warehouse_gold(bronze: str, warehouse: Warehouse) -> None:
    """Refresh a warehouse's gold tables from its flights table and bronze."""
    warehouse.flights.register()
    targets = warehouse.airport_stats, warehouse.carrier_stats, warehouse.congestion
    run_gold(warehouse.flights.name, bronze, *targets)
