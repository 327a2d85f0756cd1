"""Row counts and reconciliation totals for warehouse tables and views."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.sources.warehouse import Warehouse

# The measure column summed to reconcile each table against its upstream source.
MEASURES = {
    "silver_flights": "state_count",
    "daily_airport_stats": "total_movements",
    "fct_airport_daily": "total_movements",
    "carrier_performance": "num_flights",
    "airspace_congestion": "aircraft_count",
    "fct_anomaly_summary": "occurrence_count",
}


def compute_totals_by_date(
    warehouse: Warehouse, **extra_tables: DataFrame
) -> DataFrame:
    """Compute daily row counts and measure sums for all tables and views, plus ``extra_tables``."""

    def select_date_and_measure(name: str, df: DataFrame) -> DataFrame:
        (date_col,) = (
            field.name for field in df.schema if field.dataType == schemas.DATE
        )
        measure = F.col(MEASURES[name]) if name in MEASURES else F.lit(None)
        return df.select(F.lit(name), date_col, measure.cast("long"))

    names = warehouse.table_names()
    tables = {
        name: warehouse.spark.table(warehouse.name_of(name)) for name in names
    } | extra_tables
    return (
        reduce(DataFrame.union, map(select_date_and_measure, tables, tables.values()))
        .toDF("table_name", "table_date", "measure")
        .groupBy("table_name", "table_date")
        .agg(F.count("*").alias("row_count"), F.sum("measure").alias("measure_sum"))
    )


def count_rows_by_date(warehouse: Warehouse) -> DataFrame:
    """Count the rows of each warehouse table and view, grouped by its single date column."""
    return compute_totals_by_date(warehouse).drop("measure_sum")
