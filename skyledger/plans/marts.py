"""Register the marts as views and run data quality tests against them."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.anomalies import SEVERITIES
from skyledger.operators.marts import AIRPORT_DAILY_VIEW, ANOMALY_SUMMARY_VIEW
from skyledger.operators.quality import (
    AcceptedValues,
    DataTest,
    NotNull,
    Unique,
    require_tests_passed,
    run_data_tests,
)
from skyledger.sources.tables import Table
from skyledger.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Mart:
    """A view over a single source table, with its data quality tests."""

    name: str
    definition: str
    tests: tuple[DataTest, ...]

    def register(self, warehouse: Warehouse, source: Table) -> None:
        """Create or replace the view in the warehouse's database."""
        source.register()
        query = self.definition.format(source=source.name)
        warehouse.spark.sql(
            f"CREATE OR REPLACE VIEW {warehouse.name_of(self.name)} AS {query}"
        )

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Return the view as a DataFrame."""
        return warehouse.spark.table(warehouse.name_of(self.name))


AIRPORT_MART = Mart(
    "fct_airport_daily",
    AIRPORT_DAILY_VIEW,
    (
        NotNull("flight_date"),
        NotNull("airport_icao"),
        Unique(("airport_icao", "flight_date")),
    ),
)

ANOMALY_MART = Mart(
    "fct_anomaly_summary",
    ANOMALY_SUMMARY_VIEW,
    (
        NotNull("detection_date"),
        NotNull("anomaly_type"),
        AcceptedValues("anomaly_severity", SEVERITIES),
    ),
)


def register_marts(warehouse: Warehouse) -> None:
    """Register both marts as SQL views."""
    AIRPORT_MART.register(warehouse, warehouse.airport_stats)
    ANOMALY_MART.register(warehouse, warehouse.anomalies)


def check_marts(warehouse: Warehouse) -> DataFrame:
    """Run all mart tests without stopping on failure, and return one row per test."""
    test_results = (
        run_data_tests(mart.read(warehouse), mart.tests).select(
            F.lit(mart.name).alias("mart_name"), "*"
        )
        for mart in (AIRPORT_MART, ANOMALY_MART)
    )
    return reduce(DataFrame.unionByName, test_results).drop("failing_rows")


def require_valid_marts(warehouse: Warehouse) -> None:
    """Raise an error if any mart test fails."""
    require_tests_passed(check_marts(warehouse))
