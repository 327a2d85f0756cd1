"""Nightly pipeline: validate bronze, then build flights, anomalies, gold tables and marts."""

import logging
import time
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from skyledger.functions.clock import as_utc
from skyledger.operators.quality import (
    MIN_DAILY_ROWS,
    DataCheckError,
    require_partition_volume,
)
from skyledger.plans.gold import run_warehouse_gold
from skyledger.plans.marts import register_marts, require_valid_marts
from skyledger.plans.silver import (
    read_validated_states,
    replace_anomalies,
    upsert_flights,
)
from skyledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

RETRIES = 2
RETRY_DELAY = timedelta(minutes=10)


def run_nightly(
    bronze: str,
    airports: DataFrame,
    warehouse: Warehouse,
    clock: datetime | None = None,
    min_rows: int = MIN_DAILY_ROWS,
    retries: int = RETRIES,
    retry_delay: timedelta = RETRY_DELAY,
) -> None:
    """Run the nightly pipeline, retrying up to ``retries`` times on failure.

    A failed stage stops downstream stages. All writes are idempotent, so a retry needs no cleanup
    and produces the same tables as an uninterrupted run, even after a crash mid-upsert. Data
    quality failures are raised immediately, since a retry would fail on the same data.
    """
    clock = as_utc(clock)
    for retries_left in range(retries, -1, -1):
        try:
            _run_nightly_stages(bronze, airports, warehouse, clock, min_rows)
            return
        except DataCheckError:
            raise
        except Exception:
            if not retries_left:
                raise
            log.exception(
                "the night of %s failed; trying again in %s", clock.date(), retry_delay
            )
            time.sleep(retry_delay.total_seconds())


def _run_nightly_stages(
    bronze: str,
    airports: DataFrame,
    warehouse: Warehouse,
    clock: datetime,
    min_rows: int,
) -> None:
    states = read_validated_states(warehouse.spark, bronze)
    row_count = require_partition_volume(states, clock.date(), min_rows)
    log.info("bronze holds %d reports for the day before %s", row_count, clock.date())
    upsert_flights(states, airports, warehouse.flights)
    replace_anomalies(states, warehouse.anomalies, clock)
    log.info("stored the silver tables")
    run_warehouse_gold(bronze, warehouse)
    log.info("stored the gold tables")
    register_marts(warehouse)
    require_valid_marts(warehouse)
    log.info("the marts are served and passed their tests")
