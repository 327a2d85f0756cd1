"""Start streaming jobs by name, storing their output and checkpoints in one warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from skyledger.sources.warehouse import Warehouse
from skyledger.streaming import alerts, flights, ingest, reports, traffic

# Job names grouped by input: feed responses or position reports.
RESPONSE_JOBS = ("ingest_counts", "live_map")
REPORT_JOBS = (
    "clean_reports",
    "live_alerts",
    "emergency_traffic",
    "live_congestion",
    "live_flights",
    "airport_load",
)


def start_job(
    name: str,
    landing: str,
    warehouse: Warehouse,
    airports: DataFrame | None = None,
    drain: bool = False,
    raw: bool = False,
) -> StreamingQuery:
    """Start or resume a job, writing its output to the warehouse directory of the same name."""
    spark = warehouse.spark
    output = f"{warehouse.folder}/{name}"
    run_options = {
        "checkpoint": f"{warehouse.folder}/_checkpoints/{name}",
        "drain": drain,
    }
    if airports is None and name in ("live_flights", "airport_load"):
        raise ValueError(f"{name} needs the airports")
    match name:
        case "ingest_counts":
            target = warehouse.table(name, ingest.INGEST_COUNTS_SPEC)
            return ingest.start_ingest_counts(landing, target, raw=raw, **run_options)
        case "live_map":
            target = warehouse.table(name, ingest.LIVE_MAP_SPEC)
            return ingest.start_live_map(landing, target, raw=raw, **run_options)
        case "clean_reports":
            return reports.start_dedupe(spark, landing, output, **run_options)
        case "live_alerts":
            return alerts.start_anomalies(spark, landing, output, **run_options)
        case "emergency_traffic":
            return alerts.start_emergency_nearby(spark, landing, output, **run_options)
        case "live_congestion":
            target = warehouse.table(name, traffic.LIVE_CONGESTION_SPEC)
            return traffic.start_congestion(landing, target, **run_options)
        case "live_flights":
            target = warehouse.table(name, flights.LIVE_FLIGHTS_SPEC)
            return flights.start_flights(landing, airports, target, **run_options)
        case "airport_load":
            return traffic.start_airport_load(
                spark, landing, airports, output, **run_options
            )
    raise ValueError(f"no live job is named {name}")
