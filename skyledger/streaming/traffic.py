"""Live traffic counts: per grid cell and hour, and around each airport."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.functions.clock import HOUR, period_index, period_start
from skyledger.functions.geo import grid_cell
from skyledger.functions.values import is_airborne, has_aircraft_position
from skyledger.operators.gold import classify_congestion
from skyledger.operators.proximity import SiteIndex
from skyledger.operators.tracks import POSITION_COLUMNS
from skyledger.schemas import BIGINT, STRING, TIMESTAMP, schema
from skyledger.sources import files
from skyledger.sources.tables import TableSpec, Table
from skyledger.streaming.control import (
    observe_record_counts,
    for_each_batch,
    build_stream_writer,
)
from skyledger.streaming.reports import read_reports, filter_on_time_reports

# epoch_hour is the number of hours since the Unix epoch.
_CELL_HOUR_SCHEMA = schema(
    epoch_hour=BIGINT, hour_start=TIMESTAMP, grid_lat=BIGINT, grid_lon=BIGINT
)
_VISIT_SCHEMA = schema(
    *_CELL_HOUR_SCHEMA, icao24=STRING, reports=BIGINT, batch_id=BIGINT
)

LIVE_CONGESTION_SPEC = TableSpec(
    schema(
        *_CELL_HOUR_SCHEMA,
        aircraft_count=BIGINT,
        report_count=BIGINT,
        congestion_level=STRING,
    ),
    partition_by=("epoch_hour",),
    key=tuple(_CELL_HOUR_SCHEMA.names),
)

AIRPORT_LOAD_SCHEMA = schema(
    airport_icao=STRING,
    window_start=TIMESTAMP,
    aircraft_count=BIGINT,
    report_count=BIGINT,
)


def start_congestion(
    landing: str, target: Table, checkpoint: str, drain: bool = False
) -> StreamingQuery:
    """Upsert hourly cell counts into a ``LIVE_CONGESTION_SPEC`` table, including all late reports.

    Exact counts with unbounded lateness require retaining every aircraft per cell indefinitely,
    which is too much for a state store. Instead, each micro-batch writes to an hour-partitioned
    visit log under the checkpoint directory and recomputes the affected cells from it. Partitions
    for other hours are not listed, read or rewritten.
    """
    key_columns = _CELL_HOUR_SCHEMA.names
    visit_log_path = f"{checkpoint}/visits"
    cell_reports = (
        read_reports(target.spark, landing, in_any_order=True)
        .filter(is_airborne() & has_aircraft_position() & F.isnotnull("api_timestamp"))
        .select(
            period_index("api_timestamp", HOUR).alias("epoch_hour"),
            period_start("api_timestamp", HOUR).alias("hour_start"),
            *grid_cell(),
            "icao24",
        )
        .filter(F.isnotnull("hour_start"))
    )

    def upsert_cell_counts(batch_df: DataFrame, batch_id: int) -> None:
        affected_hours = [
            hour for (hour,) in batch_df.select("epoch_hour").distinct().collect()
        ]
        if not affected_hours:
            return
        visits = batch_df.groupBy(*key_columns, "icao24").agg(
            F.count("*").alias("reports")
        )
        log_entries = visits.withColumn("batch_id", F.lit(batch_id))
        files.overwrite_partitions(
            log_entries, visit_log_path, ("epoch_hour", "batch_id")
        )
        reader = batch_df.sparkSession.read.schema(_VISIT_SCHEMA).option(
            "basePath", visit_log_path
        )
        updated_counts = (
            reader.parquet(
                *(f"{visit_log_path}/epoch_hour={hour}" for hour in affected_hours)
            )
            .join(batch_df.select(*key_columns).distinct(), key_columns, "left_semi")
            .groupBy(*key_columns)
            .agg(
                F.count_distinct("icao24").alias("aircraft_count"),
                F.sum("reports").alias("report_count"),
            )
        )
        target.upsert(classify_congestion(updated_counts))

    return for_each_batch(
        build_stream_writer(observe_record_counts(cell_reports), checkpoint, drain),
        upsert_cell_counts,
    )


def start_airport_load(
    spark: SparkSession,
    landing: str,
    airports: DataFrame,
    output: str,
    checkpoint: str,
    drain: bool = False,
) -> StreamingQuery:
    """Write the number of airborne aircraft near each airport per 15-minute sliding window.

    Streams do not support distinct aggregations, so the query aggregates per aircraft first.
    """
    stream = read_reports(spark, landing)
    reports = filter_on_time_reports(
        stream, ("icao24", *POSITION_COLUMNS), is_airborne() & has_aircraft_position()
    )
    airport_load = (
        SiteIndex.of_airports(airports)
        .attach(reports, *POSITION_COLUMNS, "airport_icao")
        .filter(F.isnotnull("airport_icao"))
        .groupBy(
            F.window("event_time", "15 minutes", "5 minutes"), "airport_icao", "icao24"
        )
        .count()
        .groupBy("window", "airport_icao")
        .agg(F.count("*").alias("aircraft_count"), F.sum("count").alias("report_count"))
        .withColumn("window_start", F.col("window.start"))
        .select(*AIRPORT_LOAD_SCHEMA.names)
    )
    return (
        build_stream_writer(airport_load, checkpoint, drain)
        .format("parquet")
        .start(output)
    )
