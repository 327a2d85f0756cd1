"""Incremental flight reconstruction from the stream of reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger import schemas
from skyledger.operators.flights import (
    FLIGHT_INPUT_COLUMNS,
    GAP_SECONDS,
    attach_nearest_airports,
    add_flight_columns,
    flight_aggregates,
    is_flight,
    segmentation_rule,
)
from skyledger.operators.proximity import SiteIndex
from skyledger.runtime import cached
from skyledger.sources.tables import TableSpec, Table
from skyledger.streaming.control import (
    BatchStateStore,
    for_each_batch,
    build_stream_writer,
)
from skyledger.streaming.reports import (
    read_reports,
    emit_finalized_reports,
    get_finalized_timestamp,
)

# Live flights have no flight_id: its sequence number depends on reports only the nightly job sees.
LIVE_FLIGHT_SCHEMA = schemas.schema(
    *(field for field in schemas.FLIGHT_SCHEMA if field.name != "flight_id")
)

# Partitioned by batch_id, so a retried micro-batch overwrites its own output.
LIVE_FLIGHTS_SPEC = TableSpec(
    schemas.schema(*LIVE_FLIGHT_SCHEMA, batch_id=schemas.BIGINT),
    partition_by=("flight_date", "batch_id"),
)


def start_flights(
    landing: str,
    airports: DataFrame,
    target: Table,
    checkpoint: str,
    drain: bool = False,
) -> StreamingQuery:
    """Write each flight to a ``LIVE_FLIGHTS_SPEC`` table once no on-time report can change it.

    The stateful aggregation emits reports in event-time order. Each micro-batch segments its
    finalized reports with the batch rules, resuming any open segments. An open segment is stored
    as one row of running aggregates, regardless of flight length.
    """
    reports = emit_finalized_reports(
        read_reports(target.spark, landing), FLIGHT_INPUT_COLUMNS
    )
    airport_index = SiteIndex.of_airports(airports)
    segmentation = segmentation_rule()
    aggregates = flight_aggregates()
    segment_schema = (
        reports.groupBy("icao24").agg(*segmentation.aggregates(aggregates)).schema
    )
    segment_store = BatchStateStore(checkpoint, segment_schema)

    def write_completed_flights(batch_df: DataFrame, batch_id: int) -> None:
        open_segments = segment_store.read(batch_df.sparkSession, batch_id)
        if (finalized_ts := get_finalized_timestamp(batch_df)) is None:
            segment_store.write(open_segments, batch_id)
            return
        finalized_reports = batch_df.filter(~F.col("is_heartbeat"))
        is_open = F.col("last.api_timestamp") + GAP_SECONDS > finalized_ts
        with cached(
            segmentation.summarize(finalized_reports, aggregates, resume=open_segments)
        ) as segments:
            completed_flights = add_flight_columns(
                segments.filter(~is_open & is_flight())
            )
            flights = attach_nearest_airports(completed_flights, airport_index)
            target.overwrite_partitions(flights.withColumn("batch_id", F.lit(batch_id)))
            segment_store.write(segments.filter(is_open), batch_id)

    return for_each_batch(
        build_stream_writer(reports, checkpoint, drain), write_completed_flights
    )
