"""The position report stream and its late-data handling.

A report is on time if it was ingested within an hour of its poll; late reports are left to the
nightly jobs. Because reports land in ingestion order, a watermark just over an hour behind the
latest poll never drops an on-time report.

A watermark only advances when rows arrive. A heartbeat is a row containing only a timestamp up to
which all reports have landed; it advances the watermark so jobs emit results while the feed is idle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger import schemas
from skyledger.functions.clock import HOUR, MINUTE, parse_instant, utc_date
from skyledger.functions.values import has_aircraft_position
from skyledger.operators.cleaning import (
    REPORT_KEY,
    first_report_agg,
    unpack_report_columns,
    get_sort_columns,
)
from skyledger.streaming.control import (
    get_rate_limit_options,
    observe_record_counts,
    build_stream_writer,
)

MAX_LATENESS_SECONDS = HOUR
WATERMARK_DELAY_SECONDS = MAX_LATENESS_SECONDS + 1

# The report columns that streaming jobs need to rank duplicates and evaluate every rule.
LIVE_COLUMNS = (*REPORT_KEY, *get_sort_columns(["vertical_rate"]), "squawk")

# The underscore prefix hides this directory from readers of the surrounding report files.
_HEARTBEATS_DIR = "_heartbeats"

CLEAN_COLUMNS = (
    *REPORT_KEY,
    "callsign",
    "latitude",
    "longitude",
    "baro_altitude",
    "on_ground",
    "velocity",
    "ingested_at",
)


def read_reports(
    spark: SparkSession, landing: str, in_any_order: bool = False
) -> DataFrame:
    """Stream Parquet reports and heartbeats from a directory, such as bronze.

    A backlog is rate-limited only for jobs that accept reports ``in_any_order``. Files written
    together are not in arrival order, so a watermark would drop rows from those read later. For
    other jobs, ``replay_reports`` splits a backlog by arrival time.
    """
    reader = spark.readStream.options(
        **(get_rate_limit_options(spark) if in_any_order else {})
    )
    reports = reader.schema(schemas.BRONZE_SCHEMA).parquet(
        landing, recursiveFileLookup=True
    )
    heartbeats = spark.readStream.schema("heartbeat_ts bigint").parquet(
        f"{landing}/{_HEARTBEATS_DIR}/*"
    )
    return reports.select(*LIVE_COLUMNS).unionByName(
        heartbeats, allowMissingColumns=True
    )


def write_heartbeats(spark: SparkSession, landing: str, timestamps: range) -> None:
    """Write heartbeats signaling that all reports ingested up to each epoch second have landed."""
    heartbeats = spark.range(
        timestamps.start, timestamps.stop, timestamps.step, 1
    ).toDF("heartbeat_ts")
    heartbeats.write.mode("append").parquet(f"{landing}/{_HEARTBEATS_DIR}")


def signal_end_of_input(spark: SparkSession, landing: str) -> None:
    """Write heartbeats past the last report, so the next drain flushes all buffered state.

    This advances event time by two hours, and the jobs drop any further reports from that period.
    """
    reports = spark.read.schema(schemas.BRONZE_SCHEMA).parquet(
        landing, recursiveFileLookup=True
    )
    max_ingested_ts = reports.agg(F.max(ingested_seconds())).first()[0]
    if max_ingested_ts is not None:
        write_heartbeats(
            spark,
            landing,
            range(
                max_ingested_ts,
                max_ingested_ts + 2 * WATERMARK_DELAY_SECONDS,
                10 * MINUTE,
            ),
        )


def ingested_seconds() -> Column:
    """Return a report's ingestion time in whole epoch seconds."""
    return F.unix_seconds(parse_instant("ingested_at"))


def is_on_time() -> Column:
    """True when a report was ingested at most ``MAX_LATENESS_SECONDS`` after its poll."""
    return (ingested_seconds() - F.col("api_timestamp")).between(
        0, MAX_LATENESS_SECONDS
    )


def filter_on_time_reports(
    stream: DataFrame, columns: Sequence[str], condition: Column | None = None
) -> DataFrame:
    """Select ``columns`` and a watermarked ``event_time`` from on-time reports meeting ``condition``.

    Heartbeats pass through with every other column null, and can be filtered out downstream.
    """
    report_filter = is_on_time() if condition is None else condition & is_on_time()
    event_time = F.timestamp_seconds(F.coalesce("heartbeat_ts", "api_timestamp"))
    watermarked = (
        stream.filter(report_filter | F.isnotnull("heartbeat_ts"))
        .select(*columns, event_time.alias("event_time"))
        .withWatermark("event_time", f"{WATERMARK_DELAY_SECONDS} seconds")
    )
    # observe() blocks predicate pushdown, so heartbeats always reach the watermark operator.
    return observe_record_counts(watermarked)


def emit_finalized_reports(stream: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Emit each clean, on-time report once, when no duplicate or earlier report can still arrive.

    Consecutive micro-batches therefore cover consecutive event-time ranges. Heartbeats are
    emitted in the same order, with ``is_heartbeat`` set.
    """
    return (
        filter_on_time_reports(
            stream, (*REPORT_KEY, *get_sort_columns(columns)), has_aircraft_position()
        )
        .groupBy("event_time", *REPORT_KEY)
        .agg(first_report_agg(columns))
        .select(
            *unpack_report_columns(columns),
            "event_time",
            F.isnull("report.ingested_at").alias("is_heartbeat"),
        )
    )


def get_finalized_timestamp(batch_df: DataFrame) -> int | None:
    """Return the epoch second up to which a micro-batch is finalized, or None if it is empty."""
    return batch_df.agg(F.max(F.unix_seconds("event_time"))).first()[0]


def start_dedupe(
    spark: SparkSession, landing: str, output: str, checkpoint: str, drain: bool = False
) -> StreamingQuery:
    """Append cleaned, deduplicated on-time reports to ``output``, partitioned by event date."""
    clean_reports = (
        emit_finalized_reports(read_reports(spark, landing), CLEAN_COLUMNS)
        .filter(~F.col("is_heartbeat"))
        .select(*CLEAN_COLUMNS, utc_date("api_timestamp").alias("event_date"))
    )
    writer = build_stream_writer(clean_reports, checkpoint, drain)
    return writer.partitionBy("event_date").format("parquet").start(output)


def read_deduped(spark: SparkSession, output: str) -> DataFrame:
    """Read the deduplicated reports written by ``start_dedupe``."""
    output_schema = schemas.schema(
        *(schemas.BRONZE_SCHEMA[name] for name in CLEAN_COLUMNS)
    )
    return spark.read.schema(output_schema).parquet(output).select(*CLEAN_COLUMNS)
