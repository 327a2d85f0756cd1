"""Streaming alerts: the five anomaly rules, and traffic near an emergency."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger import schemas
from skyledger.functions.clock import MINUTE
from skyledger.functions.values import is_airborne, has_aircraft_position, is_number
from skyledger.operators.anomalies import (
    SEQUENCE_INPUT_COLUMNS,
    SEQUENCE_ORDER,
    detect_anomalies,
    emergency_squawk_rule,
    sequence_rules,
    single_report_rules,
)
from skyledger.operators.cleaning import REPORT_KEY
from skyledger.operators.proximity import find_nearby_traffic
from skyledger.operators.tracks import POSITION_COLUMNS
from skyledger.schemas import BIGINT, DOUBLE, STRING
from skyledger.sources import files
from skyledger.streaming.control import (
    BatchStateStore,
    for_each_batch,
    build_stream_writer,
)
from skyledger.streaming.reports import (
    is_on_time,
    read_reports,
    get_finalized_timestamp,
    filter_on_time_reports,
)

NEARBY_TRAFFIC_SCHEMA = schemas.schema(
    icao24=STRING, api_timestamp=BIGINT, nearby_icao24=STRING, min_distance_km=DOUBLE
)

# The only per-aircraft state the sequence rules need: the latest timestamp and altitude.
_LAST_SEEN_SCHEMA = schemas.schema(
    icao24=STRING, api_timestamp=BIGINT, baro_altitude=DOUBLE
)


def start_anomalies(
    spark: SparkSession, landing: str, output: str, checkpoint: str, drain: bool = False
) -> StreamingQuery:
    """Apply all five anomaly rules to on-time reports and write the alerts to ``output``.

    Single-report rules are evaluated on arrival. The two sequence rules need the previous report
    in event time, so their input is buffered in the state store until the watermark passes it.
    Each micro-batch then applies the batch rules to the finalized reports, resuming from each
    aircraft's last-seen state.
    """
    stream = read_reports(spark, landing)
    single_report_alerts = detect_anomalies(
        stream.filter(is_on_time()), single_report_rules()
    )
    finalized_reports = (
        filter_on_time_reports(stream, SEQUENCE_INPUT_COLUMNS)
        .groupBy("event_time", *SEQUENCE_INPUT_COLUMNS)
        .count()
    )
    rules = sequence_rules()
    last_seen_store = BatchStateStore(checkpoint, _LAST_SEEN_SCHEMA)

    def write_alerts(batch_df: DataFrame, batch_id: int) -> None:
        is_alert = F.isnotnull("anomaly_type")
        alerts = batch_df.filter(is_alert).select(*schemas.ALERT_SCHEMA.names)
        reports = batch_df.filter(~is_alert & F.isnotnull("api_timestamp")).select(
            *SEQUENCE_INPUT_COLUMNS
        )
        last_seen = last_seen_store.read(batch_df.sparkSession, batch_id)
        if reports.count():
            # Rows restored from state have a null on_ground, so they never raise alerts themselves.
            reports = reports.unionByName(last_seen, allowMissingColumns=True)
            alerts = alerts.unionByName(detect_anomalies(reports, rules))
            last_seen = _get_last_seen(reports)
        _write_batch(alerts, output, batch_id)
        last_seen_store.write(last_seen, batch_id)

    alerts_and_reports = single_report_alerts.unionByName(
        finalized_reports, allowMissingColumns=True
    )
    return for_each_batch(
        build_stream_writer(alerts_and_reports, checkpoint, drain), write_alerts
    )


def read_alerts(spark: SparkSession, output: str) -> DataFrame:
    """Read the alerts written by ``start_anomalies``."""
    return (
        spark.read.schema(schemas.ALERT_SCHEMA)
        .parquet(output)
        .select(*schemas.ALERT_SCHEMA.names)
    )


def _get_last_seen(reports: DataFrame) -> DataFrame:
    altitude_reading = F.when(
        is_number("baro_altitude"), F.struct("api_timestamp", *SEQUENCE_ORDER)
    )
    return reports.groupBy("icao24").agg(
        F.max("api_timestamp").alias("api_timestamp"),
        F.max(altitude_reading)["baro_altitude"].alias("baro_altitude"),
    )


def start_emergency_nearby(
    spark: SparkSession,
    landing: str,
    output: str,
    checkpoint: str,
    drain: bool = False,
    within_km: float = 20.0,
    within_seconds: int = 2 * MINUTE,
) -> StreamingQuery:
    """Write the other airborne aircraft near each report with an emergency squawk.

    The stateful aggregation deduplicates positions and emits them in event-time order. An
    emergency is processed once the traffic in the window after it is finalized. The last few
    minutes of positions are persisted between micro-batches.
    """
    timestamp = F.col("api_timestamp")
    is_emergency = F.col("is_emergency")
    columns = (*REPORT_KEY, *POSITION_COLUMNS, "on_ground", "squawk")
    positions = (
        filter_on_time_reports(
            read_reports(spark, landing), columns, has_aircraft_position()
        )
        .groupBy("event_time", *REPORT_KEY, *POSITION_COLUMNS)
        .agg(
            F.bool_or(emergency_squawk_rule().fires).alias("is_emergency"),
            F.bool_or(is_airborne()).alias("is_airborne"),
        )
    )
    position_store = BatchStateStore(checkpoint, positions.drop("event_time").schema)

    def write_nearby_traffic(batch_df: DataFrame, batch_id: int) -> None:
        recent_positions = position_store.read(batch_df.sparkSession, batch_id)
        if (finalized_ts := get_finalized_timestamp(batch_df)) is not None:
            recent_positions = batch_df.drop("event_time").unionByName(recent_positions)
            is_window_closed = timestamp + within_seconds <= finalized_ts
            emergencies = recent_positions.filter(is_emergency & is_window_closed)
            traffic = recent_positions.filter("is_airborne")
            _write_batch(
                find_nearby_traffic(emergencies, traffic, within_km, within_seconds),
                output,
                batch_id,
            )
            recent_positions = recent_positions.filter(
                timestamp + 2 * within_seconds > finalized_ts
            )
            recent_positions = recent_positions.withColumn(
                "is_emergency", is_emergency & ~is_window_closed
            )
        position_store.write(recent_positions, batch_id)

    return for_each_batch(
        build_stream_writer(positions, checkpoint, drain), write_nearby_traffic
    )


def read_nearby_traffic(spark: SparkSession, output: str) -> DataFrame:
    """Read the nearby traffic written by ``start_emergency_nearby``."""
    return (
        spark.read.schema(NEARBY_TRAFFIC_SCHEMA)
        .parquet(output)
        .select(*NEARBY_TRAFFIC_SCHEMA.names)
    )


def _write_batch(df: DataFrame, output: str, batch_id: int) -> None:
    """Overwrite the micro-batch's ``batch_id`` partition, so retries are idempotent."""
    files.overwrite_partitions(
        df.withColumn("batch_id", F.lit(batch_id)), output, ["batch_id"]
    )
