"""Streaming ingestion of feed snapshots into bronze, per-minute counts, and the live map.

These streams have no watermark, so late-arriving snapshots are never dropped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger import schemas
from skyledger.functions.clock import MINUTE, period_start, utc_date, utc_hour
from skyledger.functions.values import has_aircraft_position
from skyledger.operators.cleaning import GLOBAL_BBOX, Box
from skyledger.operators.snapshots import (
    REPORT_COLUMNS,
    add_ingest_partitions,
    classify_snapshots,
    is_quarantined,
    build_ledger_entries,
    explode_entries,
    normalize_states,
    explode_states,
)
from skyledger.schemas import BIGINT, BOOLEAN, DATE, DOUBLE, STRING, TIMESTAMP
from skyledger.sources.bronze import BRONZE_PARTITION_COLUMNS, scan_states
from skyledger.sources.tables import TableSpec, Table
from skyledger.streaming.control import (
    get_rate_limit_options,
    observe_record_counts,
    for_each_batch,
    build_stream_writer,
)

LEDGER_SCHEMA = schemas.schema(
    *schemas.SNAPSHOT_SCHEMA,
    states_kept=BIGINT,
    states_skipped=BIGINT,
    states_outside=BIGINT,
    outcome=STRING,
)

INGEST_COUNTS_SPEC = TableSpec(
    schemas.schema(
        fetch_minute=TIMESTAMP,
        snapshot_count=BIGINT,
        empty_count=BIGINT,
        record_count=BIGINT,
        fetch_date=DATE,
    ),
    partition_by=("fetch_date",),
    key=("fetch_date", "fetch_minute"),
)

# Partitioned by last-seen date, so rows for inactive aircraft are never rewritten.
LIVE_MAP_SPEC = TableSpec(
    schemas.schema(
        icao24=STRING,
        api_timestamp=BIGINT,
        snapshot_id=BIGINT,
        callsign=STRING,
        latitude=DOUBLE,
        longitude=DOUBLE,
        baro_altitude=DOUBLE,
        on_ground=BOOLEAN,
        velocity=DOUBLE,
        true_track=DOUBLE,
        squawk=STRING,
        seen_date=DATE,
    ),
    partition_by=("seen_date",),
    key=("icao24",),
)


def read_snapshots(spark: SparkSession, landing: str, raw: bool = False) -> DataFrame:
    """Stream feed snapshots from the landing directory.

    The input is Parquet with ``schemas.SNAPSHOT_SCHEMA`` or, with ``raw``, one response body per
    file. A raw file's modification time is used as its fetch time and, in microseconds, its id.
    """
    reader = spark.readStream.options(
        recursiveFileLookup=True, **get_rate_limit_options(spark)
    )
    if not raw:
        return reader.schema(schemas.SNAPSHOT_SCHEMA).parquet(landing)
    modified_at = F.col("_metadata.file_modification_time")
    payloads = reader.text(landing, wholetext=True)
    return payloads.select(F.unix_micros(modified_at), modified_at, "value").toDF(
        *schemas.SNAPSHOT_SCHEMA.names
    )


def start_ingest(
    spark: SparkSession,
    landing: str,
    bronze: str,
    checkpoint: str,
    drain: bool = False,
    raw: bool = False,
    box: Box = GLOBAL_BBOX,
) -> StreamingQuery:
    """Append the reports inside ``box`` to bronze, exactly once across restarts and crashes.

    The file sink commits a batch's files in one log entry and skips already committed batches.
    Each batch reports the metrics ``records`` (rows stored), ``malformed_payloads``,
    ``states_skipped`` and ``states_outside`` (outside the box), which ``await_batch_metrics`` logs
    and returns.
    """
    is_complete = F.col("is_complete")
    should_store = is_complete & box.holds()
    entries = observe_record_counts(
        normalize_states(explode_entries(read_snapshots(spark, landing, raw))),
        should_store,
        malformed_payloads=F.col("is_malformed"),
        states_skipped=F.isnotnull("state_position") & ~is_complete,
        states_outside=is_complete & ~should_store,
    )
    reports = add_ingest_partitions(
        entries.filter(should_store).select(*REPORT_COLUMNS)
    )
    writer = build_stream_writer(reports, checkpoint, drain)
    return writer.partitionBy(*BRONZE_PARTITION_COLUMNS).format("parquet").start(bronze)


def start_audited_ingest(
    spark: SparkSession,
    landing: str,
    bronze: str,
    ledger: str,
    checkpoint: str,
    drain: bool = False,
    raw: bool = False,
    box: Box = GLOBAL_BBOX,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Run ``start_ingest`` alongside an audit stream that records each snapshot exactly once.

    ``ledger`` gets one ``LEDGER_SCHEMA`` row per snapshot, partitioned by outcome. The partitions
    for malformed and partially skipped snapshots act as the quarantine and retain the raw payloads.
    """
    ledger_entries = build_ledger_entries(read_snapshots(spark, landing, raw), box)
    writer = (
        build_stream_writer(ledger_entries, f"{checkpoint}/ledger", drain)
        .partitionBy("outcome")
        .format("parquet")
    )
    return start_ingest(
        spark, landing, bronze, checkpoint, drain, raw, box
    ), writer.start(ledger)


def reconcile_hourly_ingest(spark: SparkSession, bronze: str, ledger: str) -> DataFrame:
    """Return received, dropped and stored counts per ingest hour for ``start_audited_ingest``."""
    fetched_ts = F.unix_seconds("fetched_at")
    ledger_counts = (
        spark.read.schema(LEDGER_SCHEMA)
        .parquet(ledger)
        .groupBy(
            utc_date(fetched_ts).alias("ingest_date"),
            utc_hour(fetched_ts).alias("ingest_hour"),
        )
        .agg(
            F.count("*").alias("snapshot_count"),
            F.count_if(F.col("outcome") == "MALFORMED").alias("malformed_count"),
            F.count_if(is_quarantined() & F.isnotnull("payload")).alias(
                "quarantined_count"
            ),
            F.sum("states_skipped").alias("states_skipped"),
            F.sum("states_outside").alias("states_outside"),
        )
    )
    bronze_counts = (
        scan_states(spark, bronze)
        .groupBy(*BRONZE_PARTITION_COLUMNS)
        .agg(
            F.count("*").alias("rows_stored"),
            F.count_distinct("icao24").alias("aircraft_count"),
        )
    )
    return ledger_counts.join(
        bronze_counts, list(BRONZE_PARTITION_COLUMNS), "left"
    ).fillna(0)


def start_ingest_counts(
    landing: str, target: Table, checkpoint: str, drain: bool = False, raw: bool = False
) -> StreamingQuery:
    """Upsert snapshot and record counts per fetch minute into an ``INGEST_COUNTS_SPEC`` table."""
    states_kept = F.col("states_kept")
    fetched_ts = F.unix_seconds("fetched_at")
    classified_snapshots = classify_snapshots(
        read_snapshots(target.spark, landing, raw)
    )
    counts_per_minute = (
        observe_record_counts(
            classified_snapshots.select("fetched_at", states_kept), states_kept
        )
        .groupBy(
            utc_date(fetched_ts).alias("fetch_date"),
            period_start(fetched_ts, MINUTE).alias("fetch_minute"),
        )
        .agg(
            F.count("*").alias("snapshot_count"),
            F.count_if(states_kept == 0).alias("empty_count"),
            F.sum(states_kept).alias("record_count"),
        )
    )
    return _start_upsert_stream(counts_per_minute, target, checkpoint, drain)


def start_live_map(
    landing: str, target: Table, checkpoint: str, drain: bool = False, raw: bool = False
) -> StreamingQuery:
    """Upsert each aircraft's latest report with a position into a ``LIVE_MAP_SPEC`` table.

    Timestamp ties are broken by the highest ``snapshot_id``, then the highest ``state_position``.
    The state store holds one row per ``icao24``.
    """
    order_columns = ("api_timestamp", "snapshot_id", "state_position")
    value_columns = (
        name
        for name in LIVE_MAP_SPEC.schema.names
        if name not in ("icao24", *order_columns)
    )
    states = observe_record_counts(
        explode_states(read_snapshots(target.spark, landing, raw))
    )
    latest_reports = (
        normalize_states(states)
        .filter(has_aircraft_position() & F.isnotnull("api_timestamp"))
        .withColumn("seen_date", utc_date("api_timestamp"))
        .groupBy("icao24")
        .agg(F.max(F.struct(*order_columns, *value_columns)).alias("report"))
        .select("icao24", "report.*")
    )
    return _start_upsert_stream(latest_reports, target, checkpoint, drain)


def _start_upsert_stream(
    stream: DataFrame, target: Table, checkpoint: str, drain: bool
) -> StreamingQuery:
    writer = build_stream_writer(stream, checkpoint, drain).outputMode("update")
    return for_each_batch(writer, lambda batch_df, _: target.upsert(batch_df))
