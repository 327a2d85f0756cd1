"""Feed and ingestion health metrics: freshness, outages, latency and duplicates."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.functions.clock import (
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    as_utc,
    parse_instant,
    period_index,
    utc_date,
)
from skyledger.functions.geo import cartesian_km
from skyledger.functions.values import is_airborne, has_aircraft_position
from skyledger.operators.cleaning import REPORT_KEY, clean_states
from skyledger.operators.quality import AcceptedValues, NotNull, Unique, run_data_tests
from skyledger.operators.timeline import with_previous
from skyledger.runtime import broadcast_if_small, materialize

MAX_AGE_SECONDS = 5 * MINUTE

BRONZE_TESTS = (
    NotNull("icao24"),
    NotNull("api_timestamp"),
    NotNull("latitude"),
    NotNull("longitude"),
    Unique(REPORT_KEY),
    AcceptedValues("position_source", range(0, 4)),
    AcceptedValues("category", range(2, 21)),
)


def check_freshness(
    states: DataFrame, as_of: datetime | None = None, max_age: int = MAX_AGE_SECONDS
) -> DataFrame:
    """Return one row with the age of the latest ingested report and the health status.

    While the stream is running, only the partitions of the last two hours are read.
    """
    as_of = as_utc(as_of)
    ingested_at = parse_instant("ingested_at")
    cutoff = as_of - timedelta(hours=1)
    day = F.col("ingest_date")
    hour = F.col("ingest_hour")
    snapshot = states.filter(ingested_at <= as_of)
    recent = snapshot.filter(
        (day > cutoff.date()) | ((day == cutoff.date()) & (hour >= cutoff.hour))
    )
    latest = (snapshot if recent.isEmpty() else recent).agg(
        F.max(ingested_at).alias("newest")
    )
    return latest.select(*_freshness_columns(F.lit(as_of), F.col("newest"), max_age))


def replay_freshness_checks(
    states: DataFrame, interval: int = 10 * MINUTE, max_age: int = MAX_AGE_SECONDS
) -> DataFrame:
    """Replay ``check_freshness`` every ``interval`` seconds, from before the data to after it.

    Reports are aggregated to the latest ingestion time per check, which is then forward-filled
    over the following checks until a newer report arrives.
    """
    micros = F.unix_micros("ingested")
    next_check = -period_index(-micros, interval * MICROS_PER_SECOND) * interval
    latest_per_check = (
        states.select(parse_instant("ingested_at").alias("ingested"))
        .groupBy(next_check.alias("check"))
        .agg(F.max("ingested").alias("newest"))
        .filter(F.isnotnull("newest"))
        .withColumn("countdown", -F.col("check"))
    )
    last_check = F.coalesce(
        F.col("superseded") - interval,
        (period_index(F.unix_seconds("newest"), interval) + 1) * interval,
    )
    filled = with_previous(
        latest_per_check, [], "countdown", {"superseded": F.col("check")}
    ).select(
        F.explode(F.sequence("check", last_check, F.lit(interval))).alias("check"),
        "newest",
    )
    initial_check = latest_per_check.agg(
        (F.min("check") - interval).alias("check")
    ).dropna()
    checks = filled.unionByName(initial_check, allowMissingColumns=True)
    return checks.select(
        *_freshness_columns(F.timestamp_seconds("check"), F.col("newest"), max_age)
    )


def _freshness_columns(
    checked_at: Column, last_ingested_at: Column, max_age: int
) -> list[Column]:
    age = period_index(
        F.unix_micros(checked_at) - F.unix_micros(last_ingested_at), MICROS_PER_SECOND
    )
    is_healthy = F.coalesce(age < max_age, F.lit(False))
    return [
        checked_at.alias("checked_at"),
        F.coalesce(age, F.lit(-1)).alias("age_seconds"),
        is_healthy.alias("healthy"),
        F.when(is_healthy, "stream_ok")
        .otherwise("restart_stream")
        .alias("next_action"),
    ]


def detect_feed_outages(states: DataFrame, min_gap: int = 5 * MINUTE) -> DataFrame:
    """Find feed-wide outages, counting aircraft airborne before each, and both before and after."""
    polls = states.select(F.col("api_timestamp").alias("resumed_ts")).distinct()
    gap = F.col("resumed_ts") - F.col("last_ts")
    outages = materialize(
        with_previous(
            polls,
            [],
            "resumed_ts",
            {"last_ts": F.col("resumed_ts")},
            keep=gap > min_gap,
        )
    )
    boundary_ts = F.explode(F.array("last_ts", "resumed_ts")).alias("api_timestamp")
    is_before = F.col("api_timestamp") == F.col("last_ts")
    airborne_counts = (
        states.filter(is_airborne() & F.isnotnull("icao24"))
        .join(
            broadcast_if_small(outages.select("last_ts", boundary_ts)), "api_timestamp"
        )
        .groupBy("last_ts", "icao24")
        .agg(F.bool_or(is_before).alias("before"), F.bool_or(~is_before).alias("after"))
        .filter("before")
        .groupBy("last_ts")
        .agg(F.count("*").alias("before"), F.count_if("after").alias("after"))
    )
    return outages.join(airborne_counts, "last_ts", "left").select(
        "last_ts",
        "resumed_ts",
        gap.alias("gap_seconds"),
        F.zeroifnull("before").alias("airborne_before"),
        F.zeroifnull("after").alias("airborne_both"),
    )


def compute_ingest_latency(states: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Compute poll-to-ingestion latency in seconds per ingest date.

    Percentiles are approximated with a bounded-size, mergeable sketch; the other columns are exact.
    """
    latency = F.unix_seconds(parse_instant("ingested_at")) - F.col("api_timestamp")
    percentiles = (50, 95, 99)
    quantiles = [percentile / 100 for percentile in percentiles]
    return (
        states.select("ingest_date", latency.alias("lateness"))
        .groupBy("ingest_date")
        .agg(
            F.count("lateness").alias("row_count"),
            F.max("lateness").alias("max_seconds"),
            F.count_if(F.col("lateness") > HOUR).alias("over_hour_count"),
            F.percentile_approx("lateness", quantiles, int(1 / rank_error)).alias(
                "found"
            ),
        )
        .filter(F.col("row_count") > 0)
        .withColumns(
            {f"p{p}_seconds": F.col("found")[i] for i, p in enumerate(percentiles)}
        )
        .drop("found")
    )


def find_frequent_addresses(states: DataFrame, one_in_n: int = 200) -> DataFrame:
    """Find addresses that send at least ``1 / one_in_n`` of all reports, such as shared defaults.

    Addresses have 24 bits and are partially aggregated before the shuffle, so exact counts cost no
    more than a heavy-hitters sketch would: ``estimated_reports`` is exact.
    """
    counts = states.filter(F.isnotnull("icao24")).groupBy("icao24").count()
    total = counts.agg(F.sum("count")).scalar()
    return counts.select(
        "icao24",
        F.col("count").alias("estimated_reports"),
        total.alias("total_reports"),
    ).filter(F.col("estimated_reports") * one_in_n >= F.col("total_reports"))


def find_shared_addresses(states: DataFrame, min_km: float = 10) -> DataFrame:
    """Find addresses with conflicting positions in one poll, whose flights mix several aircraft.

    A poll's extent is the largest range of the address's positions along any Earth-centred
    Cartesian axis. This avoids a self-join and never exceeds the true maximum pairwise distance.
    """
    axis_ranges = (
        F.max(axis) - F.min(axis) for axis in cartesian_km("latitude", "longitude")
    )
    conflict_ts = F.when(F.col("extent_km") > min_km, F.col("api_timestamp"))
    return (
        states.filter(has_aircraft_position() & F.isnotnull("api_timestamp"))
        .groupBy(*REPORT_KEY)
        .agg(F.greatest(*axis_ranges).alias("extent_km"))
        .groupBy("icao24")
        .agg(
            F.count("*").alias("poll_count"),
            F.count(conflict_ts).alias("split_polls"),
            F.max("extent_km").alias("max_extent_km"),
            F.min(conflict_ts).alias("first_split_ts"),
            F.max(conflict_ts).alias("last_split_ts"),
        )
        .filter(F.col("split_polls") > 0)
    )


def compute_position_staleness(states: DataFrame, max_age: int = 15) -> DataFrame:
    """Compute the age of positions at poll time, per day and position source."""
    age = F.col("api_timestamp") - F.col("time_position")
    return (
        states.filter(has_aircraft_position() & age.isNotNull())
        .groupBy(utc_date("api_timestamp").alias("event_date"), "position_source")
        .agg(
            F.count("*").alias("report_count"),
            F.count_if(age > max_age).alias("stale_reports"),
            F.count_distinct(F.when(age > max_age, F.col("icao24"))).alias(
                "stale_aircraft"
            ),
            F.avg(age).alias("avg_age_seconds"),
            F.max(age).alias("max_age_seconds"),
        )
    )


def audit_duplicates(states: DataFrame) -> DataFrame:
    """Find duplicate reports and classify them as exact, redelivered or conflicting."""
    key_columns = list(REPORT_KEY)
    valid_states = states.filter(F.isnotnull("icao24") & F.isnotnull("api_timestamp"))
    duplicate_keys = (
        valid_states.groupBy(*key_columns).count().filter(F.col("count") > 1)
    )
    duplicate_kind = (
        F.when(F.col("versions") > 1, "CONFLICT")
        .when(F.col("deliveries") > 1, "REDELIVERED")
        .otherwise("EXACT")
    )
    return (
        valid_states.join(broadcast_if_small(duplicate_keys), key_columns, "left_semi")
        .groupBy(*key_columns)
        .agg(
            F.count("*").alias("copies"),
            F.count_distinct(F.struct(*schemas.FEED_STATE_SCHEMA.names)).alias(
                "versions"
            ),
            F.count_distinct("ingested_at").alias("deliveries"),
        )
        .withColumn("duplicate_kind", duplicate_kind)
    )


def run_daily_bronze_tests(states: DataFrame) -> DataFrame:
    """Run the standard not-null, uniqueness and accepted-value tests on each ingest date."""
    return run_data_tests(states, BRONZE_TESTS, by=["ingest_date"])


def compute_receiver_coverage(states: DataFrame) -> DataFrame:
    """Compute coverage per ground receiver, including the number of reports only it received."""
    reports = clean_states(states, (*REPORT_KEY, "sensors"))
    receivers = F.array_distinct(F.array_compact("sensors"))
    return (
        reports.withColumn("sensors", receivers)
        .select(
            *REPORT_KEY,
            (F.array_size("sensors") == 1).alias("is_sole"),
            F.explode("sensors").alias("sensor_id"),
        )
        .groupBy("sensor_id")
        .agg(
            F.count("*").alias("report_count"),
            F.count_distinct("icao24").alias("aircraft_count"),
            F.count_if("is_sole").alias("sole_reports"),
            F.min("api_timestamp").alias("first_ts"),
            F.max("api_timestamp").alias("last_ts"),
        )
    )
