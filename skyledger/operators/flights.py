"""Flight reconstruction from position reports.

An aircraft's cleaned reports are sessionized into segments, split at every take-off and long gap.
A segment that meets the minimum duration and report count is a flight. Its id combines the ICAO
address with the segment's sequence number in the aircraft's full history, so ids are only correct
when the input contains that full history.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.functions.clock import HOUR, MINUTE, utc_date
from skyledger.functions.geo import haversine_km
from skyledger.functions.values import is_airborne
from skyledger.operators.cleaning import REPORT_KEY, clean_states
from skyledger.operators.proximity import SiteIndex
from skyledger.operators.timeline import Runs, AggregateSpec
from skyledger.runtime import materialize

GAP_SECONDS = 10 * MINUTE
OCEAN_GAP_SECONDS = 3 * HOUR
MIN_FLIGHT_SECONDS = 5 * MINUTE
MIN_FLIGHT_STATES = 10

SEGMENT_KEY = ("icao24", "segment")

# Fields taken from a flight's first and last report, and all input columns needed to build it.
ENDPOINT_FIELDS = ("callsign", "origin_country", "latitude", "longitude")
FLIGHT_INPUT_COLUMNS = (
    *REPORT_KEY,
    *ENDPOINT_FIELDS,
    "on_ground",
    "baro_altitude",
    "velocity",
)


def segmentation_rule(
    fields: Sequence[str] = ENDPOINT_FIELDS, gap_seconds: int = GAP_SECONDS
) -> Runs:
    """Return the segmentation rule. A landing or a null ground flag does not start a segment."""

    def starts_segment(previous: Column, current: Column) -> Column:
        gap = current["api_timestamp"] - previous["api_timestamp"]
        is_takeoff = previous["on_ground"] & ~current["on_ground"]
        return gap.isNull() | (gap > gap_seconds) | is_takeoff

    return Runs(["icao24"], ["on_ground", *fields], starts_segment)


def flight_id() -> Column:
    """Return the id of a row's segment, such as ``4ca7b5_3``."""
    return F.concat_ws("_", *SEGMENT_KEY)


def label_segments(
    states: DataFrame, fields: Sequence[str] = (), gap_seconds: int = GAP_SECONDS
) -> DataFrame:
    """Return cleaned reports with ``fields``, their segment and the ``previous`` report."""
    reports = clean_states(states, (*REPORT_KEY, "on_ground", *fields))
    labelled = segmentation_rule(fields, gap_seconds).label(reports)
    return labelled.withColumnsRenamed(
        {"run": "segment", "starts_run": "is_new_flight"}
    )


def segment_states(states: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Return every cleaned report with its flight id and the columns used to assign it."""
    return label_segments(states, gap_seconds=gap_seconds).select(
        *REPORT_KEY,
        "on_ground",
        F.col("previous.on_ground").alias("prev_onground"),
        F.col("previous.api_timestamp").alias("prev_api_timestamp"),
        "is_new_flight",
        "segment",
        flight_id().alias("flight_id"),
    )


def flight_aggregates() -> dict[str, AggregateSpec]:
    """Return the per-segment sum, count and max aggregates for altitude and speed."""
    aggregates = {}
    for measure, source_col in (("altitude", "baro_altitude"), ("speed", "velocity")):
        aggregates[f"{measure}_sum"] = (F.sum, F.col(source_col))
        aggregates[f"{measure}_count"] = (F.sum, F.isnotnull(source_col).cast("long"))
        aggregates[f"max_{measure}"] = (F.max, F.col(source_col))
    return aggregates


def is_flight(
    min_seconds: int = MIN_FLIGHT_SECONDS, min_states: int = MIN_FLIGHT_STATES
) -> Column:
    """Check a segment summary against the minimum duration and report count, to exclude noise."""
    seconds = F.col("last.api_timestamp") - F.col("first.api_timestamp")
    return (seconds >= min_seconds) & (F.col("row_count") >= min_states)


def add_flight_times(flights: DataFrame) -> DataFrame:
    """Add the duration in minutes and the UTC date of departure."""
    seconds = F.col("arrival_ts") - F.col("departure_ts")
    return flights.withColumns(
        {"duration_min": seconds / MINUTE, "flight_date": utc_date("departure_ts")}
    )


def add_flight_distance(flights: DataFrame) -> DataFrame:
    """Add the great-circle distance between a flight's origin and destination."""
    distance = haversine_km("origin_lat", "origin_lon", "dest_lat", "dest_lon")
    return flights.withColumn("traveled_distance", distance)


def attach_nearest_airports(flights: DataFrame, airport_index: SiteIndex) -> DataFrame:
    """Add the nearest origin and destination airports, or null where none is in range."""
    for prefix in ("origin", "dest"):
        flights = airport_index.attach(
            flights, f"{prefix}_lat", f"{prefix}_lon", f"{prefix}_airport"
        )
    return flights


def flight_endpoint_columns() -> dict[str, Column]:
    """Return endpoint times and positions from a segment's ``first`` and ``last`` report."""
    return {
        "departure_ts": F.col("first.api_timestamp"),
        "origin_lat": F.col("first.latitude"),
        "origin_lon": F.col("first.longitude"),
        "arrival_ts": F.col("last.api_timestamp"),
        "dest_lat": F.col("last.latitude"),
        "dest_lon": F.col("last.longitude"),
    }


def add_flight_columns(summaries: DataFrame) -> DataFrame:
    """Add all flight columns except the id and airports to segment summaries."""
    flights = summaries.withColumns(
        {
            **flight_endpoint_columns(),
            "callsign": F.col("first.callsign"),
            "origin_country": F.col("first.origin_country"),
            "avg_altitude": F.try_divide("altitude_sum", "altitude_count"),
            "avg_speed": F.try_divide("speed_sum", "speed_count"),
            "state_count": F.col("row_count"),
        }
    )
    return add_flight_distance(add_flight_times(flights))


def summarize_flights(
    states: DataFrame,
    gap_seconds: int = GAP_SECONDS,
    min_seconds: int = MIN_FLIGHT_SECONDS,
    min_states: int = MIN_FLIGHT_STATES,
) -> DataFrame:
    """Aggregate raw reports to one row per flight, with all flight columns except the airports."""
    summaries = segmentation_rule(gap_seconds=gap_seconds).summarize(
        clean_states(states, FLIGHT_INPUT_COLUMNS),
        flight_aggregates(),
        keep=is_flight(min_seconds, min_states),
        numbered=True,
    )
    return (
        add_flight_columns(summaries.withColumnRenamed("run", "segment"))
        .withColumn("flight_id", flight_id())
        .select(
            *(
                name
                for name in schemas.FLIGHT_SCHEMA.names
                if not name.endswith("_airport")
            )
        )
    )


def build_flights(
    states: DataFrame, airports: DataFrame, gap_seconds: int = GAP_SECONDS
) -> DataFrame:
    """Build the flights table from raw reports, with one row per flight."""
    flights = summarize_flights(states, gap_seconds)
    with_airports = attach_nearest_airports(flights, SiteIndex.of_airports(airports))
    return with_airports.select(*schemas.FLIGHT_SCHEMA.names)


def build_refined_flights(
    states: DataFrame, airports: DataFrame, gap_seconds: int = OCEAN_GAP_SECONDS
) -> DataFrame:
    """Build flights that tolerate oceanic coverage gaps and are truncated at landing.

    ``landed`` indicates whether a landing was observed. A segment whose remaining reports are
    mostly on the ground is dropped.
    """
    reports = materialize(
        label_segments(
            states, (*ENDPOINT_FIELDS, "baro_altitude", "velocity"), gap_seconds
        )
        .withColumn("was_on_ground", F.col("previous.on_ground").eqNullSafe(True))
        .drop("previous")
    )
    summaries = (
        reports.join(_find_landing_times(reports), list(SEGMENT_KEY), "left")
        .filter(
            F.isnull("landing_ts") | (F.col("api_timestamp") <= F.col("landing_ts"))
        )
        # Grouping by the join key would stop AQE from splitting a very long (skewed) segment.
        .groupBy(flight_id().alias("flight_id"), "icao24")
        .agg(
            *segmentation_rule().aggregates(flight_aggregates()),
            F.count_if("on_ground").alias("ground_count"),
            F.isnotnull(F.max("landing_ts")).alias("landed"),
        )
        .filter(is_flight() & (2 * F.col("ground_count") <= F.col("row_count")))
    )
    with_airports = attach_nearest_airports(
        add_flight_columns(summaries), SiteIndex.of_airports(airports)
    )
    return with_airports.select(*schemas.FLIGHT_SCHEMA.names, "landed")


def _find_landing_times(reports: DataFrame) -> DataFrame:
    """Return the timestamp of each segment's first ground report after an airborne one."""
    takeoffs = (
        reports.filter(is_airborne())
        .groupBy(*SEGMENT_KEY)
        .agg(F.min("api_timestamp").alias("airborne_from"))
    )
    return (
        reports.filter(F.col("on_ground") & ~F.col("was_on_ground"))
        .join(takeoffs, list(SEGMENT_KEY))
        .filter(F.col("api_timestamp") > F.col("airborne_from"))
        .groupBy(*SEGMENT_KEY)
        .agg(F.min("api_timestamp").alias("landing_ts"))
    )


def diff_flights(old_flights: DataFrame, new_flights: DataFrame) -> DataFrame:
    """Return the flights that were inserted or deleted, or whose times or report count changed."""
    diff_columns = ("departure_ts", "arrival_ts", "state_count")
    before = old_flights.select("flight_id", F.struct(*diff_columns).alias("old"))
    after = new_flights.select("flight_id", F.struct(*diff_columns).alias("new"))
    change_type = (
        F.when(F.isnull("old"), "INSERT")
        .when(F.isnull("new"), "DELETE")
        .otherwise("UPDATE")
    )
    value_columns = [
        F.col(side)[name].alias(f"{side}_{name}")
        for side in ("old", "new")
        for name in diff_columns
    ]
    return (
        before.join(after, "flight_id", "full")
        .filter(~F.col("old").eqNullSafe(F.col("new")))
        .select("flight_id", change_type.alias("change_type"), *value_columns)
    )
