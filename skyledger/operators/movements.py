"""Detect takeoffs, landings, ground dwells, turns and position jumps from cleaned reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import MINUTE
from skyledger.functions.geo import haversine_km, heading_change
from skyledger.functions.values import is_airborne, is_number
from skyledger.operators.cleaning import REPORT_KEY, get_timestamped_reports
from skyledger.operators.flights import GAP_SECONDS
from skyledger.operators.proximity import SiteIndex
from skyledger.operators.timeline import Runs, with_previous, with_recent_previous
from skyledger.operators.tracks import MAX_SPEED, POSITION_COLUMNS, step_km

MAX_TURN_STEP_SECONDS = 2 * MINUTE


def detect_takeoffs_and_landings(
    states: DataFrame, airports: DataFrame, max_gap: int = GAP_SECONDS
) -> DataFrame:
    """Return each ``on_ground`` transition, with the airport nearest to the on-ground report."""
    fields = ("on_ground", *POSITION_COLUMNS)
    on_ground = F.col("on_ground")
    reports = get_timestamped_reports(states, "callsign", *fields).filter(
        on_ground.isNotNull()
    )
    steps = with_recent_previous(reports, ["icao24"], "api_timestamp", fields, max_gap)
    events = steps.filter(on_ground != F.col("previous.on_ground"))
    ground_position = (
        F.when(on_ground, F.col(name)).otherwise(F.col("previous")[name])
        for name in POSITION_COLUMNS
    )
    return (
        SiteIndex.of_airports(airports)
        .attach(events, *ground_position, "airport_icao")
        .withColumn("event_type", F.when(on_ground, "LANDING").otherwise("TAKEOFF"))
        .select(
            *REPORT_KEY, "event_type", "callsign", *POSITION_COLUMNS, "airport_icao"
        )
    )


def detect_ground_dwells(
    states: DataFrame,
    airports: DataFrame,
    min_seconds: int = 5 * MINUTE,
    max_gap: int = GAP_SECONDS,
) -> DataFrame:
    """Return continuous on-ground periods, each with the airport nearest to its first position."""

    def is_run_boundary(previous: Column, current: Column) -> Column:
        gap = current["api_timestamp"] - previous["api_timestamp"]
        return (gap > max_gap) | (current["on_ground"] != previous["on_ground"])

    fields = ("on_ground", *POSITION_COLUMNS)
    start = F.col("first.api_timestamp")
    end = F.col("last.api_timestamp")
    dwells = Runs(["icao24"], fields, is_run_boundary).summarize(
        get_timestamped_reports(states, *fields).filter(F.isnotnull("on_ground")),
        keep=F.col("first.on_ground") & (end - start >= min_seconds),
    )
    return (
        SiteIndex.of_airports(airports)
        .attach(dwells, "first.latitude", "first.longitude", "airport_icao")
        .select(
            "icao24",
            start.alias("start_ts"),
            end.alias("end_ts"),
            (end - start).alias("dwell_seconds"),
            F.col("row_count").alias("state_count"),
            "airport_icao",
        )
    )


def callsign_history(states: DataFrame) -> DataFrame:
    """Build SCD Type 2 callsign history per aircraft; each interval ends where the next begins."""
    runs = Runs(
        ["icao24"],
        ["callsign"],
        lambda previous, current: previous["callsign"] != current["callsign"],
    )
    intervals = runs.summarize(
        get_timestamped_reports(states, "callsign").filter(F.col("callsign") != "")
    ).select(
        "icao24",
        F.col("first.api_timestamp").alias("valid_from"),
        F.col("last.api_timestamp").alias("last_seen"),
        "first.callsign",
        F.col("row_count").alias("state_count"),
    )
    with_sort_key = intervals.withColumn("countdown", -F.col("valid_from"))
    history = with_previous(
        with_sort_key, ["icao24"], "countdown", {"valid_to": F.col("valid_from")}
    )
    return history.select(
        "icao24", "valid_from", "valid_to", "last_seen", "callsign", "state_count"
    )


def detect_position_jumps(states: DataFrame, max_speed: float = MAX_SPEED) -> DataFrame:
    """Return reports whose implied speed since the previous report exceeds ``max_speed`` m/s."""
    gap = F.col("api_timestamp") - F.col("previous.api_timestamp")
    distance_km = haversine_km(
        "previous.latitude", "previous.longitude", *POSITION_COLUMNS
    )
    implied_speed = 1000 * distance_km / gap
    jumps = with_previous(
        get_timestamped_reports(states, *POSITION_COLUMNS),
        ["icao24"],
        "api_timestamp",
        {"previous": F.struct("api_timestamp", *POSITION_COLUMNS)},
        keep=implied_speed > max_speed,
    )
    return jumps.select(
        *REPORT_KEY,
        *POSITION_COLUMNS,
        gap.alias("gap_seconds"),
        distance_km.alias("jump_km"),
        implied_speed.alias("implied_speed"),
    )


def detect_go_arounds(
    states: DataFrame,
    airports: DataFrame,
    max_altitude_m: float = 1000,
    radius_km: float = 15,
    min_vertical_rate: float = 2.0,
    max_speed: float = 180,
    max_vertical_rate: float = 25,
) -> DataFrame:
    """Detect aborted approaches: a low-altitude descent near an airport followed by a climb.

    Intervening level-flight reports are ignored, but an on-ground report means that the aircraft
    landed. The airport and the altitude come from the last descending report.

    To avoid false positives when two aircraft share an ICAO address, both reports must have the
    same callsign, and the implied ground speed and vertical rate must not exceed ``max_speed``
    and ``max_vertical_rate``.
    """
    fields = (
        "callsign",
        "on_ground",
        "vertical_rate",
        "baro_altitude",
        *POSITION_COLUMNS,
    )
    vertical_rate = F.col("vertical_rate")
    previous = F.col("previous")
    reports = get_timestamped_reports(states, *fields).filter(
        F.col("on_ground")
        | (is_airborne() & (F.abs(vertical_rate) >= min_vertical_rate))
    )
    was_approaching = (previous["vertical_rate"] < 0) & (
        previous["baro_altitude"] < max_altitude_m
    )
    steps = with_recent_previous(
        reports, ["icao24"], "api_timestamp", fields, 3 * MINUTE
    )
    gap = F.col("api_timestamp") - previous["api_timestamp"]
    is_same_aircraft = (
        previous["callsign"].eqNullSafe(F.col("callsign"))
        & (1000 * step_km() <= max_speed * gap)
        & (
            F.abs(F.col("baro_altitude") - previous["baro_altitude"])
            <= max_vertical_rate * gap
        )
    )
    starts_climb = (
        was_approaching & ~previous["on_ground"] & is_airborne() & (vertical_rate > 0)
    )
    candidates = steps.filter(starts_climb & is_same_aircraft)
    return (
        SiteIndex.of_airports(airports, radius_km)
        .attach(candidates, "previous.latitude", "previous.longitude", "airport_icao")
        .filter(F.isnotnull("airport_icao"))
        .select(
            *REPORT_KEY,
            "callsign",
            "airport_icao",
            previous["baro_altitude"].alias("lowest_m"),
        )
    )


def detect_sharp_turns(states: DataFrame, max_turn: float = 120) -> DataFrame:
    """Detect turns of more than ``max_turn`` degrees between two consecutive airborne reports."""
    return (
        _compute_turns(states)
        .select(
            *REPORT_KEY,
            *POSITION_COLUMNS,
            F.col("previous.true_track").alias("prev_track"),
            "true_track",
            F.abs("turn").alias("turn_degrees"),
        )
        .filter(F.col("turn_degrees") > max_turn)
    )


def detect_holding_patterns(
    states: DataFrame, min_turn: float = 20, max_turn: float = 120
) -> DataFrame:
    """Detect runs of consecutive turns in the same direction that total at least 360 degrees."""

    def is_run_boundary(previous: Column, current: Column) -> Column:
        has_gap = current["previous"]["api_timestamp"] != previous["api_timestamp"]
        return has_gap | (current["direction"] != previous["direction"])

    turns = (
        _compute_turns(states)
        .filter(F.abs("turn").between(min_turn, max_turn))
        .withColumn("direction", F.when(F.col("turn") > 0, "RIGHT").otherwise("LEFT"))
    )
    total_degrees = F.round(F.abs("turned"), 2)
    holds = Runs(["icao24"], ["direction", "previous"], is_run_boundary).summarize(
        turns, {"turned": (F.sum, F.col("turn"))}, keep=total_degrees >= 360
    )
    return holds.select(
        "icao24",
        F.col("first.previous.api_timestamp").alias("start_ts"),
        F.col("last.api_timestamp").alias("end_ts"),
        "first.previous.latitude",
        "first.previous.longitude",
        "first.direction",
        total_degrees.alias("turn_degrees"),
        F.floor(total_degrees / 360).cast("int").alias("full_loops"),
    )


def _compute_turns(states: DataFrame) -> DataFrame:
    """Pair consecutive airborne reports with a heading and add the heading change as ``turn``."""
    fields = ("on_ground", "true_track", *POSITION_COLUMNS)
    steps = with_recent_previous(
        get_timestamped_reports(states, *fields),
        ["icao24"],
        "api_timestamp",
        fields,
        MAX_TURN_STEP_SECONDS,
    )
    return (
        steps.filter(is_airborne() & ~F.col("previous.on_ground"))
        .withColumn(
            "turn", F.round(heading_change("previous.true_track", "true_track"), 2)
        )
        .filter(is_number("turn"))
    )
