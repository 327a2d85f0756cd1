"""Filtering and deduplication of raw position reports."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.functions.values import (
    ColumnOrName,
    column,
    has_aircraft_position,
    is_number,
    nan_to_null,
)

REPORT_KEY = ("icao24", "api_timestamp")

# Sort order for deduplication: keep the earliest ingested row; the other columns break ties.
REPORT_ORDER = (
    "ingested_at",
    *(
        name
        for name in schemas.BRONZE_SCHEMA.names
        if name not in (*REPORT_KEY, "ingested_at")
    ),
)


def get_sort_columns(columns: Sequence[str]) -> tuple[str, ...]:
    """Return the prefix of ``REPORT_ORDER`` that determines the values of ``columns``.

    Later columns only break ties between rows that already agree on these, so they can be pruned.
    """
    indices = [REPORT_ORDER.index(name) for name in columns if name not in REPORT_KEY]
    return REPORT_ORDER[: max(indices, default=0) + 1]


def first_report_agg(columns: Sequence[str]) -> Column:
    """Aggregate duplicates to the first row by ``REPORT_ORDER``, as a struct named ``report``."""
    return F.min(F.struct(*get_sort_columns(columns))).alias("report")


def unpack_report_columns(columns: Sequence[str]) -> list[Column]:
    """Unpack ``columns`` from the key and the ``first_report_agg`` struct, with NaN as null."""

    def unpack(name: str) -> Column:
        value = F.col("report")[name]
        is_double = schemas.BRONZE_SCHEMA[name].dataType == schemas.DOUBLE
        return (nan_to_null(value) if is_double else value).alias(name)

    return [F.col(name) if name in REPORT_KEY else unpack(name) for name in columns]


def drop_missing_positions(states: DataFrame) -> DataFrame:
    """Drop reports that lack an ICAO address or a position."""
    return states.filter(has_aircraft_position())


def dedupe_states(states: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Deduplicate to one report per aircraft and poll, independent of input order.

    Uses an aggregate rather than a window, so partial aggregation removes the duplicates of a
    skewed address before the shuffle. Returns ``columns``, or all bronze columns by default.
    """
    columns = columns or schemas.BRONZE_SCHEMA.names
    # Timestamp goes first: the aggregate sorts by key, and bronze is nearly in time order already.
    grouped = states.groupBy("api_timestamp", "icao24")
    return grouped.agg(first_report_agg(columns)).select(
        *unpack_report_columns(columns)
    )


def clean_states(states: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return one report with a position per aircraft and poll.

    Filtering runs first, so a duplicate with a position is kept over an earlier one without.
    """
    return dedupe_states(drop_missing_positions(states), columns)


def get_timestamped_reports(states: DataFrame, *columns: str) -> DataFrame:
    """Return the report key and ``columns`` of cleaned reports with a non-null timestamp."""
    return clean_states(
        states.filter(F.isnotnull("api_timestamp")), (*REPORT_KEY, *columns)
    )


@dataclass(frozen=True)
class Box:
    """Inclusive latitude and longitude bounds. Each bound is optional."""

    lamin: float | None = None
    lamax: float | None = None
    lomin: float | None = None
    lomax: float | None = None

    def holds(
        self, lat: ColumnOrName = "latitude", lon: ColumnOrName = "longitude"
    ) -> Column:
        """Check if a position is inside; never null. A missing coordinate fails any bound on it."""
        is_inside = F.lit(True)
        for coord, lower, upper in (
            (lat, self.lamin, self.lamax),
            (lon, self.lomin, self.lomax),
        ):
            if lower is not None:
                is_inside &= is_number(coord) & (column(coord) >= lower)
            if upper is not None:
                is_inside &= is_number(coord) & (column(coord) <= upper)
        return is_inside


GLOBAL_BBOX = Box()


def filter_bbox(
    states: DataFrame,
    lamin: float | None = None,
    lamax: float | None = None,
    lomin: float | None = None,
    lomax: float | None = None,
) -> DataFrame:
    """Keep the reports inside the ``Box`` with these bounds."""
    return states.filter(Box(lamin, lamax, lomin, lomax).holds())
