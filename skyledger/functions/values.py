"""Helper expressions for report and flight columns."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def expand_struct_once(struct: Column) -> Column:
    """Expand an expensive struct expression into columns, evaluating it only once.

    Predicate pushdown through a projection duplicates the expression for every reference in the
    filter. A generator blocks that pushdown, even if it yields a single row.
    """
    return F.inline(F.array(struct))


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null. Spark sorts NaN above all numbers and propagates it through sums."""
    return F.nanvl(value, F.lit(None).cast("double"))


def is_number(value: ColumnOrName) -> Column:
    """Return true when the value is neither null nor NaN.

    Spark orders NaN above infinity. Unlike ``isnan``, this comparison is pushed down to Parquet.
    """
    return F.isnotnull(value) & (column(value) <= math.inf)


def is_finite(value: ColumnOrName) -> Column:
    """Return true for finite numbers, false for NaN or infinite values, and null for null."""
    return F.abs(value) < math.inf


def clamp(value: ColumnOrName, lower_bound: float, upper_bound: float) -> Column:
    """Clamp a non-null value to ``[lower_bound, upper_bound]``."""
    return F.least(F.greatest(value, F.lit(lower_bound)), F.lit(upper_bound))


def is_airborne() -> Column:
    """Return true when ``on_ground`` is false. A null flag does not count as airborne."""
    return ~F.col("on_ground")


def has_aircraft_position() -> Column:
    """Return true when a report has an aircraft ID and neither coordinate is null or NaN."""
    return F.isnotnull("icao24") & is_number("latitude") & is_number("longitude")


def has_route() -> Column:
    """Return true when a flight's origin and destination airports are non-null and different."""
    return F.col("origin_airport") != F.col("dest_airport")


def carrier_code(callsign: ColumnOrName = "callsign") -> Column:
    """Extract the first three characters of a callsign, without normalization."""
    return F.substring(callsign, 1, 3)
