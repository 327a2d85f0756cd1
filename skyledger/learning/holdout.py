"""Time-based splits into training and holdout sets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.values import has_route

HOLDOUT_DAYS = 7


def in_last_days(df: DataFrame, days: int = HOLDOUT_DAYS) -> Column:
    """Return true for the ``days`` calendar days ending on the latest ``flight_date`` in ``df``."""
    latest_day = df.agg(F.unix_date(F.max("flight_date"))).first()[0] or 0
    return F.col("flight_date") > F.date_from_unix_date(F.lit(latest_day - days))


def split_routed_flights(flights: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split flights with a route into a training set and a holdout set (the table's last week)."""
    is_holdout = in_last_days(flights)
    routed_flights = flights.filter(has_route())
    return routed_flights.filter(~is_holdout), routed_flights.filter(is_holdout)
