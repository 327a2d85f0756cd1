"""UTC date and time helpers that use epoch arithmetic, independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.values import ColumnOrName, column

MINUTE = 60
HOUR = 3_600
DAY = 86_400
MICROS_PER_SECOND = 1_000_000

_ZONE_OFFSET_PATTERN = r"[+-]\d\d:?\d\d$"


def as_utc(timestamp: datetime | None) -> datetime:
    """Convert a datetime to UTC, defaulting to now. Naive datetimes are treated as UTC."""
    if timestamp is None:
        return datetime.now(UTC)
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def period_index(epoch_seconds: ColumnOrName, period_seconds: int) -> Column:
    """Return the number of whole periods of ``period_seconds`` since the epoch."""
    return F.floor(column(epoch_seconds) / period_seconds)


def period_start(epoch_seconds: ColumnOrName, period_seconds: int) -> Column:
    """Return the start timestamp of the period containing ``epoch_seconds``."""
    return F.timestamp_seconds(
        period_index(epoch_seconds, period_seconds) * period_seconds
    )


def periods_between(
    start: ColumnOrName, end: ColumnOrName, period_seconds: int
) -> Column:
    """Return the indices of all periods that overlap the closed interval ``[start, end]``."""
    return F.sequence(
        period_index(start, period_seconds), period_index(end, period_seconds)
    )


def utc_date(epoch_seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a UTC date."""
    return F.date_from_unix_date(period_index(epoch_seconds, DAY).try_cast("int"))


def utc_hour(epoch_seconds: ColumnOrName) -> Column:
    """Extract the UTC hour (0 to 23) from epoch seconds."""
    return F.pmod(period_index(epoch_seconds, HOUR), F.lit(24)).cast("int")


def week_start(date: ColumnOrName) -> Column:
    """Return the Monday on or before a date."""
    return F.trunc(date, "week")


def parse_instant(text: ColumnOrName) -> Column:
    """Parse an ISO-8601 instant as a timestamp. Return null if invalid or missing a time zone."""
    text = column(text)
    has_time = F.substring(text, 11, 1) == "T"
    has_zone = text.endswith("Z") | text.rlike(_ZONE_OFFSET_PATTERN)
    return F.when(has_time & has_zone, text.try_cast("timestamp"))


def format_instant(timestamp: ColumnOrName) -> Column:
    """Write a timestamp like ``2025-03-17T00:01:02.000300Z``, leaving out a zero fraction."""
    seconds = F.unix_seconds(timestamp)
    micros = F.pmod(F.unix_micros(timestamp), F.lit(MICROS_PER_SECOND))
    minute = F.pmod(period_index(seconds, MINUTE), F.lit(60))
    return F.concat(
        utc_date(seconds).cast("string"),
        F.format_string(
            "T%02d:%02d:%02d", utc_hour(seconds), minute, F.pmod(seconds, F.lit(60))
        ),
        F.when(micros == 0, "Z").otherwise(F.format_string(".%06dZ", micros)),
    )
