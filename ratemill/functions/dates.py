"""Date and timestamp helpers. All calculations use UTC, regardless of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    datediff,
    explode,
    floor,
    lit,
    sequence,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

from ratemill.functions import ColumnOrName, as_column

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400
DAYS_PER_WEEK = 7

_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def to_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a datetime as a UTC timestamp literal."""
    return lit(to_utc(timestamp))


def parse_date(text: ColumnOrName) -> Column:
    """Parse a strict ``yyyy-MM-dd`` string, returning null for other formats and invalid dates."""
    text = as_column(text)
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def iso_date(date: ColumnOrName) -> Column:
    """Format a date as ``yyyy-MM-dd``."""
    return as_column(date).cast("string")


def week_start(date: ColumnOrName) -> Column:
    """Return the Monday on or before a date."""
    return trunc(date, "week")


def month_start(date: ColumnOrName) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date, "month")


def week_label(previous_week: ColumnOrName, current_week: ColumnOrName) -> Column:
    """Two compared weeks as text, such as ``2025-01-06/2025-01-13``."""
    return concat(iso_date(previous_week), lit("/"), iso_date(current_week))


def time_slot(timestamp: ColumnOrName, seconds: int) -> Column:
    """Return the index of the epoch-aligned time bucket of length ``seconds`` that contains a timestamp."""
    return floor(unix_seconds(timestamp) / seconds)


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_slot(timestamp, SECONDS_PER_DAY).cast("int"))


def utc_midnight(date: ColumnOrName) -> Column:
    """Return the timestamp of midnight UTC at the start of a date."""
    return timestamp_seconds(unix_date(date).cast("long") * SECONDS_PER_DAY)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from ``start`` to ``end``, including the fractional part."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND


def days_inclusive(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of days from ``start`` to ``end``, inclusive."""
    return datediff(end, start).cast("long") + 1


def explode_date_range(
    df: DataFrame, col_name: str, start: ColumnOrName, end: ColumnOrName
) -> DataFrame:
    """Explode each row into one row per date from ``start`` to ``end``, inclusive. A reversed range yields no rows."""
    start, end = unix_date(start), unix_date(end)
    exploded_df = df.withColumn(
        col_name, explode(when(start <= end, sequence(start, end)))
    )
    return exploded_df.withColumn(col_name, date_from_unix_date(col_name))
