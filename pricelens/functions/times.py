"""Date and time expressions in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    timestamp_seconds,
    unix_seconds,
)

from pricelens.functions.text import ColumnOrName

HOUR = 3600
DAY = 24 * HOUR


def period_index(timestamp: ColumnOrName, period_seconds: int) -> Column:
    """Return the number of complete periods between the Unix epoch and the timestamp."""
    return floor(unix_seconds(timestamp) / period_seconds)


def utc_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def utc_hour(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour in UTC."""
    return timestamp_seconds(period_index(timestamp, HOUR) * HOUR)
