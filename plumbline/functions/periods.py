"""UTC calendar periods, computed from the Unix epoch so they are independent of the session time zone."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    timestamp_seconds,
    trunc,
    unix_micros,
    unix_seconds,
)

from plumbline.functions.values import ColumnOrName

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def utc_date(instant: ColumnOrName) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def week_start(instant: ColumnOrName) -> Column:
    """Return the Monday of the timestamp's UTC week."""
    return trunc(utc_date(instant), "week")


def month_start(instant: ColumnOrName) -> Column:
    return trunc(utc_date(instant), "month")


def hour_start(instant: ColumnOrName) -> Column:
    return timestamp_seconds(
        floor(unix_seconds(instant) / SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed time in fractional 24-hour days; negative if ``end`` is before ``start``."""
    return (unix_micros(end) - unix_micros(start)) / (SECONDS_PER_DAY * 1_000_000)


def start_of_day(day: date) -> datetime:
    return datetime.combine(day, time(), UTC)


def start_of_week(day: date) -> date:
    return day - timedelta(days=day.weekday())


def start_of_month(day: date, month_offset: int = 0) -> date:
    year_offset, month_index = divmod(day.month - 1 + month_offset, 12)
    return date(day.year + year_offset, month_index + 1, 1)
