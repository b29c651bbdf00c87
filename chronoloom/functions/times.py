"""Expressions for dates, timezone-naive timestamps (`timestamp_ntz`) and calendar attributes.

`date_format`, `date_trunc` and `unix_micros` convert a naive timestamp through the session time zone, which shifts
times that fall in a daylight saving gap. The expressions here avoid that conversion.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from chronoloom.functions import ColumnOrName, column

# Sentinel end values for the current (open-ended) version of a record.
OPEN_END_DATE = date(2999, 12, 31)
OPEN_END_TIMESTAMP = datetime(2999, 12, 31, 23, 59, 59)

EPOCH = datetime(1970, 1, 1)


def to_naive_utc(value: datetime) -> datetime:
    """Convert to a naive UTC datetime. A naive input is assumed to be in UTC already."""
    return value.replace(tzinfo=None) - (value.utcoffset() or timedelta())


def instant(value: datetime) -> Column:
    """Return a `timestamp_ntz` literal."""
    return F.lit(to_naive_utc(value).isoformat(sep=" ")).cast("timestamp_ntz")


def parse_timestamp(text: ColumnOrName, *formats: str) -> Column:
    """Parse a `timestamp_ntz` using the first matching Spark datetime pattern in `formats`; null if none matches."""
    # `try_to_timestamp` returns only timezone-aware timestamps, so parse as UTC and convert back to naive UTC.
    utc_text = F.concat(text, F.lit(" Z"))
    parsed = F.coalesce(
        *(F.try_to_timestamp(utc_text, F.lit(f"{fmt} X")) for fmt in formats)
    )
    return instant(EPOCH) + F.unix_micros(parsed) * F.lit(timedelta(microseconds=1))


def truncate_to_date(timestamp: ColumnOrName) -> Column:
    return column(timestamp).cast("date")


def start_of_day(day: ColumnOrName) -> Column:
    return column(day).cast("timestamp_ntz")


def truncate_to_hour(timestamp: ColumnOrName) -> Column:
    return start_of_day(truncate_to_date(timestamp)) + F.make_dt_interval(
        hours=F.hour(timestamp)
    )


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact number of seconds from `start` to `end`, as a decimal with six places."""
    return (column(end) - column(start)).cast("decimal(18,6)")


def floor_seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of seconds from `start` to `end`, rounded down."""
    return F.floor(seconds_between(start, end)).cast("long")


def epoch_seconds(timestamp: ColumnOrName) -> Column:
    return seconds_between(instant(EPOCH), timestamp)


def format_timestamp(timestamp: ColumnOrName) -> Column:
    """Format as `YYYY-MM-DD HH:MM:SS`. Reports use strings for end times because pandas cannot hold the year 2999."""
    return F.substring(column(timestamp).cast("string"), 1, 19)


def format_timestamp_micros(timestamp: ColumnOrName) -> Column:
    """Format as `YYYY-MM-DD HH:MM:SS.ffffff`."""
    fraction = F.substring(column(timestamp).cast("string"), 21, 6)
    return F.concat(format_timestamp(timestamp), F.lit("."), F.rpad(fraction, 6, "0"))


def date_key(day: ColumnOrName) -> Column:
    """Return the date as a yyyymmdd integer."""
    return F.year(day) * 10_000 + F.month(day) * 100 + F.dayofmonth(day)


def day_of_week(day: ColumnOrName) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return F.dayofweek(day) - 1


def is_weekend(day: ColumnOrName) -> Column:
    return F.weekday(day) >= 5


def week_start(day: ColumnOrName) -> Column:
    """Return the Monday on or before `day`."""
    return F.date_sub(day, F.weekday(day))


def calendar_columns(day: ColumnOrName) -> list[Column]:
    """Return the date dimension columns. Only weekends count as holidays, and the fiscal year is the calendar year."""
    return [
        date_key(day).alias("date_key"),
        column(day).alias("date_actual"),
        F.year(day).alias("year"),
        F.quarter(day).alias("quarter"),
        F.month(day).alias("month"),
        F.weekofyear(day).alias("week"),
        F.dayofmonth(day).alias("day_of_month"),
        day_of_week(day).alias("day_of_week"),
        (~is_weekend(day)).alias("is_weekday"),
        is_weekend(day).alias("is_holiday"),
        F.year(day).alias("fiscal_year"),
    ]
