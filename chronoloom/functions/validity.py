"""Validity period predicates. Comparing date columns with date literals allows pushdown to the Parquet scan."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

EFFECTIVE_FROM = "effective_from_date"
EFFECTIVE_TO = "effective_to_date"


def is_valid_on(day: date) -> Column:
    """Check whether a version is valid on `day`. The start date is inclusive and the end date is exclusive."""
    return (F.col(EFFECTIVE_FROM) <= day) & (F.col(EFFECTIVE_TO) > day)


def is_valid_at(timestamp: datetime) -> Column:
    """Check whether a version starts before `timestamp` and ends at or after it, treating its dates as midnight.

    Equivalent to `is_valid_on` for that day, except at exactly midnight, when the previous day applies.
    """
    return is_valid_on((timestamp - timedelta(microseconds=1)).date())


def is_nonempty_period() -> Column:
    """Check that the validity period is neither empty nor inverted, and that both dates are non-null."""
    return F.col(EFFECTIVE_FROM) < F.col(EFFECTIVE_TO)
