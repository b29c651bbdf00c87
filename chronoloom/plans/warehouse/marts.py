"""The calendar and the five reporting marts, all derived from the product history."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronoloom.functions.times import (
    calendar_columns,
    date_key,
    truncate_to_date,
    instant,
)
from chronoloom.operators.changes import is_delete
from chronoloom.plans.warehouse.statuses import OUT_OF_STOCK, STOPPED, has_status


def build_history_calendar(history: DataFrame) -> DataFrame:
    """Return a calendar row for each history row's capture date. Dates can repeat, and days without changes are omitted."""
    return history.select(calendar_columns(truncate_to_date("load_dttm")))


def get_current_versions(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return versions that end after `as_of` or have a stopped status, excluding deletes."""
    return history.where(
        ~is_delete() & ((F.col("valid_to_dttm") > instant(as_of)) | has_status(STOPPED))
    )


def get_outdated_versions(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return versions that ended before `as_of`, plus all deletes."""
    return history.where((F.col("valid_to_dttm") < instant(as_of)) | is_delete())


def join_calendar(changes: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add the date key and the weekday and holiday flags for each row's capture date."""
    # Deduplicate to one row per day to limit the broadcast size and prevent join fan-out.
    days = calendar.select("date_key", "is_weekday", "is_holiday").distinct()
    return changes.withColumn("date_key", date_key(truncate_to_date("load_dttm"))).join(
        F.broadcast(days), "date_key"
    )


def get_dated_versions(
    history: DataFrame, calendar: DataFrame, condition: Column
) -> DataFrame:
    """Return the distinct open or closed versions matching `condition`, joined to the calendar."""
    return join_calendar(
        history.where(condition).drop("deleted_flg", "deleted_dttm").distinct(),
        calendar,
    )


def build_marts(
    history: DataFrame, calendar: DataFrame, as_of: datetime
) -> dict[str, DataFrame]:
    return {
        "actual": get_current_versions(history, as_of),
        "outdated": get_outdated_versions(history, as_of),
        "out_of_stock": get_dated_versions(history, calendar, has_status(OUT_OF_STOCK)),
        "stopped": get_dated_versions(history, calendar, has_status(STOPPED)),
        "deleted": get_dated_versions(history, calendar, is_delete()),
    }
