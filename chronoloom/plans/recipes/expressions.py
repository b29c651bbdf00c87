"""String, datetime and numeric expressions over the change log that do not depend on Spark session settings."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoloom.functions.hashing import (
    NULL_STRING_SENTINEL,
    NULL_TIMESTAMP_SENTINEL,
    content_hash,
    epoch_text,
)
from chronoloom.functions.times import (
    calendar_columns,
    date_key,
    truncate_to_date,
    day_of_week,
    epoch_seconds,
    instant,
    parse_timestamp,
    seconds_between,
    floor_seconds_between,
)
from chronoloom.operators.changes import OPERATION_COL
from chronoloom.operators.load_history import END_TIME_OFFSET, BATCH_TIME_COL
from chronoloom.plans import RUN_TIME
from chronoloom.plans.warehouse.log import HASHED_FIELDS, read_log
from chronoloom.sources.inputs import read_source
from chronoloom.sources.schemas import LINES_TABLE

ENTRY_FORMATS = ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd", "yyyy/MM/dd HH:mm:ss")


def null_filled_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace null statuses and update times with the sentinel values used by the content hash."""
    status = F.coalesce("status_nm", F.lit(NULL_STRING_SENTINEL))
    update_time = F.coalesce("update_dttm", instant(NULL_TIMESTAMP_SENTINEL))
    return _select_change_columns(
        spark, data_dir, status_nm=status, update_dttm=update_time
    )


def change_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate the operation and status into a label, which is null if the status is null."""
    return _select_change_columns(
        spark, data_dir, caption=F.concat(OPERATION_COL, F.lit(": "), "status_nm")
    )


def binary_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the content hash as a 32-byte digest, for systems that store hashes as binary."""
    return _select_change_columns(
        spark, data_dir, digest=F.unhex(content_hash(HASHED_FIELDS))
    )


def update_epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the update time to Unix epoch seconds, including fractional seconds."""
    return _select_change_columns(
        spark, data_dir, update_epoch=epoch_seconds("update_dttm").cast("double")
    )


def update_times_in_utc(
    spark: SparkSession, data_dir: str, source_zone: str = "UTC"
) -> DataFrame:
    """Convert the update time to UTC from `source_zone`, the time zone in which the source writes timestamps."""
    return _select_change_columns(
        spark,
        data_dir,
        update_utc=F.convert_timezone(F.lit(source_zone), F.lit("UTC"), "update_dttm"),
    )


def ages_at_run_time(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Compute each change's age at `run_time`, which replaces the system clock to keep steps and reruns consistent."""
    run_timestamp = instant(run_time)
    return _select_change_columns(
        spark,
        data_dir,
        run_dttm=run_timestamp,
        age_seconds=floor_seconds_between("load_dttm", run_timestamp),
    )


def closing_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the end timestamp that each change's batch assigns to the versions it closes."""
    return _select_change_columns(
        spark, data_dir, closing_dttm=F.col(BATCH_TIME_COL) - END_TIME_OFFSET
    )


def landed_entry_times(
    spark: SparkSession, data_dir: str, formats: Sequence[str] = ENTRY_FORMATS
) -> DataFrame:
    """Parse each landing line's last field as a timestamp using the first matching format, or null if none match."""
    processed_time = parse_timestamp(F.substring_index("line_text", "|", -1), *formats)
    return read_source(spark, data_dir, LINES_TABLE).select(
        "line_id", processed_time.alias("processed_dttm")
    )


def capture_date_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension key for each capture date."""
    return _select_change_columns(
        spark, data_dir, date_key=date_key(truncate_to_date("load_dttm"))
    )


def creation_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year, quarter, month, week and day of each distinct product creation date."""
    dates_df = (
        read_log(spark, data_dir)
        .select(truncate_to_date("create_dttm").alias("day"))
        .dropna()
        .distinct()
    )
    return dates_df.select(calendar_columns("day"))


def capture_weekdays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day of week of each capture date (0 = Sunday, 6 = Saturday)."""
    return _select_change_columns(
        spark, data_dir, day_of_week=day_of_week(truncate_to_date("load_dttm"))
    )


def converted_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast numbers and timestamps to and from strings, as in an export and re-import. Rounding is half-even."""
    load_time_str = F.col("load_dttm").cast("string")
    return _select_change_columns(
        spark,
        data_dir,
        id_text=F.col("id").cast("string"),
        epoch_text=epoch_text("load_dttm"),
        load_text=load_time_str,
        load_dttm=load_time_str.cast("timestamp_ntz"),
        load_date=truncate_to_date("load_dttm"),
        load_year=F.left(load_time_str, F.lit(4)).cast("int"),
        lag_hours=F.bround(_lag_hours()).cast("int"),
    )


def delivery_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lag in hours between each change's capture time and batch time."""
    return _select_change_columns(spark, data_dir, lag_hours=_lag_hours())


def rounded_delivery_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round the delivery lag to the nearest hour, using half-even rounding to avoid an upward bias in sums."""
    return _select_change_columns(
        spark, data_dir, lag_hours=F.bround(_lag_hours()).cast("long")
    )


def completed_lag_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round the delivery lag down to whole hours."""
    return _select_change_columns(spark, data_dir, lag_hours=F.floor(_lag_hours()))


def _lag_hours() -> Column:
    return seconds_between("load_dttm", BATCH_TIME_COL).cast("double") / 3600


def _select_change_columns(
    spark: SparkSession, data_dir: str, **columns: Column
) -> DataFrame:
    return read_log(spark, data_dir).select(
        "change_seq", *(expr.alias(name) for name, expr in columns.items())
    )
