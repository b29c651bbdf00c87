"""Entry points for the product reports. Each runs on a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from chronoloom.functions.hashing import deterministic_uniform
from chronoloom.operators.changes import OPERATION_COL
from chronoloom.plans.products import daily, sequences
from chronoloom.plans.warehouse.log import read_log
from chronoloom.scratch import create_scratch_dir
from chronoloom.sources.tables import publish


def calendar_continuous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a calendar with exactly one row per day in the log's date range, including days without changes."""
    return publish(
        daily.build_calendar(read_log(spark, data_dir)),
        create_scratch_dir(spark, "calendar"),
    )


def daily_status_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish end-of-day product counts by status."""
    return publish(
        daily.count_daily_stock_by_status(read_log(spark, data_dir)),
        create_scratch_dir(spark, "mart"),
    )


def weekly_activity_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish weekly product change counts, split into weekdays and weekends."""
    return publish(
        daily.aggregate_weekly_activity(read_log(spark, data_dir)),
        create_scratch_dir(spark, "mart"),
    )


def approx_active_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct products changed in the trailing 1, 7 and 28 days, for every day."""
    return daily.estimate_active_products(read_log(spark, data_dir))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency of each status transition and the time elapsed before it."""
    return sequences.summarize_transitions(read_log(spark, data_dir))


def approx_dwell_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 dwell times for each status."""
    return sequences.estimate_dwell_times(read_log(spark, data_dir))


def stock_out_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each out-of-stock episode with its duration and the state that ended it."""
    return sequences.compute_stock_out_durations(read_log(spark, data_dir))


def product_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the milestones and outcome of each product lifecycle. A reused ID starts a new lifecycle."""
    return sequences.build_lifecycles(read_log(spark, data_dir))


def late_changes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late-arriving and out-of-order changes per daily batch."""
    return sequences.summarize_late_changes(read_log(spark, data_dir))


def sample_products(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Return all changes for a deterministic 10% product sample, flagging a nested 1% sample. Needs no shuffle."""
    sample_value = deterministic_uniform("id", seed)
    sampled = (
        read_log(spark, data_dir)
        .where(sample_value < 0.1)
        .withColumn("in_one_percent", sample_value < 0.01)
    )
    return sampled.select(
        "change_seq", "id", "status_nm", OPERATION_COL, "load_dttm", "in_one_percent"
    )
