"""Individual steps of a history load, for previewing the last run before it is merged."""

from pyspark.sql import DataFrame, SparkSession

from chronoloom.operators.changes import OPERATION_COL, mark_tombstones
from chronoloom.operators.load_history import (
    close_versions,
    get_latest_close_times,
    open_versions,
)
from chronoloom.plans.warehouse.layers import VERSION_SCHEMA
from chronoloom.plans.warehouse.log import read_log, validate_and_hash
from chronoloom.plans.warehouse.queries import (
    format_valid_to,
    build_warehouse_with_last_run_staged,
)


def change_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each log row's content hash, which staging uses to detect rows that are already loaded."""
    return validate_and_hash(read_log(spark, data_dir)).select(
        "change_seq", "id", "hash"
    )


def history_after_closing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the versions from earlier runs, with end times set by the last run's updates and deletes."""
    warehouse = build_warehouse_with_last_run_staged(read_log(spark, data_dir))
    close_times = get_latest_close_times(open_versions(warehouse.stage.read()))
    return format_valid_to(
        close_versions(warehouse.history.read(), close_times).select(
            VERSION_SCHEMA.names
        )
    )


def opened_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the new versions inserted by the last run."""
    return format_valid_to(
        open_versions(
            build_warehouse_with_last_run_staged(read_log(spark, data_dir)).stage.read()
        )
    )


def tombstone_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the soft-delete flag and timestamp assigned to each log row in the history table."""
    flagged_df = mark_tombstones(read_log(spark, data_dir), "update_dttm")
    return flagged_df.select(
        "change_seq", "id", OPERATION_COL, "deleted_flg", "deleted_dttm"
    )
