"""Checks on the change log and the history loaded from it, and reconciliation of the log with source extracts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronoloom.functions.logic import holds
from chronoloom.functions.times import OPEN_END_TIMESTAMP, epoch_seconds, instant
from chronoloom.operators.capture_history import VALID_FROM, VALID_TO
from chronoloom.operators.changes import (
    DELETE,
    OPERATION_COL,
    is_delete,
    is_insert,
    is_update,
    compare_snapshots,
)
from chronoloom.operators.checks import find_rule_violations
from chronoloom.operators.ordered import lag_value
from chronoloom.operators.search import with_upper_bound_index
from chronoloom.plans.warehouse.log import (
    IMAGE_COLUMNS,
    STATE_COLUMNS,
    get_latest_changes,
    group_ordered_changes,
)
from chronoloom.plans.warehouse.source_table import deduplicate_products
from chronoloom.plans.warehouse.statuses import STOPPED


def find_invalid_transitions(log: DataFrame) -> DataFrame:
    """Find changes that cannot follow a product's previous change, indicating lost CDC events or invalid edits."""
    row_image = F.struct(*IMAGE_COLUMNS)
    previous_change = F.col("before")
    was_live = holds(previous_change[OPERATION_COL] != DELETE)
    is_unchanged = row_image.eqNullSafe(previous_change["image"])
    rules = {
        "unknown_operation": ~(is_insert() | is_update() | is_delete()),
        "insert_while_live": is_insert() & was_live,
        "change_without_insert": (is_update() | is_delete()) & ~was_live,
        "update_after_stopped": is_update()
        & was_live
        & (previous_change["image"]["status_nm"] == STOPPED),
        "empty_update": is_update() & was_live & is_unchanged,
        "delete_image_differs": is_delete() & was_live & ~is_unchanged,
    }
    changes = group_ordered_changes(log, *IMAGE_COLUMNS, OPERATION_COL).scan(
        before=lag_value(F.struct(OPERATION_COL, row_image.alias("image")))
    )
    return find_rule_violations(changes.rows, rules).select(
        "change_seq", "rule", "id", "load_dttm"
    )


def find_history_violations(log: DataFrame, history: DataFrame) -> DataFrame:
    """Find products whose stored history is missing log rows or has multiple open or overlapping versions."""
    # After grouping, each product has about one row per batch.
    start_micros = (epoch_seconds(VALID_FROM) * 1_000_000).cast("long")
    later_starts_window = (
        Window.partitionBy("id")
        .orderBy(start_micros.desc())
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    count_aggs = [
        F.count("*").alias("n_rows"),
        F.count_if(is_delete()).alias("n_deletes"),
    ]

    def count_versions_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n_rows")).otherwise(0))

    history_stats = (
        history.groupBy("id", VALID_FROM, VALID_TO)
        .agg(*count_aggs)
        .withColumn("next_start", F.min(VALID_FROM).over(later_starts_window))
        .groupBy("id")
        .agg(
            F.sum("n_rows").alias("loaded_rows"),
            F.sum("n_deletes").alias("loaded_deletes"),
            count_versions_if(F.col(VALID_TO) == instant(OPEN_END_TIMESTAMP)).alias(
                "open_versions"
            ),
            count_versions_if(F.col("next_start") <= F.col(VALID_TO)).alias(
                "overlapping_versions"
            ),
        )
    )
    return (
        log.groupBy("id")
        .agg(*count_aggs)
        .join(history_stats, "id", "left")
        .fillna(0)
        .select(
            "id",
            (F.col("n_rows") - F.col("loaded_rows")).alias("skipped_rows"),
            (F.col("n_deletes") - F.col("loaded_deletes")).alias("skipped_deletes"),
            "open_versions",
            "overlapping_versions",
        )
        .where(
            (F.col("skipped_rows") > 0)
            | (F.col("open_versions") > 1)
            | (F.col("overlapping_versions") > 0)
        )
    )


def reconcile_extracts(extracts: DataFrame, log: DataFrame) -> DataFrame:
    """Find products that differ between an extract and the change log as of that extract.

    The log is read once regardless of the number of extracts. Each change is assigned to the first extract that
    follows it, and a product's latest change per extract is forward-filled until its next change.
    """
    snapshot_times = sorted(
        row[0] for row in extracts.select("snapshot_dttm").distinct().collect()
    )
    snapshot_array = F.array(*map(instant, snapshot_times)).cast("array<timestamp_ntz>")
    indexed_changes = with_upper_bound_index(
        log.select(*STATE_COLUMNS, OPERATION_COL),
        "extract_no",
        snapshot_array,
        "load_dttm",
        len(snapshot_times),
    )
    next_extract_no = F.lead("extract_no", default=len(snapshot_times)).over(
        Window.partitionBy("id").orderBy("extract_no")
    )
    log_snapshots = (
        get_latest_changes(
            indexed_changes.where(F.col("extract_no") < len(snapshot_times)),
            "extract_no",
        )
        .withColumn("n_extracts", next_extract_no - F.col("extract_no"))
        .where(~is_delete())
        .withColumn(
            "snapshot_dttm",
            F.explode(
                F.slice(snapshot_array, F.col("extract_no") + 1, F.col("n_extracts"))
            ),
        )
    )
    log_row = F.col("before")
    source_row = F.col("after")
    mismatch_type = (
        F.when(log_row.isNull(), "missing_in_log")
        .when(source_row.isNull(), "missing_in_source")
        .otherwise("different")
    )
    return compare_snapshots(
        log_snapshots,
        deduplicate_products(extracts, "snapshot_dttm"),
        ["snapshot_dttm", "id"],
    ).select(
        "snapshot_dttm",
        "id",
        mismatch_type.alias("finding"),
        source_row["status_nm"].alias("source_status"),
        log_row["status_nm"].alias("log_status"),
    )
