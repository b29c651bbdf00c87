"""Change data capture (CDC) from table snapshots, and applying changes to a table by key."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronoloom.functions import ColumnOrName, column
from chronoloom.functions.logic import holds
from chronoloom.operators.aggregates import last_key
from chronoloom.operators.joins import lookup_join
from chronoloom.operators.ordered import with_row_number, estimate_num_tasks

# A change record holds the after image for an insert or update, and the before image for a delete.
OPERATION_COL = "operation_type"
INSERT, UPDATE, DELETE = "I", "U", "D"


def is_insert() -> Column:
    return F.col(OPERATION_COL) == INSERT


def is_update() -> Column:
    return F.col(OPERATION_COL) == UPDATE


def is_delete() -> Column:
    return F.col(OPERATION_COL) == DELETE


def merge_action(is_deleted: Column) -> Column:
    """Build the `action` column expected by `KeyedTable.merge`."""
    return F.when(is_deleted, "delete").otherwise("insert").alias("action")


def mark_tombstones(changes: DataFrame, deleted_at: ColumnOrName) -> DataFrame:
    """Add `deleted_flg` ('Y' or 'N') and, for a delete, `deleted_dttm`."""
    deleted_flag = F.when(is_delete(), "Y").otherwise("N")
    deleted_time = F.when(is_delete(), column(deleted_at))
    return changes.withColumns(
        {"deleted_flg": deleted_flag, "deleted_dttm": deleted_time}
    )


def compare_snapshots(
    before: DataFrame, after: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the keys whose rows differ, with `before` and `after` structs; a missing row is a null struct.

    Both snapshots must have the same columns and one row per key.
    """
    row_image = F.struct(*(name for name in after.columns if name not in keys))
    return (
        before.select(*keys, row_image.alias("before"))
        .join(after.select(*keys, row_image.alias("after")), list(keys), "full_outer")
        .where(~F.col("before").eqNullSafe(F.col("after")))
    )


def capture_changes(
    before: DataFrame, after: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the inserts, updates and deletes that turn `before` into `after`."""
    operation = (
        F.when(F.col("before").isNull(), INSERT)
        .when(F.col("after").isNull(), DELETE)
        .otherwise(UPDATE)
    )
    return (
        compare_snapshots(before, after, keys)
        .select(
            *keys,
            F.coalesce("after", "before").alias("image"),
            operation.alias(OPERATION_COL),
        )
        .select(*keys, "image.*", OPERATION_COL)
    )


def diff_rows(
    old_df: DataFrame, new_df: DataFrame, expected_rows: int = 0
) -> DataFrame:
    """Return the distinct rows found on only one side, with `action` 'insert' for `new_df` and 'delete' for `old_df`.

    For full tables, pass the approximate combined row count as `expected_rows` to repartition before aggregating.
    Otherwise each task holds every row of its file split, which can be very many if the file is highly compressed.
    """
    columns = new_df.columns
    combined = old_df.select(*columns, F.lit(True).alias("_is_old")).unionByName(
        new_df.withColumn("_is_old", F.lit(False))
    )
    if (num_tasks := estimate_num_tasks(new_df.sparkSession, expected_rows)) > 1:
        combined = combined.repartition(
            max(num_tasks, new_df.sparkSession.sparkContext.defaultParallelism),
            *columns,
        )
    return (
        combined.groupBy(*columns)
        .agg(
            F.bool_and("_is_old").alias("_only_old"),
            F.bool_or("_is_old").alias("_in_old"),
        )
        .where(F.col("_only_old") | ~F.col("_in_old"))
        .select(merge_action(F.col("_only_old")), *columns)
    )


def assign_surrogate_keys(
    df: DataFrame,
    target: DataFrame,
    key_col: str,
    order_by: Sequence[ColumnOrName] = (),
) -> DataFrame:
    """Assign consecutive surrogate keys to `df`, starting after the maximum in `target` and following `order_by` if given."""
    return with_row_number(df, order_by, key_col, after=last_key(target, key_col))


def update_by_key(
    target: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    condition: Column,
    extra_assignments: Mapping[str, Column],
) -> DataFrame:
    """Return `target` with `updates` applied to the matching rows that satisfy `condition`, flagged in `updated`.

    `updates` must have one row per key; its other columns hold the new values, including nulls.
    """
    update_cols = [name for name in updates.columns if name not in keys]
    joined = lookup_join(
        target, updates.select(*keys, F.struct(*update_cols).alias("_request")), keys
    )
    assignments = {
        **{name: F.col("_request")[name] for name in update_cols},
        **extra_assignments,
    }
    return (
        joined.withColumn("updated", F.col("_request").isNotNull() & holds(condition))
        .withColumns(
            {
                name: F.when(F.col("updated"), value).otherwise(F.col(name))
                for name, value in assignments.items()
            }
        )
        .drop("_request")
    )
