"""CDC log of tracked products. Rows with the same `change_seq` are duplicates of a single change."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chronoloom.functions.hashing import content_hash
from chronoloom.functions.times import (
    truncate_to_date,
    to_naive_utc,
    instant,
    start_of_day,
)
from chronoloom.operators.aggregates import max_row_per_key, global_aggregate
from chronoloom.operators.changes import OPERATION_COL, is_delete, assign_surrogate_keys
from chronoloom.operators.joins import anti_join
from chronoloom.operators.ordered import OrderedGroups
from chronoloom.sources.inputs import read_path, read_source, spread
from chronoloom.sources.schemas import (
    CHANGE_LOG_SCHEMA,
    LOG_TABLE,
    PRODUCT_IMAGE_FIELDS,
    STRING,
    enforce_not_null,
    required,
    required_columns,
)
from chronoloom.sources.tables import Table

IMAGE_COLUMNS = [field.name for field in PRODUCT_IMAGE_FIELDS]
HASHED_FIELDS = [*PRODUCT_IMAGE_FIELDS, CHANGE_LOG_SCHEMA[OPERATION_COL]]
HASHED_LOG_SCHEMA = StructType([*CHANGE_LOG_SCHEMA, required("hash", STRING)])

# Rows in the same transaction share a capture time, so the sequence number breaks ties.
CHANGE_ORDER_COLUMNS = ["load_dttm", "change_seq"]
STATE_COLUMNS = ["id", *IMAGE_COLUMNS, *CHANGE_ORDER_COLUMNS]


def read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, data_dir, LOG_TABLE)


def get_log_table(spark: SparkSession, path: str) -> Table:
    """Return the library-managed log table, which includes content hashes and is partitioned by batch date."""
    return Table(spark, path, HASHED_LOG_SCHEMA, period=truncate_to_date("batch_dttm"))


def validate_and_hash(log: DataFrame) -> DataFrame:
    """Make log rows fit for loading: fail on a null in a required column, and add the content hash."""
    return add_content_hash(enforce_not_null(log, required_columns(CHANGE_LOG_SCHEMA)))


def add_content_hash(changes: DataFrame) -> DataFrame:
    """Add the content hash. It is larger than the rest of the row, so it is recomputed rather than shuffled."""
    return changes.withColumn("hash", content_hash(HASHED_FIELDS))


def group_ordered_changes(log: DataFrame, *columns: str) -> OrderedGroups:
    """Group deduplicated, ordered changes by product, keeping only the id, the ordering columns and `columns`."""
    return OrderedGroups.of(
        log.select("id", *CHANGE_ORDER_COLUMNS, *columns),
        ["id"],
        CHANGE_ORDER_COLUMNS,
        distinct=True,
    )


def get_latest_changes(log: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the latest change for each product, or for each combination of product and `extra_keys`."""
    return max_row_per_key(log, ["id", *extra_keys], CHANGE_ORDER_COLUMNS)


def get_live_products(log: DataFrame) -> DataFrame:
    """Reconstruct the source table from each product's latest change, excluding deleted products."""
    return (
        get_latest_changes(log.select(*STATE_COLUMNS, OPERATION_COL))
        .where(~is_delete())
        .select(STATE_COLUMNS)
    )


def ingest_changes(spark: SparkSession, changes_path: str, log_path: str) -> int:
    """Hash and append captured changes not yet in the log table, and return the number of rows appended."""
    log = get_log_table(spark, log_path)
    changes = read_path(spark, changes_path, CHANGE_LOG_SCHEMA)
    # The lower bound lets Parquet predicate pushdown skip older log data.
    existing = log.read().where(
        F.col("change_seq") >= global_aggregate(changes, F.min("change_seq"))
    )
    new_changes = anti_join(
        validate_and_hash(spread(changes, "batch_dttm")), existing, ["change_seq"]
    )
    return log.rows_of(log.append(new_changes)).count()


def record_changes(
    changes: DataFrame, log: Table, label: str, run: datetime | None = None
) -> DataFrame:
    """Append changes (id, row image, operation and `load_dttm`) once per `label`, and return the logged rows.

    Rows get the next sequence numbers and `run` as their batch time, which defaults to the midnight after capture.
    """
    commit = log.find(label)
    if commit is None:
        sequenced = assign_surrogate_keys(changes, log.read(), "change_seq")
        batch_time = (
            instant(run)
            if run
            else start_of_day(F.date_add(truncate_to_date("load_dttm"), 1))
        )
        commit = log.append(
            validate_and_hash(sequenced.withColumn("batch_dttm", batch_time)), label
        )
    return log.rows_of(commit)


def make_time_label(prefix: str, timestamp: datetime) -> str:
    """Build a timestamped commit label. Labels with the same prefix sort chronologically."""
    return f"{prefix}-{to_naive_utc(timestamp).isoformat(timespec='microseconds').replace(':', '')}"


def compacted(log: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the distinct changes from `cutoff` onward, plus each product's latest earlier change unless it is a delete."""
    is_recent = F.col("load_dttm") >= instant(cutoff)
    return (
        log.where(is_recent)
        .distinct()
        .unionByName(get_latest_changes(log.where(~is_recent)).where(~is_delete()))
    )


def compact_log(
    spark: SparkSession, log_path: str, target_path: str, cutoff: datetime
) -> dict[str, int]:
    """Write a compacted copy of the log to `target_path` and return the kept and dropped row counts."""
    log = read_path(spark, log_path, CHANGE_LOG_SCHEMA)
    table = Table(spark, target_path, CHANGE_LOG_SCHEMA)
    kept_count = table.rows_of(table.replace(compacted(log, cutoff))).count()
    return {"kept": kept_count, "dropped": log.count() - kept_count}
