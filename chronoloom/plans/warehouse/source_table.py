"""Insert, update and delete operations on the product source table, and snapshot-based change data capture (CDC)."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chronoloom.functions.times import instant
from chronoloom.operators.aggregates import max_row_per_key, global_aggregate
from chronoloom.operators.changes import (
    DELETE,
    INSERT,
    OPERATION_COL,
    UPDATE,
    capture_changes,
    is_delete,
    is_insert,
    is_update,
    merge_action,
    update_by_key,
    assign_surrogate_keys,
)
from chronoloom.operators.joins import semi_join, anti_join
from chronoloom.plans.warehouse.log import (
    CHANGE_ORDER_COLUMNS,
    IMAGE_COLUMNS,
    STATE_COLUMNS,
    get_latest_changes,
    record_changes,
    get_log_table,
    make_time_label,
)
from chronoloom.plans.warehouse.statuses import ORDERED, STOPPED
from chronoloom.sources.inputs import read_path
from chronoloom.sources.schemas import (
    BIGINT,
    CHANGE_LOG_SCHEMA,
    BOOLEAN,
    PRODUCT_EXTRACTS_SCHEMA,
    PRODUCT_IMAGE_FIELDS,
    STRING,
    create_empty_df,
    optional,
    required,
)
from chronoloom.sources.tables import KeyedTable, Table

# `request_seq` identifies the request that inserted a row; `updated` flags the rows changed by the latest update.
PRODUCTS_SCHEMA = StructType(
    [
        optional("id", BIGINT),
        *PRODUCT_IMAGE_FIELDS,
        optional("request_seq", BIGINT),
        required("updated", BOOLEAN),
    ]
)
EXTRACT_SCHEMA = StructType([required("id", BIGINT), *PRODUCT_IMAGE_FIELDS])
REPLICA_SCHEMA = StructType([*EXTRACT_SCHEMA, required("origin", STRING)])


class ProductSource:
    """The product table and its change log, stored under one location.

    Batches are idempotent and identified by a hash of their requests, regardless of submission time. Each commits once
    to the log and then once to the table, so a retry completes an interrupted batch and is otherwise a no-op. To repeat
    a change on purpose, use a new `batch_id`; reusing an id with different requests is rejected. Each operation returns
    the number of affected rows.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.products = Table(spark, f"{location}/source/products", PRODUCTS_SCHEMA)
        self.log = get_log_table(spark, f"{location}/capture/products")

    def restore(self, df: DataFrame, label: str = "") -> None:
        """Overwrite the table, for example from a backup, without writing to the change log."""
        self.products.replace(
            df.withColumns({"request_seq": F.lit(None), "updated": F.lit(False)}), label
        )

    def open_with(self, df: DataFrame, change_time: datetime) -> int:
        """Initialize a new table with existing products, logged as inserts so it can be rebuilt from the log."""
        logged_count = self._log(df, INSERT, change_time, "opening")
        self.restore(df, "opening")
        return logged_count

    def insert(
        self, requests: DataFrame, change_time: datetime, batch_id: str = ""
    ) -> int:
        """Insert an 'ordered' product with the next id for each distinct request (`load_dttm`, `change_seq`)."""
        label, change_time = self._begin(INSERT, requests, change_time, batch_id)
        products_df = self.products.read()
        inserted_df = assign_surrogate_keys(
            requests.select(CHANGE_ORDER_COLUMNS).distinct(),
            products_df,
            "id",
            CHANGE_ORDER_COLUMNS,
        ).select(
            "id",
            F.lit(ORDERED).alias("status_nm"),
            instant(change_time).alias("create_dttm"),
            instant(change_time).alias("update_dttm"),
            F.col("change_seq").alias("request_seq"),
            F.lit(False).alias("updated"),
        )
        logged_count = self._log(inserted_df, INSERT, change_time, label)
        self.products.append(inserted_df, label)
        return logged_count

    def update(
        self, requests: DataFrame, change_time: datetime, batch_id: str = ""
    ) -> int:
        """Update `status_nm` from `requests` (one per product), skipping products whose status is 'stopped' or null."""
        label, change_time = self._begin(UPDATE, requests, change_time, batch_id)
        is_updatable = F.col("status_nm") != STOPPED
        updates_df = requests.select("id", "status_nm")
        products_df = update_by_key(
            self.products.read(),
            updates_df,
            ["id"],
            is_updatable,
            {"update_dttm": instant(change_time)},
        )
        logged_count = self._log(
            products_df.where("updated"), UPDATE, change_time, label
        )
        self.products.replace(products_df, label)
        return logged_count

    def delete(self, ids: DataFrame, change_time: datetime, batch_id: str = "") -> int:
        """Delete all rows with the given ids."""
        label, change_time = self._begin(DELETE, ids, change_time, batch_id)
        products_df = self.products.read()
        logged_count = self._log(
            semi_join(products_df, ids, ["id"]), DELETE, change_time, label
        )
        self.products.replace(anti_join(products_df, ids, ["id"]), label)
        return logged_count

    def apply(
        self, requests: DataFrame, change_time: datetime, batch_id: str = ""
    ) -> dict[str, int]:
        """Apply requests in change log format: inserts, then the latest update per product, then deletes."""
        return {
            "inserted": self.insert(requests.where(is_insert()), change_time, batch_id),
            "updated": self.update(
                get_latest_changes(requests.where(is_update())), change_time, batch_id
            ),
            "deleted": self.delete(requests.where(is_delete()), change_time, batch_id),
        }

    def _begin(
        self, operation: str, requests: DataFrame, change_time: datetime, batch_id: str
    ) -> tuple[str, datetime]:
        """The batch's label, and its time: for one that was stopped half-way, the time that it was logged with."""
        checksum = F.sum(F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(38, 0)"))
        label_prefix = f"{operation}-{batch_id}"
        label = (
            f"{label_prefix}-{int(requests.agg(checksum).first()[0] or 0) % 2**64:016x}"
        )
        log_commits = self.log.labelled()
        table_commits = self.products.labelled()
        if label not in log_commits:
            if batch_id and any(
                log_label.rpartition("-")[0] == label_prefix
                for log_label in log_commits
            ):
                raise ValueError(
                    f"batch {batch_id} was sent before with other requests"
                )
            if (
                log_commits
                and (last_label := next(reversed(log_commits))) not in table_commits
            ):
                raise ValueError(
                    f"batch {last_label} was stopped half-way; send it again before any other"
                )
        elif label not in table_commits:
            change_time = (
                self.log.rows_of(log_commits[label]).agg(F.min("load_dttm")).first()[0]
                or change_time
            )
        return label, change_time

    def _log(
        self, df: DataFrame, operation: str, change_time: datetime, label: str
    ) -> int:
        changes = df.select(
            "id",
            *IMAGE_COLUMNS,
            F.lit(operation).alias(OPERATION_COL),
            instant(change_time).alias("load_dttm"),
        )
        return record_changes(changes, self.log, label).count()


def get_first_extract_time(extracts: DataFrame) -> Column:
    return global_aggregate(extracts, F.min("snapshot_dttm"))


def get_last_extract_time(extracts: DataFrame) -> Column:
    return global_aggregate(extracts, F.max("snapshot_dttm"))


def get_extract_at(extracts: DataFrame, snapshot_time: Column) -> DataFrame:
    return extracts.where(F.col("snapshot_dttm") == snapshot_time).drop("snapshot_dttm")


def deduplicate_products(extract: DataFrame, *extra_keys: str) -> DataFrame:
    """Drop rows with a null id and keep the most recently updated row per id and `extra_keys`."""
    return max_row_per_key(
        extract.where(F.col("id").isNotNull()), [*extra_keys, "id"], ["update_dttm"]
    )


def capture_extract(
    extract: DataFrame,
    snapshot_time: datetime,
    log_path: str,
    baseline: DataFrame | None = None,
) -> DataFrame:
    """Diff an extract against the last one captured in this log, record the changes as a separate run and return them.

    The first extract is compared with `baseline`, which is empty by default. Capturing the same snapshot time again
    writes nothing, and an extract older than the last one is rejected.
    """
    spark = extract.sparkSession
    label = make_time_label("extract", snapshot_time)
    log = get_log_table(spark, log_path)
    snapshot_table = Table(spark, f"{log_path}/extracts", EXTRACT_SCHEMA)
    captured_labels = [
        log_label for log_label in log.labelled() if log_label.startswith("extract-")
    ]
    if label in captured_labels:
        return log.rows_of(log.find(label))
    if not captured_labels:
        previous_df = (
            create_empty_df(spark, EXTRACT_SCHEMA)
            if baseline is None
            else deduplicate_products(baseline)
        )
    elif label < captured_labels[-1]:
        raise ValueError(
            f"the extract of {snapshot_time} is older than the last one captured"
        )
    elif last_commit := snapshot_table.find(captured_labels[-1]):
        previous_df = snapshot_table.rows_of(last_commit)
    else:
        raise ValueError(
            f"{snapshot_table.path} no longer has {captured_labels[-1]}, which the next extract must be compared with"
        )
    # The snapshot is written first but ignored until the log has its label, so a failure between the writes is safe.
    current_df = snapshot_table.rows_of(
        snapshot_table.replace(deduplicate_products(extract), label)
    )
    changes = capture_changes(previous_df, current_df, ["id"]).withColumn(
        "load_dttm", instant(snapshot_time)
    )
    return record_changes(changes, log, label, run=snapshot_time)


def capture_each_extract(extracts: DataFrame, log_path: str) -> datetime | None:
    """Capture extracts in `snapshot_dttm` order and return the latest snapshot time."""
    snapshot_time = None
    for (snapshot_time,) in (
        extracts.select("snapshot_dttm")
        .distinct()
        .orderBy("snapshot_dttm")
        .toLocalIterator()
    ):
        capture_extract(
            get_extract_at(extracts, instant(snapshot_time)), snapshot_time, log_path
        )
    return snapshot_time


def capture_extract_changes(
    spark: SparkSession, extracts_path: str, log_path: str
) -> DataFrame:
    """Capture the latest extract in a directory. A new log uses the earliest as its baseline, without logging it."""
    extracts = read_path(spark, extracts_path, PRODUCT_EXTRACTS_SCHEMA)
    first_time, last_time = extracts.agg(
        F.min("snapshot_dttm"), F.max("snapshot_dttm")
    ).first()
    if last_time is None:
        return get_log_table(spark, log_path).rows_of()
    return capture_extract(
        get_extract_at(extracts, instant(last_time)),
        last_time,
        log_path,
        get_extract_at(extracts, instant(first_time)),
    )


def refresh_replica(
    spark: SparkSession, extracts_path: str, log_path: str, target_path: str
) -> DataFrame:
    """Refresh a replica of the source table: bootstrap from the earliest extract, then merge all changes since."""
    extracts = read_path(spark, extracts_path, PRODUCT_EXTRACTS_SCHEMA)
    start_time = get_first_extract_time(extracts)
    replica = KeyedTable(spark, target_path, REPLICA_SCHEMA, ["id"])
    if not replica.exists():
        replica.replace(
            deduplicate_products(get_extract_at(extracts, start_time)).withColumn(
                "origin", F.lit("snapshot")
            )
        )

    changes = read_path(spark, log_path, CHANGE_LOG_SCHEMA).where(
        F.col("load_dttm") >= start_time
    )
    latest_changes = get_latest_changes(changes.select(*STATE_COLUMNS, OPERATION_COL))
    replica.merge(
        latest_changes.select(
            "id",
            *IMAGE_COLUMNS,
            F.lit("log").alias("origin"),
            merge_action(is_delete()),
        )
    )
    return replica.read()
