"""Warehouse jobs, each of which runs against a directory of source tables."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoloom.functions.times import format_timestamp_micros, format_timestamp
from chronoloom.operators.aggregates import global_aggregate
from chronoloom.operators.capture_history import VALID_FROM, VALID_TO
from chronoloom.operators.changes import OPERATION_COL, is_delete, is_insert, is_update
from chronoloom.operators.joins import split_by_bloom_filter, union_all
from chronoloom.operators.load_history import (
    BATCH_TIME_COL,
    MatchMode,
    find_first_occurrences,
    flag_first_occurrence,
    split_by_recurrence,
)
from chronoloom.operators.load_history import stage_increment as unheld_rows
from chronoloom.operators.versions import get_version_as_of
from chronoloom.plans import RUN_TIME
from chronoloom.plans.accounts.model import (
    ACCOUNT_COL,
    CURRENCY_COL,
    DIVISION_COL,
    STATUS_COL,
    is_open,
)
from chronoloom.plans.warehouse.continuous import ContinuousHistory
from chronoloom.plans.warehouse.layers import (
    CHANGE_SCHEMA,
    HISTORY_SCHEMA,
    ProductHistory,
    Warehouse,
    rebuild_warehouse,
    refresh_warehouse,
)
from chronoloom.plans.warehouse.log import (
    HASHED_LOG_SCHEMA,
    IMAGE_COLUMNS,
    compact_log,
    ingest_changes,
    get_latest_changes,
    get_live_products,
    read_log,
    get_log_table,
    validate_and_hash,
)
from chronoloom.plans.warehouse.onboarding import Feed, OnboardedTable, onboard_feed
from chronoloom.plans.warehouse.source_table import (
    ProductSource,
    capture_each_extract,
    capture_extract,
    capture_extract_changes,
    get_extract_at,
    get_last_extract_time,
    deduplicate_products,
    refresh_replica,
)
from chronoloom.scratch import create_scratch_dir
from chronoloom.session import report
from chronoloom.sources.inputs import read_path, read_source, source_path
from chronoloom.sources.schemas import (
    ACCOUNTS_TABLE,
    CHANGE_LOG_SCHEMA,
    EXTRACTS_TABLE,
    LOG_TABLE,
    PARTIES_TABLE,
    create_empty_df,
)
from chronoloom.sources.tables import Table, publish

COMPACTION_CUT_OFF = datetime(2025, 1, 1)
PARTY_FEED = Feed(
    table=PARTIES_TABLE,
    keys=["counterparty_rk"],
    time="processed_dttm",
    tracked=["counterparty_name", "counterparty_type_cd", "src_cd"],
)
ACCOUNT_FEED = Feed(
    table=ACCOUNTS_TABLE,
    keys=[ACCOUNT_COL],
    tracked=["account_type", STATUS_COL, CURRENCY_COL, DIVISION_COL],
)
ACCOUNT_RUNS = (
    datetime(2024, 11, 1),
    datetime(2024, 12, 1),
    datetime(2025, 1, 1),
    datetime(2025, 2, 1),
)
EXTRACT_INTERVAL = timedelta(days=7)


def warehouse_daily_refresh(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Incrementally load the log's last daily run on top of the earlier runs' history, and return the five marts."""
    return _union_named_tables(
        _build_warehouse_after_last_run(spark, data_dir, run_time, "separate").marts,
        "mart",
    )


def history_load_by_pair(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run the daily load with the composite key (id, hash) to avoid missed changes, and return the history and marts."""
    warehouse = _build_warehouse_after_last_run(spark, data_dir, run_time, "pair")
    return _union_named_tables(
        {"history": warehouse.history, **warehouse.marts}, "table_name"
    )


def source_to_marts(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Simulate four days of source changes and end-to-end warehouse loads, and return the five marts.

    The first day initializes the source table and warehouse from the latest extract. The inserts, updates and deletes
    logged since then are applied as change requests, one operation type per day.
    """
    extract, requests = _read_extract_and_requests(spark, data_dir)
    warehouse = Warehouse(spark, create_scratch_dir(spark, "warehouse"))
    source = ProductSource(spark, warehouse.location)
    daily_operations = [
        (source.open_with, deduplicate_products(extract)),
        (source.insert, requests.where(is_insert())),
        (source.update, get_latest_changes(requests.where(is_update()))),
        (source.delete, requests.where(is_delete())),
    ]
    for day_offset, (apply_changes, rows) in enumerate(
        daily_operations, -len(daily_operations)
    ):
        changed_at = run_time + timedelta(days=day_offset)
        report("products changed", apply_changes(rows, changed_at))
        warehouse.refresh(source.log.path, changed_at + timedelta(days=1))
    return _union_named_tables(warehouse.marts, "mart")


def warehouse_rebuild(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Rebuild every layer from the full log, and return the delivered, loaded and closed row counts per run."""
    return rebuild_warehouse(
        spark,
        source_path(data_dir, LOG_TABLE),
        create_scratch_dir(spark, "warehouse"),
        run_time,
    )


def change_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the captured changes with their content hashes, and return the resulting log."""
    log_path = create_scratch_dir(spark, "log")
    report(
        "log rows written",
        ingest_changes(spark, source_path(data_dir, LOG_TABLE), log_path),
    )
    return read_path(spark, log_path, HASHED_LOG_SCHEMA)


def stage_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last run's staged rows: all log rows not already in the earlier runs' history."""
    return (
        build_warehouse_with_last_run_staged(read_log(spark, data_dir))
        .stage.read()
        .select(CHANGE_SCHEMA.names)
    )


def stage_increment_by_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows all runs stage when matching on (id, hash). `recovered` flags rows that separate matching drops."""
    log = validate_and_hash(read_log(spark, data_dir))
    history = create_empty_df(spark, HISTORY_SCHEMA)
    unique_rows, duplicate_candidates = split_by_recurrence(
        unheld_rows(log, history, match="pair"), log, history, ["hash"]
    )
    flagged = duplicate_candidates
    for key_column in ("hash", "id"):
        _, possible_matches = split_by_bloom_filter(
            log, duplicate_candidates, [key_column]
        )
        flagged = flag_first_occurrence(
            flagged,
            find_first_occurrences(possible_matches, history, [key_column]),
            f"new_{key_column}",
        )
    with_recovered_flag = flagged.select(
        *log.columns, (~F.col("new_hash") & ~F.col("new_id")).alias("recovered")
    )
    return unique_rows.withColumn("recovered", F.lit(False)).unionByName(
        with_recovered_flag
    )


def history_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the last run's staged rows into the earlier runs' history, and return the history."""
    warehouse = build_warehouse_with_last_run_staged(read_log(spark, data_dir))
    warehouse.load_history()
    return format_valid_to(warehouse.history.read())


def calendar_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the calendar from the stored history, one row per history row."""
    warehouse = build_warehouse_with_history(read_log(spark, data_dir))
    warehouse.load_calendar()
    calendar = warehouse.calendar.read()
    report("calendar rows written", calendar.count())
    return calendar


def mart_actual(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Refresh the mart of current versions."""
    return _refresh_and_read_mart(
        build_warehouse_with_history(read_log(spark, data_dir)), "actual", run_time
    )


def mart_outdated(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Refresh the mart of superseded and deleted versions."""
    return _refresh_and_read_mart(
        build_warehouse_with_history(read_log(spark, data_dir)), "outdated", run_time
    )


def mart_out_of_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the mart of out-of-stock versions, joined to the calendar."""
    return _refresh_and_read_calendar_mart(spark, data_dir, "out_of_stock")


def mart_stopped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the mart of stopped versions, joined to the calendar."""
    return _refresh_and_read_calendar_mart(spark, data_dir, "stopped")


def mart_deleted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the mart of deletions, joined to the calendar."""
    return _refresh_and_read_calendar_mart(spark, data_dir, "deleted")


def current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the source system's latest state, one row per non-deleted product, using only the log."""
    return publish(
        get_live_products(read_log(spark, data_dir)),
        f"{create_scratch_dir(spark, 'warehouse')}/report/current_state",
    )


def log_compaction(
    spark: SparkSession, data_dir: str, cutoff: datetime = COMPACTION_CUT_OFF
) -> DataFrame:
    """Write a compacted log that preserves point-in-time product state from `cutoff` onward."""
    target_path = create_scratch_dir(spark, "log")
    report(
        "log rows",
        compact_log(spark, source_path(data_dir, LOG_TABLE), target_path, cutoff),
    )
    return read_path(spark, target_path, CHANGE_LOG_SCHEMA)


def history_continuous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a history in which each change is a version valid until the product's next change."""
    history = ContinuousHistory(spark, create_scratch_dir(spark, "warehouse"))
    history.rebuild(read_log(spark, data_dir))
    return format_valid_to_precise(history.table.read())


def history_late_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the last run into the continuous history, and return the versions inserted or given an earlier end time."""
    log = read_log(spark, data_dir)
    history = ContinuousHistory(spark, create_scratch_dir(spark, "warehouse"))
    history.rebuild(exclude_last_run(log))
    return history.merge(
        log.where(F.col(BATCH_TIME_COL) == global_aggregate(log, F.max(BATCH_TIME_COL)))
    ).select(
        "change_seq",
        "id",
        F.when(F.col("old_valid_to_dttm").isNull(), "insert")
        .otherwise("update")
        .alias("action"),
        VALID_FROM,
        format_timestamp_micros("old_valid_to_dttm").alias("old_valid_to_dttm"),
        format_timestamp_micros(VALID_TO).alias("new_valid_to_dttm"),
        "is_late",
    )


def onboard_source_table(
    spark: SparkSession, data_dir: str, feed: Feed = PARTY_FEED
) -> DataFrame:
    """Build an SCD Type 2 history for the configured source table, which defaults to the parties table."""
    return format_valid_to_precise(
        onboard_feed(spark, data_dir, feed, create_scratch_dir(spark, "warehouse"))
    )


def onboarded_table_refresh(
    spark: SparkSession,
    data_dir: str,
    feed: Feed = ACCOUNT_FEED,
    run_times: Sequence[datetime] = ACCOUNT_RUNS,
) -> DataFrame:
    """Load each run's snapshot of open accounts through the log, staging, history and report tables, and return the history."""
    accounts = read_source(spark, data_dir, feed.table)
    onboarded_table = OnboardedTable(
        spark, create_scratch_dir(spark, "warehouse"), feed, accounts.schema
    )
    for run_time in run_times:
        report(
            "accounts changed",
            onboarded_table.refresh(
                get_version_as_of(accounts, feed.keys, run_time.date()).where(
                    is_open()
                ),
                run_time,
            ),
        )
    return format_valid_to(onboarded_table.history.read())


def capture_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log the inserts, updates and deletes between the earliest and latest extracts of the source table."""
    changes = capture_extract_changes(
        spark, source_path(data_dir, EXTRACTS_TABLE), create_scratch_dir(spark, "log")
    )
    return changes.select("id", *IMAGE_COLUMNS, OPERATION_COL, "load_dttm")


def capture_successive_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture changes across all extracts and a final snapshot of non-deleted products a week later, and return the log."""
    log_path = create_scratch_dir(spark, "log")
    if last_extract_time := capture_each_extract(
        read_source(spark, data_dir, EXTRACTS_TABLE), log_path
    ):
        capture_extract(
            get_live_products(read_log(spark, data_dir)),
            last_extract_time + EXTRACT_INTERVAL,
            log_path,
        )
    return get_log_table(spark, log_path).read().select(CHANGE_SCHEMA.names)


def insert_with_keys(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Apply subsequently logged inserts to the latest extract, assigning each product the next available id."""
    source, requests = _prepare_source_and_requests(spark, data_dir)
    report("products inserted", source.insert(requests.where(is_insert()), run_time))
    return source.products.read().drop("updated")


def update_by_key(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Update the latest extract with each product's most recent status logged after it, skipping stopped products."""
    source, requests = _prepare_source_and_requests(spark, data_dir)
    report(
        "products updated",
        source.update(get_latest_changes(requests.where(is_update())), run_time),
    )
    return source.products.read().drop("request_seq")


def delete_by_key(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Apply subsequently logged deletes to the latest extract."""
    source, requests = _prepare_source_and_requests(spark, data_dir)
    report("products deleted", source.delete(requests.where(is_delete()), run_time))
    return source.products.read().drop("request_seq", "updated")


def replica_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize a replica from the earliest extract, merge all later changes into it, and return it."""
    extracts_path = source_path(data_dir, EXTRACTS_TABLE)
    log_path = source_path(data_dir, LOG_TABLE)
    return refresh_replica(
        spark, extracts_path, log_path, create_scratch_dir(spark, "replica")
    )


def exclude_last_run(log: DataFrame) -> DataFrame:
    """Return the log without the rows from its last run."""
    return log.where(
        F.col(BATCH_TIME_COL) < global_aggregate(log, F.max(BATCH_TIME_COL))
    )


def build_warehouse_with_history(
    log: DataFrame, match: MatchMode = "separate"
) -> Warehouse:
    """Create a warehouse and backfill its history from all runs in the log."""
    warehouse = Warehouse(
        log.sparkSession, create_scratch_dir(log.sparkSession, "warehouse"), match
    )
    warehouse.backfill(log)
    return warehouse


def build_warehouse_with_last_run_staged(log: DataFrame) -> Warehouse:
    """Create a warehouse with the log's earlier runs in history and its last run in the staging table."""
    warehouse = build_warehouse_with_history(exclude_last_run(log))
    warehouse.load_stage(log)
    return warehouse


def format_valid_to(versions: DataFrame) -> DataFrame:
    return versions.withColumn(VALID_TO, format_timestamp(VALID_TO))


def format_valid_to_precise(versions: DataFrame) -> DataFrame:
    return versions.withColumn(VALID_TO, format_timestamp_micros(VALID_TO))


def _build_warehouse_after_last_run(
    spark: SparkSession, data_dir: str, run_time: datetime, match: MatchMode
) -> Warehouse:
    warehouse = build_warehouse_with_history(
        exclude_last_run(read_log(spark, data_dir)), match
    )
    log_path = source_path(data_dir, LOG_TABLE)
    report(
        "warehouse rows",
        refresh_warehouse(spark, log_path, warehouse.location, run_time, match),
    )
    return warehouse


def _union_named_tables(
    tables: Mapping[str, Table | ProductHistory], name_column: str
) -> DataFrame:
    named_dfs = (
        table.read().select(F.lit(name).alias(name_column), "*")
        for name, table in tables.items()
    )
    return format_valid_to(union_all(named_dfs))


def _refresh_and_read_mart(
    warehouse: Warehouse, name: str, run_time: datetime
) -> DataFrame:
    warehouse.load_marts(run_time, [name])
    return format_valid_to(warehouse.marts[name].read())


def _refresh_and_read_calendar_mart(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    warehouse = build_warehouse_with_history(read_log(spark, data_dir))
    warehouse.load_calendar()
    return _refresh_and_read_mart(warehouse, name, RUN_TIME)


def _read_extract_and_requests(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the source table's latest extract and the changes logged at or after its extract time."""
    extracts = read_source(spark, data_dir, EXTRACTS_TABLE)
    extract_time = get_last_extract_time(extracts)
    return get_extract_at(extracts, extract_time), read_log(spark, data_dir).where(
        F.col("load_dttm") >= extract_time
    )


def _prepare_source_and_requests(
    spark: SparkSession, data_dir: str
) -> tuple[ProductSource, DataFrame]:
    extract, requests = _read_extract_and_requests(spark, data_dir)
    source = ProductSource(spark, create_scratch_dir(spark, "source"))
    source.restore(extract)
    return source, requests
