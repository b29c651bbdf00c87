"""The content hash is larger than the rest of a row, so loads avoid shuffling it and store it compressed."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from chronoloom.catalog import get_all_queries
from chronoloom.plans.warehouse.layers import Warehouse
from chronoloom.sources.schemas import CHANGE_LOG_SCHEMA, LOG_TABLE
from chronoloom.sources.tables import publish
from tests.jobs.test_warehouse import LOG, RUNS, at, get_changes_by_seq
from tests.support import (
    bag,
    create_df,
    recorded_shuffles,
    recorded_writes,
    count_shuffled_rows,
    stop_at_write_to,
    write_tables,
)

PRODUCT_LIFECYCLE = list(zip(["out of stock", "stopped", "stopped"], "IUD", RUNS))
DISTINCT_CHANGES = [
    (
        3 * key + step,
        key,
        status,
        at(4) + timedelta(seconds=key),
        run,
        operation,
        run,
        run,
    )
    for key in range(100, 400)
    for step, (status, operation, run) in enumerate(PRODUCT_LIFECYCLE)
]
LOAD_QUERIES = [
    "history_load_by_pair",
    "warehouse_daily_refresh",
    "stream_warehouse_refresh",
    "stage_increment_by_pair",
    "warehouse_rebuild",
    "history_after_closing",
    "history_load",
    "mart_outdated",
    "stage_increment",
    "opened_versions",
    "mart_actual",
    "mart_out_of_stock",
    "calendar_load",
    "mart_deleted",
    "mart_stopped",
]
BACKFILL_QUERIES = [
    "warehouse_daily_refresh",
    "warehouse_rebuild",
    "history_after_closing",
    "history_load",
    "mart_outdated",
    "stage_increment",
    "opened_versions",
    "mart_actual",
    "mart_out_of_stock",
    "calendar_load",
    "mart_deleted",
    "mart_stopped",
]


@pytest.mark.parametrize("name", LOAD_QUERIES)
def test_hashes_are_shuffled_only_for_rows_with_duplicate_content(
    spark, tmp_path, name
):
    data_dir = write_tables(tmp_path, {LOG_TABLE: LOG + DISTINCT_CHANGES})
    with recorded_shuffles(spark) as shuffles:
        get_all_queries()[name](spark, data_dir).write.parquet(f"{data_dir}/result")
    assert (
        count_shuffled_rows(shuffles, "hash")
        < len(DISTINCT_CHANGES) / 10
        < count_shuffled_rows(shuffles)
    )


def test_stored_hash_compresses_to_near_32_bytes(spark, tmp_path):
    publish(
        spark.range(5000).select(F.sha2(F.col("id").cast("string"), 256).alias("hash")),
        str(tmp_path),
    )
    assert sum(file.stat().st_size for file in tmp_path.rglob("*.parquet")) < 40 * 5000


@pytest.mark.parametrize("name", BACKFILL_QUERIES)
def test_backfill_writes_earlier_runs_only_once(spark, tmp_path, name):
    log = LOG + [row for row in DISTINCT_CHANGES if row[7] == RUNS[0]]
    with recorded_writes() as files:
        get_all_queries()[name](spark, write_tables(tmp_path, {LOG_TABLE: log}))
    non_mart_row_count = sum(
        file.rows
        for file in files
        if "hash" in file.columns and "/report/" not in file.folder
    )
    assert len(log) <= non_mart_row_count < 1.1 * len(log)


def test_backfill_matches_staged_load_history_and_stages_only_last_run(spark, tmp_path):
    log_df = create_df(spark, LOG, CHANGE_LOG_SCHEMA)
    backfilled, staged = (
        Warehouse(spark, str(tmp_path / name)) for name in ("filled", "staged")
    )
    backfilled.backfill(log_df)
    staged.load_stage(log_df)
    for warehouse in (backfilled, staged):
        warehouse.load_history()
        with pytest.raises(ValueError, match="loaded before"):
            warehouse.backfill(log_df)
    assert bag(backfilled.history.read()) == bag(staged.history.read())
    assert sorted(get_changes_by_seq(backfilled.stage)) == [10]


def test_load_after_interrupted_backfill_has_no_missing_or_duplicate_rows(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    with stop_at_write_to("stage/products"):
        warehouse.backfill(create_df(spark, LOG[:8], CHANGE_LOG_SCHEMA))
    warehouse.load_stage(create_df(spark, LOG, CHANGE_LOG_SCHEMA))
    warehouse.load_history()
    assert (
        sorted(get_changes_by_seq(warehouse.stage)) == [10]
        and warehouse.history.versions.read().count() == 9
    )


def test_stream_refresh_avoids_shuffling_delete_markers_and_compresses_shared_history(
    spark, tmp_path
):
    data_dir = write_tables(tmp_path, {LOG_TABLE: LOG})
    with recorded_shuffles(spark) as shuffles, recorded_writes() as files:
        publish(
            get_all_queries()["stream_warehouse_refresh"](spark, data_dir),
            f"{data_dir}/result",
        )
    assert (
        count_shuffled_rows(shuffles, "deleted_dttm")
        == 0
        < count_shuffled_rows(shuffles, "valid_from_dttm")
    )
    assert {file.codec for file in files if "valid_to_dttm" in file.columns} == {"ZSTD"}


def test_reloading_log_shuffles_load_timestamps_only_for_rows_missing_from_history(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.load_stage(create_df(spark, LOG + DISTINCT_CHANGES, CHANGE_LOG_SCHEMA))
    warehouse.load_history()
    recaptured_row = (11, *LOG[0][1:6], at(5, 11), LOG[0][7])
    with recorded_shuffles(spark) as shuffles:
        warehouse.load_stage(
            create_df(
                spark, [*LOG, *DISTINCT_CHANGES, recaptured_row], CHANGE_LOG_SCHEMA
            )
        )
    assert bag(warehouse.stage.read().select("id", "load_dttm")) == bag(
        [(1, at(5, 11))]
    )
    assert (
        count_shuffled_rows(shuffles, "load_dttm")
        < len(DISTINCT_CHANGES) / 10
        < count_shuffled_rows(shuffles)
    )
