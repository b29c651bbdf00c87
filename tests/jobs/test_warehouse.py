from datetime import datetime, timedelta
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from chronoloom.functions.times import OPEN_END_TIMESTAMP
from chronoloom.plans.accounts.model import AccountModel
from chronoloom.plans.warehouse.continuous import ContinuousHistory
from chronoloom.plans.warehouse.layers import (
    Warehouse,
    rebuild_warehouse,
    refresh_warehouse,
)
from chronoloom.plans.warehouse.log import (
    HASHED_LOG_SCHEMA,
    compact_log,
    compacted,
    ingest_changes,
    get_live_products,
    read_log,
)
from chronoloom.plans.warehouse.onboarding import Feed, OnboardedTable, onboard_feed
from chronoloom.plans.warehouse.source_table import (
    EXTRACT_SCHEMA,
    ProductSource,
    capture_extract,
    capture_extract_changes,
    refresh_replica,
)
from chronoloom.sources.inputs import read_path, source_path
from chronoloom.sources.schemas import CHANGE_LOG_SCHEMA, PRODUCT_EXTRACTS_SCHEMA
from chronoloom.sources.tables import PARTITION_COLUMN, Table
from tests.support import bag, create_df, stop_at_write_to, write_rows


def at(day: int, hour: int = 10) -> datetime:
    return datetime(2024, 1, day, hour)


FRIDAY, SATURDAY, SUNDAY = RUNS = [at(day, 23) for day in (5, 6, 7)]
AS_OF = SUNDAY + timedelta(minutes=30)
SECOND = timedelta(seconds=1)

# Products 1 and 2 are deleted with identical row images in different runs, product 3 is stopped and then deleted,
# and product 4 is updated twice within one run.
LOG = [
    (1, 1, "ordered", at(5), at(5), "I", at(5), FRIDAY),
    (2, 2, "ordered", at(5), at(5), "I", at(5), FRIDAY),
    (3, 3, "ordered", at(5), at(5), "I", at(5), FRIDAY),
    (4, 4, "ordered", at(5), at(5), "I", at(5), FRIDAY),
    (5, 1, "ordered", at(5), at(5), "D", at(6), SATURDAY),
    (6, 3, "stopped", at(5), at(6), "U", at(6), SATURDAY),
    (7, 4, "in stock", at(5), at(6), "U", at(6), SATURDAY),
    (8, 4, "out of stock", at(5), at(6, 11), "U", at(6, 11), SATURDAY),
    (9, 2, "ordered", at(5), at(5), "D", at(7), SUNDAY),
    (10, 3, "stopped", at(5), at(6), "D", at(7), SUNDAY),
]
SEQUENCE_NUMBERS = {(row[1], row[6]): row[0] for row in LOG}


def get_changes_by_seq(table: Table) -> dict:
    return {
        SEQUENCE_NUMBERS[row.id, row.load_dttm]: row for row in table.read().collect()
    }


def snapshot_tables(warehouse: Warehouse) -> dict:
    return {name: bag(table.read()) for name, table in warehouse.tables.items()}


@pytest.fixture(scope="module")
def log_path(tmp_path_factory):
    return write_rows(
        tmp_path_factory.mktemp("log") / "all.parquet", LOG, CHANGE_LOG_SCHEMA
    )


@pytest.fixture(scope="module")
def loaded_daily(spark, tmp_path_factory):
    log_dir = tmp_path_factory.mktemp("log")
    location = str(tmp_path_factory.mktemp("warehouse"))
    for run_time in RUNS:
        write_rows(
            log_dir / f"{run_time.day}.parquet",
            [row for row in LOG if row[7] == run_time],
            CHANGE_LOG_SCHEMA,
        )
        refresh_warehouse(
            spark, str(log_dir), location, run_time + timedelta(minutes=30)
        )
    return Warehouse(spark, location)


def test_daily_runs_version_changes_by_batch_time(loaded_daily):
    history = get_changes_by_seq(loaded_daily.history)
    assert {
        change_seq: (row.valid_from_dttm, row.valid_to_dttm)
        for change_seq, row in history.items()
    } == {
        1: (FRIDAY, SATURDAY - SECOND),
        2: (FRIDAY, OPEN_END_TIMESTAMP),
        3: (FRIDAY, SUNDAY - SECOND),
        4: (FRIDAY, SATURDAY - SECOND),
        5: (SATURDAY, OPEN_END_TIMESTAMP),
        6: (SATURDAY, SUNDAY - SECOND),
        7: (SATURDAY, OPEN_END_TIMESTAMP),
        8: (SATURDAY, OPEN_END_TIMESTAMP),
        10: (SUNDAY, OPEN_END_TIMESTAMP),
    }
    assert (history[5].deleted_flg, history[5].deleted_dttm) == ("Y", at(5))
    assert (history[6].deleted_flg, history[6].deleted_dttm) == ("N", None)


def test_daily_runs_populate_calendar_and_marts(loaded_daily):
    assert {
        name: sorted(get_changes_by_seq(table))
        for name, table in loaded_daily.marts.items()
    } == {
        "actual": [2, 6, 7, 8],
        "outdated": [1, 3, 4, 5, 6, 10],
        "out_of_stock": [8],
        "stopped": [6, 10],
        "deleted": [5, 10],
    }
    calendar_df = loaded_daily.calendar.read().select("day_of_week", "is_holiday")
    assert bag(calendar_df) == {(5, False): 4, (6, True): 4, (0, True): 1}


def test_pair_matching_loads_delete_with_duplicate_content(spark, log_path, tmp_path):
    counts = refresh_warehouse(spark, log_path, str(tmp_path), AS_OF, match="pair")
    assert (counts["history"], counts["calendar"], counts["deleted"]) == (10, 10, 3)


def test_rebuild_overwrites_existing_data_and_matches_daily_runs(
    spark, loaded_daily, log_path, odd_dir, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.load_all(read_log(spark, odd_dir), AS_OF)
    report = rebuild_warehouse(spark, log_path, warehouse.location, AS_OF)
    assert bag(report) == bag(
        [(FRIDAY, 4, 4, 0, 4), (SATURDAY, 4, 4, 3, 8), (SUNDAY, 2, 1, 2, 9)]
    )
    warehouse.load_history()
    assert snapshot_tables(warehouse) == snapshot_tables(loaded_daily)


def test_refresh_recovers_from_failure_at_each_step(
    spark, loaded_daily, log_path, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.load_all(create_df(spark, LOG[:8], CHANGE_LOG_SCHEMA), SATURDAY)
    previous_history = bag(warehouse.history.read())
    for step in ["stage/products", "product_history", "calendar", "report/stopped"]:
        with stop_at_write_to(step):
            refresh_warehouse(spark, log_path, warehouse.location, AS_OF)
        assert bag(warehouse.history.read()) in (
            previous_history,
            bag(loaded_daily.history.read()),
        )
    refresh_warehouse(spark, log_path, warehouse.location, AS_OF)
    assert snapshot_tables(warehouse) == snapshot_tables(loaded_daily)

    counts = refresh_warehouse(
        spark, log_path, warehouse.location, AS_OF + timedelta(days=1)
    )
    assert (counts["stage"], counts["history"]) == (0, 9)


def test_late_row_for_already_processed_run_is_loaded(spark, tmp_path):
    log_dir = str(tmp_path / "log")
    location = str(tmp_path / "warehouse")
    write_rows(f"{log_dir}/first.parquet", LOG[:6] + LOG[7:], CHANGE_LOG_SCHEMA)
    assert refresh_warehouse(spark, log_dir, location, AS_OF)["history"] == 8
    write_rows(f"{log_dir}/straggler.parquet", LOG[6:7], CHANGE_LOG_SCHEMA)
    counts = refresh_warehouse(spark, log_dir, location, AS_OF)
    assert (counts["stage"], counts["history"]) == (1, 9)


CORRECTED_LOGS = {
    "a row replaced within its run": [
        *LOG[:8],
        (9, 99, "ordered", at(7), at(7), "I", at(7), SUNDAY),
        LOG[9],
    ],
    "a late update of a deleted product": [
        *LOG,
        (12, 3, "in stock", at(5), at(6, 9), "U", at(6, 9), SATURDAY),
    ],
    "a late row with content known from its own run": [
        *LOG,
        (12, 2, "stopped", at(5), at(6), "U", at(6), SATURDAY),
    ],
    "a late row that makes a later one old news": [
        *LOG,
        (12, 2, "in stock", at(5), at(6), "U", at(5), FRIDAY),
    ],
}


@pytest.mark.parametrize("correction", CORRECTED_LOGS)
def test_refresh_from_corrected_log_matches_rebuild(spark, tmp_path, correction):
    refreshed, rebuilt = (
        Warehouse(spark, str(tmp_path / name)) for name in ("refreshed", "rebuilt")
    )
    refreshed.load_stage(create_df(spark, LOG, CHANGE_LOG_SCHEMA))
    refreshed.load_history()
    previous_history = bag(refreshed.history.read())
    corrected_path = write_rows(
        tmp_path / "corrected.parquet", CORRECTED_LOGS[correction], CHANGE_LOG_SCHEMA
    )
    for warehouse in (refreshed, rebuilt):
        warehouse.refresh(corrected_path, AS_OF + timedelta(days=1))
    actual = snapshot_tables(refreshed)
    assert actual["history"] != previous_history and actual["stage"].total() == 1
    assert actual == snapshot_tables(rebuilt) | {"stage": actual["stage"]}


def test_refresh_reads_only_new_log_commits_and_writes_only_staged_rows(
    spark, loaded_daily, tmp_path
):
    log_dir = str(tmp_path / "log")
    warehouse = Warehouse(spark, str(tmp_path))
    ingest_changes(
        spark,
        write_rows(tmp_path / "first.parquet", LOG[:8], CHANGE_LOG_SCHEMA),
        log_dir,
    )
    warehouse.refresh(log_dir, SATURDAY)
    ingest_changes(
        spark,
        write_rows(tmp_path / "second.parquet", LOG[8:], CHANGE_LOG_SCHEMA),
        log_dir,
    )
    with stop_at_write_to("bookmarks"):
        warehouse.refresh(log_dir, AS_OF)
    with patch.object(
        warehouse, "load_stage", wraps=warehouse.load_stage
    ) as load_stage_spy:
        warehouse.refresh(log_dir, AS_OF)

    stage_input_df = load_stage_spy.call_args.args[0]
    assert bag(stage_input_df) == bag(LOG[8:]) and all(
        f"{PARTITION_COLUMN}=2024-01-07" in file for file in stage_input_df.inputFiles()
    )
    versions = warehouse.history.versions
    assert [versions.rows_of(commit).count() for commit in versions.commits()] == [8, 1]
    assert snapshot_tables(warehouse) == snapshot_tables(loaded_daily)


def test_ingest_preserves_source_duplicates_and_is_idempotent(
    spark, log_path, tmp_path
):
    target_path = str(tmp_path / "log")
    assert (
        ingest_changes(
            spark,
            write_rows(
                tmp_path / "first.parquet", LOG[:4] + LOG[:1], CHANGE_LOG_SCHEMA
            ),
            target_path,
        )
        == 5
    )
    assert ingest_changes(spark, log_path, target_path) == 6
    assert ingest_changes(spark, log_path, target_path) == 0


@pytest.mark.parametrize("column", ["id", "operation_type", "load_dttm", "batch_dttm"])
def test_null_in_required_log_column_fails_load(spark, tmp_path, column):
    invalid_row = tuple(
        None if name == column else value
        for name, value in zip(CHANGE_LOG_SCHEMA.names, LOG[8])
    )
    path = write_rows(
        tmp_path / "damaged.parquet", [*LOG, invalid_row], CHANGE_LOG_SCHEMA
    )
    with pytest.raises(Exception, match=f"required column {column}"):
        ingest_changes(spark, path, str(tmp_path / "log"))
    with pytest.raises(Exception, match=f"required column {column}"):
        refresh_warehouse(spark, path, str(tmp_path), AS_OF)
    assert not Table(spark, str(tmp_path / "log"), HASHED_LOG_SCHEMA).exists()
    assert not Warehouse(spark, str(tmp_path)).stage.exists()


def test_log_compaction_preserves_live_products_from_cutoff_onward(
    spark, odd_dir, tmp_path
):
    log_df = read_log(spark, odd_dir)
    cutoff = datetime(2025, 1, 14)
    counts = compact_log(
        spark, source_path(odd_dir, "cdc_tracking_products"), str(tmp_path), cutoff
    )
    compacted_df = read_path(spark, str(tmp_path), CHANGE_LOG_SCHEMA)
    assert (
        counts
        == {
            "kept": compacted_df.count(),
            "dropped": log_df.count() - compacted_df.count(),
        }
        and counts["dropped"] > 50
    )
    assert bag(compacted(compacted_df, cutoff)) == bag(compacted_df)
    for as_of in ["2025-01-14", "2025-01-20", "2025-03-01"]:
        as_of_filter = f"load_dttm < TIMESTAMP_NTZ '{as_of}'"
        assert bag(get_live_products(compacted_df.where(as_of_filter))) == bag(
            get_live_products(log_df.where(as_of_filter))
        )


def test_merging_late_changes_matches_rebuild_and_is_idempotent(
    spark, odd_dir, tmp_path, slicing
):
    log_df = read_log(spark, odd_dir)
    merged, rebuilt = (
        ContinuousHistory(spark, str(tmp_path / name)) for name in ("merged", "rebuilt")
    )
    rebuilt.rebuild(log_df)
    merged.rebuild(log_df.where(F.col("change_seq") < 700))
    late_df = log_df.where(F.col("change_seq") > 600)
    assert merged.merge(late_df).where("is_late").count() > 0
    assert merged.merge(late_df).count() == 0
    assert bag(merged.table.read()) == bag(rebuilt.table.read())


def test_source_changes_propagate_to_warehouse_via_change_log(spark, tmp_path):
    source = ProductSource(spark, str(tmp_path))
    request_rows = [(at(5), 30), (at(4), 40), (at(5), 20), (at(5), 20)]
    requests_df = create_df(
        spark, request_rows, "load_dttm timestamp_ntz, change_seq long"
    )

    def make_status_df(*rows):
        return create_df(spark, rows, "id long, status_nm string")

    with stop_at_write_to("source/products"):
        source.insert(requests_df, at(5))
    assert source.insert(requests_df, at(5)) == source.insert(requests_df, at(5)) == 3
    assert bag(source.products.read().select("id", "request_seq")) == bag(
        [(1, 40), (2, 20), (3, 30)]
    )
    assert (
        source.update(
            make_status_df((1, "stopped"), (2, "in stock"), (9, "absent")), at(6)
        )
        == 2
    )
    assert source.update(make_status_df((1, "in stock"), (2, "reserved")), at(7)) == 1
    assert source.delete(make_status_df((3, None), (3, None)), at(8)) == 1

    log_df = read_path(spark, source.log.path, CHANGE_LOG_SCHEMA)
    assert sorted(row.change_seq for row in log_df.collect()) == list(range(1, 8))
    columns = ["id", "status_nm", "update_dttm"]
    expected = bag([(1, "stopped", at(6)), (2, "reserved", at(7))])
    assert (
        bag(source.products.read().select(columns))
        == bag(get_live_products(log_df).select(columns))
        == expected
    )
    refresh_warehouse(spark, source.log.path, str(tmp_path), at(10))
    assert (
        bag(Warehouse(spark, str(tmp_path)).marts["actual"].read().select(columns))
        == expected
    )


def test_request_batches_are_deduplicated_by_content_not_timestamp(spark, tmp_path):
    source = ProductSource(spark, str(tmp_path))

    def make_requests_df(*change_seqs):
        return create_df(
            spark,
            [(at(1), change_seq) for change_seq in change_seqs],
            "load_dttm timestamp_ntz, change_seq long",
        )

    assert (
        source.insert(make_requests_df(1, 2), at(5)),
        source.insert(make_requests_df(3), at(5)),
    ) == (2, 1)
    source.insert(make_requests_df(2, 1), at(6))
    with stop_at_write_to("source/products"):
        source.insert(make_requests_df(3), at(7), batch_id="again")
    with pytest.raises(ValueError, match="stopped half-way"):
        source.insert(make_requests_df(4), at(8))
    with pytest.raises(ValueError, match="other requests"):
        source.insert(make_requests_df(4), at(8), batch_id="again")
    source.insert(make_requests_df(3), at(9), batch_id="again")

    expected = bag([(1, at(5)), (2, at(5)), (3, at(5)), (4, at(7))])
    assert [
        bag(table.read().select("id", "create_dttm"))
        for table in (source.products, source.log)
    ] == 2 * [expected]


EXTRACTS = {1: {1: "a"}, 2: {1: "b", 2: "a", 3: "a"}, 3: {1: "a", 3: "a"}}


def test_replaying_change_log_reproduces_each_extract(spark, tmp_path):
    def capture(day: int, statuses: dict) -> None:
        extract_df = create_df(
            spark, [(*row, None, None) for row in statuses.items()], EXTRACT_SCHEMA
        )
        capture_extract(extract_df, at(day), f"{tmp_path}/log")

    for day, statuses in EXTRACTS.items():
        # A capture that fails and is never retried must leave no rows in the log.
        with stop_at_write_to("log"):
            capture(2 * day, {7: "lost"})
        capture(2 * day + 1, statuses)
        log_df = read_path(spark, f"{tmp_path}/log", CHANGE_LOG_SCHEMA)
        assert (
            dict(get_live_products(log_df).select("id", "status_nm").collect())
            == statuses
        )
    assert sorted(f"{row.id}{row.operation_type}" for row in log_df.collect()) == [
        "1I",
        "1U",
        "1U",
        "2D",
        "2I",
        "3I",
    ]
    with pytest.raises(ValueError, match="older than the last"):
        capture(1, {})


def test_new_extract_files_are_diffed_against_last_capture(spark, tmp_path):
    for day, statuses in EXTRACTS.items():
        rows = [(*row, None, None, at(day)) for row in statuses.items()]
        write_rows(
            tmp_path / "extracts" / f"{day}.parquet", rows, PRODUCT_EXTRACTS_SCHEMA
        )
        changes_df = capture_extract_changes(
            spark, f"{tmp_path}/extracts", f"{tmp_path}/log"
        )
    assert bag(changes_df.select("id", "status_nm", "operation_type")) == bag(
        [(1, "a", "U"), (2, "a", "D")]
    )


def test_capture_and_replica_refresh_are_idempotent(spark, odd_dir, tmp_path):
    extracts_path = source_path(odd_dir, "tracking_products")
    source_log_path = source_path(odd_dir, "cdc_tracking_products")
    captured_path = str(tmp_path / "captured")
    replica_path = str(tmp_path / "replica")
    first_capture = bag(capture_extract_changes(spark, extracts_path, captured_path))
    capture_extract_changes(spark, extracts_path, captured_path)
    assert bag(read_path(spark, captured_path, HASHED_LOG_SCHEMA)) == first_capture
    assert bag(
        refresh_replica(spark, extracts_path, source_log_path, replica_path)
    ) == bag(refresh_replica(spark, extracts_path, source_log_path, replica_path))


def test_onboards_table_from_config_file(spark, odd_dir, odd_rows, tmp_path):
    config_path = tmp_path / "feed.toml"
    config_path.write_text(
        'table = "bank_account"\nkeys = ["account_num"]\ntime = "processed_dttm"\ntracked = ["dict_status_cd"]\n'
    )
    history_df = onboard_feed(
        spark, odd_dir, Feed.from_toml(str(config_path)), str(tmp_path)
    )
    assert bag(history_df.where("is_current").select("account_num")) == bag(
        {row[:1] for row in odd_rows["bank_account"]}
    )


def test_onboards_library_managed_table(spark, odd_dir, tmp_path):
    model = AccountModel(spark, f"{tmp_path}/model")
    feed = Feed("bank_account", ["account_num"], "processed_dttm", ["user_nm"])
    accounts_df = feed.read(spark, odd_dir)
    model.tables["bank_account"].replace(
        accounts_df.withColumn("user_nm", F.lit("superseded"))
    )
    model.tables["bank_account"].replace(accounts_df)
    from_model_df, from_files_df = (
        onboard_feed(spark, source_dir, feed, str(tmp_path))
        for source_dir in (model.location, odd_dir)
    )
    assert bag(from_model_df) == bag(from_files_df)


def test_onboarded_table_stays_in_sync_across_failures_and_deletes(spark, tmp_path):
    snapshots = [
        create_df(spark, rows.items(), "code int, name string")
        for rows in [*EXTRACTS.values(), {2: None, 3: "a"}]
    ]
    table = OnboardedTable(
        spark,
        str(tmp_path),
        Feed("codes", ["code"], tracked=["name"]),
        snapshots[0].schema,
    )
    for day, stop_at in enumerate(["stage/codes", "codes_versions", "report/codes"], 1):
        with stop_at_write_to(stop_at):
            table.refresh(snapshots[day - 1], at(day))
        if day < 3:
            table.refresh(snapshots[day - 1], at(day))
    assert table.refresh(snapshots[3], at(4)) == table.refresh(snapshots[3], at(4)) == 2

    assert bag(table.report.read()) == bag(snapshots[3])
    assert bag(table.history.read()) == bag(
        (
            code,
            name,
            operation,
            at(start),
            at(end) - SECOND if end else OPEN_END_TIMESTAMP,
            "Y" if operation == "D" else "N",
        )
        for code, name, operation, start, end in [
            *(
                (1, "a", "I", 1, 2),
                (1, "b", "U", 2, 3),
                (1, "a", "U", 3, 4),
                (1, "a", "D", 4, None),
            ),
            *(
                (2, "a", "I", 2, 3),
                (2, "a", "D", 3, 4),
                (2, None, "I", 4, None),
                (3, "a", "I", 2, None),
            ),
        ]
    )
    with pytest.raises(ValueError, match="later run"):
        table.refresh(snapshots[0], at(3, 11))


@pytest.mark.parametrize(
    ("keys", "tracked", "complaint"),
    [
        (["account_num"], ["colour"], "has no column colour"),
        ([], ["account_type"], "at least one key"),
        (["account_num"], ["account_num"], "only one role"),
    ],
)
def test_rejects_invalid_feed_config(
    spark, odd_dir, tmp_path, keys, tracked, complaint
):
    with pytest.raises(ValueError, match=complaint):
        onboard_feed(
            spark,
            odd_dir,
            Feed("bank_account", keys, "processed_dttm", tracked),
            str(tmp_path),
        )
    assert not any(tmp_path.iterdir())
