"""Streaming job tests with out-of-order micro-batches and failures injected both during and right after a batch."""

from contextlib import contextmanager
from datetime import datetime, timedelta
from unittest.mock import patch

import pytest

from chronoloom.functions.times import OPEN_END_DATE, OPEN_END_TIMESTAMP
from chronoloom.plans import RUN_DAY, RUN_TIME
from chronoloom.plans.phones.contacts import PartyData
from chronoloom.plans.warehouse import sql as warehouse_sql
from chronoloom.plans.warehouse.queries import format_valid_to_precise, format_valid_to
from chronoloom.sources.schemas import CHANGE_LOG_SCHEMA, CONTACTS_SCHEMA
from chronoloom.streaming import accounts, contacts, products, sql
from tests.support import (
    Stopped,
    assert_matches_sql,
    bag,
    connect_duckdb,
    create_df,
    corrupt_partitions_before,
    stop_at_write_to,
    write_rows,
)


def split_into_three_batches(rows: list[tuple]) -> list[list[tuple]]:
    return [rows[start::3] for start in range(3)]


@contextmanager
def stop_before_progress_is_saved(job):
    """Fail the job after its next micro-batch is written but before it is checkpointed, so Spark replays the batch."""
    original_absorb = job.absorb

    def absorb_and_fail(batch_df, label):
        original_absorb(batch_df, label)
        raise Stopped("stopped on purpose")

    with patch.object(job, "absorb", absorb_and_fail), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield


@pytest.fixture
def location(tmp_path):
    return str(tmp_path / "tables")


@pytest.fixture
def deliver(tmp_path):
    """Return a function that writes any given rows to a new input file and runs the job on all pending files."""
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def write_and_process(job, rows=()):
        if rows:
            write_rows(
                input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
                rows,
                job.schema,
            )
        return job.catch_up(
            str(input_dir), str(tmp_path / "checkpoint"), files_per_arrival=1
        )

    return write_and_process


@pytest.fixture
def run_with_a_stop(deliver):
    def run(job, batches, stop_at):
        first_batch, second_batch, third_batch = batches
        deliver(job, first_batch)
        with stop_at_write_to(stop_at):
            deliver(job, second_batch)
        with stop_before_progress_is_saved(job):
            deliver(job, third_batch)
        return deliver(job)

    return run


@pytest.mark.parametrize(
    ("job", "stop_at", "expected"),
    [
        pytest.param(
            products.CurrentState, "current_state", sql.STREAM_CURRENT_STATE, id="state"
        ),
        pytest.param(
            products.HourlyChangeCounts,
            "hourly_changes",
            sql.STREAM_HOURLY_CHANGE_COUNTS,
            id="counts",
        ),
        pytest.param(
            products.StockOutAlerts,
            "stock_out_alerts",
            sql.STREAM_STOCK_OUT_ALERTS,
            id="alerts",
        ),
        pytest.param(
            products.OrderLeadTimes,
            "order_lead_times",
            sql.STREAM_ORDER_LEAD_TIME,
            id="lead times",
        ),
    ],
)
def test_change_log_reports(
    spark, odd_dir, odd_rows, location, run_with_a_stop, job, stop_at, expected
):
    result_df = run_with_a_stop(
        job(spark, location),
        split_into_three_batches(odd_rows["cdc_tracking_products"]),
        stop_at,
    )
    assert_matches_sql(result_df, expected, odd_dir)


def test_continuous_history(spark, odd_dir, odd_rows, location, run_with_a_stop):
    batches = split_into_three_batches(odd_rows["cdc_tracking_products"])
    history_df = run_with_a_stop(
        products.HistoryUpkeep(spark, location), batches, "continuous_history"
    )
    assert_matches_sql(
        format_valid_to_precise(history_df), sql.STREAM_HISTORY_CONTINUOUS, odd_dir
    )


def test_warehouse(spark, odd_dir, odd_rows, location, run_with_a_stop):
    log_rows = odd_rows["cdc_tracking_products"]
    boundaries = [
        datetime.min,
        datetime(2025, 1, 5),
        datetime(2025, 1, 20),
        datetime.max,
    ]
    run_aligned_batches = [
        [row for row in log_rows if start <= row[-1] < end]
        for start, end in zip(boundaries, boundaries[1:])
    ]
    job = products.WarehouseRefresh(spark, location, RUN_TIME)
    assert_matches_sql(
        format_valid_to(run_with_a_stop(job, run_aligned_batches, "calendar")),
        sql.STREAM_WAREHOUSE_REFRESH,
        odd_dir,
    )
    assert_matches_sql(
        job.warehouse.calendar.read(), warehouse_sql.CALENDAR_LOAD, odd_dir
    )
    for name, mart in job.warehouse.marts.items():
        assert_matches_sql(
            format_valid_to(mart.read()),
            getattr(warehouse_sql, f"MART_{name.upper()}"),
            odd_dir,
        )


def test_contact_resolution(spark, odd_dir, odd_rows, location, run_with_a_stop):
    job = contacts.ContactResolution(
        spark, location, PartyData.in_folder(spark, odd_dir).bridge, RUN_DAY
    )
    result_df = run_with_a_stop(
        job, split_into_three_batches(odd_rows["counterparty_contact"]), "unresolved"
    )
    columns = connect_duckdb(odd_dir).sql(sql.STREAM_CONTACT_RESOLUTION).columns
    assert_matches_sql(
        result_df.select(columns), sql.STREAM_CONTACT_RESOLUTION, odd_dir
    )
    assert (
        job.unresolved.read().count()
        == result_df.where("mdm_customer_rk IS NULL").count()
        > 0
    )


def test_phone_history(spark, odd_dir, odd_rows, location, run_with_a_stop):
    rows = odd_rows["counterparty_contact"]
    job = contacts.PhoneHistoryUpkeep(
        spark, location, PartyData.in_folder(spark, odd_dir), RUN_TIME
    )
    # The last batch is small, so most phones and customers must not be rewritten.
    history_df = run_with_a_stop(
        job, [rows[:200], rows[200:-12], rows[-12:] + rows[:2]], "phone_history"
    )
    assert_matches_sql(history_df, sql.STREAM_PHONE_HISTORY, odd_dir)
    assert (
        0
        < job.history.rows_of(job.history.commits()[-1]).count()
        < history_df.count() / 4
    )


def test_account_ingest(spark, odd_dir, odd_rows, location, run_with_a_stop):
    job = accounts.AccountIngest(spark, location)
    loaded_df = run_with_a_stop(
        job, split_into_three_batches(odd_rows["landing_lines"]), "bank_account.parquet"
    )
    assert_matches_sql(loaded_df, sql.STREAM_ACCOUNT_INGEST, odd_dir)
    quarantine_counts = bag(job.quarantine.read().select("line_id"))
    assert quarantine_counts and set(quarantine_counts.values()) == {1}


def change(
    change_seq: int, product_id: int, status: str, hour: int, operation: str = "U"
) -> tuple:
    return (
        change_seq,
        product_id,
        status,
        None,
        None,
        operation,
        RUN_TIME + timedelta(hours=hour),
        RUN_TIME,
    )


def test_alert_fires_for_idle_product_and_is_retracted_by_late_change(
    spark, location, deliver
):
    job = products.StockOutAlerts(spark, location)
    assert (
        deliver(
            job, [change(1, 1, "out of stock", 0), change(2, 2, "in stock", 71)]
        ).count()
        == 0
    )
    assert bag(
        deliver(job, [change(3, 2, "reserved", 72)]).select("id", "cleared_dttm")
    ) == bag([(1, None)])
    assert deliver(job, [change(4, 1, "in stock", 50)]).count() == 0


def test_out_of_order_update_does_not_restore_deleted_product(spark, location, deliver):
    job = products.CurrentState(spark, location)
    assert deliver(job, [change(1, 1, "ordered", 0, "I")]).count() == 1
    assert deliver(job, [change(3, 1, "in stock", 9, "D")]).count() == 0
    assert deliver(job, [change(2, 1, "in stock", 5)]).count() == 0
    assert bag(
        deliver(job, [change(4, 1, "ordered", 10, "I")]).select("change_seq")
    ) == bag([(4,)])


def test_new_checkpoint_on_same_tables_is_not_treated_as_replay(
    spark, location, tmp_path
):
    job = products.HistoryUpkeep(spark, location)
    for run_number in (1, 2):
        input_path = write_rows(
            tmp_path / f"{run_number}.parquet",
            [change(run_number, 1, "in stock", run_number)],
            CHANGE_LOG_SCHEMA,
        )
        assert (
            job.catch_up(input_path, str(tmp_path / f"checkpoint-{run_number}")).count()
            == run_number
        )


def test_warehouse_stream_consumes_log_written_by_capture_stream(
    spark, location, deliver, tmp_path
):
    capture_job = products.ExtractCapture(spark, location)
    warehouse_job = products.WarehouseRefresh(spark, location, RUN_TIME)
    day1, day2, day3 = (datetime(2025, 1, day) for day in (1, 2, 3))

    def load_warehouse():
        return warehouse_job.catch_up(capture_job.log.path, str(tmp_path / "loaded"))

    deliver(
        capture_job,
        [(1, "ordered", day1, day1, day1), (2, "ordered", day1, day1, day1)],
    )
    assert load_warehouse().count() == 2
    fail_on_rename = patch(
        "chronoloom.sources.tables.rename", side_effect=Stopped("stopped on purpose")
    )
    with fail_on_rename, pytest.raises(Exception, match="stopped on purpose"):
        deliver(
            capture_job,
            [(1, "in stock", day1, day2, day2), (3, "ordered", day3, day3, day3)],
        )
    assert load_warehouse().count() == 2
    deliver(capture_job)
    before_day2, before_day3 = (
        timestamp - timedelta(seconds=1) for timestamp in (day2, day3)
    )
    assert bag(
        load_warehouse().select(
            "id", "operation_type", "valid_from_dttm", "valid_to_dttm"
        )
    ) == bag(
        [
            *(
                (1, "I", day1, before_day3),
                (1, "U", day2, before_day3),
                (1, "D", day3, OPEN_END_TIMESTAMP),
            ),
            *(
                (2, "I", day1, before_day2),
                (2, "D", day2, OPEN_END_TIMESTAMP),
                (3, "I", day3, OPEN_END_TIMESTAMP),
            ),
        ]
    )
    assert bag(warehouse_job.warehouse.marts["actual"].read().select("id")) == bag(
        [(3,)]
    )


@pytest.mark.parametrize(
    "job",
    [
        products.HourlyChangeCounts,
        products.StockOutAlerts,
        products.OrderLeadTimes,
        products.HistoryUpkeep,
    ],
)
def test_micro_batch_prunes_partitions_before_lookback_window(spark, location, job):
    job = job(spark, location)
    old_changes_df = create_df(
        spark,
        [change(1, 1, "ordered", 0, "I"), change(2, 1, "in stock", 1)],
        CHANGE_LOG_SCHEMA,
    )
    if isinstance(job, products.HistoryUpkeep):
        job.history.rebuild(old_changes_df)
    else:
        job.absorb(job.prepare(old_changes_df), "old")
    corrupt_partitions_before(location, "2025-03-01")
    job.absorb(
        job.prepare(
            create_df(spark, [change(3, 1, "in stock", 2000)], CHANGE_LOG_SCHEMA)
        ),
        "new",
    )


def test_account_ingest_deduplicates_against_matching_month_partitions_only(
    spark, location
):
    job = accounts.AccountIngest(spark, location)

    def ingest_line(processed_date: str, label: str) -> int:
        line = f"1|x|ACT|810|40817|2020-01-01||0001|2020-01-01|2999-12-31|clerk|false|{processed_date}"
        job.absorb(
            job.prepare(
                create_df(spark, [(1, RUN_DAY, "bank_account", line)], job.schema)
            ),
            label,
        )
        return job.accounts.rows_of(job.accounts.find(label)).count()

    ingest_line("2024-01-31", "old")
    corrupt_partitions_before(location, "2025-01-01")
    assert (ingest_line("2025-02-01", "new"), ingest_line("2025-02-01", "again")) == (
        1,
        0,
    )


def test_new_contact_on_hot_phone_key_does_not_rewrite_existing_contacts(
    spark, odd_dir, location
):
    job = contacts.PhoneHistoryUpkeep(
        spark, location, PartyData.in_folder(spark, odd_dir), RUN_TIME
    )
    customer_key = job.routes.first().uniq_counterparty_rk

    def ingest_contacts(label: str, contact_type: str, *ages_in_days: int) -> int:
        start_dates = (RUN_DAY - timedelta(age) for age in ages_in_days)
        rows = [
            (
                customer_key,
                start_date,
                OPEN_END_DATE,
                "+70000000000",
                contact_type,
                None,
                None,
                "MDMP",
            )
            for start_date in start_dates
        ]
        job.absorb(create_df(spark, rows, CONTACTS_SCHEMA), label)
        return job.owned.rows_of(job.owned.find(label)).count()

    assert ingest_contacts("crowd", "HomePhone", *range(1, 101)) == 100
    assert ingest_contacts("another", "HomePhone", 200) == 1
    assert job.owned.read().where("main_dup_flg").count() == 1
