import json
import shlex

import pytest

from chronoloom.catalog import JOB_MODULES, STEP_QUERY_MODULES, get_module_queries
from chronoloom.cli import main
from chronoloom.plans.phones.history import get_history_table
from chronoloom.plans.phones.sql import PHONE_HISTORY
from chronoloom.plans.warehouse.source_table import ProductSource
from chronoloom.plans.warehouse.sql import CURRENT_STATE, HISTORY_LOAD, MART_ACTUAL
from tests.support import assert_matches_sql, run_duckdb_query

RUN_TIME_ARG = "--run-time 2025-02-01T12:00:00"


@pytest.fixture
def run(spark, capsys):
    def run_command(command: str, expected_status: int = 0) -> dict:
        assert main(shlex.split(command), spark) == expected_status
        return json.loads(capsys.readouterr().out)

    return run_command


def size(input_dir: str, sql: str) -> int:
    return len(run_duckdb_query(input_dir, sql))


def test_list_prints_every_query_with_a_unique_name(capsys):
    assert main(["list"]) == 0
    listed_names = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    assert listed_names == [
        name
        for module in JOB_MODULES + STEP_QUERY_MODULES
        for name in get_module_queries(module)
    ]


def test_refresh_warehouse_loads_ingested_changes(run, odd_dir, tmp_path):
    run(
        f"ingest-changes --changes {odd_dir}/cdc_tracking_products.parquet --log {tmp_path}/log"
    )
    counts = run(
        f"refresh-warehouse --log {tmp_path}/log --location {tmp_path}/warehouse {RUN_TIME_ARG}"
    )
    assert (counts["history"], counts["actual"]) == (
        size(odd_dir, HISTORY_LOAD),
        size(odd_dir, MART_ACTUAL),
    )


def test_stream_log_reads_stored_log_and_rejects_rewritten_log(run, odd_dir, tmp_path):
    command = f"stream-log current-state --location {tmp_path} --checkpoint {tmp_path}/progress"
    with pytest.raises(FileNotFoundError):
        run(f"{command} --source {tmp_path}/log")
    run(
        f"ingest-changes --changes {odd_dir}/cdc_tracking_products.parquet --log {tmp_path}/log"
    )
    assert run(f"{command} --source {tmp_path}/log") == {
        "rows": size(odd_dir, CURRENT_STATE)
    }
    run(
        f"compact-log --log {tmp_path}/log --target {tmp_path}/short --cut-off 2025-01-10"
    )
    with pytest.raises(ValueError, match="has been rewritten"):
        run(f"{command} --source {tmp_path}/short")


def test_change_products_is_idempotent_on_later_retry(run, spark, odd_dir, tmp_path):
    command = f"change-products --requests {odd_dir}/cdc_tracking_products.parquet --location {tmp_path}"
    counts = run(command)
    assert (
        run(command) == counts
        and ProductSource(spark, str(tmp_path)).log.read().count()
        == sum(counts.values())
        > 0
    )


def test_run_time_respects_utc_offset(run, spark, odd_dir, tmp_path):
    run(
        f"phone-history --data {odd_dir} --target {tmp_path} --run-time 2025-02-02T01:00:00+13:00"
    )
    assert_matches_sql(
        get_history_table(spark, str(tmp_path)).read(), PHONE_HISTORY, odd_dir
    )


def test_expect_empty_exits_nonzero_when_query_returns_rows(
    run, odd_dir, empty_dir, tmp_path
):
    assert (
        run(
            f"query check_accounts --data {odd_dir} --target {tmp_path} --expect-empty",
            expected_status=1,
        )["rows"]
        > 0
    )
    assert run(
        f"query check_accounts --data {empty_dir} --target {tmp_path} --expect-empty"
    ) == {"rows": 0}


def test_set_overrides_query_parameters_and_rejects_unknown_ones(
    run, odd_dir, tmp_path
):
    command = f"query status_forecast --data {odd_dir} --target {tmp_path}"
    assert run(f"{command} --set days=2") == {"rows": 3 * 8}
    with pytest.raises(SystemExit, match="no parameter weeks"):
        run(f"{command} --set weeks=2")
