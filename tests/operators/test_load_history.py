"""Test a multi-batch backfill against a pure-Python reference that loads one batch at a time."""

from datetime import datetime, timedelta

from hypothesis import given
from hypothesis import strategies as st
from pytest import mark

from chronoloom.functions.times import OPEN_END_TIMESTAMP
from chronoloom.operators.load_history import (
    find_unloaded_rows,
    close_versions,
    get_latest_close_times,
    open_versions,
    stage_increment,
)
from tests.support import bag, create_df

RUNS = [datetime(2024, 1, day) for day in range(1, 7)]
LOG_SCHEMA = "id long, hash string, operation_type string, batch_dttm timestamp_ntz"
HISTORY_SCHEMA = "id long, hash string, operation_type string, valid_from_dttm timestamp_ntz, valid_to_dttm timestamp_ntz"
ROWS = st.tuples(
    st.integers(0, 5),
    st.sampled_from("abcdefghijkl"),
    st.sampled_from("IUD"),
    st.sampled_from(RUNS),
)


def load_runs_sequentially(log: list[tuple], match: str) -> list[list]:
    history = []
    for batch_time in RUNS:
        ids, hashes = {row[0] for row in history}, {row[1] for row in history}
        id_hash_pairs = {(row[0], row[1]) for row in history}
        is_loaded = {
            "separate": lambda row: row[0] in ids and row[1] in hashes,
            "pair": lambda row: row[:2] in id_hash_pairs,
        }[match]
        staged_rows = [
            row for row in log if row[3] <= batch_time and not is_loaded(row)
        ]
        for version in history:
            if any(row[0] == version[0] and row[2] != "I" for row in staged_rows):
                version[4] = batch_time - timedelta(seconds=1)
        history += [[*row[:3], batch_time, OPEN_END_TIMESTAMP] for row in staged_rows]
    return history


@mark.parametrize("match", ["separate", "pair"])
@given(
    log=st.lists(ROWS, min_size=25, max_size=40), loaded_before=st.sampled_from(RUNS)
)
def test_backfill_from_any_batch_matches_sequential_daily_loads(
    spark, match, log, loaded_before
):
    history_df = create_df(
        spark,
        load_runs_sequentially([row for row in log if row[3] < loaded_before], match),
        HISTORY_SCHEMA,
    )
    unloaded_df = find_unloaded_rows(
        create_df(spark, log, LOG_SCHEMA), history_df, ["id"]
    )
    new_versions_df = open_versions(
        create_df(
            spark,
            stage_increment(unloaded_df, history_df, match=match).collect(),
            LOG_SCHEMA,
        )
    )
    assert bag(
        close_versions(
            history_df.union(new_versions_df), get_latest_close_times(new_versions_df)
        )
    ) == bag(load_runs_sequentially(log, match))
