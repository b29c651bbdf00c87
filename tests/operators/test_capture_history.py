from datetime import datetime

from chronoloom.functions.times import OPEN_END_TIMESTAMP
from chronoloom.functions.validity import EFFECTIVE_TO, EFFECTIVE_FROM
from chronoloom.operators.capture_history import (
    VALID_FROM,
    VALID_TO,
    build_scd2_history,
)
from chronoloom.operators.checks import find_period_violations
from chronoloom.sources.inputs import read_source
from tests.support import bag, create_df

FIRST, SECOND, THIRD, FOURTH = (datetime(2024, 1, day) for day in (1, 2, 3, 4))


def test_only_tracked_column_changes_create_new_version(spark):
    cdc_rows = [
        (1, FIRST, None, "x"),
        (1, SECOND, None, "y"),
        (1, THIRD, "a", "y"),
        (1, THIRD, "b", "y"),
    ]
    cdc_rows += [(1, FOURTH, None, "y"), (2, SECOND, "b", "y")]
    cdc_df = create_df(
        spark, cdc_rows, "key int, at timestamp_ntz, name string, untracked string"
    )
    assert bag(build_scd2_history(cdc_df, ["key"], "at", ["name"])) == bag(
        [
            (1, 1, None, FIRST, THIRD, False),
            (1, 2, "b", THIRD, FOURTH, False),
            (1, 3, None, FOURTH, OPEN_END_TIMESTAMP, True),
            (2, 1, "b", SECOND, OPEN_END_TIMESTAMP, True),
        ]
    )


def test_scd2_history_has_no_gaps_or_overlaps_and_is_idempotent(
    spark, odd_dir, slicing
):
    keys = ["counterparty_rk"]
    tracked_cols = ["counterparty_type_cd"]
    history_df = build_scd2_history(
        read_source(spark, odd_dir, "counterparty"),
        keys,
        "processed_dttm",
        tracked_cols,
    )
    history_df = create_df(spark, history_df.collect(), history_df.schema)
    assert find_period_violations(
        history_df.withColumnsRenamed(
            {VALID_FROM: EFFECTIVE_FROM, VALID_TO: EFFECTIVE_TO}
        ),
        keys,
    ).isEmpty()
    assert bag(build_scd2_history(history_df, keys, VALID_FROM, tracked_cols)) == bag(
        history_df
    )
