"""Test each data quality check on a small mix of valid and invalid rows."""

from datetime import date

from chronoloom.functions.validity import EFFECTIVE_TO, EFFECTIVE_FROM
from chronoloom.operators.checks import (
    count_nulls,
    find_orphan_keys,
    find_period_violations,
    find_duplicate_keys,
)
from tests.support import bag, create_df

SCHEMA = "key int, code string"


def test_empty_string_is_not_counted_as_null(spark):
    df = create_df(spark, [(1, ""), (2, None), (2, None), (None, None)], SCHEMA)
    null_counts_df = count_nulls(df, ["key", "code"], ["key"])
    assert bag(null_counts_df) == bag(
        [("code", 2, 2), ("code", None, 1), ("key", None, 1)]
    )


def test_distinguishes_exact_duplicates_from_conflicts(spark):
    df = create_df(
        spark, [(1, "a"), (2, None), (2, None), (3, "a"), (3, "a"), (3, None)], SCHEMA
    )
    assert bag(find_duplicate_keys(df, ["key"])) == bag([(2, 2, 1), (3, 3, 2)])


def test_orphan_check_ignores_null_parent_and_child_keys(spark):
    child_df = create_df(spark, [(1, "a"), (2, "A"), (3, "A"), (4, None)], SCHEMA)
    parent_df = create_df(spark, [(1, "a"), (2, None)], SCHEMA)
    assert bag(find_orphan_keys(child_df, "code", parent_df, "code")) == bag([("A", 2)])


def test_periods_are_checked_against_max_end_of_preceding_valid_periods(spark):
    def to_date(day: int | None) -> date | None:
        return day and date(2024, 1, day)

    expected_violations = {
        (1, 10): None,
        (2, 4): ("overlap", to_date(10)),
        (6, 8): ("overlap", to_date(10)),
        (10, 12): None,
        (13, 13): ("empty", None),
        (15, 14): ("inverted", None),
        (16, 20): ("gap", to_date(12)),
        (17, None): None,
    }
    rows = [(1, to_date(start), to_date(end)) for start, end in expected_violations]
    violations_df = find_period_violations(
        create_df(
            spark, rows * 2, f"key int, {EFFECTIVE_FROM} date, {EFFECTIVE_TO} date"
        ),
        ["key"],
    )
    assert bag(violations_df) == bag(
        (*row, *violation)
        for row, violation in zip(rows, expected_violations.values())
        if violation
    )
