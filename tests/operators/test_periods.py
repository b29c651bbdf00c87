"""Test the period operators against brute-force daily and pairwise reference implementations."""

from datetime import date, timedelta
from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from chronoloom.functions.validity import EFFECTIVE_TO, EFFECTIVE_FROM
from chronoloom.operators.periods import (
    find_conflicting_periods,
    merge_periods,
    overlap_join,
    as_of_join,
    resolve_overlaps,
)
from tests.support import bag, create_df

DAYS = [date(2024, 1, 1) + timedelta(days=n) for n in range(140)]
KEYS = range(8)
SCHEMA = f"key int, {EFFECTIVE_FROM} date, {EFFECTIVE_TO} date, rank int, value int"


def make_random_periods(seed: int) -> list[tuple]:
    """Generate random periods skewed toward key 0. Some are empty, inverted or have a null end date."""
    rng = Random(seed)
    rows = []
    for _ in range(150):
        start = rng.randrange(2, 90)
        end = rng.choice(
            [None, *(DAYS[start + length] for length in (-1, 0, 1, 1, 2, 3, 5, 9, 40))]
        )
        key = rng.choice([0, rng.choice(KEYS)])
        rows.append((key, DAYS[start], end, rng.randrange(30), rng.randrange(4)))
    return rows


def get_covering_periods(rows: list[tuple], key: int, day: date) -> list[tuple]:
    return [row for row in rows if row[0] == key and row[2] and row[1] <= day < row[2]]


def get_top_ranked_value(rows: list[tuple], key: int, day: date) -> int | None:
    return min(
        (row[3:] for row in get_covering_periods(rows, key, day)), default=(None, None)
    )[1]


def runs(key: int, value_fn) -> list[tuple]:
    spans = (
        (value, list(days))
        for value, days in groupby(DAYS, lambda day: value_fn(key, day))
    )
    return [
        (key, value, days[0], days[-1] + timedelta(days=1))
        for value, days in spans
        if value is not None
    ]


@pytest.mark.parametrize("seed", [1, 2])
def test_merged_periods_match_contiguous_covered_days(spark, seed):
    rows = make_random_periods(seed)
    covered_runs = [
        run
        for key in KEYS
        for run in runs(
            key, lambda *args: bool(get_covering_periods(rows, *args)) or None
        )
    ]
    assert bag(merge_periods(create_df(spark, rows, SCHEMA), ["key"])) == bag(
        (key, *span) for key, _, *span in covered_runs
    )


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_resolve_overlaps_selects_top_ranked_value_per_day(spark, seed):
    rows = make_random_periods(seed)
    timeline_df = resolve_overlaps(
        create_df(spark, rows, SCHEMA), ["key"], ["rank"], "value"
    )
    assert bag(timeline_df) == bag(
        run
        for key in KEYS
        for run in runs(key, lambda *args: get_top_ranked_value(rows, *args))
    )


def test_as_of_join_returns_effective_value_and_keeps_unmatched_rows(spark):
    rows = make_random_periods(4)
    lookups = [(key, day) for key in [*KEYS, 99, None] for day in [*DAYS, None]]
    timeline_df = resolve_overlaps(
        create_df(spark, rows, SCHEMA), ["key"], ["rank"], "value"
    )
    joined_df = as_of_join(
        create_df(spark, lookups, "key int, day date"),
        timeline_df,
        ["key"],
        "value",
        then="day",
    )
    assert bag(joined_df) == bag(
        (key, day, day and get_top_ranked_value(rows, key, day)) for key, day in lookups
    )


@pytest.mark.parametrize("crowded_above", [0, 20, 1000])
def test_overlap_join_returns_each_pair_exactly_once(spark, crowded_above):
    left_rows, right_rows = (
        [(*row[:3], i) for i, row in enumerate(make_random_periods(seed))]
        for seed in (5, 6)
    )
    joined_df = overlap_join(
        create_df(
            spark,
            left_rows,
            f"key int, {EFFECTIVE_FROM} date, {EFFECTIVE_TO} date, left_no int",
        ),
        create_df(
            spark,
            right_rows,
            f"key int, {EFFECTIVE_FROM} date, {EFFECTIVE_TO} date, right_no int",
        ),
        ["key"],
        crowded_above,
    )
    assert bag(joined_df) == bag(
        (a[0], max(a[1], b[1]), min(a[2], b[2]), a[3], b[3])
        for a in left_rows
        for b in right_rows
        if a[0] == b[0] and a[2] and b[2] and max(a[1], b[1]) < min(a[2], b[2])
    )


def test_finds_overlapping_periods_with_conflicting_values(spark, slicing):
    rows = make_random_periods(7)
    expected = {
        (a[0], a[3], b[3], max(a[1], b[1]), min(a[2], b[2]))
        for a in rows
        for b in rows
        if a[0] == b[0]
        and a[3] < b[3]
        and a[2]
        and b[2]
        and max(a[1], b[1]) < min(a[2], b[2])
    }
    assert bag(
        find_conflicting_periods(create_df(spark, rows * 2, SCHEMA), ["key"], "rank")
    ) == bag(expected)


def test_overlap_join_excludes_adjacent_periods_in_long_daily_history(spark):
    day = F.date_add(F.lit(DAYS[0]), F.col("id").cast("int"))
    daily_df = spark.range(5_000).select(
        (F.col("id") < 0).alias("key"),
        day.alias(EFFECTIVE_FROM),
        F.date_add(day, 1).alias(EFFECTIVE_TO),
    )
    assert overlap_join(daily_df, daily_df, ["key"]).count() == 5_000
