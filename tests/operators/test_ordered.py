from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from chronoloom.operators.ordered import (
    MIN_SLICE_ROWS_SETTING,
    OrderedGroups,
    lead_value,
    group_max,
    group_sum,
    max_after,
    max_before,
    min_after,
    with_row_number,
    lag_value,
    running_sum,
)
from tests.support import bag, get_final_plan, create_df, get_physical_plan, settings

SCHEMA = "key string, place int, value int"


def make_skewed_rows(seed: int) -> list[tuple]:
    """Generate two hot keys (one null) and many small groups, with frequent null values and one null `place` per key."""
    rng = Random(seed)
    group_sizes = {
        "hot": 150,
        None: 90,
        **{f"key {n}": rng.randint(1, 5) for n in range(20)},
    }
    rows = [
        (key, position, rng.choice([None, rng.randint(-50, 50)]))
        for key, size in group_sizes.items()
        for position in [None, *rng.sample(range(1000), size - 1)]
    ]
    rng.shuffle(rows)
    return rows


def group_by_key(rows: list[tuple]) -> list[list[tuple]]:
    sorted_rows = sorted(
        rows, key=lambda row: (str(row[0]), -1 if row[1] is None else row[1])
    )
    return [list(group) for _, group in groupby(sorted_rows, key=lambda row: row[0])]


def get_non_null_values(rows: list[tuple]) -> list[int]:
    return [value for _, _, value in rows if value is not None]


@pytest.mark.parametrize("seed", [1, 2])
def test_window_scans_match_python_reference(spark, slicing, seed):
    rows = make_skewed_rows(seed)
    groups = OrderedGroups.of(create_df(spark, rows, SCHEMA), ["key"], ["place"])
    value_or_zero = F.coalesce("value", F.lit(0))
    scanned = groups.scan(
        a=lag_value("value"),
        b=lead_value("value"),
        c=running_sum(value_or_zero),
        d=max_before("value"),
        e=max_after("value"),
        f=min_after("value"),
        g=group_max("value"),
        h=group_sum(value_or_zero),
    )
    expected = [
        (
            *row,
            group[i - 1][2] if i else None,
            group[i + 1][2] if i + 1 < len(group) else None,
            sum(get_non_null_values(group[: i + 1])),
            max(get_non_null_values(group[:i]), default=None),
            max(get_non_null_values(group[i + 1 :]), default=None),
            min(get_non_null_values(group[i + 1 :]), default=None),
            max(get_non_null_values(group), default=None),
            sum(get_non_null_values(group)),
        )
        for group in group_by_key(rows)
        for i, row in enumerate(group)
    ]
    assert groups.is_sliced == slicing
    assert bag(scanned.rows) == bag(expected)


def test_scan_after_filter_skips_empty_slices(spark, slicing):
    rows = make_skewed_rows(3)
    groups = OrderedGroups.of(create_df(spark, rows, SCHEMA), ["key"], ["place"])
    scanned = groups.where(F.col("value") > 40).scan(before=lag_value("value"))
    filtered_groups = group_by_key([row for row in rows if (row[2] or 0) > 40])
    expected = [
        (*row, prev_value)
        for group in filtered_groups
        for row, prev_value in zip(group, [None, *get_non_null_values(group)])
    ]
    assert bag(scanned.rows) == bag(expected)


def test_distinct_deduplicates_when_most_rows_are_duplicates(spark, slicing):
    rows = make_skewed_rows(4)
    groups = OrderedGroups.of(
        create_df(spark, rows * 2 + rows[:1] * 900, SCHEMA),
        ["key"],
        ["place"],
        distinct=True,
    )
    numbered_df = groups.scan(number=running_sum(F.lit(1))).rows
    assert bag(numbered_df) == bag(
        (*row, row_number)
        for group in group_by_key(rows)
        for row_number, row in enumerate(group, 1)
    )


def test_hot_key_is_split_across_partitions(spark):
    df = spark.range(60_000).select(
        F.when(F.col("id") < 20_000, -1).otherwise(F.col("id")).alias("key"), "id"
    )
    no_coalesce_conf = {
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with settings(spark, {MIN_SLICE_ROWS_SETTING: 100, **no_coalesce_conf}):
        scanned_df = (
            OrderedGroups.of(df, ["key"], ["id"])
            .scan(number=running_sum(F.lit(1)))
            .rows
        )
        partition_stats = (
            scanned_df.groupBy(F.spark_partition_id())
            .agg(F.count("*"), F.max("number"))
            .collect()
        )
    assert max(size for _, size, _ in partition_stats) < 6_000
    assert max(row_number for _, _, row_number in partition_stats) == 20_000


def test_physical_plan_stays_small_with_thousands_of_slices(spark):
    df = spark.range(20_000).select((F.col("id") < 0).alias("key"), "id")
    with settings(
        spark, {MIN_SLICE_ROWS_SETTING: 4, "spark.sql.shuffle.partitions": 2_000}
    ):
        groups = OrderedGroups.of(df, ["key"], ["id"])
    scanned_df = (
        groups.scan(before=lag_value("id"))
        .scan(number=running_sum(F.col("before").isNotNull()))
        .rows
    )
    assert len(get_physical_plan(scanned_df)) < 100_000
    assert (
        scanned_df.where("number = id AND before <=> nullif(id - 1, -1)").count()
        == 20_000
    )


def test_dedup_and_scans_share_one_shuffle_without_hot_keys(spark):
    groups = OrderedGroups.of(
        create_df(spark, make_skewed_rows(5), SCHEMA), ["key"], ["place"], distinct=True
    )
    scanned = groups.scan(before=lag_value("value")).scan(
        best=group_max("before"), least=min_after("value")
    )
    assert get_final_plan(scanned.rows).count("Exchange ") == 1


def test_row_numbers_are_consecutive_across_range_partitions(spark):
    values = Random(6).sample(range(10_000), 500)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        numbered_df = with_row_number(
            create_df(spark, zip(values), "value int"), ["value"], "number", after=2**40
        )
    assert len(numbered_df.inputFiles()) > 1
    assert bag(numbered_df) == bag(
        (value, row_number)
        for row_number, value in enumerate(sorted(values), 2**40 + 1)
    )
