from random import Random
from statistics import fmean, median

from pyspark.sql import functions as F

from chronoloom.operators.aggregates import (
    compute_summary_stats,
    find_frequent_values,
    max_row_per_key,
    last_key,
    top_n_with_ties,
)
from tests.support import assert_same_rows, bag, create_df


def test_max_row_per_key_breaks_ties_on_other_columns_with_nulls_lowest(spark):
    df = create_df(
        spark,
        [("z", 1, 1), (None, 1, 2), ("a", 1, 2), ("b", None, None)],
        "name string, key int, time int",
    )
    assert bag(max_row_per_key(df, ["key"], ["time"])) == bag(
        [("a", 1, 2), ("b", None, None)]
    )


def test_top_n_skips_ranks_after_ties(spark):
    scores = [
        ("a", 9),
        ("a", 9),
        ("a", 5),
        ("a", 5),
        ("a", 4),
        (None, 3),
        (None, 3),
        (None, 3),
        (None, 1),
    ]
    top_df = top_n_with_ties(
        create_df(spark, scores, "key string, score int"), ["key"], "score", 3, "rank"
    )
    assert bag(top_df) == bag(
        [("a", 9, 1)] * 2 + [("a", 5, 3)] * 2 + [(None, 3, 1)] * 3
    )


def test_median_is_exact_for_odd_even_and_skewed_groups(spark, slicing):
    rng = Random(1)
    groups = {
        size: [rng.randrange(2 * size) for _ in range(size)]
        for size in (1, 2, 3, 4, 7, 200, 301)
    }
    df = create_df(
        spark,
        [(key, value) for key, values in groups.items() for value in values],
        "key int, value int",
    )
    expected = [
        (key, len(values), fmean(values), float(median(values)))
        for key, values in groups.items()
    ]
    assert_same_rows(compute_summary_stats(df, ["key"], "value").collect(), expected)


def test_last_key_returns_max_key_or_zero(spark):
    assert last_key(create_df(spark, [(None,)], "id long"), "id") == 0
    assert last_key(create_df(spark, [(4,), (9,)], "id long"), "id") == 9


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = F.pmod(F.col("id") * 7919, F.lit(100_000))
    value = (
        F.when(bucket < 30_000, "")
        .when(bucket < 31_100, "just over")
        .when(bucket < 31_500, "under half")
    )
    df = spark.range(0, 100_000, numPartitions=5).select(
        value.otherwise(F.col("id").cast("string")).alias("value")
    )
    actual = {
        value: (estimate, total)
        for value, estimate, total in find_frequent_values(df, "value", 0.01).collect()
    }
    assert actual.keys() == {"", "just over"}
    assert (
        30_000 <= actual[""][0] <= 30_500 and 1_100 <= actual["just over"][0] <= 1_600
    )
    assert actual[""][1] == 100_000
