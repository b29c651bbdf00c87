import pytest
from pyspark.sql import functions as F

from chronoloom.operators.joins import (
    flag_matching_keys,
    lookup_join,
    bloom_semi_join,
    split_by_bloom_filter,
    semi_join,
    anti_join,
)
from tests.support import bag, get_final_plan, create_df, settings


def test_null_join_keys_match_only_in_null_safe_lookup(spark):
    df = create_df(spark, [(1,), (2,), (None,)], "key int")
    lookup_df = create_df(spark, [(1, "one"), (None, "none")], "key int, name string")
    assert bag(lookup_join(df, lookup_df, ["key"])) == bag(
        [(1, "one"), (2, None), (None, None)]
    )
    assert bag(lookup_join(df, lookup_df, ["key"], nulls_match=True)) == bag(
        [(1, "one"), (2, None), (None, "none")]
    )


def test_duplicate_join_keys_do_not_fan_out_rows(spark):
    df = create_df(spark, [(1,), (1,), (2,), (None,)], "key int")
    keys_df = create_df(spark, [(1,), (1,), (None,)], "key int")
    assert bag(semi_join(df, keys_df, ["key"])) == bag([(1,), (1,)])
    assert bag(anti_join(df, keys_df, ["key"])) == bag([(2,), (None,)])
    assert bag(flag_matching_keys(df, keys_df, ["key"], "flag")) == bag(
        [(1, True), (1, True), (2, False), (None, False)]
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_aqe_splits_skewed_partition_when_joining_to_own_aggregate(spark, how):
    df = spark.range(0, 30_000, numPartitions=8).withColumn(
        "key", F.greatest("id", F.lit(20_000))
    )
    totals_df = (
        df.groupBy("key").agg(F.sum("id").alias("total")).where(F.col("total") > 25_000)
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": 16,
        "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, skew_join_conf):
        assert "skew=true" in get_final_plan(lookup_join(df, totals_df, ["key"], how))


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(20_000).selectExpr("nullif(id, 0) AS key")
    matched_keys = {
        row.key
        for row in bloom_semi_join(
            df, df.where("key % 10 = 0 OR key IS NULL"), ["key"]
        ).collect()
    }
    assert {None, *range(10, 20_000, 10)} <= matched_keys and len(matched_keys) < 2010


def test_bloom_filter_split_preserves_rows_and_has_no_false_negatives(spark):
    df = create_df(spark, [(1,), (1,), (2,), (2,), (None,)], "key int")
    unmatched_df, candidates_df = split_by_bloom_filter(
        df, create_df(spark, [(1,), (1,), (None,)], "key int"), ["key"]
    )
    assert (bag(unmatched_df), bag(candidates_df)) == (
        bag([(2,), (2,)]),
        bag([(1,), (1,), (None,)]),
    )
