"""Quantile sketches stored as DataFrame rows, with value counts in logarithmically spaced buckets.

Implements DDSketch (Masson et al., 2019). Sketches merge exactly by summing counts, so results do not depend on
partitioning or merge order, and sketches from separate batches can be stored and combined.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.01
ZERO_THRESHOLD = 1e-6

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def build_sketches(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Aggregate finite values into (`keys`, `bucket`, `n`) rows, treating values up to `ZERO_THRESHOLD` as zero.

    Values below one trillion use at most 2,100 buckets per key.
    """
    bucket = F.ceil(
        F.log(F.greatest(value / ZERO_THRESHOLD, F.lit(1.0)))
        / math.log(_BUCKET_GROWTH_FACTOR)
    )
    return (
        df.where(value < math.inf)
        .groupBy(*keys, bucket.alias("bucket"))
        .agg(F.count("*").alias("n"))
    )


def merge_sketches(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches that have the same `keys` by summing their bucket counts."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("n").alias("n"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return the count `n` and one quantile column per probability for each key, accurate to `RELATIVE_ERROR`."""
    key_window = Window.partitionBy(*keys)
    bucket_estimate = (
        ZERO_THRESHOLD
        * 2
        / (1 + _BUCKET_GROWTH_FACTOR)
        * F.pow(F.lit(_BUCKET_GROWTH_FACTOR), "bucket")
    )
    value = F.when(F.col("bucket") > 0, bucket_estimate).otherwise(0.0)
    cumulative_df = sketches.withColumn(
        "reached",
        F.sum("n").over(key_window.orderBy("bucket")) / F.sum("n").over(key_window),
    )
    quantiles = (
        F.min(F.when(F.col("reached") >= probability, value)).alias(name)
        for name, probability in probabilities.items()
    )
    return cumulative_df.groupBy(*keys).agg(F.sum("n").alias("n"), *quantiles)
