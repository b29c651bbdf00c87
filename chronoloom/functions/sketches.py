"""Mergeable HyperLogLog (HLL) sketches for approximate distinct counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from chronoloom.functions import ColumnOrName, column

# 2^15 registers give a standard error of 0.6%.
_REGISTER_BITS = 15
_NUM_SALT_BUCKETS = 256


def distinct_sketch(value: ColumnOrName) -> Column:
    """Aggregate non-null values into an HLL sketch. Values are hashed first because sketches ignore empty strings."""
    return F.hll_sketch_agg(
        F.when(column(value).isNotNull(), F.xxhash64(value)), _REGISTER_BITS
    )


def estimate_distinct(sketch: ColumnOrName) -> Column:
    """Merge sketches and return the estimated distinct count, or 0 if there are no sketches."""
    return F.hll_sketch_estimate(F.hll_union_agg(sketch, True))


def sketch_salt() -> Column:
    """Return a salt key for two-stage aggregation, so that no single task merges a sketch from every other task.

    The salt (`lane`) does not affect the final sketch, so it can safely depend on partitioning.
    """
    return F.pmod(F.spark_partition_id(), F.lit(_NUM_SALT_BUCKETS)).alias("lane")
