"""Aggregations that use partial aggregation before the shuffle, so they stay cheap for groups of any size."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronoloom.functions import ColumnOrName, column
from chronoloom.functions.sketches import sketch_salt
from chronoloom.operators.joins import lookup_join
from chronoloom.operators.ordered import OrderedGroups, group_sum, running_sum
from chronoloom.scratch import materialize


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return each key's maximum row by `order_by`, breaking ties on the other columns left to right. Nulls sort lowest."""
    order_col_names = [expr for expr in order_by if isinstance(expr, str)]
    sort_cols = [
        expr if isinstance(expr, str) else expr.alias(f"_rank_{i}")
        for i, expr in enumerate(order_by)
    ]
    other_cols = [
        name for name in df.columns if name not in keys and name not in order_col_names
    ]
    max_rows = df.groupBy(*keys).agg(
        F.max(F.struct(*sort_cols, *other_cols)).alias("_best")
    )
    return max_rows.select(
        *(name if name in keys else f"_best.{name}" for name in df.columns)
    )


def top_n_with_ties(
    df: DataFrame, keys: Sequence[str], score_col: str, n: int, rank_col: str
) -> DataFrame:
    """Return the top `n` rows per key by `score_col`, including ties, with their rank in `rank_col`.

    Ranks are computed over each key's top distinct scores, so any number of tied rows stays distributed across tasks.
    """
    window = Window.partitionBy(*keys).orderBy(F.desc(score_col))
    ranks = (
        df.groupBy(*keys, score_col)
        .agg(F.count("*").alias("_ties"))
        .withColumn("_place", F.row_number().over(window))
        .where(F.col("_place") <= n)
        .select(
            *keys,
            score_col,
            (F.sum("_ties").over(window) - F.col("_ties") + 1).alias(rank_col),
        )
        .where(F.col(rank_col) <= n)
    )
    return lookup_join(
        df,
        ranks.withColumn(rank_col, F.col(rank_col).cast("int")),
        [*keys, score_col],
        "inner",
        nulls_match=True,
    )


def global_aggregate(df: DataFrame, agg_expr: Column) -> Column:
    """Return an aggregate over all rows as a scalar subquery, usable in an expression on any DataFrame."""
    return df.agg(agg_expr).scalar()


def last_key(df: DataFrame, key_col: str) -> int:
    """Return the maximum key, or 0 if there is none. New keys are assigned after this value."""
    return df.agg(F.coalesce(F.max(key_col), F.lit(0))).first()[0]


def compute_summary_stats(
    df: DataFrame, keys: Sequence[str], value_col: ColumnOrName
) -> DataFrame:
    """Return the `count`, `mean` and exact `median` per key. `value_col` must not contain nulls.

    Spark's `median` collects all distinct values of a group in one task. This instead ranks the values in slices
    and selects only the middle ones.
    """
    value_counts = materialize(
        df.groupBy(*keys, column(value_col).alias("value")).agg(
            F.count("*").alias("times")
        )
    )
    ranked = (
        OrderedGroups.of(value_counts, keys, ["value"])
        .scan(last=running_sum("times"), size=group_sum("times"))
        .rows
    )
    first_rank = F.col("last") - F.col("times") + 1
    last_rank = F.col("last")
    group_size = F.col("size")
    is_middle_value = (2 * last_rank >= group_size) & (2 * first_rank <= group_size + 2)
    return ranked.groupBy(*keys).agg(
        F.sum("times").alias("count"),
        (F.sum(F.col("value") * F.col("times")).cast("double") / F.sum("times")).alias(
            "mean"
        ),
        F.avg(F.when(is_middle_value, F.col("value"))).cast("double").alias("median"),
    )


def find_frequent_values(
    df: DataFrame, col_name: str, min_fraction: float
) -> DataFrame:
    """Find heavy hitters, the values in more than `min_fraction` of non-null rows, in one pass with bounded memory.

    `approx_rows` never underestimates, and overestimates by less than `min_fraction / 2` of the rows, so there are no
    false negatives and no value below half the threshold is reported. `total_rows` is exact.
    """
    max_items_tracked = F.lit(math.ceil(10 / min_fraction))
    merged_sketch = F.call_function("approx_top_k_combine", "sketch", max_items_tracked)
    most_frequent = F.call_function(
        "approx_top_k_estimate", merged_sketch, F.lit(math.ceil(2 / min_fraction))
    )
    return (
        df.where(F.col(col_name).isNotNull())
        .groupBy(sketch_salt())
        .agg(
            F.call_function(
                "approx_top_k_accumulate", col_name, max_items_tracked
            ).alias("sketch"),
            F.count("*").alias("n_rows"),
        )
        # Group by a constant so that empty input yields no rows; Spark cannot combine zero sketches.
        .groupBy(F.lit(col_name))
        .agg(most_frequent.alias("items"), F.sum("n_rows").alias("total_rows"))
        .select(F.inline("items").alias(col_name, "approx_rows"), "total_rows")
        .where(F.col("approx_rows") > min_fraction * F.col("total_rows"))
    )
