"""Operators on validity periods: rows with `effective_from_date` (inclusive) and `effective_to_date` (exclusive).

Comparing all pairs of a key's periods is quadratic on a hot key. Instead, each key's distinct dates are indexed
(their number is bounded by the calendar, regardless of row count), and the intervals between them become the
leaves of a segment tree. Each period decomposes into a few tree nodes and each day falls under a few nodes, so the
operators reduce to plain aggregations and equi-joins on nodes.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronoloom.functions import ColumnOrName, column
from chronoloom.functions.logic import holds
from chronoloom.functions.validity import (
    EFFECTIVE_TO,
    EFFECTIVE_FROM,
    is_nonempty_period,
)
from chronoloom.operators.joins import lookup_join
from chronoloom.operators.ordered import OrderedGroups, group_sum, running_sum
from chronoloom.operators.search import with_upper_bound_index
from chronoloom.scratch import materialize


def merge_periods(
    df: DataFrame, keys: Sequence[str], *measures: Column, detail: Sequence[str] = ()
) -> DataFrame:
    """Merge each key's adjacent and overlapping periods into maximal contiguous periods.

    `measures` are aggregates over the `detail` columns, which should have low cardinality.
    """
    longest_periods_df = (
        df.where(is_nonempty_period())
        .groupBy(*keys, *detail, EFFECTIVE_FROM)
        .agg(F.max(EFFECTIVE_TO).alias(EFFECTIVE_TO))
    )
    window = Window.partitionBy(*keys).orderBy(EFFECTIVE_FROM)
    max_previous_end = F.max(EFFECTIVE_TO).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        longest_periods_df.withColumn(
            "_begins", ~holds(F.col(EFFECTIVE_FROM) <= max_previous_end)
        )
        .withColumn("_period", F.count_if("_begins").over(window))
        .groupBy(*keys, "_period")
        .agg(
            F.min(EFFECTIVE_FROM).alias(EFFECTIVE_FROM),
            F.max(EFFECTIVE_TO).alias(EFFECTIVE_TO),
            *measures,
        )
        .drop("_period")
    )


def resolve_overlaps(
    df: DataFrame,
    keys: Sequence[str],
    priority_cols: Sequence[ColumnOrName],
    value_col: str,
) -> DataFrame:
    """Resolve overlapping periods to a single `value_col` value per key and day.

    For each day, selects the covering row that sorts first by `priority_cols`, then by `value_col`. Returns one row
    per maximal run of consecutive days with the same value.
    """
    sort_key = F.struct(
        *(
            column(sort_col).alias(f"_term_{index}")
            for index, sort_col in enumerate(priority_cols)
        ),
        value_col,
    )
    candidates_df = materialize(
        df.where(is_nonempty_period())
        .groupBy(*keys, EFFECTIVE_FROM, EFFECTIVE_TO)
        .agg(F.min(sort_key).alias("_claim"))
    )
    dates_df = (
        candidates_df.select(*keys, _explode_boundary_dates())
        .groupBy(*keys)
        .agg(_collect_sorted_dates())
    )

    best_per_node_df = (
        _with_leaf_range(lookup_join(candidates_df, dates_df, keys, "inner"))
        .select(
            *keys,
            "_claim",
            "_first",
            "_last",
            _explode_tree_levels(F.col("_last") - F.col("_first")),
        )
        .select(
            *keys,
            "_claim",
            "_level",
            F.explode(F.array(*_covering_nodes("_first", "_last"))).alias("_node"),
        )
        .where(F.col("_node").isNotNull())
        .groupBy(*keys, "_level", "_node")
        .agg(F.min("_claim").alias("_claim"))
    )
    node_width = _shift_left(F.lit(1), "_level")
    best_per_leaf_df = (
        best_per_node_df.join(dates_df, list(keys))
        .select(
            *keys,
            "_claim",
            node_width.alias("_width"),
            (F.col("_node") * node_width + 1).alias("_first"),
            "_dates",
        )
        .select(*keys, "_claim", F.inline(_leaf_ranges("_first", "_width")))
        .groupBy(*keys, EFFECTIVE_FROM, EFFECTIVE_TO)
        .agg(F.min("_claim")[value_col].alias(value_col))
    )
    return merge_periods(best_per_leaf_df, [*keys, value_col])


def as_of_join(
    df: DataFrame,
    timeline_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    **as_of_dates: ColumnOrName,
) -> DataFrame:
    """Add one column per keyword in `as_of_dates` with the timeline's `value_col` as of that date, or null.

    The timeline's periods must not overlap within a key, which limits each key to one period per calendar day.
    """
    periods_df = timeline_df.groupBy(*keys).agg(
        F.sort_array(
            F.collect_list(F.struct(EFFECTIVE_FROM, EFFECTIVE_TO, value_col))
        ).alias("_periods")
    )
    periods_df = materialize(
        periods_df.withColumn("_starts", F.col("_periods")[EFFECTIVE_FROM])
    )
    max_periods = periods_df.agg(F.max(F.array_size("_starts"))).first()[0] or 0
    df = lookup_join(df, periods_df, keys)
    for output_col, as_of_date in as_of_dates.items():
        candidate_period = F.get("_periods", F.col(output_col) - 1)
        df = with_upper_bound_index(df, output_col, "_starts", as_of_date, max_periods)
        df = df.withColumn(
            output_col,
            F.when(
                candidate_period[EFFECTIVE_TO] > column(as_of_date),
                candidate_period[value_col],
            ),
        )
    return df.drop("_periods", "_starts")


def overlap_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    hot_key_threshold: int = 32,
) -> DataFrame:
    """Join rows with equal keys and overlapping periods, returning each pair with the intersection of its periods.

    A key with at most `hot_key_threshold` rows on either side is joined directly. Larger keys are joined on the tree
    node where one period's start falls inside the other, so only overlapping pairs are produced, each exactly once.
    """
    combined_df = left_df.select(
        *keys, EFFECTIVE_FROM, EFFECTIVE_TO, F.lit(True).alias("_is_left")
    ).unionByName(
        right_df.select(
            *keys, EFFECTIVE_FROM, EFFECTIVE_TO, F.lit(False).alias("_is_left")
        )
    )
    smaller_side_count = (
        F.least(F.count_if("_is_left"), F.count_if(~F.col("_is_left"))) / 2
    )
    hot_keys_df = materialize(
        combined_df.where(is_nonempty_period())
        .select(*keys, "_is_left", _explode_boundary_dates())
        .groupBy(*keys)
        .agg(_collect_sorted_dates(), smaller_side_count.alias("_rows"))
        .where(F.col("_rows") > hot_key_threshold)
        .drop("_rows")
    )
    left_df = _explode_to_tree_nodes(left_df, hot_keys_df, keys, is_left=True)
    right_df = _explode_to_tree_nodes(
        right_df, hot_keys_df, keys, is_left=False
    ).withColumnsRenamed({EFFECTIVE_FROM: "_start", EFFECTIVE_TO: "_end"})
    return (
        lookup_join(left_df, right_df, [*keys, "_meeting"], "inner")
        .withColumns(
            {
                EFFECTIVE_FROM: F.greatest(EFFECTIVE_FROM, "_start"),
                EFFECTIVE_TO: F.least(EFFECTIVE_TO, "_end"),
            }
        )
        .where(is_nonempty_period())
        .drop("_meeting", "_start", "_end")
    )


def find_conflicting_periods(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return the distinct periods in which two rows of a key have different values, output as `lesser` and `greater`.

    Each key's values are recursively bisected, and only the two halves of each split are joined. Any two distinct
    values are separated by exactly one split, and rows with the same value are never joined.
    """
    periods_df = df.select(*keys, value_col, EFFECTIVE_FROM, EFFECTIVE_TO).dropna()
    value_groups = OrderedGroups.of(
        periods_df.select(*keys, value_col), keys, [value_col], distinct=True
    )
    ranked_values_df = (
        value_groups.scan(_place=running_sum(F.lit(1)), _values=group_sum(F.lit(1)))
        .where(F.col("_values") > 1)
        .rows
    )
    node_index = _shift_right(F.col("_place") - 1, "_level")
    splits_df = materialize(
        lookup_join(periods_df, ranked_values_df, [*keys, value_col], "inner")
        .distinct()
        .select("*", _explode_tree_levels(F.col("_values") - 1))
        .select(
            *periods_df.columns,
            _node_id(F.shiftright(node_index, 1)).alias("_cut"),
            node_index.bitwiseAND(1).alias("_side"),
        )
    )
    lesser_df, greater_df = (
        splits_df.where(F.col("_side") == side)
        .drop("_side")
        .withColumnRenamed(value_col, output_col)
        for side, output_col in enumerate(["lesser", "greater"])
    )
    return (
        overlap_join(lesser_df, greater_df, [*keys, "_cut"])
        .select(*keys, "lesser", "greater", EFFECTIVE_FROM, EFFECTIVE_TO)
        .distinct()
    )


def _explode_to_tree_nodes(
    df: DataFrame, hot_keys_df: DataFrame, keys: Sequence[str], is_left: bool
) -> DataFrame:
    """Replicate each hot-key row to its covering nodes and, with the opposite sign, to its start leaf and its ancestors."""
    sign = 1 if is_left else -1
    # Periods with equal starts would match twice, so the right side excludes its start leaf from the covered range.
    covering_nodes = _covering_nodes(F.col("_first") + (0 if is_left else 1), "_last")
    start_ancestor = _shift_right("_first", "_level")
    join_node_ids = F.array(
        *(sign * _node_id(node) for node in covering_nodes),
        -sign * _node_id(start_ancestor),
    )
    return (
        _with_leaf_range(lookup_join(df.where(is_nonempty_period()), hot_keys_df, keys))
        .select(
            *df.columns,
            "_first",
            "_last",
            _explode_tree_levels(F.coalesce(F.array_size("_dates"), F.lit(1))),
        )
        .withColumn(
            "_meeting",
            F.explode(
                F.when(F.col("_first").isNull(), F.array(F.lit(0))).otherwise(
                    join_node_ids
                )
            ),
        )
        .where(F.col("_meeting").isNotNull())
        .select(*df.columns, "_meeting")
    )


def _explode_boundary_dates() -> Column:
    return F.explode(F.array(EFFECTIVE_FROM, EFFECTIVE_TO)).alias("_date")


def _collect_sorted_dates() -> Column:
    return F.sort_array(F.collect_set("_date")).alias("_dates")


def _with_leaf_range(df: DataFrame) -> DataFrame:
    """Add each period's leaf index range, from `_first` (inclusive) to `_last` (exclusive)."""
    return df.withColumns(
        {
            "_first": F.array_position("_dates", F.col(EFFECTIVE_FROM)).cast("int") - 1,
            "_last": F.array_position("_dates", F.col(EFFECTIVE_TO)).cast("int") - 1,
        }
    )


def _explode_tree_levels(num_leaves: Column) -> Column:
    """Generate one row per tree level whose nodes span at most `num_leaves` leaves."""
    return F.explode(F.sequence(F.lit(0), F.length(F.bin(num_leaves)) - 1)).alias(
        "_level"
    )


def _covering_nodes(start_leaf: ColumnOrName, end_leaf: ColumnOrName) -> list[Column]:
    """Return the two nodes at `_level` that lie within the leaf range while their parents do not. Either may be null."""
    low = _shift_right(
        column(start_leaf) + _shift_left(F.lit(1), "_level") - 1, "_level"
    )
    high = _shift_right(end_leaf, "_level")
    return [
        F.when((low < high) & (low.bitwiseAND(1) == 1), low),
        F.when((low < high) & (high.bitwiseAND(1) == 1), high - 1),
    ]


def _node_id(node_index: Column) -> Column:
    """Return a positive node ID that is unique across tree levels."""
    return _shift_left(2 * node_index + 1, "_level")


def _leaf_ranges(start_col: str, length_col: str) -> Column:
    starts = F.slice("_dates", F.col(start_col), F.col(length_col)).alias(
        EFFECTIVE_FROM
    )
    ends = F.slice("_dates", F.col(start_col) + 1, F.col(length_col)).alias(
        EFFECTIVE_TO
    )
    return F.arrays_zip(starts, ends)


def _shift_left(value: ColumnOrName, num_bits: ColumnOrName) -> Column:
    return F.call_function("shiftleft", value, num_bits)


def _shift_right(value: ColumnOrName, num_bits: ColumnOrName) -> Column:
    return F.call_function("shiftright", value, num_bits)
