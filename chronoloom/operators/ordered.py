"""Skew-resistant window functions that spread a hot key across multiple tasks.

`Window.partitionBy(key)` sorts all rows of a key in a single task, which adaptive query execution (AQE) cannot split.
`OrderedGroups` samples the input first. If no key exceeds the target task size, it uses plain windows.
Otherwise it splits each hot key into contiguous slices of its sort order, evaluates the window per slice, and merges
the results using one summary row per slice. Sampling affects only the slice boundaries; results are exact.

The sample is also used to estimate how many tasks a large input needs. AQE sizes tasks by compressed bytes, whereas
every sort and aggregate after the shuffle buffers another uncompressed copy of the task's rows.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from chronoloom.functions import ColumnOrName, column, nested_literal
from chronoloom.operators.joins import lookup_join
from chronoloom.operators.search import with_upper_bound_index
from chronoloom.scratch import materialize

MIN_SLICE_ROWS_SETTING = "spark.chronoloom.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 16_000
TASK_ROWS_SETTING = "spark.chronoloom.windowTaskRows"
DEFAULT_TASK_ROWS = 250_000

_SLICES_PER_PARTITION = 4
_SAMPLED_ROWS_PER_SLICE = 32
_SLICE_COL = "_slice"


@dataclass(frozen=True)
class _WindowSpecs:
    keys: Sequence[str]
    order: Sequence[Column]

    def ascending(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(*self.order)

    def whole(self) -> WindowSpec:
        return self.ascending().rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )

    def before(self) -> WindowSpec:
        return self.ascending().rowsBetween(Window.unboundedPreceding, -1)

    def after(self) -> WindowSpec:
        # Spark recomputes an unbounded following frame for every row, so reverse the sort order instead.
        descending_window = Window.partitionBy(*self.keys).orderBy(
            *(sort_col.desc() for sort_col in self.order)
        )
        return descending_window.rowsBetween(Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function that can be evaluated per slice and then merged.

    `spread` applies the window function. It runs over the rows of a slice, and again over the slices of a key after
    `fold` has aggregated each to one value. `merge` combines the two results, and `finish` produces the output column.
    """

    value: Column
    spread: Callable[[Column, _WindowSpecs], Column]
    fold: Callable[[Column, Column], Column]
    merge: Callable[[Column, Column], Column]
    finish: Callable[[Column], Column] = column


def lag_value(value: ColumnOrName) -> SlicedWindowFunction:
    """Return the value from the previous row, like `lag`."""
    return _offset_window_function(value, F.lag, F.max_by)


def lead_value(value: ColumnOrName) -> SlicedWindowFunction:
    """Return the value from the next row, like `lead`."""
    return _offset_window_function(value, F.lead, F.min_by)


def running_sum(value: ColumnOrName) -> SlicedWindowFunction:
    """Return the cumulative sum of a non-null integer or boolean column, including the current row."""
    amount = column(value).cast("long")
    preceding_sum = _aggregate_window_function(
        amount, F.sum, _WindowSpecs.before, _null_safe_add
    )
    return replace(preceding_sum, finish=lambda total: _null_safe_add(total, amount))


def max_before(value: ColumnOrName) -> SlicedWindowFunction:
    return _aggregate_window_function(value, F.max, _WindowSpecs.before, F.greatest)


def max_after(value: ColumnOrName) -> SlicedWindowFunction:
    return _aggregate_window_function(value, F.max, _WindowSpecs.after, F.greatest)


def min_after(value: ColumnOrName) -> SlicedWindowFunction:
    return _aggregate_window_function(value, F.min, _WindowSpecs.after, F.least)


def group_max(value: ColumnOrName) -> SlicedWindowFunction:
    return _aggregate_window_function(
        value, F.max, _WindowSpecs.whole, _merge_group_aggregate
    )


def group_sum(value: ColumnOrName) -> SlicedWindowFunction:
    """Return the sum of a non-null integer or boolean column over the entire group."""
    return _aggregate_window_function(
        column(value).cast("long"), F.sum, _WindowSpecs.whole, _merge_group_aggregate
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `keys` and sorted by `order`, ascending with nulls first. Null keys form their own group.

    All `scan` calls on one instance share a single shuffle. Rows with equal sort keys stay in the same slice, so
    `order` should be unique within a key.
    """

    _frame: DataFrame
    keys: Sequence[str]
    order: Sequence[Column]
    is_sliced: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[ColumnOrName],
        *,
        like: DataFrame | None = None,
        distinct: bool = False,
        min_slice_rows: int | None = None,
    ) -> "OrderedGroups":
        """Group `df` by `keys`. This triggers a small Spark job to sample the keys.

        If `df` is expensive to compute, pass as `like` a materialized DataFrame whose keys and sort order are at least
        as skewed; it is sampled instead. `distinct` deduplicates the rows, in the same shuffle where possible.
        `min_slice_rows` overrides the session config.
        """
        order = [column(sort_col) for sort_col in order]
        num_tasks, boundaries = _find_slice_boundaries(
            df if like is None else like, keys, order, min_slice_rows
        )
        if boundaries is not None:
            # Computing the slice summaries reads the input a second time.
            df = boundaries.assign(df if like is None else materialize(df), keys, order)
        groups = cls(df, keys, order, is_sliced=boundaries is not None)
        if distinct and boundaries is not None and boundaries.has_long_tie:
            df, distinct = df.distinct(), False
        if num_tasks > df.sparkSession.sparkContext.defaultParallelism:
            df = df.repartition(num_tasks, *groups._partition)
        elif distinct:
            df = df.repartition(*groups._partition)
        return replace(groups, _frame=df.distinct() if distinct else df)

    @property
    def rows(self) -> DataFrame:
        return self._frame.drop(_SLICE_COL)

    def where(self, condition: Column) -> "OrderedGroups":
        return replace(self, _frame=self._frame.where(condition))

    def with_columns(self, **columns: Column) -> "OrderedGroups":
        return replace(self, _frame=self._frame.withColumns(columns))

    def then_by(self, *order: ColumnOrName) -> "OrderedGroups":
        """Append tie-breaking sort columns, which may be results of earlier `scan` calls."""
        return replace(self, order=[*self.order, *map(column, order)])

    def scan(self, **window_funcs: SlicedWindowFunction) -> "OrderedGroups":
        """Add one column per window function, named after its keyword."""
        windows = _WindowSpecs(self._partition, self.order)
        within_slice_cols = {
            name: func.spread(func.value, windows)
            for name, func in window_funcs.items()
        }
        if not self.is_sliced:
            return self.with_columns(
                **{
                    name: func.finish(within_slice_cols[name])
                    for name, func in window_funcs.items()
                }
            )

        df = self._frame.withColumns(
            {f"_near_{name}": value for name, value in within_slice_cols.items()}
        )
        # Safe to broadcast: there is one row per slice, and `_find_slice_boundaries` caps the number of slices.
        df = lookup_join(
            df,
            F.broadcast(self._from_other_slices(window_funcs)),
            self._partition,
            nulls_match=True,
        )
        df = df.withColumns(
            {
                name: func.finish(
                    func.merge(F.col(f"_near_{name}"), F.col(f"_far_{name}"))
                )
                for name, func in window_funcs.items()
            }
        )
        return replace(
            self,
            _frame=df.drop(
                *(
                    f"_{prefix}_{name}"
                    for name in window_funcs
                    for prefix in ("near", "far")
                )
            ),
        )

    @property
    def _partition(self) -> list[str]:
        return [*self.keys, _SLICE_COL] if self.is_sliced else list(self.keys)

    def _from_other_slices(
        self, window_funcs: dict[str, SlicedWindowFunction]
    ) -> DataFrame:
        sort_key = _position(self.order)
        summaries_df = (
            self._frame.where(F.col(_SLICE_COL).isNotNull())
            .groupBy(*self._partition)
            .agg(
                *(
                    func.fold(func.value, sort_key).alias(name)
                    for name, func in window_funcs.items()
                )
            )
        )
        slice_windows = _WindowSpecs(self.keys, [F.col(_SLICE_COL)])
        cross_slice_cols = [
            func.spread(F.col(name), slice_windows).alias(f"_far_{name}")
            for name, func in window_funcs.items()
        ]
        return summaries_df.select(*self._partition, *cross_slice_cols)


def estimate_num_tasks(spark: SparkSession, num_rows: float) -> int:
    """Estimate the number of tasks needed for a stage that buffers `num_rows` rows in memory."""
    return math.ceil(
        num_rows / int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    )


def with_row_number(
    df: DataFrame, order: Sequence[ColumnOrName], output_col: str, after: int = 0
) -> DataFrame:
    """Add a global row number by `order` as `output_col`, starting at `after + 1`, without a single-partition sort.

    Each range partition is numbered independently, and only one summary row per partition is collected. If `order`
    is empty, the rows are numbered in their existing partitions.
    """
    if order:
        df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    indexed_df = materialize(
        df.withColumns(
            {
                "_task": F.spark_partition_id(),
                output_col: F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = sorted(
        indexed_df.groupBy("_task").agg(F.count("*"), F.min(output_col)).collect()
    )
    start_numbers = accumulate(
        (size for _, size, _ in partition_stats), initial=after + 1
    )
    offsets = {
        partition_id: start - min_id
        for (partition_id, _, min_id), start in zip(partition_stats, start_numbers)
    }
    offset_array = nested_literal(
        [
            offsets.get(partition_id, 0)
            for partition_id in range(max(offsets, default=0) + 1)
        ],
        "array<long>",
    )
    return indexed_df.withColumn(
        output_col, F.col(output_col) + F.get(offset_array, "_task")
    ).drop("_task")


@dataclass(frozen=True)
class _SliceBoundaries:
    """Slice boundaries of the hot keys: one row per key, with the boundaries in the sorted array `_cuts`."""

    per_key: DataFrame
    most_per_key: int
    has_long_tie: bool

    def assign(
        self, df: DataFrame, keys: Sequence[str], order: Sequence[Column]
    ) -> DataFrame:
        """Add each row's slice number, which is null for keys that are not hot."""
        df = lookup_join(
            df, F.broadcast(self.per_key), keys, nulls_match=True
        ).withColumn("_position", _position(order))
        df = with_upper_bound_index(
            df, _SLICE_COL, "_cuts", "_position", self.most_per_key
        )
        return df.withColumn(
            _SLICE_COL, F.when(F.col("_cuts").isNotNull(), F.col(_SLICE_COL))
        ).drop("_cuts", "_position")


def _find_slice_boundaries(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    min_slice_rows: int | None,
) -> tuple[int, _SliceBoundaries | None]:
    """Return the estimated task count and the boundaries that split hot keys into slices of about a quarter partition.

    The boundaries are None if no key is larger than two slices. They are capped at a few per partition so that they
    can be broadcast; reaching the cap only makes some slices larger.
    """
    conf = df.sparkSession.conf
    min_slice_rows = min_slice_rows or int(
        conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS))
    )

    sample_fraction = min(1.0, _SAMPLED_ROWS_PER_SLICE / min_slice_rows)
    key_sizes_df = (
        df.select(*keys)
        .sample(sample_fraction, seed=1)
        .groupBy(*keys)
        .agg((F.count("*") / sample_fraction).alias("_size"))
    )
    total_rows, max_key_rows = key_sizes_df.agg(F.sum("_size"), F.max("_size")).first()
    num_tasks = estimate_num_tasks(df.sparkSession, total_rows or 0)
    num_partitions = max(num_tasks, int(conf.get("spark.sql.shuffle.partitions")))
    slice_rows = max(
        min_slice_rows, (total_rows or 0) / (_SLICES_PER_PARTITION * num_partitions)
    )
    if (max_key_rows or 0) <= 2 * slice_rows:
        return num_tasks, None

    sample_fraction = min(1.0, _SAMPLED_ROWS_PER_SLICE / slice_rows)
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy("_position"))
    boundaries_df = materialize(
        df.select(*keys, _position(order).alias("_position"))
        .sample(sample_fraction, seed=2)
        .withColumn(
            "_ends_slice", row_number % round(slice_rows * sample_fraction) == 0
        )
        .where("_ends_slice")
        .limit(2 * _SLICES_PER_PARTITION * num_partitions)
        .groupBy(*keys)
        .agg(
            F.sort_array(F.collect_set("_position")).alias("_cuts"),
            F.count("*").alias("_wanted"),
        )
    )
    max_boundaries, has_long_tie = boundaries_df.agg(
        F.max(F.size("_cuts")), F.bool_or(F.size("_cuts") < F.col("_wanted"))
    ).first()
    return num_tasks, (
        _SliceBoundaries(boundaries_df.drop("_wanted"), max_boundaries, has_long_tie)
        if max_boundaries
        else None
    )


def _position(order: Sequence[Column]) -> Column:
    return F.struct(
        *(sort_col.alias(f"term_{index}") for index, sort_col in enumerate(order))
    )


def _offset_window_function(
    value: ColumnOrName, offset_func: Callable, boundary_agg_func: Callable
) -> SlicedWindowFunction:
    # Wrap the value in a struct to distinguish a null value from having no adjacent row in the slice.
    return SlicedWindowFunction(
        value=F.struct(column(value).alias("value")),
        spread=lambda wrapped, windows: offset_func(wrapped).over(windows.ascending()),
        fold=boundary_agg_func,
        merge=F.coalesce,
        finish=lambda wrapped: wrapped["value"],
    )


def _aggregate_window_function(
    value: ColumnOrName, agg_func: Callable, get_window: Callable, merge: Callable
) -> SlicedWindowFunction:
    return SlicedWindowFunction(
        value=column(value),
        spread=lambda col, windows: agg_func(col).over(get_window(windows)),
        fold=lambda col, _: agg_func(col),
        merge=merge,
    )


def _null_safe_add(left: Column, right: Column) -> Column:
    return F.coalesce(left, F.lit(0)) + F.coalesce(right, F.lit(0))


def _merge_group_aggregate(own_slice: Column, all_slices: Column) -> Column:
    return F.coalesce(all_slices, own_slice)
