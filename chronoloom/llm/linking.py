"""Shared helpers for near-duplicate detection: pairwise comparison in bounded tiles, and connected components.

Each task emits a spanning forest of its matches instead of every matching pair, so the shuffle size for a cluster of
duplicates is linear rather than quadratic in the cluster size.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronoloom.operators.graph import find_component_leaders
from chronoloom.operators.joins import lookup_join
from chronoloom.scratch import materialize

CompareFn = Callable[[pa.Table, np.ndarray, np.ndarray], pa.RecordBatch]


def compare_within_cells(
    df: DataFrame,
    cell_cols: Sequence[str],
    tile_rows: int,
    compare_fn: CompareFn,
    schema: str,
) -> DataFrame:
    """Compare each pair of rows in a cell exactly once. `cell_cols` must be non-null integers; `node` is the row id.

    A cell with more than `tile_rows` rows is hash-partitioned into slices of about that size, and each pair of slices
    forms a tile that any task can process. `compare_fn(table, first, end)` receives complete tiles and must compare
    row `i` with the rows from `first[i]` up to, but excluding, `end[i]`.
    """
    slice_counts_df = df.groupBy(*cell_cols).agg(
        F.ceil(F.count("*") / tile_rows).alias("slices")
    )
    n_slices = F.coalesce("slices", F.lit(1))
    slice_id = F.pmod(F.xxhash64("node"), n_slices)
    tile_cols = [*cell_cols, "low", "high"]
    tiled_df = (
        lookup_join(df, materialize(slice_counts_df.where("slices > 1")), cell_cols)
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_slices - 1)))
        .withColumns(
            {
                "low": F.least(slice_id, "other"),
                "high": F.greatest(slice_id, "other"),
                "is_high": slice_id > F.col("other"),
            }
        )
        .drop("slices", "other")
    )

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_tile(batches, tile_cols):
            yield compare_fn(table, *_get_comparison_ranges(table, tile_cols))

    return (
        tiled_df.repartition(*tile_cols)
        .sortWithinPartitions(*tile_cols, "is_high")
        .mapInArrow(compare_tiles, schema)
    )


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each `left[i]` and `right[i]` in place. `roots` maps each index to the minimum of its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def with_component_minimum(
    nodes_df: DataFrame, edges_df: DataFrame, col_name: str
) -> DataFrame:
    """Replace `col_name` in `nodes_df` with its minimum over each connected component of `edges_df` (`a`, `b`)."""
    components_df = materialize(
        find_component_leaders(edges_df).join(nodes_df.select("node", col_name), "node")
    )
    component_min_df = components_df.groupBy("leader").agg(
        F.min(col_name).alias("least")
    )
    node_min_df = lookup_join(
        components_df, component_min_df, ["leader"], "inner"
    ).select("node", "least")
    return (
        nodes_df.join(node_min_df, "node", "left")
        .withColumn(col_name, F.coalesce("least", col_name))
        .drop("least")
    )


def _find_tile_starts(table: pa.Table, tile_cols: Sequence[str]) -> np.ndarray:
    keys = np.column_stack([table[name].to_numpy() for name in tile_cols])
    return np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)])


def _rebatch_by_tile(
    batches: Iterable[pa.RecordBatch], tile_cols: Sequence[str]
) -> Iterator[pa.Table]:
    """Regroup sorted batches so that no tile is split across tables."""
    buffered = []
    for batch in batches:
        table = pa.Table.from_batches([*buffered, batch])
        last_tile_start = _find_tile_starts(table, tile_cols)[-1]
        if last_tile_start:
            yield table[:last_tile_start]
        buffered = table[last_tile_start:].to_batches()
    if buffered:
        yield pa.Table.from_batches(buffered)


def _get_comparison_ranges(
    table: pa.Table, tile_cols: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's comparison range: later rows in a one-slice tile, or the high slice for low-slice rows."""
    tile_starts = _find_tile_starts(table, tile_cols)
    tile_sizes = np.diff(np.r_[tile_starts, len(table)])
    is_high = table["is_high"].to_numpy()
    end = np.repeat(tile_starts + tile_sizes, tile_sizes)
    high_slice_start = end - np.repeat(
        np.add.reduceat(is_high.astype(np.int64), tile_starts), tile_sizes
    )
    is_single_slice = table["low"].to_numpy() == table["high"].to_numpy()
    return (
        np.where(
            is_single_slice,
            np.arange(1, len(table) + 1),
            np.where(is_high, end, high_slice_start),
        ),
        end,
    )
