"""Near-duplicate vector detection using locality-sensitive hashing (LSH) with collision counting.

For two unit vectors at distance d, the difference between their projections onto a random Gaussian direction is
normally distributed with standard deviation d. A nearby vector therefore falls within a window centered on the query
for most projections, and a distant one for few (Huang et al., "Query-aware locality-sensitive hashing", 2015).
Candidate pairs with enough collisions are verified with exact cosine similarity.

Collision counting is quadratic in the number of vectors compared, so a large group is first split into buckets by the
signs of additional random projections, using several hash tables. The collision threshold and the number of hash
tables are both derived from the accepted miss rate, which is the same for any group size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronoloom.llm.linking import (
    compare_within_cells,
    union_sets,
    with_component_minimum,
)
from chronoloom.llm.rows import join_results
from chronoloom.operators.joins import lookup_join
from chronoloom.scratch import materialize

_WINDOW_RADII = 1.6
_MAX_SIGN_BITS = 30
_QUERY_BATCH_SIZE = 256


@dataclass(frozen=True)
class LshSearchConfig:
    """Parameters for the LSH similarity search.

    A pair at exactly `threshold` is missed with probability at most `miss_rate`, and a closer pair far less often.
    Raising `n_projections` leaves fewer candidate pairs to verify. `tile_rows` limits how many vectors a task compares
    at once.
    """

    threshold: float = 0.93
    miss_rate: float = 1e-6
    n_projections: int = 64
    tile_rows: int = 2048
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold < 1
            and 0 < self.miss_rate < 1
            and 0 < self.n_projections < 256
        ):
            raise ValueError(
                "threshold and miss_rate must lie between 0 and 1, and n_projections from 1 to 255"
            )

    @property
    def half_window(self) -> float:
        return _WINDOW_RADII * math.sqrt(2 - 2 * self.threshold)

    @property
    def min_collisions(self) -> int:
        """The highest collision count that a pair at the threshold fails to reach with probability <= miss_rate / 2."""
        n = self.n_projections
        p = math.erf(_WINDOW_RADII / math.sqrt(2))
        binomial_cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n)
        )
        return sum(tail_prob <= self.miss_rate / 2 for tail_prob in binomial_cdf)

    def dealing(self, group_size: int) -> tuple[int, int]:
        """Return the number of hash tables and sign bits per table that minimize the number of vectors shuffled."""
        sign_match_prob = 1 - math.acos(self.threshold) / math.pi
        candidates = [(1, 0)] + [
            (
                math.ceil(
                    math.log(self.miss_rate / 2)
                    / math.log1p(-(sign_match_prob**n_bits))
                ),
                n_bits,
            )
            for n_bits in range(1, _MAX_SIGN_BITS + 1)
        ]
        return min(
            candidates,
            key=lambda params: params[0]
            * math.ceil(group_size / (self.tile_rows << params[1])),
        )

    def cells(self, unit_vectors: np.ndarray, group_size: int) -> np.ndarray:
        """Return the bucket ID of each unit vector (rows) in each hash table (columns)."""
        n_tables, n_bits = self.dealing(group_size)
        signs = (
            unit_vectors @ self._directions(0, unit_vectors.shape[1], n_tables * n_bits)
            > 0
        )
        return signs.reshape(len(unit_vectors), n_tables, n_bits) @ (
            1 << np.arange(n_bits)
        )

    def projections(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the random projections, with one row per direction and one column per unit vector."""
        return (
            self._directions(1, unit_vectors.shape[1], self.n_projections).T
            @ unit_vectors.T
        )

    def _directions(self, stream_id: int, dimensions: int, count: int) -> np.ndarray:
        return np.random.default_rng(
            [self.seed, stream_id, dimensions]
        ).standard_normal((dimensions, count))


def embedding_groups(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    group_col: str | None = None,
    search: LshSearchConfig = LshSearchConfig(),
) -> DataFrame:
    """Group near-duplicate vectors into connected components.

    Two vectors are linked if their cosine similarity, computed in double precision, is at least the threshold. No pair
    below the threshold is ever linked. With `group_col`, only vectors in the same group are linked.

    Adds `n_links`, the number of other rows directly linked; `component_id`, the minimum ID in the connected
    component; and `kept`, whether that is the row's own ID.

    A vector is never linked if it is null, empty or all zeros, has a null or non-finite element, or has a null group.
    Vectors of different dimensions are never linked to each other. Identical vectors are deduplicated before the
    search, and duplicate rows link to each other. A row with a null ID is never kept. Empty input gives empty output.
    """
    vector = F.col(vector_col)
    group = F.col(group_col) if group_col else F.lit(0)
    is_finite = F.forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)
    is_valid = group.isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
    join_key = F.when(
        is_valid,
        F.struct(
            *(
                F.xxhash64(F.lit(half), group, vector).alias(half)
                for half in ("low", "high")
            )
        ),
    )

    distinct_df = materialize(
        vectors.where(is_valid)
        .select(join_key, F.xxhash64(group), F.size(vector), vector, id_col)
        .toDF("key", "group", "dimensions", "vector", "id")
        .groupBy("key", "group", "dimensions", "vector")
        .agg(F.min("id").alias("first"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    edges_df = materialize(_find_similar_vectors(distinct_df, search))
    degrees_df = edges_df.groupBy(F.col("a").alias("node")).agg(
        F.sum("n_links").alias("n_links")
    )
    components_df = with_component_minimum(
        distinct_df.select("key", "node", "first", "copies"), edges_df, "first"
    )

    def build_output_columns(result: Column) -> dict[str, Column]:
        component_id = F.coalesce(result.first, id_col)
        return {
            "n_links": F.zeroifnull(result.n_links) + F.zeroifnull(result.copies - 1),
            "component_id": component_id,
            "kept": F.coalesce(component_id == F.col(id_col), F.lit(False)),
        }

    return join_results(
        vectors,
        join_key,
        components_df.join(degrees_df, "node", "left"),
        build_output_columns,
    )


def _find_similar_vectors(distinct_df: DataFrame, search: LshSearchConfig) -> DataFrame:
    """Return one row per tile and linked vector `a`, with its `n_links` and component root `b` within that tile."""

    @F.arrow_udf("array<long>")
    def assign_buckets(
        vectors: pa.Array, dimensions: pa.Array, group_sizes: pa.Array
    ) -> pa.Array:
        shapes = np.column_stack([dimensions, group_sizes])
        buckets = [None] * len(vectors)
        for shape in np.unique(shapes, axis=0):
            shape_indices = np.flatnonzero((shapes == shape).all(axis=1))
            for indices in np.array_split(
                shape_indices, math.ceil(len(shape_indices) / search.tile_rows)
            ):
                for idx, bucket_ids in zip(
                    indices,
                    search.cells(_l2_normalize(vectors.take(indices)), int(shape[1])),
                ):
                    buckets[idx] = bucket_ids
        return pa.array(buckets, pa.list_(pa.int64()))

    def compare_tiles(
        table: pa.Table, compare_from: np.ndarray, tile_ends: np.ndarray
    ) -> pa.RecordBatch:
        nodes = table["node"].to_numpy()
        roots = np.arange(len(table))
        n_links = np.zeros(len(table), np.int64)
        for start, stop in pairwise([0, *np.unique(tile_ends)]):
            if compare_from[start] < stop:
                tile_roots, n_links[start:stop] = _find_tile_components(
                    table[start:stop], compare_from[start:stop] - start, search
                )
                roots[start:stop] = start + tile_roots
        is_linked = n_links > 0
        return pa.record_batch(
            {
                "a": nodes[is_linked],
                "b": nodes[roots[is_linked]],
                "n_links": n_links[is_linked],
            }
        )

    group_keys = ["group", "dimensions"]
    sized_df = lookup_join(
        distinct_df,
        materialize(
            distinct_df.groupBy(*group_keys).agg(F.count("*").alias("group_rows"))
        ),
        group_keys,
        "inner",
    )
    bucketed_df = sized_df.select(
        *group_keys,
        *("node", "vector", "copies", "group_rows"),
        F.posexplode(assign_buckets("vector", "dimensions", "group_rows")).alias(
            "dealing", "cell"
        ),
    )
    bucket_keys = [*group_keys, "dealing", "cell"]
    return compare_within_cells(
        bucketed_df,
        bucket_keys,
        search.tile_rows,
        compare_tiles,
        "a long, b long, n_links long",
    )


def _find_tile_components(
    tile: pa.Table, compare_from: np.ndarray, search: LshSearchConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's component root (lowest row index) and link count.

    Row `i` is compared with the rows from `compare_from[i]` onward.
    """
    unit_vectors = _l2_normalize(tile["vector"].combine_chunks())
    copies = tile["copies"].to_numpy()
    earlier_buckets = search.cells(unit_vectors, tile["group_rows"][0].as_py()).T[
        : tile["dealing"][0].as_py()
    ]
    roots = np.arange(len(tile))
    n_links = np.zeros(len(tile), np.int64)
    for queries, candidate_mask in _iter_lsh_candidates(
        search.projections(unit_vectors), compare_from, search
    ):
        rows = np.flatnonzero(candidate_mask.any(axis=1))
        cols = np.flatnonzero(candidate_mask.any(axis=0))
        is_similar = (
            unit_vectors[queries[rows]] @ unit_vectors[cols].T >= search.threshold
        )
        row_idx, col_idx = np.nonzero(candidate_mask[np.ix_(rows, cols)] & is_similar)
        left = queries[rows[row_idx]]
        right = cols[col_idx]
        # Count each pair only in the first hash table where it shares a bucket.
        for buckets in earlier_buckets:
            is_new = buckets[left] != buckets[right]
            left, right = left[is_new], right[is_new]
        np.add.at(n_links, np.r_[left, right], copies[np.r_[right, left]])
        union_sets(roots, left, right)
    return roots, n_links


def _iter_lsh_candidates(
    projections: np.ndarray, compare_from: np.ndarray, search: LshSearchConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of query indices, each with a boolean mask of the candidates that reach `min_collisions`."""
    n_rows = len(compare_from)
    min_collisions = search.min_collisions
    ranks, starts, widths = np.empty(
        (3, *projections.shape), np.min_scalar_type(n_rows)
    )
    for direction, values in enumerate(projections):
        order = np.argsort(values)
        sorted_values = values[order]
        low, high = np.searchsorted(
            sorted_values,
            [sorted_values - search.half_window, sorted_values + search.half_window],
        )
        ranks[direction, order], starts[direction, order], widths[direction, order] = (
            np.arange(n_rows),
            low,
            high - low,
        )

    all_queries = np.flatnonzero(compare_from < n_rows)
    for queries in np.array_split(
        all_queries, math.ceil(len(all_queries) / _QUERY_BATCH_SIZE)
    ):
        offset = compare_from[queries].min()
        collisions = np.zeros((len(queries), n_rows - offset), np.uint8)
        for rank, start, width in zip(
            ranks[:, offset:], starts[:, queries, None], widths[:, queries, None]
        ):
            # Unsigned subtraction wraps around, so one comparison checks both bounds of the window.
            collisions += (rank - start < width).view(np.uint8)
        candidate_mask = np.pad(collisions >= min_collisions, ((0, 0), (offset, 0)))
        yield queries, candidate_mask & (
            np.arange(n_rows) >= compare_from[queries, None]
        )


def _l2_normalize(vectors: pa.Array) -> np.ndarray:
    matrix = (
        vectors.flatten()
        .to_numpy(zero_copy_only=False)
        .astype(np.float64)
        .reshape(len(vectors), -1)
    )
    # Rescale first, since squaring very large or very small elements would overflow or underflow float64.
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
