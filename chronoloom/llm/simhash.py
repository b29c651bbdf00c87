"""Near-duplicate text detection using SimHash and bit-sliced fingerprint comparison.

If the 64 bits are split into segments, two fingerprints within Hamming distance r differ in at most r segments.
Combinations of segments therefore serve as blocking keys, and only fingerprints that share a key are compared. Each
task stores its fingerprints as 64 bit planes, so one machine word holds one bit of 64 candidates and a few bitwise
operations update all their distances at once.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from chronoloom.llm.batches import iter_text_chunks, iter_word_chunks
from chronoloom.llm.expressions import text_or_empty
from chronoloom.llm.linking import (
    compare_within_cells,
    union_sets,
    with_component_minimum,
)
from chronoloom.llm.rows import join_results, row_key, unique_column_name
from chronoloom.operators.joins import lookup_join
from chronoloom.scratch import materialize

HASH_SEED = 42

_FINGERPRINT_BITS = 64
_ALL_BITS_MASK = np.uint64(2**_FINGERPRINT_BITS - 1)
_LOW_BIT_MASKS = np.array(
    [2**n_bits - 1 for n_bits in range(_FINGERPRINT_BITS + 1)], np.uint64
)


def simhash_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    tile_rows: int = 4096,
) -> DataFrame:
    """Add each text's `fingerprint` (a 64-bit long) and `component_id`, the minimum id in its connected component.

    Two texts are connected if the Hamming distance between their fingerprints is at most `max_distance`; all such
    pairs are found. `tile_rows` limits how many fingerprints are compared at once and does not affect the result.

    Null, empty and blank texts have fingerprint zero and are matched normally. Long texts are not truncated.
    Duplicate rows get identical results, and rows that share only an id are separate documents. `component_id` is null
    only if every id in the component is null. Empty input returns an empty result.
    """
    fingerprints_df = _compute_fingerprints(docs, id_col, text_col, shingle_words)
    clusters_df = _cluster_fingerprints(fingerprints_df, max_distance, tile_rows)
    results_df = lookup_join(
        fingerprints_df.select("key", "node").distinct(), clusters_df, ["node"]
    ).select(
        "key",
        F.col("node").alias("fingerprint"),
        F.col("first.id").alias("component_id"),
    )
    return join_results(docs, row_key(id_col, text_col), results_df)


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    tile_rows: int = 4096,
) -> DataFrame:
    """Deduplicate `docs` to exactly one row per `simhash_groups` component, preserving the schema.

    The row with the minimum id is kept, with null ids ordered last. Ties are broken by row content, so the result is
    deterministic. Exact duplicate rows are also reduced to one.
    """
    fingerprints_df = _compute_fingerprints(docs, id_col, text_col, shingle_words)
    key_col = unique_column_name(docs, "_key")
    row_number_col = unique_column_name(docs, "_place")
    clusters_df = _cluster_fingerprints(fingerprints_df, max_distance, tile_rows)
    canonical_keys_df = clusters_df.where(F.col("node") == F.col("first.node")).select(
        F.col("first.key").alias(key_col)
    )
    tiebreaker = F.struct(
        *(f"`{name.replace('`', '``')}`" for name in docs.columns if name != text_col)
    )
    return (
        docs.withColumn(key_col, row_key(id_col, text_col))
        .withColumn(
            row_number_col,
            F.row_number().over(
                Window.partitionBy(key_col).orderBy(tiebreaker.cast("string"))
            ),
        )
        .where(F.col(row_number_col) == 1)
        .join(canonical_keys_df, key_col, "left_semi")
        .drop(key_col, row_number_col)
    )


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute a text's SimHash, setting each bit that is set in more than half of its shingles' XXH64 hashes.

    The text is ASCII-lowercased and split on ASCII whitespace. A text with fewer than `shingle_words` words is treated
    as a single shingle.
    """

    @F.arrow_udf("long")
    def simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_chunks(batches):
            yield pa.array(
                [_compute_simhash(text, shingle_words) for text in texts], pa.int64()
            )

    return simhash(text_or_empty(text).cast("binary"))


def find_hamming_pairs(
    fingerprints: np.ndarray, first: np.ndarray, end: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all (i, j) with `first[i] <= j < end[i]` whose unsigned fingerprints differ in at most `radius` bits."""
    planes = _to_bit_planes(fingerprints)
    n_blocks = np.where(
        end > first, (end - 1) // _FINGERPRINT_BITS - first // _FINGERPRINT_BITS + 1, 0
    )
    query = np.repeat(np.arange(len(fingerprints)), n_blocks)
    block = np.arange(len(query)) + np.repeat(
        first // _FINGERPRINT_BITS - (np.cumsum(n_blocks) - n_blocks), n_blocks
    )
    before_first, before_end = (
        _LOW_BIT_MASKS[
            np.clip(bound[query] - _FINGERPRINT_BITS * block, 0, _FINGERPRINT_BITS)
        ]
        for bound in (first, end)
    )
    rejected = before_first | ~before_end

    # Bias the counters so that they overflow exactly when a distance exceeds the radius.
    counter_bits = max(1, radius.bit_length())
    bias = 2**counter_bits - 1 - radius
    counters = [
        np.full(len(query), _ALL_BITS_MASK * (bias >> digit & 1))
        for digit in range(counter_bits)
    ]
    query_bits = fingerprints[query]
    for bit in range(0, _FINGERPRINT_BITS, 2):
        low_diff, high_diff = (
            planes[plane][block] ^ _ALL_BITS_MASK * (query_bits >> plane & 1)
            for plane in (bit, bit + 1)
        )
        partial_sum = low_diff ^ high_diff
        carry = (low_diff & high_diff) | (partial_sum & counters[0])
        counters[0] ^= partial_sum
        for digit in range(1, counter_bits):
            counters[digit], carry = counters[digit] ^ carry, counters[digit] & carry
        rejected |= carry
        if (bit + 2) % 8 == 0:
            active = np.flatnonzero(rejected != _ALL_BITS_MASK)
            query, block, query_bits, rejected, *counters = (
                array[active]
                for array in (query, block, query_bits, rejected, *counters)
            )

    row, lane = np.nonzero(_bits(~rejected))
    return query[row], _FINGERPRINT_BITS * block[row] + lane


def build_blocking_masks(n_fingerprints: int, radius: int, tile_rows: int) -> list[int]:
    """Return bit masks, as signed longs, such that any two fingerprints within `radius` match under at least one.

    More segments produce more masks with more bits each. This uses the fewest segments that keep the average bucket
    size well below `tile_rows`.
    """
    for segments_per_mask in (1, 2, 3):
        n_segments = radius + segments_per_mask
        if 4 * n_fingerprints <= tile_rows << (
            _FINGERPRINT_BITS * segments_per_mask // n_segments
        ):
            break
    segments = [
        sum(1 << bit for bit in range(segment, _FINGERPRINT_BITS, n_segments))
        for segment in range(n_segments)
    ]
    return (
        np.array(
            [sum(subset) for subset in combinations(segments, segments_per_mask)],
            np.uint64,
        )
        .view(np.int64)
        .tolist()
    )


def _compute_fingerprints(
    docs: DataFrame, id_col: str, text_col: str, shingle_words: int
) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")
    node = fingerprint(F.col(text_col), shingle_words)
    return materialize(
        docs.select(row_key(id_col, text_col), id_col, node).toDF("key", "id", "node")
    )


def _cluster_fingerprints(
    fingerprints_df: DataFrame, radius: int, tile_rows: int
) -> DataFrame:
    """Return one row per distinct fingerprint (`node`), with the canonical document of its component (`first`)."""
    if not 0 <= radius < _FINGERPRINT_BITS:
        raise ValueError(f"the distance must be from 0 to {_FINGERPRINT_BITS - 1} bits")
    canonical_doc = F.min(
        F.struct(F.isnull("id").alias("lacks_id"), "id", "key", "node")
    )
    nodes_df = materialize(
        fingerprints_df.groupBy("node").agg(canonical_doc.alias("first"))
    )
    masks = build_blocking_masks(nodes_df.count(), radius, tile_rows)
    buckets_df = nodes_df.select(
        "node",
        F.posexplode(F.array(*map(F.col("node").bitwiseAND, masks))).alias(
            "mask", "shared_bits"
        ),
    )
    compare_fn = partial(_build_tile_edges, radius=radius)
    edges_df = compare_within_cells(
        buckets_df, ["shared_bits", "mask"], tile_rows, compare_fn, "a long, b long"
    )
    return with_component_minimum(nodes_df, edges_df, "first")


def _build_tile_edges(
    table: pa.Table, first: np.ndarray, end: np.ndarray, radius: int
) -> pa.RecordBatch:
    nodes = table["node"].to_numpy()
    roots = np.arange(len(nodes))
    union_sets(roots, *find_hamming_pairs(nodes.view(np.uint64), first, end, radius))
    is_non_root = nodes != nodes[roots]
    return pa.record_batch({"a": nodes[is_non_root], "b": nodes[roots[is_non_root]]})


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    bit_counts, n_shingles, words = np.zeros(_FINGERPRINT_BITS, np.int64), 0, []
    for chunk in iter_word_chunks(text.lower()):
        words = words[max(0, len(words) - shingle_words + 1) :] + chunk
        shingles = map(
            b" ".join, zip(*(words[offset:] for offset in range(shingle_words)))
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        )
        bit_counts += _bits(hashes).sum(axis=0, dtype=np.int32)
        n_shingles += len(hashes)
    if words and not n_shingles:
        return int(
            np.uint64(xxh64_intdigest(b" ".join(words), HASH_SEED)).view(np.int64)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles, bitorder="little"),
        "little",
        signed=True,
    )


def _bits(values: np.ndarray) -> np.ndarray:
    """Unpack each value into a row of 64 bits, least significant bit first."""
    return np.unpackbits(
        values.astype("<u8").view(np.uint8), bitorder="little"
    ).reshape(-1, _FINGERPRINT_BITS)


def _to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into bit planes, where `planes[p][b]` holds bit `p` of fingerprints 64b to 64b + 63."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % _FINGERPRINT_BITS))
    return np.packbits(
        np.ascontiguousarray(_bits(padded).T), axis=1, bitorder="little"
    ).view("<u8")
