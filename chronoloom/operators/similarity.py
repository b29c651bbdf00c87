"""Exact similarity self-join of strings within a Levenshtein distance of two.

When a string is split into four segments, two edits leave at least two segments unchanged. Strings are therefore
bucketed by every combination of unchanged segments, and only strings in the same bucket are compared. An oversized
bucket, such as everyone with a common given name and patronymic, is split by applying the same rule to the excluded
segments. No pair is missed, and an oversized bucket is only compared pairwise once nearly all its pairs are matches.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronoloom.functions import nested_literal
from chronoloom.operators.joins import lookup_join, split_by_bloom_filter, union_all
from chronoloom.scratch import materialize

MAX_EDIT_DISTANCE = 2
_NUM_SEGMENTS = MAX_EDIT_DISTANCE + 2

# Each string is emitted once as the shorter side of a pair, and once per possible length difference as the longer side.
_ROLES = [
    {"longer": False, "extra": 0},
    *({"longer": True, "extra": extra} for extra in range(MAX_EDIT_DISTANCE + 1)),
]

# The two excluded segments, and the offset by which an edit in the first may have shifted the text between them.
_SEGMENT_LAYOUTS = [
    {"first": first, "second": second, "shift": shift}
    for first, second in combinations(range(_NUM_SEGMENTS), 2)
    for shift in ((0,) if second == first + 1 else (-1, 0, 1))
]


def find_similar_pairs(texts: DataFrame, max_bucket_size: int = 64) -> DataFrame:
    """Return `text_a`, `text_b` (the greater) and `distance` for each similar pair of distinct `text` values.

    `texts` is scanned several times, so it should be materialized.
    """
    entries = (
        texts.select(
            "text",
            F.inline(
                nested_literal(_ROLES, "array<struct<longer: boolean, extra: int>>")
            ),
        )
        .withColumns(
            {"rest": F.col("text"), "bucket": F.length("text") - F.col("extra")}
        )
        .withColumn("moved", F.col("extra") > 0)
        .where(F.col("bucket") >= 0)
    )

    pair_dfs = []
    while True:
        entries = _split_buckets(entries)
        # Every shorter-side entry is also in its bucket as a longer-side entry, so the shorter side has fewer rows.
        oversized_buckets = materialize(
            entries.where(~F.col("longer"))
            .groupBy("bucket")
            .agg(F.count("*").alias("rows"), F.min(_size()).alias("size"))
            .where(
                (F.col("rows") > max_bucket_size) & (F.col("size") > MAX_EDIT_DISTANCE)
            )
            .select("bucket")
        )
        if oversized_buckets.isEmpty():
            return union_all([*pair_dfs, _compare_candidates(entries)]).distinct()
        within_limit, maybe_oversized = split_by_bloom_filter(
            entries, oversized_buckets, ["bucket"]
        )
        maybe_oversized = materialize(
            lookup_join(
                maybe_oversized,
                oversized_buckets.withColumn("crowded", F.lit(True)),
                ["bucket"],
            )
        )
        pair_dfs.append(
            _compare_candidates(
                within_limit.unionByName(
                    maybe_oversized.where(F.isnull("crowded")).drop("crowded")
                )
            )
        )
        entries = maybe_oversized.where("crowded").drop("crowded")


def _size() -> Column:
    """Return the length of the unmatched remainder of the bucket's shorter-side strings."""
    return F.length("rest") - F.col("extra")


def _split_buckets(entries: DataFrame) -> DataFrame:
    """For each segment layout, hash two segments of `rest` into the bucket key and keep the other two as `rest`."""
    first = F.col("first")
    second = F.col("second")
    shift = F.col("shift")
    extra = F.col("extra")

    def segment_start(index: Column) -> Column:
        return F.floor(F.col("size") * index / _NUM_SEGMENTS).cast("int")

    def slice_rest(start: Column, end: Column) -> Column:
        return F.substring("rest", start + 1, end - start)

    offsets = [
        F.lit(0),
        segment_start(first),
        segment_start(first + 1) + shift,
        segment_start(second) + shift,
        segment_start(second + 1) + extra,
    ]
    head, first_excluded, middle, second_excluded, tail = map(
        slice_rest, offsets, [*offsets[1:], F.col("size") + extra]
    )
    is_feasible = (second == first + 1) | F.when(
        F.col("longer"), F.abs(extra - shift) <= 1
    ).otherwise(shift == 0)
    return (
        entries.withColumn("size", _size())
        .select(
            "*",
            F.inline(
                nested_literal(
                    _SEGMENT_LAYOUTS,
                    "array<struct<first: int, second: int, shift: int>>",
                )
            ),
        )
        .where(is_feasible & (offsets[1] <= offsets[2]) & (offsets[3] <= offsets[4]))
        .select(
            "text",
            "longer",
            "extra",
            (F.col("moved") | (shift != 0)).alias("moved"),
            F.concat(first_excluded, second_excluded).alias("rest"),
            F.xxhash64("bucket", first, second, head, middle, tail).alias("bucket"),
        )
    )


def _compare_candidates(entries: DataFrame) -> DataFrame:
    """Compare strings within each bucket. Longer-side entries not flagged `moved` duplicate the shorter side, which is used instead."""
    shorter = entries.where(~F.col("longer")).select("bucket", "text")
    shifted = entries.where("moved").select("bucket", "text")
    is_in_order = (F.length("text") < F.length("other")) | (
        F.col("text") < F.col("other")
    )
    candidate_dfs = (
        shorter.alias("a").join(longer.alias("b"), "bucket")
        for longer in (shorter, shifted)
    )
    return (
        union_all(pairs.toDF("bucket", "text", "other") for pairs in candidate_dfs)
        .where(is_in_order)
        .select(
            F.least("text", "other").alias("text_a"),
            F.greatest("text", "other").alias("text_b"),
            F.levenshtein("text", "other", MAX_EDIT_DISTANCE).alias("distance"),
        )
        .where(F.col("distance") > 0)
    )
