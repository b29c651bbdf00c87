"""Many-to-one joins that stay eligible for Spark's skew join optimization.

Adaptive query execution (AQE) splits a skewed join partition only if both sides come directly from a shuffle. A side
that was just grouped by the join key does not: Spark reuses its partitioning, so a hot key on the other side stays in
one task. Null-safe equality partitions on different expressions than the grouping did, so these joins always use it.
They add no broadcast hints for data rows; Spark broadcasts a side when runtime statistics show that it is small.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronoloom.functions import ColumnOrName
from chronoloom.functions.logic import all_of, holds
from chronoloom.scratch import materialize

_BLOOM_INDEX_BITS = 21


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join `lookup_df` on `keys`, adding its non-key columns. Null keys match only if `nulls_match` is set."""
    if not nulls_match:
        lookup_df = lookup_df.where(all_of(F.col(key).isNotNull() for key in keys))
    key_aliases = {key: f"_their_{key}" for key in keys}
    join_condition = all_of(
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    )
    return df.join(lookup_df.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def semi_join(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], nulls_match: bool = False
) -> DataFrame:
    """Keep the rows whose key occurs in `keys_df`."""
    return lookup_join(
        df, keys_df.select(*keys).distinct(), keys, "left_semi", nulls_match
    )


def anti_join(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], nulls_match: bool = False
) -> DataFrame:
    """Keep the rows whose key does not occur in `keys_df`."""
    return lookup_join(
        df, keys_df.select(*keys).distinct(), keys, "left_anti", nulls_match
    )


def bloom_semi_join(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[ColumnOrName]
) -> DataFrame:
    """Keep the rows whose key occurs in `keys_df`, plus some false positives, without shuffling `df`. Null keys match.

    Broadcasts a Bloom filter of at most two million 64-bit words, regardless of the size of `keys_df`. It stays
    selective up to a few tens of millions of keys. The keys must have the same types on both sides.
    """
    bloom_df, word_matches, bits_match = _build_bloom_filter(keys_df, keys)
    return df.join(F.broadcast(bloom_df), word_matches & bits_match, "semi")


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[ColumnOrName]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose key is definitely not in `keys_df` and the possible matches that `bloom_semi_join` keeps.

    Neither output is shuffled, and rows with the same key go to the same output. `keys_df` is read once, eagerly.
    """
    bloom_df, word_matches, bits_match = _build_bloom_filter(keys_df, keys)
    # Spark would push a semi join below the projection that computes a key, and recompute the key for every bit.
    probed_df = df.join(F.broadcast(materialize(bloom_df)), word_matches, "left")
    return probed_df.where(~holds(bits_match)).drop(*bloom_df.columns), probed_df.where(
        bits_match
    ).drop(*bloom_df.columns)


def flag_matching_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean `flag_col` indicating whether the row's key occurs in `keys_df`."""
    joined_df = lookup_join(
        df, keys_df.select(*keys).distinct().withColumn(flag_col, F.lit(True)), keys
    )
    return joined_df.withColumn(flag_col, F.col(flag_col).isNotNull())


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _build_bloom_filter(
    keys_df: DataFrame, keys: Sequence[ColumnOrName]
) -> tuple[DataFrame, Column, Column]:
    """Return the filter's words and two probe conditions: the word index matches the key's, and the key's bits are set."""
    key_hash = F.xxhash64(*keys)
    word_index = F.shiftrightunsigned(key_hash, 64 - _BLOOM_INDEX_BITS)
    one = F.lit(1).cast("long")
    first_bit, second_bit, third_bit = (
        F.call_function(
            "shiftleft", one, F.shiftright(key_hash, offset).bitwiseAND(63).cast("int")
        )
        for offset in (0, 6, 12)
    )
    bitmask = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
    bloom_df = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    return (
        bloom_df,
        word_index == F.col("_word"),
        bitmask.bitwiseAND(F.col("_bits")) == bitmask,
    )
