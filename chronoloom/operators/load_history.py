"""SCD Type 2 history by load time: a version is valid from the batch that loads it.

The change log has a key, a content `hash`, an `operation_type` (I, U or D) and `batch_dttm`, the timestamp of the
batch that delivered the row. Every operator accepts any number of batches and gives the same result as loading them
sequentially, so a daily load, a backfill and a full rebuild all use the same few joins.

These rules are intentionally coarse: all versions of a key in one batch open together, a later change moves the end
time of already closed versions, and an insert closes nothing. See `capture_history` for the gap-free alternative.
"""

from collections.abc import Sequence
from datetime import timedelta
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronoloom.functions.logic import all_of, any_of, holds
from chronoloom.functions.times import OPEN_END_TIMESTAMP, instant
from chronoloom.operators.aggregates import global_aggregate
from chronoloom.operators.capture_history import VALID_FROM, VALID_TO
from chronoloom.operators.changes import DELETE, OPERATION_COL, UPDATE
from chronoloom.operators.joins import (
    lookup_join,
    bloom_semi_join,
    split_by_bloom_filter,
    union_all,
)
from chronoloom.scratch import materialize

BATCH_TIME_COL = "batch_dttm"
END_TIME_OFFSET = timedelta(seconds=1)

MatchMode = Literal["separate", "pair"]


def find_unloaded_rows(
    log: DataFrame, history: DataFrame, identity_cols: Sequence[str]
) -> DataFrame:
    """Return the log rows that have no version in `history` with the same `identity_cols`, hash and batch time.

    Only versions from the log's first batch onwards are compared, so the cost scales with the given part of the log.
    Batches after the last stored one skip the comparison. For the others, full rows are shuffled only if they may be
    missing. The rest are shuffled as just their key (the first of `identity_cols`), batch time and a digest of the
    remaining compared columns.
    """
    key, *other_cols = identity_cols
    digest = F.xxhash64(*other_cols, "hash").alias("_digest")
    join_keys = [key, BATCH_TIME_COL, "_digest"]
    recent_df = history.where(
        F.col(VALID_FROM) >= global_aggregate(log, F.min(BATCH_TIME_COL))
    )
    non_null_df = recent_df.where(
        all_of(F.col(name).isNotNull() for name in identity_cols)
    )
    loaded_keys_df = non_null_df.select(
        key, F.col(VALID_FROM).alias(BATCH_TIME_COL), digest
    )
    is_past_batch = F.col(BATCH_TIME_COL) <= global_aggregate(
        history, F.max(VALID_FROM)
    )
    past_batches_df = log.where(is_past_batch).select("*", digest)
    all_keys_df = union_all(
        [
            past_batches_df.select(join_keys).withColumn("_held", F.lit(False)),
            loaded_keys_df.withColumn("_held", F.lit(True)),
        ]
    )
    missing_keys_df = materialize(
        all_keys_df.groupBy(join_keys)
        .agg(F.bool_or("_held").alias("_held"))
        .where("NOT _held")
        .select(join_keys)
    )
    _, candidates_df = split_by_bloom_filter(
        past_batches_df, missing_keys_df, join_keys
    )
    unloaded_df = lookup_join(
        candidates_df, missing_keys_df, join_keys, "inner", nulls_match=True
    ).drop("_digest")
    return log.where(~holds(is_past_batch)).unionByName(unloaded_df)


def split_by_recurrence(
    df: DataFrame, log: DataFrame, history: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split the log rows in `df` into those whose `columns` value definitely occurs in only one batch, and the rest.

    Only digests are shuffled. A hash collision merely moves extra rows into the second output.
    """
    digest = F.xxhash64(*columns).alias("_digest")
    stored_df = bloom_semi_join(
        history.select(*columns, F.col(VALID_FROM).alias(BATCH_TIME_COL)), log, columns
    )
    occurrences_df = union_all(
        source_df.select(digest, BATCH_TIME_COL) for source_df in (log, stored_df)
    )
    recurring_df = (
        occurrences_df.groupBy("_digest")
        .agg((F.min(BATCH_TIME_COL) < F.max(BATCH_TIME_COL)).alias("_recurs"))
        .where("_recurs")
    )
    single_batch_df, candidates_df = split_by_bloom_filter(
        df.select("*", digest), recurring_df, ["_digest"]
    )
    return single_batch_df.drop("_digest"), materialize(candidates_df.drop("_digest"))


def find_first_occurrences(
    log: DataFrame, history: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the log's `columns` values that no earlier version has, with each one's first batch time as `first_run`."""
    stored_df = bloom_semi_join(history.select(*columns, VALID_FROM), log, columns)
    return (
        union_all([log.select(*columns, BATCH_TIME_COL), stored_df])
        .groupBy(*columns)
        .agg(
            F.min(BATCH_TIME_COL).alias("first_run"),
            F.min(VALID_FROM).alias("first_stored"),
        )
        .where(F.col("first_run") == F.least("first_run", "first_stored"))
        .drop("first_stored")
    )


def flag_first_occurrence(
    df: DataFrame, first_occurrences_df: DataFrame, flag_col: str
) -> DataFrame:
    """Add a boolean `flag_col` indicating whether a log row belongs to the batch in which its value first occurs."""
    joined_df = lookup_join(
        df,
        first_occurrences_df,
        [name for name in first_occurrences_df.columns if name != "first_run"],
        nulls_match=True,
    )
    return joined_df.withColumn(
        flag_col, holds(F.col(BATCH_TIME_COL) == F.col("first_run"))
    ).drop("first_run")


def stage_increment(
    log: DataFrame, history: DataFrame, key: str = "id", match: MatchMode = "separate"
) -> DataFrame:
    """Return the log rows not seen in an earlier batch of `history` or `log`, keeping duplicates within a batch.

    With `match="separate"`, a row counts as seen if its key exists and its hash exists under any key, so identical
    content under another key can mask a real change. `match="pair"` requires both in the same row and loses nothing.

    Rows that may already be loaded must go through `find_unloaded_rows` first. History is scanned for keys and hashes,
    and only those also in the log are shuffled. A full row is shuffled only if its hash may occur in another batch.
    """
    match_cols = {"separate": ["hash"], "pair": [key, "hash"]}
    if match not in match_cols:
        raise ValueError(f"match is 'separate' or 'pair', not {match!r}")
    single_batch_df, candidates_df = split_by_recurrence(
        log, log, history, match_cols[match]
    )
    first_occurrences = {
        "_new_content": find_first_occurrences(
            candidates_df, history, match_cols[match]
        )
    }
    if match == "separate":
        first_occurrences["_new_key"] = find_first_occurrences(
            bloom_semi_join(log, candidates_df, [key]), history, [key]
        )
    for flag_col, first_occurrences_df in first_occurrences.items():
        candidates_df = flag_first_occurrence(
            candidates_df, first_occurrences_df, flag_col
        )
    new_rows_df = candidates_df.where(any_of(map(F.col, first_occurrences))).select(
        log.columns
    )
    return single_batch_df.where(F.col(BATCH_TIME_COL).isNotNull()).unionByName(
        new_rows_df
    )


def open_versions(staged_df: DataFrame) -> DataFrame:
    """Convert each staged row into an open-ended version that is valid from its batch time."""
    return staged_df.withColumns(
        {VALID_FROM: F.col(BATCH_TIME_COL), VALID_TO: instant(OPEN_END_TIMESTAMP)}
    ).drop(BATCH_TIME_COL)


def get_latest_close_times(versions_df: DataFrame, key: str = "id") -> DataFrame:
    """Return the batch time of the latest update or delete as `closing`, for each key that has one."""
    return (
        versions_df.where(F.col(OPERATION_COL).isin(UPDATE, DELETE))
        .groupBy(key)
        .agg(F.max(VALID_FROM).alias("closing"))
    )


def close_versions(
    versions_df: DataFrame, close_times_df: DataFrame, key: str = "id"
) -> DataFrame:
    """Close every version that started before its key's close time, ending it one second before that time."""
    close_time = F.col("closing")
    valid_to = F.when(
        close_time > F.col(VALID_FROM), close_time - END_TIME_OFFSET
    ).otherwise(F.col(VALID_TO))
    return (
        lookup_join(versions_df, close_times_df, [key])
        .withColumn(VALID_TO, valid_to)
        .drop("closing")
    )
