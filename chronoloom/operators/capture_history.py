"""SCD Type 2 history by capture time. Each version is valid until its key's next one, with no gaps or overlaps."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronoloom.functions.logic import holds
from chronoloom.functions.times import OPEN_END_TIMESTAMP, instant
from chronoloom.operators.aggregates import max_row_per_key
from chronoloom.operators.joins import lookup_join
from chronoloom.operators.ordered import (
    OrderedGroups,
    lead_value,
    max_after,
    lag_value,
    running_sum,
)
from chronoloom.scratch import materialize

VALID_FROM = "valid_from_dttm"
VALID_TO = "valid_to_dttm"


def set_version_end_times(versions: OrderedGroups) -> OrderedGroups:
    """Set each version's end time to the start of its key's next version, leaving the latest one open-ended."""
    with_end_times = versions.scan(**{VALID_TO: lead_value(VALID_FROM)})
    return with_end_times.with_columns(
        **{VALID_TO: F.coalesce(VALID_TO, instant(OPEN_END_TIMESTAMP))}
    )


def merge_into_history(
    history: DataFrame, incoming: DataFrame, keys: Sequence[str], tiebreaker_col: str
) -> DataFrame:
    """Return the upserts for a contiguous SCD2 history: new versions, and existing ones whose end time changes.

    `incoming` has the history schema without the end time, and may contain late-arriving rows or duplicates of existing
    versions. The result adds `old_valid_to_dttm` (null for a new version) and `is_late` (true for a new version that
    precedes an existing one). Versions that ended before their key's earliest incoming row are not reprocessed.
    """
    earliest = incoming.groupBy(*keys).agg(
        F.least(F.min(VALID_FROM), instant(OPEN_END_TIMESTAMP)).alias("_earliest")
    )
    affected = (
        lookup_join(history, earliest, keys, "inner")
        .where(F.col(VALID_TO) >= F.col("_earliest"))
        .drop("_earliest")
    )
    combined = materialize(
        affected.unionByName(incoming, allowMissingColumns=True)
        .groupBy(*incoming.columns)
        .agg(F.max(VALID_TO).alias("old_valid_to_dttm"))
    )
    is_existing = F.col("old_valid_to_dttm").isNotNull()
    versions = set_version_end_times(
        OrderedGroups.of(combined, keys, [VALID_FROM, tiebreaker_col])
    )
    return (
        versions.scan(is_late=max_after(is_existing))
        .rows.where(~F.col(VALID_TO).eqNullSafe(F.col("old_valid_to_dttm")))
        .withColumn("is_late", ~is_existing & holds("is_late"))
    )


def drop_unchanged(
    versions: OrderedGroups, tracked_cols: Sequence[str]
) -> OrderedGroups:
    """Keep each key's first version and those whose `tracked_cols` differ from the previous version."""
    state = F.struct(*tracked_cols)
    return versions.scan(_state_before=lag_value(state)).where(
        ~state.eqNullSafe(F.col("_state_before"))
    )


def merge_unchanged(
    versions: OrderedGroups, tracked_cols: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Merge consecutive versions that have identical `tracked_cols` and adjacent or overlapping periods."""
    state = F.struct(*tracked_cols)
    previous = F.col("_before")
    is_continuation = state.eqNullSafe(previous["state"]) & holds(
        F.col(start_col) <= previous[end_col]
    )
    return (
        versions.scan(_before=lag_value(F.struct(state.alias("state"), end_col)))
        .with_columns(_continues=is_continuation)
        .then_by("_continues")
        .scan(_period=running_sum(~F.col("_continues")))
        .rows.groupBy(*versions.keys, "_period", *tracked_cols)
        .agg(F.min(start_col).alias(start_col), F.max(end_col).alias(end_col))
        .drop("_period")
    )


def build_scd2_history(
    row_images: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Build numbered SCD2 versions from a feed of row images, with one version per change in `tracked_cols`.

    Rows with the same key and timestamp are deduplicated by keeping the maximum by `tracked_cols`.
    """
    feed = row_images.select(
        *keys, *tracked_cols, F.col(time_col).cast("timestamp_ntz").alias(VALID_FROM)
    )
    deduplicated = max_row_per_key(feed, [*keys, VALID_FROM], tracked_cols)
    versions = drop_unchanged(
        OrderedGroups.of(deduplicated, keys, [VALID_FROM], like=feed), tracked_cols
    )
    return versions.scan(
        version_no=running_sum(F.lit(1)), _next=lead_value(VALID_FROM)
    ).rows.select(
        *keys,
        "version_no",
        *tracked_cols,
        VALID_FROM,
        F.coalesce("_next", instant(OPEN_END_TIMESTAMP)).alias(VALID_TO),
        F.col("_next").isNull().alias("is_current"),
    )
