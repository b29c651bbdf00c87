"""Operators for SCD Type 2 tables, whose rows are effective-dated versions with audit columns."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chronoloom.functions.times import OPEN_END_DATE
from chronoloom.functions.validity import EFFECTIVE_TO, EFFECTIVE_FROM, is_valid_on
from chronoloom.operators.aggregates import max_row_per_key
from chronoloom.operators.joins import lookup_join, union_all, semi_join

# Precedence among a key's versions: latest start date first, with ties broken by latest processing time.
PRECEDENCE_COLS = [EFFECTIVE_FROM, "processed_dttm"]


def get_version_as_of(versions: DataFrame, keys: Sequence[str], day: date) -> DataFrame:
    """Return one version per key as of `day`. `deleted_flg` is ignored: a superseded version remains valid for its period."""
    return max_row_per_key(versions.where(is_valid_on(day)), keys, PRECEDENCE_COLS)


def upsert_versions(
    stored: DataFrame, incoming: DataFrame, keys: Sequence[str], sequence: str
) -> DataFrame:
    """Upsert by key and start date, replacing all matching stored rows with the latest incoming row.

    `sequence` names an additional column of `incoming` that orders its rows.
    """
    version_keys = [*keys, EFFECTIVE_FROM]
    latest_sequences = incoming.groupBy(*version_keys).agg(
        F.max(sequence).alias("_deciding")
    )
    return _select_surviving_rows(
        stored, incoming, latest_sequences, version_keys, sequence
    ).select(stored.columns)


def upsert_and_rechain(
    stored: DataFrame, incoming: DataFrame, keys: Sequence[str], sequence: str
) -> DataFrame:
    """Upsert as in `upsert_versions`, then end-date each version of an incoming key at the key's next start date.

    End-dated versions are marked superseded, and the latest version is left open-ended. Other keys, and versions
    with a null start date, are unchanged.
    """
    version_keys = [*keys, EFFECTIVE_FROM]
    # The window runs over a key's distinct start dates rather than all its rows.
    next_start = F.lead(EFFECTIVE_FROM).over(
        Window.partitionBy(*keys).orderBy(EFFECTIVE_FROM)
    )
    version_periods = (
        union_all(
            [
                semi_join(
                    stored.select(version_keys).dropna().distinct(), incoming, keys
                ),
                incoming,
            ]
        )
        .groupBy(*version_keys)
        .agg(F.max(sequence).alias("_deciding"))
        .withColumns(
            {
                "_end": F.coalesce(next_start, F.lit(OPEN_END_DATE)),
                "_superseded": next_start.isNotNull(),
            }
        )
    )
    return (
        _select_surviving_rows(
            stored, incoming, version_periods, version_keys, sequence
        )
        .withColumns(
            {
                EFFECTIVE_TO: F.coalesce("_end", EFFECTIVE_TO),
                "deleted_flg": F.coalesce("_superseded", "deleted_flg"),
            }
        )
        .select(stored.columns)
    )


def get_attribute_changes(
    versions: DataFrame, keys: Sequence[str], attributes: Sequence[str]
) -> DataFrame:
    """Return one row per attribute that changed from the previous version, with the user and processing time.

    Versions are first deduplicated by key and start date, keeping the last processed, so a key has at most one
    version per day.
    """
    key_window = Window.partitionBy(*keys).orderBy(EFFECTIVE_FROM)
    change_structs = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.col("_before")[name].cast("string").alias("old_value"),
            F.col(name).cast("string").alias("new_value"),
        )
        for name in attributes
    )
    return (
        max_row_per_key(versions, [*keys, EFFECTIVE_FROM], ["processed_dttm"])
        .withColumn("_before", F.lag(F.struct(*attributes)).over(key_window))
        .where(F.col("_before").isNotNull())
        .select(
            *keys,
            EFFECTIVE_FROM,
            F.inline(F.array(*change_structs)),
            "user_nm",
            "processed_dttm"
        )
        .where(~F.col("old_value").eqNullSafe(F.col("new_value")))
    )


def _select_surviving_rows(
    stored: DataFrame,
    incoming: DataFrame,
    latest_sequences: DataFrame,
    version_keys: Sequence[str],
    sequence: str,
) -> DataFrame:
    """Keep the latest incoming row per version key. Stored rows have a null sequence, so they are kept only if unmatched."""
    rows = lookup_join(
        union_all([stored, incoming]), latest_sequences, version_keys, nulls_match=True
    )
    return rows.where(F.col(sequence).eqNullSafe(F.col("_deciding")))
