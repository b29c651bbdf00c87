"""Build the phone history of individual customers.

Two rankings run across all versions: one selects the owning record of a shared phone, and the other selects each
customer's main phone. All rows tied for the top score are flagged. Versions that change none of the resulting
flags are then dropped. Rows are shuffled once by phone and once by customer; skewed keys (placeholder phones and
walk-in customers) are split into slices.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chronoloom.functions.logic import decode, holds
from chronoloom.functions.validity import EFFECTIVE_TO, EFFECTIVE_FROM
from chronoloom.operators.capture_history import drop_unchanged, merge_unchanged
from chronoloom.operators.changes import diff_rows
from chronoloom.operators.ordered import OrderedGroups, lead_value, group_max, lag_value
from chronoloom.plans.phones.contacts import CUSTOMER, PARTY, PartyData, consolidate
from chronoloom.plans.phones.rules import (
    DEFAULT_WEIGHTS,
    ScoringWeights,
    has_good_quality,
    has_type,
)
from chronoloom.scratch import materialize, scratch_scope
from chronoloom.sources.schemas import BIGINT, DATE, BOOLEAN, STRING, optional, required
from chronoloom.sources.tables import KeyedTable

PHONE = "contact_desc"
TYPE = "contact_type_cd"
FLAGS = [
    "notification_flg",
    "atm_flg",
    "trust_system_flg",
    "duplication_flg",
    "main_dup_flg",
    "main_phone_flg",
]

PHONE_HISTORY_SCHEMA = StructType(
    [
        required(CUSTOMER, BIGINT),
        optional("phone_type_cd", STRING),
        optional("business_start_dt", DATE),
        optional("business_end_dt", DATE),
        optional("phone_num", STRING),
        *(optional(flag, BOOLEAN) for flag in FLAGS),
    ]
)


def build_role_flags() -> dict[str, Column]:
    return {
        "notification_flg": has_type("NotificPhone"),
        "atm_flg": has_type("ATMPhone"),
    }


def flag_duplicates(contacts: DataFrame) -> OrderedGroups:
    """Group materialized contacts by phone and set `duplication_flg` on rows that share a phone and end date."""
    end_date = F.struct(EFFECTIVE_TO)
    phone_groups = OrderedGroups.of(
        contacts, [PHONE], [EFFECTIVE_TO, PARTY, EFFECTIVE_FROM]
    )
    phone_groups = phone_groups.scan(
        _end_before=lag_value(end_date), _end_after=lead_value(end_date)
    )
    shares_end_date = end_date.eqNullSafe(F.col("_end_before")) | end_date.eqNullSafe(
        F.col("_end_after")
    )
    return phone_groups.with_columns(
        duplication_flg=F.col(PHONE).isNotNull() & shares_end_date
    )


def merit(
    is_duplicate: Column, as_of: datetime, weights: ScoringWeights = DEFAULT_WEIGHTS
) -> Column:
    """Return a contact's base score, excluding the latest-start bonus. Null for a type not in `weights.types`."""
    return (
        _points_if(F.col(EFFECTIVE_TO) > as_of.date(), weights.still_valid)
        + _points_if(~is_duplicate, weights.not_duplicate)
        + _points_if(F.col("trust_system_flg"), weights.trusted)
        + _points_if(has_good_quality(), weights.good_quality)
        + F.col("src_cd_value")
        + decode(TYPE, weights.types)
    )


def select_phone_owners(
    contacts: DataFrame, as_of: datetime, weights: ScoringWeights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Add `duplication_flg`, the base score for both rankings (`merit`), the per-phone score and `main_dup_flg`.

    `main_dup_flg` is always true for non-duplicates, and null for duplicates without a score.
    """
    phone_groups = flag_duplicates(contacts).with_columns(
        merit=merit(F.col("duplication_flg"), as_of, weights)
    )
    return (
        _score_within_groups(phone_groups, "value_1", weights)
        .with_columns(
            main_dup_flg=~F.col("duplication_flg")
            | (F.col("value_1") == F.col("_best"))
        )
        .rows.select(
            *contacts.columns, "duplication_flg", "merit", "value_1", "main_dup_flg"
        )
    )


def select_main_phones(
    scored_contacts: DataFrame,
    size_reference: DataFrame | None = None,
    weights: ScoringWeights = DEFAULT_WEIGHTS,
) -> OrderedGroups:
    """Group the output of `select_phone_owners` by customer, and add the per-customer score and `main_phone_flg`."""
    customer_groups = OrderedGroups.of(
        scored_contacts,
        [PARTY],
        [TYPE, PHONE, *_nulls_last(EFFECTIVE_FROM, EFFECTIVE_TO)],
        like=size_reference,
    )
    is_main = holds(F.col("value_2") == F.col("_best"))
    return _score_within_groups(customer_groups, "value_2", weights).with_columns(
        main_phone_flg=is_main, **build_role_flags()
    )


def collapse_versions(
    customer_groups: OrderedGroups, extend_end: bool = False
) -> DataFrame:
    """Keep the versions that change a flag for each customer, type and phone, and project to the output schema.

    By default the dates of dropped versions are lost, so an active phone can appear expired. With `extend_end`,
    adjacent or overlapping unchanged versions are merged instead.
    """
    versions = customer_groups.then_by(*_nulls_last(*FLAGS))
    tracked_cols = [TYPE, PHONE, *FLAGS]
    if extend_end:
        collapsed = merge_unchanged(
            versions, tracked_cols, EFFECTIVE_FROM, EFFECTIVE_TO
        ).distinct()
    else:
        collapsed = drop_unchanged(versions, tracked_cols).rows
    return collapsed.select(
        PARTY, TYPE, EFFECTIVE_FROM, EFFECTIVE_TO, PHONE, *FLAGS
    ).toDF(*PHONE_HISTORY_SCHEMA.names)


def score_and_flag_contacts(
    data: PartyData, as_of: datetime, weights: ScoringWeights = DEFAULT_WEIGHTS
) -> OrderedGroups:
    """Return the consolidated contacts with both scores and all flags, grouped by customer."""
    contacts = materialize(consolidate(data, as_of, weights))
    return select_main_phones(
        select_phone_owners(contacts, as_of, weights), contacts, weights
    )


def get_history_table(spark: SparkSession, target: str) -> KeyedTable:
    """Return the phone history table, keyed on all columns because no subset of them is unique."""
    return KeyedTable(spark, target, PHONE_HISTORY_SCHEMA, PHONE_HISTORY_SCHEMA.names)


def publish_phone_history(
    data: PartyData,
    target: str,
    run_time: datetime,
    extend_end: bool = False,
    weights: ScoringWeights = DEFAULT_WEIGHTS,
) -> DataFrame:
    """Overwrite the table at `target` with the phone history as of `run_time`, and return its rows."""
    table = get_history_table(data.contacts.sparkSession, target)
    with scratch_scope(table.spark):
        return table.rows_of(
            table.replace(
                collapse_versions(
                    score_and_flag_contacts(data, run_time, weights), extend_end
                )
            )
        )


def merge_phone_history(
    data: PartyData,
    target: str,
    run_time: datetime,
    extend_end: bool = False,
    weights: ScoringWeights = DEFAULT_WEIGHTS,
) -> DataFrame:
    """Update the table at `target` to `run_time` by merging only the changed rows, and return those changes."""
    table = get_history_table(data.contacts.sparkSession, target)
    with scratch_scope(table.spark):
        existing_history = table.read()
        new_history = collapse_versions(
            score_and_flag_contacts(data, run_time, weights), extend_end
        )
        stored_row_count = sum(
            table.rows_of(commit).count() for commit in table.live_commits()
        )
        changes = diff_rows(
            existing_history,
            new_history,
            expected_rows=stored_row_count + data.contacts.count(),
        )
        return table.rows_of(table.merge(changes)).select(changes.columns)


def _points_if(condition: Column, points: int) -> Column:
    return F.when(condition, points).otherwise(0)


def _score_within_groups(
    groups: OrderedGroups, score_col: str, weights: ScoringWeights
) -> OrderedGroups:
    """Add each contact's score as `score_col` and its group's maximum score as `_best`.

    The maximum is the greater of the highest base score and the highest bonus-adjusted score among the rows with
    the latest start date, so it can be computed in a single scan.
    """
    latest = F.col("_latest")
    groups = groups.scan(
        _most=group_max("merit"), _latest=group_max(F.struct(EFFECTIVE_FROM, "merit"))
    )
    score = F.col("merit") + _points_if(
        F.col(EFFECTIVE_FROM) == latest[EFFECTIVE_FROM], weights.latest_start
    )
    max_score = F.greatest(
        "_most",
        latest["merit"]
        + _points_if(latest[EFFECTIVE_FROM].isNotNull(), weights.latest_start),
    )
    return groups.with_columns(**{score_col: score}, _best=max_score)


def _nulls_last(*col_names: str) -> list[Column]:
    return [
        sort_key
        for name in col_names
        for sort_key in (F.col(name).isNull(), F.col(name))
    ]
