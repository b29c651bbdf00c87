"""Projections, filters, joins, windows and set operations, written to tolerate data skew."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoloom.functions.logic import decode, holds
from chronoloom.functions.times import truncate_to_date
from chronoloom.functions.validity import (
    EFFECTIVE_TO,
    EFFECTIVE_FROM,
    is_valid_at,
    is_valid_on,
)
from chronoloom.operators.changes import (
    DELETE,
    INSERT,
    OPERATION_COL,
    UPDATE,
    is_delete,
    is_update,
)
from chronoloom.operators.joins import lookup_join, semi_join, anti_join
from chronoloom.operators.ordered import (
    OrderedGroups,
    group_max,
    group_sum,
    lag_value,
    running_sum,
)
from chronoloom.plans import RUN_DAY, RUN_TIME
from chronoloom.plans.accounts.model import ACCOUNT_COL, STATUS_COL, AccountModel
from chronoloom.plans.phones.contacts import CUSTOMER, PARTY, get_current_links
from chronoloom.plans.phones.history import PHONE, TYPE
from chronoloom.plans.phones.rules import PHONE_TYPES, is_local_source, has_good_quality
from chronoloom.plans.products.daily import build_calendar
from chronoloom.plans.quality.accounts import parse_account_number_codes
from chronoloom.plans.warehouse.log import group_ordered_changes, read_log
from chronoloom.plans.warehouse.marts import join_calendar
from chronoloom.plans.warehouse.source_table import (
    get_extract_at,
    get_last_extract_time,
)
from chronoloom.sources.inputs import read_source
from chronoloom.sources.schemas import (
    ACCOUNTS_TABLE,
    BRIDGE_TABLE,
    CONTACTS_TABLE,
    EXTRACTS_TABLE,
    HOLDINGS_TABLE,
    PARTIES_TABLE,
)


def contacts_with_business_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select contact columns and rename them to match the phone history schema."""
    column_mapping = {
        TYPE: "phone_type_cd",
        EFFECTIVE_FROM: "business_start_dt",
        EFFECTIVE_TO: "business_end_dt",
        PHONE: "phone_num",
    }
    return (
        read_source(spark, data_dir, CONTACTS_TABLE)
        .select(PARTY, *column_mapping)
        .withColumnsRenamed(column_mapping)
    )


def accounts_with_number_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the codes parsed from the account number to each account version."""
    code_columns = {
        f"{name}_digits": digits
        for name, (_, digits) in parse_account_number_codes().items()
    }
    return read_source(spark, data_dir, ACCOUNTS_TABLE).withColumns(code_columns)


def versions_entered_out_of_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return party versions processed before their validity period, or after it without being marked superseded."""
    processed_date = truncate_to_date("processed_dttm")
    is_out_of_period = (processed_date < F.col(EFFECTIVE_FROM)) | (
        (processed_date >= F.col(EFFECTIVE_TO)) & ~F.col("deleted_flg")
    )
    return read_source(spark, data_dir, PARTIES_TABLE).where(is_out_of_period)


def local_contacts_of_other_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contacts from the configured local source systems with a non-null, non-phone contact type."""
    return read_source(spark, data_dir, CONTACTS_TABLE).where(
        is_local_source() & ~F.col(TYPE).isin(PHONE_TYPES)
    )


def links_valid_at(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the bridge rows that are valid at `run_time`."""
    return read_source(spark, data_dir, BRIDGE_TABLE).where(is_valid_at(run_time))


def link_statuses(spark: SparkSession, data_dir: str, day: date = RUN_DAY) -> DataFrame:
    """Classify each bridge row as planned, ended or current, or null if missing dates make it indeterminate."""
    phase = (
        F.when(F.col(EFFECTIVE_FROM) > day, "planned")
        .when(F.col(EFFECTIVE_TO) <= day, "ended")
        .when(is_valid_on(day), "current")
    )
    return read_source(spark, data_dir, BRIDGE_TABLE).withColumn("phase", phase)


def operation_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each change's operation code to a readable label."""
    operation_label = decode(
        OPERATION_COL, {INSERT: "insert", UPDATE: "update", DELETE: "delete"}
    )
    return read_log(spark, data_dir).select(
        "change_seq", operation_label.alias("operation")
    )


def contact_quality_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trust and quality flags for each contact, treating null as false."""
    flags = [
        holds("trust_system_flg").alias("is_trusted"),
        has_good_quality().alias("is_good"),
    ]
    return read_source(spark, data_dir, CONTACTS_TABLE).select(PARTY, PHONE, *flags)


def never_updated_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return extract rows whose creation and update times are equal or both null."""
    return read_source(spark, data_dir, EXTRACTS_TABLE).where(
        F.col("create_dttm").eqNullSafe(F.col("update_dttm"))
    )


def party_type_descriptions(
    spark: SparkSession, data_dir: str, day: date = RUN_DAY
) -> DataFrame:
    """Join party versions to their source system's type description as of `day`."""
    model = AccountModel(spark, data_dir)
    join_keys = ["counterparty_type_cd", "src_cd"]
    party_types_df = model.on_day("dict_counterparty_type", day).select(
        *join_keys, "counterparty_type_desc"
    )
    return lookup_join(
        model.read(PARTIES_TABLE).select(PARTY, EFFECTIVE_FROM, *join_keys),
        party_types_df,
        join_keys,
        "inner",
    )


def holdings_of_current_parties(
    spark: SparkSession, data_dir: str, day: date = RUN_DAY
) -> DataFrame:
    """Join account holder links, regardless of their validity period, to the holder's name as of `day`."""
    model = AccountModel(spark, data_dir)
    return lookup_join(
        model.read(HOLDINGS_TABLE).select(PARTY, ACCOUNT_COL, EFFECTIVE_FROM),
        _get_party_names_as_of(model, day),
        [PARTY],
        "inner",
    )


def local_and_master_names(
    spark: SparkSession, data_dir: str, day: date = RUN_DAY
) -> DataFrame:
    """Return each linked party's name and its master's name, where the link and both parties are valid on `day`."""
    names_df = _get_party_names_as_of(AccountModel(spark, data_dir), day)
    links_df = lookup_join(
        get_current_links(read_source(spark, data_dir, BRIDGE_TABLE), day),
        names_df,
        [PARTY],
        "inner",
    )
    return lookup_join(
        links_df, names_df.toDF(CUSTOMER, "master_name"), [CUSTOMER], "inner"
    )


def changes_with_calendar_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each change to the date dimension on its capture date and return the date key and flags."""
    log_df = read_log(spark, data_dir)
    return join_calendar(log_df, build_calendar(log_df)).select(
        "change_seq", "date_key", "is_weekday", "is_holiday"
    )


def extract_rows_of_changed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return extract rows for products that have an update or delete in the change log."""
    changes_df = read_log(spark, data_dir).where(is_update() | is_delete())
    return semi_join(read_source(spark, data_dir, EXTRACTS_TABLE), changes_df, ["id"])


def account_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all versions of parties that have ever held an account."""
    model = AccountModel(spark, data_dir)
    return semi_join(model.read(PARTIES_TABLE), model.read(HOLDINGS_TABLE), [PARTY])


def parties_without_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all versions of parties that have no contact under their own party key."""
    parties_df, contacts_df = (
        read_source(spark, data_dir, table_name)
        for table_name in (PARTIES_TABLE, CONTACTS_TABLE)
    )
    return anti_join(parties_df, contacts_df, [PARTY])


def next_product_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next product ID: the maximum ID in the latest extract plus one, or 1 if there is none."""
    extracts_df = read_source(spark, data_dir, EXTRACTS_TABLE)
    return get_extract_at(extracts_df, get_last_extract_time(extracts_df)).agg(
        (F.zeroifnull(F.max("id")) + 1).alias("next_id")
    )


def distinct_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contacts with exact duplicates removed."""
    return read_source(spark, data_dir, CONTACTS_TABLE).distinct()


def phone_sharing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct (contact value, party) pair with the count of non-null parties sharing that value."""
    phone_parties_df = read_source(spark, data_dir, CONTACTS_TABLE).select(PHONE, PARTY)
    phone_groups = OrderedGroups.of(phone_parties_df, [PHONE], [PARTY], distinct=True)
    return phone_groups.scan(n_parties=group_sum(F.col(PARTY).isNotNull())).rows


def latest_account_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's distinct statuses by start date, flagging those with the latest start date."""
    statuses_df = read_source(spark, data_dir, ACCOUNTS_TABLE).select(
        ACCOUNT_COL, EFFECTIVE_FROM, STATUS_COL
    )
    account_groups = OrderedGroups.of(
        statuses_df, [ACCOUNT_COL], [EFFECTIVE_FROM, STATUS_COL], distinct=True
    ).scan(latest=group_max(EFFECTIVE_FROM))
    return account_groups.rows.select(
        *statuses_df.columns,
        (F.col(EFFECTIVE_FROM) == F.col("latest")).alias("is_latest"),
    )


def previous_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each change with the status from the same product's previous change."""
    return (
        group_ordered_changes(read_log(spark, data_dir), "status_nm")
        .scan(previous_status=lag_value("status_nm"))
        .rows
    )


def numbered_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each change a row number within its product."""
    return (
        group_ordered_changes(read_log(spark, data_dir))
        .scan(change_no=running_sum(F.lit(1)))
        .rows
    )


def newest_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the contacts with the latest start date per party. All ties are flagged; null dates never are."""
    contacts_df = read_source(spark, data_dir, CONTACTS_TABLE)
    latest_dates_df = contacts_df.groupBy(PARTY).agg(
        F.max(EFFECTIVE_FROM).alias("latest")
    )
    is_newest = holds(F.col(EFFECTIVE_FROM) == F.col("latest")).alias("is_newest")
    return lookup_join(contacts_df, latest_dates_df, [PARTY], nulls_match=True).select(
        *contacts_df.columns, is_newest
    )


def known_product_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct product IDs across the change log and all extracts."""
    log_df = read_log(spark, data_dir)
    extracts_df = read_source(spark, data_dir, EXTRACTS_TABLE)
    return log_df.select("id").union(extracts_df.select("id")).distinct()


def delivery_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each N >= 1, count the change log rows that arrived at least N days after their expected batch."""
    days_overdue = (
        F.datediff(truncate_to_date("batch_dttm"), truncate_to_date("load_dttm")) - 1
    )
    # Filter out on-time rows first, because `sequence` generates a descending range when stop < start.
    return (
        read_log(spark, data_dir)
        .where(days_overdue >= 1)
        .groupBy(days_overdue.alias("overdue"))
        .count()
        .select(
            F.explode(F.sequence(F.lit(1), "overdue")).alias("days_overdue"), "count"
        )
        .groupBy("days_overdue")
        .agg(F.sum("count").alias("n_rows"))
    )


def _get_party_names_as_of(model: AccountModel, day: date) -> DataFrame:
    return model.on_day(PARTIES_TABLE, day).select(PARTY, "counterparty_name")
