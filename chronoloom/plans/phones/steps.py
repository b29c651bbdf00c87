"""Intermediate results of the phone history pipeline, for tracing a contact from source to published row."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from chronoloom.functions.logic import decode
from chronoloom.functions.validity import EFFECTIVE_TO, EFFECTIVE_FROM
from chronoloom.operators.capture_history import drop_unchanged
from chronoloom.operators.ordered import OrderedGroups
from chronoloom.plans import RUN_TIME
from chronoloom.plans.phones.contacts import (
    PARTY,
    PartyData,
    consolidate,
    filter_individual_versions,
    rekey_contacts,
    build_customer_key_mapping,
)
from chronoloom.plans.phones.history import (
    PHONE,
    TYPE,
    select_phone_owners,
    score_and_flag_contacts,
    flag_duplicates,
    build_role_flags,
)
from chronoloom.plans.phones.rules import (
    SOURCE_POINTS,
    is_local_source,
    is_master_source,
)
from chronoloom.scratch import materialize
from chronoloom.sources.inputs import read_source
from chronoloom.sources.schemas import CONTACTS_TABLE

_VERSION_COLUMNS = [PARTY, TYPE, PHONE, EFFECTIVE_FROM, EFFECTIVE_TO]


def master_individuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all versions of the master parties that are individuals."""
    party_data = PartyData.in_folder(spark, data_dir)
    versions = filter_individual_versions(party_data.parties, party_data.party_types)
    return versions.select(
        PARTY, EFFECTIVE_FROM, EFFECTIVE_TO, "counterparty_type_cd", "src_cd"
    )


def source_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contact's source system priority score, or null if the system is not listed."""
    source_score = decode("src_cd", SOURCE_POINTS).alias("src_cd_value")
    return read_source(spark, data_dir, CONTACTS_TABLE).select(
        *_VERSION_COLUMNS, "src_cd", source_score
    )


def master_contacts(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the master system's contacts for current individuals."""
    party_data = PartyData.in_folder(spark, data_dir)
    return rekey_contacts(
        party_data.contacts.where(is_master_source()),
        build_customer_key_mapping(party_data, run_time),
    ).distinct()


def resolve_contacts(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return contacts from non-master systems, re-keyed to current individuals through the bridge table."""
    party_data = PartyData.in_folder(spark, data_dir)
    return rekey_contacts(
        party_data.contacts.where(is_local_source()),
        build_customer_key_mapping(party_data, run_time),
    ).distinct()


def contact_role_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the notification and ATM flags for each contact."""
    return (
        read_source(spark, data_dir, CONTACTS_TABLE)
        .select(_VERSION_COLUMNS)
        .withColumns(build_role_flags())
    )


def duplicate_phones(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Flag consolidated contacts that share a phone number and end date with another contact."""
    contacts = materialize(consolidate(PartyData.in_folder(spark, data_dir), run_time))
    return flag_duplicates(contacts).rows.select(*_VERSION_COLUMNS, "duplication_flg")


def phone_owners(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return each consolidated contact's score and flags from phone owner selection."""
    contacts = materialize(consolidate(PartyData.in_folder(spark, data_dir), run_time))
    return select_phone_owners(contacts, run_time).select(
        *_VERSION_COLUMNS, "duplication_flg", "value_1", "main_dup_flg"
    )


def main_phones(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return each consolidated contact's score and flag from its customer's main phone selection."""
    scored_contacts = score_and_flag_contacts(
        PartyData.in_folder(spark, data_dir), run_time
    )
    return scored_contacts.rows.select(*_VERSION_COLUMNS, "value_2", "main_phone_flg")


def trust_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the collapse step alone: keep the first version and trust flag changes per party, type and phone."""
    versions = read_source(spark, data_dir, CONTACTS_TABLE).select(
        *_VERSION_COLUMNS, "trust_system_flg"
    )
    phone_groups = OrderedGroups.of(
        versions,
        [PARTY, TYPE, PHONE],
        [EFFECTIVE_FROM, EFFECTIVE_TO, "trust_system_flg"],
        distinct=True,
    )
    return drop_unchanged(phone_groups, ["trust_system_flg"]).rows.select(
        versions.columns
    )
