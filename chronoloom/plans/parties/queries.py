"""Entry points that run each master data job on a directory of source tables."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from chronoloom.plans import RUN_DAY, RUN_TIME
from chronoloom.plans.parties import links, matching, profiles, rebuild
from chronoloom.plans.phones.contacts import PartyData
from chronoloom.scratch import create_scratch_dir
from chronoloom.sources.inputs import read_source
from chronoloom.sources.schemas import (
    ACCOUNTS_TABLE,
    BRIDGE_TABLE,
    HOLDINGS_TABLE,
    PARTIES_TABLE,
)


def golden_party_record(
    spark: SparkSession, data_dir: str, day: date = RUN_DAY
) -> DataFrame:
    """Build one golden record per master party, merging its records from all systems by source priority."""
    data = PartyData.in_folder(spark, data_dir)
    return profiles.build_golden_records(data.parties, data.bridge, day)


def customer_profile(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Count each individual customer's phones and open accounts, and flag unreachable account holders."""
    accounts, holdings = (
        read_source(spark, data_dir, table)
        for table in (ACCOUNTS_TABLE, HOLDINGS_TABLE)
    )
    return profiles.build_customer_profiles(
        PartyData.in_folder(spark, data_dir), accounts, holdings, run_time
    )


def similar_party_names(
    spark: SparkSession, data_dir: str, day: date = RUN_DAY
) -> DataFrame:
    """Find master party names that differ by a typo, as merge candidates."""
    return links.find_similar_names(read_source(spark, data_dir, PARTIES_TABLE), day)


def master_key_resolution(
    spark: SparkSession, data_dir: str, day: date = RUN_DAY
) -> DataFrame:
    """Resolve each linked key to the surviving master at the end of its merge chain."""
    return links.resolve_surviving_keys(read_source(spark, data_dir, BRIDGE_TABLE), day)


def household_clusters(
    spark: SparkSession, data_dir: str, day: date = RUN_DAY
) -> DataFrame:
    """Cluster customers into households by shared personal phone numbers."""
    data = PartyData.in_folder(spark, data_dir)
    return links.cluster_households(data.contacts, data.bridge, day)


def party_match_model(
    spark: SparkSession, data_dir: str, train_before: date = date(2024, 1, 1)
) -> DataFrame:
    """Propose a master, with a confidence score, for each new or unlinked local party."""
    return matching.predict_master_links(
        PartyData.in_folder(spark, data_dir), train_before
    )


def master_data_rebuild(
    spark: SparkSession, data_dir: str, day: date = RUN_DAY
) -> DataFrame:
    """Cluster all party records into persons, and publish the bridge with the changed links versioned."""
    return rebuild.rebuild_bridge(
        PartyData.in_folder(spark, data_dir), create_scratch_dir(spark, "bridge"), day
    )
