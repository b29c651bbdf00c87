"""Golden records and customer profiles: one row per master party, consolidated across source systems."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronoloom.functions.logic import decode, holds
from chronoloom.functions.times import epoch_seconds
from chronoloom.functions.validity import is_valid_at, is_valid_on
from chronoloom.operators.joins import lookup_join, union_all, semi_join
from chronoloom.plans.accounts.model import ACCOUNT_COL, is_open
from chronoloom.plans.phones.contacts import (
    CUSTOMER,
    PARTY,
    PartyData,
    get_current_individuals,
    get_current_links,
    rekey_contacts,
    build_customer_key_mapping,
)
from chronoloom.plans.phones.rules import (
    SOURCES,
    SOURCE_POINTS,
    is_master_source,
    has_good_quality,
    is_phone,
)


def build_golden_records(parties: DataFrame, bridge: DataFrame, day: date) -> DataFrame:
    """Select each current master's highest-priority name and earliest opening date from its own and linked records."""
    current_records = parties.where(is_valid_on(day))
    has_usable_name = F.col("src_cd").isin(SOURCES) & (
        F.trim("counterparty_name") != ""
    )
    ranked_name = F.struct(
        (-decode("src_cd", SOURCE_POINTS)).alias("source_rank"),
        (-epoch_seconds("processed_dttm")).alias("staleness"),
        "counterparty_name",
        "src_cd",
    )
    per_party = current_records.groupBy(PARTY).agg(
        F.min(F.when(has_usable_name, ranked_name)).alias("claim"),
        F.min("counterparty_open_date").alias("opened"),
        F.min("counterparty_type_cd").alias("least_type"),
        F.max("counterparty_type_cd").alias("greatest_type"),
    )
    masters = current_records.where(is_master_source()).select(
        PARTY, F.col(PARTY).alias(CUSTOMER)
    )
    members = masters.unionByName(
        semi_join(get_current_links(bridge, day), masters, [CUSTOMER])
    ).distinct()
    return (
        lookup_join(members, per_party, [PARTY], "inner")
        .groupBy(CUSTOMER)
        .agg(
            F.min("claim")["counterparty_name"].alias("best_name"),
            F.min("claim")["src_cd"].alias("name_src_cd"),
            F.min("opened").alias("first_open_date"),
            F.count("*").alias("n_members"),
            holds(F.min("least_type") < F.max("greatest_type")).alias("type_conflict"),
        )
    )


def build_customer_profiles(
    data: PartyData, accounts: DataFrame, holdings: DataFrame, as_of: datetime
) -> DataFrame:
    """Count each individual's current phones and open accounts, flagging holders with no good phone as `unreachable`."""
    phones = (
        rekey_contacts(
            data.contacts.where(is_valid_at(as_of) & is_phone()),
            build_customer_key_mapping(data, as_of),
        )
        .groupBy(PARTY, "contact_desc")
        .agg(F.bool_or(has_good_quality()).alias("is_good"))
    )
    open_holdings = semi_join(
        holdings.where(is_valid_at(as_of)),
        accounts.where(is_valid_at(as_of) & is_open()),
        [ACCOUNT_COL],
    )
    customers = get_current_individuals(data, as_of).withColumn(
        "is_customer", F.lit(True)
    )
    return (
        union_all(
            [customers, phones, open_holdings.select(PARTY, ACCOUNT_COL).distinct()]
        )
        .groupBy(F.col(PARTY).alias(CUSTOMER))
        .agg(
            F.bool_or("is_customer").alias("is_customer"),
            F.count("contact_desc").alias("n_phones"),
            F.count_if("is_good").alias("n_good_phones"),
            F.count(ACCOUNT_COL).alias("n_open_accounts"),
        )
        .where("is_customer")
        .drop("is_customer")
        .withColumn(
            "unreachable",
            (F.col("n_open_accounts") > 0) & (F.col("n_good_phones") == 0),
        )
    )
