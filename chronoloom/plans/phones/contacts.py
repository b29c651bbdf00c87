"""Map contacts from source-system party keys to master keys."""

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoloom.functions.logic import decode, holds
from chronoloom.functions.validity import EFFECTIVE_FROM, is_valid_at, is_valid_on
from chronoloom.operators.joins import flag_matching_keys, lookup_join, semi_join
from chronoloom.operators.ordered import OrderedGroups
from chronoloom.operators.periods import as_of_join, resolve_overlaps
from chronoloom.plans.phones.rules import (
    DEFAULT_WEIGHTS,
    INDIVIDUAL_TYPE_DESC,
    MASTER_SOURCE,
    SOURCES,
    ScoringWeights,
    is_local_source,
    is_master_source,
    is_phone,
)
from chronoloom.sources.inputs import read_path, source_path
from chronoloom.sources.schemas import (
    BRIDGE_TABLE,
    CONTACTS_SCHEMA,
    CONTACTS_TABLE,
    PARTIES_TABLE,
    SOURCE_SCHEMAS,
)

PARTY = "counterparty_rk"
MASTER = "uniq_counterparty_rk"
CUSTOMER = "mdm_customer_rk"

_INPUT_TABLES = [PARTIES_TABLE, "dict_counterparty_type", CONTACTS_TABLE, BRIDGE_TABLE]


@dataclass(frozen=True)
class PartyData:
    """Input tables: parties, the party type lookup, contacts, and the bridge from local to master keys."""

    parties: DataFrame
    party_types: DataFrame
    contacts: DataFrame
    bridge: DataFrame

    @classmethod
    def at_paths(
        cls,
        spark: SparkSession,
        parties_path: str,
        party_types_path: str,
        contacts_path: str,
        bridge_path: str,
    ) -> "PartyData":
        paths = [parties_path, party_types_path, contacts_path, bridge_path]
        return cls(
            *(
                read_path(spark, path, SOURCE_SCHEMAS[name])
                for name, path in zip(_INPUT_TABLES, paths)
            )
        )

    @classmethod
    def in_folder(cls, spark: SparkSession, data_dir: str) -> "PartyData":
        return cls.at_paths(
            spark, *(source_path(data_dir, name) for name in _INPUT_TABLES)
        )


def filter_individual_types(party_types: DataFrame) -> DataFrame:
    """Return the master system's party type rows for individuals, regardless of effective dates."""
    return party_types.where(
        is_master_source() & (F.col("counterparty_type_desc") == INDIVIDUAL_TYPE_DESC)
    )


def filter_individual_versions(parties: DataFrame, party_types: DataFrame) -> DataFrame:
    """Return all versions of master parties that are individuals."""
    return semi_join(
        parties.where(is_master_source()),
        filter_individual_types(party_types),
        ["counterparty_type_cd"],
    )


def get_current_individuals(data: PartyData, as_of: datetime) -> DataFrame:
    return (
        filter_individual_versions(
            data.parties.where(is_valid_at(as_of)), data.party_types
        )
        .select(PARTY)
        .distinct()
    )


def build_customer_key_mapping(data: PartyData, as_of: datetime) -> DataFrame:
    """Map party keys to the master keys of current individuals, with the source system of each link.

    Master contacts (`direct`) map to their own key. All others map through each current bridge row.
    """
    individuals = get_current_individuals(data, as_of)
    direct_links = individuals.select(
        PARTY, F.col(PARTY).alias(MASTER), F.lit(MASTER_SOURCE).alias("link_src_cd")
    )
    current_links = (
        data.bridge.where(is_valid_at(as_of))
        .select(PARTY, MASTER, F.col("src_cd").alias("link_src_cd"))
        .distinct()
    )
    bridge_links = semi_join(current_links, direct_links, [MASTER])
    return direct_links.withColumn("direct", F.lit(True)).unionByName(
        bridge_links.withColumn("direct", F.lit(False))
    )


def rekey_contacts(
    contacts: DataFrame,
    key_mapping: DataFrame,
    weights: ScoringWeights = DEFAULT_WEIGHTS,
) -> DataFrame:
    """Replace each contact's party key with its master key, producing one row per matching `key_mapping` row.

    `src_cd` is set to the link's source system. `src_cd_original` preserves the contact's source system, and
    `src_cd_value` holds the weight of that original source.
    """
    eligible_contacts = contacts.where(
        F.col("src_cd").isin(*weights.sources)
    ).withColumn("direct", is_master_source())
    return (
        lookup_join(eligible_contacts, key_mapping, [PARTY, "direct"], "inner")
        .withColumns(
            {
                PARTY: F.col(MASTER),
                "src_cd": F.col("link_src_cd"),
                "src_cd_value": decode("src_cd", weights.sources),
                "src_cd_original": F.col("src_cd"),
            }
        )
        .select(*CONTACTS_SCHEMA.names, "src_cd_value", "src_cd_original")
    )


def consolidate(
    data: PartyData, as_of: datetime, weights: ScoringWeights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Return the deduplicated contacts of current individuals across all source systems, types and dates.

    Deduplication runs in tasks sized by row count. A plain `distinct` would buffer a second copy of each join
    task's rows.
    """
    rekeyed = rekey_contacts(
        data.contacts, build_customer_key_mapping(data, as_of), weights
    )
    return OrderedGroups.of(
        rekeyed,
        CONTACTS_SCHEMA.names,
        [EFFECTIVE_FROM],
        like=data.contacts,
        distinct=True,
    ).rows


def get_current_links(bridge: DataFrame, as_of_date: date) -> DataFrame:
    """Return the distinct (party key, master key) pairs valid on `as_of_date`."""
    return (
        bridge.where(is_valid_on(as_of_date))
        .select(PARTY, F.col(MASTER).alias(CUSTOMER))
        .dropna()
        .distinct()
    )


def get_customer_phones(
    contacts: DataFrame, bridge: DataFrame, as_of_date: date
) -> DataFrame:
    """Return one row per phone contact version and customer (of any party type), with the number as `phone_num`.

    Master-system contacts use their own key as the customer key. Others map to each master linked on `as_of_date`.
    """
    phones = contacts.where(is_phone()).withColumnRenamed("contact_desc", "phone_num")
    master_phones = phones.where(
        is_master_source() & F.col(PARTY).isNotNull()
    ).withColumn(CUSTOMER, F.col(PARTY))
    return master_phones.unionByName(
        lookup_join(
            phones.where(~is_master_source()),
            get_current_links(bridge, as_of_date),
            [PARTY],
            "inner",
        )
    )


def count_drop_reasons(data: PartyData, as_of_date: date) -> DataFrame:
    """Count all contact rows by source system and reason for exclusion from the phone history (`kept` if none)."""
    masters = flag_matching_keys(
        data.parties.where(is_master_source() & is_valid_on(as_of_date)),
        filter_individual_types(data.party_types),
        ["counterparty_type_cd"],
        "is_individual",
    )
    masters = masters.groupBy(PARTY).agg(
        F.bool_or("is_individual").alias("is_individual")
    )
    links = (
        lookup_join(data.bridge, masters.withColumnRenamed(PARTY, MASTER), [MASTER])
        .groupBy(PARTY)
        .agg(
            F.bool_or(holds(is_valid_on(as_of_date))).alias("link_is_current"),
            F.bool_or(F.when(is_valid_on(as_of_date), F.col("is_individual"))).alias(
                "links_individual"
            ),
        )
    )
    # Null when the contact does not map to any current master.
    maps_to_individual = F.when(is_master_source(), F.col("is_individual")).otherwise(
        F.col("links_individual")
    )
    reason = (
        F.when(~holds(F.col("src_cd").isin(SOURCES)), "unknown_source")
        .when(F.col(PARTY).isNull(), "no_key")
        .when(is_local_source() & F.col("link_is_current").isNull(), "never_linked")
        .when(is_local_source() & ~F.col("link_is_current"), "link_not_current")
        .when(maps_to_individual.isNull(), "no_current_master")
        .when(~maps_to_individual, "not_individual")
        .otherwise("kept")
    )
    counts_by_key = data.contacts.groupBy("src_cd", PARTY).agg(
        F.count("*").alias("n_rows")
    )
    return (
        lookup_join(lookup_join(counts_by_key, masters, [PARTY]), links, [PARTY])
        .groupBy("src_cd", reason.alias("reason"))
        .agg(F.sum("n_rows").alias("n_rows"))
    )


def resolve_original_and_current_masters(
    contacts: DataFrame, bridge: DataFrame, as_of_date: date
) -> DataFrame:
    """Look up each local contact version's master key on its start date and on `as_of_date`.

    When links overlap, the one with the latest start date is used, with ties broken by the lowest master key.
    """
    timeline = resolve_overlaps(
        bridge.dropna(subset=[PARTY, MASTER]),
        [PARTY],
        [-F.unix_date(EFFECTIVE_FROM)],
        MASTER,
    )
    versions = (
        contacts.where(is_local_source())
        .select(PARTY, "contact_desc", EFFECTIVE_FROM)
        .distinct()
    )
    masters = as_of_join(
        versions,
        timeline,
        [PARTY],
        MASTER,
        master_then=EFFECTIVE_FROM,
        master_now=F.lit(as_of_date),
    )
    return masters.withColumn(
        "relinked", holds(F.col("master_then") != F.col("master_now"))
    )
