"""Relationships between parties: fuzzy name matches, master merge chains and households."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronoloom.functions.text import compact_name
from chronoloom.functions.validity import EFFECTIVE_FROM, is_valid_on
from chronoloom.operators.graph import (
    connected_components,
    find_roots,
    build_shared_value_edges,
)
from chronoloom.operators.joins import lookup_join
from chronoloom.operators.similarity import find_similar_pairs
from chronoloom.plans.phones.contacts import (
    CUSTOMER,
    MASTER,
    PARTY,
    get_customer_phones,
)
from chronoloom.plans.phones.rules import is_master_source, has_type
from chronoloom.scratch import materialize

# For shorter names, an edit distance of two does not reliably indicate a typo.
MIN_NAME_LENGTH = 10

# A phone shared by more customers than this is treated as a switchboard or placeholder, not a household number.
MAX_CUSTOMERS_PER_PHONE = 10


def find_similar_names(parties: DataFrame, day: date) -> DataFrame:
    """Return pairs of current master names within two edits, ignoring case and spaces, with each name's party count."""
    names = materialize(
        parties.where(is_valid_on(day) & is_master_source())
        .groupBy(compact_name("counterparty_name").alias("text"))
        .agg(F.count_distinct(PARTY).alias("parties"))
        .where(F.length("text") >= MIN_NAME_LENGTH)
    )
    pairs = find_similar_pairs(names).toDF("name_a", "name_b", "distance")
    for side in "ab":
        pairs = lookup_join(
            pairs,
            names.toDF(f"name_{side}", f"parties_{side}"),
            [f"name_{side}"],
            "inner",
        )
    return pairs


def resolve_surviving_keys(bridge: DataFrame, day: date) -> DataFrame:
    """Resolve each key to its surviving master by following current links, using the latest if a key has several."""
    latest_master = F.min(F.struct(-F.unix_date(EFFECTIVE_FROM), MASTER))[MASTER]
    links = bridge.where(is_valid_on(day) & (F.col(PARTY) != F.col(MASTER)))
    return find_roots(
        links.groupBy(F.col(PARTY).alias("node")).agg(latest_master.alias("parent"))
    ).select(
        F.col("node").alias(PARTY),
        F.col("parent").alias("parent_rk"),
        F.col("root").alias("final_rk"),
        F.col("hops").cast("int"),
        F.col("root").isNull().alias("in_cycle"),
    )


def cluster_households(contacts: DataFrame, bridge: DataFrame, day: date) -> DataFrame:
    """Cluster customers that are connected, directly or transitively, by current personal phone numbers."""
    personal_contacts = contacts.where(is_valid_on(day) & ~has_type("MobileWorkNumber"))
    customer_phones = materialize(
        get_customer_phones(personal_contacts, bridge, day)
        .select(F.col(CUSTOMER).alias("node"), "phone_num")
        .distinct()
    )
    edges = build_shared_value_edges(
        customer_phones.where(F.col("phone_num").rlike("[0-9]")), ["phone_num"]
    )
    households = connected_components(
        customer_phones.select("node").distinct(),
        edges.where(F.col("n_rows") <= MAX_CUSTOMERS_PER_PHONE),
    )
    return households.toDF(CUSTOMER, "household_rk", "household_size")
