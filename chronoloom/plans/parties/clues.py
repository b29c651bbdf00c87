"""Match keys for party entity resolution.

A match key is a value that records of the same person tend to share: a name variant or a contact, alone or combined
with each other or with the date the person became a customer. Matching joins on these keys and never compares
records pairwise.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronoloom.functions import ColumnOrName
from chronoloom.functions.logic import all_of, holds
from chronoloom.functions.text import canonical_phone, is_placeholder, tokenize_name
from chronoloom.operators.aggregates import global_aggregate
from chronoloom.operators.joins import lookup_join, bloom_semi_join
from chronoloom.plans.phones.contacts import PARTY
from chronoloom.scratch import materialize

MATCH_KEY_COLUMNS = ["clue", "value"]

# Names are ordered surname, given name, patronymic. A typo, initials or a surname change leave one shorter variant intact.
_NAME_VARIANTS = ["name", "initials", "given_names"]

# Maps each match key type to the fields that must all be equal.
MATCH_KEYS = {
    **{field: [field] for field in [*_NAME_VARIANTS, "contact"]},
    **{f"{field}_opened": [field, "opened"] for field in [*_NAME_VARIANTS, "contact"]},
    **{f"{variant}_contact": [variant, "contact"] for variant in _NAME_VARIANTS},
}

# Match keys that different people rarely share. Relatives share contacts and namesakes share names, but not both.
STRONG_MATCH_KEYS = ["name_contact", "name_opened"]

# Ignore a strong match key if its name and its date or contact are so common that this many chance collisions are
# expected. The population size has a lower bound because small tables give unreliable frequency estimates.
MAX_EXPECTED_COLLISIONS = 0.02
MIN_POPULATION = 10_000

# Given names with a greater edit distance than this are treated as belonging to different people.
MAX_EDIT_DISTANCE = 2


def build_name_variants(parties: DataFrame) -> DataFrame:
    """Materialize each party's distinct opening dates and hashed name variants (null where a variant is unavailable).

    `spelled` holds the given names as text, and is null if any of them is abbreviated to an initial.
    """
    tokens = F.col("words")
    given_names = F.slice(tokens, 2, F.array_size(tokens))
    initials = F.transform(given_names, lambda token: F.left(token, F.lit(1)))
    is_spelled_out = F.forall(given_names, lambda token: F.length(token) > 1)
    return materialize(
        parties.select(
            PARTY, "counterparty_name", F.col("counterparty_open_date").alias("opened")
        )
        .distinct()
        .withColumn("words", tokenize_name("counterparty_name"))
        .select(
            PARTY,
            "opened",
            F.when(is_spelled_out, F.array_join(given_names, "")).alias("spelled"),
            F.when(
                F.array_size(tokens) > 0, F.xxhash64(F.array_join(tokens, ""))
            ).alias("name"),
            F.when(F.array_size(tokens) > 1, F.xxhash64(tokens[0], initials)).alias(
                "initials"
            ),
            F.when(F.array_size(tokens) > 2, F.xxhash64(given_names)).alias(
                "given_names"
            ),
        )
        .distinct()
    )


def build_match_keys(
    name_variants: DataFrame,
    contacts: DataFrame,
    key_types: Sequence[str] = tuple(MATCH_KEYS),
) -> DataFrame:
    """Return each party's match keys as a type (`clue`) and a hashed `value`, possibly with duplicates.

    `name_variants` comes from `build_name_variants`. Each contact is combined with every name its party has had. Rows
    also carry the source record's `name` and `spelled`, and the hash of the key's last field as `detail`. One row is
    materialized per contact and name, not per match key, so if `name_variants` is materialized too, the result can be
    read again without a shuffle.
    """
    normalized_contacts = contacts.select(
        PARTY, _normalize_contact().alias("contact")
    ).distinct()
    with_contacts = materialize(
        lookup_join(normalized_contacts, name_variants, [PARTY], "inner")
    )
    name_keys = _explode_match_keys(
        name_variants,
        [key_type for key_type in key_types if "contact" not in MATCH_KEYS[key_type]],
    )
    return name_keys.unionByName(
        _explode_match_keys(
            with_contacts,
            [key_type for key_type in key_types if "contact" in MATCH_KEYS[key_type]],
        )
    )


def build_match_edges(match_keys: DataFrame) -> DataFrame:
    """Return edges (`a`, `b`) between parties that share a strong match key unlikely to be a chance collision.

    Abbreviated names are excluded, since one of them could transitively merge two different people.
    """
    strong_keys = match_keys.where(
        F.col("clue").isin(STRONG_MATCH_KEYS) & F.col("spelled").isNotNull()
    )
    strong_keys = materialize(
        strong_keys.select(PARTY, *MATCH_KEY_COLUMNS, "name", "detail").distinct()
    )
    shared_keys = strong_keys.groupBy(*MATCH_KEY_COLUMNS, "name", "detail").agg(
        F.min(PARTY).alias("b"), F.count("*").alias("sharers")
    )
    shared_keys = with_frequencies = materialize(shared_keys.where("sharers > 1"))
    for field in ("name", "detail"):
        grouped = bloom_semi_join(strong_keys, shared_keys, [field]).groupBy(field)
        with_frequencies = lookup_join(
            with_frequencies,
            grouped.agg(F.count_distinct(PARTY).alias(f"with_{field}")),
            [field],
            "inner",
        )
    population = F.greatest(
        global_aggregate(strong_keys, F.count_distinct(PARTY)), F.lit(MIN_POPULATION)
    )
    expected_collisions = (
        (F.col("with_name") - F.col("sharers"))
        / population
        * (F.col("with_detail") - F.col("sharers"))
    )
    reliable_keys = with_frequencies.where(
        expected_collisions < MAX_EXPECTED_COLLISIONS
    ).select(*MATCH_KEY_COLUMNS, "b")
    candidates = bloom_semi_join(strong_keys, shared_keys, MATCH_KEY_COLUMNS)
    return lookup_join(candidates, reliable_keys, MATCH_KEY_COLUMNS, "inner").select(
        F.col(PARTY).alias("a"), "b"
    )


def given_names_conflict(left_names: ColumnOrName, right_names: ColumnOrName) -> Column:
    """Check whether both given names are non-null (unabbreviated) and more than `MAX_EDIT_DISTANCE` edits apart."""
    return holds(F.levenshtein(left_names, right_names, MAX_EDIT_DISTANCE) < 0)


def _normalize_contact() -> Column:
    phone = canonical_phone("contact_desc")
    email = F.lower(F.trim("contact_desc"))
    return F.when(F.col("contact_desc").contains("@"), email).when(
        ~is_placeholder(phone), phone
    )


def _explode_match_keys(df: DataFrame, key_types: Sequence[str]) -> DataFrame:
    def build_key_struct(key_type: str) -> Column:
        is_complete = all_of(F.col(field).isNotNull() for field in MATCH_KEYS[key_type])
        value = F.when(is_complete, F.xxhash64(*MATCH_KEYS[key_type]))
        detail = F.xxhash64(MATCH_KEYS[key_type][-1])
        return F.struct(
            F.lit(key_type).alias("clue"), value.alias("value"), detail.alias("detail")
        )

    match_keys = df.select(
        PARTY, "name", "spelled", F.inline(F.array(*map(build_key_struct, key_types)))
    )
    return match_keys.where(F.col("value").isNotNull())
