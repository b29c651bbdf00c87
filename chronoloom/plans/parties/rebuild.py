"""Rebuild the bridge table by running entity resolution on the party records."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronoloom.functions.logic import holds
from chronoloom.functions.times import OPEN_END_DATE
from chronoloom.functions.validity import EFFECTIVE_TO, EFFECTIVE_FROM, is_valid_on
from chronoloom.operators.aggregates import max_row_per_key
from chronoloom.operators.graph import connected_components
from chronoloom.operators.joins import (
    flag_matching_keys,
    lookup_join,
    bloom_semi_join,
    union_all,
    semi_join,
    anti_join,
)
from chronoloom.plans.parties.clues import (
    MATCH_KEY_COLUMNS,
    STRONG_MATCH_KEYS,
    given_names_conflict,
    build_name_variants,
    build_match_keys,
    build_match_edges,
)
from chronoloom.plans.phones.contacts import (
    CUSTOMER,
    MASTER,
    PARTY,
    PartyData,
    get_current_links,
)
from chronoloom.plans.phones.rules import MASTER_SOURCE, is_master_source
from chronoloom.scratch import materialize, scratch_scope
from chronoloom.sources.tables import publish

# Match keys too weak to merge two masters, but sufficient to assign a local party if they identify one known person.
WEAK_MATCH_KEYS = [
    *("name", "initials", "initials_contact", "initials_opened"),
    *("given_names_contact", "given_names_opened"),
]


def cluster_persons(data: PartyData, day: date) -> DataFrame:
    """Assign each party key to a `person` cluster, with `is_master` and `is_current_master` flags.

    Parties that share a strong match key are one person. A strong match overrides the bridge, but the absence of one
    does not: merged masters stay merged, and local parties with no strong match to a master keep their linked master.
    Unlinked local parties are assigned by weak match keys, unless the given names conflict. Keys shared by several
    persons assign a local party only if their combined weight favours one person over all others.
    """
    nodes = materialize(
        data.parties.groupBy(F.col(PARTY).alias("node")).agg(
            F.bool_or(is_master_source()).alias("is_master"),
            F.bool_or(is_master_source() & holds(is_valid_on(day))).alias(
                "is_current_master"
            ),
        )
    )
    links = get_current_links(data.bridge, day)
    masters = nodes.where("is_master").select(
        F.col("node").alias(PARTY), F.col("node").alias(CUSTOMER)
    )
    merge_edges = semi_join(
        semi_join(links, masters, [PARTY]), masters, [CUSTOMER]
    ).toDF("a", "b")
    match_keys = build_match_keys(
        build_name_variants(data.parties),
        data.contacts,
        STRONG_MATCH_KEYS + WEAK_MATCH_KEYS,
    )
    edges = union_all([merge_edges, build_match_edges(match_keys)])
    components = materialize(
        connected_components(nodes, edges)
        .withColumnRenamed("node", PARTY)
        .drop("component_size")
    )
    weak_keys = match_keys.where(F.col("clue").isin(WEAK_MATCH_KEYS)).select(
        PARTY, *MATCH_KEY_COLUMNS, "spelled"
    )
    with_targets = lookup_join(
        components,
        _match_orphan_components(components, links, weak_keys),
        ["component"],
    )
    return with_targets.withColumn("person", F.coalesce("host", "component")).drop(
        "host", "component"
    )


def assign_master_keys(persons: DataFrame, bridge: DataFrame, day: date) -> DataFrame:
    """Assign each party its person's master key, chosen to minimize link changes.

    Current masters take priority, followed by any other master. Ties are broken by preferring a key that has not
    been merged into another, then the key with the most linked parties, then the smallest key.
    """
    links = get_current_links(bridge, day).where(F.col(PARTY) != F.col(CUSTOMER))
    link_counts = links.groupBy(F.col(CUSTOMER).alias(PARTY)).agg(
        F.count("*").alias("followers")
    )
    members = flag_matching_keys(
        lookup_join(persons, link_counts, [PARTY]), links, [PARTY], "is_merged"
    )
    members = materialize(members.fillna(0, ["followers"]))
    sort_key = F.struct(
        ~F.col("is_current_master"),
        ~F.col("is_master"),
        "is_merged",
        -F.col("followers"),
        PARTY,
    )
    master_keys = members.groupBy("person").agg(F.min(sort_key)[PARTY].alias(MASTER))
    return lookup_join(members, master_keys, ["person"], "inner").select(PARTY, MASTER)


def version_links(bridge: DataFrame, assignments: DataFrame, day: date) -> DataFrame:
    """Apply `assignments` to the bridge as an SCD Type 2 update effective on `day`, labelling each row's `change`.

    Conflicting current rows are 'closed' on that day, missing links are 'opened', and all other rows are 'kept'.
    Future-dated rows are left unchanged.
    """
    assigned_master = F.col("assigned_rk")
    is_outdated = (
        is_valid_on(day)
        & assigned_master.isNotNull()
        & ~assigned_master.eqNullSafe(F.col(MASTER))
    )
    existing_rows = lookup_join(
        bridge, assignments.withColumnRenamed(MASTER, "assigned_rk"), [PARTY]
    ).withColumns(
        {
            EFFECTIVE_TO: F.when(is_outdated, day).otherwise(F.col(EFFECTIVE_TO)),
            "change": F.when(is_outdated, "closed").otherwise("kept"),
        }
    )
    missing_links = anti_join(
        assignments.where(F.col(PARTY) != F.col(MASTER)),
        bridge.where(is_valid_on(day)),
        [PARTY, MASTER],
    )
    new_rows = missing_links.withColumns(
        {
            EFFECTIVE_FROM: F.lit(day),
            EFFECTIVE_TO: F.lit(OPEN_END_DATE),
            "src_cd": F.lit(MASTER_SOURCE),
            "change": F.lit("opened"),
        }
    )
    return union_all([existing_rows.drop("assigned_rk"), new_rows])


def rebuild_bridge(data: PartyData, target_path: str, day: date) -> DataFrame:
    """Write the rebuilt bridge to `target_path` and return it. Idempotent: rebuilding from the result changes nothing."""
    with scratch_scope(data.bridge.sparkSession):
        assignments = materialize(
            assign_master_keys(cluster_persons(data, day), data.bridge, day)
        )
        return publish(version_links(data.bridge, assignments, day), target_path)


def _match_orphan_components(
    components: DataFrame, links: DataFrame, weak_keys: DataFrame
) -> DataFrame:
    """Match each orphan component (one without a master) to a target component that has a master (`host`).

    Targets are ranked by number of existing links, then by weak match keys unique to the target, then by all weak
    match keys, each weighted by the inverse of the number of targets that have it.
    """
    members = materialize(
        flag_matching_keys(
            components, components.where("is_master"), ["component"], "has_master"
        )
    )
    orphans = members.where(~F.col("has_master")).select(PARTY, "component")
    targets = members.where("has_master").select(
        PARTY, "is_master", F.col("component").alias("host")
    )

    target_masters = targets.where("is_master").withColumnRenamed(PARTY, CUSTOMER)
    link_votes = lookup_join(
        lookup_join(orphans, links, [PARTY], "inner"),
        target_masters,
        [CUSTOMER],
        "inner",
    )
    link_votes = link_votes.groupBy("component", "host").agg(
        F.count("*").alias("links")
    )
    # Only keys that occur in an orphan component can produce a match, so filter out the rest before the shuffle.
    orphan_keys = materialize(
        lookup_join(
            bloom_semi_join(weak_keys, orphans, [PARTY]), orphans, [PARTY], "inner"
        ).distinct()
    )
    target_keys = lookup_join(
        bloom_semi_join(weak_keys, orphan_keys, MATCH_KEY_COLUMNS),
        targets,
        [PARTY],
        "inner",
    ).groupBy(*MATCH_KEY_COLUMNS, "host")
    target_keys = materialize(
        target_keys.agg(F.collect_set("spelled").alias("spellings"))
    )
    key_frequencies = target_keys.groupBy(*MATCH_KEY_COLUMNS).agg(
        F.count("*").alias("bearers")
    )
    orphan_keys = materialize(
        lookup_join(orphan_keys, key_frequencies, MATCH_KEY_COLUMNS, "inner")
    )

    # Targets with a link or a unique key always outrank the rest, so only they are scored when an orphan has any.
    unique_key_votes = _compute_vote_weights(
        lookup_join(
            orphan_keys.where("bearers = 1"), target_keys, MATCH_KEY_COLUMNS, "inner"
        ),
        "component",
    )
    pair_cols = ["component", "host"]
    shortlist = union_all([link_votes, unique_key_votes]).groupBy(*pair_cols)
    shortlist = materialize(
        shortlist.agg(F.max("links").alias("links"), F.max("weight").alias("own_hints"))
    )
    key_matches = lookup_join(
        lookup_join(shortlist, orphan_keys, ["component"], "inner"),
        target_keys,
        [*MATCH_KEY_COLUMNS, "host"],
        "inner",
    )
    votes = lookup_join(
        shortlist, _compute_vote_weights(key_matches, "component"), pair_cols
    )
    best_matches = max_row_per_key(
        votes, ["component"], ["links", "own_hints", "weight"]
    ).select(*pair_cols)
    return union_all(
        [
            best_matches,
            _select_unambiguous_matches(
                anti_join(orphan_keys, shortlist, ["component"]), target_keys
            ),
        ]
    )


def _compute_vote_weights(key_matches: DataFrame, group_col: str) -> DataFrame:
    """Sum the inverse-frequency `weight` of matches per `group_col` and target, skipping conflicting given names."""
    is_compatible = (F.size("spellings") == 0) | F.exists(
        "spellings", lambda spelling: ~given_names_conflict("spelled", spelling)
    )
    # Use decimals so that sums do not depend on row order and ties are detected exactly.
    weight = (1 / F.col("bearers")).cast("decimal(18, 15)")
    return (
        key_matches.where(is_compatible)
        .groupBy(group_col, "host")
        .agg(F.sum(weight).alias("weight"))
    )


def _select_unambiguous_matches(
    orphan_keys: DataFrame, target_keys: DataFrame
) -> DataFrame:
    """Return each component's highest-weight target, excluding ties. Identical sets of match keys are scored only once."""
    sorted_keys = F.sort_array(
        F.collect_list(F.struct(*MATCH_KEY_COLUMNS, "spelled", "bearers"))
    ).alias("hints")
    key_sets = materialize(
        orphan_keys.groupBy("component")
        .agg(sorted_keys)
        .withColumn("ballot", F.xxhash64("hints"))
    )
    distinct_key_sets = (
        key_sets.drop("component").distinct().select("ballot", F.inline("hints"))
    )
    votes = _compute_vote_weights(
        lookup_join(distinct_key_sets, target_keys, MATCH_KEY_COLUMNS, "inner"),
        "ballot",
    )
    targets_per_weight = votes.groupBy("ballot", "weight").agg(
        F.min("host").alias("host"), F.count("*").alias("hosts")
    )
    best_targets = max_row_per_key(targets_per_weight, ["ballot"], ["weight"]).where(
        "hosts = 1"
    )
    return lookup_join(key_sets, best_targets, ["ballot"], "inner").select(
        "component", "host"
    )
