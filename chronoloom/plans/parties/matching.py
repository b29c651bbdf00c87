"""Match local parties to masters, with confidence scores learned from the existing bridge links."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronoloom.functions.validity import EFFECTIVE_FROM
from chronoloom.operators.aggregates import max_row_per_key
from chronoloom.operators.classifier import Classifier
from chronoloom.operators.graph import find_component_leaders
from chronoloom.operators.joins import (
    flag_matching_keys,
    lookup_join,
    bloom_semi_join,
    split_by_bloom_filter,
    union_all,
    semi_join,
    anti_join,
)
from chronoloom.plans.parties.clues import (
    MATCH_KEY_COLUMNS,
    MATCH_KEYS,
    build_name_variants,
    build_match_keys,
    build_match_edges,
)
from chronoloom.plans.phones.contacts import MASTER, PARTY, PartyData
from chronoloom.plans.phones.rules import is_local_source, is_master_source
from chronoloom.scratch import materialize

MIN_CONFIDENCE = 0.5

# Match keys shared by more persons than this are joined by equivalence class. Affects performance only, not results.
CROWD_BEARERS = 16

# A match key is hot (skewed) if it appears at least twice in a sample at this rate. Also affects performance only.
CLUE_SAMPLE_RATE = 0.0002

_TASK_CLUES = 500_000
_BEARER = ["person", "first_key", "last_key"]


def generate_candidates(
    local_match_keys: DataFrame, master_match_keys: DataFrame, links: DataFrame
) -> DataFrame:
    """Pair each local party with every person sharing a match key, with the best-matching party key as `MASTER`.

    Each match key type has a column with the frequency (number of persons) of the rarest key of that type the pair
    shares. `lead` is the number of key types that uniquely identify the candidate, minus the total of that number over
    the local party's other candidates.

    Persons who share only high-frequency keys with a local party, and are not paired with it in `links`, are
    aggregated: all those with identical features become one row with null `person` and `MASTER`. `persons` is the
    number of candidates a row represents.
    """
    probe_keys = _add_match_key_frequencies(local_match_keys, master_match_keys)
    # A key unique to one person already carries that person, so only the other keys need a join to the index.
    unique_key_matches = probe_keys.where("bearers = 1")
    probe_keys = probe_keys.where("bearers > 1").drop(*_BEARER)
    key_index = materialize(
        _held(bloom_semi_join(master_match_keys, probe_keys, MATCH_KEY_COLUMNS))
    )
    is_frequent = F.col("bearers") > CROWD_BEARERS
    rare_key_matches = lookup_join(
        probe_keys.where(~is_frequent), key_index, MATCH_KEY_COLUMNS, "inner"
    )
    # Include the masters' own pairs so that a local party that is also a master is not counted in its aggregated rows.
    pairs = union_all(
        df.select(PARTY, "person")
        for df in (unique_key_matches, rare_key_matches, links, master_match_keys)
    )
    pairs = materialize(pairs.distinct())
    shared_key_matches = lookup_join(
        lookup_join(pairs, probe_keys, [PARTY], "inner"),
        key_index,
        [*MATCH_KEY_COLUMNS, "person"],
        "inner",
    )
    explicit_candidates = _aggregate_match_features(
        union_all([unique_key_matches, shared_key_matches])
    )
    return _add_support_margin(
        union_all(
            [
                explicit_candidates,
                _count_unlisted_candidates(
                    probe_keys.where(is_frequent), key_index, pairs
                ),
            ]
        )
    )


def predict_master_links(data: PartyData, train_before: date) -> DataFrame:
    """Train on bridge rows that start before `train_before`, and propose a master for each local party without one.

    Duplicate masters are first resolved to one person so that they do not compete. The score is the confidence in
    that person rather than in a particular master key.
    """
    known_links = data.bridge.where(F.col(EFFECTIVE_FROM) < train_before)
    local_parties = data.parties.where(is_local_source()).select(PARTY).distinct()
    name_variants = build_name_variants(data.parties)

    def build_source_match_keys(source_filter: Column) -> DataFrame:
        return build_match_keys(
            materialize(
                semi_join(name_variants, data.parties.where(source_filter), [PARTY])
            ),
            data.contacts,
        )

    master_match_keys = build_source_match_keys(is_master_source())
    duplicate_masters = materialize(
        find_component_leaders(build_match_edges(master_match_keys))
    )

    def add_person_id(df: DataFrame, key_col: str) -> DataFrame:
        person_mapping = duplicate_masters.toDF(key_col, "person")
        unmatched, maybe_matched = split_by_bloom_filter(df, person_mapping, [key_col])
        return union_all(
            [unmatched, lookup_join(maybe_matched, person_mapping, [key_col])]
        ).withColumn("person", F.coalesce("person", key_col))

    local_match_keys = build_source_match_keys(is_local_source())
    person_match_keys = add_person_id(master_match_keys, PARTY)
    links = add_person_id(known_links.dropna(subset=[MASTER]), MASTER)
    candidates = generate_candidates(local_match_keys, person_match_keys, links)
    train_df = flag_matching_keys(
        semi_join(candidates, links, [PARTY]), links, [PARTY, "person"], "is_linked"
    )
    features = {
        **{key_type: F.ceil(F.log(4.0, key_type)) for key_type in MATCH_KEYS},
        "lead": F.signum("lead"),
    }
    classifier = Classifier.fit(train_df, features, "is_linked", copies="persons")

    def select_best_matches(df: DataFrame) -> DataFrame:
        scored = classifier.score(df, "score").select(PARTY, MASTER, "score", "lead")
        confident = scored.where(F.col("score") >= MIN_CONFIDENCE)
        return max_row_per_key(
            confident, [PARTY], ["score", "lead", F.isnull(MASTER)]
        ).drop("lead")

    best_matches = materialize(
        select_best_matches(anti_join(candidates, known_links, [PARTY]))
    )
    # If an aggregated row wins or ties, fall back to scoring that party's candidates individually.
    unresolved = best_matches.where(F.isnull(MASTER))
    if not unresolved.isEmpty():
        unresolved_keys = materialize(
            semi_join(
                bloom_semi_join(local_match_keys, unresolved, [PARTY]),
                unresolved,
                [PARTY],
            )
        )
        candidate_keys = materialize(
            bloom_semi_join(
                person_match_keys.select(PARTY, *MATCH_KEY_COLUMNS, "person"),
                unresolved_keys,
                MATCH_KEY_COLUMNS,
            )
        )
        probe_keys = _add_match_key_frequencies(unresolved_keys, candidate_keys).drop(
            *_BEARER
        )
        key_index = _held(candidate_keys)
        explicit_candidates = _add_support_margin(
            _aggregate_match_features(
                lookup_join(probe_keys, key_index, MATCH_KEY_COLUMNS, "inner")
            )
        )
        best_matches = union_all(
            [
                best_matches.dropna(subset=[MASTER]),
                select_best_matches(explicit_candidates),
            ]
        )
    return lookup_join(
        anti_join(local_parties, known_links, [PARTY]),
        best_matches.withColumnRenamed(MASTER, "proposed_rk"),
        [PARTY],
    )


def _held(master_match_keys: DataFrame) -> DataFrame:
    """Build an index with one row per match key and person, holding the min and max party key with that match key."""
    return master_match_keys.groupBy(*MATCH_KEY_COLUMNS, "person").agg(
        F.min(PARTY).alias("first_key"), F.max(PARTY).alias("last_key")
    )


def _add_match_key_frequencies(
    local_match_keys: DataFrame, master_match_keys: DataFrame
) -> DataFrame:
    """Join each local match key to the number of persons that have it (`bearers`).

    A key unique to one person also gets that person and their party keys. Both sides are shuffled once, by match key.
    Hot keys would skew those partitions, so they are split off and aggregated in stages instead.
    """

    def count_persons_per_key(match_keys: DataFrame) -> DataFrame:
        unique_person_cols = (
            F.when(F.count("*") == 1, F.min(col_name)).alias(col_name)
            for col_name in _BEARER
        )
        return (
            _held(match_keys)
            .groupBy(*MATCH_KEY_COLUMNS)
            .agg(F.count("*").alias("bearers"), *unique_person_cols)
        )

    local_df, master_df = local_match_keys.select(
        PARTY, *MATCH_KEY_COLUMNS
    ), master_match_keys.select(PARTY, *MATCH_KEY_COLUMNS, "person")
    sample = (
        union_all([local_df, master_df])
        .select(MATCH_KEY_COLUMNS)
        .sample(CLUE_SAMPLE_RATE, seed=1)
    )
    sample_counts = materialize(sample.groupBy(MATCH_KEY_COLUMNS).count())
    sample_size, max_count = (
        value or 0
        for value in sample_counts.agg(F.sum("count"), F.max("count")).first()
    )
    joined_dfs = []
    if max_count > 1:
        hot_keys = sample_counts.where("count > 1")
        (local_df, hot_local_df), (master_df, hot_master_df) = (
            split_by_bloom_filter(df, hot_keys, MATCH_KEY_COLUMNS)
            for df in (local_df, master_df)
        )
        joined_dfs.append(
            lookup_join(
                hot_local_df.distinct(),
                count_persons_per_key(hot_master_df),
                MATCH_KEY_COLUMNS,
                "inner",
            )
        )
    num_partitions = max(
        sample_counts.sparkSession.sparkContext.defaultParallelism,
        round(sample_size / CLUE_SAMPLE_RATE / _TASK_CLUES),
    )
    joined_dfs.append(
        local_df.repartition(num_partitions, *MATCH_KEY_COLUMNS)
        .distinct()
        .join(
            count_persons_per_key(
                master_df.repartition(num_partitions, *MATCH_KEY_COLUMNS)
            ),
            MATCH_KEY_COLUMNS,
        )
    )
    return materialize(union_all(joined_dfs))


def _min_frequency_columns() -> list[Column]:
    return [
        F.min(F.when(F.col("clue") == key_type, F.col("bearers"))).alias(key_type)
        for key_type in MATCH_KEYS
    ]


def _aggregate_match_features(key_matches: DataFrame) -> DataFrame:
    """Aggregate one row per shared match key into one row per local party and person, excluding self-matches."""
    other_party_key = F.coalesce(
        F.nullif("first_key", PARTY), F.nullif("last_key", PARTY)
    )
    return (
        key_matches.withColumn(MASTER, other_party_key)
        .dropna(subset=[MASTER])
        .groupBy(PARTY, "person", MASTER)
        .agg(
            F.count_if(F.col("first_key") == F.col("last_key")).alias("own_clues"),
            *_min_frequency_columns(),
        )
        .groupBy(PARTY, "person")
        .agg(
            F.max(F.struct("own_clues", MASTER))[MASTER].alias(MASTER),
            *(F.min(key_type).alias(key_type) for key_type in MATCH_KEYS),
        )
        .withColumn("persons", F.lit(1))
    )


def _count_unlisted_candidates(
    probe_keys: DataFrame, key_index: DataFrame, explicit_pairs: DataFrame
) -> DataFrame:
    """Count the `persons` matching `probe_keys` but not in `explicit_pairs`, per local party and feature vector.

    On each side, members with the same set of these match keys form an equivalence class, and only classes are joined.
    """

    def assign_classes(
        match_keys: DataFrame, member_col: str, class_col: str
    ) -> DataFrame:
        key_sets = match_keys.groupBy(member_col).agg(
            F.sort_array(F.collect_set(F.struct(*MATCH_KEY_COLUMNS, "bearers"))).alias(
                "clues"
            )
        )
        return materialize(key_sets.withColumn(class_col, F.xxhash64("clues")))

    local_classes = assign_classes(probe_keys, PARTY, "local_class")
    person_classes = assign_classes(
        lookup_join(
            key_index, probe_keys.drop(PARTY).distinct(), MATCH_KEY_COLUMNS, "inner"
        ),
        "person",
        "person_class",
    )
    local_class_keys = (
        local_classes.drop(PARTY)
        .distinct()
        .select("local_class", F.inline("clues"))
        .drop("bearers")
    )
    person_class_keys = (
        person_classes.groupBy("person_class", "clues")
        .count()
        .select("person_class", "count", F.inline("clues"))
    )
    class_cols = ["local_class", "person_class"]
    class_pairs = materialize(
        lookup_join(local_class_keys, person_class_keys, MATCH_KEY_COLUMNS, "inner")
        .groupBy(*class_cols, "count")
        .agg(*_min_frequency_columns())
    )
    class_counts = class_pairs.groupBy("local_class", *MATCH_KEYS).agg(
        F.sum("count").alias("persons")
    )
    total_counts = lookup_join(
        local_classes.drop("clues"), class_counts, ["local_class"], "inner"
    )
    explicit_pairs = lookup_join(
        lookup_join(explicit_pairs, local_classes.drop("clues"), [PARTY], "inner"),
        person_classes.drop("clues"),
        ["person"],
        "inner",
    )
    deductions = lookup_join(
        explicit_pairs, class_pairs, class_cols, "inner"
    ).withColumn("persons", F.lit(-1))
    remaining_counts = (
        union_all([total_counts, deductions])
        .groupBy(PARTY, *MATCH_KEYS)
        .agg(F.sum("persons").alias("persons"))
    )
    return remaining_counts.where("persons > 0")


def _add_support_margin(candidates: DataFrame) -> DataFrame:
    support = sum(F.col(key_type).eqNullSafe(1).cast("int") for key_type in MATCH_KEYS)
    candidates = materialize(candidates.withColumn("support", support))
    total_support = candidates.groupBy(PARTY).agg(F.sum("support").alias("all_support"))
    return lookup_join(candidates, total_support, [PARTY], "inner").withColumn(
        "lead", 2 * F.col("support") - F.col("all_support")
    )
