"""Quality rules whose thresholds adapt to each language and source. Only built-in functions are used.

A fixed cut-off rejects German for its long words and a forum for its symbols. Here each measure is sketched per group,
and a document fails only if it lies far outside the quartiles of its own group. Quartiles withstand a minority of
junk, and no share of a group is rejected by construction: a clean group loses nothing.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronoloom.llm.expressions import (
    WORD_PATTERN,
    indices,
    let,
    extract_matches,
    text_or_empty,
    total,
)
from chronoloom.llm.rows import join_results, with_struct_fields, row_key
from chronoloom.llm.sketches import build_sketches, merge_sketches, estimate_quantiles
from chronoloom.operators.joins import lookup_join
from chronoloom.scratch import materialize

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOL_PATTERN = "[#*$%&|<>]"


class QualityRule(NamedTuple):
    """A `measure`, as SQL over the counts of `text_counts`, that may not be too high, nor if `two_sided` too low.

    A fence keeps at least `min_margin` from its quartile, since most documents of a group may have the same value.
    """

    name: str
    measure: str
    min_margin: float
    two_sided: bool = False


QUALITY_RULES = (
    QualityRule("word_length", "word_chars / n_words", 2.0, two_sided=True),
    QualityRule("symbols", "n_symbols / n_words", 0.1),
    QualityRule("duplicate_lines", "n_dup_lines / n_lines", 0.4),
    QualityRule("monotony", "1 - ln(n_distinct_words) / ln(n_words)", 0.12),
)


def apply_quality_rules(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    group_cols: Sequence[str] = ("lang", "source"),
    rules: Sequence[QualityRule] = QUALITY_RULES,
    *,
    fence_width: float = 3.0,
    min_group_docs: int = 50,
) -> DataFrame:
    """Add the columns of `text_counts`, `base_failed`, the names of the `failed_rules`, and `kept`.

    `base_failed` marks texts too short or too repetitive to be judged or to serve as a norm. All other texts are
    sketched, copies within a group once. A rule fails beyond `fence_width` interquartile ranges from the quartiles; a
    value on the fence passes. A group of fewer than `min_group_docs` such texts uses the merged sketch of the groups
    that differ from it only in the last of `group_cols`, and so on up to the whole corpus.

    Null and empty texts count zero and fail the base rule. A null language or source is a group like any other. Texts
    of any length are read whole, repeated rows get equal results, and an empty table gives an empty result.
    """
    key = row_key(id_col, text_col, *group_cols)
    group = F.array(*(F.col(name).cast("string") for name in group_cols)).cast(
        "array<string>"
    )
    texts = docs.select(key, group, F.xxhash64(text_col), text_col).toDF(
        "key", "group", "digest", "text"
    )
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    measured = materialize(
        with_struct_fields(texts, text_counts(F.col("text")))
        .drop("text")
        .withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | is_repetitive)
    )
    values = F.when(
        ~F.col("base_failed"),
        F.array(*(F.expr(rule.measure) for rule in rules)).cast("array<double>"),
    )
    norms = measured.select("group", "digest", values.alias("values")).distinct()
    sketches = build_sketches(
        norms.select("group", F.posexplode("values").alias("rule", "value")),
        ["group", "rule"],
        F.col("value"),
    )
    fences = materialize(
        _compute_outlier_bounds(
            materialize(sketches), rules, fence_width, min_group_docs
        )
    )

    def is_crossed(fence: Column) -> Column:
        value = F.get(values, fence.rule)
        return (value < fence.low) | (value > fence.high)

    judged = (
        lookup_join(measured.distinct(), fences, ["group"])
        .withColumn(
            "failed_rules",
            F.coalesce(F.filter("fences", is_crossed)["name"], F.array()),
        )
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
    )
    return join_results(docs, key, judged.drop("group", "digest", "fences"))


def text_counts(text: Column) -> Column:
    """A struct of counts, where words are split at ASCII white space.

    `n_words`, `n_distinct_words`; `word_chars`, the code points in words; `n_symbols`, the matches of `SYMBOL`;
    `n_lines` that have a word, and the `n_dup_lines` of them that equal an earlier one; and `n_repeat_words`, the
    words in any `REPEAT_WINDOW` consecutive words that the text has more than once.
    """
    text = text_or_empty(text)

    def count(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "n_distinct_words": F.size(F.array_distinct(words)),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    worded_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        extract_matches(text, WORD_PATTERN),
        lambda words: let(worded_lines, lambda lines: count(words, lines)),
    )


def _count_repeated_words(words: Column) -> Column:
    def repeated_starts(ordered: Column) -> Column:
        def has_twin(one: Column, place: Column) -> Column:
            return (one.window == F.get(ordered, place - 1).window) | (
                one.window == F.get(ordered, place + 1).window
            )

        return F.sort_array(F.filter(ordered, has_twin).start)

    def covered(starts: Column) -> Column:
        def newly_covered(start: Column, place: Column) -> Column:
            return F.least(start - F.get(starts, place - 1), F.lit(REPEAT_WINDOW))

        return total(F.transform(starts, newly_covered))

    def count(windows: Column) -> Column:
        placed = F.transform(
            windows,
            lambda window, start: F.struct(
                window.alias("window"), start.alias("start")
            ),
        )
        # Most texts repeat nothing, and are spared the sort.
        has_repeats = F.size(F.array_distinct(windows)) < F.size(windows)
        return F.when(
            has_repeats, let(let(F.sort_array(placed), repeated_starts), covered)
        ).otherwise(0)

    def hash_windows(hashes: Column) -> Column:
        starts = indices(F.size(hashes) - REPEAT_WINDOW + 1)
        return F.transform(
            starts, lambda start: F.xxhash64(F.slice(hashes, start + 1, REPEAT_WINDOW))
        )

    return let(
        let(F.transform(words, lambda word: F.xxhash64(word)), hash_windows), count
    )


def _compute_outlier_bounds(
    sketches: DataFrame,
    rules: Sequence[QualityRule],
    fence_width: float,
    min_group_docs: int,
) -> DataFrame:
    """Per group, the `low` and `high` fence of each rule, from the narrowest scope that has enough documents."""
    scopes = F.transform(
        indices(F.size("group") + 1), lambda depth: F.slice("group", 1, depth)
    )
    scoped = sketches.withColumn("scope", F.explode(scopes))
    quartiles = estimate_quantiles(
        merge_sketches(scoped, ["scope", "rule"]),
        ["scope", "rule"],
        {"q1": 0.25, "q3": 0.75},
    )
    reliable = quartiles.where((F.col("n") >= min_group_docs) | (F.size("scope") == 0))
    narrowest = (
        lookup_join(
            scoped.select("group", "scope", "rule").distinct(),
            reliable,
            ["scope", "rule"],
            "inner",
        )
        .groupBy("group", "rule")
        .agg(
            *(
                F.max_by(quartile, F.size("scope")).alias(quartile)
                for quartile in ("q1", "q3")
            )
        )
    )

    def setting(field: str, kind: str) -> Column:
        return F.get(
            F.array(*(F.lit(getattr(rule, field)) for rule in rules)).cast(
                f"array<{kind}>"
            ),
            "rule",
        )

    margin = F.greatest(
        fence_width * (F.col("q3") - F.col("q1")), setting("min_margin", "double")
    )
    fence = F.struct(
        "rule",
        setting("name", "string").alias("name"),
        F.when(setting("two_sided", "boolean"), F.col("q1") - margin).alias("low"),
        (F.col("q3") + margin).alias("high"),
    )
    return narrowest.groupBy("group").agg(
        F.sort_array(F.collect_list(fence)).alias("fences")
    )
