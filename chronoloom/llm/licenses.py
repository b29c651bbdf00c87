"""Detect license text by n-gram diagonal voting, using only built-in Spark functions.

Each word n-gram in a document is hashed and joined to an index of template n-gram positions. All hits from one
occurrence of a template share the same document-to-template offset, so they vote for the same diagonal. An inserted or
deleted word shifts later hits to a neighbouring diagonal, so nearby diagonals are merged and the merged span is
verified by word-level edit distance. Each diagonal carries only the slice of words aligned with the template, which
avoids shuffling the full text.
"""

import re
import string
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chronoloom.functions import nested_literal
from chronoloom.llm.expressions import indices, let, extract_matches, text_or_empty
from chronoloom.llm.license_templates import TEMPLATES, LicenseTemplate
from chronoloom.llm.rows import join_results, row_key

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
MAX_TEMPLATE_WORDS = 1_000_000

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Encode each distinct template word as one character so that `levenshtein` computes a word-level edit distance.
_FIRST_SYMBOL, _OTHER_WORD = 0x10000, "?"
_TEMPLATE_FIELDS = "template: int, label: string, min_similarity: double, reach: int, words: array<string>, symbols: array<string>"


def scan_licenses(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    *,
    gram_words: int = 3,
    max_shift: int = 8,
) -> DataFrame:
    """Add `n_words`, the template `matches`, their distinct sorted `labels`, and the highest similarity as `score`.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Each match contains
    `first_word` and `last_word` (zero-based), the `template` index, its `label` and the `similarity`, defined as
    1 - word edit distance / length of the longer sequence. Diagonals up to `max_shift` words apart are merged, and
    the most similar word range on or near them becomes the match. All exact matches are returned, even if they
    overlap. A fuzzy match is dropped if a higher-scoring match covers more than half of it; ties are all kept.

    Null and empty texts have no words, no matches and a score of 0. Long texts are not truncated. Duplicate rows get
    identical results, ids may be null or non-unique, and empty input produces empty output.
    """
    text = text_or_empty(text_col)
    key = row_key(id_col, text_col)
    ngrams_df, templates_df = _build_template_index(
        docs.sparkSession, templates, gram_words, max_shift
    )
    words = extract_matches(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase), WORD_PATTERN
    )
    diagonal = F.col("place") - F.col("template_place")
    start = F.greatest(diagonal - F.col("reach"), F.lit(0))
    word_slice = F.slice(
        "words", start + 1, diagonal + F.col("size") + F.col("reach") - start
    )
    # All hits on a diagonal share the same word slice, so only the first of a run of consecutive hits stores it.
    follows_hit = F.get("words", F.col("place") - 1) == F.col("word_before")
    hits_df = (
        _explode_ngrams(docs.select(key, words).toDF("key", "words"), gram_words)
        .join(F.broadcast(ngrams_df), "gram")
        .select(
            *(
                "key",
                "template",
                "place",
                diagonal.alias("diagonal"),
                start.alias("start"),
            ),
            F.when(follows_hit, None).otherwise(word_slice).alias("stretch"),
        )
        .distinct()
        .repartition("key")
    )
    spans_df = _merge_diagonals(_count_diagonal_hits(hits_df, templates_df, gram_words))
    match = F.struct("first_word", "last_word", "template", "label", "similarity")
    verified_df = (
        _verify_spans(spans_df, templates_df, gram_words)
        .groupBy("key")
        .agg(F.sort_array(F.collect_set(match)).alias("all"))
    )

    def build_output_columns(result: Column) -> dict[str, Column]:
        matches = F.coalesce(result.matches, F.array())
        return {
            "matches": matches,
            "labels": F.sort_array(F.array_distinct(matches.label)),
            "score": F.coalesce(F.array_max(matches.similarity), F.lit(0.0)),
        }

    counted_df = docs.withColumn(
        "n_words", F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")
    )
    return join_results(
        counted_df,
        key,
        verified_df.select("key", _select_best_matches(F.col("all")).alias("matches")),
        build_output_columns,
    )


def _build_template_index(
    spark: SparkSession,
    templates: Sequence[LicenseTemplate],
    gram_words: int,
    max_shift: int,
) -> tuple[DataFrame, DataFrame]:
    """Return the n-gram index and the template table. `MAX_TEMPLATE_WORDS` keeps both small enough to broadcast."""
    template_words = [
        re.findall(WORD_PATTERN, template.wording.translate(_ASCII_LOWERCASE_TABLE))
        for template in templates
    ]
    if not 1 <= gram_words <= min(map(len, template_words), default=0):
        raise ValueError("there must be templates, and none may be shorter than a gram")
    if sum(map(len, template_words)) > MAX_TEMPLATE_WORDS:
        raise ValueError(f"the templates have more than {MAX_TEMPLATE_WORDS} words")
    rows = []
    for template_id, (template, words) in enumerate(zip(templates, template_words)):
        symbol_by_word = {word: chr(_FIRST_SYMBOL + i) for i, word in enumerate(words)}
        rows.append(
            {
                "template": template_id,
                "label": template.label,
                "min_similarity": float(template.min_similarity),
                "reach": max_shift if template.min_similarity < 1 else 0,
                "words": words,
                "symbols": [symbol_by_word[word] for word in words],
            }
        )
    templates_literal = nested_literal(rows, f"array<struct<{_TEMPLATE_FIELDS}>>")
    templates_df = spark.range(1, numPartitions=1).select(F.inline(templates_literal))
    ngrams_df = _explode_ngrams(templates_df, gram_words).select(
        *(
            "gram",
            "template",
            "reach",
            F.size("words").alias("size"),
            F.col("place").alias("template_place"),
        ),
        F.get("words", F.col("place") - 1).alias("word_before"),
    )
    return ngrams_df, templates_df


def _explode_ngrams(df: DataFrame, gram_words: int) -> DataFrame:
    """Explode `words` into one row per complete n-gram, with its start index as `place` and its hash as `gram`."""
    ngram_hash = F.xxhash64(
        *(F.get("words", F.col("place") + offset) for offset in range(gram_words))
    )
    exploded_df = df.select("*", F.posexplode_outer("words").alias("place", "word"))
    return exploded_df.where(F.col("place") + gram_words <= F.size("words")).withColumn(
        "gram", ngram_hash
    )


def _count_diagonal_hits(
    hits_df: DataFrame, templates_df: DataFrame, gram_words: int
) -> DataFrame:
    """Aggregate `hits` and `stretch` per diagonal. `is_whole` marks diagonals where every template n-gram matched."""
    aggregations = F.collect_list("place").alias("hits"), F.first(
        "stretch", ignorenulls=True
    ).alias("stretch")
    diagonals_df = hits_df.groupBy("key", "template", "diagonal", "start").agg(
        *aggregations
    )
    ngram_counts_df = templates_df.select(
        "template", "reach", (F.size("words") - gram_words + 1).alias("n_grams")
    )
    flagged_df = diagonals_df.join(F.broadcast(ngram_counts_df), "template").withColumn(
        "is_whole", F.size("hits") == F.col("n_grams")
    )
    return flagged_df.where("is_whole OR reach > 0")


def _merge_diagonals(diagonals_df: DataFrame) -> DataFrame:
    """Group diagonals into spans with sorted `parts`: either one full match or a chain of nearby partial matches."""
    partition_cols = ["key", "template", "is_whole"]
    diagonal_window = Window.partitionBy(*partition_cols).orderBy("diagonal")
    continues_span = ~F.col("is_whole") & (
        F.col("diagonal") - F.lag("diagonal").over(diagonal_window) <= F.col("reach")
    )
    return (
        diagonals_df.withColumn("opens", F.when(continues_span, 0).otherwise(1))
        .withColumn("span", F.sum("opens").over(diagonal_window))
        .groupBy(*partition_cols, "span")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("diagonal", "start", "stretch"))
            ).alias("parts"),
            F.min("start").alias("start"),
            F.min("diagonal").alias("first_diagonal"),
            F.max("diagonal").alias("last_diagonal"),
            F.min(F.array_min("hits")).alias("first_hit"),
            F.max(F.array_max("hits")).alias("last_hit"),
        )
    )


def _verify_spans(
    spans_df: DataFrame, templates_df: DataFrame, gram_words: int
) -> DataFrame:
    """Keep each span's most similar word range if it meets `min_similarity`. Ties go to the shortest range."""
    template_size = F.size("words")
    start = F.col("start")
    threshold = F.col("min_similarity")
    slack = F.when(F.col("is_whole"), 0).otherwise(F.col("reach"))
    min_diagonal = F.col("first_diagonal") - slack
    max_diagonal = F.col("last_diagonal") + slack
    # A range outside these length bounds, or with fewer than `min_length` template words, cannot reach the threshold.
    min_length = F.greatest(F.floor(template_size * threshold), F.lit(1))
    max_length = F.ceil(F.try_divide(template_size, threshold))

    def encode_word(word: Column) -> Column:
        return F.coalesce(
            F.get("symbols", F.array_position("words", word).cast("int") - 1),
            F.lit(_OTHER_WORD),
        )

    def trim_overlap(part: Column, index: Column) -> Column:
        return F.slice(
            part.stretch,
            1,
            F.coalesce(
                F.get("parts", index + 1).start - part.start, F.size(part.stretch)
            ),
        )

    def max_over_range(
        low: Column, high: Column, score_fn: Callable[[Column], Column]
    ) -> Column:
        return F.array_max(
            F.transform(
                indices(high - low + 1),
                lambda offset: score_fn((low + offset).cast("int")),
            )
        )

    def find_best_range(symbols: Column) -> Column:
        def score_range(first: Column, end: Column) -> Column:
            candidate = F.slice(symbols, first - start + 1, end - first)
            longer_length = F.greatest(end - first, template_size)
            edit_distance = F.levenshtein(
                F.array_join(candidate, ""), F.array_join("symbols", "")
            )
            return F.struct(
                ((longer_length - edit_distance) / longer_length).alias("similarity"),
                (first - end).alias("brevity"),
                first.cast("long").alias("first_word"),
                (end - 1).cast("long").alias("last_word"),
            )

        def find_best_from(first: Column) -> Column:
            min_end = F.greatest(
                F.least(min_diagonal + template_size, F.col("last_hit") + gram_words),
                first + min_length,
            )
            max_end = F.least(
                max_diagonal + template_size,
                start + F.size(symbols),
                first + max_length,
            )
            return max_over_range(min_end, max_end, lambda end: score_range(first, end))

        has_enough_words = F.size(F.array_remove(symbols, _OTHER_WORD)) >= min_length
        best_range = max_over_range(
            F.greatest(min_diagonal, start),
            F.greatest(max_diagonal, "first_hit"),
            find_best_from,
        )
        return F.when(has_enough_words, F.array(best_range))

    encoded_span = F.transform(
        F.flatten(F.transform("parts", trim_overlap)), encode_word
    )
    scored_df = spans_df.join(F.broadcast(templates_df), "template").select(
        "*", F.inline(let(encoded_span, find_best_range))
    )
    return scored_df.where("similarity >= min_similarity")


def _select_best_matches(matches: Column) -> Column:
    """Drop fuzzy matches mostly covered by a higher-scoring one, since related notices differ by only a word or two."""

    def is_best(match: Column) -> Column:
        def supersedes_match(other: Column) -> Column:
            overlap = (
                F.least(match.last_word, other.last_word)
                - F.greatest(match.first_word, other.first_word)
                + 1
            )
            return (other.similarity > match.similarity) & (
                2 * overlap > match.last_word - match.first_word + 1
            )

        return (match.similarity == 1) | ~F.exists(matches, supersedes_match)

    return F.filter(matches, is_best)
