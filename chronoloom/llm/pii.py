"""Sanitising personal data, and the terms that would give it away. Only built-in functions are used.

Every identifier found in the corpus is a protected entity c, with the information content IC(c) = -log p(c). A term t
reveals PMI(c; t) = log(p(c | t) / p(c)) of that (Sánchez and Batet, "C-sanitized", 2016). Masking an address is of
little use if a surname that only ever stands beside it is left. So a term that reveals too much of any entity is
sanitised in every document, also where the entity itself is absent.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronoloom.llm.expressions import (
    split_into_blocks,
    let,
    extract_matches,
    prefix_scan,
    text_or_empty,
)
from chronoloom.llm.identifiers import IDENTIFIER_TYPES, IdentifierType, find_spans
from chronoloom.llm.rows import join_results, row_key
from chronoloom.operators.joins import lookup_join, bloom_semi_join, semi_join
from chronoloom.scratch import materialize

TERM_TYPE = IdentifierType("term", r"[\p{L}\p{M}\p{N}]+")

_BLOCK_CHARS = 512
_EDITS_SCHEMA = (
    "array<struct<start: long, end: long, kind: string, replacement: string>>"
)


@dataclass(frozen=True)
class DisclosureConfig:
    """When a term is too revealing.

    It co-occurs with an entity in every document that has both, however far apart. It is sanitised if that
    happens in at least `min_support` different texts and PMI is at least `threshold` times the entity's IC. It is
    generalised to its first `stem_chars` and an asterisk if that stays below the threshold, and removed otherwise.
    """

    threshold: float = 0.95
    min_support: int = 2
    stem_chars: int = 3


def sanitise(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    kinds: Sequence[IdentifierType] = IDENTIFIER_TYPES,
    disclosure: DisclosureConfig = DisclosureConfig(),
) -> DataFrame:
    """Add `spans`, the identifiers and revealing terms of each text, and `sanitised_text`, in which they are replaced.

    A span has a `start` and an `end` (code points, end excluded), a `kind` and a `replacement`: `[KIND]`, or the
    generalised term. Identifiers of different kinds may overlap and are all listed; a term within one is not. Of
    spans that start together the longest is replaced.

    A null text has no spans and stays null, and an empty one stays empty. Texts of any length are read whole.
    Repeated rows count towards probabilities but not towards support, and get equal results. Ids may be null or
    shared. An empty table gives an empty result.
    """
    text = text_or_empty(text_col)
    key = row_key(id_col, text_col)
    revealing = materialize(
        find_sensitive_terms(docs, text_col, kinds, disclosure).select(
            "term", "replacement"
        )
    )
    texts = docs.select(key, text).toDF("key", "text")
    terms = texts.select(
        "key", F.posexplode(_extract_terms("text")).alias("place", "term")
    )
    hits = (
        lookup_join(
            bloom_semi_join(terms, revealing, ["term"]), revealing, ["term"], "inner"
        )
        .groupBy("key")
        .agg(F.collect_set(F.struct("place", "replacement")).alias("terms"))
    )

    def find(found: Column) -> dict[str, Column]:
        def at_hits(all_terms: Column) -> Column:
            return F.transform(
                found.terms,
                lambda hit: _build_edit(F.get(all_terms, hit.place), hit.replacement),
            )

        masked = F.transform(
            _find_identifier_spans(text, kinds),
            lambda span: _build_edit(span, _redaction_placeholder(span.kind)),
        )
        generalised = F.when(
            found.isNotNull(), let(find_spans(text, TERM_TYPE), at_hits)
        ).otherwise(F.array().cast(_EDITS_SCHEMA))
        return {"spans": _drop_covered_terms(F.concat(masked, generalised))}

    replaced = F.when(F.size("spans") == 0, F.col(text_col)).otherwise(
        _replace(text, F.col("spans"))
    )
    return join_results(docs, key, hits, find).withColumn("sanitised_text", replaced)


def find_sensitive_terms(
    docs: DataFrame,
    text_col: str = "text",
    kinds: Sequence[IdentifierType] = IDENTIFIER_TYPES,
    disclosure: DisclosureConfig = DisclosureConfig(),
) -> DataFrame:
    """One row per lower-cased `term` that `sanitise` replaces, with its highest `disclosure` and its `replacement`."""
    texts = docs.select(text_or_empty(text_col).alias("text"))
    text, n_docs = F.col("text"), docs.count()
    contents = materialize(
        texts.select(
            F.inline(
                let(
                    _find_identifier_spans(text, kinds),
                    lambda spans: _extract_entities_and_terms("text", spans),
                )
            )
        )
        .groupBy("digest")
        .agg(
            F.count("*").alias("copies"),
            F.first("entities").alias("entities"),
            F.first("terms").alias("terms"),
        )
    )
    mentions = contents.select(
        "digest", "copies", F.explode("entities").alias("entity")
    )
    # Entities that stand in just the same texts have equal counts with every term, so one speaks for them all.
    entities = materialize(
        mentions.groupBy("entity")
        .agg(
            F.sum("copies").alias("n_entity"),
            F.count("*").alias("support"),
            F.bit_xor("digest").alias("texts"),
        )
        .where(F.col("support") >= disclosure.min_support)
        .groupBy("texts", "n_entity")
        .agg(F.min("entity").alias("entity"))
        .drop("texts")
    )
    together = materialize(
        lookup_join(
            semi_join(mentions, entities, ["entity"]),
            contents.select("digest", "terms"),
            ["digest"],
            "inner",
        )
        .select("entity", "copies", F.explode("terms").alias("term"))
        .groupBy("entity", "term")
        .agg(F.sum("copies").alias("n_both"), F.count("*").alias("support"))
        .where(F.col("support") >= disclosure.min_support)
    )
    stem = F.substring("term", 1, disclosure.stem_chars)
    occurrences = texts.select(
        F.explode(F.array_distinct(_extract_terms("text"))).alias("term")
    )
    related = bloom_semi_join(occurrences, together, [stem])
    vocabulary = materialize(related.groupBy("term").agg(F.count("*").alias("n_term")))
    # A stem is in at least as many documents as its commonest term, and beside an entity in at most all of the
    # entity's. So its disclosure is never underestimated.
    stems = vocabulary.groupBy(stem.alias("stem")).agg(F.max("n_term").alias("n_stem"))

    def share_revealed(n_both: str, n_term: str) -> Column:
        """PMI / IC; null for an entity that every document has, since there is nothing to reveal about it."""
        return 1 + F.try_divide(
            F.log(F.col(n_both) / F.col(n_term)), F.log(n_docs / F.col("n_entity"))
        )

    pairs = lookup_join(
        lookup_join(together, entities, ["entity"], "inner"),
        vocabulary,
        ["term"],
        "inner",
    )
    risky = pairs.withColumns(
        {"disclosure": share_revealed("n_both", "n_term"), "stem": stem}
    )
    stem_is_safe = F.max(share_revealed("n_entity", "n_stem")) < disclosure.threshold
    generalised = F.when(
        stem_is_safe & (stem != F.col("term")), F.concat(stem, F.lit("*"))
    )
    return (
        lookup_join(
            risky.where(F.col("disclosure") >= disclosure.threshold),
            stems,
            ["stem"],
            "inner",
        )
        .groupBy("term")
        .agg(
            F.max("disclosure"),
            generalised.otherwise(_redaction_placeholder(F.lit(TERM_TYPE.name))),
        )
        .toDF("term", "disclosure", "replacement")
    )


def _extract_terms(text_col: str) -> Column:
    return F.transform(
        extract_matches(F.col(text_col), TERM_TYPE.pattern), lambda term: F.lower(term)
    )


def _find_identifier_spans(text: Column, kinds: Sequence[IdentifierType]) -> Column:
    return F.concat(*(find_spans(text, kind) for kind in kinds))


def _redaction_placeholder(kind: Column) -> Column:
    return F.concat(F.lit("["), F.upper(kind), F.lit("]"))


def _build_edit(span: Column, replacement: Column) -> Column:
    return F.struct(
        *(span[name].alias(name) for name in ("start", "end", "kind")),
        replacement.alias("replacement")
    )


def _substring_from_blocks(blocks: Column, start: Column, end: Column) -> Column:
    """The code points from `start` up to `end` of a text that is given in blocks, without walking what lies before."""
    first = F.floor(start / _BLOCK_CHARS)
    length = F.greatest(end - start, F.lit(0))
    covering = F.slice(
        blocks,
        (first + 1).cast("int"),
        (F.floor(length / _BLOCK_CHARS) + 2).cast("int"),
    )
    return F.substring(
        F.array_join(covering, ""),
        (start % _BLOCK_CHARS + 1).cast("int"),
        length.cast("int"),
    )


def _extract_entities_and_terms(text_col: str, spans: Column) -> Column:
    """A single entry with the text's `digest` and its distinct `entities` and `terms`; null if it has no spans."""
    entities = F.array_distinct(
        F.transform(spans, lambda span: F.xxhash64(span.kind, F.lower(span.value)))
    )
    terms = F.array_distinct(_extract_terms(text_col))
    entry = F.struct(
        F.xxhash64(text_col).alias("digest"),
        entities.alias("entities"),
        terms.alias("terms"),
    )
    return F.when(F.size(spans) > 0, F.array(entry))


def _with_previous_max_end(spans: Column) -> Column:
    """Each of the ordered spans, with the furthest end of those before it as `reach`."""
    reaches = F.slice(prefix_scan(spans.end, F.greatest), 1, F.size(spans))
    return F.zip_with(
        spans, reaches, lambda span, reach: span.withField("reach", reach)
    )


def _drop_covered_terms(spans: Column) -> Column:
    """The spans by start, longest first, without the terms that lie within another span."""
    sortable = F.transform(
        spans,
        lambda one: F.struct(
            one.start, -one.end, one.kind == TERM_TYPE.name, one.alias("span")
        ),
    )
    ordered = let(F.sort_array(sortable).span, _with_previous_max_end)
    uncovered = F.filter(
        ordered, lambda span: (span.kind != TERM_TYPE.name) | (span.end > span.reach)
    )
    return F.transform(uncovered, lambda span: span.dropFields("reach"))


def _replace(text: Column, spans: Column) -> Column:
    def rewrite(blocks: Column) -> Column:
        outermost = F.filter(
            _with_previous_max_end(spans), lambda span: span.end > span.reach
        )
        parts = F.transform(
            outermost,
            lambda one: F.concat(
                _substring_from_blocks(blocks, one.reach, one.start), one.replacement
            ),
        )
        return F.concat(
            F.array_join(parts, ""),
            _substring_from_blocks(blocks, F.array_max(spans.end), F.length(text)),
        )

    return let(split_into_blocks(text, _BLOCK_CHARS), rewrite)
