"""All names, addresses and numbers in these tests are synthetic."""

import math
from random import Random

import pytest

from chronoloom.llm.pii import DisclosureConfig, find_sensitive_terms, sanitise
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_DOCS,
    documents,
    make_document_rows,
    generate_text,
    apply_and_check_passthrough,
)

CARD_NUMBER = "4111 1111-1111 1111"
FRAGMENTS = [
    *"@.+- ()_😀\n",
    "a",
    "b.org",
    "x@y.z",
    "1",
    "25",
    "256",
    "0007",
    "10.0.0.1",
    "+1 555 010 0199",
    CARD_NUMBER,
]

# The surname co-occurs with the email address in all but one of its documents. The street name has a common prefix, and "writes" is frequent across the corpus.
PII_TEXTS = [
    *(
        f"{generate_text(n, 30)} Quillfeather of Maplewick writes from q@example.org {generate_text(-n, 9)}"
        for n in range(1, 9)
    ),
    "😀 Ask QUILLFEATHER, who writes.",
    *3 * ["Zebulon was seen once at z@example.org"],
    *(f"Farawayword {generate_text(seed, 40)} f@example.org" for seed in (20, 21)),
    *(
        f"A map writes of nothing from example org q f. {generate_text(seed, 400)}"
        for seed in range(100, 200)
    ),
]


def get_identifier_spans(row) -> list[tuple]:
    return sorted(
        (span.kind, span.start, span.end) for span in row.spans if span.kind != "term"
    )


def test_identifiers_are_valid_leftmost_matches(spark):
    rng = Random(1)
    fuzzed_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 25))) for _ in range(1500)
    ]
    texts = [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "999.1.1.1.1",
        f"{CARD_NUMBER} 1",
        f"+{CARD_NUMBER}",
        "+12345678",
        "+1234567",
    ]
    texts += fuzzed_texts
    result = apply_and_check_passthrough(
        sanitise, documents(spark, make_document_rows(texts) + EDGE_CASE_DOCS), "spans"
    )
    assert all(
        get_identifier_spans(row) == sorted(brute_force.find_identifiers(row.text))
        for row in result
    )
    assert {span.kind for row in result for span in row.spans} >= {
        "email",
        "ip",
        "card",
        "phone",
    }
    assert all(row.sanitised_text == row.text for row in result if not row.spans)


def test_fully_redacts_overlapping_identifiers(spark):
    expected_by_text = {
        f"é😀 a@b.org, 10.0.0.1 and {CARD_NUMBER}.": "é😀 [EMAIL], [IP] and [CARD].",
        "root@10.0.0.1 called": "[EMAIL] called",
        "+1 555 0100199@b.org!": "[PHONE][EMAIL]!",
    }
    assert (
        dict(
            sanitise(documents(spark, make_document_rows(expected_by_text)))
            .select("text", "sanitised_text")
            .collect()
        )
        == expected_by_text
    )


def test_flags_terms_by_disclosure_score(spark):
    rows_by_term = {
        row.term: row
        for row in find_sensitive_terms(
            documents(spark, make_document_rows(PII_TEXTS))
        ).collect()
    }
    expected_replacements = {
        "quillfeather": "[TERM]",
        "maplewick": "map*",
        "farawayword": "[TERM]",
    }
    assert {
        term: row.replacement for term, row in rows_by_term.items()
    } == expected_replacements
    information_content = math.log(len(PII_TEXTS) / 8)
    assert rows_by_term["quillfeather"].disclosure == pytest.approx(
        math.log((8 / 9) / (8 / len(PII_TEXTS))) / information_content
    )
    assert rows_by_term["maplewick"].disclosure == pytest.approx(1)

    high_threshold_config = DisclosureConfig(threshold=0.99, min_support=1)
    terms = {
        row.term
        for row in find_sensitive_terms(
            documents(spark, make_document_rows(PII_TEXTS)),
            disclosure=high_threshold_config,
        ).collect()
    }
    assert {
        "zebulon",
        "farawayword",
        "maplewick",
    } <= terms and "quillfeather" not in terms


def test_counts_term_entity_cooccurrence_at_any_distance(spark):
    pii_texts = [
        f"Inkwhistle {'and so on ' * length} i@example.org 10.0.0.7"
        for length in (1, 50, 50, 5000)
    ]
    texts = [
        *pii_texts,
        *(f"and so on i example org 10 0 7 page{number}" for number in range(20)),
    ]
    docs = documents(spark, make_document_rows(texts))
    assert [tuple(row) for row in find_sensitive_terms(docs).collect()] == [
        ("inkwhistle", pytest.approx(1), "[TERM]")
    ]
    assert sanitise(docs).where(
        "startswith(sanitised_text, '[TERM] and')"
    ).count() == len(pii_texts)


def test_redacts_sensitive_term_even_when_entity_is_absent(spark):
    sanitised_texts = [
        row.sanitised_text
        for row in sanitise(documents(spark, make_document_rows(PII_TEXTS)))
        .orderBy("doc_id")
        .collect()
    ]
    assert (
        sanitised_texts[0]
        == f"{generate_text(1, 30)} [TERM] of map* writes from [EMAIL] {generate_text(-1, 9)}"
    )
    assert sanitised_texts[8] == "😀 Ask [TERM], who writes."
    assert sanitised_texts[-100:] == PII_TEXTS[-100:]


def test_long_runs_and_many_matches_avoid_stack_overflow_and_quadratic_time(spark):
    texts = [
        "7" * 300_000 + ". +",
        "a" * 300_000 + " @",
        "a@" + "b." * 100_000 + "c",
        "é 10.0.0.1\n" * 20_000,
    ]
    result = (
        sanitise(documents(spark, make_document_rows(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.sanitised_text for row in result] == [
        *texts[:2],
        "[EMAIL]",
        "é [IP]\n" * 20_000,
    ]
