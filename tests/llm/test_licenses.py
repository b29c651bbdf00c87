import re
from functools import partial
from random import Random

import pytest

from chronoloom.llm.license_templates import (
    BASE_PHRASES,
    NOTICES,
    TEMPLATES,
    LicenseTemplate,
)
from chronoloom.llm.licenses import scan_licenses
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_DOCS,
    documents,
    make_document_rows,
    generate_text,
    apply_and_check_passthrough,
)

FRAGMENTS = [
    "cc by nc",
    "CC-BY-NC",
    "cc by",
    "Under the MIT License",
    "under the mit",
    "the mit license",
    "é",
    "2.0",
]
FRAGMENTS += [
    "Apache License, Version 2",
    "apache license version",
    "under the mİt license",
    "la la la la",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", brute_force.lower_ascii(text))


def best_similarity(words: list[str], template_words: list[str]) -> float:
    """Return the highest Levenshtein similarity between the template and any span of `words`, by brute force."""
    best = 0.0
    for start in range(len(words)):
        distances = list(range(len(template_words) + 1))
        for length, word in enumerate(words[start:], 1):
            prev_distances, distances = distances, [length]
            for i, template_word in enumerate(template_words):
                distances.append(
                    min(
                        prev_distances[i] + (word != template_word),
                        prev_distances[i + 1] + 1,
                        distances[-1] + 1,
                    )
                )
            max_length = max(length, len(template_words))
            best = max(best, (max_length - distances[-1]) / max_length)
    return best


def test_finds_every_occurrence_of_exact_phrase(spark):
    rng = Random(1)
    templates = [*BASE_PHRASES, LicenseTemplate("song", "la la la la la")]
    delimited_fragments = [
        fragment + separator
        for fragment in FRAGMENTS
        for separator in ("", " ", "\n", "_")
    ]
    texts = ["".join(rng.choices(delimited_fragments, k=8)) for _ in range(300)]
    docs = documents(
        spark,
        make_document_rows([*texts, "cc by nc " * 3000])
        + EDGE_CASE_DOCS
        + 2 * [(None, "cc by nc", None, None)],
    )
    for row in apply_and_check_passthrough(
        partial(scan_licenses, templates=templates), docs, "labels"
    ):
        words = split_words(row.text)
        expected_matches = [
            (start, start + len(phrase) - 1, template.label)
            for start in range(len(words))
            for template in templates
            if words[start : start + len(phrase := template.wording.split())] == phrase
        ]
        assert [
            (match.first_word, match.last_word, match.label) for match in row.matches
        ] == expected_matches
        assert row.labels == sorted({label for *_, label in expected_matches})
        assert (row.n_words, row.score) == (len(words), bool(expected_matches))


def test_finds_edited_notices_across_adjacent_alignment_diagonals(spark):
    words = next(
        split_words(notice.wording) for notice in NOTICES if notice.label == "mit"
    )
    n_words = len(words)
    score_by_variant = {
        " ".join(words): 1,
        " ".join([*words[:9], "living", "human", *words[9:]]): n_words / (n_words + 2),
        " ".join(words[:6] + words[7:15] + ["that"] + words[16:]): (n_words - 2)
        / n_words,
        " ".join(words[:5] + ["x", words[6], "y"] + words[8:]): (n_words - 2) / n_words,
        " ".join(words[: n_words // 2]): 0,
        " ".join(words[14:] + words[:14]): 0,
    }
    texts = [
        f"{generate_text(1, 24)} {variant} {generate_text(2, 24)}"
        for variant in score_by_variant
    ]
    result = (
        scan_licenses(documents(spark, make_document_rows(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.score for row in result] == pytest.approx(
        list(score_by_variant.values())
    )
    for row, variant in zip(result[:4], score_by_variant):
        actual_matches = [
            (match.first_word, match.last_word, match.label) for match in row.matches
        ]
        assert actual_matches == [(24, 23 + len(variant.split()), "mit")]


def test_match_extends_beyond_first_and_last_ngram_hit(spark):
    notices = [
        "This is free and unencumbered software released into public domain",
        "This is gratis and unencumbered software released into the public domain",
    ]
    texts = [
        *notices,
        *(
            f"{generate_text(1, 24)} {notice} {generate_text(2, 24)}"
            for notice in notices
        ),
    ]
    result = (
        scan_licenses(documents(spark, make_document_rows(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.labels, row.score) for row in result] == 4 * [
        (["unlicense"], pytest.approx(10 / 11))
    ]
    assert [match[:2] for row in result for match in row.matches] == [
        (0, 9),
        (0, 10),
        (24, 33),
        (24, 34),
    ]


def test_scores_of_randomly_edited_notices_match_brute_force(spark):
    rng, texts, expected_scores = Random(1), [], []
    for notice in 40 * [notice for notice in NOTICES if notice.label != "gpl-2"]:
        template_words = split_words(notice.wording)
        words = split_words(notice.wording)
        for _ in range(rng.randint(1, len(template_words) // 3)):
            position = rng.randrange(len(words))
            replacement = rng.choice([[], ["x"], [rng.choice(template_words)]])
            words[position : position + rng.randint(0, 1)] = replacement
        words = rng.choice([0, 2, 12]) * ["y"] + words + rng.choice([0, 2, 12]) * ["z"]
        texts.append(" ".join(words))
        expected_scores.append(
            best
            if (best := best_similarity(words, template_words)) >= notice.min_similarity
            else 0
        )
    result = (
        scan_licenses(documents(spark, make_document_rows(texts)), templates=NOTICES)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.score for row in result] == pytest.approx(expected_scores)


def test_each_template_matches_only_its_own_label(spark):
    result_df = scan_licenses(
        documents(spark, make_document_rows(template.wording for template in TEMPLATES))
    ).orderBy("doc_id")
    assert [row.labels for row in result_df.collect()] == [
        [template.label] for template in TEMPLATES
    ]


def test_rejects_template_shorter_than_ngram_size(spark):
    with pytest.raises(ValueError, match="shorter than a gram"):
        scan_licenses(
            documents(spark, []), templates=[LicenseTemplate("mit", "MIT license")]
        )
