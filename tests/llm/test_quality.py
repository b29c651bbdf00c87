from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from chronoloom.llm.quality import apply_quality_rules
from chronoloom.llm.sketches import (
    RELATIVE_ERROR,
    build_sketches,
    merge_sketches,
    estimate_quantiles,
)
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_DOCS,
    documents,
    make_document_rows,
    generate_text,
    apply_and_check_passthrough,
)
from tests.support import bag, create_df


def long_worded(seed: int) -> str:
    return generate_text(seed, 60).replace(" ", "schaftlich ")


def tabular(seed: int) -> str:
    return generate_text(seed, 60).replace(" ", "| ")


def test_text_counts_and_base_rule_match_reference(spark):
    rng = Random(1)
    texts = [
        "".join(rng.choices(["a ", "b\t", "😀#\n", " \n"], [8, 4, 1, 1], k=n % 60))
        for n in range(400)
    ]
    distinct_words = [f"w{number}" for number in range(50)]
    # Boundary case: exactly 30% of the words in the first text are repeated, which still passes.
    texts += [
        " ".join(distinct_words[:n] + ["x"] + distinct_words[:9]) for n in (50, 49)
    ] + [generate_text(1, 19), generate_text(1, 20)]
    result = apply_and_check_passthrough(
        apply_quality_rules,
        documents(spark, make_document_rows(texts) + EDGE_CASE_DOCS),
        "kept",
        "n_words",
    )
    for row in result:
        expected_counts = brute_force.compute_text_counts(row.text)
        assert {name: row[name] for name in expected_counts} == expected_counts
        assert row.base_failed == (
            row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words
        )
        assert row.kept == (not row.base_failed and not row.failed_rules)
    assert {
        row.doc_id
        for row in result
        if row.doc_id in range(400, 404) and row.base_failed
    } == {401, 402}


def test_quality_rules_use_per_group_thresholds(spark):
    baseline_rows = [
        *make_document_rows(
            (generate_text(seed, 60) for seed in range(100)), 0, "en", "web"
        ),
        *make_document_rows(map(tabular, range(100, 160)), 100, "en", None),
        *make_document_rows(map(long_worded, range(200, 260)), 200, "de", "web"),
    ]
    repetitive_text = " ".join(
        word for word in generate_text(1, 12).split() for _ in range(7)
    )
    cases = {
        (long_worded(1), "en", "web"): ["word_length"],
        (generate_text(1, 60), "de", "web"): ["word_length"],
        (tabular(1), "en", "web"): ["symbols"],
        (repetitive_text, "en", "web"): ["monotony"],
        # Groups too small for their own thresholds fall back to language-level, then corpus-level thresholds.
        (long_worded(2), "de", "rare"): [],
        (generate_text(2, 60), "de", "rare"): ["word_length"],
        (generate_text(3, 60), None, "rare"): [],
    }
    # Duplicates are counted once, so they cannot skew the thresholds.
    duplicate_rows = make_document_rows(500 * [tabular(1)], 2000)
    rows = [
        *baseline_rows,
        *((1000 + i, *case) for i, case in enumerate(cases)),
        *duplicate_rows,
    ]
    for row in apply_quality_rules(documents(spark, rows)).collect():
        expected = cases.get((row.text, row.lang, row.source), [])
        assert (row.failed_rules, row.kept) == (expected, not expected)


def test_sketches_merge_losslessly_and_stay_within_error_bound(spark):
    values = [*np.random.default_rng(1).lognormal(0, 3, 3000).tolist(), *500 * [0.0]]
    rows = [
        (i % 7, value)
        for i, value in enumerate([*values, None, float("nan"), float("inf")])
    ]
    values_df = create_df(spark, rows, "part int, value double")
    probabilities = {"low": 0.1, "middle": 0.5, "high": 0.99}
    merged_df = merge_sketches(build_sketches(values_df, ["part"], F.col("value")), [])
    assert bag(merged_df) == bag(build_sketches(values_df, [], F.col("value")))
    exact_quantiles = np.quantile(
        values, list(probabilities.values()), method="inverted_cdf"
    )
    assert estimate_quantiles(merged_df, [], probabilities).first() == pytest.approx(
        (3500, *exact_quantiles), rel=RELATIVE_ERROR
    )
