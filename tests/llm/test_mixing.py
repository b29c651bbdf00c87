from collections import Counter
from functools import partial
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chronoloom.llm.mixing import (
    allocate_capped_budget,
    solve_min_cost_flow,
    mix_sources,
    explode_copies,
    cyclic_weights,
)
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_DOCS,
    documents,
    make_document_rows,
    generate_text,
    apply_and_check_passthrough,
)
from tests.support import bag, get_final_plan, create_df

PATTERNS = [("a",), ("b",), ("c",), ("a", "b"), ("b", "c"), ("a", "b", "c")]


def test_redistributes_excess_budget_until_all_caps_are_satisfied():
    caps = {"a": 10, "b": 55, None: 500, "unweighted": 9}
    weights = {"a": 5, "b": 2, None: 1}
    assert allocate_capped_budget(caps, weights, 100) == {
        "a": 10,
        "b": 55,
        None: 35,
        "unweighted": 0,
    }
    assert allocate_capped_budget(caps, weights, 8) == {
        "a": 5,
        "b": 2,
        None: 1,
        "unweighted": 0,
    }
    with pytest.raises(ValueError, match="negative"):
        allocate_capped_budget(caps, {"a": -1}, 8)


@settings(max_examples=150)
@given(
    supply=st.dictionaries(
        st.sampled_from(PATTERNS), st.integers(1, 3), min_size=1, max_size=4
    ),
    quotas=st.fixed_dictionaries(dict.fromkeys("abc", st.integers(0, 4))),
)
def test_solver_maximizes_flow_and_minimizes_repetition(supply, quotas):
    def score_flow(flow: dict) -> tuple[int, int]:
        used = {
            pattern: sum(allocation.get(pattern, 0) for allocation in flow.values())
            for pattern in supply
        }
        epochs = [
            i // supply[pattern] + 1
            for pattern, n_words in used.items()
            for i in range(n_words)
        ]
        return (
            (len(epochs), -sum(epoch**2 for epoch in epochs))
            if max(epochs, default=0) <= 2
            else (-1, 0)
        )

    def enumerate_allocations(source: str) -> list[dict]:
        source_patterns = [pattern for pattern in supply if source in pattern]
        candidates = product(range(quotas[source] + 1), repeat=len(source_patterns))
        return [
            dict(zip(source_patterns, amounts))
            for amounts in candidates
            if sum(amounts) <= quotas[source]
        ]

    flow = solve_min_cost_flow(supply, quotas, 2)
    for source, allocation in flow.items():
        assert (
            allocation.total() <= quotas[source]
            and min(allocation.values(), default=0) >= 0
        )
    assert score_flow(flow) == max(
        score_flow(dict(zip("abc", routing)))
        for routing in product(*map(enumerate_allocations, "abc"))
    )


def test_assigns_shared_documents_to_source_that_would_need_upsampling(spark):
    memberships = (
        10 * [["code"]] + 10 * [["web", "code", "web"]] + 20 * [["web"]] + [[], None]
    )
    rows = [
        (doc_id, "one two three", sources) for doc_id, sources in enumerate(memberships)
    ]
    docs = create_df(spark, rows, "doc_id long, text string, sources array<string>")
    result = (
        mix_sources(docs, "sources", {"code": 1, "web": 1}, budget_share=40 / 42)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.copies for row in result] == 40 * [1] + [0, 0]
    assert [
        (route.source, route.source_size, route.share) for route in result[10].routes
    ] == [
        ("code", 60, 1.0),
        ("web", 90, 0.0),
    ]


def test_each_source_is_close_to_target_regardless_of_partitioning(spark):
    doc_counts = {"web": 400, "Zines": 3, "émails": 60, None: 80}
    rows = [row for row in EDGE_CASE_DOCS if row[0] != 906]
    for source, n_docs in doc_counts.items():
        rows += make_document_rows(
            (generate_text(len(rows) + seed, 5 + seed % 90) for seed in range(n_docs)),
            len(rows),
            source=source,
        )
    docs = documents(spark, rows)
    operator = partial(
        mix_sources, sources=F.array("source"), weights=cyclic_weights(5, 2, 1)
    )
    result = apply_and_check_passthrough(operator, docs, "size", "copies")

    available_words = Counter()
    sampled_words = Counter()
    for row in result:
        assert row.size == len(brute_force.WORD_PATTERN.findall(row.text or ""))
        assert row.taken == row.size * row.copies and 0 <= row.copies <= 3 * bool(
            row.size
        )
        available_words[row.source] += row.size
        sampled_words[row.source] += row.taken
    # In sort order, Zines, books, web, émails and null get weights 5, 2, 1, 5 and 2. All but web end at or near their caps.
    weights = {"Zines": 5, "books": 2, "web": 1, "émails": 5, None: 2}
    targets = allocate_capped_budget(
        {source: 3 * size for source, size in available_words.items()},
        weights,
        available_words.total(),
    )
    assert {tuple(row.routes[0])[:3] for row in result} == {
        (name, available_words[name], targets[name]) for name in available_words
    }
    assert all(
        abs(sampled_words[source] - target) <= 5 for source, target in targets.items()
    )

    baseline_mix = bag(
        (row.doc_id, row.text) for row in result for _ in range(row.copies)
    )
    assert (
        bag(explode_copies(operator(docs.repartition(7))).select("doc_id", "text"))
        == baseline_mix
    )
    assert (
        bag(explode_copies(operator(docs, seed=1)).select("doc_id", "text"))
        != baseline_mix
    )


def test_samples_large_document_without_splitting_or_shuffling_text(spark):
    docs = documents(spark, make_document_rows([generate_text(1, 30_000), "few words"]))
    mixed_df = mix_sources(docs, F.array("source"), {"web": 1}, budget_share=1.6)
    assert "hashpartitioning" not in get_final_plan(mixed_df)
    assert bag(mixed_df.select("size", "copies")) == bag([(30_000, 2), (2, 2)])


def test_exceeding_max_patterns_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="more than 2"):
        mix_sources(
            documents(spark, EDGE_CASE_DOCS), F.array("source"), {}, max_patterns=2
        )
