from functools import partial
from random import Random

import pytest

from chronoloom.llm.lines import remove_repeated_lines
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_DOCS,
    documents,
    make_document_rows,
    generate_text,
    apply_and_check_passthrough,
)
from tests.support import bag


@pytest.mark.parametrize(("min_lines", "min_chars"), [(3, 200), (4, 12), (1, 200)])
def test_removes_duplicate_runs_and_keeps_first_occurrence(spark, min_lines, min_chars):
    rng = Random(min_lines)
    lines = [*"abcdef", "", " \r", " a\r", "a longer line", "middling"]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(0, 14))) for _ in range(150)]
    operator = partial(remove_repeated_lines, min_lines=min_lines, min_chars=min_chars)
    result = sorted(
        apply_and_check_passthrough(
            operator, documents(spark, make_document_rows(texts)), "text", "n_lines"
        ),
        key=lambda row: row.doc_id,
    )
    for row, text, expected_removed in zip(
        result,
        texts,
        brute_force.find_repeated_lines(texts, min_lines, min_chars),
        strict=True,
    ):
        assert row.text == "\n".join(
            line for i, line in enumerate(text.split("\n")) if i not in expected_removed
        )
        assert [
            line for first, last in row.removed_runs for line in range(first, last + 1)
        ] == sorted(expected_removed)
        assert row.n_removed_lines == len(expected_removed)
    assert (
        0
        < sum(row.n_removed_lines for row in result)
        < sum(row.n_lines for row in result)
    )


def test_keeps_shared_footer_only_in_first_document(spark):
    footer = generate_text(0, 36)
    bodies = [generate_text(seed, 24) for seed in range(1, 400)]
    cleaned_df = remove_repeated_lines(
        documents(spark, make_document_rows(f"{body}\n{footer}" for body in bodies))
    )
    assert [row.text for row in cleaned_df.orderBy("doc_id").collect()] == [
        f"{bodies[0]}\n{footer}",
        *bodies[1:],
    ]


def test_preserves_edge_case_rows_and_orders_null_ids_last(spark):
    rows = [*EDGE_CASE_DOCS, (999, "again\n" * 20_000 + "end", "en", "web")]
    expected_changes = {(None, generate_text(908, 40)): "", rows[-1][:2]: "again\nend"}
    cleaned_df = remove_repeated_lines(documents(spark, rows)).select("doc_id", "text")
    assert bag(cleaned_df) == bag(
        (row[0], expected_changes.get(row[:2], row[1])) for row in rows
    )
