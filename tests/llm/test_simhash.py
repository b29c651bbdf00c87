from functools import partial
from itertools import combinations
from random import Random

import numpy as np
import pytest

from chronoloom.llm.simhash import (
    find_hamming_pairs,
    drop_near_duplicates,
    build_blocking_masks,
    simhash_groups,
)
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_DOCS,
    documents,
    make_document_rows,
    generate_text,
    apply_and_check_passthrough,
    add_conflicting_columns,
)
from tests.support import bag


def make_near_duplicate_chain(seed: int, n_copies: int) -> list[str]:
    """Return texts that each differ from the previous one by a word, so the first and last match only transitively."""
    rng = Random(seed)
    words = generate_text(seed, 300).split()
    copies = []
    for i in range(n_copies):
        words[rng.randrange(len(words))] = f"edit{i}"
        copies.append(" ".join(words))
    return copies


ROWS = (
    make_document_rows(
        [
            *make_near_duplicate_chain(1, 90),
            *make_near_duplicate_chain(2, 30),
            "Two  WORDS",
            "two\nwords",
            "É",
            "é",
        ]
    )
    + EDGE_CASE_DOCS
)


def expected_groups(shingle_words: int = 3, radius: int = 3) -> list[tuple]:
    fingerprints = [brute_force.simhash(row[1], shingle_words) for row in ROWS]
    edges = [
        (a, b)
        for a, b in combinations(range(len(ROWS)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    ]
    doc_ids = [row[0] for row in ROWS]
    return list(
        zip(
            doc_ids, fingerprints, brute_force.find_connected_components(doc_ids, edges)
        )
    )


@pytest.mark.parametrize(
    ("shingle_words", "radius", "tile_rows"), [(3, 3, 4096), (2, 2, 3)]
)
def test_groups_match_all_pairs_comparison(spark, shingle_words, radius, tile_rows):
    operator = partial(
        simhash_groups,
        shingle_words=shingle_words,
        max_distance=radius,
        tile_rows=tile_rows,
    )
    actual = apply_and_check_passthrough(
        operator, documents(spark, ROWS), "fingerprint"
    )
    expected = expected_groups(shingle_words, radius)
    assert bag(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
    ) == bag(expected)
    assert (
        10
        < len({component_id for _, _, component_id in expected})
        < len({fingerprint for _, fingerprint, _ in expected}) - 30
    )


def test_dedup_keeps_exactly_one_row_per_group(spark):
    docs_df = add_conflicting_columns(documents(spark, ROWS))
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    actual = deduped_df.select("doc_id", "lang").collect()
    # Two unrelated texts share doc_id 908, so two groups have it as their component ID.
    assert bag(row[:1] for row in actual) == bag(
        [*{(component_id,) for _, _, component_id in expected_groups()}, (908,)]
    )
    assert (907, "de") in actual


def test_shingles_span_chunk_boundaries_in_large_text(spark):
    text = "first second" + " " * 3_000_000 + "third fourth"
    assert simhash_groups(
        documents(spark, make_document_rows([text]))
    ).first().fingerprint % 2**64 == brute_force.simhash(text)


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 9])
def test_bit_sliced_hamming_distance_matches_popcount(radius):
    rng = np.random.default_rng(radius)
    bit_flips = np.packbits(rng.random((300, 64)) < 0.03, axis=1).view(np.uint64)[:, 0]
    fingerprints = rng.integers(0, 2**64, 3, np.uint64).repeat(100) ^ bit_flips
    starts = rng.integers(0, 150, 300)
    ends = rng.integers(100, 301, 300)
    close_pairs = np.argwhere(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= radius
    )
    assert bag(zip(*find_hamming_pairs(fingerprints, starts, ends, radius))) == bag(
        (i, j) for i, j in close_pairs if starts[i] <= j < ends[i]
    )


@pytest.mark.parametrize(
    ("n_prints", "n_masks"), [(10**6, 4), (10**10, 10), (10**12, 20)]
)
def test_blocking_masks_tolerate_any_three_bit_difference(n_prints, n_masks):
    masks = build_blocking_masks(n_prints, 3, 4096)
    differences = (sum(1 << bit for bit in bits) for bits in combinations(range(64), 3))
    assert len(masks) == n_masks and all(
        any(not mask & bits for mask in masks) for bits in differences
    )
