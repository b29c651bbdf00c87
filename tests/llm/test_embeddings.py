import math
from functools import partial
from itertools import combinations

import numpy as np
import pytest

from chronoloom.llm.embeddings import LshSearchConfig, embedding_groups
from tests.llm import brute_force
from tests.llm.support import apply_and_check_passthrough
from tests.support import bag, create_df

VECTORS_SCHEMA = "vec_id long, embedding array<double>, label int"
EDGE_CASE_VECTORS = [
    *2
    * [
        (901, None, 0),
        (902, [], 0),
        (903, [0.0, -0.0], 0),
        (904, [1.0, None], 0),
        (905, [1.0, math.nan], 0),
    ],
    *2 * [(906, [1.0, -math.inf], 0), (907, [1.0, 1.0], None), (908, [1.0, 1.0], 0)],
    (909, [1e300, 1.1e300], 0),
    (910, [1e-300, 1e-300], 0),
    (910, [-1.0, 1.0], 0),
    (911, [1.0, 1.0], 1),
    (912, [1.0, 1.0, 0.0], 0),
    (None, [2.0, 2.0], 0),
    (None, [0.0, -1.0], 0),
]


def make_vectors_at_cosine(
    unit_vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    orthogonal = rng.standard_normal(unit_vectors.shape)
    orthogonal -= (orthogonal * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    return cosine * unit_vectors + math.sqrt(
        1 - cosine**2
    ) * orthogonal / np.linalg.norm(orthogonal, axis=1, keepdims=True)


def make_random_unit_vectors(count: int, rng: np.random.Generator) -> np.ndarray:
    vectors = rng.standard_normal((count, 32))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def is_linked(left: tuple, right: tuple) -> bool:
    (_, a, left_group), (_, b, right_group) = left, right
    if (
        left_group is None
        or left_group != right_group
        or not a
        or not b
        or len(a) != len(b)
    ):
        return False
    if not (
        any(a)
        and any(b)
        and all(value is not None and math.isfinite(value) for value in a + b)
    ):
        return False
    return np.dot(np.divide(a, math.hypot(*a)), np.divide(b, math.hypot(*b))) >= 0.93


@pytest.mark.parametrize(
    ("tile_rows", "is_dealt"), [(2048, False), (40, False), (3, True)]
)
def test_links_match_all_pairs_comparison(spark, tile_rows, is_dealt):
    rng = np.random.default_rng(1)
    base_vectors = make_random_unit_vectors(60, rng)
    neighbors = make_vectors_at_cosine(base_vectors, 0.9301, rng)
    transitive_neighbors = make_vectors_at_cosine(neighbors, 0.935, rng)
    below_threshold = make_vectors_at_cosine(base_vectors, 0.9299, rng)
    dense_cluster = make_vectors_at_cosine(
        base_vectors[:1].repeat(100, axis=0), 0.965, rng
    )
    vectors = np.vstack(
        [
            base_vectors,
            5 * neighbors,
            transitive_neighbors,
            below_threshold,
            dense_cluster,
        ]
    ).tolist()
    rows = [
        (vec_id, vector, int(vec_id % 30 == 7)) for vec_id, vector in enumerate(vectors)
    ] + EDGE_CASE_VECTORS
    config = LshSearchConfig(tile_rows=tile_rows)
    assert (config.dealing(300)[0] > 1) == is_dealt

    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if is_linked(rows[a], rows[b])
    ]
    ids = [row[0] for row in rows]
    degrees = np.bincount(np.ravel(edges), minlength=len(rows))
    component_ids = brute_force.find_connected_components(ids, edges)
    result = apply_and_check_passthrough(
        partial(embedding_groups, group_col="label", search=config),
        create_df(spark, rows, VECTORS_SCHEMA),
        "kept",
    )
    assert bag((row.vec_id, row.n_links, row.component_id) for row in result) == bag(
        zip(ids, degrees, component_ids)
    )
    assert all(
        row.kept == (row.vec_id is not None and row.vec_id == row.component_id)
        for row in result
    )


def test_recall_at_threshold_matches_configured_miss_rate(spark):
    rng = np.random.default_rng(2)
    base_vectors = make_random_unit_vectors(2000, rng)
    rows = [
        (vec_id, vector, None)
        for vec_id, vector in enumerate(
            [*base_vectors, *make_vectors_at_cosine(base_vectors, 0.93001, rng)]
        )
    ]
    grouped_df = embedding_groups(
        create_df(spark, rows, VECTORS_SCHEMA),
        search=LshSearchConfig(miss_rate=0.1, tile_rows=64),
    )
    assert 0.88 < grouped_df.where("n_links > 0").count() / len(rows) < 0.99


def test_vector_replication_grows_sublinearly_with_group_size():
    config = LshSearchConfig()
    assert config.dealing(10**9)[0] < 5 * config.dealing(10**6)[0] < 200
