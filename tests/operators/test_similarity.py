from itertools import combinations
from random import Random

import pytest

from chronoloom.operators.similarity import find_similar_pairs
from tests.support import bag, create_df, recorded_shuffles, count_shuffled_rows

LETTERS = "abё𝔵"


def edit_distance(a: str, b: str) -> int:
    costs = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_costs, costs = costs, [i]
        for j, char_b in enumerate(b):
            costs.append(
                min(
                    prev_costs[j] + (char_a != char_b),
                    prev_costs[j + 1] + 1,
                    costs[j] + 1,
                )
            )
    return costs[-1]


def add_typos(rng: Random, text: str) -> str:
    for _ in range(rng.randint(0, 3)):
        position = rng.randint(0, len(text))
        text = (
            text[:position]
            + rng.choice(["", *LETTERS])
            + text[position + rng.randint(0, 1) :]
        )
    return text


@pytest.mark.parametrize("crowded_above", [1, 1000])
def test_finds_exactly_the_pairs_within_edit_distance_two(spark, crowded_above):
    rng = Random(1)
    originals = [
        "".join(rng.choices(LETTERS, k=length)) for length in (0, 2, 3, 5, 8, 13, 21)
    ]
    texts = sorted({add_typos(rng, text) for text in originals for _ in range(45)})
    distances = (
        (a, b, edit_distance(a, b))
        for a, b in combinations(texts, 2)
        if abs(len(a) - len(b)) <= 2
    )
    pairs_df = find_similar_pairs(
        create_df(spark, zip(texts), "text string"), crowded_above
    )
    assert bag(pairs_df) == bag(pair for pair in distances if pair[2] <= 2)


def test_each_text_is_shuffled_once_per_bucket(spark, tmp_path):
    rng = Random(2)
    texts = {"".join(rng.choices(LETTERS, k=24)) for _ in range(100)}
    with recorded_shuffles(spark) as shuffles:
        find_similar_pairs(create_df(spark, zip(texts), "text string")).write.parquet(
            str(tmp_path / "pairs")
        )
    # Each text maps to 6 buckets as the shorter string of a pair, and 22 more as the longer one.
    # Only the first 6 are also shuffled to count bucket sizes up front.
    assert count_shuffled_rows(shuffles, "bucket") <= (6 + 28) * len(texts)
