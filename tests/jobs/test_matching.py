"""Tests for party matching. All names and phone numbers are synthetic."""

import pytest

from chronoloom.plans import RUN_DAY
from chronoloom.plans.parties import matching
from tests.jobs.test_parties import make_party_data
from tests.support import bag, create_df, recorded_shuffles, count_shuffled_rows


def person(
    key: int, source_system: str, name_id: int, phone: int, master: int | None = None
) -> tuple:
    return (
        key,
        source_system,
        f"Фамилия{name_id} Имя{name_id} Отчество",
        key,
        f"+7000111{phone:04}",
        master,
    )


def test_candidates_with_shared_name_and_phone_are_scored_on_all_match_keys(spark):
    # Cross six names with six phones so that every match has equal evidence. Every second local record is linked.
    people = [person(1 + n, "MDMP", n // 6, n % 6) for n in range(36)]
    people += [
        person(101 + n, "WAYN", n // 6, n % 6, 1 + n if n % 2 else None)
        for n in range(36)
    ]
    predictions = matching.predict_master_links(
        make_party_data(spark, people), RUN_DAY
    ).collect()
    assert {row[:2] for row in predictions} == {
        (101 + n, 1 + n) for n in range(0, 36, 2)
    }
    assert len({row.score for row in predictions}) == 1


def test_grouped_candidates_give_same_predictions_as_individual_candidates(
    spark, monkeypatch
):
    people = [person(1 + n, "MDMP", n % 5, n // 3) for n in range(24)]
    people += [
        person(101 + n, "WAYN", n % 5, n // 2, 1 + n if n % 3 else None)
        for n in range(24)
    ]
    people += [person(24, "RTLL", 3, 7), person(200, "RTLL", 1, 99)]
    # Force a prediction for every local record, even when the best candidate is a group.
    monkeypatch.setattr(matching, "MIN_CONFIDENCE", 0)

    def predict_links(grouping_threshold: int) -> dict:
        monkeypatch.setattr(matching, "CROWD_BEARERS", grouping_threshold)
        return {
            row[:2]: row.score
            for row in matching.predict_master_links(
                make_party_data(spark, people), RUN_DAY
            ).collect()
        }

    ungrouped_scores = predict_links(len(people))
    assert (200, 22) in ungrouped_scores and (24, 24) not in ungrouped_scores
    assert predict_links(3) == pytest.approx(ungrouped_scores, abs=1e-5)


def test_unique_match_key_is_shuffled_once_and_gives_same_candidate_when_hot(
    spark, monkeypatch
):
    schema = "counterparty_rk long, clue string, value long, person long"
    master_keys = create_df(spark, [(n, "name", n, n) for n in range(100)], schema)
    local_keys = create_df(
        spark, [(100 + n, "name", n, None) for n in range(100)], schema
    ).drop("person")

    def collect_candidates():
        candidates = matching.generate_candidates(
            local_keys, master_keys, master_keys.limit(0)
        )
        return bag(candidates.select("counterparty_rk", "uniq_counterparty_rk", "name"))

    with recorded_shuffles(spark) as shuffles:
        rare_key_candidates = collect_candidates()
    assert count_shuffled_rows(shuffles, "clue", "value") < 210
    monkeypatch.setattr(matching, "CLUE_SAMPLE_RATE", 1.0)
    assert (
        collect_candidates()
        == rare_key_candidates
        == bag((100 + n, n, 1) for n in range(100))
    )
