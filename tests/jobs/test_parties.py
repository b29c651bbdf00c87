from collections import defaultdict
from dataclasses import replace
from datetime import date, datetime, timedelta

from chronoloom.functions.times import OPEN_END_DATE as OPEN
from chronoloom.plans import RUN_DAY
from chronoloom.plans.parties.clues import build_name_variants
from chronoloom.plans.parties.matching import predict_master_links
from chronoloom.plans.parties.rebuild import rebuild_bridge
from chronoloom.plans.phones.contacts import PartyData, get_current_links
from chronoloom.sources.schemas import (
    ACCOUNT_MODEL_SCHEMAS,
    BRIDGE_SCHEMA,
    CONTACTS_SCHEMA,
    create_empty_df,
)
from tests.support import (
    bag,
    data_dir,
    create_df,
    recorded_shuffles,
    count_shuffled_rows,
)

DEFAULT_START_DATE = date(2020, 1, 1)

# Synthetic records: key, source system, name, onboarding date (days before DEFAULT_START_DATE), phone, linked master.
PEOPLE = [
    (1, "MDMP", "Тестов Тест Тестович", 1, "+70001110001", None),
    (2, "MDMP", "ТЁСТОВ  ТЕСТ ТЕСТОВИЧ", 2, "8 (000) 111-00-01", None),
    (3, "MDMP", "Тестов Тест Тестович", 3, "+70000000000", None),
    (4, "MDMP", "Тестова Проба Пробовна", 4, "+70001110001", None),
    (5, "MDMP", "Примерова Проба Пробовна", 5, None, 4),
    (101, "WAYN", "Тестов Т.Т.", 6, "0001110001", 2),
    (102, "RTLL", "Тестова Проба Пробовна", 4, None, 3),
    (103, "RTLS", "Тестов Тест Тестович", 7, "+70000000000", None),
    (104, "CFTB", None, 8, None, 3),
]


def make_party_data(spark, people: list[tuple]) -> PartyData:
    version = (DEFAULT_START_DATE, OPEN, "clerk", False, datetime(2020, 1, 1))
    parties = [
        (key, name, "P1", DEFAULT_START_DATE - timedelta(day_offset), system, *version)
        for key, system, name, day_offset, *_ in people
    ]
    contacts = [
        (key, DEFAULT_START_DATE, OPEN, phone, "HomePhone", None, None, system)
        for key, system, _, _, phone, _ in people
    ]
    return PartyData(
        create_df(spark, parties, ACCOUNT_MODEL_SCHEMAS["counterparty"]),
        create_empty_df(spark, ACCOUNT_MODEL_SCHEMAS["dict_counterparty_type"]),
        create_df(spark, contacts, CONTACTS_SCHEMA),
        create_df(
            spark,
            [
                (key, master, DEFAULT_START_DATE, OPEN, "MDMP")
                for key, *_, master in people
                if master
            ],
            BRIDGE_SCHEMA,
        ),
    )


def test_similar_but_distinct_people_are_not_merged(spark, tmp_path):
    people = [
        # Masters with the same initials and a shared onboarding date or phone. The abbreviated names match them all.
        (1, "MDMP", "Иванов Иван Петрович", 1, "+70001110001", None),
        (2, "MDMP", "Иванов Игорь Павлович", 1, "+70001110002", None),
        (3, "MDMP", "Иванов Илья Платонович", 2, "+70001110002", None),
        # Only one master matches on both date and phone; either attribute alone leaves two candidates.
        (101, "WAYN", "Иванов И.П.", 1, "+70001110002", None),
        (105, "WAYN", "Иванов И.П.", 1, None, None),
        (106, "WAYN", "Иванов И.П.", 9, "+70001110002", None),
        # Only one master has these initials: the abbreviation and the typo match it, different given names do not.
        (4, "MDMP", "Тестов Тест Тестович", 3, None, None),
        (102, "WAYN", "Тестов Тимур Трофимович", 3, None, None),
        (103, "WAYN", "Тестов Т.Т.", 3, None, None),
        (104, "WAYN", "Тестов Тест Тестоич", 3, None, None),
        # Two people with a common name share an onboarding date on which a whole branch was migrated.
        *(
            (200 + n, "MDMP", "Частов Част Частович", 500 + max(n, 1), None, None)
            for n in range(30)
        ),
        *((300 + n, "MDMP", f"Разный{n} Имя{n}", 501, None, None) for n in range(30)),
    ]
    rebuilt = rebuild_bridge(make_party_data(spark, people), str(tmp_path), RUN_DAY)
    assert bag(get_current_links(rebuilt, RUN_DAY)) == bag(
        [(101, 2), (103, 4), (104, 4)]
    )


def test_shared_weak_keys_link_only_unambiguous_matches_and_never_override_links(
    spark, tmp_path
):
    # Synthetic records in which no weak match key is unique to one person.
    people = [
        (1, "MDMP", "Тестов Тест Пробович", 1, "+70001110001", None),
        (2, "MDMP", "Тестов Тимур Павлович", 1, "+70001110002", None),
        (3, "MDMP", "Тестов Трофим Петрович", 2, "+70001110001", None),
        (101, "WAYN", "Тестов Т.П.", 1, "+70001110001", None),
        (102, "RTLL", "Тестов Т.П.", 1, "+70001110001", None),
        (103, "WAYN", "Тестов Т.П.", 1, "+70001110001", 3),
        (104, "WAYN", "Тестов Тимур Павлвич", 7, None, None),
        (105, "WAYN", "Тестов Т.П.", 8, None, None),
        (106, "WAYN", "Тестов Тарас Платонович", 1, "+70001110001", None),
    ]
    rebuilt = rebuild_bridge(make_party_data(spark, people), str(tmp_path), RUN_DAY)
    assert bag(get_current_links(rebuilt, RUN_DAY)) == bag(
        [(101, 1), (102, 1), (103, 3), (104, 2)]
    )


def test_predicts_links_despite_duplicate_masters_and_former_names(spark):
    def make_person(
        key: int, system: str, name_id: int, phone: int, master: int | None = None
    ) -> tuple:
        return (
            key,
            system,
            f"Фамилия{name_id} Имя{name_id} Отчество",
            key,
            f"+7000111{phone:04}",
            master,
        )

    people = [
        # Training links: relatives share a phone, and the name disambiguates them.
        *(make_person(n, "MDMP", n, n // 2) for n in range(2, 40)),
        *(make_person(100 + n, "WAYN", n, n // 2, n) for n in range(2, 40)),
        *(
            make_person(50, "MDMP", 50, 50),
            make_person(51, "MDMP", 50, 50),
            make_person(150, "RTLL", 50, 50),
        ),
        # Master 61 has had two names and shares the earlier one with master 60.
        *(
            make_person(60, "MDMP", 60, 60),
            make_person(61, "MDMP", 60, 61),
            make_person(61, "MDMP", 99, 61),
        ),
        make_person(161, "RTLL", 60, 61),
    ]
    predictions = predict_master_links(make_party_data(spark, people), RUN_DAY)
    assert dict(predictions.drop("score").collect()) in (
        {150: 50, 161: 61},
        {150: 51, 161: 61},
    )


def test_rebuild_changes_links_only_on_evidence_and_preserves_history(spark, tmp_path):
    data = make_party_data(spark, PEOPLE)
    assert bag(rebuild_bridge(data, str(tmp_path), RUN_DAY).drop("src_cd")) == bag(
        [
            # Of two duplicate masters, the one in use survives. Namesakes (3, 103) and a relative (4) are not merged.
            (1, 2, RUN_DAY, OPEN, "opened"),
            (101, 2, DEFAULT_START_DATE, OPEN, "kept"),
            # A link that the records contradict is end-dated, not deleted.
            (102, 3, DEFAULT_START_DATE, RUN_DAY, "closed"),
            (102, 4, RUN_DAY, OPEN, "opened"),
            # Links with no evidence either way are kept.
            (5, 4, DEFAULT_START_DATE, OPEN, "kept"),
            (104, 3, DEFAULT_START_DATE, OPEN, "kept"),
        ]
    )


def test_rebuild_recovers_held_out_links_and_is_idempotent(spark, tmp_path):
    data = PartyData.in_folder(spark, data_dir("sf0.01"))
    is_held_out = "coalesce(effective_from_date >= '2024-01-01', false)"
    rebuilt = rebuild_bridge(
        replace(data, bridge=data.bridge.where(f"NOT {is_held_out}")),
        str(tmp_path),
        RUN_DAY,
    )

    links = get_current_links(rebuilt, RUN_DAY).collect()
    master_by_key = dict(links)
    assert len(master_by_key) == len(links)
    assert all(
        master_by_key.get(master, master) == master for master in master_by_key.values()
    )
    held_out = get_current_links(data.bridge.where(is_held_out), RUN_DAY).collect()
    recovered = [
        master_by_key.get(local, local) == master_by_key.get(master, master)
        for local, master in held_out
    ]
    assert len(held_out) > 500 and sum(recovered) > 0.85 * len(held_out)

    # About 1 in 70 links joins unrelated names. Overriding one of those does not count as a false merge.
    initials = defaultdict(set)
    for key, variant in (
        build_name_variants(data.parties)
        .select("counterparty_rk", "initials")
        .dropna()
        .collect()
    ):
        initials[key].add(variant)
    plausible_keys = {
        local for local, master in held_out if initials[local] & initials[master]
    }
    recovered_keys = {
        local for (local, _), is_recovered in zip(held_out, recovered) if is_recovered
    }
    assert len(plausible_keys & master_by_key.keys() - recovered_keys) < 0.02 * len(
        plausible_keys
    )

    second_rebuild = rebuild_bridge(
        replace(data, bridge=rebuilt.drop("change")), str(tmp_path), RUN_DAY
    )
    assert second_rebuild.where("change <> 'kept'").count() == 0


def test_weak_keys_absent_from_unmatched_local_records_are_not_shuffled(
    spark, tmp_path
):
    # Synthetic records.
    people = [
        (n, "MDMP", f"Фамилия{n} Имя{n} Отчество", n, f"+7000111{n:04}", None)
        for n in range(1, 101)
    ]
    people.append((200, "WAYN", "Фамилия7 И.О.", 500, None, None))
    with recorded_shuffles(spark) as shuffles:
        rebuilt = rebuild_bridge(make_party_data(spark, people), str(tmp_path), RUN_DAY)
    assert bag(get_current_links(rebuilt, RUN_DAY)) == bag([(200, 7)])
    assert 0 < count_shuffled_rows(shuffles, "clue", "host") < 20
