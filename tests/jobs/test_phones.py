import re
from dataclasses import replace
from datetime import date, datetime
from unittest.mock import patch

import pytest

from chronoloom.functions.times import OPEN_END_DATE as OPEN
from chronoloom.operators.ordered import MIN_SLICE_ROWS_SETTING, TASK_ROWS_SETTING
from chronoloom.plans import RUN_TIME
from chronoloom.plans.phones.contacts import (
    PartyData,
    consolidate,
    rekey_contacts,
    build_customer_key_mapping,
)
from chronoloom.plans.phones.history import (
    collapse_versions,
    score_and_flag_contacts,
    get_history_table,
    merge_phone_history,
    publish_phone_history,
)
from chronoloom.plans.phones.rules import DEFAULT_WEIGHTS, INDIVIDUAL_TYPE_DESC
from chronoloom.plans.quality.parties import find_main_flag_violations
from chronoloom.sources.schemas import BRIDGE_SCHEMA, CONTACTS_SCHEMA
from chronoloom.sources.tables import KeyedTable
from tests.support import bag, get_final_plan, create_df, get_physical_plan, settings

AS_OF = datetime(2024, 1, 15, 12)


def year(number: int) -> date:
    return date(number, 1, 1)


# Synthetic contacts. The last five rows are filtered out before scoring: a duplicate, a company, an expired party,
# an expired link and an unknown source system.
CONTACT_ROWS = [
    (1, year(2021), OPEN, "555-01", "NotificPhone", "GOOD", True, "MDMP"),
    (2, year(2022), OPEN, "555-01", "HomePhone", "BAD", False, "MDMP"),
    (101, year(2020), OPEN, "555-02", "ATMPhone", "GOOD;;", False, "WAYN"),
    (3, year(2020), year(2021), "555-03", "MobilePersonalPhone", "GOOD", True, "MDMP"),
    (3, year(2021), year(2022), "555-03", "MobilePersonalPhone", "GOOD", True, "MDMP"),
    (3, year(2022), OPEN, "555-03", "MobilePersonalPhone", "GOOD", True, "MDMP"),
    (4, year(2021), OPEN, "555-01", "Fax", "GOOD", True, "MDMP"),
    (5, year(2021), OPEN, "555-04", "HomePhone", "GOOD_REPLACED_CODE", False, "MDMP"),
    (5, year(2021), OPEN, "555-05", "HomePhone", "GOOD", False, "MDMP"),
    (6, year(2021), OPEN, None, "MobileWorkNumber", None, None, "MDMP"),
    (1, year(2021), OPEN, "555-01", "NotificPhone", "GOOD", True, "MDMP"),
    (7, year(2021), OPEN, "555-06", "HomePhone", "GOOD", True, "MDMP"),
    (8, year(2021), OPEN, "555-07", "HomePhone", "GOOD", True, "MDMP"),
    (102, year(2021), OPEN, "555-08", "HomePhone", "GOOD", True, "RTLL"),
    (101, year(2021), OPEN, "555-09", "HomePhone", "GOOD", True, "XXXX"),
]


@pytest.fixture(scope="module")
def data(spark):
    parties = [(key, "1", "MDMP", year(2020), OPEN) for key in range(1, 7)]
    parties += [
        (7, "2", "MDMP", year(2020), OPEN),
        (8, "1", "MDMP", year(2020), year(2023)),
    ]
    party_types = [
        ("1", "MDMP", INDIVIDUAL_TYPE_DESC),
        ("2", "MDMP", "company"),
        ("2", "RTLL", INDIVIDUAL_TYPE_DESC),
    ]
    type_key_ddl = "counterparty_type_cd string, src_cd string"
    return PartyData(
        create_df(
            spark,
            parties,
            f"counterparty_rk long, {type_key_ddl}, effective_from_date date, effective_to_date date",
        ),
        create_df(spark, party_types, f"{type_key_ddl}, counterparty_type_desc string"),
        create_df(spark, CONTACT_ROWS, CONTACTS_SCHEMA),
        create_df(
            spark,
            [
                (101, 1, year(2020), OPEN, "MDMP"),
                (102, 2, year(2020), year(2023), "MDMP"),
            ],
            BRIDGE_SCHEMA,
        ),
    )


def test_scores_and_flags_match_worked_example(data):
    flags = ["duplication_flg", "main_dup_flg", "main_phone_flg"]
    columns = ["counterparty_rk", "contact_desc", "value_1", "value_2", *flags]
    assert bag(score_and_flag_contacts(data, AS_OF).rows.select(columns)) == bag(
        [
            (1, "555-01", 10114400, 10114410, True, True, False),
            (2, "555-01", 10004010, 10004010, True, False, True),
            (1, "555-02", 11013310, 11013300, False, True, True),
            (3, "555-03", 1114200, 1114200, False, True, False),
            (3, "555-03", 1114200, 1114200, False, True, False),
            (3, "555-03", 11114210, 11114210, False, True, True),
            (4, "555-01", None, None, True, None, False),
            (5, "555-04", 11014010, 11014010, False, True, True),
            (5, "555-05", 11014010, 11014010, False, True, True),
            (6, None, 11004110, 11004110, False, True, True),
        ]
    )


@pytest.mark.parametrize(
    ("extend_end", "first_end"), [(False, year(2021)), (True, year(2022))]
)
def test_unchanged_version_is_dropped_or_merged(data, tmp_path, extend_end, first_end):
    history = publish_phone_history(data, str(tmp_path), AS_OF, extend_end)
    periods = history.where("mdm_customer_rk = 3").select(
        "business_start_dt", "business_end_dt"
    )
    assert history.count() == 9
    assert bag(periods) == bag([(year(2020), first_end), (year(2022), OPEN)])


def test_custom_weights_change_main_phone(data):
    scored = score_and_flag_contacts(
        data, AS_OF, replace(DEFAULT_WEIGHTS, not_duplicate=0)
    ).rows
    assert bag(
        scored.where("counterparty_rk = 1 AND main_phone_flg").select("contact_desc")
    ) == bag([("555-01",)])


def test_main_flag_checks_detect_tie_unranked_type_and_null_main_phone(data):
    violations = find_main_flag_violations(
        collapse_versions(score_and_flag_contacts(data, AS_OF)), AS_OF.date()
    ).drop("table_name")
    assert bag(violations) == bag(
        [
            ("several_main_phones", "5", 2),
            ("no_main_phone", "4", 0),
            ("no_main_phone", "6", 0),
            ("undecided_owner", "555-01", 1),
        ]
    )


def test_consolidated_contacts_are_shuffled_twice_plus_skew_handling_overhead(
    spark, odd_dir, slicing
):
    # With skew handling, the extra exchanges are for the per-slice aggregates and one shuffle of only the hot customers.
    plan = get_final_plan(
        collapse_versions(
            score_and_flag_contacts(PartyData.in_folder(spark, odd_dir), RUN_TIME)
        )
    )
    assert plan.count("Exchange hashpartitioning") == (5 if slicing else 2)


def test_merge_matches_full_rebuild_and_is_idempotent(data, spark, tmp_path):
    target = str(tmp_path / "merged")
    publish_phone_history(data, target, datetime(2021, 6, 1, 12))
    assert {
        row.action for row in merge_phone_history(data, target, AS_OF).collect()
    } == {"insert", "delete"}
    assert merge_phone_history(data, target, AS_OF).count() == 0
    assert bag(get_history_table(spark, target).read()) == bag(
        publish_phone_history(data, str(tmp_path / "built"), AS_OF)
    )


@pytest.mark.parametrize("extend_end", [True, False])
def test_scoring_partition_count_scales_with_contact_volume(spark, odd_dir, extend_end):
    data = PartyData.in_folder(spark, odd_dir)
    scored = score_and_flag_contacts(data, RUN_TIME)
    with settings(
        spark, {TASK_ROWS_SETTING: scored.rows.count() // 8, MIN_SLICE_ROWS_SETTING: 32}
    ):
        history = collapse_versions(score_and_flag_contacts(data, RUN_TIME), extend_end)
        partition_counts = [
            int(count)
            for count in re.findall(
                r"(\d+)\), REPARTITION_BY_NUM", get_final_plan(history)
            )
        ]
    assert len(partition_counts) >= 2 and min(partition_counts) >= 8
    assert bag(history) == bag(collapse_versions(scored, extend_end))


def test_deduplication_partition_count_scales_with_contact_volume(
    spark, odd_dir, slicing
):
    data = PartyData.in_folder(spark, odd_dir)
    data = replace(data, contacts=data.contacts.crossJoin(spark.range(5)).drop("id"))
    with settings(spark, {TASK_ROWS_SETTING: data.contacts.count() // 16}):
        with settings(spark, {} if slicing else {MIN_SLICE_ROWS_SETTING: 32}):
            contacts = consolidate(data, RUN_TIME)
    repartition_match = re.search(
        r"(\d+)\), REPARTITION_BY_NUM", get_physical_plan(contacts)
    )
    assert repartition_match and int(repartition_match[1]) >= 16
    assert bag(contacts) == bag(
        rekey_contacts(
            data.contacts, build_customer_key_mapping(data, RUN_TIME)
        ).distinct()
    )


def test_merge_repartitions_both_histories_before_aggregating(spark, odd_dir, tmp_path):
    data = PartyData.in_folder(spark, odd_dir)
    target = str(tmp_path)
    old = bag(publish_phone_history(data, target, datetime(2024, 6, 1, 12)))
    new = bag(collapse_versions(score_and_flag_contacts(data, RUN_TIME)))
    small_tasks = settings(spark, {TASK_ROWS_SETTING: (len(old) + len(new)) // 8})
    with small_tasks, patch.object(
        KeyedTable, "merge", autospec=True, side_effect=KeyedTable.merge
    ) as merge_spy:
        changes = merge_phone_history(data, target, RUN_TIME)

    plan = get_physical_plan(merge_spy.call_args.args[1])
    _, last_shuffle, upstream_plan = re.split(
        r"(Exchange hashpartitioning.*)", plan, maxsplit=1
    )
    repartition_match = re.search(r"(\d+)\), REPARTITION_BY_NUM", last_shuffle)
    assert (
        repartition_match
        and int(repartition_match[1]) >= 8
        and "HashAggregate" not in upstream_plan
    )
    expected_changes = [
        *(("insert", *row) for row in new - old),
        *(("delete", *row) for row in old - new),
    ]
    assert expected_changes and bag(changes) == bag(expected_changes)
