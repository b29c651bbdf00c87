from collections import Counter
from datetime import date

import pytest
from pyspark.sql.types import StructType

from chronoloom.functions.times import OPEN_END_DATE as OPEN
from chronoloom.plans.accounts.daily import refresh_accounts
from chronoloom.plans.accounts.model import AccountModel, RejectedLinesError
from chronoloom.plans.accounts.reports import publish_account_table
from chronoloom.plans.quality import technical
from chronoloom.plans.quality.accounts import count_account_violations, run_quality_gate
from chronoloom.sources.inputs import read_path, source_path, read_stored_schema
from chronoloom.sources.schemas import (
    ACCOUNT_MODEL_SCHEMAS,
    LANDING_LINES_SCHEMA,
    STRING,
    optional,
    required,
    build_versioned_schema,
)
from tests.support import bag, data_dir, create_df, stop_at_write_to

# Synthetic data: one customer with one account.
ACCOUNT_NUMBER = "15111011130010000001"
VERSION_FIELDS_2020 = "2020-01-01|2999-12-31|clerk|false|2020-01-01 09:00:00"


def make_account_line(status: str, start: str) -> tuple:
    return (
        "bank_account",
        f"{ACCOUNT_NUMBER}|card|{status}|011|15111|2020-01-01||3001|{start}|2999-12-31|clerk|false|{start}",
    )


VALID_LINES = [
    ("counterparty", f"1|Тестов Тест|P1||MDMP|{VERSION_FIELDS_2020}"),
    make_account_line("ACT", "2020-01-01"),
    ("counterparty_x_account", f"1|{ACCOUNT_NUMBER}|{VERSION_FIELDS_2020}"),
    ("dict_counterparty_type", f"P1|физическое лицо|MDMP|{VERSION_FIELDS_2020}"),
    ("dict_account_code", f"status|ACT|active||{VERSION_FIELDS_2020}"),
    ("dict_account_code", f"currency|011|mark|QMK|{VERSION_FIELDS_2020}"),
    ("dict_balance_account", f"151|15111|Cards|L|{VERSION_FIELDS_2020}"),
]
VALID_ROW_COUNTS = {
    **dict.fromkeys(ACCOUNT_MODEL_SCHEMAS, 1),
    "dict_account_code": 2,
    "dict_bank_division": 0,
}
# The date is intentionally invalid.
MALFORMED_LINE = make_account_line("ACT", "2021-02-30")


def landed(spark, lines, first_id=1):
    rows = [
        (line_id, date(2025, 2, 1), *line)
        for line_id, line in enumerate(lines, first_id)
    ]
    return create_df(spark, rows, LANDING_LINES_SCHEMA)


def count_table_rows(model: AccountModel) -> dict[str, int]:
    return {name: table.read().count() for name, table in model.tables.items()}


@pytest.fixture
def model(spark, tmp_path):
    return AccountModel(spark, str(tmp_path / "model"))


def test_loaded_model_publishes_accounts_and_passes_quality_checks(
    spark, model, tmp_path
):
    assert (
        model.load_lines(
            landed(spark, [*VALID_LINES, MALFORMED_LINE, ("card_limit", "1|2")])
        )
        == VALID_ROW_COUNTS
    )
    assert all(table.exists() for table in model.tables.values())
    assert bag(model.quarantine.read().select("line_id", "verdict")) == bag(
        [(8, "bad_value"), (9, "unknown_table")]
    )

    accounts = publish_account_table(
        model, date(2025, 2, 1), str(tmp_path / "accounts")
    )
    holder = (1, "Тестов Тест", "физическое лицо")
    lookup_values = ("active", "mark", "151", "Cards", "L", None)
    assert bag(accounts) == bag(
        [(ACCOUNT_NUMBER, *holder, "card", date(2020, 1, 1), None, *lookup_values)]
    )

    assert (
        technical.find_duplicate_versions(model.read).isEmpty()
        and technical.find_invalid_periods(model.read).isEmpty()
    )
    assert count_account_violations(
        model.read("bank_account"), model.read("counterparty_x_account")
    ).isEmpty()


def test_lines_load_exactly_once_when_interrupted_load_is_retried_with_more_lines(
    spark, model
):
    with stop_at_write_to("bank_account.parquet"):
        model.load_lines(landed(spark, [MALFORMED_LINE, *VALID_LINES[:3]]))
    all_lines = landed(spark, [MALFORMED_LINE, *VALID_LINES])
    model.load_lines(all_lines)
    assert not any(model.load_lines(all_lines).values())
    assert (
        count_table_rows(model) == VALID_ROW_COUNTS
        and model.quarantine.read().count() == 1
    )


def test_completed_batch_is_not_reloaded_into_truncated_table(spark, model):
    model.load_lines(landed(spark, VALID_LINES))
    model.tables["counterparty"].truncate()
    model.load_lines(landed(spark, VALID_LINES))
    assert count_table_rows(model) == {**VALID_ROW_COUNTS, "counterparty": 0}


def test_strict_load_skips_table_until_rejected_lines_are_fixed(spark, model):
    with pytest.raises(RejectedLinesError) as exc_info:
        model.load_lines(landed(spark, [*VALID_LINES, MALFORMED_LINE]), strict=True)
    assert exc_info.value.tables == ["bank_account"]
    assert (
        count_table_rows(model) == {**VALID_ROW_COUNTS, "bank_account": 0}
        and model.quarantine.read().count() == 1
    )
    model.load_lines(
        landed(spark, [*VALID_LINES, make_account_line("ACT", "2021-02-28")]),
        strict=True,
    )
    assert count_table_rows(model) == {**VALID_ROW_COUNTS, "bank_account": 2}


def test_backdated_version_is_inserted_between_existing_versions(spark, model):
    model.merge_account_versions(
        landed(
            spark,
            [
                make_account_line("ACT", "2020-01-01"),
                make_account_line("CLS", "2024-01-01"),
            ],
        )
    )
    late_lines = landed(
        spark,
        [
            make_account_line("DRM", "2022-01-01"),
            make_account_line("FRZ", "2022-01-01"),
            MALFORMED_LINE,
        ],
        first_id=3,
    )
    for _ in range(2):
        assert model.merge_account_versions(late_lines) == {"loaded": 2, "refused": 1}
        assert bag(
            model.read("bank_account").select(
                "dict_status_cd", "effective_to_date", "deleted_flg"
            )
        ) == bag(
            [
                ("ACT", date(2022, 1, 1), True),
                ("FRZ", date(2024, 1, 1), True),
                ("CLS", OPEN, False),
            ]
        )
        assert model.quarantine.read().count() == 1


def test_link_may_start_on_account_close_date_but_not_after(spark, model):
    closed_account = (
        "bank_account",
        f"{ACCOUNT_NUMBER}|card|CLS|022|15111|2020-01-01|2020-07-02|3001|{VERSION_FIELDS_2020}",
    )
    links = [
        (
            "counterparty_x_account",
            f"1|{ACCOUNT_NUMBER}|{start}|2999-12-31|clerk|false|{start}",
        )
        for start in ("2020-01-01", "2020-07-02", "2020-07-03", "2020-07-03")
    ]
    model.load_lines(landed(spark, [closed_account, *links]))
    violations = count_account_violations(
        model.read("bank_account"), model.read("counterparty_x_account")
    )
    assert bag(violations) == bag(
        [
            ("link_after_closing", ACCOUNT_NUMBER, 1),
            ("currency_mismatch", ACCOUNT_NUMBER, 1),
        ]
    )


def test_upserts_custom_dictionary_with_given_schema_and_key(spark, model):
    schema = build_versioned_schema(
        optional("colour_cd", STRING), required("colour_nm", STRING)
    )
    for entries in (["R|red", "|unknown"], ["G|green", "|none"]):
        lines = landed(
            spark,
            [("dict_colour", f"{entry}|{VERSION_FIELDS_2020}") for entry in entries],
        )
        assert model.upsert_dictionary(lines, "dict_colour", schema, ["colour_cd"]) == {
            "loaded": 2,
            "refused": 0,
        }
    stored = read_path(spark, source_path(model.location, "dict_colour"), schema)
    assert bag(stored.select("colour_cd", "colour_nm")) == bag(
        [("R", "red"), ("G", "green"), (None, "none")]
    )


def test_quality_gate_either_publishes_or_quarantines_each_version(spark, tmp_path):
    model = AccountModel(spark, data_dir("sf0.001"))
    schema = ACCOUNT_MODEL_SCHEMAS["bank_account"]
    run_quality_gate(model, str(tmp_path))
    gate_results = run_quality_gate(model, str(tmp_path)).collect()
    published, quarantined = (
        read_path(spark, str(tmp_path / name), schema)
        for name in ("published", "quarantine")
    )
    assert bag(published) + bag(quarantined) == bag(
        model.read("bank_account").distinct()
    )
    assert {row.account_num for row in published.collect()} == {
        row.account_num for row in gate_results if row.published
    }

    counts = read_path(
        spark,
        str(tmp_path / "rule_counts"),
        StructType.fromDDL("rule string, n_accounts long"),
    )
    failures = Counter(
        rule
        for row in gate_results
        if not row.published
        for rule in row.failed_rules.split(",")
    )
    assert dict(counts.collect()) == failures and len(failures) > 2


def test_daily_refresh_merges_validates_and_publishes_regardless_of_batching(
    spark, tmp_path
):
    first_day = date(2025, 2, 1)
    second_day = date(2025, 2, 2)
    second_day_lines = [
        make_account_line("FRZ", "2022-01-01"),
        ("counterparty", f"1|Новов Тест|P1||MDMP|{VERSION_FIELDS_2020}"),
        ("other", ""),
    ]
    # The second day's lines have lower ids, but the received date takes precedence.
    first_day_rows = [(100 + n, first_day, *line) for n, line in enumerate(VALID_LINES)]
    lines = create_df(
        spark,
        first_day_rows
        + [(n, second_day, *line) for n, line in enumerate(second_day_lines)],
        LANDING_LINES_SCHEMA,
    )
    incremental, single_batch = (
        AccountModel(spark, str(tmp_path / name)) for name in ("daily", "at once")
    )
    single_batch.merge_lines(lines)
    incremental.merge_lines(create_df(spark, first_day_rows, LANDING_LINES_SCHEMA))
    with stop_at_write_to("merged_lines"):
        refresh_accounts(lines, incremental.location, second_day)
    published = refresh_accounts(lines, incremental.location, second_day)
    assert (
        incremental.merge_lines(create_df(spark, first_day_rows, LANDING_LINES_SCHEMA))
        == {}
    )

    assert bag(published.select("counterparty_name", "status_name")) == bag(
        [("Новов Тест", None)]
    )
    assert all(
        bag(incremental.read(name)) == bag(single_batch.read(name))
        for name in ACCOUNT_MODEL_SCHEMAS
    )
    assert bag(incremental.quarantine.read().select("verdict")) == bag(
        [("unknown_table",)]
    )
    findings_path = f"{incremental.location}/findings/references"
    foreign_key_violations = read_path(
        spark, findings_path, read_stored_schema(spark, findings_path)
    )
    assert bag(foreign_key_violations.select("missing_value")) == bag(
        [("FRZ",), ("3001",)]
    )
