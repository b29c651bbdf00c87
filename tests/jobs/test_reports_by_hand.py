"""Report tests on small synthetic inputs with hand-computed results, covering ties, nulls and boundary dates."""

from datetime import date, datetime, timedelta

import pytest

from chronoloom.catalog import get_all_queries
from chronoloom.functions.times import OPEN_END_DATE as OPEN
from chronoloom.functions.times import OPEN_END_TIMESTAMP
from chronoloom.plans import RUN_DAY
from chronoloom.sources.schemas import SOURCE_SCHEMAS
from tests.support import assert_same_rows, write_tables

DEFAULT_START_DATE = date(2020, 1, 1)
DEFAULT_PROCESSED_TIME = datetime(2020, 1, 1)
DEFAULTS = {
    **{
        "effective_from_date": DEFAULT_START_DATE,
        "effective_to_date": OPEN,
        "user_nm": "clerk",
        "processed_dttm": DEFAULT_PROCESSED_TIME,
    },
    **{
        "dict_status_cd": "ACT",
        "dict_currency_cd": "810",
        "dict_balance_account_2_cd": "40817",
    },
    **{
        "dict_bank_division_cd": "A",
        "account_open_date": DEFAULT_START_DATE,
        "counterparty_type_cd": "P",
        "src_cd": "MDMP",
    },
    **{"contact_type_cd": "HomePhone", "deleted_flg": False},
}
COLUMN_ALIASES = {
    **{
        "start": "effective_from_date",
        "end": "effective_to_date",
        "entered": "processed_dttm",
        "src": "src_cd",
    },
    **{
        "status": "dict_status_cd",
        "division": "dict_bank_division_cd",
        "balance": "dict_balance_account_2_cd",
    },
    **{
        "opened": "account_open_date",
        "closed": "account_close_date",
        "kind": "contact_type_cd",
    },
    **{
        "quality": "contact_quality_code",
        "name": "counterparty_name",
        "type": "counterparty_type_cd",
    },
}


def row(table: str, **values) -> tuple[str, tuple]:
    values = DEFAULTS | {
        COLUMN_ALIASES.get(name, name): value for name, value in values.items()
    }
    return table, tuple(map(values.get, SOURCE_SCHEMAS[table].names))


def account(number: str, **values):
    return row("bank_account", account_num=number, **values)


def make_holding(holder_key: int, number: str, **values):
    return row(
        "counterparty_x_account",
        counterparty_rk=holder_key,
        account_num=number,
        **values,
    )


def make_party(party_key: int, **values):
    return row("counterparty", counterparty_rk=party_key, **values)


def contact(party_key: int | None, phone: str | None = "555", **values):
    return row(
        "counterparty_contact", counterparty_rk=party_key, contact_desc=phone, **values
    )


def make_bridge_row(party_key: int, master_key: int | None, **values):
    return row(
        "counterparty_x_uniq_counterparty",
        counterparty_rk=party_key,
        uniq_counterparty_rk=master_key,
        **values,
    )


def change(
    number: int,
    product_id: int,
    operation: str,
    status: str | None,
    capture_time: datetime,
    batch_time: datetime | None = None,
):
    return "cdc_tracking_products", (
        number,
        product_id,
        status,
        None,
        None,
        operation,
        capture_time,
        batch_time or capture_time,
    )


def extract(product_id: int | None, status: str | None, extract_time: datetime):
    return "tracking_products", (product_id, status, None, None, extract_time)


def jan(day: int, hour: int = 0) -> datetime:
    return datetime(2025, 1, day, hour)


INDIVIDUAL_PARTY_TYPE = row(
    "dict_counterparty_type", counterparty_type_desc="физическое лицо"
)


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name: str, *rows: tuple[str, tuple], **parameters) -> list:
        tables = {
            table: [values for row_table, values in rows if row_table == table]
            for table in SOURCE_SCHEMAS
        }
        return get_all_queries()[name](
            spark, write_tables(tmp_path, tables), **parameters
        ).collect()

    return run_query


def test_month_end_stock(run):
    november = date(2024, 11, 30)
    december = date(2024, 12, 31)
    january = date(2025, 1, 31)
    actual = run(
        "account_month_end_stock",
        *2 * [account("1", start=november, end=december)],
        account("1", start=december, status="CLS"),
        account("2", start=january),
        account("3", start=RUN_DAY),
        account("4", start=december, division="B"),
    )
    expected = [
        (november, "A", 1, 1),
        (january, "A", 1, 1),
        (december, "B", 1, 1),
        (january, "B", 1, 0),
    ]
    assert_same_rows(
        actual, [(day, division, "810", *counts) for day, division, *counts in expected]
    )


def test_portfolio_rollup(run):
    actual = run(
        "account_portfolio_rollup",
        row("dict_balance_account", dict_balance_account_1_cd="408"),
        row(
            "dict_balance_account",
            dict_balance_account_1_cd="423",
            balance="42301",
            end=RUN_DAY,
        ),
        *(account("1"), account("2"), account("3", balance="42301")),
        *(account("4"), account("4", start=RUN_DAY, status="CLS")),
        *(
            make_holding(7, "1"),
            make_holding(7, "3"),
            make_holding(8, "1"),
            make_holding(9, "2", end=RUN_DAY),
            make_holding(9, "4"),
        ),
    )
    matched_rows = [
        (3, "408", "40817", "810", 2, 2),
        (2, "408", "40817", None, 2, 2),
        (1, "408", None, None, 2, 2),
    ]
    unmatched_rows = [
        (3, "unknown", "42301", "810", 1, 1),
        (2, "unknown", "42301", None, 1, 1),
    ]
    assert_same_rows(
        actual,
        [
            *matched_rows,
            *unmatched_rows,
            (1, "unknown", None, None, 1, 1),
            (0, None, None, None, 3, 2),
        ],
    )


def test_cohort_closures(run):
    open_date = date(2020, 3, 31)
    next_quarter = date(2020, 4, 1)
    actual = run(
        "account_cohort_closures",
        *(
            account(
                str(days_open),
                opened=open_date,
                closed=open_date + timedelta(days_open),
            )
            for days_open in (-1, 90, 91, 365, 366)
        ),
        account("reopened", opened=open_date, closed=open_date),
        account("reopened", opened=open_date, start=RUN_DAY),
        account(
            "planned",
            opened=next_quarter,
            closed=RUN_DAY + timedelta(1),
            account_type="card",
        ),
    )
    assert_same_rows(
        actual,
        [
            (DEFAULT_START_DATE, None, 6, 4, 1, 3, 228.0),
            (next_quarter, "card", 1, 0, 0, 0, None),
        ],
    )


def test_restatements(run):
    year_end = date(2023, 12, 31)
    new_year = datetime(2024, 1, 1)
    actual = run(
        "account_restatements",
        account("late", entered=new_year),
        *(
            account("changed"),
            account(
                "changed",
                start=year_end,
                entered=new_year,
                status="FRZ",
                user_nm="auditor",
            ),
        ),
        *(account("same"), account("same", entered=new_year, account_type="card")),
        *(
            account("next year"),
            account("next year", start=new_year.date(), entered=new_year, status="CLS"),
        ),
    )
    late_entry = ("late", "late_entry", None, "ACT", None, "A", "clerk", new_year)
    assert_same_rows(
        actual,
        [
            late_entry,
            ("changed", "changed", "ACT", "FRZ", "A", "A", "auditor", new_year),
        ],
    )


def test_audit_trail(run):
    actual = run(
        "account_audit_trail",
        *(account("1", account_type="card"), account("2")),
        account("1", start=RUN_DAY, status="FRZ", entered=jan(1)),
        account("1", start=RUN_DAY, closed=RUN_DAY, entered=jan(2), user_nm="auditor"),
    )
    column_changes = [
        ("account_type", "card", None),
        ("account_close_date", None, "2025-02-01"),
    ]
    assert_same_rows(
        actual,
        [
            ("1", RUN_DAY, *column_change, "auditor", jan(2))
            for column_change in column_changes
        ],
    )


def test_top_holders(run):
    accounts_by_holder = {1: "abc", 2: "ab", 3: "cd", 4: "ad", 5: "az"}
    actual = run(
        "top_holders_per_division",
        *map(account, "abcde"),
        account("z", status="CLS"),
        *(
            make_holding(holder, number)
            for holder, numbers in accounts_by_holder.items()
            for number in 2 * numbers
        ),
        make_holding(5, "b", end=RUN_DAY),
    )
    assert_same_rows(
        actual,
        [("A", 1, 3, 1, 0.6), *(("A", holder, 2, 2, 0.4) for holder in (2, 3, 4))],
    )


def test_golden_party_record(run):
    actual = run(
        "golden_party_record",
        *(
            make_party(1, name="  "),
            make_party(2),
            make_party(3, name="Ended", end=RUN_DAY),
        ),
        *(
            make_party(11, src="WAYN", name="b"),
            make_party(11, src="WAYN", name="B"),
            make_party(12, src="RTLL", name="A"),
        ),
        make_party(
            13,
            src="ARCV",
            name="Unlisted",
            type="L",
            counterparty_open_date=DEFAULT_START_DATE,
        ),
        *(
            make_bridge_row(11, 1),
            make_bridge_row(12, 1),
            make_bridge_row(14, 1),
            make_bridge_row(13, 2),
            make_bridge_row(12, 2, end=RUN_DAY),
        ),
    )
    assert_same_rows(
        actual,
        [
            (1, "B", "WAYN", None, 3, False),
            (2, None, None, DEFAULT_START_DATE, 2, True),
        ],
    )


def test_customer_profile(run):
    actual = run(
        "customer_profile",
        *(
            INDIVIDUAL_PARTY_TYPE,
            make_party(1),
            make_party(2),
            make_party(3),
            make_party(4, type="L"),
            make_bridge_row(11, 1),
        ),
        *(
            contact(1),
            contact(11, src="WAYN", quality="GOOD"),
            contact(1, None),
            contact(1, "a@b", kind="Email"),
        ),
        *(
            contact(2, "556", quality="good"),
            contact(2, "557", quality="GOOD", end=RUN_DAY),
        ),
        *(
            account("a"),
            account("z", status="CLS"),
            make_holding(1, "a"),
            make_holding(2, "a"),
            make_holding(3, "z"),
        ),
    )
    assert_same_rows(
        actual, [(1, 1, 1, 1, False), (2, 1, 0, 1, True), (3, 0, 0, 0, False)]
    )


def test_contact_drop_reasons(run):
    actual = run(
        "contact_drop_reasons",
        *(
            INDIVIDUAL_PARTY_TYPE,
            make_party(1),
            make_party(2, type="L"),
            make_party(3, end=RUN_DAY),
        ),
        *(
            make_bridge_row(12, 1, end=RUN_DAY),
            make_bridge_row(13, 3),
            make_bridge_row(14, 2),
            make_bridge_row(15, 1),
            make_bridge_row(15, 2),
            make_bridge_row(16, None),
        ),
        *(
            contact(party_key, src="WAYN")
            for party_key in (None, 11, 12, 13, 14, 15, 15, 16)
        ),
        *(contact(None, src=None), contact(1, end=DEFAULT_START_DATE), contact(15)),
    )
    local_source_counts = dict.fromkeys(
        ["no_key", "never_linked", "link_not_current", "not_individual"], 1
    )
    local_source_counts |= {"no_current_master": 2, "kept": 2}
    other_source_rows = [
        (None, "unknown_source", 1),
        ("MDMP", "kept", 1),
        ("MDMP", "no_current_master", 1),
    ]
    assert_same_rows(
        actual,
        [
            *(("WAYN", *reason_count) for reason_count in local_source_counts.items()),
            *other_source_rows,
        ],
    )


def test_phone_handovers(run):
    def make_period(customer_key: int, start_day: int, end_day: int):
        return contact(
            customer_key, start=jan(start_day).date(), end=jan(end_day).date()
        )

    # Customer 2's period overlaps customer 1's and ends on the same day. Customer 3 starts on that day and has two
    # periods separated by a gap. Customer 5's period is empty.
    periods = [
        make_period(1, 1, 5),
        make_period(2, 3, 5),
        make_period(3, 5, 6),
        make_period(3, 9, 10),
        make_period(4, 7, 8),
    ]
    periods += [make_period(5, 11, 11), make_period(6, 13, 14)]
    expected = [
        ("555", 3, 2, jan(5).date(), jan(5).date(), 0),
        ("555", 6, 3, jan(10).date(), jan(13).date(), 3),
    ]
    assert_same_rows(run("phone_handovers", *periods), expected)


def test_shared_phones(run):
    actual = run(
        "shared_phones",
        *(make_bridge_row(11, 1), make_bridge_row(12, 2)),
        *(
            contact(3),
            contact(12, src="WAYN"),
            contact(1, start=RUN_DAY, kind="NotificPhone"),
        ),
        *(contact(1, "own"), contact(11, "own", src="WAYN")),
        *(contact(2, "own", end=RUN_DAY), contact(3, "own", kind="Fax")),
        *(contact(1, None), contact(2, None)),
    )
    assert_same_rows(actual, [("555", 3, 1, 2, DEFAULT_START_DATE)])


def test_source_scorecard(run):
    good_contact = contact(1, quality="GOOD;;", trust_system_flg=True)
    actual = run(
        "source_scorecard",
        good_contact,
        good_contact,
        good_contact,
        contact(None, None, src=None, end=RUN_DAY),
    )
    master_metrics = (3, 1, 1, 1.0, 1.0, 1.0)
    unknown_metrics = (1, 0, 0, 0.0, 0.0, 0.0)
    total_metrics = (4, 1, 1, 0.75, 0.75, 0.75)
    expected = [
        *(
            ("source_type", "MDMP", "HomePhone", *master_metrics),
            ("source_type", None, "HomePhone", *unknown_metrics),
        ),
        *(
            ("source", "MDMP", None, *master_metrics),
            ("source", None, None, *unknown_metrics),
        ),
        *(
            ("type", None, "HomePhone", *total_metrics),
            ("total", None, None, *total_metrics),
        ),
    ]
    assert_same_rows(actual, expected)


def test_weekly_activity(run):
    actual = run(
        "weekly_activity_mart",
        *2 * [change(1, 1, "I", "stopped", datetime(2024, 12, 30))],
        *(
            change(2, 1, "U", "out of stock", jan(3, 23)),
            change(3, 2, "U", None, jan(3)),
        ),
        *(
            change(4, 1, "U", "stopped", jan(5, 23)),
            change(5, 1, "D", "stopped", jan(6)),
        ),
    )
    expected = [
        (date(2024, 12, 30), False, 1, 2, 0, 1, 0, 2, 2, 1.5),
        (date(2024, 12, 30), True, 0, 1, 0, 0, 1, 1, 1, 1.0),
        (date(2025, 1, 6), False, 0, 0, 1, 0, 0, 1, 1, 1.0),
    ]
    assert_same_rows(actual, expected)


def test_late_changes(run):
    actual = run(
        "late_changes_report",
        change(2, 1, "U", None, jan(1), jan(2)),
        *2 * [change(1, 1, "I", None, jan(1), jan(3))],
        *(
            change(change_seq, 2, "U", None, jan(2), jan(3))
            for change_seq in range(3, 18)
        ),
    )
    # 1/16 is 62.5 per mille, which rounds half to even, giving 62.
    assert_same_rows(actual, [(jan(2), 1, 0, 0, 24, 0), (jan(3), 16, 1, 1, 48, 62)])


def test_status_forecast(run):
    actual = run(
        "status_forecast",
        *(
            change(1, 1, "I", "ordered", jan(1)),
            change(2, 1, "U", "reserved", jan(2)),
            change(3, 1, "D", None, jan(2)),
        ),
        *(
            change(4, 2, "I", "ordered", jan(2)),
            change(5, 3, "I", "Ordered", jan(3, 23)),
        ),
        days=2,
    )
    expected = {
        "ordered": [1.0, 0.5, 0.25],
        "deleted": [1.0, 1.5, 1.75],
        "other": [1.0, 1.0, 1.0],
    }
    assert len(actual) == 3 * 8
    assert_same_rows(
        [forecast for forecast in actual if forecast.expected_products],
        [
            (day, state, count)
            for state, counts in expected.items()
            for day, count in enumerate(counts)
        ],
    )


def test_history_check(run):
    actual = run(
        "check_history",
        *(
            change(product_id, product_id, "I", "ordered", jan(1))
            for product_id in (1, 2, 3, 4, 4)
        ),
        *(change(5, 1, "D", "ordered", jan(2)), change(6, 2, "D", "ordered", jan(3))),
        *(change(7, 3, "U", "in stock", jan(2)), change(8, 3, "U", "reserved", jan(3))),
    )
    assert_same_rows(actual, [(2, 1, 1, 1, 0), (3, 0, 0, 1, 1), (4, 0, 0, 2, 0)])


def test_source_reconcile(run):
    actual = run(
        "source_reconcile",
        *(
            extract(None, "x", jan(5)),
            extract(1, None, jan(5)),
            extract(2, "a", jan(5)),
            extract(2, "b", jan(5)),
        ),
        *(extract(3, "a", jan(5)), extract(5, "a", jan(5))),
        *(
            change(1, 1, "I", None, jan(1), jan(9)),
            change(2, 2, "I", "a", jan(1)),
            change(3, 3, "I", "a", jan(5)),
        ),
        *(
            change(4, 4, "I", "a", jan(1)),
            change(5, 5, "I", "a", jan(1)),
            change(6, 5, "D", "a", jan(1)),
        ),
    )
    expected = [(2, "different", "b", "a"), (4, "missing_in_source", None, "a")]
    expected += [(product_id, "missing_in_log", "a", None) for product_id in (3, 5)]
    assert_same_rows(actual, [(jan(5), *mismatch) for mismatch in expected])


def test_newest_contacts_keeps_all_rows_and_never_flags_null_start_date(run):
    expected = [
        (1, RUN_DAY, True),
        (1, RUN_DAY, True),
        (1, DEFAULT_START_DATE, False),
        (1, None, False),
        (2, None, False),
    ]
    actual = run(
        "newest_contacts",
        *(
            contact(party_key, start=start_date)
            for party_key, start_date, _ in expected
        ),
    )
    assert_same_rows([(*record[:2], record.is_newest) for record in actual], expected)


def test_next_product_id_starts_at_one_and_uses_latest_extract(run):
    assert run("next_product_id") == [(1,)]
    extracts = (
        extract(9, "a", jan(1)),
        extract(4, "a", jan(2)),
        extract(None, "a", jan(2)),
    )
    assert run("next_product_id", *extracts) == [(5,)]


def test_timestamps_are_parsed_by_format_and_shifted_only_for_non_utc_source(run):
    dst_gap_time = datetime(2024, 3, 10, 2, 30)
    expected_by_text = {
        "2999/12/31 23:59:59": OPEN_END_TIMESTAMP,
        "2024-03-10 02:30:00": dst_gap_time,
        "2025-01-02": jan(2),
    }
    expected_by_text |= dict.fromkeys(
        ["2023-02-29", "02.01.2025", "2025-1-2", "2025-01-02 later", ""]
    )
    lines = [
        ("landing_lines", (line_id, RUN_DAY, "t", f"x|{text}"))
        for line_id, text in enumerate(expected_by_text)
    ]
    assert sorted(run("landed_entry_times", *lines)) == list(
        enumerate(expected_by_text.values())
    )
    assert (4, jan(2)) in run("landed_entry_times", *lines, formats=["dd.MM.yyyy"])

    change_row = (
        "cdc_tracking_products",
        (1, 1, None, None, jan(1, 12), "I", jan(2), jan(2)),
    )
    assert run("update_times_in_utc", change_row) == [(1, jan(1, 12))]
    assert run("update_times_in_utc", change_row, source_zone="Europe/Moscow") == [
        (1, jan(1, 9))
    ]


def test_conversions_round_half_to_even_and_avoid_scientific_notation(run):
    capture_time = datetime(2025, 1, 1, 0, 0, 0, 250_000)
    lags = {1: (2.5, 2), 2: (2.7, 3), 3: (3.5, 4)}
    changes = (
        change(
            change_seq,
            7,
            "I",
            None,
            capture_time,
            capture_time + timedelta(hours=lags[change_seq][0]),
        )
        for change_seq in lags
    )
    common_values = (
        "7",
        "1735689600.25",
        "2025-01-01 00:00:00.25",
        capture_time,
        capture_time.date(),
        2025,
    )
    assert_same_rows(
        run("converted_changes", *changes),
        [(change_seq, *common_values, lags[change_seq][1]) for change_seq in lags],
    )
