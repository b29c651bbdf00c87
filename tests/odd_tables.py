"""Small source tables covering edge cases: nulls, ties, duplicates, inverted periods and one hot key per table.

All names, phone numbers and account numbers are synthetic.
"""

from datetime import date, datetime, timedelta
from random import Random

OPEN_END_DATE = date(2999, 12, 31)

# Use few distinct dates so that ties are common. Includes boundary values around the run date and reporting dates.
DAYS = [
    *(
        date(2021, 3, 31),
        date(2022, 7, 1),
        date(2023, 2, 28),
        date(2023, 12, 31),
        date(2024, 1, 1),
    ),
    *(
        date(2024, 2, 29),
        date(2025, 1, 1),
        date(2025, 1, 31),
        date(2025, 2, 1),
        date(2025, 2, 2),
    ),
]
# The second timestamp falls in a daylight saving time gap in America/New_York.
TIMES = [
    datetime(2023, 12, 31, 23, 59, 59, 999999),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 1, 1),
]

SOURCES = ["WAYN", "WAYN", "RTLL", "RTLS", "CFTB", "ARCV", "mdmp", None]
NAMES = [
    *(
        "Тёстов Тест Тестович",
        "ТЕСТОВ  ТЕСТ ТЕСТОВИЧ",
        "Тестов Тест Тестовиx",
        "Тстов Тест Тестович",
        "Тестов Т.Т.",
    ),
    *("Примерова Проба Пробовна", "Примерова Прба Пробвна", "Кратко", " ", "", None),
]
PHONES = [
    *(
        "+70001110001",
        "8 (000) 111-00-01",
        "0001110001",
        "+70001110002",
        "+70001110003",
        "+70001110004",
    ),
    *("+70001110005", "90001110001", "+7000111", "-", "", "someone@example.org", None),
]
CONTACT_TYPES = [
    "NotificPhone",
    "ATMPhone",
    "MobilePersonalPhone",
    "MobileWorkNumber",
    "HomePhone",
    "Fax",
    None,
]
STATUSES = [
    "ordered",
    "in stock",
    "in stock",
    "reserved",
    *["out of stock"] * 4,
    "stopped",
    "Stopped",
    "",
    None,
]
MASTER_PARTY_KEYS = list(range(1, 25))
LOCAL_PARTY_KEYS = list(range(101, 125))
ACCOUNTS = [
    *(f"1511101113001{serial:07d}" for serial in range(1, 20)),
    "1511101113001000001\n",
    "n/a",
]

# Replacement field values used to deliberately corrupt landing lines.
MALFORMED_FIELDS = [
    "",
    "2025-02-30",
    "2025-1-5",
    "TRUE",
    " 7",
    "a|b",
    "2025-01-05\n",
    "2025-01-05",
]


def as_field(value: object) -> str:
    if value is None:
        return ""
    return str(value).lower() if isinstance(value, bool) else str(value)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = Random(seed)
    choice = rng.choice

    def skewed_choice(hot_value, candidates):
        return hot_value if rng.random() < 1 / 3 else choice(candidates)

    def make_period(nullable=False):
        nulls = [None] if nullable else []
        return choice(DAYS + DAYS[:6] + nulls), choice(
            DAYS + [OPEN_END_DATE] * 12 + nulls
        )

    def make_audit_fields():
        return (
            choice(["clerk_a", "clerk_b"]),
            choice([True, False]),
            choice(TIMES) - timedelta(days=choice([0, 0, 0, 5, 400])),
        )

    def make_table(size, row_factory):
        rows = [row_factory() for _ in range(size)]
        rows += rng.choices(rows, k=size // 8)
        rng.shuffle(rows)
        return rows

    def make_counterparty():
        key = skewed_choice(1, MASTER_PARTY_KEYS * 2 + LOCAL_PARTY_KEYS)
        source = "MDMP" if key in MASTER_PARTY_KEYS else choice(SOURCES)
        type_code = choice(["P1"] * 6 + ["C3", "X9", None])
        return (
            key,
            choice(NAMES),
            type_code,
            choice([*DAYS, None]),
            source,
            *make_period(nullable=True),
            *make_audit_fields(),
        )

    def make_contact():
        key = skewed_choice(1, [*MASTER_PARTY_KEYS, *LOCAL_PARTY_KEYS, 999, None])
        source = (
            choice(["MDMP"] * 5 + SOURCES[:1])
            if key in MASTER_PARTY_KEYS
            else choice(SOURCES)
        )
        quality_code = choice(["GOOD", "GOOD;;", "GOOD_REPLACED_CODE", "good", None])
        phone = skewed_choice("+70000000000", PHONES)
        return (
            key,
            *make_period(nullable=True),
            phone,
            choice(CONTACT_TYPES),
            quality_code,
            choice([True, False, None]),
            source,
        )

    def make_master_link():
        key = skewed_choice(101, [*LOCAL_PARTY_KEYS, *MASTER_PARTY_KEYS[:8], None])
        return (
            key,
            choice([*MASTER_PARTY_KEYS, 998, None]),
            *make_period(nullable=True),
            choice(["MDMP", "MDMP", "WAYN", None]),
        )

    def make_account():
        return (
            skewed_choice(ACCOUNTS[0], ACCOUNTS),
            choice(["card", "deposit", None]),
            choice(["ACT", "ACT", "ACT", "FRZ", "CLS", "act"]),
            choice(["011", "011", "022", "999"]),
            choice(["15111", "15111", "16321", "00000"]),
            choice(DAYS),
            choice([*DAYS, OPEN_END_DATE, None, None]),
            choice(["3001", "3001", "3002", "9999"]),
            *make_period(),
            *make_audit_fields(),
        )

    def make_account_link():
        return (
            skewed_choice(1, [*MASTER_PARTY_KEYS, 997]),
            skewed_choice(ACCOUNTS[0], [*ACCOUNTS, "unknown"]),
            *make_period(),
            *make_audit_fields(),
        )

    def make_division():
        return (
            choice(["3001", "3002", "3003"]),
            choice(['Branch "A", east', None]),
            None,
            None,
            None,
            *make_period(),
            *make_audit_fields(),
        )

    def make_balance_account():
        return (
            choice(["151", "163"]),
            choice(["15111", "16321"]),
            choice(["Cards", None]),
            choice("AL"),
            *make_period(),
            *make_audit_fields(),
        )

    def make_account_code():
        type_and_code = choice(
            ["status ACT", "status CLS", "currency 011", "currency 022", "status 999"]
        ).split()
        return (
            *type_and_code,
            choice(["one name", "another"]),
            None,
            *make_period(),
            *make_audit_fields(),
        )

    def make_product_fields():
        timestamps = [
            *TIMES,
            datetime(1969, 12, 31, 23, 59, 59, 500000),
            datetime(1990, 1, 1),
            datetime(1970, 1, 1),
            None,
        ]
        return choice(STATUSES), choice(timestamps[-3:]), choice(timestamps)

    sequence_numbers = iter(rng.sample(range(1, 1000), 320))

    def make_cdc_event():
        captured_at = datetime(2024, 12, 27) + timedelta(
            days=3 * rng.randrange(12), hours=choice([0, 0, 12.5])
        )
        captured_at -= timedelta(microseconds=choice([0, 0, 0, 1]))
        batch_time = datetime.combine(
            captured_at.date(), datetime.min.time()
        ) + timedelta(days=choice([1, 1, 1, 4, 40]))
        batch_time = min(batch_time, datetime(2025, 2, 1))
        return (
            next(sequence_numbers),
            skewed_choice(1, range(2, 40)),
            *make_product_fields(),
            choice("IUUUUUDX"),
            captured_at,
            batch_time,
        )

    def make_snapshot_row():
        return (
            skewed_choice(1, [*range(2, 45), None]),
            *make_product_fields(),
            datetime(2025, 1, choice([5, 14, 20])),
        )

    tables = {
        "counterparty": make_table(200, make_counterparty),
        "counterparty_contact": make_table(400, make_contact),
        "counterparty_x_uniq_counterparty": make_table(110, make_master_link),
        "bank_account": make_table(150, make_account),
        "counterparty_x_account": make_table(150, make_account_link),
        "dict_counterparty_type": [
            (type_code, description, source, DAYS[0], end_date, *make_audit_fields())
            for type_code, description, source, end_date in [
                ("P1", "физическое лицо", "MDMP", DAYS[1]),
                ("P1", "физическое лицо", "MDMP", OPEN_END_DATE),
                ("C3", "организация", "MDMP", OPEN_END_DATE),
                ("C3", "физическое лицо", "RTLL", OPEN_END_DATE),
                ("X9", "физическое лицо", None, OPEN_END_DATE),
            ]
        ],
        "dict_bank_division": make_table(10, make_division),
        "dict_balance_account": make_table(8, make_balance_account),
        "dict_account_code": make_table(16, make_account_code),
        "cdc_tracking_products": make_table(320, make_cdc_event),
        "tracking_products": make_table(150, make_snapshot_row),
    }
    row_factories = {
        "bank_account": make_account,
        "counterparty": make_counterparty,
        "counterparty_x_account": make_account_link,
        "dict_bank_division": make_division,
        "dict_balance_account": make_balance_account,
        "dict_account_code": make_account_code,
        "Bank_Account": make_account,
    }

    def make_landing_line():
        target_table = skewed_choice("bank_account", list(row_factories))
        fields = list(map(as_field, row_factories[target_table]()))
        if rng.random() < 0.4:
            fields[rng.randrange(len(fields))] = choice(MALFORMED_FIELDS)
        return target_table, choice(["|".join(fields)] * 20 + ["", None])

    tables["landing_lines"] = [
        (line_number, DAYS[-1], *row)
        for line_number, row in enumerate(make_table(200, make_landing_line), 1)
    ]
    return tables
