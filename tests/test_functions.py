from datetime import date, datetime, timedelta, timezone
from hashlib import sha256

from pyspark.sql import functions as F

from chronoloom.functions.hashing import content_hash, epoch_text
from chronoloom.functions.text import canonical_phone, compact_name, is_placeholder
from chronoloom.functions.times import (
    calendar_columns,
    truncate_to_hour,
    instant,
    format_timestamp_micros,
    format_timestamp,
)
from chronoloom.functions.validity import EFFECTIVE_TO, EFFECTIVE_FROM, is_valid_at
from chronoloom.plans.warehouse.log import HASHED_FIELDS
from tests.support import create_df


def evaluate_expression(spark, expression, inputs, data_type):
    return dict(
        create_df(spark, zip(inputs), f"x {data_type}")
        .select("x", expression)
        .collect()
    )


def test_epoch_text_is_the_shortest_plain_decimal(spark):
    expected = {
        datetime(2024, 12, 2, 10, 19, 44): "1733134784",
        datetime(2024, 12, 2, 10, 19, 44, 820000): "1733134784.82",
        datetime(2024, 3, 10, 2, 30): "1710037800",
        datetime(1970, 1, 1): "0",
        datetime(1970, 1, 1, 0, 0, 0, 1): "0.000001",
        datetime(1969, 12, 31, 23, 59, 58, 500000): "-1.5",
        datetime(9999, 12, 31, 23, 59, 59, 999999): "253402300799.999999",
    }
    rows = (
        create_df(spark, zip(expected), "x timestamp_ntz")
        .select(epoch_text("x"))
        .collect()
    )
    assert [text for (text,) in rows] == list(expected.values())


def test_content_hash_replaces_nulls_with_sentinels(spark):
    schema = "status_nm string, create_dttm timestamp_ntz, update_dttm timestamp_ntz, operation_type string"
    df = create_df(
        spark,
        [(None, None, datetime(1970, 1, 1, 0, 0, 10), "U"), ("нет ", None, None, "D")],
        schema,
    )
    hashes = [digest for (digest,) in df.select(content_hash(HASHED_FIELDS)).collect()]
    assert hashes == [
        sha256(text.encode()).hexdigest()
        for text in ("#$%^&63115200010U", "нет 631152000631152000D")
    ]


def test_timestamp_in_session_dst_gap_is_not_shifted(spark):
    timestamp = instant(
        datetime(2024, 3, 10, 5, 30, 0, 120000, tzinfo=timezone(timedelta(hours=3)))
    )
    row = (
        spark.range(1)
        .select(
            format_timestamp(timestamp),
            format_timestamp_micros(timestamp),
            truncate_to_hour(timestamp),
        )
        .first()
    )
    assert tuple(row) == (
        "2024-03-10 02:30:00",
        "2024-03-10 02:30:00.120000",
        datetime(2024, 3, 10, 2),
    )


def test_calendar_uses_sunday_based_weekdays_and_iso_weeks(spark):
    sunday = date(2024, 12, 29)
    monday = date(2024, 12, 30)
    calendar_df = create_df(spark, [(sunday,), (monday,)], "x date").select(
        calendar_columns("x")
    )
    assert [tuple(row) for row in calendar_df.collect()] == [
        (20241229, sunday, 2024, 4, 12, 52, 29, 0, False, True, 2024),
        (20241230, monday, 2024, 4, 12, 1, 30, 1, True, False, 2024),
    ]


def test_expiring_version_is_still_valid_at_exactly_midnight(spark):
    boundary = date(2025, 2, 1)
    rows = [("old", date.min, boundary), ("new", boundary, date.max)]
    versions_df = create_df(
        spark, rows, f"name string, {EFFECTIVE_FROM} date, {EFFECTIVE_TO} date"
    )
    assert versions_df.where(is_valid_at(datetime(2025, 2, 1))).select(
        "name"
    ).collect() == [("old",)]
    assert versions_df.where(is_valid_at(datetime(2025, 2, 1, 0, 0, 1))).select(
        "name"
    ).collect() == [("new",)]


def test_phone_formats_normalize_to_one_canonical_form(spark):
    # Synthetic phone numbers.
    equivalent_phones = ["+70001112233", "8 (000) 111-22-33", "0001112233"]
    invalid_phones = [
        "90001112233",
        "000111223",
        "+7000111223344",
        "٠٠٠١١١٢٢٣٣",
        "",
        None,
    ]
    expected = {
        **dict.fromkeys(equivalent_phones, "+70001112233"),
        "7001112233": "+77001112233",
        **dict.fromkeys(invalid_phones),
    }
    assert (
        evaluate_expression(spark, canonical_phone("x"), expected, "string") == expected
    )
    placeholders = {
        "+70000000000": True,
        "89999999999": True,
        "+70000000001": False,
        "-": False,
    }
    assert (
        evaluate_expression(
            spark, is_placeholder(canonical_phone("x")), placeholders, "string"
        )
        == placeholders
    )


def test_compact_name_normalizes_only_case_spaces_and_cyrillic_yo(spark):
    assert (
        spark.range(1).select(compact_name(F.lit(" ТЁСТОВ  Т.\tТ. "))).first()[0]
        == "тестовт.\tт."
    )
