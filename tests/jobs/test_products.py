"""Tests for the product reports, using one product with a change history small enough to verify by hand."""

from datetime import date, datetime, timedelta

import pytest

from chronoloom.plans.products import daily, sequences
from chronoloom.plans.quality.products import find_invalid_transitions
from chronoloom.sources.schemas import CHANGE_LOG_SCHEMA
from tests.support import bag, create_df

SECONDS_PER_DAY = 86_400


def noon(day: int) -> datetime:
    return datetime(2024, 1, day, 12)


PRODUCT_CHANGES = [
    (1, "I", "ordered"),
    (2, "U", "out of stock"),
    (3, "U", "out of stock"),
    (5, "U", "in stock"),
    (6, "D", "in stock"),
    (8, "U", "stopped"),
    (9, "I", "ordered"),
    (10, "U", "out of stock"),
    (12, "U", "out of stock"),
]


@pytest.fixture(scope="module")
def log(spark):
    rows = [
        (day, 7, status, None, None, operation, noon(day), noon(day + 1))
        for day, operation, status in PRODUCT_CHANGES
    ]
    return create_df(spark, rows[::-1] + rows[:3], CHANGE_LOG_SCHEMA)


def test_open_stock_out_duration_ends_at_last_capture_time(log):
    assert bag(sequences.compute_stock_out_durations(log)) == bag(
        [
            (7, 1, noon(2), noon(5), "in stock", 2, 3 * SECONDS_PER_DAY),
            (7, 2, noon(10), None, None, 2, 2 * SECONDS_PER_DAY),
        ]
    )


def test_lifecycle_starts_after_delete_and_on_every_insert(log):
    lifecycles_df = sequences.build_lifecycles(log).select(
        "life_no", "n_changes", "first_in_stock_dttm", "last_status", "outcome"
    )
    assert bag(lifecycles_df) == bag(
        [
            (1, 5, noon(5), "in stock", "deleted"),
            (2, 1, None, "stopped", "replaced"),
            (3, 3, None, "out of stock", "live"),
        ]
    )


def test_daily_stock_forward_fills_status_and_excludes_deleted_products(log):
    status_by_date = dict(
        daily.count_daily_stock_by_status(log)
        .select("date_actual", "status_nm")
        .collect()
    )
    statuses = [status_by_date.get(date(2024, 1, day)) for day in range(3, 9)]
    assert statuses == [
        "out of stock",
        "out of stock",
        "in stock",
        None,
        None,
        "stopped",
    ]


def test_lead_time_upper_bound_is_inclusive(log):
    events_df = sequences.filter_orders_and_arrivals(log)
    for max_lead_time, lead_seconds in [
        (timedelta(days=4), 4 * SECONDS_PER_DAY),
        (timedelta(days=4, microseconds=-1), None),
    ]:
        lead_times_df = sequences.lead_times(events_df, max_lead_time).select(
            "order_seq", "lead_seconds"
        )
        assert bag(lead_times_df) == bag([(1, lead_seconds), (9, None)])


def test_invalid_transitions_report_the_violated_rule(log):
    assert bag(find_invalid_transitions(log).select("change_seq", "rule")) == bag(
        [
            (3, "empty_update"),
            (8, "change_without_insert"),
            (9, "insert_while_live"),
            (12, "empty_update"),
        ]
    )
