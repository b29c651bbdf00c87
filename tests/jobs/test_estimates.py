"""Check that approximate aggregates and samples stay within their error bounds of the exact results."""

import math
from bisect import bisect_left, bisect_right
from itertools import combinations

import pytest

from chronoloom.plans.phones import queries as phones
from chronoloom.plans.phones.rules import SOURCES
from chronoloom.plans.products import queries as products
from chronoloom.plans.products.sql import DAYS
from chronoloom.plans.warehouse.sql import CHANGES, IN_ORDER
from tests.support import bag, data_dir, run_duckdb_query


@pytest.fixture(params=["sf0.1", "odd_dir", "empty_dir"])
def folder(request):
    return (
        request.getfixturevalue(request.param)
        if request.param.endswith("_dir")
        else data_dir(request.param)
    )


def is_close(estimate: int, truth: int, share: float = 0.05) -> bool:
    return abs(estimate - truth) <= max(share * truth, 2 if truth else 0)


def test_contact_profile(spark, folder):
    measures = "count(*), count(*) - count(contact_desc), count(DISTINCT counterparty_rk), count(DISTINCT contact_desc)"
    sql = f"SELECT grouping(src_cd) = 1, src_cd, {measures} FROM counterparty_contact GROUP BY ROLLUP (src_cd)"
    expected = {row[:2]: row[2:] for row in run_duckdb_query(folder, sql)}
    actual = phones.approx_contact_profile(spark, folder).collect()
    assert bag(row[:2] for row in actual) == bag(expected)
    for row in actual:
        n_rows, n_nulls, n_parties, n_values = expected[row[:2]]
        assert (row.n_rows, row.n_null_values) == (n_rows, n_nulls)
        assert is_close(row.approx_parties, n_parties) and is_close(
            row.approx_values, n_values
        )


def test_frequent_phones(spark, folder):
    exact_counts = dict(
        run_duckdb_query(
            folder,
            "SELECT contact_desc, count(contact_desc) FROM counterparty_contact GROUP BY ALL",
        )
    )
    total = sum(exact_counts.values())
    actual = phones.approx_frequent_phones(spark, folder).collect()
    assert {
        value for value, n_rows in exact_counts.items() if n_rows > 0.001 * total
    } <= {row.contact_desc for row in actual}
    for value, estimate, total_rows in actual:
        assert (
            exact_counts[value] >= 0.0005 * total >= abs(estimate - exact_counts[value])
            and total_rows == total
        )


def test_source_overlap(spark, folder):
    sql = "SELECT src_cd, list(contact_desc) FROM counterparty_contact WHERE contact_desc IS NOT NULL GROUP BY ALL"
    values = {
        source: set(contacts)
        for source, contacts in run_duckdb_query(folder, sql)
        if source in SOURCES
    }
    actual = phones.approx_source_overlap(spark, folder).collect()
    assert sorted(row[:2] for row in actual) == list(combinations(sorted(values), 2))
    for a, b, union, intersection in actual:
        tolerance = max(0.02 * len(values[a] | values[b]), 2)
        assert abs(union - len(values[a] | values[b])) <= tolerance
        assert abs(intersection - len(values[a] & values[b])) <= tolerance
        assert 0 <= intersection <= union


def test_active_products(spark, folder):
    rolling_counts = ", ".join(
        f"count(DISTINCT id) FILTER (load_dttm::DATE > date_actual - {days})"
        for days in (1, 7, 28)
    )
    expected_rows = run_duckdb_query(
        folder,
        f"""SELECT date_actual, count(*) FILTER (load_dttm::DATE = date_actual), {rolling_counts}
            FROM {DAYS} JOIN cdc_tracking_products ON load_dttm::DATE <= date_actual GROUP BY 1 ORDER BY 1""",
    )
    for actual, expected in zip(
        sorted(products.approx_active_products(spark, folder).collect()),
        expected_rows,
        strict=True,
    ):
        assert actual[:2] == expected[:2] and all(
            map(is_close, actual[2:], expected[2:])
        )


def test_dwell_quantiles(spark, folder):
    dwell_times = run_duckdb_query(
        folder,
        f"""SELECT status_nm, list(stay ORDER BY stay)
            FROM (SELECT *, (epoch_us(lead(load_dttm) OVER ({IN_ORDER})) - epoch_us(load_dttm)) / 1e6 AS stay
                  FROM {CHANGES})
            WHERE operation_type <> 'D' AND stay IS NOT NULL GROUP BY ALL""",
    )
    actual = {
        status: stats
        for status, *stats in products.approx_dwell_quantiles(spark, folder).collect()
    }
    assert len(actual) == len(dwell_times)
    for status, sorted_durations in dwell_times:
        n_durations, *quantiles = actual[status]
        assert n_durations == len(sorted_durations) and quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(sorted_durations, value) + 1
            max_rank = bisect_right(sorted_durations, value)
            tolerance = 0.005 * n_durations + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= probability * n_durations
                <= max_rank + tolerance
            )


def test_samples_have_expected_size_across_id_ranges_and_keep_full_histories(spark):
    folder = data_dir("sf0.1")
    log = run_duckdb_query(
        folder,
        "SELECT change_seq, id, status_nm, operation_type, load_dttm FROM cdc_tracking_products",
    )
    sample = products.sample_products(spark, folder).collect()
    ten_percent_ids = {row.id for row in sample}
    one_percent_ids = {row.id for row in sample if row.in_one_percent}
    assert bag(sample) == bag(
        (*row, row[1] in one_percent_ids) for row in log if row[1] in ten_percent_ids
    )
    ids = sorted({row[1] for row in log})
    for subset in (ids, ids[: len(ids) // 2], ids[len(ids) // 2 :]):
        for fraction, sampled_ids in ((0.1, ten_percent_ids), (0.01, one_percent_ids)):
            deviation = abs(
                len(sampled_ids.intersection(subset)) - fraction * len(subset)
            )
            assert deviation <= 4 * math.sqrt(fraction * (1 - fraction) * len(subset))


def test_sample_membership_depends_only_on_product_id_and_seed(spark):
    def get_sampled_ids(scale: str, seed: int) -> set[int]:
        return {
            row.id
            for row in products.sample_products(spark, data_dir(scale), seed).collect()
        }

    def get_all_ids(scale: str) -> set[int]:
        return {
            key
            for (key,) in run_duckdb_query(
                data_dir(scale), "SELECT id FROM cdc_tracking_products"
            )
        }

    small = get_all_ids("sf0.001")
    large = get_all_ids("sf0.01")
    assert (
        get_sampled_ids("sf0.001", 42) & large
        == get_sampled_ids("sf0.01", 42) & small
        != get_sampled_ids("sf0.01", 43) & small
    )
