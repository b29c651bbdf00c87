"""Compare every query that has an exact result against its reference SQL in DuckDB."""

from collections import ChainMap
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from importlib import import_module

import pytest

from chronoloom.catalog import (
    JOB_MODULES,
    STEP_QUERY_MODULES,
    Query,
    get_module_queries,
)
from tests.support import (
    assert_matches_sql,
    assert_scalable_plan,
    check_write_plans,
    data_dir,
    force_skew_handling,
)

# Approximate, sampling and ML queries. `tests/jobs` validates these against error bounds and holdout data.
QUERIES_WITHOUT_SQL = {
    "approx_active_products",
    "approx_contact_profile",
    "approx_dwell_quantiles",
    "approx_frequent_phones",
    "approx_source_overlap",
    "sample_products",
    "account_closure_model",
    "contact_quality_model",
    "stock_out_model",
    "party_match_model",
    "master_data_rebuild",
}


def collect_cases(module: str, sql_module: str) -> dict[str, tuple[Query, str]]:
    statements = import_module(sql_module)
    exact_queries = {
        name: query
        for name, query in get_module_queries(module).items()
        if name not in QUERIES_WITHOUT_SQL
    }
    return {
        name: (query, getattr(statements, name.upper()))
        for name, query in exact_queries.items()
    }


CASES = ChainMap(
    *(collect_cases(module, f"{module}_sql") for module in STEP_QUERY_MODULES),
    *(
        collect_cases(module, module.replace(".queries", ".sql"))
        for module in JOB_MODULES
    ),
)


@pytest.fixture(
    scope="module",
    params=["sample", "odd", pytest.param("empty", marks=pytest.mark.exhaustive)],
)
def folder(request, spark):
    """Yield the input directory: sample data, edge-case data with skew handling forced on, or empty tables."""
    with force_skew_handling(spark) if request.param == "odd" else nullcontext():
        yield (
            data_dir("sf0.001")
            if request.param == "sample"
            else request.getfixturevalue(f"{request.param}_dir")
        )


@pytest.fixture(scope="module")
def comparisons(request, spark, folder):
    """Run the selected comparisons concurrently, since each uses only one core on inputs this small."""

    def compare(name: str) -> None:
        query, sql = CASES[name]
        result_df = query(spark, folder)
        assert_scalable_plan(result_df)
        assert_matches_sql(result_df, sql, folder)

    selected_names = (
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    )
    with check_write_plans(), ThreadPoolExecutor(max_workers=6) as pool:
        yield {
            name: pool.submit(compare, name) for name in dict.fromkeys(selected_names)
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CASES)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
