"""Test every query against its reference SQL definition."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from shopcensus import Census, sqlspec
from shopcensus.cli import discover_queries
from shopcensus.jobs.queries import FINANCIAL_YEAR
from shopcensus.settings import DEFAULTS, TIERS
from tests.compare import assert_same_rows, run_sql_definition

QUERIES = discover_queries()
DEFINITIONS = {
    name: (name, DEFAULTS) for name in QUERIES if name in sqlspec.names()
} | {
    "directory_build": ("shop_directory", DEFAULTS),
    "directory_build_configured": ("shop_directory", FINANCIAL_YEAR),
    "directory_build_bucketed": ("shop_directory", DEFAULTS),
    "stored_monthly_rollup": ("monthly_rollup", DEFAULTS),
    "stream_monthly_rollup": ("monthly_rollup", DEFAULTS),
}
STAGES = [
    name for name in DEFINITIONS if QUERIES[name].__module__.endswith("plans.queries")
]
MAIN_QUERIES = [name for name in QUERIES if ".explore." not in QUERIES[name].__module__]
EMPTY_INPUT_ROW_COUNTS = {
    "input_quality_report": 23,
    "stage_table_publish": 46,
    "stage_drop_ledger": 16,
    "screening_funnel": 7,
    "threshold_sensitivity": 25,
    "shop_entry_exit": 12,
    "revenue_change_breakdown": 11,
    "approx_threshold_quantiles": 24,
}


@pytest.fixture(scope="module")
def results(request, spark, screened_census):
    """Return a future for the result of each selected (query, crawl) case.

    Query planning dominates the runtime on tables this small, so the cases run concurrently.
    """
    module_items = [
        item for item in request.session.items if item.module is request.module
    ]
    tests = [item for item in module_items if "results" in item.fixturenames]
    cases = [
        (test.callspec.params["name"], test.callspec.params["crawl"]) for test in tests
    ]
    folders = {crawl: request.getfixturevalue(crawl) for _, crawl in cases}

    def run_query(name, crawl):
        return QUERIES[name](spark, folders[crawl]).toArrow()

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        list(pool.map(screened_census, folders.values()))
        patch.setattr(Census, "of", lambda spark, folder: screened_census(folder))
        return {case: pool.submit(run_query, *case) for case in cases}


@pytest.mark.parametrize(
    ("name", "crawl"),
    [(name, "odd") for name in DEFINITIONS] + [(name, "small") for name in STAGES],
)
def test_query_matches_sql_definition(results, name, crawl, folder):
    definition, settings = DEFINITIONS[name]
    expected = run_sql_definition(definition, folder, settings)
    assert expected.num_rows > 0
    assert_same_rows(results[name, crawl].result(), expected)


@pytest.mark.parametrize(("name", "crawl"), [(name, "empty") for name in MAIN_QUERIES])
def test_query_runs_on_empty_tables(results, name, crawl):
    assert results[name, crawl].result().num_rows == EMPTY_INPUT_ROW_COUNTS.get(name, 0)


@pytest.mark.parametrize(
    ("name", "column", "outcomes"),
    [
        ("outlier_rejects", "is_outlier_price", {True, False}),
        ("item_activity_flags", "is_seasonal_item", {True, False}),
        ("item_activity_flags", "is_count_yearmonth_not_app", {True, False}),
        ("recycled_listing_flags", "is_items_not_unique", {True, False}),
        ("active_shops", "is_parameter_3_not_inc", {True, False}),
        ("price_anomaly_flags", "is_price_anom", {True, False}),
        ("shop_directory", "umkm", set(TIERS)),
        ("monthly_sales_refresh", "change", {"insert", "update", "delete"}),
        ("counter_reset_audit", "kind", {"open", "glitch", "reset"}),
        ("stream_price_swings", "severity", {"flag", "drop"}),
    ],
)
def test_edge_case_data_covers_every_outcome(odd, name, column, outcomes):
    assert set(run_sql_definition(name, odd)[column].to_pylist()) == outcomes
