"""Test the pipeline from raw scrapes to clean monthly sales against hand-computed values."""

import pytest

from shopcensus import Settings
from shopcensus.operators import gaps, outliers, rollup
from shopcensus.sources import schemas
from tests.rows import FACTS_SCHEMA, at, make_census, make_scrape, table, values


def test_counters_are_reconciled(spark):
    counters = [(5, 3), (3, 5), (None, 9), (7, None), (0, 0), (0, -1)]
    scrapes_df = table(
        spark, schemas.SNAPSHOTS, [make_scrape(None, *pair) for pair in counters]
    )
    actual = rollup.reconcile_counters(scrapes_df).collect()
    assert {
        (row.sold, row.sold_historical): (row.pre_sold_adj, row.verdict)
        for row in actual
    } == {
        (5, 3): (5, "raised"),
        (3, 5): (5, "kept"),
        (None, 9): (9, "kept"),
        (7, None): (None, "no_counter"),
        (0, 0): (0, "not_positive"),
        (0, -1): (0, "not_positive"),
    }


def test_monthly_rollup_uses_max_counters_mean_timestamp_and_median_price(spark):
    census = make_census(
        spark,
        make_scrape("2020-01-10 00:00:00.999", 5, 3, price=100),
        make_scrape("2020-01-12 00:00:01", None, 9, price=300),
        make_scrape("2020-01-20", 7, None),
        make_scrape("2020-01-25", 0, 0),
    )
    actual = values(
        census.monthly_rollup, "sold30_adj", "sold_adj", "price", "scraper_timestamp"
    )
    assert actual == [(5, 9, 200, at("2020-01-11 00:00:01"))]


def test_monthly_median_price_is_computed_across_categories(spark):
    census = make_census(
        spark,
        make_scrape("2020-01-31 23:59:59", 1, 1, price=10),
        make_scrape("2020-01-01", 1, 1, price=20, sub_name="Pans"),
        make_scrape("2020-01-02", 1, 1, price=90, sub_name=None),
    )
    assert values(census.monthly_rollup, "yearmonth", "price") == [("202001", 20)] * 3


def test_monthly_units_are_prorated_from_adjacent_intervals(spark):
    census = make_census(
        spark,
        make_scrape("2020-01-11", 41, 100),
        make_scrape("2020-02-11", 60, 162),
        make_scrape("2020-03-11", 30, 192),
    )
    columns = [
        "m_sold",
        "day_1st",
        "day_2nd",
        "days_m_sold",
        "next_m_sold",
        "nextd_m_sold",
    ]
    assert values(
        census.monthly_sales, "yearmonth", *columns, "m_sold_adj", "omset"
    ) == [
        ("202001", 41, 10, 22, 41, 62, 32, 53, 53_000),
        ("202002", 62, 10, 20, 31, 30, 30, 40, 40_000),
        ("202003", 30, 10, 22, 29, 30, 29, 33, 33_000),
    ]


def test_decreasing_counter_yields_zero_sales(spark):
    census = make_census(
        spark, make_scrape("2020-01-11", 41, 100), make_scrape("2020-02-11", 5, 5)
    )
    actual = values(
        census.monthly_sales, "yearmonth", "preprepre_m_sold", "m_sold", "m_sold_adj"
    )
    assert actual == [("202001", 41, 41, 10), ("202002", -95, 0, 0)]


def test_zero_day_interval_yields_null_estimate(spark):
    census = make_census(
        spark, make_scrape("2020-01-30", 60, 100), make_scrape("2020-03-01", 20, 130)
    )
    assert values(census.monthly_sales, "days_m_sold", "m_sold_adj") == [
        (0, None),
        (60, 59),
    ]
    assert values(census.gap_month_impute, "yearmonth") == ["202001"]


def test_max_long_counter_does_not_overflow(spark):
    census = make_census(
        spark, make_scrape("2020-01-21", 1, 1), make_scrape("2020-02-21", 1, 2**63 - 1)
    )
    assert values(census.item_activity_flags, "c_yearmonth") == [2]


@pytest.mark.parametrize(
    ("first_scrape", "expected"),
    [
        ("2020-07-11", [("202007", 95, 95), ("202008", None, 84), ("202009", 124, 40)]),
        ("2020-08-11", [("202008", 95, 84), ("202008", 95, 95), ("202009", 124, 40)]),
    ],
    ids=["missed", "observed after all"],
)
def test_imputation_splits_september_sales_with_august(spark, first_scrape, expected):
    census = make_census(
        spark, make_scrape(first_scrape, 41, 100), make_scrape("2020-09-11", 50, 224)
    )
    actual = values(
        census.gap_month_impute, "yearmonth", "m_sold_adj", "m_sold_adj_final"
    )
    assert actual == expected


def test_august_is_imputed_only_for_listings_scraped_in_september(spark):
    census = make_census(
        spark,
        make_scrape("2020-09-11", 41, 41, item_id=1, price=7, sub_name="Pans"),
        make_scrape("2020-07-11", 41, 41, item_id=2),
        make_scrape("2020-10-11", 41, 82, item_id=2),
    )
    august_df = census.gap_month_impute.filter("yearmonth = '202008'")
    assert values(august_df, "item_id", "sub_name", "price", "omset") == [
        (1, "Pans", 7, 23 * 7)
    ]


def test_december_gap_is_imputed_from_january(spark):
    census = make_census(
        spark, make_scrape("2021-01-11", 41, 41), settings=Settings(gap_month="202012")
    )
    actual = values(census.gap_month_impute, "yearmonth", "m_sold_adj_final")
    assert actual == [("202012", 24), ("202101", 8)]


def test_gap_spine_fans_out_month_with_two_categories_to_four_rows(spark):
    census = make_census(
        spark,
        make_scrape("2020-03-01", 1, 1),
        make_scrape("2020-03-09", 1, 2, sub_name="X"),
    )
    spine_df = gaps.gap_spine(census.monthly_sales, census.items, "202008")
    assert values(spine_df, "yearmonth") == ["202003"] * 4 + ["202008"]


def test_gap_spine_nulls_all_keys_of_estimate_with_null_shop_id(spark):
    census = make_census(spark, make_scrape("2020-03-01", 6, 6, shop_id=None))
    spine_df = gaps.gap_spine(census.monthly_sales, census.items, "202008")
    assert values(spine_df, "item_id", "yearmonth", "m_sold") == [
        (None, None, 6),
        (1, "202003", None),
        (1, "202008", None),
    ]


def test_growth_skips_imputed_month_and_uses_pre_imputation_units(spark):
    census = make_census(
        spark,
        make_scrape("2020-07-11", 41, 100),
        make_scrape("2020-09-11", 50, 224),
        make_scrape("2020-10-11", 50, 286),
    )
    assert values(census.sales_growth, "yearmonth", "m_sold_adj", "ch_m_sold_adj") == [
        ("202007", 95, None),
        ("202008", None, None),
        ("202009", 82, None),
        ("202010", 66, 66 / 82 - 1),
    ]


@pytest.mark.parametrize(
    ("highest", "dropped"), [(100, [100]), (16, []), (16 + 1e-10, [])]
)
def test_only_prices_outside_iqr_fences_are_outliers(spark, highest, dropped):
    rows = [
        {"price": price, "sub_name": None} for price in (10, 11, 12, 13, highest, None)
    ]
    growth_df = table(spark, f"{FACTS_SCHEMA}, ch_m_sold_adj double", rows)
    flagged_df = outliers.flag_outliers(
        growth_df, outliers.category_month_fences(growth_df)
    )
    assert set(values(flagged_df, "price_low", "price_high", "growth_low")) == {
        (8, 16, None)
    }
    assert values(outliers.select_outliers(flagged_df), "price") == dropped
