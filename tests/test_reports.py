"""Tests for the reports and audits, using hand-calculated expected values."""

import pytest

from shopcensus import Settings
from shopcensus.audits.counters import elapsed_time_sales
from shopcensus.audits.inputs import compute_month_coverage
from shopcensus.audits.spellings import standardize_spellings
from shopcensus.columns import LOCATION_COLS
from shopcensus.operators import directory
from shopcensus.reports import market, price_index, regions, shops, sizes
from shopcensus.sources import schemas
from tests.rows import FACTS_SCHEMA, make_scrape, table, values

SPRING_SETTINGS = Settings(last_month="202004")


def sale(month, price=1, units=1, **overrides):
    measures = {"price": price, "m_sold_adj_final": units, "omset": price * units}
    return {"yearmonth": month, **measures, **overrides}


def test_concentration_counts_tied_shops_individually(spark):
    revenues = [1] * 11 + [9, 0]
    facts_df = table(
        spark,
        FACTS_SCHEMA,
        [{"shop_id": n, "omset": x} for n, x in enumerate(revenues)],
    )
    (result,) = market.concentration(facts_df).collect()
    assert result[1:] == pytest.approx((12, 20, 92 / 400, 18 / 20, 88 / 240))


def test_entry_exit_counts_entering_stopping_and_resuming_shops(spark):
    sales = [sale(month, shop_id=1) for month in ("201912", "202001", "202003")]
    sales += [sale("202002", shop_id=2), sale("202003", units=0, shop_id=2)]
    result_df = market.shop_entry_exit(
        table(spark, FACTS_SCHEMA, sales), SPRING_SETTINGS
    )
    assert values(
        result_df, "yearmonth", "continuing", "entering", "resuming", "stopping"
    ) == [
        ("202001", 1, 0, 0, 0),
        ("202002", 0, 1, 0, 1),
        ("202003", 0, 0, 1, 1),
        ("202004", 0, 0, 0, 1),
    ]


def test_chained_index_links_only_consecutive_months(spark):
    sales = [sale("202001", 10), sale("202002", 80), sale("202004", 1)]
    sales += [sale("202001", 600, item_id=2), sale("202002", 300, item_id=2)]
    result = sorted(
        price_index.chained_index(
            table(spark, FACTS_SCHEMA, sales), SPRING_SETTINGS
        ).collect()
    )
    assert [row.matched_items for row in result] == [0, 2, 0, 0]
    assert [row.price_index for row in result] == pytest.approx([100, 200, 200, 200])


def test_null_category_counts_in_total_but_is_never_main_category(spark):
    sales = [(1, None, 6), (1, "b", 2), (1, "B", 2), (2, None, 5)]
    rows = [
        {"shop_id": shop_id, "parent_name": name, "omset": x}
        for shop_id, name, x in sales
    ]
    result_df = shops.main_category(table(spark, FACTS_SCHEMA, rows))
    assert values(result_df, *result_df.columns) == [
        (1, "B", 2, 0.2, 2),
        (2, None, None, None, 0),
    ]


def test_region_totals_deduplicate_shops_preferring_non_null_location(spark):
    facts_df = table(
        spark, FACTS_SCHEMA, [{"shop_id": 1, "omset": 10}, {"shop_id": 2, "omset": 30}]
    )
    profiles = [{"shop_id": 1}, {"shop_id": 1, "provinsi": "North"}, {"shop_id": 2}]
    directory_df = directory.shop_directory(
        directory.shop_turnover(facts_df), table(spark, schemas.PROFILES, profiles)
    )
    totals_df = regions.region_totals(directory_df).filter("depth < 2 AND umkm = 'all'")
    assert values(totals_df, "depth", "provinsi", "shops", "median_turnover") == [
        (0, None, 2, 20),
        (1, None, 1, 30),
        (1, "North", 1, 10),
    ]


def test_annualising_partial_year_turnover_can_raise_tier(spark):
    facts_df = table(spark, FACTS_SCHEMA, [sale("202007", 1e8), sale("202012", 1e8)])
    assert sizes.annualised_turnover(facts_df).collect() == [
        (1, 6, 2e8, "mikro", 4e8, "kecil")
    ]


def test_gap_month_is_flagged_even_if_no_listing_spans_it(spark):
    scrapes = [make_scrape("2020-01-31", 0, 0), make_scrape("2020-03-01", 0, 0)]
    scrapes.append(make_scrape("2020-05-01", 0, 0, item_id=2))
    gaps_df = compute_month_coverage(table(spark, schemas.SNAPSHOTS, scrapes)).filter(
        "is_gap"
    )
    assert values(gaps_df, "yearmonth", "listings_expected", "coverage") == [
        ("202002", 1, 0),
        ("202004", 0, None),
    ]


def test_counter_increase_is_prorated_across_months(spark):
    scrapes = [make_scrape("2020-01-31", 1, 10), make_scrape("2020-03-01", 1, 70)]
    result = sorted(
        elapsed_time_sales(table(spark, schemas.SNAPSHOTS, scrapes)).collect()
    )
    assert [(row.yearmonth, row.covered_days) for row in result] == [
        ("202001", 1),
        ("202002", 29),
    ]
    assert [row.units for row in result] == pytest.approx([2, 58])


def test_names_are_standardized_to_most_frequent_spelling_within_parent_region(spark):
    locations = [("North", "Hill")] * 2 + [("NORTH ", "HILL"), ("South", "HILL")]
    profiles_df = table(
        spark,
        schemas.PROFILES,
        [dict(zip(LOCATION_COLS, location)) for location in locations],
    )
    result_df = standardize_spellings(profiles_df, LOCATION_COLS)
    assert values(result_df, "provinsi", "standard_provinsi", "standard_kabupaten") == [
        ("NORTH ", "North", "Hill"),
        ("North", "North", "Hill"),
        ("South", "South", "HILL"),
    ]
