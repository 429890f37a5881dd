"""Tests for the stages from clean monthly sales to the directory, using hand-calculated values."""

import pytest

from shopcensus import Settings
from shopcensus.columns import LISTING_KEY
from shopcensus.operators import directory, prices, revenue, screening, seasonality
from shopcensus.operators.groups import SkewAwareGroups
from shopcensus.sources import schemas
from tests.rows import FACTS_SCHEMA, make_catalog_entry, table, values


def make_sales_df(spark, units_by_item):
    rows = [
        {"item_id": item_id, "yearmonth": f"2020{month:02d}", "m_sold_adj_final": units}
        for item_id, monthly_units in units_by_item.items()
        for month, units in enumerate(monthly_units, start=1)
    ]
    return table(spark, FACTS_SCHEMA, rows)


def compute_activity_flags(spark, units_by_item):
    index_df = seasonality.item_seasonal_index(make_sales_df(spark, units_by_item))
    return screening.item_activity_flags(index_df)


def compute_identity_flags(spark, unchanged_item_ids):
    """Return recycled-listing flags for item 1 (four variants) and the given unchanged items."""
    entries = [
        make_catalog_entry(
            "2020-01-05",
            f"title {n}",
            sub_name=f"sub {n % 3}",
            sub_sub_name=f"leaf {n % 3}",
        )
        for n in range(4)
    ]
    entries += [
        make_catalog_entry("2020-01-05", "pot", item_id=item_id)
        for item_id in unchanged_item_ids
    ]
    sales_df = make_sales_df(
        spark, {item_id: [1] for item_id in [1, *unchanged_item_ids]}
    )
    variants_df = screening.listing_variants(
        table(spark, schemas.CATALOG, entries * 2), sales_df
    )
    return screening.recycled_listing_flags(variants_df)


def test_shop_with_one_stable_listing_passes_activity_check(spark):
    activity_df = compute_activity_flags(
        spark, {1: [10] * 5, 2: [0, 0, 0, 0, 50], 3: [0, 0, 0, 40], 4: [0] * 6}
    )
    flag_cols = [
        "is_seasonal_item",
        "is_count_yearmonth_not_app",
        "is_parameter_1_2_not_app",
    ]
    assert values(activity_df, "item_id", "variance", *flag_cols) == [
        (1, 0, False, False, -1),
        (2, 4, True, False, 1),
        (3, 3, False, True, 1),
    ]
    (shop,) = screening.shop_activity_score(activity_df).collect()
    assert (shop.s_p_1_pre, shop.c_item, shop.sum_p_1, shop.is_p1_p2_not_inc) == (
        1,
        3,
        -1,
        False,
    )


def test_variance_at_threshold_is_not_flagged_as_seasonal(spark):
    activity_df = compute_activity_flags(
        spark, {1: [1, 1, 1, 1, 14], 2: [0, 0, 0, 9, 101]}
    )
    assert values(activity_df, "variance", "is_seasonal_item") == [
        (2.09, False),
        (3.25, False),
    ]


@pytest.mark.parametrize(("plain_items", "vote"), [(4, (0, True)), (5, (-1, False))])
def test_identity_score_counts_every_variant_and_excludes_shop_on_tie(
    spark, plain_items, vote
):
    score_df = screening.shop_identity_score(
        compute_identity_flags(spark, range(2, 2 + plain_items))
    )
    assert values(score_df, "pre_score_parameter_3_shop", "is_parameter_3_not_inc") == [
        vote
    ]


@pytest.mark.parametrize(("excluded", "kept"), [((), [1]), (("201912",), [])])
def test_listing_variants_require_dated_catalog_row(spark, excluded, kept):
    entries = [
        make_catalog_entry("2019-12-31 23:59", "pot", item_id=1),
        make_catalog_entry(None, "pan", item_id=3),
    ]
    variants_df = screening.listing_variants(
        table(spark, schemas.CATALOG, entries),
        make_sales_df(spark, {1: [1], 2: [1], 3: [1]}),
        Settings(catalog_excluded_months=excluded),
    )
    assert values(variants_df, "item_id") == kept


def test_active_shop_has_no_item_months_when_its_stable_listing_is_recycled(spark):
    activity_df = compute_activity_flags(spark, {1: [10] * 5})
    recycled_df = compute_identity_flags(spark, range(2, 7))
    shops_df = screening.active_shops(
        screening.shop_activity_score(activity_df),
        screening.shop_identity_score(recycled_df),
    )
    items_df = screening.active_items(shops_df, activity_df, recycled_df)
    assert values(items_df, "shop_id", "item_id") == [(1, None)]
    sales_df = make_sales_df(spark, {1: [1], None: [1]})
    assert screening.active_item_months(
        sales_df, items_df, SkewAwareGroups(LISTING_KEY)
    ).isEmpty()


def test_items_are_kept_flagged_or_dropped_by_price_range(spark):
    min_prices = {1: 6, 2: 5, 3: 2, 4: 1}
    rows = [
        {"item_id": item_id, "price": p}
        for item_id, low in min_prices.items()
        for p in (low, 100, None)
    ]
    rows += [{"item_id": 5, "price": 0}, {"item_id": 6, "price": None}]
    flagged_df = prices.price_anomaly_flags(
        prices.item_price_range(table(spark, FACTS_SCHEMA, rows))
    )
    expected = [(1, 94, False), (2, 95, True), (3, 98, True)]
    assert values(flagged_df, "item_id", "perc_range", "is_price_anom") == sorted(
        expected * 3
    )
    clean_df = prices.clean_item_months(flagged_df)
    assert (
        values(clean_df, "item_id", "q_1", "year_month") == [(1, 29.5, "Jan 2020")] * 3
    )


def test_drops_listings_with_more_than_two_parent_categories(spark):
    parents = {1: ["A", "B", None], 2: ["A", "a", ""]}
    rows = [
        {"item_id": item_id, "parent_name": name}
        for item_id in parents
        for name in parents[item_id]
    ]
    result_df = prices.drop_category_drift(table(spark, FACTS_SCHEMA, rows))
    assert values(result_df, "item_id", "c_parent_name") == [(1, 2)] * 3


def test_volatility_weights_months_by_item_row_count(spark):
    rows = [
        {"omset": 100},
        {"omset": 200, "item_id": 2},
        {"omset": 600, "yearmonth": "202002"},
    ]
    facts_df = table(spark, FACTS_SCHEMA, rows)
    index_df = revenue.shop_seasonal_index(revenue.shop_monthly_revenue(facts_df))
    assert values(index_df, "average_in_ayear") == [450, 450]
    assert (
        values(revenue.shop_revenue_variance(facts_df, index_df), "variance")
        == [0.11] * 3
    )
    volatility_df = revenue.shop_revenue_volatility(facts_df)
    assert values(volatility_df, "avg_new", "seasonal_ratio_new", "var_omset_new") == [
        (600, 0.5, 0.05556),
        (600, 0.5, 0.05556),
        (600, 1, 0.05556),
    ]


def test_tier_upper_bounds_are_inclusive(spark):
    turnovers = [bound + offset for bound in (3e8, 2.5e9, 5e10) for offset in (0, 1)]
    rows = [
        {"shop_id": shop_id, "omset": turnover}
        for shop_id, turnover in enumerate(turnovers)
    ]
    actual = values(
        directory.shop_turnover(table(spark, FACTS_SCHEMA, rows)), "shop_id", "umkm"
    )
    assert actual == list(
        enumerate(["mikro", "kecil", "kecil", "menengah", "menengah", "besar"])
    )


def test_directory_has_one_row_per_matching_profile(spark):
    facts_df = table(
        spark,
        FACTS_SCHEMA,
        [{"shop_id": shop_id, "omset": 5} for shop_id in (1, 2, None)],
    )
    profiles_df = table(
        spark, schemas.PROFILES, [{"shop_id": shop_id} for shop_id in (1, 1, 3, None)]
    )
    directory_df = directory.shop_directory(
        directory.shop_turnover(facts_df), profiles_df
    )
    assert values(directory_df, "shop_id", "annual_turnover") == [(1, 5), (1, 5)]
