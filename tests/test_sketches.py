"""Test that sketch-based approximations stay within their error bounds."""

import math
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, to_timestamp

from shopcensus import Inputs, sqlspec
from shopcensus.columns import CATEGORY_MONTH_KEY
from shopcensus.operators.joins import union_all
from shopcensus.sketches import counts, overlap, queries
from shopcensus.sources.scratch import materialize
from tests.compare import run_sql_definition, run_sql


def is_near_quantile(estimate, values, probability):
    sorted_values = np.sort(values)
    rank_tolerance = 0.001 * len(values)
    min_rank = max(math.floor(probability * len(values) - rank_tolerance), 1)
    max_rank = min(
        math.ceil(probability * len(values) + rank_tolerance) + 1, len(values)
    )
    return sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


@pytest.mark.parametrize("crawl", ["odd", "large"])
def test_approx_price_quartiles_within_error_bounds(spark, folder):
    prices = run_sql(
        f"SELECT {', '.join(CATEGORY_MONTH_KEY)}, list(price) AS prices "
        f"FROM ({sqlspec.build_statement('gap_month_impute')}) WHERE price IS NOT NULL GROUP BY ALL",
        folder,
    )
    prices_by_group = {
        tuple(row.values())[:4]: row["prices"] for row in prices.to_pylist()
    }
    for row in queries.approx_price_fences(spark, folder).collect():
        group_prices = prices_by_group.pop(row[:4])
        assert row.priced_rows == len(group_prices)
        assert is_near_quantile(row.price_q1, group_prices, 0.25)
        assert is_near_quantile(row.price_q3, group_prices, 0.75)
        margin = 1.5 * (row.price_q3 - row.price_q1)
        assert (row.price_low, row.price_high) == (
            row.price_q1 - margin,
            row.price_q3 + margin,
        )
    assert not prices_by_group


@pytest.mark.parametrize("crawl", ["odd", "small"])
def test_approx_threshold_quantiles_within_error_bounds(spark, folder, shared_stages):
    def load_measure(query_name, measure, keys):
        return (
            run_sql_definition(query_name, folder)
            .to_pandas()
            .drop_duplicates(keys)[measure]
        )

    measures = {
        "variance": load_measure(
            "item_seasonal_variance", "variance", ["shop_id", "item_id"]
        ),
        "perc_range": load_measure(
            "item_price_range", "perc_range", ["shop_id", "item_id"]
        ),
        "annual_turnover": load_measure(
            "shop_directory", "annual_turnover", ["shop_id"]
        ),
    }
    estimates = queries.approx_threshold_quantiles(spark, folder).collect()
    assert (
        len({(row.measure, row.percent) for row in estimates}) == len(estimates) == 24
    )
    for row in estimates:
        assert row.value_count == len(measures[row.measure])
        assert is_near_quantile(row.estimate, measures[row.measure], row.percent / 100)


def check_listing_counts(estimates_df, folder):
    scrapes = (
        run_sql_definition("utc_scrapes", folder)
        .to_pandas()
        .fillna({"parent_name": "?"})
    )
    scrapes = scrapes.dropna(subset=["shop_id", "item_id", "yearmonth"])
    groups = dict(list(scrapes.groupby(["parent_name", "yearmonth"])))
    groups |= {(name, "all"): rows for name, rows in scrapes.groupby("parent_name")}
    for row in estimates_df.fillna({"parent_name": "?"}).collect():
        group = groups.pop((row.parent_name, row.yearmonth))
        listing_count = len(group.drop_duplicates(["shop_id", "item_id"]))
        assert row.scrapes == len(group)
        assert (row.listings, row.shops) == pytest.approx(
            (listing_count, group.shop_id.nunique()), 0.03
        )
    assert not groups


def test_approx_distinct_counts_within_error_bounds(spark, large):
    check_listing_counts(queries.approx_listing_counts(spark, large), large)


def test_monthly_summaries_merge_across_batches(spark, odd):
    batches = Inputs(spark, odd).snapshots.randomSplit([1.0, 1.0], seed=0)
    first_df, second_df = map(counts.monthly_summaries, batches)
    check_listing_counts(counts.listing_counts(first_df.union(second_df)), odd)


@pytest.mark.parametrize("crawl", ["odd", "large"])
def test_heavy_hitters_include_frequent_shops_and_exclude_rare_ones(spark, folder):
    exact_counts = (
        run_sql_definition("busiest_shops", folder)
        .to_pandas()
        .set_index("shop_id")
        .scrapes
    )
    heavy_hitters = (
        queries.approx_heavy_shops(spark, folder).toPandas().set_index("shop_id")
    )
    shares = exact_counts / exact_counts.sum()
    assert shares[heavy_hitters.index].min() >= 0.001
    assert (shares.drop(heavy_hitters.index) < 0.002).all()
    assert (heavy_hitters.total_scrapes == exact_counts.sum()).all()
    assert (
        (heavy_hitters.scrapes - exact_counts[heavy_hitters.index]).abs()
        <= 0.001 * exact_counts.sum()
    ).all()


def test_heavy_hitters_detected_when_cardinality_exceeds_sketch_capacity(spark):
    shop_id_expr = (
        "CASE WHEN id < 1000 THEN -1 WHEN id >= 499501 THEN -2 ELSE id END AS shop_id"
    )
    (heavy_hitter,) = counts.heavy_hitter_shops(
        spark.range(500_000).selectExpr(shop_id_expr)
    ).collect()
    assert heavy_hitter == (-1, pytest.approx(1000, abs=500), 500_000)


def assert_overlaps_within_bounds(overlaps_df, listings_by_month):
    estimates = {
        (row.from_month, row.to_month): row[2:] for row in overlaps_df.collect()
    }
    assert sorted(estimates) == list(combinations(sorted(listings_by_month), 2))
    for (from_month, to_month), pair_estimates in estimates.items():
        before = listings_by_month[from_month]
        after = listings_by_month[to_month]
        for estimate, exact in zip(
            pair_estimates, (before & after, before - after, after - before)
        ):
            assert abs(estimate - len(exact)) <= 0.05 * len(exact) + 0.005 * len(
                before | after
            )


def test_approx_month_overlaps_within_error_bounds(spark, odd):
    scrapes = (
        run_sql_definition("utc_scrapes", odd)
        .select(["yearmonth", "shop_id", "item_id"])
        .drop_null()
    )
    by_month = scrapes.to_pandas().groupby("yearmonth")
    listings_by_month = {
        month: set(zip(group.shop_id, group.item_id)) for month, group in by_month
    }
    assert_overlaps_within_bounds(
        queries.approx_listing_overlap(spark, odd), listings_by_month
    )


def test_saturated_sketches_have_bounded_size_and_merge_across_batches(spark):
    items_by_month = {
        "202001": range(600_000),
        "202002": range(500_000, 900_000),
        "202005": range(5, 9),
    }
    batches = []
    for month, item_ids in items_by_month.items():
        scrapes_df = spark.range(item_ids.start, item_ids.stop).select(
            lit(1).alias("shop_id"),
            col("id").alias("item_id"),
            to_timestamp(lit(f"{month}15"), "yyyyMMdd").alias("scraper_timestamp"),
        )
        batches += [
            scrapes_df.filter("item_id % 3 > 0"),
            scrapes_df.filter("item_id % 3 < 2"),
        ]
    batch_sketches_df = union_all(map(overlap.listing_sketches, batches))
    merged_df = materialize(overlap.merge_sketches(batch_sketches_df), "sketches")
    assert (
        max(len(row.listings) for row in merged_df.collect())
        < 8 * 2**overlap.LOG2_NOMINAL_ENTRIES + 100
    )
    listings_by_month = {
        month: set(item_ids) for month, item_ids in items_by_month.items()
    }
    assert_overlaps_within_bounds(overlap.month_overlaps(merged_df), listings_by_month)
