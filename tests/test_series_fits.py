"""Test counter repair, price levels and seasonal effects against brute force and synthetic data."""

import math
import random
from itertools import combinations, combinations_with_replacement, pairwise

import numpy as np
import pytest
from pyspark.sql.functions import lit

from shopcensus import Census, Inputs
from shopcensus.audits.counters import repair_counters, with_repaired_counters
from shopcensus.columns import LISTING_KEY, SCRAPE_KEY
from shopcensus.operators.groups import SkewAwareGroups
from shopcensus.operators.isotonic import isotonic_fit
from shopcensus.reports.seasons import season_effects
from shopcensus.sources import schemas
from tests.compare import assert_same_rows, run_sql_definition
from tests.plans import physical_plan
from tests.rows import (
    FACTS_SCHEMA,
    at,
    make_census,
    make_catalog_entry,
    make_scrape,
    table,
    values,
)


def isotonic_fit_brute_force(series):
    candidates = combinations_with_replacement(sorted(set(series)), len(series))
    return max(
        candidates,
        key=lambda fit: (-sum(abs(a - b) for a, b in zip(fit, series)), sum(fit)),
    )


@pytest.mark.parametrize("crowded", [False, True], ids=["in one task", "in slices"])
def test_isotonic_fit_returns_largest_l1_optimal_solution(spark, many_slices, crowded):
    rng = random.Random(1)
    level_sets = (rng.sample(range(500), 4) for _ in range(150))
    all_series = [rng.choices(levels, k=rng.randint(1, 12)) for levels in level_sets]
    all_series.append(rng.choices([0, 7, 8], k=70))
    points = [
        {"key": key, "at": position, "value": value}
        for key, series in enumerate(all_series)
        for position, value in enumerate(series)
    ]
    df = table(spark, "key long, at long, value long", points)
    groups = SkewAwareGroups(["key"], lit(True) if crowded else None)
    fitted_df = isotonic_fit(df, groups, "at", "value")
    expected = [
        value for series in all_series for value in isotonic_fit_brute_force(series)
    ]
    assert [row[-1] for row in values(fitted_df, "key", "at", "fitted")] == expected


def test_repair_counters_fixes_dips_and_preserves_resets(spark):
    counters_by_item = {
        1: [100, 110, 5, 120],
        2: [100, 101, 100, 100],
        3: [100, 50, 60, 31],
        4: [9, 4],
    }
    scrapes = [
        make_scrape(f"2020-01-0{day}", 1, counter, item_id=item_id)
        for item_id, counters in counters_by_item.items()
        for day, counter in enumerate(counters, start=1)
    ]
    repaired_df = repair_counters(table(spark, schemas.SNAPSHOTS, scrapes * 2))
    assert physical_plan(repaired_df).count("Exchange") == 1
    sorted_rows = values(
        repaired_df, *SCRAPE_KEY, "run_no", "repaired_counter", "units"
    )
    assert [row[3:] for row in sorted_rows] == [
        *[(1, 100, None), (1, 110, 10), (1, 110, 0), (1, 120, 10)],
        *[(1, 100, None), (1, 100, 0), (1, 100, 0), (1, 100, 0)],
        *[(1, 100, None), (2, 50, None), (2, 60, 10), (2, 60, 0)],
        *[(1, 9, None), (2, 4, None)],
    ]


def test_rebound_after_repaired_dip_is_not_counted_as_sales(spark):
    counters = {1: 1000, 2: 1010, 3: 5, 4: 1020}
    scrapes = [
        make_scrape(f"2020-0{month}-15", 5, counter)
        for month, counter in counters.items()
    ]
    raw_census = make_census(spark, *scrapes, make_scrape("2020-04-15", 5, None))
    repaired_df = with_repaired_counters(raw_census.inputs.snapshots)
    assert values(repaired_df, "sold_historical") == [None, 1000, 1010, 1010, 1020]
    assert values(raw_census.monthly_sales, "m_sold") == [0, 5, 10, 1015]
    repaired_census = Census(Inputs(spark, listing_snapshots=repaired_df))
    assert values(repaired_census.monthly_sales, "m_sold") == [0, 5, 10, 10]


def test_repair_counters_matches_sql_with_hot_keys(spark, odd, half_crowded):
    assert_same_rows(
        repair_counters(Inputs(spark, odd).snapshots),
        run_sql_definition("counter_repair", odd),
    )


def segment_cost(series, start, stop):
    return 1 + np.var(series[start:stop]) * (stop - start)


def select_best_segmentation(segmentations):
    min_cost = min(cost for cost, _ in segmentations)
    tied = [starts for cost, starts in segmentations if cost <= min_cost + 1e-9]
    return min_cost, min(tied, key=lambda starts: (len(starts), starts))


def find_changepoints_brute_force(series):
    length = len(series)
    costs = {
        span: segment_cost(series, *span) for span in combinations(range(length + 1), 2)
    }
    segmentations = [
        (0, *starts)
        for n in range(length)
        for starts in combinations(range(1, length), n)
    ]
    return select_best_segmentation(
        [
            (sum(map(costs.get, pairwise((*starts, length)))), starts)
            for starts in segmentations
        ]
    )[1]


def find_changepoints_unpruned(series):
    best = {len(series): (0, ())}
    for start in reversed(range(len(series))):
        suffixes = best.items()
        best[start] = select_best_segmentation(
            [
                (segment_cost(series, start, stop) + cost, (start, *starts))
                for stop, (cost, starts) in suffixes
            ]
        )
    return best[0][1]


def assert_median_polish_converged(effects):
    reconstructed = effects.listing_level + effects.category_season + effects.own_season
    assert np.allclose(reconstructed, np.log1p(effects.units), rtol=0, atol=1e-9)
    by_listing = effects.groupby(["parent_name", *LISTING_KEY])
    by_month = effects.groupby(["parent_name", "yearmonth"])
    assert {
        *by_listing.listing_level.nunique(),
        *by_month.category_season.nunique(),
    } == {1}
    category_medians = by_month.category_season.first().groupby("parent_name").median()
    for medians in (
        by_listing.own_season.median(),
        by_month.own_season.median(),
        category_medians,
    ):
        assert medians.abs().max() <= 0.01


def test_season_effects_recovers_known_seasonality_despite_outliers(
    spark, half_crowded
):
    rng, rows = random.Random(4), []
    seasons = {"Home": np.linspace(-1, 1, 12), "Toys": np.array([0.0] * 11 + [2.0])}
    for item_id in range(300):
        parent = rng.choice(list(seasons))
        level = rng.uniform(2, 7)
        for month in rng.sample(range(12), rng.randint(1, 12)):
            noise = rng.gauss(0, 0.05) + 9 * (item_id % 20 == 0 and month == 3)
            units = math.expm1(level + seasons[parent][month] + noise)
            row = {
                "parent_name": parent,
                "item_id": item_id,
                "yearmonth": f"2020{month + 1:02d}",
            }
            rows += [row | {"m_sold_adj_final": sold} for sold in (units, units / 2)]
    effects = season_effects(table(spark, FACTS_SCHEMA, rows)).toArrow().to_pandas()
    assert len(effects) == len(rows) / 2
    assert_median_polish_converged(effects)
    actual = effects.groupby(["parent_name", "yearmonth"]).category_season.first()
    assert actual.tolist() == pytest.approx(
        np.concatenate([*seasons.values()]), abs=0.05
    )


@pytest.mark.parametrize("crawl", ["odd", "small"])
def test_median_polish_converges_for_every_category(spark, folder):
    clean_sales = run_sql_definition("outlier_filter", folder)
    effects = season_effects(spark.createDataFrame(clean_sales)).toArrow().to_pandas()
    assert_median_polish_converged(effects)
    facts = clean_sales.to_pandas()
    key_cols = ["parent_name", *LISTING_KEY, "yearmonth"]
    facts = facts[
        facts.yearmonth.between("202001", "202012") & (facts.m_sold_adj_final >= 0)
    ]
    max_units = facts.groupby(key_cols).m_sold_adj_final.max()
    assert effects.set_index(key_cols).units.to_dict() == max_units.to_dict()
