"""Test iterative algorithms with no single-statement SQL equivalent against Python references."""

import random
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from shopcensus import Settings
from shopcensus.audits import queries as audits
from shopcensus.audits.masking import compute_iterated_price_fences
from shopcensus.columns import CATEGORY_MONTH_KEY
from shopcensus.reports.price_index import geary_khamis_index
from shopcensus.reports.queries import multilateral_price_index
from tests.compare import run_sql_definition
from tests.rows import FACTS_SCHEMA, table


def reference_iterative_iqr_filter(prices, iqrs):
    inliers, iterations = np.array(prices), 0
    while True:
        q1, q3 = np.quantile(inliers, [0.25, 0.75])
        low = q1 - iqrs * (q3 - q1)
        high = q3 + iqrs * (q3 - q1)
        prev_count = len(inliers)
        inliers = inliers[(inliers >= low - 1e-9) & (inliers <= high + 1e-9)]
        iterations += len(inliers) < prev_count
        if len(inliers) in (0, prev_count):
            return iterations, len(inliers), len(prices) - len(inliers), low, high


def check_fences(spark, groups, iqrs):
    rows = [
        {"sub_name": key, "price": price}
        for key in groups
        for price in [*groups[key], None]
    ]
    sales_df = table(
        spark, FACTS_SCHEMA, [*rows, {"sub_name": "unpriced", "price": None}]
    )
    actual = compute_iterated_price_fences(
        sales_df, Settings(fence_iqrs=iqrs)
    ).collect()
    assert len(actual) == len(groups)
    for row in actual:
        assert row[4:] == pytest.approx(
            reference_iterative_iqr_filter(groups[row.sub_name], iqrs)
        )
    return actual


@pytest.mark.parametrize("crowded", [False, True])
def test_price_fences_iterate_until_no_outliers_remain(request, spark, crowded):
    if crowded:
        request.getfixturevalue("half_crowded")
    rng = random.Random(4)
    groups = {
        f"{size}": [round(rng.lognormvariate(3, 1)) / 10 for _ in range(size)]
        for size in range(1, 60)
    }
    actual = check_fences(spark, groups | {None: [7] * 9 + [8]}, iqrs=1.5)
    assert max(row.rounds for row in actual) > 3


def test_iterated_fences_cover_every_category_month_in_edge_case_data(spark, odd):
    groups = defaultdict(list)
    for row in run_sql_definition("gap_month_impute", odd).to_pylist():
        if row["price"] is not None:
            groups[tuple(row[column] for column in CATEGORY_MONTH_KEY)].append(
                row["price"]
            )
    for row in audits.iterated_price_fences(spark, odd).collect():
        assert row[4:] == pytest.approx(
            reference_iterative_iqr_filter(groups.pop(row[:4]), iqrs=1.5)
        )
    assert not groups


def test_iteration_stops_when_fences_exclude_all_rows(spark, half_crowded):
    actual = check_fences(spark, {f"{n}": [n, n + 1] for n in range(12)}, iqrs=0)
    assert {row.kept_rows for row in actual} == {0}


def reference_geary_khamis(facts_pdf: pd.DataFrame) -> dict:
    sales_pdf = facts_pdf[(facts_pdf.price > 0) & (facts_pdf.m_sold_adj_final > 0)]
    indexes = {}
    for category, category_pdf in sales_pdf.groupby("parent_name"):
        units, revenue = (
            category_pdf.pivot_table(
                column, ["shop_id", "item_id"], "yearmonth", "sum", fill_value=0
            )
            for column in ("m_sold_adj_final", "omset")
        )
        months = units.columns[:1]
        for _ in units.columns:
            listings = units[months].any(axis=1)
            months = units.columns[units[listings].any()]
        q = units.loc[listings, months].to_numpy()
        r = revenue.loc[listings, months].to_numpy()
        levels, prev_levels = np.ones(len(months)), 0
        while not np.allclose(levels, prev_levels, rtol=1e-14, atol=0):
            reference_prices = (r / levels).sum(axis=1) / q.sum(axis=1)
            levels, prev_levels = r.sum(axis=0) / (reference_prices @ q), levels
            levels /= levels[0]
        for month, count, level in zip(months, (q > 0).sum(axis=0), levels):
            indexes[category, month, count] = 100 * level
    return indexes


def collect_price_indexes(df):
    return {row[:3]: row.price_index for row in df.collect()}


def test_multilateral_index_matches_geary_khamis_reference(spark, odd, shared_stages):
    expected = reference_geary_khamis(
        run_sql_definition("clean_item_months", odd).to_pandas()
    )
    assert collect_price_indexes(multilateral_price_index(spark, odd)) == pytest.approx(
        expected, rel=1e-9
    )


def test_multilateral_index_keeps_only_months_connected_to_base_month(spark):
    sales = [
        (1, "02", 10),
        (1, "09", 20),
        (2, "09", 7),
        (2, "04", 21),
        (3, "05", 1),
        (3, "06", 2),
    ]
    rows = [
        {
            "item_id": item_id,
            "yearmonth": f"2020{month}",
            "m_sold_adj_final": 2,
            "omset": 2 * price,
        }
        for item_id, month, price in sales
    ]
    rows.append({"parent_name": "Toys", "m_sold_adj_final": 1, "omset": 1})
    assert collect_price_indexes(
        geary_khamis_index(table(spark, FACTS_SCHEMA, rows))
    ) == pytest.approx(
        {
            ("Home", "202002", 1): 100,
            ("Home", "202004", 1): 600,
            ("Home", "202009", 2): 200,
            ("Toys", "202001", 1): 100,
        }
    )
