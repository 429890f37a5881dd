"""Test that hot keys are detected and split across tasks without changing results."""

import random
import re
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    isnull,
    lit,
    spark_partition_id,
    timestamp_seconds,
    when,
    xxhash64,
    zeroifnull,
)

from shopcensus import Census
from shopcensus.columns import CATEGORY_COLS, ITEM_KEY, LISTING_KEY
from shopcensus.operators import gaps, rollup, sales, screening
from shopcensus.operators import groups as grouping
from shopcensus.operators.groups import SkewAwareGroups, _slice
from shopcensus.operators.joins import lookup_join
from shopcensus.operators.quantiles import quantile, rank_values
from tests.compare import assert_same_rows, run_sql_definition
from tests.plans import physical_plan, spark_settings
from tests.rows import table, values

HOT_KEY_PREDICATES = {
    "none": lambda: None,
    "some": lambda: isnull("key"),
    "all": lambda: lit(True),
}


@pytest.fixture(params=HOT_KEY_PREDICATES)
def groups(request, many_slices):
    return SkewAwareGroups(["key"], HOT_KEY_PREDICATES[request.param]())


@pytest.fixture(scope="module")
def series():
    """Return sorted values per key, including ties and nulls, skewed toward the null key."""
    rng = random.Random(3)
    sizes = {None: 90, 1: 1, 2: 2, 3: 25}
    values_by_key = {
        key: sorted(rng.randrange(-9, 30) for _ in range(n)) for key, n in sizes.items()
    }
    return values_by_key | {None: [None, None, *values_by_key[None]], 4: [None]}


@pytest.fixture(scope="module")
def rows(spark, series):
    records = [
        {"key": key, "value": value}
        for key, group_values in series.items()
        for value in group_values
    ]
    return table(spark, "key long, value long", records).repartition(3)


def test_neighbours_returns_previous_and_next_rows(groups, rows, series):
    result = groups.neighbours(rows, ["value"], of=["value"]).collect()
    for key, group_values in series.items():
        padded = [None, *((value,) for value in group_values), None]
        expected = list(zip(padded, group_values, padded[2:]))
        actual = [
            (row.previous, row.value, row.following) for row in result if row.key == key
        ]
        assert len(actual) == len(expected)
        assert all(
            actual.count(triple) == expected.count(triple) for triple in expected
        )


def test_running_sum_accumulates_in_sort_order(groups, rows, series):
    result = groups.running_sum(rows, ["value"], zeroifnull("value")).collect()
    for key, group_values in series.items():
        sums = list(accumulate(value or 0 for value in group_values))
        actual = sorted((row.running, row.total) for row in result if row.key == key)
        assert actual == sorted((running, sums[-1]) for running in sums)


def test_running_max_propagates_across_all_null_slices(groups, rows, series):
    marked_df = rows.withColumn("mark", when(col("value") < -4, col("value")))
    for row in (
        groups.running_max(marked_df, ["value"], of="mark")
        .dropna(subset="value")
        .collect()
    ):
        preceding = [
            v for v in series[row.key] if v is not None and v <= min(row.value, -5)
        ]
        assert row.mark == max(preceding, default=None)


def test_quantiles_are_exact(groups, rows, series):
    probabilities = [0, 0.25, 0.5, 0.75, 0.9, 1]
    ranked_df = rank_values(rows.withColumn("value", col("value") / 7), groups, "value")
    quantiles_expr = array(
        *(quantile(col("value"), probability) for probability in probabilities)
    )
    quantiles_by_key = dict(ranked_df.groupBy("key").agg(quantiles_expr).collect())
    assert quantiles_by_key.pop(4) == [None] * len(probabilities)
    for key, quantiles in quantiles_by_key.items():
        non_null_values = [value / 7 for value in series[key] if value is not None]
        assert quantiles == pytest.approx(np.quantile(non_null_values, probabilities))


def test_detects_only_skewed_keys_as_hot(spark):
    id_col = col("id")
    uniform_df = spark.range(3_000_000).select((id_col % 1000).alias("key"))
    assert SkewAwareGroups.measure(uniform_df, ["key"]).crowded is None

    skewed_df = spark.range(3_000_000).select(
        when(id_col % 3 > 0, id_col % 1000).alias("key")
    )
    is_hot_key = SkewAwareGroups.measure(skewed_df, ["key"]).crowded
    assert values(skewed_df.filter(is_hot_key).distinct(), "key") == [None]


def test_detects_hot_key_in_highly_compressed_file(spark, tmp_path):
    spark.range(30_000_000).select(lit(7).alias("key")).write.parquet(
        f"{tmp_path}/rows"
    )
    assert sum(file.stat().st_size for file in tmp_path.glob("rows/*.parquet")) < 2**20
    assert (
        SkewAwareGroups.measure(spark.read.parquet(f"{tmp_path}/rows"), ["key"]).crowded
        is not None
    )


def test_key_above_row_limit_is_hot_regardless_of_share(spark, monkeypatch):
    df = spark.range(8_000_000).select(
        expr("if(id < 800000, -1 - id % 2, id % 100) AS key")
    )
    monkeypatch.setattr(grouping, "MAX_ORDINARY_ROWS", 200_000)
    assert values(
        df.filter(SkewAwareGroups.measure(df, ["key"]).crowded).distinct(), "key"
    ) == [-2, -1]
    monkeypatch.setattr(grouping, "_MOST_NAMED_GROUPS", 1)
    assert df.filter(~SkewAwareGroups.measure(df, ["key"]).crowded).isEmpty()


def test_hot_listing_is_spread_across_partitions(spark):
    estimates_df = spark.range(0, 300, 1, 1).selectExpr(
        *("1L AS shop_id", "1L AS item_id", "'202003' AS yearmonth"),
        *(f"string(id) AS {level}" for level in CATEGORY_COLS),
        *(
            f"1D AS {name}"
            for name in ("price", "m_sold", "m_sold_adj", "day_1st", "days_m_sold")
        ),
    )
    spine_df = gaps.gap_spine(
        estimates_df, SkewAwareGroups.all_crowded(ITEM_KEY), "202008"
    )
    partition_sizes = values(spine_df.groupBy(spark_partition_id()).count(), "count")
    assert sum(partition_sizes) == 300 * 300 + 1
    assert max(partition_sizes) < sum(partition_sizes) / 4

    facts_df = spine_df.withColumns({"m_sold_adj_final": lit(1.0), "omset": lit(1.0)})
    listing_df = table(spark, "shop_id long, item_id long", [{}])
    months_df = screening.active_item_months(
        facts_df, listing_df, SkewAwareGroups.all_crowded(LISTING_KEY)
    )
    assert not re.search(
        r"hashpartitioning\(shop_id#\w+, item_id#\w+, \d", physical_plan(months_df)
    )
    assert months_df.count() == 300 + 1


def test_null_shop_ids_make_null_item_id_a_hot_key(spark):
    snapshots_df = spark.range(3_000_000).select(
        when(col("id") % 3 > 0, 1).alias("shop_id"),
        col("id").alias("item_id"),
        timestamp_seconds("id").alias("scraper_timestamp"),
    )
    items_df = table(spark, "item_id long", [{"item_id": None}, {"item_id": 3}])
    assert values(
        items_df.filter(rollup.item_groups(snapshots_df).crowded), "item_id"
    ) == [None]


@pytest.mark.parametrize(
    "order", ["id", "7"], ids=["distinct rows", "copies of one row"]
)
def test_slice_sizes_are_balanced(spark, many_slices, order):
    df = spark.range(80_000, numPartitions=16).selectExpr(
        "1 AS key", f"{order} AS value"
    )
    slice_sizes = values(
        _slice(df, ["key", "value"]).groupBy("_slice").count(), "count"
    )
    assert sum(slice_sizes) == 80_000
    assert max(slice_sizes) <= 20_000


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_supports_aqe_skew_join(spark, how):
    facts_df = spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id"
    )
    totals_df = facts_df.groupBy("key").agg(count("*").alias("size")).filter("key != 1")
    joined_df = (
        lookup_join(facts_df, totals_df, ["key"], how)
        .groupBy("key", "id")
        .agg(F.max(F.hash("*")))
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with spark_settings(spark, skew_join_conf):
        joined_df.toArrow()
        assert "skew=true" in physical_plan(joined_df)


@pytest.mark.parametrize("crowded", [False, True])
def test_sales_estimation_shuffles_non_skewed_items_once(spark, odd, crowded):
    item_groups = SkewAwareGroups(
        ITEM_KEY, xxhash64(*ITEM_KEY).isin(42) if crowded else None
    )
    tallies_df = rollup.scrape_tallies(Census.of(spark, odd).inputs.snapshots)
    estimates_df = sales.monthly_sales(
        rollup.roll_up(tallies_df, item_groups), item_groups
    )
    plan = physical_plan(gaps.impute_gap_month(estimates_df, item_groups))
    non_skewed_branch = plan[: plan.index("FileScan")]
    assert non_skewed_branch.count("Exchange") == 1
    assert (
        sum(
            "FileScan" in line and "sold_historical" in line
            for line in plan.splitlines()
        )
        == 1
    )


def test_listing_variants_counts_high_cardinality_titles_without_collect_set(spark):
    catalog_df = spark.range(60_000).selectExpr(
        "1L AS shop_id",
        "1L AS item_id",
        *(f"'Pots' AS {level}" for level in CATEGORY_COLS),
        "nullif(repeat(id, 20), repeat(0, 20)) AS name",
        "timestamp_seconds(id) AS scraper_timestamp",
    )
    variants_df = screening.listing_variants(catalog_df, clean_sales=catalog_df)
    assert "collect_set(name" not in physical_plan(variants_df)
    assert variants_df.groupBy("c_name", "c_sub_name").count().collect() == [
        (59_999, 1, 60_000)
    ]


def test_stages_match_sql_with_hot_keys(spark, odd, half_crowded):
    census = Census.of(spark, odd)
    for stage in (
        "monthly_sales",
        "outlier_filter",
        "listing_variants",
        "active_item_months",
    ):
        assert_same_rows(getattr(census, stage), run_sql_definition(stage, odd))
