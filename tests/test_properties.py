"""Tests for invariants that must hold for any crawl and for Spark's physical plans."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    expr,
    lit,
    rand,
    sequence,
    when,
)

from shopcensus import Census, Inputs
from shopcensus.audits import counters, screens
from shopcensus.audits.inputs import compute_month_coverage
from shopcensus.columns import LISTING_KEY
from shopcensus.jobs.build import STAGES
from shopcensus.operators.outliers import category_month_fences
from shopcensus.reports import market
from shopcensus.sources.inputs import CENSUS_INPUTS
from shopcensus.sources.scratch import materialize
from tests.compare import assert_same_rows
from tests.plans import physical_plan, spark_settings
from tests.rows import values


@pytest.fixture
def census(screened_census, odd):
    return screened_census(odd)


def total(df, column):
    return df.agg(F.sum(column)).first()[0]


def test_negative_sales_are_clamped_to_zero(census):
    min_raw, min_sold = census.monthly_sales.agg(
        F.min("preprepre_m_sold"), F.min("m_sold")
    ).first()
    assert min_raw < min_sold == 0


def test_imputed_and_donor_months_sum_to_donor_estimate(census):
    by_item = census.sales_growth.filter("yearmonth IN ('202008', '202009')").groupBy(
        "item_id"
    )
    is_pair = (count("*") == 2) & (count("m_sold_adj") == 1)
    surplus = when(is_pair, F.sum("m_sold_adj_final") - F.sum("m_sold_adj")).alias(
        "surplus"
    )
    surpluses = values(by_item.agg(surplus).dropna(), "surplus")
    assert len(surpluses) > 50
    assert set(surpluses) <= {-1, 0, 1}


def test_seasonal_indexes_average_to_one_per_listing(census):
    means_df = census.item_seasonal_index.groupBy(*LISTING_KEY).agg(
        avg("seasonal_index").alias("mean")
    )
    assert all(mean == pytest.approx(1) for mean in values(means_df, "mean"))


def test_total_turnover_equals_clean_item_month_revenue(census):
    turnover = total(census.shop_turnover, "annual_turnover")
    assert turnover == pytest.approx(total(census.clean_item_months, "omset"))


def test_listed_shops_in_exclusion_audit_match_directory(census):
    listed_df = screens.get_shop_exclusion_reasons(census).filter("reason = 'listed'")
    assert set(values(listed_df, "shop_id")) == set(
        values(census.shop_directory, "shop_id")
    )


def test_prorating_counter_increases_preserves_total(census):
    readings_df = counters.get_counter_readings(census.inputs.snapshots)
    total_increase = total(readings_df, expr("greatest(counter - previous.counter, 0)"))
    prorated_df = counters.elapsed_time_sales(census.inputs.snapshots)
    assert total(prorated_df, "units") == pytest.approx(total_increase)


def test_breakdown_effects_sum_to_revenue_change(census):
    monthly_rows = market.revenue_change_breakdown(census.counted_months).collect()
    for _, revenue, previous_revenue, *effects in monthly_rows:
        assert sum(effects) == pytest.approx(revenue - previous_revenue)


def test_directory_is_independent_of_row_order_and_session_config(spark, census):
    shuffled_inputs = {
        name: census.inputs.table(name).orderBy(rand(1)) for name in CENSUS_INPUTS
    }
    conf_overrides = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.ansi.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    inputs = Inputs(
        spark, **{name: materialize(df, name) for name, df in shuffled_inputs.items()}
    )
    with spark_settings(spark, conf_overrides):
        directory = Census(inputs).shop_directory.toArrow()
    assert_same_rows(directory, census.shop_directory)


def test_stage_plans_avoid_python_udfs_cross_joins_and_single_partitions(spark, odd):
    census = Census.of(spark, odd)
    for stage in ("sales_growth", "category_month_fences", *STAGES):
        plan = physical_plan(getattr(census, stage))
        assert not re.search(
            "Python|Arrow|Cartesian|NestedLoop|SinglePartition", plan
        ), stage


def test_outlier_fences_are_written_to_one_file_regardless_of_task_count(spark, census):
    small_partition_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "40k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "40k",
    }
    shifted_price = col("price") + col("offset")
    growth_df = census.sales_growth.withColumn(
        "offset", explode(sequence(lit(0), lit(99)))
    )
    with spark_settings(spark, small_partition_conf):
        fences_df = materialize(
            category_month_fences(growth_df.withColumn("price", shifted_price)),
            "fences",
        )
    assert len(fences_df.inputFiles()) == 1


def test_scan_uses_column_pruning_and_predicate_pushdown(census):
    scan_plan = physical_plan(compute_month_coverage(census.inputs.snapshots)).split(
        "FileScan"
    )[1]
    assert (
        "ReadSchema: struct<shop_id:bigint,item_id:bigint,scraper_timestamp:timestamp>"
        in scan_plan
    )
    assert "PushedFilters: [IsNotNull(shop_id), IsNotNull(item_id)" in scan_plan
