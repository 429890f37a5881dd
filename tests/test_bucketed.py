"""Test that the bucketed build matches the SQL definitions and joins by listing without a shuffle."""

import pytest
from pyspark.sql.functions import col

from shopcensus import Census, Inputs
from shopcensus.jobs import bucketed
from shopcensus.jobs.build import STAGES
from shopcensus.operators import groups
from tests.compare import assert_same_rows, run_sql_definition
from tests.plans import physical_plan, spark_settings

STAGE_DEPENDENCIES = {
    "item_seasonal_index": ["outlier_filter"],
    "item_seasonal_profile": ["item_seasonal_index", "item_seasonal_variance"],
    "listing_variants": ["outlier_filter"],
    "active_item_months": ["outlier_filter", "active_items"],
    "item_price_range": ["shop_revenue_variance"],
}


@pytest.fixture(scope="module")
def database(spark, odd, tmp_path_factory):
    bucketed.build_bucketed(
        Inputs(spark, odd), "bucketed", str(tmp_path_factory.mktemp("buckets"))
    )
    return "bucketed"


def test_every_stage_matches_sql_definition(spark, odd, database):
    for stage in STAGES:
        assert_same_rows(
            spark.table(f"{database}.{stage}"), run_sql_definition(stage, odd)
        )
    assert len(spark.table(f"{database}.outlier_filter").inputFiles()) == 8


@pytest.mark.parametrize("stage", STAGE_DEPENDENCIES)
def test_listing_stages_join_and_aggregate_without_shuffle(spark, odd, database, stage):
    census = Census(
        Inputs(spark, odd, listing_catalog=spark.table(f"{database}.listing_catalog"))
    )
    for dependency in STAGE_DEPENDENCIES[stage]:
        census.use_stored(dependency, spark.table(f"{database}.{dependency}"))
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = physical_plan(getattr(census, stage))
    assert "Exchange" not in plan
    assert ("SortMergeJoin" in plan) == (
        stage not in ("item_seasonal_index", "item_price_range")
    )


def test_build_fails_if_tables_already_exist(spark, odd, database, tmp_path):
    with pytest.raises(FileExistsError, match="already holds listing_catalog"):
        bucketed.build_bucketed(Inputs(spark, odd), database, str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_table_with_skewed_listing_key_is_not_bucketed(
    spark, odd, tmp_path, monkeypatch
):
    def fake_find_skewed_keys(df, keys):
        return col("item_id") == 1 if "name" in df.columns else None

    def is_bucketed(table_name):
        return any(
            column.isBucket
            for column in spark.catalog.listColumns(f"crowded.{table_name}")
        )

    monkeypatch.setattr(groups, "find_crowded", fake_find_skewed_keys)
    directory_df = bucketed.build_bucketed(Inputs(spark, odd), "crowded", str(tmp_path))
    assert_same_rows(directory_df, run_sql_definition("shop_directory", odd))
    assert (is_bucketed("listing_variants"), is_bucketed("outlier_filter")) == (
        False,
        True,
    )
