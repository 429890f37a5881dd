"""Tests for dropped-row metrics: how they are collected and recovered after an interruption."""

import pytest
from pyspark.sql.functions import col, lit, nullif

from shopcensus import Census
from shopcensus.jobs import build
from shopcensus.operators import ledger as ledgers
from shopcensus.operators.ledger import UNAUDITED_FILTER, AuditedFilter
from shopcensus.operators.screening import listing_variants
from shopcensus.sources.files import HadoopFileSystem
from tests.compare import assert_same_rows, run_sql_definition
from tests.plans import physical_plan
from tests.rows import values

EXPECTED_ROW_COUNTS = {"rows_in": 30, "dropped": {"odd": 15, "small": 5, "never": 0}}


@pytest.fixture
def no_recount(monkeypatch):
    monkeypatch.setattr(
        ledgers._ObservedMetrics, "recounted", lambda _: pytest.fail("scanned again")
    )


def get_screened_ids(spark, row_filter):
    id_col = col("id")
    is_large = nullif(id_col, lit(0)) >= 10
    rules = {"odd": id_col % 2 == 0, "small": is_large, "never": id_col < 99}
    return values(row_filter.keep(spark.range(30), rules).repartition(2), "id")


def test_dropped_rows_are_counted_by_first_failed_rule_without_rescan(
    spark, no_recount
):
    audited_filter = AuditedFilter()
    assert (
        get_screened_ids(spark, audited_filter)
        == get_screened_ids(spark, UNAUDITED_FILTER)
        == list(range(10, 30, 2))
    )
    assert (
        audited_filter.account(rows_in=30)
        == audited_filter.account(rows_kept=10)
        == EXPECTED_ROW_COUNTS
    )


@pytest.mark.parametrize("seen", [{}, {"rows_in": 45, "odd": 22, "small": 10}])
def test_skipped_or_double_counted_tasks_trigger_recount(spark, monkeypatch, seen):
    monkeypatch.setattr(ledgers._ObservedMetrics, "observed", lambda _: seen)
    audited_filter = AuditedFilter()
    get_screened_ids(spark, audited_filter)
    assert (
        audited_filter.account(rows_in=30)
        == audited_filter.account(rows_kept=10)
        == EXPECTED_ROW_COUNTS
    )


def test_unaudited_stage_has_no_outer_join_or_row_count(spark, odd):
    inputs = Census.of(spark, odd).inputs
    plan = physical_plan(listing_variants(inputs.catalog, inputs.snapshots))
    assert "Outer" not in plan and "count(1)" not in plan


def test_drop_counts_combine_skewed_and_non_skewed_listings(
    spark, odd, half_crowded, no_recount
):
    audited_filter = AuditedFilter()
    clean_df = spark.createDataFrame(run_sql_definition("outlier_filter", odd))
    catalog_df = Census.of(spark, odd).inputs.catalog
    variants_df = listing_variants(catalog_df, clean_df, screen=audited_filter)
    assert_same_rows(variants_df, run_sql_definition("listing_variants", odd))
    expected_pdf = (
        run_sql_definition("stage_drop_ledger", odd)
        .to_pandas()
        .query("stage == 'listing_variants'")
    )
    expected_counts = dict(zip(expected_pdf.rule, expected_pdf.rows_dropped))
    assert (
        audited_filter.account(rows_in=catalog_df.count())["dropped"] == expected_counts
    )


def test_interrupted_build_records_drop_counts_exactly_once(
    spark, odd, tmp_path, monkeypatch, no_recount
):
    def publish_or_interrupt(fs, path, text):
        if "outlier_filter" in path:
            raise InterruptedError
        original_publish(fs, path, text)

    output_dir = str(tmp_path)
    original_publish = HadoopFileSystem.publish_text
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(HadoopFileSystem, "publish_text", publish_or_interrupt)
        build.materialize_stages(Census.of(spark, odd), output_dir, ledgers=True)
    recorded_stages = set(values(build.read_drop_ledger(spark, output_dir), "stage"))
    assert recorded_stages == {"monthly_rollup", "gap_month_impute"}
    for stage in build.materialize_stages(
        Census.of(spark, odd), output_dir, resume=True, ledgers=True
    ):
        assert_same_rows(stage.rows, run_sql_definition(stage.name, odd))
    assert_same_rows(
        build.read_drop_ledger(spark, output_dir),
        run_sql_definition("stage_drop_ledger", odd),
    )


def test_resume_with_ledgers_rejects_stage_written_without_ledger(spark, odd, tmp_path):
    build.materialize_stages(Census.of(spark, odd), str(tmp_path), ["monthly_rollup"])
    with pytest.raises(build.StaleTableError, match="without a ledger"):
        build.materialize_stages(
            Census.of(spark, odd), str(tmp_path), resume=True, ledgers=True
        )
