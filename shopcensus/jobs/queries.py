"""Trial runs of the jobs: each reads from an input directory and writes to scratch space."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shopcensus.jobs import (
    bucketed,
    build,
    crawl_load,
    deliveries,
    export,
    profiles,
    publish,
)
from shopcensus.jobs.store import update_store
from shopcensus.plans.census import Census
from shopcensus.settings import Settings
from shopcensus.sources.inputs import Inputs
from shopcensus.sources.scratch import scratch_path
from shopcensus.sources.tables import is_bulk

# Financial year starting in February: wider outlier fences, stricter filters, higher tier bounds.
FINANCIAL_YEAR = Settings(
    first_month="202002",
    last_month="202101",
    gap_month=None,
    fence_iqrs=3,
    max_seasonal_variance=2,
    min_months=6,
    catalog_excluded_months=("201912", "202001"),
    price_range_drop=90,
    price_range_flag=80,
    tier_bounds=(2_000_000_000, 15_000_000_000, 50_000_000_000),
)


def directory_build(spark: SparkSession, input_dir: str) -> DataFrame:
    """Materialize all 23 stages and return the stored directory."""
    return build.build_directory(Inputs(spark, input_dir), scratch_path(spark, "build"))


def directory_build_configured(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build and return the directory using the `FINANCIAL_YEAR` settings."""
    output_path = scratch_path(spark, "build")
    return build.build_directory(
        Inputs(spark, input_dir), output_path, FINANCIAL_YEAR, keep_stages=False
    )


def directory_build_bucketed(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write all 23 stages as catalog tables, bucketed by listing, and return the directory."""
    database = f"census_{uuid4().hex[:12]}"
    output_path = scratch_path(spark, "bucketed")
    return bucketed.build_bucketed(Inputs(spark, input_dir), database, output_path)


def stage_drop_ledger(spark: SparkSession, input_dir: str) -> DataFrame:
    """Materialize all 23 stages with drop ledgers and return the drops per stage and rule."""
    output_path = scratch_path(spark, "build")
    build.build_directory(Inputs(spark, input_dir), output_path, ledgers=True)
    return build.read_drop_ledger(spark, output_path)


def stored_monthly_rollup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write only the first stage as a new table and read it back."""
    output_path = scratch_path(spark, "build")
    return build.materialize_stages(
        Census.of(spark, input_dir), output_path, ["monthly_rollup"]
    )[0].rows


def sales_estimate_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write the cleaned sales by month and return the monthly market totals."""
    return build.estimate_sales(Inputs(spark, input_dir), scratch_path(spark, "sales"))


def stage_table_publish(spark: SparkSession, input_dir: str) -> DataFrame:
    """Publish the stages, republish after the delivery, and return the counts for both versions.

    The counts are computed in a separate session that is given only the database name.
    """
    inputs = Inputs(spark, input_dir)
    database = f"census_{uuid4().hex[:12]}"
    merged = deliveries.with_delivery(inputs.snapshots, inputs.delivery)
    output_path = scratch_path(spark, "published")
    counts_path = scratch_path(spark, "sizes")
    for version, version_inputs in enumerate(
        [inputs, Inputs(spark, input_dir, listing_snapshots=merged)], 1
    ):
        publish.publish_stages(
            version_inputs, database, output_path, replace=version > 1
        )
        counts = publish.count_published_rows(spark.newSession(), database)
        counts.select(lit(version).alias("edition"), "*").write.mode("append").parquet(
            counts_path
        )
    return spark.read.parquet(counts_path)


def directory_export(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write the ranked directory as CSV, partitioned by size tier, and read it back."""
    directory = Census.of(spark, input_dir).stored("shop_directory")
    return export.export_directory(directory, scratch_path(spark, "export"))


def crawl_file_load(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the scraper's JSON lines and return each with its status and typed values."""
    lines = Inputs(spark, input_dir).crawl_lines
    return crawl_load.load_crawl_lines(lines, scratch_path(spark, "crawl"))


def snapshot_delivery_merge(spark: SparkSession, input_dir: str) -> DataFrame:
    """Create the snapshot table, merge the delivery into it and return each row with its origin."""
    inputs = Inputs(spark, input_dir)
    store = scratch_path(spark, "store")
    table = deliveries.snapshot_table(spark, store)
    table.create(inputs.snapshots, in_place=is_bulk(inputs.snapshots))
    return deliveries.merge_delivery(table, inputs.delivery, f"{store}/quarantine")


def monthly_sales_refresh(spark: SparkSession, input_dir: str) -> DataFrame:
    """Create the monthly sales table, apply the delivery and return the changed estimates."""
    inputs = Inputs(spark, input_dir)
    table = deliveries.sales_table(spark, scratch_path(spark, "store"))
    table.create(Census(inputs).monthly_sales, in_place=is_bulk(inputs.snapshots))
    return deliveries.refresh_monthly_sales(table, inputs.snapshots, inputs.delivery)


def directory_refresh(spark: SparkSession, input_dir: str) -> DataFrame:
    """Publish the directory, apply the delivery and return the per-shop change report."""
    inputs = Inputs(spark, input_dir)
    table = deliveries.directory_table(spark, scratch_path(spark, "store"))
    table.create(Census(inputs).shop_directory)
    merged = deliveries.with_delivery(inputs.snapshots, inputs.delivery)
    census = Census(Inputs(spark, input_dir, listing_snapshots=merged))
    return deliveries.refresh_directory(table, census.shop_directory)


def shop_profile_upsert(spark: SparkSession, input_dir: str) -> DataFrame:
    """Create the profile table, upsert the recrawls and return the latest profile per shop."""
    inputs = Inputs(spark, input_dir)
    store = scratch_path(spark, "store")
    table = profiles.profile_table(spark, store)
    table.create(profiles.to_initial_profiles(inputs.profiles))
    return profiles.upsert_profiles(table, inputs.recrawls, f"{store}/quarantine")


def store_update(spark: SparkSession, input_dir: str) -> DataFrame:
    """Initialize a store, apply the delivery and recrawls, and return the per-shop change report."""
    return update_store(Inputs(spark, input_dir), scratch_path(spark, "store"))
