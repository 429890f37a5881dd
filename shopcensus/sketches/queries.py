"""Approximate queries, each computed from a folder of Parquet inputs."""

from pyspark.sql import DataFrame, SparkSession

from shopcensus.plans.census import Census
from shopcensus.sketches import counts, overlap, quantiles
from shopcensus.sources.inputs import Inputs
from shopcensus.sources.scratch import scratch_path
from shopcensus.sources.tables import Table


def approx_price_fences(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate price quartiles and outlier fences per category and month."""
    return quantiles.price_fences(Census.of(spark, folder).gap_month_impute)


def approx_threshold_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distributions of seasonal variance, price range and turnover."""
    return quantiles.threshold_quantiles(Census.of(spark, folder))


def approx_listing_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Store a sketch per category and month, and estimate distinct listings and shops from them."""
    summaries = counts.monthly_summaries(Inputs(spark, folder).snapshots)
    return counts.listing_counts(
        Table(spark, scratch_path(spark, "summaries")).create(summaries)
    )


def approx_listing_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Store a sketch per month, and estimate the listings kept, lost and gained per month pair."""
    sketches = overlap.listing_sketches(Inputs(spark, folder).snapshots)
    return overlap.month_overlaps(
        Table(spark, scratch_path(spark, "sketches")).create(sketches)
    )


def approx_heavy_shops(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most frequently scraped shops with their estimated scrape counts."""
    return counts.heavy_hitter_shops(Inputs(spark, folder).snapshots)
