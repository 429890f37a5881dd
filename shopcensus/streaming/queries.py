"""Queries that replay each streaming job over a directory of Parquet inputs, writing to scratch space."""

from pyspark.sql import DataFrame, SparkSession

from shopcensus.sources.inputs import Inputs
from shopcensus.sources.scratch import scratch_path
from shopcensus.streaming.alerts import PriceSwings, RecycledListings
from shopcensus.streaming.crawl import CrawlVisits, ProvinceCoverage
from shopcensus.streaming.landing import SnapshotLanding
from shopcensus.streaming.sales import MonthlyRollup, MonthlySales


def stream_snapshot_landing(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the valid, deduplicated scrapes from the monthly landing table."""
    job = SnapshotLanding(spark, scratch_path(spark, "landing"))
    return job.replay(Inputs(spark, input_dir).snapshots)


def stream_monthly_rollup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the monthly rollup, updated incrementally with each batch."""
    job = MonthlyRollup(spark, scratch_path(spark, "rollup"))
    return job.replay(Inputs(spark, input_dir).snapshots)


def stream_monthly_sales(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return monthly units sold and revenue, updated incrementally with each batch."""
    job = MonthlySales(spark, scratch_path(spark, "sales"))
    return job.replay(Inputs(spark, input_dir).snapshots)


def stream_recycled_listings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return alerts for recycled listings, with the time at which each reached the thresholds."""
    job = RecycledListings(spark, scratch_path(spark, "recycled"))
    return job.replay(Inputs(spark, input_dir).catalog)


def stream_price_swings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return alerts for listings whose price range reaches the anomaly thresholds."""
    job = PriceSwings(spark, scratch_path(spark, "swings"))
    return job.replay(Inputs(spark, input_dir).snapshots)


def stream_crawl_visits(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the scraper's visits to each shop, with scrape and listing counts."""
    job = CrawlVisits(spark, scratch_path(spark, "visits"))
    return job.replay(Inputs(spark, input_dir).snapshots)


def stream_province_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return daily crawl volume and incomplete scrape counts per province."""
    inputs = Inputs(spark, input_dir)
    job = ProvinceCoverage(spark, scratch_path(spark, "coverage"), inputs.profiles)
    return job.replay(inputs.snapshots)
