"""Exploratory queries and data quality checks on the census input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shopcensus.columns import CATEGORY_COLS, SCRAPE_KEY
from shopcensus.functions import dates
from shopcensus.functions.counters import lifetime_counter
from shopcensus.functions.logic import all_not_null
from shopcensus.sources.inputs import Inputs


def checked_snapshots(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the snapshots after schema validation."""
    return Inputs(spark, input_dir).snapshots


def checked_catalog(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the title and category history after schema validation."""
    return Inputs(spark, input_dir).catalog


def checked_profiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the shop profiles after schema validation."""
    return Inputs(spark, input_dir).profiles


def unnamed_profiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the profiles without usernames and display names, which may contain PII."""
    return Inputs(spark, input_dir).profiles.drop("username", "name")


def scrapes_with_pending(spark: SparkSession, input_dir: str) -> DataFrame:
    """Union the stored scrapes with the pending delivery, keeping duplicates."""
    inputs = Inputs(spark, input_dir)
    stored_df = inputs.snapshots.withColumn("is_pending", lit(False))
    return stored_df.unionByName(inputs.delivery.withColumn("is_pending", lit(True)))


def plain_scrapes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each scrape with its month and descriptively named counter columns."""
    return Inputs(spark, input_dir).snapshots.select(
        *SCRAPE_KEY,
        dates.scrape_month().alias("yearmonth"),
        col("sold").alias("recent_units"),
        lifetime_counter().alias("lifetime_units"),
    )


def implausible_scrapes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return scrapes with a negative or lagging counter, or with sales at a non-positive price."""
    sold = col("sold")
    lifetime_sold = col("sold_historical")
    has_unpriced_sales = (sold > 0) & (col("price") <= 0)
    return Inputs(spark, input_dir).snapshots.filter(
        (sold < 0) | (lifetime_sold < 0) | (sold > lifetime_sold) | has_unpriced_sales
    )


def incomplete_scrapes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return scrapes worth retrying: the key is complete, but a counter or the price is null."""
    has_metrics = all_not_null("sold", "sold_historical", "price")
    return Inputs(spark, input_dir).snapshots.filter(
        all_not_null(*SCRAPE_KEY) & ~has_metrics
    )


def category_tree(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the snapshots' distinct category paths. Each spelling gets its own outlier bounds."""
    return Inputs(spark, input_dir).snapshots.select(*CATEGORY_COLS).distinct()
