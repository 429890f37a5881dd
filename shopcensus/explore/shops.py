"""Exploratory queries on raw shops, listings and categories, with cross-source consistency checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    desc,
    exp,
    lit,
    log,
    var_pop,
)

from shopcensus.columns import (
    CATEGORY_COLS,
    LISTING_KEY,
    LISTING_MONTH_KEY,
    SCRAPE_KEY,
    SHOP_KEY,
)
from shopcensus.functions.counters import counter_status, is_usable, lifetime_counter
from shopcensus.functions.dates import scrape_month
from shopcensus.functions.exact import range_percent
from shopcensus.functions.logic import all_not_null
from shopcensus.linkage.history import latest_entries
from shopcensus.operators.directory import home_provinces
from shopcensus.operators.joins import with_keys_of
from shopcensus.sources.inputs import Inputs


def _count_scrapes_per_shop(snapshots: DataFrame) -> DataFrame:
    return (
        snapshots.filter(all_not_null(*SHOP_KEY))
        .groupBy(*SHOP_KEY)
        .agg(count("*").alias("scrapes"))
    )


def busiest_shops(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return all shops sorted by scrape count, descending."""
    return _count_scrapes_per_shop(Inputs(spark, input_dir).snapshots).orderBy(
        desc("scrapes"), *SHOP_KEY
    )


def located_shops(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the scraped shops that have a profile, with their home province."""
    inputs = Inputs(spark, input_dir)
    return _count_scrapes_per_shop(inputs.snapshots).join(
        home_provinces(inputs.profiles), SHOP_KEY
    )


def shop_profile_gaps(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return every scraped shop, flagging those missing the profile a directory entry requires."""
    inputs = Inputs(spark, input_dir)
    profiled_shops = inputs.profiles.select(
        *SHOP_KEY, lit(False).alias("lacks_profile")
    ).distinct()
    shops = _count_scrapes_per_shop(inputs.snapshots)
    return shops.join(profiled_shops, SHOP_KEY, "left").fillna({"lacks_profile": True})


def shop_listing_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the exact count of distinct scraped listings per shop."""
    by_shop = Inputs(spark, input_dir).snapshots.groupBy(*SHOP_KEY)
    return by_shop.agg(count_distinct("item_id").alias("listings"))


def shop_counter_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count scrapes by shop and counter status."""
    by_status = Inputs(spark, input_dir).snapshots.groupBy(
        *SHOP_KEY, counter_status().alias("verdict")
    )
    return by_status.agg(count("*").alias("scrapes"))


def listing_peaks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the maximum counter values and latest scrape timestamp for each listing."""
    by_listing = (
        Inputs(spark, input_dir)
        .snapshots.filter(all_not_null(*LISTING_KEY))
        .groupBy(*LISTING_KEY)
    )
    return by_listing.agg(
        F.max("sold").alias("recent_units"),
        F.max(lifetime_counter()).alias("lifetime_units"),
        F.max("scraper_timestamp").alias("last_seen"),
    )


def titled_listings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Left-join `listing_peaks` with each listing's latest catalog title."""
    titles = latest_entries(Inputs(spark, input_dir).catalog, ["name"]).select(
        *LISTING_KEY, "name"
    )
    return listing_peaks(spark, input_dir).join(titles, LISTING_KEY, "left")


def raw_price_ranges(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each listing's price range in percent, before median rollup and outlier filtering."""
    by_listing = (
        Inputs(spark, input_dir)
        .snapshots.filter(all_not_null(*LISTING_KEY))
        .groupBy(*LISTING_KEY)
    )
    return by_listing.agg(
        range_percent(F.min("price"), F.max("price")).alias("perc_range")
    )


def selling_catalog(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the catalog rows for listings with at least one usable scrape."""
    inputs = Inputs(spark, input_dir)
    return with_keys_of(
        inputs.catalog, inputs.snapshots.filter(is_usable()), LISTING_KEY
    )


def listing_month_sources(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count snapshot and catalog rows per listing and month; null where a source has no rows."""

    def count_by_listing_month(df: DataFrame, count_col: str) -> DataFrame:
        grouped = df.filter(all_not_null(*SCRAPE_KEY)).groupBy(
            *LISTING_KEY, scrape_month().alias("yearmonth")
        )
        return grouped.agg(count("*").alias(count_col))

    inputs = Inputs(spark, input_dir)
    scrape_counts = count_by_listing_month(inputs.snapshots, "scrapes")
    catalog_counts = count_by_listing_month(inputs.catalog, "catalog_rows")
    return scrape_counts.join(catalog_counts, LISTING_MONTH_KEY, "full")


def category_mean_prices(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return arithmetic and geometric mean prices per category; placeholder prices widen the gap."""
    by_category = (
        Inputs(spark, input_dir)
        .snapshots.filter(col("price") > 0)
        .groupBy(*CATEGORY_COLS)
    )
    return by_category.agg(
        avg("price").alias("mean_price"), exp(avg(log("price"))).alias("typical_price")
    )


def category_price_dispersion(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return log-price variance per category. If high, one pair of outlier bounds is a poor fit."""
    by_category = (
        Inputs(spark, input_dir)
        .snapshots.filter(col("price") > 0)
        .groupBy(*CATEGORY_COLS)
    )
    return by_category.agg(var_pop(log("price")).alias("log_price_variance"))
