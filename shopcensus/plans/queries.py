"""Queries that compute each census table from a directory of Parquet inputs."""

from pyspark.sql import DataFrame, SparkSession

from shopcensus.operators import gaps, outliers
from shopcensus.plans.census import Census


def monthly_rollup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return max counters, mean scrape time and median price per listing, month and category."""
    return Census.of(spark, input_dir).monthly_rollup


def monthly_sales(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate units and revenue per calendar month from the cumulative counters."""
    return Census.of(spark, input_dir).monthly_sales


def gap_spine(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each listing's observed months plus a placeholder row for the gap month."""
    census = Census.of(spark, input_dir)
    return gaps.gap_spine(census.monthly_sales, census.items, census.settings.gap_month)


def gap_month_impute(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return monthly sales with the gap month imputed from the following month."""
    return Census.of(spark, input_dir).gap_month_impute


def sales_growth(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return monthly sales with the relative change in units from the item's previous row."""
    return Census.of(spark, input_dir).sales_growth


def category_month_fences(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return exact quartiles and IQR fences for price and growth per category and month."""
    return Census.of(spark, input_dir).category_month_fences


def outlier_filter(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return clean monthly sales: item-months with price and growth within their IQR fences."""
    return Census.of(spark, input_dir).outlier_filter


def outlier_rejects(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the item-months rejected as outliers, with their IQR fences."""
    return outliers.select_outliers(Census.of(spark, input_dir).outlier_flags)


def item_seasonal_index(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the ratio of monthly units to the listing's mean over the reporting period."""
    return Census.of(spark, input_dir).item_seasonal_index


def item_seasonal_variance(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each listing's seasonal index variance, total units and monthly mean."""
    return Census.of(spark, input_dir).item_seasonal_variance


def item_seasonal_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each listing's monthly seasonal index joined with its statistics for the period."""
    return Census.of(spark, input_dir).item_seasonal_profile


def item_activity_flags(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag listings that are seasonal or were observed in too few months."""
    return Census.of(spark, input_dir).item_activity_flags


def shop_activity_score(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return activity scores per shop. A shop fails if none of its listings pass."""
    return Census.of(spark, input_dir).shop_activity_score


def listing_variants(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the distinct title and category combinations of each listing with sales."""
    return Census.of(spark, input_dir).listing_variants


def recycled_listing_flags(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag the variants of listings that were reused for other products."""
    return Census.of(spark, input_dir).recycled_listing_flags


def shop_identity_score(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return identity scores per shop. A shop fails if at least half its variants are recycled."""
    return Census.of(spark, input_dir).shop_identity_score


def active_shops(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return shops with both activity and identity scores, flagging those that pass both checks."""
    return Census.of(spark, input_dir).active_shops


def active_items(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the listings of active shops that pass both the activity and identity checks."""
    return Census.of(spark, input_dir).active_items


def active_item_months(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the monthly facts of active listings in the reporting period."""
    return Census.of(spark, input_dir).active_item_months


def shop_monthly_revenue(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return units and revenue per active shop and month."""
    return Census.of(spark, input_dir).shop_monthly_revenue


def shop_seasonal_index(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the ratio of monthly revenue to the shop's monthly mean."""
    return Census.of(spark, input_dir).shop_seasonal_index


def shop_revenue_variance(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return active item-months with the variance of their shop's seasonal index."""
    return Census.of(spark, input_dir).shop_revenue_variance


def item_price_range(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return item-months with their listing's price range, excluding the widest ranges."""
    return Census.of(spark, input_dir).item_price_range


def price_anomaly_flags(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return item-months with price anomaly flags, excluding listings with category drift."""
    return Census.of(spark, input_dir).price_anomaly_flags


def shop_revenue_volatility(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the filtered item-months with their shop's revenue ratio and its variance."""
    return Census.of(spark, input_dir).shop_revenue_volatility


def clean_item_months(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the item-months included in turnover, with a human-readable month label."""
    return Census.of(spark, input_dir).clean_item_months


def shop_directory(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return active shops with their turnover, listing count, size tier and profile."""
    return Census.of(spark, input_dir).shop_directory
