"""Report queries, each computed from a folder of Parquet inputs."""

from pyspark.sql import DataFrame, SparkSession

from shopcensus.linkage.shared_titles import (
    find_linked_shop_groups,
    find_relisted_families,
)
from shopcensus.plans.census import Census
from shopcensus.reports import market, price_index, regions, seasons, shops, sizes


def directory_region_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate directory shops and turnover by province, regency, district and size tier."""
    return regions.region_totals(Census.of(spark, folder).stored("shop_directory"))


def top_shops_by_province(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten largest directory shops per province, with their share of its turnover."""
    return regions.top_shops(Census.of(spark, folder).stored("shop_directory"))


def province_monthly_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly revenue per province, with month-over-month growth and running totals."""
    census = Census.of(spark, folder)
    return regions.province_monthly_growth(
        census.counted_months, census.inputs.profiles
    )


def directory_survey_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a reproducible, weighted sample of directory shops, stratified by province and tier."""
    return regions.stratified_sample(Census.of(spark, folder).stored("shop_directory"))


def category_revenue_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate monthly units, revenue and sellers at every level of the category hierarchy."""
    return market.category_totals(Census.of(spark, folder).outlier_filter)


def turnover_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Measure revenue concentration among the shops of each top-level category."""
    return market.concentration(Census.of(spark, folder).counted_months)


def shop_entry_exit(spark: SparkSession, folder: str) -> DataFrame:
    """Report the shops that start, continue, resume or stop selling in each month."""
    return market.shop_entry_exit(Census.of(spark, folder).outlier_filter)


def revenue_change_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Decompose monthly revenue change into price, volume, new-listing and lost-listing effects."""
    return market.revenue_change_breakdown(Census.of(spark, folder).counted_months)


def shop_main_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return each active shop's highest-revenue top-level category."""
    return shops.main_category(Census.of(spark, folder).counted_months)


def shop_revenue_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot each active shop's revenue by month and add its peak month."""
    return shops.revenue_matrix(Census.of(spark, folder).shop_monthly_revenue)


def chained_price_index(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a price index per top-level category from listings priced in consecutive months."""
    return price_index.chained_index(Census.of(spark, folder).counted_months)


def multilateral_price_index(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a sales-weighted price index per top-level category that is free of chain drift."""
    return price_index.geary_khamis_index(Census.of(spark, folder).counted_months)


def annualised_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each shop's turnover and size tier as if it had traded for the whole period."""
    return sizes.annualised_turnover(Census.of(spark, folder).counted_months)


def business_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Compute turnover and size tier per group of directory shops that seem to be one business."""
    census = Census.of(spark, folder)
    shop_groups = find_linked_shop_groups(census.inputs.catalog)
    return sizes.business_directory(census.shop_directory, shop_groups)


def relisting_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Sum the revenue per shop excluded only because products were relisted under new item ids."""
    census = Census.of(spark, folder)
    return sizes.relisting_losses(census, find_relisted_families(census.inputs.catalog))


def category_season_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Decompose monthly units into a listing level, a category seasonal effect and a residual."""
    return seasons.season_effects(Census.of(spark, folder).outlier_filter)
