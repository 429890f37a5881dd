"""Queries that expose intermediate steps of the census stages, for tracing how a value is derived."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from shopcensus.columns import LISTING_MONTH_KEY, MONTHLY_ROW_KEY
from shopcensus.functions import dates
from shopcensus.operators import gaps, prices, rollup
from shopcensus.plans.census import Census
from shopcensus.settings import DEFAULTS
from shopcensus.sources.inputs import Inputs


def counter_reconcile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each scrape's reconciled lifetime counter and, if it is invalid, the rejection reason."""
    return rollup.reconcile_counters(Inputs(spark, input_dir).snapshots)


def calendar_functions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Register the calendar SQL functions and evaluate them for every scrape date."""
    dates.register_sql_functions(spark)
    scrape_dates = (
        Inputs(spark, input_dir)
        .snapshots.groupBy(dates.utc_date("scraper_timestamp").alias("scrape_date"))
        .agg(count("*").alias("scrapes"), F.min("scraper_timestamp").alias("time"))
        .withColumn("yearmonth", dates.month_key("scrape_date"))
    )
    return scrape_dates.select(
        "scrape_date",
        "scrapes",
        "yearmonth",
        expr("days_in_month(scrape_date) AS days_in_month"),
        expr("days_in_cur_month(time) AS days_in_cur_month"),
        expr("days_in_prev_month(time) AS days_in_prev_month"),
        expr("days_elapsed(time) AS days_elapsed"),
        dates.month_label(DEFAULTS).alias("year_month"),
    )


def mean_timestamp(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the mean scrape time, rounded to the second, used as each monthly reading's timestamp."""
    return Census.of(spark, input_dir).monthly_rollup.select(
        *MONTHLY_ROW_KEY, "scraper_timestamp"
    )


def counter_delta(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return lifetime counter deltas between readings, before and after clipping at zero."""
    counter_cols = [
        "sold30_adj",
        "sold_adj",
        "preprepre_m_sold",
        "m_sold",
        "next_m_sold",
    ]
    return Census.of(spark, input_dir).monthly_sales.select(
        *MONTHLY_ROW_KEY, *counter_cols
    )


def scrape_intervals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the lengths of the intervals around each reading and their overlap with its month."""
    interval_cols = ["day_1st", "days_m_sold", "day_2nd", "nextd_m_sold"]
    return Census.of(spark, input_dir).monthly_sales.select(
        *MONTHLY_ROW_KEY, *interval_cols
    )


def calendar_prorate(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the units of both adjacent intervals and the monthly units prorated from them."""
    unit_cols = ["m_sold", "next_m_sold", "m_sold_adj"]
    return Census.of(spark, input_dir).monthly_sales.select(
        *MONTHLY_ROW_KEY, *unit_cols
    )


def _spine_with_next_row(census: Census) -> DataFrame:
    return gaps.spine_with_next_row(
        census.monthly_sales, census.items, census.settings.gap_month
    )


def gap_backfill(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the spine with the gap month's category and price backfilled from the next row."""
    spine = _spine_with_next_row(Census.of(spark, input_dir))
    return gaps.backfill(spine, DEFAULTS.gap_month).select(*MONTHLY_ROW_KEY, "price")


def gap_split(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return units before and after allocating part of the next month's units to the gap month."""
    spine = gaps.split_units(
        _spine_with_next_row(Census.of(spark, input_dir)), DEFAULTS.gap_month
    )
    return spine.select(*LISTING_MONTH_KEY, "m_sold_adj", "m_sold_adj_final")


def price_iqr_flags(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each item-month's price with its IQR fences and outlier flag."""
    outlier_cols = ["price", "price_low", "price_high", "is_outlier_price"]
    return Census.of(spark, input_dir).outlier_flags.select(
        *MONTHLY_ROW_KEY, *outlier_cols
    )


def growth_iqr_flags(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each item-month's sales growth with its IQR fences and outlier flag."""
    outlier_cols = ["ch_m_sold_adj", "growth_low", "growth_high", "is_outlier_m_sold"]
    return Census.of(spark, input_dir).outlier_flags.select(
        *MONTHLY_ROW_KEY, *outlier_cols
    )


def category_drift_filter(spark: SparkSession, input_dir: str) -> DataFrame:
    """Apply only the category drift filter to active item-months, keeping the category counts."""
    return prices.drop_category_drift(Census.of(spark, input_dir).active_item_months)


def shop_turnover(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the turnover and size tier of each shop that passed screening, even without a profile."""
    return Census.of(spark, input_dir).shop_turnover
