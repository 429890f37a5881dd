"""Exploratory queries on each listing's monthly time series, before any filtering.

Each window covers the months and categories of a single listing, never a whole shop or category.
"""

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lag,
    lead,
    months_between,
    try_divide,
    var_pop,
)

from shopcensus.columns import (
    CATEGORY_COLS,
    LISTING_KEY,
    LISTING_MONTH_KEY,
    MONTHLY_ROW_KEY,
    SHOP_MONTH_KEY,
)
from shopcensus.functions import dates
from shopcensus.functions.logic import all_not_null
from shopcensus.operators import prices, screening
from shopcensus.plans.census import Census
from shopcensus.settings import DEFAULTS


def _load_monthly_series(
    spark: SparkSession, folder: str, *value_cols: str
) -> DataFrame:
    sales = Census.of(spark, folder).monthly_sales
    return sales.filter(all_not_null(*LISTING_MONTH_KEY)).select(
        *MONTHLY_ROW_KEY, *value_cols
    )


def _listing_window() -> WindowSpec:
    return Window.partitionBy(*LISTING_KEY)


def ordered_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly counter readings, sorted by listing and month."""
    return _load_monthly_series(spark, folder, "sold_adj").orderBy(*MONTHLY_ROW_KEY)


def period_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly counter readings within the reporting period."""
    return _load_monthly_series(spark, folder, "sold_adj").filter(
        dates.in_period(DEFAULTS)
    )


def unscreened_shop_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the estimate count, units and revenue per shop and month, before any filtering."""
    by_shop_month = _load_monthly_series(spark, folder, "m_sold_adj", "omset").groupBy(
        *SHOP_MONTH_KEY
    )
    return by_shop_month.agg(
        count("m_sold_adj").alias("estimates"),
        F.sum("m_sold_adj").alias("units"),
        F.sum("omset").alias("revenue"),
    )


def naive_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Compute baseline revenue from the 30-day counter alone, and the estimate's excess over it."""
    days_in_month = dates.days_in_month(dates.month_start_date("yearmonth"))
    baseline = (
        col("sold30_adj") / DEFAULTS.short_counter_days * days_in_month * col("price")
    )
    return _load_monthly_series(spark, folder, "sold30_adj", "price", "omset").select(
        *MONTHLY_ROW_KEY,
        baseline.alias("naive_revenue"),
        (col("omset") - baseline).alias("excess")
    )


def counter_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Divide the lifetime counter's increase by the 30-day counter; null if the latter is 0."""
    readings = _load_monthly_series(spark, folder, "m_sold", "sold30_adj")
    return readings.withColumn("agreement", try_divide("m_sold", "sold30_adj"))


def price_steps(spark: SparkSession, folder: str) -> DataFrame:
    """Return each monthly price with the price from the listing's previous row."""
    previous_price = lag("price").over(
        _listing_window().orderBy("yearmonth", *CATEGORY_COLS)
    )
    return _load_monthly_series(spark, folder, "price").withColumn(
        "previous_price", previous_price
    )


def months_to_next_reading(spark: SparkSession, folder: str) -> DataFrame:
    """Count the months until the listing's next row. More than one inflates adjacent estimates."""
    month = dates.month_start_date("yearmonth")
    next_month = lead(month).over(
        _listing_window().orderBy("yearmonth", *CATEGORY_COLS)
    )
    months_to_next = months_between(next_month, month).cast("long")
    return _load_monthly_series(spark, folder).withColumn(
        "months_to_next", months_to_next
    )


def price_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each monthly price with its listing's minimum and maximum price."""
    price_stats = prices.with_price_spread(_load_monthly_series(spark, folder, "price"))
    return price_stats.select(*MONTHLY_ROW_KEY, "price", "min_price", "max_price")


def price_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return each monthly price with its listing's price quartiles."""
    price_stats = prices.with_price_spread(_load_monthly_series(spark, folder, "price"))
    return price_stats.select(*MONTHLY_ROW_KEY, "price", "q_1", "q_2", "q_3")


def category_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each monthly row with its listing's distinct category count at each level."""
    return screening.with_category_counts(_load_monthly_series(spark, folder))


def revenue_in_context(spark: SparkSession, folder: str) -> DataFrame:
    """Return each row's revenue with its listing's monthly and overall totals."""
    month_window = Window.partitionBy(*LISTING_MONTH_KEY)
    return _load_monthly_series(spark, folder, "omset").withColumns(
        {
            "month_total": F.sum("omset").over(month_window),
            "total": F.sum("omset").over(_listing_window()),
        }
    )


def units_in_context(spark: SparkSession, folder: str) -> DataFrame:
    """Return each row's units with the mean and population variance of its listing's units."""
    return _load_monthly_series(spark, folder, "m_sold_adj").withColumns(
        {
            "mean_units": avg("m_sold_adj").over(_listing_window()),
            "units_variance": var_pop("m_sold_adj").over(_listing_window()),
        }
    )


def growth_only_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return item-months dropped as growth outliers but not price outliers; these may be real peaks."""
    flagged_df = Census.of(spark, folder).outlier_flags
    growth_outliers = flagged_df.filter(
        col("is_outlier_m_sold") & ~col("is_outlier_price")
    )
    return growth_outliers.select(*MONTHLY_ROW_KEY, "m_sold_adj", "ch_m_sold_adj")
