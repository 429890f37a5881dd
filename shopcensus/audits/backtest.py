"""Backtest of the gap split imputation against an observed month."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, first

from shopcensus.columns import LISTING_KEY
from shopcensus.functions.logic import all_not_null
from shopcensus.operators.gaps import units_before_month
from shopcensus.operators.sales import monthly_sales
from shopcensus.plans.census import Census
from shopcensus.settings import shift_month


def _single_row_estimates(sales: DataFrame, month: str, **columns: Column) -> DataFrame:
    """Return `columns` for listings with exactly one row in `month` and a non-null estimate."""
    agg_exprs = (first(expr).alias(name) for name, expr in columns.items())
    has_single_estimate = (count("*") == 1) & (count("m_sold_adj") == 1)
    month_sales = sales.filter(all_not_null(*LISTING_KEY) & (col("yearmonth") == month))
    return (
        month_sales.groupBy(*LISTING_KEY)
        .agg(has_single_estimate.alias("sole"), *agg_exprs)
        .filter("sole")
        .drop("sole")
    )


def backtest_gap_split(census: Census, hidden_month: str) -> DataFrame:
    """Hold out a month, impute it from the next, and report the error per top-level category.

    The error is measured against the month's estimate from the complete data.
    """
    rollup = census.stored("monthly_rollup")
    masked_rollup = rollup.filter(~col("yearmonth").eqNullSafe(hidden_month))
    actual_df = _single_row_estimates(
        monthly_sales(rollup, census.items, census.settings),
        hidden_month,
        parent_name=col("parent_name"),
        actual=col("m_sold_adj"),
    )
    imputed_df = _single_row_estimates(
        monthly_sales(masked_rollup, census.items, census.settings),
        shift_month(hidden_month, 1),
        imputed=units_before_month(
            col("days_m_sold"), col("day_1st"), col("m_sold_adj")
        ),
    )
    return (
        actual_df.join(imputed_df, LISTING_KEY)
        .groupBy("parent_name")
        .agg(
            count("*").alias("listings"),
            F.sum("actual").alias("actual_units"),
            F.sum("imputed").alias("imputed_units"),
            avg(F.abs(col("imputed") - col("actual"))).alias("mean_abs_error"),
        )
    )
