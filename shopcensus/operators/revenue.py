"""Monthly shop revenue and its volatility.

A single shop can account for a large share of all rows, so metrics are first aggregated to one row
per shop and month and then joined back. This avoids a skewed window over a shop's item rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, inline, struct, try_divide

from shopcensus.columns import SHOP_KEY, SHOP_MONTH_KEY
from shopcensus.functions.exact import index_variance
from shopcensus.operators.joins import lookup_join
from shopcensus.operators.seasonality import seasonal_index

_REVENUE_COLUMN = "sum_omset_monthly"


def shop_monthly_revenue(facts: DataFrame) -> DataFrame:
    """Aggregate the item row count, units and revenue per shop and month."""
    return facts.groupBy(*SHOP_MONTH_KEY).agg(
        count("*").alias("c_item_id"),
        F.sum("m_sold_adj_final").alias("sum_m_sold_monthly"),
        F.sum("omset").alias(_REVENUE_COLUMN),
    )


def shop_seasonal_index(monthly_revenue: DataFrame) -> DataFrame:
    """Divide each month's revenue by the shop's monthly mean, keeping rows with a null index."""
    metric_columns = [
        f"sum_{_REVENUE_COLUMN}",
        "average_in_ayear",
        "c_yearmonth",
        "seasonal_index",
    ]
    return seasonal_index(monthly_revenue, SHOP_KEY, _REVENUE_COLUMN).select(
        *SHOP_MONTH_KEY, _REVENUE_COLUMN, *metric_columns
    )


def shop_revenue_variance(facts: DataFrame, index_df: DataFrame) -> DataFrame:
    """Add the `variance` of each shop's seasonal index to its item-months."""
    variances = index_df.groupBy(*SHOP_KEY).agg(
        index_variance(col(_REVENUE_COLUMN), 2).alias("variance")
    )
    return lookup_join(facts, variances, SHOP_KEY)


def shop_revenue_volatility(facts: DataFrame) -> DataFrame:
    """Add each shop's monthly revenue, its ratio to the mean, and the variance of that ratio.

    Each month is weighted by its item row count in both the mean (`avg_new`) and the variance
    (`var_omset_new`).
    """
    revenue = col(_REVENUE_COLUMN)
    item_count = col("c_item_id")
    monthly_revenue = shop_monthly_revenue(facts)
    shop_stats = monthly_revenue.groupBy(*SHOP_KEY).agg(
        collect_list(struct("yearmonth", revenue)).alias("months"),
        (F.sum(revenue * item_count) / count("*")).alias("avg_new"),
        index_variance(revenue, 5, weight=item_count).alias("var_omset_new"),
    )
    monthly_metrics = shop_stats.select("*", inline("months")).select(
        *SHOP_MONTH_KEY,
        revenue.alias("omset_bulanan"),
        "avg_new",
        try_divide(revenue, "avg_new").alias("seasonal_ratio_new"),
        "var_omset_new",
    )
    return lookup_join(facts, monthly_metrics, SHOP_MONTH_KEY)
