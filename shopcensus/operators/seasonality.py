"""Seasonality metrics for listing and shop sales over the reporting period."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    lit,
    map_from_arrays,
    try_divide,
    when,
)

from shopcensus.columns import LISTING_KEY, LISTING_MONTH_KEY
from shopcensus.functions.dates import in_period
from shopcensus.functions.exact import index_variance, rounded_ratio
from shopcensus.functions.logic import all_not_null
from shopcensus.operators.ledger import UNAUDITED_FILTER, RowFilter
from shopcensus.settings import DEFAULTS, Settings

_UNITS_COLUMN = "m_sold_adj_final"


def seasonal_index(
    monthly_df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the ratio of `value_col` to its mean per key, given one row per key and month.

    Adds `sum_<value_col>`, `average_in_ayear`, `c_yearmonth` and `seasonal_index`, which is null
    when the mean is 0. Window partitions are bounded by the number of months in the period.
    """
    window = Window.partitionBy(*keys)
    total = col(f"sum_{value_col}")
    count = col("c_yearmonth")
    totals = {
        f"sum_{value_col}": F.sum(value_col).over(window),
        "c_yearmonth": F.count("*").over(window),
    }
    return monthly_df.withColumns(totals).withColumns(
        {
            "average_in_ayear": total / count,
            "seasonal_index": try_divide(value_col, total / count),
        }
    )


def period_sales(
    clean_sales: DataFrame, settings: Settings, row_filter: RowFilter
) -> DataFrame:
    """Filter to rows in the reporting period with a non-null listing-month key."""
    rules = {
        "null_key": all_not_null(*LISTING_MONTH_KEY),
        "outside_period": in_period(settings),
    }
    return row_filter.keep(clean_sales, rules)


def _max_monthly_units(
    clean_sales: DataFrame, settings: Settings, row_filter: RowFilter
) -> DataFrame:
    """Return the max units per month for listings with sales in the period, partitioned by listing.

    Months are pivoted to columns so partial aggregation yields one row per listing before the shuffle.
    """
    month = col("yearmonth")
    units = col(_UNITS_COLUMN)
    max_units = array(*(F.max(when(month == key, units)) for key in settings.months))
    by_listing = period_sales(clean_sales, settings, row_filter).groupBy(*LISTING_KEY)
    listings = by_listing.agg(max_units.alias("largest"), F.count("*").alias("count"))
    total = expr(
        " + ".join(f"nvl(largest[{i}], 0)" for i in range(len(settings.months)))
    )
    units_by_month = map_from_arrays(lit(settings.months), "largest")
    return (
        row_filter.keep(listings, {"zero_mean": total != 0}, weight="count")
        .select(*LISTING_KEY, explode(units_by_month).alias("yearmonth", _UNITS_COLUMN))
        .filter(all_not_null(_UNITS_COLUMN))
    )


def item_seasonal_index(
    clean_sales: DataFrame,
    settings: Settings = DEFAULTS,
    row_filter: RowFilter = UNAUDITED_FILTER,
) -> DataFrame:
    """Compute the seasonal index of each listing's units, excluding listings with no sales.

    Uses the monthly maximum to avoid double counting listings that appear in several categories.
    """
    monthly_df = _max_monthly_units(clean_sales, settings, row_filter)
    metric_cols = [
        "average_in_ayear",
        f"sum_{_UNITS_COLUMN}",
        "c_yearmonth",
        "seasonal_index",
    ]
    return seasonal_index(monthly_df, LISTING_KEY, _UNITS_COLUMN).select(
        *monthly_df.columns, *metric_cols
    )


def item_statistics(index_df: DataFrame) -> DataFrame:
    """Compute total and mean units, month count and seasonal index variance per listing."""
    total = F.sum(_UNITS_COLUMN)
    month_count = F.count("*")
    return index_df.groupBy(*LISTING_KEY).agg(
        total.alias("sum_m_sold_inyear"),
        rounded_ratio(total, month_count.cast("double"), 2).alias(
            "avg_m_sold_adj_inyear"
        ),
        index_variance(col(_UNITS_COLUMN), 2).alias("variance"),
        month_count.alias("c_yearmonth"),
        (total / month_count).alias("average_in_ayear"),
    )


def item_seasonal_variance(index_df: DataFrame) -> DataFrame:
    """Return total units, rounded monthly mean and rounded index variance per listing."""
    return item_statistics(index_df).drop("c_yearmonth", "average_in_ayear")


def item_seasonal_profile(index_df: DataFrame, variance_df: DataFrame) -> DataFrame:
    """Join the monthly seasonal index with each listing's statistics for the period."""
    return index_df.join(variance_df, LISTING_KEY)
