"""Detect item-months whose price or growth is an IQR outlier within their category and month."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, lit, try_divide, when

from shopcensus.columns import CATEGORY_MONTH_KEY
from shopcensus.operators.groups import SkewAwareGroups
from shopcensus.operators.joins import compact_small_table, lookup_join
from shopcensus.operators.ledger import UNAUDITED_FILTER, RowFilter
from shopcensus.operators.quantiles import quantile, rank_values
from shopcensus.operators.sales import SERIES_ORDER
from shopcensus.settings import DEFAULTS, Settings

# A value within this tolerance of a fence is treated as equal to it, so it is not an outlier.
FENCE_TOLERANCE = 1e-9

FENCE_COLUMNS = ["price_low", "price_high", "growth_low", "growth_high"]


def sales_growth(sales: DataFrame, item_groups: SkewAwareGroups) -> DataFrame:
    """Add `ch_m_sold_adj`, the relative change in units from the item id's previous row.

    Growth uses the estimates from before gap imputation, so it is null for an imputed month.
    """
    order = [*SERIES_ORDER, "price", "m_sold", "m_sold_adj", "m_sold_adj_final"]
    growth = try_divide("m_sold_adj", "previous.m_sold_adj") - 1
    return item_groups.neighbours(sales, order, of=["m_sold_adj"]).select(
        *sales.columns, growth.alias("ch_m_sold_adj")
    )


def quartile_columns(measure: str, value: Column) -> list[Column]:
    """Return aggregates over ranked values for the exact quartiles `<measure>_q1` and `_q3`."""
    return [
        quantile(value, quartile / 4).alias(f"{measure}_q{quartile}")
        for quartile in (1, 3)
    ]


def fence_columns(measure: str, iqr_multiplier: float) -> list[Column]:
    """Return the quartiles `<measure>_q1` and `_q3` and their Tukey fences `_low` and `_high`."""
    q1 = col(f"{measure}_q1")
    q3 = col(f"{measure}_q3")
    margin = (q3 - q1) * iqr_multiplier
    return [
        q1,
        q3,
        (q1 - margin).alias(f"{measure}_low"),
        (q3 + margin).alias(f"{measure}_high"),
    ]


def is_outside_fences(value_column: str, measure: str) -> Column:
    """Check whether a value is outside `<measure>_low` to `<measure>_high`; false for null."""
    excess = greatest(
        col(f"{measure}_low") - col(value_column),
        col(value_column) - col(f"{measure}_high"),
    )
    return coalesce(excess > FENCE_TOLERANCE, lit(False))


def category_month_fences(
    growth: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the exact quartiles and fences of price and growth per category and month."""
    groups = SkewAwareGroups.measure(growth, CATEGORY_MONTH_KEY)
    # Repartition before unpivoting, so each row is shuffled once with both measures.
    unpivoted = groups.gather(growth).selectExpr(
        *CATEGORY_MONTH_KEY,
        "explode(map('price', price, 'growth', ch_m_sold_adj)) AS (measure, value)",
    )
    ranked = rank_values(
        unpivoted, groups, "value", count("*").alias("rows"), within=["measure"]
    )
    is_price = col("measure") == "price"
    value = col("value")
    quartiles = ranked.groupBy(*CATEGORY_MONTH_KEY).agg(
        F.sum(when(is_price, col("rows"))).alias("item_rows"),
        *quartile_columns("price", when(is_price, value)),
        *quartile_columns("growth", when(~is_price, value)),
    )
    return compact_small_table(quartiles).select(
        *CATEGORY_MONTH_KEY,
        "item_rows",
        *fence_columns("price", settings.fence_iqrs),
        *fence_columns("growth", settings.fence_iqrs),
    )


def flag_outliers(growth: DataFrame, fences: DataFrame) -> DataFrame:
    """Add the price and growth outlier flags, along with the fences used to compute them."""
    return lookup_join(growth, fences, CATEGORY_MONTH_KEY).select(
        *growth.columns,
        is_outside_fences("price", "price").alias("is_outlier_price"),
        is_outside_fences("ch_m_sold_adj", "growth").alias("is_outlier_m_sold"),
        *FENCE_COLUMNS,
    )


def drop_outliers(
    flagged: DataFrame, row_filter: RowFilter = UNAUDITED_FILTER
) -> DataFrame:
    """Return the monthly sales without the outlier rows or the fence columns."""
    rules = {
        "price_outlier": ~col("is_outlier_price"),
        "growth_outlier": ~col("is_outlier_m_sold"),
    }
    return row_filter.keep(flagged, rules).drop(*FENCE_COLUMNS)


def select_outliers(flagged: DataFrame) -> DataFrame:
    """Return the rows that `drop_outliers` removes."""
    return flagged.filter(col("is_outlier_price") | col("is_outlier_m_sold"))
