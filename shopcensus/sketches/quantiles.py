"""Approximate quantiles with a relative rank error of at most 1/10,000."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, get, lit, percentile_approx, posexplode

from shopcensus.columns import CATEGORY_MONTH_KEY, LISTING_KEY
from shopcensus.functions.logic import all_not_null
from shopcensus.operators.directory import distinct_shops
from shopcensus.operators.joins import union_all
from shopcensus.operators.outliers import fence_columns
from shopcensus.operators.prices import item_price_range
from shopcensus.plans.census import Census
from shopcensus.settings import DEFAULTS, Settings

PERCENTS = (1, 5, 25, 50, 75, 90, 95, 99)
_ACCURACY = 10_000


def price_fences(sales: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Estimate price quartiles and outlier fences per category and month."""
    quartiles = percentile_approx("price", [0.25, 0.75], _ACCURACY)
    return (
        sales.filter(all_not_null("price"))
        .groupBy(*CATEGORY_MONTH_KEY)
        .agg(
            count("*").alias("priced_rows"),
            quartiles[0].alias("price_q1"),
            quartiles[1].alias("price_q3"),
        )
        .select(
            *CATEGORY_MONTH_KEY,
            "priced_rows",
            *fence_columns("price", settings.fence_iqrs),
        )
    )


def approx_percentiles(
    df: DataFrame, measure: str, percents: Sequence[int] = PERCENTS
) -> DataFrame:
    """Return one row per percentile of a column, with a null `estimate` if it has no values."""
    fractions = [percent / 100 for percent in percents]
    summary = df.agg(
        count(measure).alias("value_count"),
        percentile_approx(measure, fractions, _ACCURACY).alias("estimates"),
    )
    return summary.select(
        "*", posexplode(lit(list(percents))).alias("at", "percent")
    ).select(
        lit(measure).alias("measure"),
        "percent",
        "value_count",
        get("estimates", "at").alias("estimate"),
    )


def threshold_quantiles(census: Census) -> DataFrame:
    """Estimate percentiles of the measures behind the variance, price range and tier thresholds."""
    price_ranges = item_price_range(
        census.stored("active_item_months"), census.settings
    )
    dfs_by_measure = {
        "variance": census.item_activity_flags,
        "perc_range": price_ranges.select(*LISTING_KEY, "perc_range").distinct(),
        "annual_turnover": distinct_shops(census.shop_directory),
    }
    return union_all(
        approx_percentiles(df, measure) for measure, df in dfs_by_measure.items()
    )
