"""Reports with one row per shop: main category and monthly revenue."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    min_by,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from shopcensus.columns import SHOP_KEY
from shopcensus.functions.logic import all_not_null
from shopcensus.settings import DEFAULTS, Settings


def main_category(facts: DataFrame) -> DataFrame:
    """Return each shop's highest-revenue non-null top-level category and its revenue share."""
    revenue = col("revenue")
    category_totals = facts.groupBy(*SHOP_KEY, "parent_name").agg(
        F.sum(zeroifnull("omset")).alias("revenue")
    )
    sort_key = when(all_not_null("parent_name"), struct(-revenue, "parent_name"))
    max_revenue = F.max(when(all_not_null("parent_name"), revenue))
    return category_totals.groupBy(*SHOP_KEY).agg(
        min_by("parent_name", sort_key).alias("main_category"),
        max_revenue.alias("main_revenue"),
        try_divide(max_revenue, F.sum(revenue)).alias("main_share"),
        count("parent_name").alias("categories"),
    )


def revenue_matrix(
    monthly_revenue: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Pivot revenue into `omset_<month>` columns, adding the total and the earliest peak month."""
    month = col("yearmonth")
    revenue = col("sum_omset_monthly")
    return monthly_revenue.groupBy(*SHOP_KEY).agg(
        *(
            F.max(when(month == key, revenue)).alias(f"omset_{key}")
            for key in settings.months
        ),
        F.sum(revenue).alias("omset_total"),
        min_by(month, when(revenue.isNotNull(), struct(-revenue, month))).alias(
            "peak_month"
        ),
    )
