"""Market-level reports on category totals, concentration and month-over-month changes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    least,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from shopcensus.columns import CATEGORY_COLS, LISTING_KEY, SHOP_KEY, SHOP_MONTH_KEY
from shopcensus.functions.dates import in_period
from shopcensus.functions.logic import all_not_null
from shopcensus.operators.groups import SkewAwareGroups
from shopcensus.operators.months import fill_months, with_previous_month
from shopcensus.operators.quantiles import rank_values
from shopcensus.reports.hierarchy import explode_hierarchy, path_to_depth
from shopcensus.settings import DEFAULTS, Settings
from shopcensus.sources.scratch import materialize


def monthly_sales_totals(facts: DataFrame, keys: list[str]) -> DataFrame:
    """Sum `units` and `revenue` per key and month over rows with a positive price and units."""
    valid_sales = facts.filter((col("price") > 0) & (col("m_sold_adj_final") > 0))
    return valid_sales.groupBy(*keys, "yearmonth").agg(
        F.sum("m_sold_adj_final").alias("units"), F.sum("omset").alias("revenue")
    )


def category_totals(clean_sales: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Aggregate shops, listings, units and revenue per month at every node of the category tree.

    `revenue_share` is the node's share of its parent's revenue.
    """
    node_key = ["yearmonth", "depth", *CATEGORY_COLS]
    shop_totals = (
        explode_hierarchy(clean_sales.filter(in_period(settings)), CATEGORY_COLS)
        .groupBy(*node_key, *SHOP_KEY)
        .agg(
            count_distinct("item_id").alias("listings"),
            F.sum("m_sold_adj_final").alias("units"),
            F.sum(zeroifnull("omset")).alias("revenue"),
        )
    )
    totals = shop_totals.groupBy(*node_key).agg(
        count("shop_id").alias("shops"),
        *(F.sum(metric).alias(metric) for metric in ("listings", "units", "revenue")),
    )
    depth = col("depth")
    sibling_window = Window.partitionBy(
        "yearmonth", depth, *path_to_depth(CATEGORY_COLS, depth - 1)
    )
    share = try_divide("revenue", F.sum("revenue").over(sibling_window))
    return totals.withColumn("revenue_share", when(depth > 0, share))


def concentration(facts: DataFrame) -> DataFrame:
    """Compute the Herfindahl index, top-ten share and Gini of shop revenue per top-level category."""
    revenue, weight, running_count, shop_count = map(
        col, ("revenue", "weight", "running", "total")
    )
    by_shop = facts.groupBy("parent_name", *SHOP_KEY).agg(
        F.sum("omset").alias("revenue")
    )
    shop_revenue = materialize(
        by_shop.filter(revenue > 0).drop(*SHOP_KEY), "shop_revenue"
    )
    ranked = rank_values(
        shop_revenue, SkewAwareGroups.measure(shop_revenue, ["parent_name"]), "revenue"
    )

    # Shops tied on revenue occupy ranks running_count - weight + 1 through running_count.
    top_ten_count = least(weight, greatest(running_count - (shop_count - 10), lit(0)))
    gini_weight = (running_count * 2 - weight - shop_count).cast("double") * weight
    total_revenue = F.sum(revenue * weight)
    return ranked.groupBy("parent_name").agg(
        F.sum(weight).alias("shops"),
        total_revenue.alias("revenue"),
        (F.sum(revenue * revenue * weight) / (total_revenue * total_revenue)).alias(
            "hhi"
        ),
        (F.sum(revenue * top_ten_count) / total_revenue).alias("top10_share"),
        (F.sum(revenue * gini_weight) / (F.sum(weight) * total_revenue)).alias("gini"),
    )


def shop_entry_exit(clean_sales: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Count the shops with sales per month, and those that continue, start, resume or stop selling.

    Months before the reporting period are included in each shop's sales history.
    """
    valid_sales = clean_sales.filter(
        all_not_null(*SHOP_MONTH_KEY) & (col("m_sold_adj_final") > 0)
    )
    is_first_month = col("yearmonth") == F.min("yearmonth").over(
        Window.partitionBy(*SHOP_KEY)
    )
    shop_months = (
        valid_sales.select(*SHOP_MONTH_KEY)
        .distinct()
        .withColumn("debut", is_first_month)
    )
    is_selling = all_not_null("debut")
    was_selling = all_not_null("previous_debut")
    counts = (
        with_previous_month(shop_months, SHOP_KEY)
        .groupBy("yearmonth")
        .agg(
            count_if(is_selling).alias("selling"),
            count_if(is_selling & was_selling).alias("continuing"),
            count_if("debut").alias("entering"),
            count_if(~col("debut") & ~was_selling).alias("resuming"),
            count_if(was_selling & ~is_selling).alias("stopping"),
        )
    )
    return fill_months(counts, [], lit(settings.months))


def revenue_change_breakdown(
    facts: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Decompose the month-over-month revenue change into four additive effects.

    Listings with sales in both months contribute to the price and volume effects; the rest
    contribute to the entry and exit effects.
    """
    units, revenue = col("units"), col("revenue")
    prev_units = col("previous_units")
    prev_revenue = col("previous_revenue")
    price = revenue / units
    prev_price = prev_revenue / prev_units
    effects = (
        with_previous_month(monthly_sales_totals(facts, LISTING_KEY), LISTING_KEY)
        .groupBy("yearmonth")
        .agg(
            F.sum(revenue).alias("revenue"),
            F.sum(prev_revenue).alias("previous_revenue"),
            F.sum((price - prev_price) * units).alias("price_effect"),
            F.sum((units - prev_units) * prev_price).alias("volume_effect"),
            F.sum(when(prev_units.isNull(), revenue)).alias("entry_effect"),
            F.sum(when(units.isNull(), -prev_revenue)).alias("exit_effect"),
        )
    )
    return fill_months(effects, [], lit(settings.months[1:]).cast("array<string>"))
