"""Aggregate irregular scrapes into one row per listing, month and category."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    lit,
    percentile,
    timestamp_seconds,
    trunc,
    unix_seconds,
    when,
)

from shopcensus.columns import (
    CATEGORY_COLS,
    ITEM_KEY,
    LISTING_KEY,
    LISTING_MONTH_KEY,
    MONTHLY_ROW_KEY,
    SCRAPE_KEY,
)
from shopcensus.functions import dates
from shopcensus.functions.counters import counter_status, lifetime_counter
from shopcensus.functions.logic import all_not_null
from shopcensus.operators.groups import SkewAwareGroups
from shopcensus.operators.joins import lookup_join
from shopcensus.operators.ledger import UNAUDITED_FILTER, RowFilter
from shopcensus.operators.quantiles import quantile
from shopcensus.sources.scratch import materialize


def item_groups(snapshots: DataFrame) -> SkewAwareGroups:
    """Measure skew by item id once, for reuse by every step of the sales estimate.

    A scrape with a null shop or timestamp counts towards both its own item id and the null item
    id, because gap month imputation reassigns its estimate to the null id.
    """
    item_id = col("item_id")
    is_reassigned = item_id.isNotNull() & ~all_not_null(*SCRAPE_KEY)
    group_ids = when(is_reassigned, array(item_id, lit(None))).otherwise(array(item_id))
    return SkewAwareGroups.measure(
        snapshots.select(explode(group_ids).alias("item_id")), ITEM_KEY
    )


def reconcile_counters(snapshots: DataFrame) -> DataFrame:
    """Return each scrape with its reconciled lifetime counter and counter status."""
    return snapshots.select(
        *SCRAPE_KEY,
        "sold",
        "sold_historical",
        lifetime_counter().alias("pre_sold_adj"),
        counter_status().alias("verdict"),
    )


def scrape_tallies(
    snapshots: DataFrame, row_filter: RowFilter = UNAUDITED_FILTER
) -> DataFrame:
    """Convert each scrape with a positive counter into a partial aggregate for `merge_tallies`.

    Timestamps are stored as offsets from the start of the month so their sum cannot overflow.
    """
    month = trunc(dates.utc_date("scraper_timestamp"), "month")
    rules = {
        "no_counter": all_not_null("sold_historical"),
        "not_positive": lifetime_counter() > 0,
    }
    return row_filter.keep(snapshots, rules).select(
        *LISTING_KEY,
        dates.month_key(month).alias("yearmonth"),
        *CATEGORY_COLS,
        "price",
        col("sold").alias("sold30_adj"),
        lifetime_counter().alias("sold_adj"),
        (unix_seconds("scraper_timestamp") - dates.midnight_epoch_seconds(month)).alias(
            "seconds"
        ),
        lit(1).alias("scrapes"),
    )


def merge_tallies(tallies: DataFrame) -> DataFrame:
    """Merge partial aggregates by listing, month, category and price, preserving what a rollup needs."""
    return tallies.groupBy(*MONTHLY_ROW_KEY, "price").agg(
        F.max("sold30_adj").alias("sold30_adj"),
        F.max("sold_adj").alias("sold_adj"),
        F.sum("seconds").alias("seconds"),
        F.sum("scrapes").alias("scrapes"),
    )


def _with_median_single_task(tallies: DataFrame) -> DataFrame:
    month_window = Window.partitionBy("item_id", "yearmonth", "shop_id")
    return tallies.withColumn(
        "price", percentile("price", 0.5, col("scrapes")).over(month_window)
    )


def _with_median_distributed(tallies: DataFrame) -> DataFrame:
    ranked = SkewAwareGroups.all_crowded(LISTING_MONTH_KEY).running_sum(
        tallies.filter(all_not_null("price")), ["price", *CATEGORY_COLS], col("scrapes")
    )
    medians = ranked.groupBy(*LISTING_MONTH_KEY).agg(
        quantile(col("price"), 0.5).alias("price")
    )
    return lookup_join(tallies.drop("price"), medians, LISTING_MONTH_KEY)


def _aggregate_monthly(tallies_with_median: DataFrame) -> DataFrame:
    month_start = dates.midnight_epoch_seconds(dates.month_start_date("yearmonth"))
    mean_seconds = expr("(seconds + scrapes div 2) div scrapes")
    return merge_tallies(tallies_with_median).select(
        *MONTHLY_ROW_KEY,
        "sold30_adj",
        "sold_adj",
        timestamp_seconds(month_start + mean_seconds).alias("scraper_timestamp"),
        "price",
    )


def roll_up(tallies: DataFrame, groups: SkewAwareGroups) -> DataFrame:
    """Compute the max counters, mean scrape time and median price per listing, month and category.

    The median covers all of the listing's categories in that month. Non-skewed items are shuffled
    once, by item id, and the sales estimate reuses that partitioning. Skewed items are
    pre-aggregated, which usually removes the skew at the listing-month level.
    """

    def aggregate_non_skewed(df: DataFrame) -> DataFrame:
        return _aggregate_monthly(_with_median_single_task(groups.deal(df)))

    def aggregate_skewed(df: DataFrame) -> DataFrame:
        merged = materialize(merge_tallies(df), "tallies")
        month_groups = SkewAwareGroups.measure(merged, LISTING_MONTH_KEY)
        return _aggregate_monthly(
            month_groups.split(
                merged, _with_median_single_task, _with_median_distributed
            )
        )

    return groups.split(tallies, aggregate_non_skewed, aggregate_skewed)
