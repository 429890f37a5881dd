"""Audits of what each census filter removes and why a shop or listing was excluded."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    zeroifnull,
)

from shopcensus.columns import LISTING_KEY, SHOP_KEY
from shopcensus.functions.counters import lifetime_counter
from shopcensus.functions.dates import in_period
from shopcensus.functions.logic import first_matching_label, all_not_null
from shopcensus.operators import prices
from shopcensus.operators.joins import outer_join_all, union_all
from shopcensus.plans.census import Census


def _apply_price_filters(census: Census) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the active item-months remaining after each of the range, drift and anomaly filters."""
    in_range_df = prices.item_price_range(
        census.stored("active_item_months"), census.settings
    )
    flagged_df = prices.price_anomaly_flags(in_range_df, census.settings)
    return (
        in_range_df,
        flagged_df,
        prices.clean_item_months(flagged_df, census.settings),
    )


def screening_funnel(census: Census) -> DataFrame:
    """Summarize the reporting period's rows, listings, shops and revenue after each stage."""
    sales_df = census.stored("monthly_sales")
    in_range_df, flagged_df, clean_df = _apply_price_filters(census)
    stages = {
        "monthly_sales": sales_df,
        # The growth table has the same rows and is already materialized.
        "gap_month_impute": census.stored("sales_growth"),
        "outlier_filter": census.outlier_filter,
        "active_item_months": census.active_item_months,
        "item_price_range": in_range_df,
        "price_anomaly_flags": flagged_df,
        "clean_item_months": clean_df,
    }

    def summarize_stage(step: int, stage: str) -> DataFrame:
        stage_df = stages[stage].filter(
            all_not_null(*LISTING_KEY) & in_period(census.settings)
        )
        shop_totals = stage_df.groupBy(*SHOP_KEY).agg(
            count("*").alias("item_rows"),
            count_distinct("item_id").alias("listings"),
            F.sum("omset").alias("revenue"),
        )
        return shop_totals.agg(
            lit(step).alias("step_no"),
            lit(stage).alias("stage"),
            zeroifnull(F.sum("item_rows")).alias("item_rows"),
            zeroifnull(F.sum("listings")).alias("listings"),
            count("*").alias("shops"),
            zeroifnull(F.sum("revenue")).alias("revenue"),
        )

    return union_all(
        summarize_stage(step, stage) for step, stage in enumerate(stages, start=1)
    )


def _first_failed_filter(
    source_df: DataFrame,
    keys: Sequence[str],
    filter_outputs: dict[str, DataFrame],
    otherwise: str,
) -> DataFrame:
    """Label each key in `source_df` with the first `reason` whose filter output lacks that key."""
    flag_dfs = [
        df.select(*keys, lit(True).alias(reason))
        for reason, df in filter_outputs.items()
    ]
    joined_df = outer_join_all(
        keys, source_df.select(*keys, lit(True).alias("_scraped")), *flag_dfs
    )
    reason = first_matching_label(
        {reason: isnull(reason) for reason in filter_outputs}, otherwise
    )
    return joined_df.filter(all_not_null(*keys, "_scraped")).select(
        *keys, reason.alias("reason")
    )


def _sales_filter_outputs(census: Census) -> dict[str, DataFrame]:
    return {
        "no_sales": census.inputs.snapshots.filter(lifetime_counter() > 0),
        "no_clean_months": census.outlier_filter.filter(in_period(census.settings)),
        "zero_units": census.stored("item_activity_flags"),
    }


def get_shop_exclusion_reasons(census: Census) -> DataFrame:
    """Return the first filter that excluded each scraped shop from the directory, or 'listed'."""
    active_item_months = census.stored("active_item_months")
    filter_outputs = _sales_filter_outputs(census) | {
        "no_steady_item": census.shop_activity_score.filter("NOT is_p1_p2_not_inc"),
        "not_in_catalog": census.shop_identity_score,
        "recycled_listings": census.shop_identity_score.filter(
            "NOT is_parameter_3_not_inc"
        ),
        "no_active_item": active_item_months,
        "price_or_category": census.counted_months,
        "no_profile": census.inputs.profiles,
    }
    return _first_failed_filter(
        census.inputs.snapshots, SHOP_KEY, filter_outputs, otherwise="listed"
    )


def get_listing_exclusion_reasons(census: Census) -> DataFrame:
    """Return the first filter that excluded each scraped listing from turnover, or 'counted'."""
    active_items = census.stored("active_items")
    in_range_df, flagged_df, clean_df = _apply_price_filters(census)
    filter_outputs = _sales_filter_outputs(census) | {
        "seasonal": census.item_activity_flags.filter("NOT is_seasonal_item"),
        "too_few_months": census.item_activity_flags.filter(
            "NOT is_count_yearmonth_not_app"
        ),
        "not_in_catalog": census.recycled_listing_flags,
        "recycled": census.recycled_listing_flags.filter("NOT is_items_not_unique"),
        "shop_inactive": active_items,
        "price_range": in_range_df,
        "category_drift": flagged_df,
        "price_anomaly": clean_df,
    }
    return _first_failed_filter(
        census.inputs.snapshots, LISTING_KEY, filter_outputs, otherwise="counted"
    )


def threshold_sensitivity(
    census: Census,
    variance_limits: Sequence[float] = (1, 2, 3.25, 5, 8),
    month_minimums: Sequence[int] = (3, 4, 5, 6, 9),
) -> DataFrame:
    """Count steady listings, their shops and active shops for each pair of activity thresholds.

    Each pair gets its own column, so all pairs are counted in a single pass.
    """
    threshold_grid = {
        f"_{i}": pair for i, pair in enumerate(product(variance_limits, month_minimums))
    }

    def meets_thresholds(variance_limit: float, min_months: int) -> Column:
        return (col("variance") <= variance_limit) & (col("c_yearmonth") >= min_months)

    def build_summary(
        passing_count: Column, variance_limit: float, min_months: int
    ) -> Column:
        return struct(
            lit(float(variance_limit)).alias("variance_limit"),
            lit(min_months).alias("min_months"),
            zeroifnull(F.sum(passing_count)).alias("passing_items"),
            count_if(passing_count > 0).alias("passing_shops"),
            count_if((passing_count > 0) & ~col("is_parameter_3_not_inc")).alias(
                "active_shop_count"
            ),
        )

    shop_counts = census.item_activity_flags.groupBy(*SHOP_KEY).agg(
        *(
            count_if(meets_thresholds(*pair)).alias(column)
            for column, pair in threshold_grid.items()
        )
    )
    summaries = array(
        *(build_summary(col(column), *pair) for column, pair in threshold_grid.items())
    )
    scored_shops = shop_counts.join(census.shop_identity_score, SHOP_KEY, "left")
    return scored_shops.agg(summaries.alias("outcomes")).select(inline("outcomes"))
