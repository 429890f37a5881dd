"""Reports on three ways the directory can understate the size of a business."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, months_between

from shopcensus.columns import LISTING_KEY, SHOP_KEY
from shopcensus.functions.dates import month_start_date
from shopcensus.operators import prices
from shopcensus.operators.directory import distinct_shops, size_tier
from shopcensus.operators.joins import lookup_join, with_keys_of
from shopcensus.operators.screening import active_item_months
from shopcensus.plans.census import Census
from shopcensus.settings import DEFAULTS, Settings


def annualised_turnover(facts: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Extrapolate each shop's turnover from its trading span (first to last month) to the period.

    A shop that opened in July is listed with half a year's turnover, and may be a tier too low.
    """
    first_month = month_start_date(F.min("yearmonth"))
    last_month = month_start_date(F.max("yearmonth"))
    shops = facts.groupBy(*SHOP_KEY).agg(
        (months_between(last_month, first_month).cast("long") + 1).alias(
            "trading_months"
        ),
        F.sum("omset").alias("annual_turnover"),
    )
    observed_turnover = col("annual_turnover")
    scaled_turnover = observed_turnover * len(settings.months) / col("trading_months")
    return shops.withColumns(
        {
            "umkm": size_tier(observed_turnover, settings),
            "annualised_turnover": scaled_turnover,
            "annualised_umkm": size_tier(scaled_turnover, settings),
        }
    )


def business_directory(
    directory: DataFrame, shop_groups: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate directory shops by `group_id`, with size tiers for the group and its largest shop."""
    total_turnover = F.sum("annual_turnover")
    max_turnover = F.max("annual_turnover")
    return (
        distinct_shops(directory)
        .join(shop_groups, SHOP_KEY)
        .groupBy("group_id")
        .agg(
            count("*").alias("shops"),
            F.sum("num_item").alias("num_item"),
            total_turnover.alias("turnover"),
            size_tier(total_turnover, settings).alias("umkm"),
            size_tier(max_turnover, settings).alias("largest_shop_umkm"),
        )
    )


def relisting_losses(census: Census, families: DataFrame) -> DataFrame:
    """Aggregate, per shop, the listings that would qualify if clean months were pooled by family.

    These listings have too few months individually but pass every other filter: they are not
    seasonal or recycled, have a stable price and category, and belong to a shop that has a profile
    and passes the identity check.
    """
    settings = census.settings
    family_key = [*SHOP_KEY, "family_id"]
    members = families.filter("family_items > 1").select(*LISTING_KEY, "family_id")
    member_months = census.stored("item_seasonal_index").join(members, LISTING_KEY)
    month_counts = member_months.groupBy(*family_key).agg(
        count_distinct("yearmonth").alias("months")
    )
    eligible_families = month_counts.filter(col("months") >= settings.min_months)
    relisted = lookup_join(members, eligible_families, family_key, "left_semi")
    not_recycled = census.stored("listing_votes").filter("NOT is_items_not_unique")
    excluded_listings = (
        census.item_activity_flags.filter(
            "is_count_yearmonth_not_app AND NOT is_seasonal_item"
        )
        .select(*LISTING_KEY)
        .join(relisted, LISTING_KEY, "left_semi")
        .join(not_recycled, LISTING_KEY, "left_semi")
    )
    valid_shops = census.shop_identity_score.filter("NOT is_parameter_3_not_inc")
    excluded_listings = with_keys_of(
        excluded_listings,
        with_keys_of(valid_shops, census.inputs.profiles, SHOP_KEY),
        SHOP_KEY,
    )
    facts = active_item_months(
        census.outlier_filter, excluded_listings, census.listings, settings
    )
    return (
        prices.filter_price_anomalies(facts, settings)
        .groupBy(*SHOP_KEY)
        .agg(
            count_distinct("item_id").alias("listings"), F.sum("omset").alias("revenue")
        )
    )
