"""Build the shop directory: turnover, size tier and profile for each active shop."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from shopcensus.columns import SHOP_KEY
from shopcensus.functions.logic import first_matching_label, all_not_null
from shopcensus.operators.joins import lookup_join
from shopcensus.settings import DEFAULTS, TIERS, Settings

SHOP_METRICS = ["num_item", "annual_turnover", "umkm"]


def size_tier(turnover: Column, settings: Settings = DEFAULTS) -> Column:
    """Map turnover to an enterprise size tier. Upper bounds are inclusive."""
    tier_conditions = {
        tier: turnover <= bound for tier, bound in zip(TIERS, settings.tier_bounds)
    }
    return first_matching_label(tier_conditions, otherwise=TIERS[-1])


def shop_turnover(facts: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute each shop's listing count, turnover and size tier (`umkm`).

    Turnover for a partial year is not annualised.
    """
    totals = facts.groupBy(*SHOP_KEY).agg(
        count_distinct("item_id").alias("num_item"),
        F.sum("omset").alias("annual_turnover"),
    )
    return totals.withColumn("umkm", size_tier(col("annual_turnover"), settings))


def shop_directory(turnover: DataFrame, profiles: DataFrame) -> DataFrame:
    """Join turnover to profiles, one row per shop and profile. Shops with no profile are dropped."""
    profile_cols = [column for column in profiles.columns if column not in SHOP_KEY]
    joined = lookup_join(
        profiles.filter(all_not_null(*SHOP_KEY)), turnover, SHOP_KEY, "inner"
    )
    return joined.select(*turnover.columns, *profile_cols)


def home_provinces(profiles: DataFrame) -> DataFrame:
    """Return one province per shop: the first in byte order across its profiles, or null if none."""
    return (
        profiles.filter(all_not_null(*SHOP_KEY))
        .groupBy(*SHOP_KEY)
        .agg(F.min("provinsi").alias("provinsi"))
    )


def distinct_shops(directory: DataFrame) -> DataFrame:
    """Deduplicate the directory to one row per shop, with its metrics and home province."""
    return directory.groupBy(*SHOP_KEY, *SHOP_METRICS).agg(
        F.min("provinsi").alias("provinsi")
    )
