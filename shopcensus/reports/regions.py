"""Regional reports. Keys are skewed: a province can hold a third of all shops, the grand total all."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    isnull,
    lag,
    lit,
    min_by,
    row_number,
    struct,
    try_divide,
    when,
    xxhash64,
)

from shopcensus.columns import LOCATION_COLS, SHOP_KEY, SHOP_MONTH_KEY
from shopcensus.operators.directory import SHOP_METRICS, distinct_shops, home_provinces
from shopcensus.operators.groups import SkewAwareGroups
from shopcensus.operators.joins import lookup_join
from shopcensus.operators.months import fill_months
from shopcensus.operators.quantiles import quantile, rank_values
from shopcensus.reports.hierarchy import explode_hierarchy
from shopcensus.settings import DEFAULTS, Settings

# Sample one in every N shops per tier. Tiers not listed here are included in full.
SAMPLING_INTERVALS = {"mikro": 10, "kecil": 4}


def region_totals(directory: DataFrame) -> DataFrame:
    """Roll up shops, listings, and total and median turnover by location and size tier.

    `depth` ranges from 0 (the whole directory) to 3 (a district). The 'all' tier covers all tiers.
    A shop with several profiles is counted at its first location in sort order, with nulls last.
    """
    location_order = struct(
        *(sort_key for name in LOCATION_COLS for sort_key in (isnull(name), name))
    )
    shops = directory.groupBy(*SHOP_KEY, *SHOP_METRICS).agg(
        min_by(struct(*LOCATION_COLS), location_order).alias("place")
    )
    exploded = explode_hierarchy(
        shops.select(*SHOP_METRICS, "place.*"), LOCATION_COLS
    ).withColumn("umkm", explode(array("umkm", lit("all"))))
    groups = SkewAwareGroups.measure(exploded, ["depth", *LOCATION_COLS, "umkm"])
    ranked = rank_values(
        exploded, groups, "annual_turnover", F.sum("num_item").alias("num_item")
    )
    turnover = col("annual_turnover")
    return ranked.groupBy(*groups.keys).agg(
        F.sum("weight").alias("shops"),
        F.sum("num_item").alias("num_item"),
        F.sum(turnover * col("weight")).alias("turnover"),
        quantile(turnover, 0.5).alias("median_turnover"),
    )


def top_shops(directory: DataFrame, per_province: int = 10) -> DataFrame:
    """Return the largest shops per province, with their share of its total turnover."""
    shops = distinct_shops(directory)
    rank_window = Window.partitionBy("provinsi").orderBy(
        desc("annual_turnover"), "num_item", *SHOP_KEY
    )
    # Spark pushes the row_number limit down into each task, ahead of the shuffle.
    top_ranked = shops.withColumn("shop_rank", row_number().over(rank_window)).filter(
        col("shop_rank") <= per_province
    )
    province_totals = shops.groupBy("provinsi").agg(
        F.sum("annual_turnover").alias("total")
    )
    share = try_divide("annual_turnover", "total").alias("turnover_share")
    return lookup_join(top_ranked, province_totals, ["provinsi"]).select(
        "provinsi", "shop_rank", *SHOP_KEY, *SHOP_METRICS, share
    )


def province_monthly_growth(
    facts: DataFrame, profiles: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute shop count, revenue, growth and cumulative revenue per province and month."""
    monthly_totals = (
        facts.groupBy(*SHOP_MONTH_KEY)
        .agg(F.sum("omset").alias("revenue"))
        .join(home_provinces(profiles), SHOP_KEY)
        .groupBy("provinsi", "yearmonth")
        .agg(count("*").alias("shops"), F.sum("revenue").alias("revenue"))
    )
    province_window = Window.partitionBy("provinsi").orderBy("yearmonth")
    previous_revenue = lag("revenue").over(province_window)
    return fill_months(monthly_totals, ["provinsi"], lit(settings.months)).withColumns(
        {
            "growth": try_divide(col("revenue") - previous_revenue, previous_revenue),
            "revenue_to_date": F.sum("revenue").over(province_window),
        }
    )


def stratified_sample(
    directory: DataFrame,
    intervals: Mapping[str, int] = SAMPLING_INTERVALS,
    seed: int = 0,
) -> DataFrame:
    """Draw an exact-size random sample from each province and size tier, with sampling weights.

    Shops are selected in order of a seeded hash of their id, so the sample is reproducible and
    stays mostly the same when the directory is revised.
    """
    shops = distinct_shops(directory).withColumn("lot", xxhash64(lit(seed), *SHOP_KEY))
    strata = SkewAwareGroups.measure(shops, ["provinsi", "umkm"])
    interval = coalesce(
        *(when(col("umkm") == tier, step) for tier, step in intervals.items()), lit(1)
    )
    sample_size = ceil(col("total") / interval)
    sampled = strata.running_sum(shops, ["lot", *SHOP_KEY], lit(1)).filter(
        col("running") <= sample_size
    )
    return sampled.select(
        *SHOP_KEY,
        *strata.keys,
        "annual_turnover",
        col("total").alias("stratum_shops"),
        sample_size.alias("sample_shops"),
        (col("total") / sample_size).alias("sample_weight"),
    )
