"""Approximate overlap of crawled listings between months, using one Theta sketch per month.

A Theta sketch keeps the smallest hashes of a set. All sketches sample the same listings, so unlike
HyperLogLog sketches they support intersection and difference.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    collect_list,
    explode,
    floor,
    spark_partition_id,
    theta_difference,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
)

from shopcensus.columns import LISTING_KEY, SCRAPE_KEY
from shopcensus.functions.dates import scrape_month
from shopcensus.functions.logic import all_not_null

# 2^16 hashes use 512 KB. A fraction s of two sets' union has an error of ~sqrt(s) / 256 of the union.
LOG2_NOMINAL_ENTRIES = 16
_TASKS_PER_MERGE = 1_000


def merge_sketches(
    sketches: DataFrame, log_hashes: int = LOG2_NOMINAL_ENTRIES
) -> DataFrame:
    """Merge `listings` sketches into one per month, so deliveries can be added incrementally."""
    return sketches.groupBy("yearmonth").agg(
        theta_union_agg("listings", log_hashes).alias("listings")
    )


def listing_sketches(
    snapshots: DataFrame, log_hashes: int = LOG2_NOMINAL_ENTRIES
) -> DataFrame:
    """Build a `listings` sketch per month with at most 2^`log_hashes` hashes."""
    # Merge in two stages so that a month's final task does not combine every partition's sketch.
    partial_sketches = (
        snapshots.filter(all_not_null(*SCRAPE_KEY))
        .withColumn("merger", floor(spark_partition_id() / _TASKS_PER_MERGE))
        .groupBy(scrape_month().alias("yearmonth"), "merger")
        .agg(theta_sketch_agg(xxhash64(*LISTING_KEY), log_hashes).alias("listings"))
    )
    return merge_sketches(partial_sketches, log_hashes)


def month_overlaps(sketches: DataFrame) -> DataFrame:
    """Estimate the listings `kept`, `lost` and `gained` by the later month of each month pair.

    `sketches` must have one row per month. Counts are exact if no month exceeds sketch capacity.
    """
    months = sketches.agg(collect_list("yearmonth").alias("months"))
    month_pairs = (
        months.withColumn("from_month", explode("months"))
        .withColumn("to_month", explode("months"))
        .filter("from_month < to_month")
        .join(
            sketches.selectExpr("yearmonth from_month", "listings earlier"),
            "from_month",
        )
        .join(sketches.selectExpr("yearmonth to_month", "listings later"), "to_month")
    )
    set_operations = {
        "kept": theta_intersection("earlier", "later"),
        "lost": theta_difference("earlier", "later"),
        "gained": theta_difference("later", "earlier"),
    }
    estimates = (
        theta_sketch_estimate(sketch).alias(name)
        for name, sketch in set_operations.items()
    )
    return month_pairs.select("from_month", "to_month", *estimates)
