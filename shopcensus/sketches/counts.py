"""Approximate distinct counts and heavy hitters of the crawl."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    spark_partition_id,
    xxhash64,
)

from shopcensus.columns import LISTING_KEY, SCRAPE_KEY, SHOP_KEY
from shopcensus.functions.dates import scrape_month
from shopcensus.functions.logic import all_not_null

# A HyperLogLog sketch with 2^14 registers uses at most 16 KB and has about 0.8% relative error.
_LOG2_REGISTERS = 14
_SKETCH_COLUMNS = ["listings", "shops"]
_TASKS_PER_MERGE = 1_000


def monthly_summaries(snapshots: DataFrame) -> DataFrame:
    """Count scrapes and build listing and shop HLL sketches per top-level category and month."""
    return (
        snapshots.filter(all_not_null(*SCRAPE_KEY))
        .groupBy("parent_name", scrape_month().alias("yearmonth"))
        .agg(
            count("*").alias("scrapes"),
            hll_sketch_agg(xxhash64(*LISTING_KEY), _LOG2_REGISTERS).alias("listings"),
            hll_sketch_agg("shop_id", _LOG2_REGISTERS).alias("shops"),
        )
    )


def listing_counts(summaries: DataFrame) -> DataFrame:
    """Estimate distinct listings and shops per category and month, with an 'all' months rollup.

    Summaries are mergeable, so those of later deliveries can be appended to the existing ones.
    """
    periods = summaries.withColumn("yearmonth", explode(array("yearmonth", lit("all"))))
    return periods.groupBy("parent_name", "yearmonth").agg(
        F.sum("scrapes").alias("scrapes"),
        *(
            hll_sketch_estimate(hll_union_agg(name)).alias(name)
            for name in _SKETCH_COLUMNS
        ),
    )


def heavy_hitter_shops(snapshots: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return every shop with at least `min_share` of the scrapes, and none with under half that.

    The frequent-items sketch has a count error of at most 3.5 / num_counters of all scrapes,
    regardless of row order. It is sized to keep that error below a quarter of `min_share`, and
    the filter threshold is three quarters of `min_share`.
    """
    top_k = ceil(2 / min_share)
    num_counters = ceil(16 / min_share)
    # Merge in two stages so that no single task has to combine every partition's sketch.
    merged_sketch = (
        snapshots.filter(all_not_null(*SHOP_KEY))
        .withColumn("merger", floor(spark_partition_id() / _TASKS_PER_MERGE))
        .groupBy("merger")
        .agg(
            expr(f"approx_top_k_accumulate(shop_id, {num_counters})").alias("sketch"),
            count("*").alias("scrapes"),
        )
        # Group by a constant so empty input yields no rows; Spark fails to combine zero sketches.
        .groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
            F.sum("scrapes").alias("total_scrapes"),
        )
    )
    top_estimates = expr(f"approx_top_k_estimate(sketch, {top_k})")
    shops = merged_sketch.select(
        inline(top_estimates).alias(*SHOP_KEY, "scrapes"), "total_scrapes"
    )
    return shops.filter(col("scrapes") >= col("total_scrapes") * (0.75 * min_share))
