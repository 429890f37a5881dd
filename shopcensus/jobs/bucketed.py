"""Build the census as catalog tables bucketed by listing.

Most stages group or join on the listing key. Plain Parquet tables do not retain hash partitioning,
but bucketed tables do. The clean sales and the listing catalog are shuffled by listing once, so
downstream stages and ad hoc joins on that key avoid another shuffle.
"""

from uuid import uuid4

from pyspark.sql import DataFrame

from shopcensus.columns import LISTING_KEY
from shopcensus.jobs.build import STAGES
from shopcensus.jobs.publish import check_target_tables, qualified
from shopcensus.operators.groups import SkewAwareGroups
from shopcensus.plans.census import Census
from shopcensus.settings import DEFAULTS, Settings
from shopcensus.sources.inputs import CENSUS_INPUTS, Inputs
from shopcensus.sources.scratch import short_lived

_CATALOG_TABLE = "listing_catalog"
# Tables that, in the worst case, have one row per scrape or title of a listing.
_OF_SALES = {"outlier_filter"}
_OF_TITLES = {_CATALOG_TABLE, "listing_variants", "recycled_listing_flags"}
# Tables with one row per listing, or a few per listing and month.
_LISTING_LEVEL_TABLES = {
    *("item_seasonal_index", "item_seasonal_variance", "item_seasonal_profile"),
    *(
        "item_activity_flags",
        "active_items",
        "active_item_months",
        "shop_revenue_variance",
    ),
    *("item_price_range", "price_anomaly_flags", "clean_item_months"),
}


def build_bucketed(
    inputs: Inputs, database: str, output_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the listing catalog and all stages as new tables in `database`; return the directory.

    Tables keyed by listing get one bucket per session shuffle partition, or one per planned task
    for a large crawl. Each bucket is a single sorted file.
    A bucket is read by a single task, so tables with a skewed listing key are left unbucketed. The
    job fails before writing anything if a target table already exists.
    """
    spark = inputs.spark
    inputs.check(*CENSUS_INPUTS)
    check_target_tables(spark, database, output_dir, (_CATALOG_TABLE, *STAGES))
    version_id, census, bucketed_tables = (
        uuid4().hex[:12],
        Census(inputs, settings),
        set(_LISTING_LEVEL_TABLES),
    )
    num_buckets = census.listings.tasks or int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    if census.listings.crowded is None:
        bucketed_tables |= _OF_SALES
    if SkewAwareGroups.measure(inputs.catalog, LISTING_KEY).crowded is None:
        bucketed_tables |= _OF_TITLES

    def write_table(name: str, df: DataFrame) -> DataFrame:
        writer = df.write
        if name in bucketed_tables:
            # Spark skips this shuffle if the data is already partitioned to match the buckets.
            writer = df.repartition(num_buckets, *LISTING_KEY).write
            writer = writer.bucketBy(num_buckets, *LISTING_KEY).sortBy(*LISTING_KEY)
        path = f"{output_dir}/edition-{version_id}/{name}"
        writer.saveAsTable(qualified(database, name), "parquet", path=path)
        return spark.table(qualified(database, name))

    with short_lived(spark):
        census.inputs = Inputs(
            spark,
            listing_snapshots=inputs.snapshots,
            listing_catalog=write_table(_CATALOG_TABLE, inputs.catalog),
            shop_profiles=inputs.profiles,
        )
        for stage in STAGES:
            census.use_stored(stage, write_table(stage, getattr(census, stage)))
    return census.shop_directory
