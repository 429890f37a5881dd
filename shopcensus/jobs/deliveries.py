"""Incremental updates of the snapshot, monthly sales and directory tables from a delivery.

Each job updates its table with a single idempotent upsert that depends only on the delivery, so an
interrupted job can safely be rerun.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, equal_null, isnull, lit

from shopcensus.columns import (
    ITEM_KEY,
    LISTING_MONTH_KEY,
    MONTHLY_ROW_KEY,
    SCRAPE_KEY,
    SHOP_KEY,
)
from shopcensus.functions.dates import scrape_month
from shopcensus.functions.logic import first_matching_label, all_not_null
from shopcensus.operators import rollup, sales
from shopcensus.operators.groups import SkewAwareGroups
from shopcensus.operators.joins import (
    lookup_join,
    outer_join_all,
    union_all,
    with_keys_of,
)
from shopcensus.operators.membership import semi_join, anti_join, split_by_keys
from shopcensus.settings import DEFAULTS, Settings
from shopcensus.sources.pruning import month_pruning_filter
from shopcensus.sources.scratch import materialize
from shopcensus.sources.tables import Table, append_if_absent

# Relative turnover changes within this tolerance are floating-point noise from summation order.
_TURNOVER_TOLERANCE = 1e-9


def snapshot_table(spark: SparkSession, store: str) -> Table:
    """Return the snapshot table, partitioned by month and item id. Upserts replace whole scrapes."""
    return Table(
        spark,
        f"{store}/listing_snapshots",
        SCRAPE_KEY,
        scrape_month(),
        bucket_by=ITEM_KEY,
    )


def catalog_table(spark: SparkSession, store: str) -> Table:
    """Return the table of scraped titles and categories, stored and updated like the snapshots."""
    return Table(
        spark,
        f"{store}/listing_catalog",
        SCRAPE_KEY,
        scrape_month(),
        bucket_by=ITEM_KEY,
    )


def sales_table(spark: SparkSession, store: str) -> Table:
    """Return the monthly sales table, keyed by item id as a scrape can revise any row of its item."""
    return Table(spark, f"{store}/monthly_sales", ITEM_KEY, bucket_by=ITEM_KEY)


def directory_table(spark: SparkSession, store: str) -> Table:
    """Return the published shop directory table."""
    return Table(spark, f"{store}/shop_directory", SHOP_KEY, bucket_by=SHOP_KEY)


def _clean_delivery(delivery: DataFrame) -> DataFrame:
    return delivery.filter(all_not_null(*SCRAPE_KEY)).distinct()


def with_delivery(snapshots: DataFrame, delivery: DataFrame) -> DataFrame:
    """Return the snapshots merged with the delivery, without modifying any table."""
    valid_rows = materialize(_clean_delivery(delivery), "accepted")
    return anti_join(snapshots, valid_rows, SCRAPE_KEY).unionByName(valid_rows)


def upsert_delivery(
    table: Table, delivery: DataFrame, quarantine_path: str
) -> DataFrame:
    """Upsert the delivered scrapes and quarantine rows with a null listing key or timestamp.

    Only the affected partitions are rewritten. Returns the accepted rows.
    """
    append_if_absent(
        delivery.filter(~all_not_null(*SCRAPE_KEY)),
        quarantine_path,
        key=delivery.columns,
    )
    return table.upsert(_clean_delivery(delivery))


def merge_delivery(
    table: Table, delivery: DataFrame, quarantine_path: str
) -> DataFrame:
    """Upsert a delivery and return the updated table with an `origin` column.

    `origin` is 'stored', 'replaced' or 'inserted'. Only the delivered rows are joined to derive it.
    """
    affected_partitions = table.partitions_of(
        delivery.filter(all_not_null(*SCRAPE_KEY))
    )
    old_rows = table.read(affected_partitions)
    delivered_keys = upsert_delivery(table, delivery, quarantine_path).select(
        *SCRAPE_KEY
    )
    new_rows = table.read(affected_partitions)
    unaffected_rows = table.read(without=affected_partitions)
    replaced_keys = semi_join(old_rows, delivered_keys, SCRAPE_KEY).select(
        *SCRAPE_KEY, lit(True).alias("replaced")
    )
    origins = outer_join_all(SCRAPE_KEY, delivered_keys, replaced_keys).select(
        *SCRAPE_KEY,
        first_matching_label({"replaced": col("replaced")}, "inserted").alias("origin"),
    )
    delivered_rows, other_rows = split_by_keys(new_rows, delivered_keys, SCRAPE_KEY)
    merged = union_all(
        [lookup_join(delivered_rows, origins, SCRAPE_KEY), other_rows, unaffected_rows]
    )
    return merged.fillna({"origin": "stored"})


def upsert_sales_estimates(
    table: Table,
    monthly_rollup: DataFrame,
    affected_keys: DataFrame,
    settings: Settings = DEFAULTS,
) -> tuple[DataFrame, DataFrame]:
    """Upsert new estimates for the item ids in `affected_keys` and return the old and new rows.

    `monthly_rollup` is the new rollup of the listing-months in `affected_keys`. The other months of
    each series are read from the stored estimates, so their scrapes are not needed.
    """
    if table.exists():
        old_sales = materialize(table.matching(affected_keys), "old_sales")
    else:
        old_sales = sales.monthly_sales(
            monthly_rollup.limit(0), SkewAwareGroups(ITEM_KEY), settings
        )
    other_months = anti_join(
        old_sales.select(monthly_rollup.columns), affected_keys, LISTING_MONTH_KEY
    )
    series = monthly_rollup.unionByName(other_months)
    item_groups = SkewAwareGroups.measure(
        old_sales.select(*ITEM_KEY).union(affected_keys.select(*ITEM_KEY)), ITEM_KEY
    )
    estimates = sales.monthly_sales(item_groups.gather(series), item_groups, settings)
    return old_sales, table.upsert(estimates, remove=affected_keys)


def refresh_monthly_sales(
    table: Table,
    snapshots: DataFrame,
    delivery: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Recompute and upsert sales for the delivered item ids, and return the changed estimates.

    `snapshots` only needs to contain the delivered listings' scrapes in the delivered months. It
    may be read before or after the delivery is merged.
    """
    delivered_rows = delivery.filter(all_not_null(*SCRAPE_KEY)).withColumn(
        "yearmonth", scrape_month()
    )
    pruned_snapshots = snapshots.withColumn("yearmonth", scrape_month()).filter(
        month_pruning_filter(delivered_rows)
    )
    scrapes = with_delivery(
        semi_join(pruned_snapshots, delivered_rows, LISTING_MONTH_KEY), delivered_rows
    )
    scrape_stats = materialize(rollup.scrape_tallies(scrapes), "tallies")
    monthly_rollup = rollup.roll_up(
        scrape_stats, SkewAwareGroups.measure(scrape_stats, ITEM_KEY)
    )
    return diff_sales(
        *upsert_sales_estimates(table, monthly_rollup, delivered_rows, settings)
    )


def diff_sales(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the monthly estimates that differ, labeled 'insert', 'delete' or 'update'."""

    def prefix_metrics(df: DataFrame, prefix: str) -> DataFrame:
        return df.select(
            *MONTHLY_ROW_KEY,
            lit(True).alias(f"in_{prefix}"),
            col("m_sold_adj").alias(f"{prefix}_units"),
            col("omset").alias(f"{prefix}_omset"),
        )

    is_unchanged = equal_null("old_units", "new_units") & equal_null(
        "old_omset", "new_omset"
    )
    cases = {
        "insert": isnull("in_old"),
        "delete": isnull("in_new"),
        "update": ~is_unchanged,
    }
    joined = outer_join_all(
        MONTHLY_ROW_KEY, prefix_metrics(old_df, "old"), prefix_metrics(new_df, "new")
    )
    metric_cols = ["old_units", "new_units", "old_omset", "new_omset"]
    changes = joined.select(
        *MONTHLY_ROW_KEY, first_matching_label(cases).alias("change"), *metric_cols
    )
    return changes.filter(all_not_null("change"))


def sync_directory(table: Table, directory: DataFrame) -> None:
    """Sync the published table with `directory`, replacing only the shops that differ."""
    old_rows = table.read().withColumn("copies", lit(-1))
    signed_rows = old_rows.unionByName(directory.withColumn("copies", lit(1)))
    count_deltas = signed_rows.groupBy(*directory.columns).agg(
        F.sum("copies").alias("gain")
    )
    changed_keys = materialize(
        count_deltas.filter("gain != 0").select(*SHOP_KEY), "changed_shops"
    )
    table.upsert(with_keys_of(directory, changed_keys, SHOP_KEY), remove=changed_keys)


def refresh_directory(table: Table, directory: DataFrame) -> DataFrame:
    """Publish a new `directory` and return the per-shop change report.

    The directory must be fully recomputed, because late-arriving scrapes shift the per-category
    outlier fences and can therefore affect any shop.
    """
    old_directory = table.read()
    sync_directory(table, materialize(directory, "new_directory"))
    return diff_directories(old_directory, table.read())


def diff_directories(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Label each shop in either directory 'entered', 'left', 'tier_changed', 'revised' or 'same'."""
    metric_cols = {
        "num_item": "num_item",
        "turnover": "annual_turnover",
        "umkm": "umkm",
    }

    def prefix_metrics(df: DataFrame, prefix: str) -> DataFrame:
        prefixed_cols = (
            col(column).alias(f"{prefix}_{metric}")
            for metric, column in metric_cols.items()
        )
        return df.select(*SHOP_KEY, *prefixed_cols)

    turnover_delta = F.abs(col("new_turnover") - col("old_turnover"))
    cases = {
        "entered": isnull("old_umkm"),
        "left": isnull("new_umkm"),
        "tier_changed": col("old_umkm") != col("new_umkm"),
        "revised": (col("old_num_item") != col("new_num_item"))
        | (turnover_delta > F.abs("old_turnover") * _TURNOVER_TOLERANCE),
    }
    return outer_join_all(
        SHOP_KEY, prefix_metrics(old_df, "old"), prefix_metrics(new_df, "new")
    ).select(
        *SHOP_KEY,
        first_matching_label(cases, otherwise="same").alias("change"),
        *(f"{prefix}_{metric}" for metric in metric_cols for prefix in ("old", "new")),
    )
