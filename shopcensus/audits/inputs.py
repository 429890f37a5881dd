"""Data quality checks for missing values, duplicates and unmatched keys in the scraped tables."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    inline,
    isnull,
    lead,
    lit,
    posexplode,
    struct,
    transform,
    trim,
    trunc,
    try_divide,
    when,
    zeroifnull,
)

from shopcensus.columns import LISTING_KEY, SCRAPE_KEY, SHOP_KEY
from shopcensus.functions import dates
from shopcensus.functions.logic import all_not_null
from shopcensus.operators.joins import outer_join_all, union_all
from shopcensus.operators.months import fill_months


def _profile_columns(table_name: str, df: DataFrame) -> DataFrame:
    def count_rows_where(condition: Column) -> Column:
        return zeroifnull(F.sum(when(condition, col("_copies"))))

    row_count = count_rows_where(lit(True))
    column_profiles = [
        struct(
            lit(table_name).alias("table_name"),
            lit(column).alias("column_name"),
            row_count.alias("row_count"),
            count_rows_where(isnull(column)).alias("null_count"),
            count_rows_where(
                trim(column) == "" if dtype == "string" else lit(False)
            ).alias("blank_count"),
            count_distinct(column).alias("distinct_count"),
            (row_count - count("*")).alias("repeated_rows"),
        )
        for column, dtype in df.dtypes
    ]
    distinct_rows = df.groupBy(*df.columns).agg(count("*").alias("_copies"))
    return distinct_rows.agg(array(*column_profiles).alias("profiles")).select(
        inline("profiles")
    )


def build_quality_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count nulls, blanks and exact distinct values per column, and duplicate rows per table."""
    return union_all(_profile_columns(name, df) for name, df in tables.items())


def compute_key_coverage(
    snapshots: DataFrame, catalog: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Count each shop's listings by source (snapshots, catalog or both) and its profile rows.

    The directory drops listings found in only one source, and repeats a shop for each profile.
    """
    listings = outer_join_all(
        LISTING_KEY,
        snapshots.select(*LISTING_KEY, lit(True).alias("scraped")),
        catalog.select(*LISTING_KEY, lit(True).alias("catalogued")),
    )
    profile_counts = profiles.groupBy(*profiles.columns).agg(count("*").alias("copies"))
    in_snapshots = all_not_null("item_id", "scraped")
    in_catalog = all_not_null("item_id", "catalogued")
    return (
        union_all([listings, profile_counts.select(*SHOP_KEY, "copies")])
        .filter(all_not_null(*SHOP_KEY))
        .groupBy(*SHOP_KEY)
        .agg(
            count_if(in_snapshots & in_catalog).alias("items_in_both"),
            count_if(in_snapshots & ~in_catalog).alias("items_only_snapshots"),
            count_if(in_catalog & ~in_snapshots).alias("items_only_catalog"),
            zeroifnull(F.sum("copies")).alias("profile_rows"),
            count("copies").alias("distinct_profiles"),
        )
    )


def compute_month_coverage(
    snapshots: DataFrame, min_coverage: float = 0.5
) -> DataFrame:
    """Compute the ratio of scraped to expected listings per month.

    A listing is expected in every month from its first scrape to its last. A month below
    `min_coverage` is flagged as a gap, and is a candidate for `Settings.gap_month`.
    """
    month = col("month")
    observed_months = (
        snapshots.filter(all_not_null(*SCRAPE_KEY))
        .groupBy(
            *LISTING_KEY,
            trunc(dates.utc_date("scraper_timestamp"), "month").alias("month")
        )
        .agg(count("*").alias("scrapes"))
    )
    # Forward-fill each observed month up to the month before the listing's next observation.
    next_observed_month = lead(month).over(
        Window.partitionBy(*LISTING_KEY).orderBy(month)
    )
    expected_months = observed_months.withColumn(
        "until", coalesce(date_sub(next_observed_month, 1), month)
    ).select(
        "scrapes",
        posexplode(dates.month_start_sequence(month, col("until"))).alias(
            "ahead", "month"
        ),
    )
    is_observed = col("ahead") == 0
    monthly_counts = expected_months.groupBy(
        dates.month_key(month).alias("yearmonth")
    ).agg(
        F.sum(when(is_observed, col("scrapes"))).alias("scrapes"),
        count_if(is_observed).alias("listings_seen"),
        count("*").alias("listings_expected"),
    )
    month_range = dates.month_start_sequence(
        *(dates.month_start_date(agg_fn("yearmonth")) for agg_fn in (F.min, F.max))
    )
    coverage = try_divide("listings_seen", "listings_expected")
    return fill_months(
        monthly_counts, [], transform(month_range, dates.month_key)
    ).withColumns(
        {"coverage": coverage, "is_gap": coverage.isNull() | (coverage < min_coverage)}
    )
