"""Classify listings and shops as active or inactive.

The activity check requires stable sales over a minimum number of months. The identity check
requires that a listing was not reused for other products. Scores are -1 for a pass and 1 for a
failure, and flags ending in `_not_app` or `_not_inc` are true on failure.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_set,
    count,
    count_distinct,
    dense_rank,
    lit,
    size,
    when,
)

from shopcensus.columns import CATEGORY_COLS, LISTING_KEY, SCRAPE_KEY, SHOP_KEY
from shopcensus.functions.dates import scrape_month
from shopcensus.functions.logic import all_of, all_not_null
from shopcensus.operators.groups import SkewAwareGroups
from shopcensus.operators.joins import lookup_join
from shopcensus.operators.ledger import UNAUDITED_FILTER, RowFilter
from shopcensus.operators.seasonality import item_statistics, period_sales
from shopcensus.settings import DEFAULTS, Settings

IDENTITY_COLUMNS = [*CATEGORY_COLS, "name"]


def _failure_score(failed: Column) -> Column:
    return when(failed, 1).otherwise(-1).cast("long")


def item_activity_flags(
    index_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flag and score listings that are seasonal or were observed in too few months.

    If the seasonal index `index_df` already has a `variance` column, it is not recomputed.
    """
    stats_cols = [*LISTING_KEY, "variance", "c_yearmonth", "average_in_ayear"]
    has_variance = "variance" in index_df.columns
    listings = (
        index_df.select(stats_cols).distinct()
        if has_variance
        else item_statistics(index_df)
    )
    is_seasonal = col("variance") > settings.max_seasonal_variance
    has_too_few_months = col("c_yearmonth") < settings.min_months
    return listings.select(
        *stats_cols,
        is_seasonal.alias("is_seasonal_item"),
        has_too_few_months.alias("is_count_yearmonth_not_app"),
        _failure_score(is_seasonal).alias("score_seasonal_item"),
        _failure_score(has_too_few_months).alias("score_yearmonth"),
        _failure_score(is_seasonal | has_too_few_months).alias(
            "is_parameter_1_2_not_app"
        ),
    )


def shop_activity_score(activity_flags: DataFrame) -> DataFrame:
    """Sum the activity scores per shop. A shop passes if at least one of its listings does."""
    score = col("is_parameter_1_2_not_app")
    passing_score_sum = F.sum(when(score < 0, score))
    return activity_flags.groupBy(*SHOP_KEY).agg(
        F.sum(score).alias("s_p_1_pre"),
        count("*").alias("c_item"),
        passing_score_sum.alias("sum_p_1"),
        passing_score_sum.isNull().alias("is_p1_p2_not_inc"),
    )


def with_category_counts(df: DataFrame) -> DataFrame:
    """Add `c_<level>`, the number of distinct names per listing at each category level."""
    listing_window = Window.partitionBy(*LISTING_KEY)
    names = {level: collect_set(level).over(listing_window) for level in CATEGORY_COLS}
    return df.withColumns(
        {f"c_{level}": size(names[level]).cast("long") for level in names}
    )


def _with_title_count(df: DataFrame) -> DataFrame:
    """Add `c_name`, the distinct title count. Titles are unbounded, so avoid `collect_set`."""
    listing_window = Window.partitionBy(*LISTING_KEY)
    rank = dense_rank().over(listing_window.orderBy(asc_nulls_last("name")))
    ranked = df.withColumn(
        "c_name", when(all_not_null("name"), rank).otherwise(0).cast("long")
    )
    return ranked.withColumn("c_name", F.max("c_name").over(listing_window))


def _with_duplicate_counts(df: DataFrame) -> DataFrame:
    """The distinct rows, with the `count` of each. Spark only counts if that is used."""
    return df.groupBy(*df.columns).count()


def _filter_matched(
    joined_df: DataFrame, rule_name: str, screen: RowFilter
) -> DataFrame:
    """Keep the counted rows marked `found` by a left join, which Spark rewrites as an inner join."""
    return screen.keep(
        joined_df, {rule_name: all_not_null("found")}, weight="count"
    ).drop("found", "count")


def listing_variants(
    catalog: DataFrame,
    clean_sales: DataFrame,
    settings: Settings = DEFAULTS,
    screen: RowFilter = UNAUDITED_FILTER,
) -> DataFrame:
    """Return the distinct title and category combinations of each listing with clean sales.

    `c_<column>` is the listing's number of distinct values in that column.
    """
    rules = {"null_key": all_not_null(*SCRAPE_KEY)}
    if settings.catalog_excluded_months:
        rules["excluded_month"] = ~scrape_month().isin(
            *settings.catalog_excluded_months
        )
    entries = screen.keep(catalog, rules).select(*LISTING_KEY, *IDENTITY_COLUMNS)
    sales_keys = (
        clean_sales.select(*LISTING_KEY).distinct().withColumn("found", lit(True))
    )

    def build_variants_single_task(df: DataFrame) -> DataFrame:
        variants = _with_duplicate_counts(df).join(sales_keys, LISTING_KEY, "left")
        return _with_title_count(
            with_category_counts(_filter_matched(variants, "no_sales", screen))
        )

    def build_variants_distributed(df: DataFrame) -> DataFrame:
        counts = df.groupBy(*LISTING_KEY).agg(
            *(
                count_distinct(column).alias(f"c_{column}")
                for column in IDENTITY_COLUMNS
            )
        )
        variants = lookup_join(
            _with_duplicate_counts(df),
            counts.join(sales_keys, LISTING_KEY),
            LISTING_KEY,
        )
        return _filter_matched(variants, "no_sales", screen)

    listing_groups = SkewAwareGroups.measure(
        UNAUDITED_FILTER.keep(catalog, rules), LISTING_KEY
    )
    return listing_groups.split(
        entries, build_variants_single_task, build_variants_distributed
    )


def recycling_thresholds(settings: Settings) -> dict[str, int]:
    """Return the minimum distinct count per identity column for a listing to count as recycled."""
    return dict(
        zip(IDENTITY_COLUMNS, [*settings.recycled_categories, settings.recycled_titles])
    )


def recycled_listing_flags(
    variants: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flag the variants of listings that were reused for other products."""
    thresholds = recycling_thresholds(settings)
    is_recycled = all_of(
        col(f"c_{column}") >= threshold for column, threshold in thresholds.items()
    )
    return variants.withColumns(
        {
            "is_items_not_unique": is_recycled,
            "score_item_ganti2": _failure_score(is_recycled),
        }
    )


def listing_votes(recycled_flags: DataFrame) -> DataFrame:
    """Aggregate variant flags and scores to one row per listing, which is all later steps need."""
    total_score = F.sum("score_item_ganti2").alias("score_item_ganti2")
    return recycled_flags.groupBy(*LISTING_KEY, "is_items_not_unique").agg(total_score)


def shop_identity_score(recycled_flags: DataFrame) -> DataFrame:
    """Sum the variants' identity scores per shop. A total of zero or more fails."""
    total_score = F.sum("score_item_ganti2")
    return recycled_flags.groupBy(*SHOP_KEY).agg(
        total_score.alias("pre_score_parameter_3_shop"),
        (total_score >= 0).alias("is_parameter_3_not_inc"),
    )


def active_shops(activity_score: DataFrame, identity_score: DataFrame) -> DataFrame:
    """Inner join the activity and identity scores and flag the shops that pass both checks."""
    failed = col("is_p1_p2_not_inc") | col("is_parameter_3_not_inc")
    return activity_score.join(identity_score, SHOP_KEY).withColumn(
        "is_active_shop", ~failed
    )


def active_items(
    shops: DataFrame, activity_flags: DataFrame, recycled_flags: DataFrame
) -> DataFrame:
    """Return the listings of active shops that pass both the activity and identity checks.

    An active shop with no such listing gets one row with a null item id. A left outer join from
    the shops is equivalent, but Spark could not split a skewed shop's listings on its right side.
    """
    active_shop_keys = shops.filter("is_active_shop").select(*SHOP_KEY)
    stable_listings = activity_flags.filter(col("is_parameter_1_2_not_app") < 0).select(
        *LISTING_KEY
    )
    unrecycled_listings = (
        recycled_flags.filter(~col("is_items_not_unique"))
        .select(*LISTING_KEY)
        .distinct()
    )
    valid_listings = stable_listings.join(unrecycled_listings, LISTING_KEY, "left_semi")
    empty_shops = active_shop_keys.join(
        valid_listings.select(*SHOP_KEY).distinct(), SHOP_KEY, "left_anti"
    )
    return lookup_join(
        valid_listings, active_shop_keys, SHOP_KEY, "left_semi"
    ).unionByName(empty_shops, allowMissingColumns=True)


def active_item_months(
    clean_sales: DataFrame,
    items: DataFrame,
    listing_groups: SkewAwareGroups,
    settings: Settings = DEFAULTS,
    screen: RowFilter = UNAUDITED_FILTER,
) -> DataFrame:
    """Return the deduplicated monthly facts of active listings in the reporting period.

    Non-skewed listings are shuffled once, and the downstream price filters reuse that partitioning.
    Skewed listings are deduplicated map-side first, before any shuffle by listing.
    """
    facts = period_sales(clean_sales, settings, screen).select(
        *LISTING_KEY, *CATEGORY_COLS, "yearmonth", "price", "m_sold_adj_final", "omset"
    )
    active_keys = items.withColumn("found", lit(True))
    joined_df = listing_groups.split(
        facts,
        lambda df: _with_duplicate_counts(listing_groups.deal(df)).join(
            active_keys, LISTING_KEY, "left"
        ),
        lambda df: lookup_join(_with_duplicate_counts(df), active_keys, LISTING_KEY),
    )
    return _filter_matched(joined_df, "inactive", screen)
