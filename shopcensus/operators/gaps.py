"""Impute a month that the scraper missed from the following month's estimate."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    concat,
    inline,
    isnull,
    lit,
    row_number,
    struct,
    try_divide,
    when,
)

from shopcensus.columns import (
    CATEGORY_COLS,
    LISTING_KEY,
    LISTING_MONTH_KEY,
    MONTHLY_ROW_KEY,
)
from shopcensus.functions.logic import all_not_null
from shopcensus.operators.groups import SkewAwareGroups
from shopcensus.operators.joins import lookup_join, repartition_for_compute
from shopcensus.operators.ledger import UNAUDITED_FILTER, RowFilter
from shopcensus.operators.sales import SERIES_ORDER
from shopcensus.settings import DEFAULTS, Settings, shift_month

_BACKFILL_COLUMNS = [*CATEGORY_COLS, "price"]
_SPLIT_INPUT_COLUMNS = ["m_sold_adj", "day_1st", "days_m_sold"]
_VALUE_COLUMNS = [*_BACKFILL_COLUMNS, "m_sold", *_SPLIT_INPUT_COLUMNS]


def units_before_month(
    days: Column, days_in_end_month: Column, units: Column
) -> Column:
    """Return the rounded share of an interval's units that falls before its end month."""
    return F.round(try_divide(days - days_in_end_month, days) * units)


def _with_spine_counts(
    sales: DataFrame, item_groups: SkewAwareGroups, gap_month: str
) -> DataFrame:
    """Add each estimate's spine row count (`_copies`) and gap placeholder flag (`_adds_gap`)."""
    is_gap_month = col("yearmonth").eqNullSafe(gap_month)
    month_window = Window.partitionBy("item_id", "shop_id").orderBy("yearmonth")
    listing_window = month_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    has_gap_month = F.max(is_gap_month & all_not_null(*LISTING_MONTH_KEY)).over(
        listing_window
    )
    adds_gap = (row_number().over(month_window) == 1) & ~has_gap_month

    def count_unskewed(df: DataFrame) -> DataFrame:
        copies = F.count("*").over(month_window.rangeBetween(0, 0)) + is_gap_month.cast(
            "int"
        )
        return item_groups.deal(df).withColumns(
            {"_copies": copies, "_adds_gap": adds_gap}
        )

    def count_skewed(df: DataFrame) -> DataFrame:
        category = struct(*CATEGORY_COLS)
        month_counts = df.groupBy(*LISTING_MONTH_KEY).agg(
            (F.count("*") + is_gap_month.cast("int")).alias("_copies"),
            F.min(category).alias("_first"),
        )
        counted = lookup_join(
            df, month_counts.withColumn("_adds_gap", adds_gap), LISTING_MONTH_KEY
        )
        is_first = col("_adds_gap") & (category == col("_first"))
        return repartition_for_compute(
            counted.withColumn("_adds_gap", is_first).drop("_first"), *MONTHLY_ROW_KEY
        )

    return item_groups.split(sales, count_unskewed, count_skewed)


def _explode_spine_rows(
    sales: DataFrame, item_groups: SkewAwareGroups, gap_month: str
) -> DataFrame:
    """Build the rows of `gap_spine`, but keep the item id on detached estimates.

    Each input row generates its own spine rows, so unskewed items keep their partitioning and
    the rows of a skewed item are distributed across all tasks before they are exploded.
    """
    counted = _with_spine_counts(sales, item_groups, gap_month)
    has_key = all_not_null(*LISTING_MONTH_KEY)

    def repeat_entry(
        count: Column, shop: Column, month: Column, filled: bool
    ) -> Column:
        entry = struct(
            shop.alias("shop_id"), month.alias("yearmonth"), lit(filled).alias("filled")
        )
        return array_repeat(entry, count.cast("int"))

    shop, month = col("shop_id"), col("yearmonth")
    copies = when(has_key, col("_copies")).otherwise(1)
    estimates = repeat_entry(
        copies, when(has_key, shop), when(has_key, month), filled=True
    )
    unmatched = repeat_entry(~has_key, shop, month, filled=False)
    placeholder = repeat_entry(col("_adds_gap"), shop, lit(gap_month), filled=False)
    entries = concat(estimates, unmatched, placeholder)
    return counted.select("item_id", *_VALUE_COLUMNS, inline(entries)).select(
        *LISTING_MONTH_KEY,
        *(when(col("filled"), col(name)).alias(name) for name in _VALUE_COLUMNS),
        (col("filled") & isnull("yearmonth")).alias("_detached"),
    )


def _null_detached_item_ids(spine: DataFrame) -> DataFrame:
    item_id = when(~col("_detached"), col("item_id"))
    return spine.withColumn("item_id", item_id).drop("_detached")


def gap_spine(
    sales: DataFrame, item_groups: SkewAwareGroups, gap_month: str
) -> DataFrame:
    """Return the observed months of every listing, with a placeholder for the gap month.

    The spine has one entry per input row plus one per listing for the gap month, and each entry
    matches all estimates for its listing and month. A month with k categories therefore repeats
    each estimate k times, or k + 1 times if it is the gap month. An entry with a null key matches
    nothing, and its estimate is detached: it is kept with a null shop, item and month.
    """
    return _null_detached_item_ids(_explode_spine_rows(sales, item_groups, gap_month))


def spine_with_next_row(
    sales: DataFrame, item_groups: SkewAwareGroups, gap_month: str
) -> DataFrame:
    """Return the spine with the next row per item id as `following`, used to impute the gap."""
    lead_columns = ["yearmonth", *_BACKFILL_COLUMNS, *_SPLIT_INPUT_COLUMNS]
    spine = _explode_spine_rows(sales, item_groups, gap_month)
    return _null_detached_item_ids(
        item_groups.neighbours(spine, SERIES_ORDER, of=lead_columns)
    )


def backfill(spine: DataFrame, gap_month: str) -> DataFrame:
    """Backfill the category and price of each gap month row from the following row."""
    is_gap_month = col("yearmonth") == gap_month
    return spine.withColumns(
        {
            name: when(is_gap_month, col(f"following.{name}")).otherwise(col(name))
            for name in _BACKFILL_COLUMNS
        }
    )


def split_units(spine: DataFrame, gap_month: str) -> DataFrame:
    """Add `m_sold_adj_final`, prorating the next month's units by days between it and the gap."""
    next_month = shift_month(gap_month, 1)
    month = col("yearmonth")
    units = col("m_sold_adj")
    next_row = col("following")
    final_units = (
        when(month == next_month, F.round(try_divide("day_1st", "days_m_sold") * units))
        .when(
            (month == gap_month) & (next_row.yearmonth == next_month),
            units_before_month(
                next_row.days_m_sold, next_row.day_1st, next_row.m_sold_adj
            ),
        )
        .otherwise(units)
    )
    return spine.withColumn("m_sold_adj_final", final_units)


def impute_gap_month(
    sales: DataFrame,
    item_groups: SkewAwareGroups,
    settings: Settings = DEFAULTS,
    row_filter: RowFilter = UNAUDITED_FILTER,
) -> DataFrame:
    """Impute the gap month in monthly sales, if one is configured, and drop rows with null units."""
    gap_month = settings.gap_month
    if gap_month is None:
        imputed = sales.withColumn("m_sold_adj_final", col("m_sold_adj"))
    else:
        imputed = backfill(
            split_units(spine_with_next_row(sales, item_groups, gap_month), gap_month),
            gap_month,
        )
    return row_filter.keep(
        imputed, {"no_estimate": all_not_null("m_sold_adj_final")}
    ).select(
        *LISTING_KEY,
        *CATEGORY_COLS,
        "yearmonth",
        "price",
        "m_sold",
        "m_sold_adj",
        "m_sold_adj_final",
        (col("m_sold_adj_final") * col("price")).alias("omset"),
    )
