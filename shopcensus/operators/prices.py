"""Filter out listings whose price or category varies too much for a single product.

Each window partition holds the distinct monthly facts of one listing, which is only one or two
rows per month and category.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, percentile

from shopcensus.columns import CATEGORY_COLS, LISTING_KEY
from shopcensus.functions.dates import month_label
from shopcensus.functions.exact import range_percent
from shopcensus.functions.logic import all_of
from shopcensus.operators.ledger import UNAUDITED_FILTER, RowFilter
from shopcensus.operators.screening import with_category_counts
from shopcensus.settings import DEFAULTS, Settings


def with_price_spread(facts: DataFrame) -> DataFrame:
    """Add the minimum, maximum, quartiles and percentage range of each listing's prices."""
    listing_window = Window.partitionBy(*LISTING_KEY)
    price_stats = facts.withColumns(
        {
            "max_price": F.max("price").over(listing_window),
            "min_price": F.min("price").over(listing_window),
            "_quartiles": percentile("price", [0.25, 0.5, 0.75]).over(listing_window),
        }
    )
    quartiles = {
        f"q_{quartile}": get("_quartiles", quartile - 1) for quartile in (3, 2, 1)
    }
    range_pct = range_percent(col("min_price"), col("max_price"))
    return price_stats.withColumns({**quartiles, "perc_range": range_pct}).drop(
        "_quartiles"
    )


def item_price_range(
    facts: DataFrame,
    settings: Settings = DEFAULTS,
    row_filter: RowFilter = UNAUDITED_FILTER,
) -> DataFrame:
    """Add the price spread and drop listings whose price range is too wide or null."""
    rules = {"price_range": col("perc_range") <= settings.price_range_drop}
    return row_filter.keep(with_price_spread(facts), rules)


def drop_category_drift(
    facts: DataFrame,
    settings: Settings = DEFAULTS,
    row_filter: RowFilter = UNAUDITED_FILTER,
) -> DataFrame:
    """Add category counts and drop listings that have too many categories."""
    limits = zip(CATEGORY_COLS, settings.max_categories)
    is_within_limits = all_of(col(f"c_{level}") <= limit for level, limit in limits)
    return row_filter.keep(
        with_category_counts(facts), {"category_drift": is_within_limits}
    )


def price_anomaly_flags(
    price_ranges: DataFrame,
    settings: Settings = DEFAULTS,
    row_filter: RowFilter = UNAUDITED_FILTER,
) -> DataFrame:
    """Drop listings with category drift and flag those with an anomalous price range."""
    is_anomalous = col("perc_range") >= settings.price_range_flag
    return drop_category_drift(price_ranges, settings, row_filter).withColumn(
        "is_price_anom", is_anomalous
    )


def clean_item_months(
    flagged: DataFrame,
    settings: Settings = DEFAULTS,
    row_filter: RowFilter = UNAUDITED_FILTER,
) -> DataFrame:
    """Drop price anomalies, leaving the facts that count towards turnover, and add a month label."""
    valid_df = row_filter.keep(flagged, {"price_anomaly": ~col("is_price_anom")}).drop(
        "is_price_anom"
    )
    return valid_df.withColumn("year_month", month_label(settings))


def filter_price_anomalies(
    facts: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the facts of listings that pass all price range and category drift filters."""
    flagged = price_anomaly_flags(item_price_range(facts, settings), settings)
    return clean_item_months(flagged, settings)
