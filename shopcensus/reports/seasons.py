"""Decomposition of sales into category seasonal effects, listing levels and residuals.

This applies Tukey's median polish to the listing-by-month table. Each iteration sets a listing's
level to the median of its deseasonalized months, then adjusts each month's seasonal effect by the
median residual. Using medians keeps the seasonal effects robust to a few extreme listings.

A listing's months are stored in one array, so its median needs no shuffle. A month's median spans
a whole category and is computed in slices if the category is skewed. Only the seasonal effects are
materialized in each iteration.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    arrays_zip,
    col,
    inline,
    lit,
    log1p,
    shiftright,
    sort_array,
    transform,
    when,
    zip_with,
)

from shopcensus.columns import LISTING_KEY
from shopcensus.functions.dates import in_period
from shopcensus.functions.logic import all_not_null, let
from shopcensus.operators.groups import SkewAwareGroups
from shopcensus.operators.joins import compact_small_table, lookup_join, union_all
from shopcensus.operators.quantiles import medians
from shopcensus.settings import DEFAULTS, Settings
from shopcensus.sources.scratch import materialize, materialize_result

_CATEGORY_KEYS = ["parent_name"]
# Full steps can oscillate indefinitely. Halving the step after this many iterations prevents that.
_FULL_ITERATIONS = 12


def _array_median(values: Column) -> Column:
    """Return the median of an array's non-null values."""

    def median_of_sorted(sorted_values: Column) -> Column:
        size = F.size(sorted_values)
        return (
            sorted_values[shiftright(size - 1, 1)] + sorted_values[shiftright(size, 1)]
        ) / 2

    return let(sort_array(array_compact(values)), median_of_sorted)


def _by_month(value_col: str, settings: Settings) -> Column:
    """Aggregate a column into an array of its maximum per month, with null for missing months."""
    month = col("yearmonth")
    return array(
        *(F.max(when(month == key, col(value_col))) for key in settings.months)
    )


def _decompose_units(listings: DataFrame, settings: Settings) -> DataFrame:
    """Explode `units` and `seasons` into listing-month rows with level, season and residual."""
    deseasonalized = zip_with(
        "units", "seasons", lambda units, season: log1p(units) - season
    )
    monthly_values = arrays_zip(lit(settings.months), "units", "seasons")
    residual = log1p("units") - col("category_season") - col("listing_level")
    return (
        listings.withColumn("listing_level", _array_median(deseasonalized))
        .select(
            *(*_CATEGORY_KEYS, *LISTING_KEY, "listing_level"),
            inline(monthly_values).alias("yearmonth", "units", "category_season"),
        )
        .filter(all_not_null("units"))
        .select(
            *_CATEGORY_KEYS,
            *LISTING_KEY,
            "yearmonth",
            "units",
            "listing_level",
            "category_season",
        )
        .withColumn("own_season", residual)
    )


def _median_polish_seasons(
    listings: DataFrame, settings: Settings, tolerance: float
) -> DataFrame:
    """Fit the `seasons` of each category. Converged categories are skipped in later iterations."""
    active_listings = listings.withColumn("seasons", lit([0.0] * len(settings.months)))
    month_groups = SkewAwareGroups.measure(
        _decompose_units(active_listings, settings), [*_CATEGORY_KEYS, "yearmonth"]
    )
    converged = []
    season_groups = SkewAwareGroups(
        [*month_groups.keys, "category_season"], month_groups.crowded
    )
    is_converged = (
        array_max(transform("excess", lambda residual: F.abs(residual))) <= tolerance
    )
    for iteration in count():
        median_residuals = medians(
            _decompose_units(active_listings, settings), season_groups, "own_season"
        )
        state = median_residuals.groupBy(*_CATEGORY_KEYS).agg(
            _by_month("category_season", settings).alias("seasons"),
            _by_month("own_season", settings).alias("excess"),
        )
        state = materialize(compact_small_table(state), "seasons")
        converged.append(state.filter(is_converged))
        if state.filter(~is_converged).isEmpty():
            return compact_small_table(union_all(converged).drop("excess"))
        step = 1.0 if iteration < _FULL_ITERATIONS else 0.5
        updated_seasons = zip_with(
            "seasons", "excess", lambda season, residual: season + step * residual
        )
        unconverged = state.filter(~is_converged).select(
            *_CATEGORY_KEYS, updated_seasons.alias("seasons")
        )
        active_listings = lookup_join(listings, unconverged, _CATEGORY_KEYS, "inner")


def season_effects(
    clean_sales: DataFrame, settings: Settings = DEFAULTS, tolerance: float = 0.009
) -> DataFrame:
    """Decompose log(1 + `units`) into `listing_level`, `category_season` and `own_season`.

    Returns one row per top-level category, listing and observed month of the period, using the
    maximum units. The residual, `own_season`, has a median of 0 per listing and a median within
    `tolerance` of 0 per category and month. Each category's seasonal effects have a median of 0.
    """
    facts = clean_sales.filter(
        all_not_null(*_CATEGORY_KEYS, *LISTING_KEY)
        & in_period(settings)
        & (col("m_sold_adj_final") >= 0)
    )
    units = _by_month("m_sold_adj_final", settings).alias("units")
    listings = materialize(
        facts.groupBy(*_CATEGORY_KEYS, *LISTING_KEY).agg(units), "listing-years"
    )
    seasons = materialize_result(
        listings.sparkSession,
        "seasons",
        lambda: _median_polish_seasons(listings, settings, tolerance),
    )
    centred = let(
        _array_median(col("seasons")),
        lambda median: transform("seasons", lambda season: season - median),
    )
    return _decompose_units(
        lookup_join(listings, seasons.withColumn("seasons", centred), _CATEGORY_KEYS),
        settings,
    )
