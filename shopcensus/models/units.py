"""Forecast a listing's units sold for the next month, and impute them for missing months.

Monthly units are the maximum 30-day sales counter observed in the month. Both models are linear in
log(1 + x) and are trained across all listings.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expm1,
    greatest,
    lag,
    lead,
    least,
    lit,
    log1p,
    struct,
    unix_seconds,
    when,
    zeroifnull,
)

from shopcensus.columns import LISTING_KEY, SCRAPE_KEY
from shopcensus.functions import dates
from shopcensus.functions.logic import all_not_null
from shopcensus.models.training import (
    feature_array,
    fit_linear,
    train_test_split,
    training_rows,
)
from shopcensus.settings import DEFAULTS, Settings
from shopcensus.sources.scratch import materialize

_LOG_MAX_UNITS = math.log(2**63)


def _monthly_units(snapshots: DataFrame) -> DataFrame:
    """Aggregate scrapes by listing and month, so downstream windows only scan monthly rows."""
    log_sold = log1p("sold")
    epoch_seconds = unix_seconds("scraper_timestamp")
    lifetime_sold = when(col("sold_historical") >= 0, col("sold_historical"))
    return (
        snapshots.filter(all_not_null(*SCRAPE_KEY) & (col("sold") >= 0))
        .groupBy(*LISTING_KEY, dates.scrape_month().alias("yearmonth"))
        .agg(
            F.max("sold").alias("units"),
            F.max(log_sold).alias("peak"),
            avg(log_sold).alias("mean"),
            F.min(lifetime_sold).alias("first_lifetime"),
            F.max(lifetime_sold).alias("last_lifetime"),
            F.min(epoch_seconds).alias("first_second"),
            F.max(epoch_seconds).alias("last_second"),
        )
    )


def _units_from_log(log_units: Column) -> Column:
    return expm1(least(greatest(log_units, lit(0)), lit(_LOG_MAX_UNITS)))


def forecast_units(snapshots: DataFrame, last_month: str) -> DataFrame:
    """Forecast next-month units for each listing observed in `last_month`.

    The model is trained on all pairs of consecutive months up to `last_month`. Later scrapes are
    used only to populate `actual_units` for evaluation.
    """
    history_window = Window.partitionBy(*LISTING_KEY).orderBy("yearmonth")
    month, peak = col("yearmonth"), col("peak")
    has_no_sales = (col("units") == 0).cast("int")
    features = [
        peak,
        col("mean"),
        lag(peak, 1).over(history_window) - peak,
        lag(peak, 2).over(history_window) - peak,
        *(agg_func(peak).over(history_window) for agg_func in (avg, F.min, F.max)),
        log1p("last_lifetime"),
        has_no_sales,
        avg(has_no_sales).over(history_window),
        avg(has_no_sales).over(history_window) * peak,
    ]
    has_next_month = lead(month).over(history_window) == dates.shift_month(month, 1)
    examples = _monthly_units(snapshots).select(
        *LISTING_KEY,
        month,
        col("units").alias("last_units"),
        when(has_next_month, lead("units").over(history_window)).alias("actual_units"),
        feature_array(features),
    )
    examples = materialize(examples.filter(month <= last_month), "forecast_examples")
    train_df = examples.filter((month < last_month) & all_not_null("actual_units"))
    log_forecast = fit_linear(
        train_df, log1p("actual_units"), untrained=log1p("last_units")
    )
    return examples.filter(month == last_month).select(
        *LISTING_KEY,
        "last_units",
        "actual_units",
        _units_from_log(log_forecast).alias("forecast_units"),
    )


def _interior_months(monthly_df: DataFrame) -> DataFrame:
    """Return each month between two observed months, with `before`, `own` (nullable) and `after`."""
    listing_window = Window.partitionBy(*LISTING_KEY)
    ordered_window = listing_window.orderBy("yearmonth")
    metrics = struct(*monthly_df.columns[len(LISTING_KEY) :])
    with_leads = monthly_df.select(
        *LISTING_KEY,
        dates.shift_month("yearmonth", 1).alias("yearmonth"),
        metrics.alias("before"),
        lead(metrics, 1).over(ordered_window).alias("second"),
        lead(metrics, 2).over(ordered_window).alias("third"),
        F.sum("peak").over(listing_window).alias("all_peaks"),
        count("*").over(listing_window).alias("all_months"),
    )
    is_observed = col("second.yearmonth") == col("yearmonth")
    return with_leads.withColumns(
        {
            "own": when(is_observed, col("second")),
            "after": when(is_observed, col("third")).otherwise(col("second")),
        }
    ).filter(col("after.yearmonth") == dates.shift_month("yearmonth", 1))


def impute_units(snapshots: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Impute units for each month between two observed months, without using its own scrapes.

    Missing months are assigned to the 'gap' split; observed months are used to train and test the
    model. The strongest feature is the increase in the lifetime sales counter across the month,
    which is available even when the month was not scraped.
    """
    before = col("before")
    current = col("own")
    after = col("after")
    neighbour_mean = (before.units.cast("double") + after.units) / 2
    log_baseline = log1p(neighbour_mean)
    lifetime_delta = after.first_lifetime - before.last_lifetime
    elapsed_days = (after.first_second - before.last_second) / dates.SECONDS_PER_DAY
    log_sales_rate = when(
        lifetime_delta >= 0,
        log1p(lifetime_delta / elapsed_days * settings.short_counter_days),
    )
    num_other_months = col("all_months") - current.isNotNull().cast("int")
    features = [
        log_baseline,
        log_sales_rate - log_baseline,
        log_sales_rate.isNull().cast("int"),
        *(
            neighbour[metric]
            for neighbour in (before, after)
            for metric in ("peak", "mean")
        ),
        (col("all_peaks") - zeroifnull(current.peak)) / num_other_months,
    ]
    examples = _interior_months(_monthly_units(snapshots)).select(
        *LISTING_KEY,
        "yearmonth",
        when(current.isNull(), "gap")
        .otherwise(train_test_split("item_id"))
        .alias("split"),
        neighbour_mean.alias("neighbour_mean"),
        current.units.alias("actual_units"),
        feature_array(features),
    )
    examples = materialize(examples, "gap_examples")
    log_imputed = fit_linear(
        training_rows(examples),
        log1p("actual_units"),
        untrained=log1p("neighbour_mean"),
    )
    return examples.withColumn("imputed_units", _units_from_log(log_imputed)).drop(
        "features"
    )
