"""Monthly price indexes per top-level category."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    exp,
    get,
    lit,
    log,
    when,
    zeroifnull,
)

from shopcensus.columns import LISTING_KEY
from shopcensus.functions.logic import all_not_null
from shopcensus.operators.months import fill_months, with_previous_month
from shopcensus.reports.market import monthly_sales_totals
from shopcensus.settings import DEFAULTS, Settings

_PRODUCT_KEYS = ["parent_name", *LISTING_KEY]


def chained_index(facts: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute a chained Jevons price index with a base of 100.

    Each link is the geometric mean of the price ratios of the listings priced in both months.
    """
    prices = (
        facts.filter(all_not_null("parent_name") & (col("price") > 0))
        .groupBy(*_PRODUCT_KEYS, "yearmonth")
        .agg(avg("price").alias("price"))
    )
    log_ratio = log(col("price") / col("previous_price"))
    links = (
        with_previous_month(prices, _PRODUCT_KEYS)
        .groupBy("parent_name", "yearmonth")
        .agg(count(log_ratio).alias("matched_items"), avg(log_ratio).alias("log_link"))
    )
    log_index = F.sum("log_link").over(
        Window.partitionBy("parent_name").orderBy("yearmonth")
    )
    return (
        fill_months(links, ["parent_name"], lit(settings.months))
        .withColumns(
            {"price_link": exp("log_link"), "price_index": exp(log_index) * 100}
        )
        .drop("log_link")
    )


def _month_valuations(facts: DataFrame, months: list[str]) -> DataFrame:
    """Compute, per category and month t, an array of sum(q(t) * r(s) / Q) for each month s.

    The sum is over listings: q is a listing's units, r its revenue and Q its units in all months.
    """
    listing_window = Window.partitionBy(*_PRODUCT_KEYS)
    monthly_revenues = (
        when(col("yearmonth") == month, col("revenue")) for month in months
    )
    weighted_sales = monthly_sales_totals(
        facts.filter(all_not_null("parent_name")), _PRODUCT_KEYS
    ).withColumns(
        {
            "share": col("units") / F.sum("units").over(listing_window),
            "earned": array(
                *(F.max(revenue).over(listing_window) for revenue in monthly_revenues)
            ),
        }
    )
    weighted_sums = (
        F.sum(col("share") * get("earned", index)) for index in range(len(months))
    )
    return weighted_sales.groupBy("parent_name", "yearmonth").agg(
        count("*").alias("listings"),
        array(*map(zeroifnull, weighted_sums)).alias("valuations"),
    )


def geary_khamis_index(facts: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute a sales-weighted multilateral price index that is free of chain drift.

    With the listings' values substituted out, the Geary-Khamis equations are linear in the
    inverse price levels. Spark aggregates the system's month-by-month matrix over all listings,
    and only this small matrix is solved in Python. The category's first month is the base (100).
    Months that are not connected to it through shared listings are excluded.
    """
    months = settings.months

    # Closures are serialized by value, so the executors do not need to import this package.
    def solve_category_index(category_table: pa.Table) -> pa.Table:
        category_table = category_table.sort_by("yearmonth")
        month_indices = [
            months.index(month) for month in category_table["yearmonth"].to_pylist()
        ]
        matrix = np.array(category_table["valuations"].to_pylist())[:, month_indices]
        is_connected = np.linalg.matrix_power(matrix > 0, len(month_indices))[0]
        weights = matrix[np.ix_(is_connected, is_connected)]
        # The diagonal terms cancel out, so keeping them would only lose precision.
        np.fill_diagonal(weights, 0)
        coefficients = np.diag(weights.sum(axis=0)) - weights
        inverse_levels = np.append(
            1, np.linalg.solve(coefficients[1:, 1:], weights[1:, 0])
        )
        connected_months = category_table.filter(is_connected).drop_columns(
            "valuations"
        )
        return connected_months.append_column(
            "price_index", pa.array(100 / inverse_levels)
        )

    schema = "parent_name string, yearmonth string, listings long, price_index double"
    return (
        _month_valuations(facts, months)
        .groupBy("parent_name")
        .applyInArrow(solve_category_index, schema)
    )
