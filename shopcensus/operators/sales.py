"""Estimate units and revenue per calendar month from cumulative counters.

A month's counter is treated as a reading taken at its mean scrape time. That time splits the
month between the interval ending at the reading and the interval starting there, so monthly
units are prorated from the daily rates of both intervals.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, try_divide, when

from shopcensus.columns import CATEGORY_COLS
from shopcensus.functions import dates
from shopcensus.functions.counters import clip_at_zero
from shopcensus.operators.groups import SkewAwareGroups
from shopcensus.settings import DEFAULTS, Settings

# Each item id is a single time series, even if it appears in several shops or categories in a month.
SERIES_ORDER = ["yearmonth", "shop_id", *CATEGORY_COLS]

_ESTIMATE_COLUMNS = [
    "preprepre_m_sold",
    "m_sold",
    "pre_lag_tmp",
    "day_1st",
    "day_2nd",
    "days_m_sold",
    "next_m_sold",
    "nextd_m_sold",
    "m_sold_adj",
    "omset",
]


def with_adjacent_readings(rollup: DataFrame, groups: SkewAwareGroups) -> DataFrame:
    """Add `day_1st` (days elapsed in the month) and the previous and next readings per item id."""
    readings = rollup.withColumn("day_1st", dates.days_elapsed("scraper_timestamp"))
    return groups.neighbours(readings, SERIES_ORDER, of=["sold_adj", "day_1st"])


def with_counter_deltas(readings: DataFrame) -> DataFrame:
    """Add units sold since the previous reading (`m_sold`) and until the next (`next_m_sold`).

    The first reading in a series uses its 30-day counter, and the last reuses its own delta as the
    next one. Negative deltas are clipped to zero; `preprepre_m_sold` keeps the raw delta.
    """
    counter = col("sold_adj")
    delta = when(isnull("previous"), col("sold30_adj")).otherwise(
        counter - col("previous.sold_adj")
    )
    next_delta = when(isnull("following.day_1st"), delta).otherwise(
        col("following.sold_adj") - counter
    )
    return readings.withColumns(
        {
            "preprepre_m_sold": delta,
            "m_sold": clip_at_zero(delta),
            "next_m_sold": clip_at_zero(next_delta),
        }
    )


def with_intervals(readings: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add the length in days of both adjacent intervals and their overlap with the current month.

    `days_m_sold` and `day_1st` describe the interval ending at this reading; `nextd_m_sold` and
    `day_2nd` describe the one starting at it. Lengths are derived from the day of the month and
    assume that adjacent readings fall in consecutive months. `audits.counters.elapsed_time_sales`
    uses actual elapsed time instead.
    """
    days_elapsed = col("day_1st")
    days_remaining = dates.days_in_cur_month("scraper_timestamp") - days_elapsed
    previous_day = col("previous.day_1st") + 1
    next_day = col("following.day_1st") + 1
    previous_month_days = coalesce(
        dates.days_in_prev_month("scraper_timestamp") - previous_day,
        lit(settings.short_counter_days),
    )
    interval_days = previous_month_days + days_elapsed + 1
    return readings.withColumns(
        {
            "pre_lag_tmp": previous_day,
            "day_2nd": days_remaining + 1,
            "days_m_sold": interval_days,
            "nextd_m_sold": coalesce(days_remaining + next_day, interval_days),
        }
    )


def prorate(intervals: DataFrame) -> DataFrame:
    """Add the calendar month's rounded units (`m_sold_adj`) and revenue (`omset`).

    Both are null if either interval has zero length.
    """
    units_before = try_divide(
        col("day_1st").cast("double") * col("m_sold"), "days_m_sold"
    )
    units_after = col("day_2nd") * try_divide("next_m_sold", "nextd_m_sold")
    return intervals.withColumn(
        "m_sold_adj", F.round(units_before + units_after)
    ).withColumn("omset", col("m_sold_adj") * col("price"))


def monthly_sales(
    rollup: DataFrame, groups: SkewAwareGroups, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add the monthly sales estimate and its intermediate columns to the rollup."""
    intervals = with_intervals(
        with_counter_deltas(with_adjacent_readings(rollup, groups)), settings
    )
    return prorate(intervals).select(*rollup.columns, *_ESTIMATE_COLUMNS)
