"""Predicates that prune a scan to the months and days affected by a batch."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    floor,
    isnull,
    lit,
    timestamp_seconds,
    unix_seconds,
)

_DAY_SECONDS = 86_400
_MAX_DATE_RANGES = 16


def month_pruning_filter(df: DataFrame) -> Column:
    """Return a predicate matching the `yearmonth` values in `df`, which are few enough to collect."""
    months = [month for (month,) in df.select("yearmonth").distinct().collect()]
    return col("yearmonth").isin(months) | (isnull("yearmonth") & lit(None in months))


def day_pruning_filter(
    df: DataFrame, timestamp_col: str, first: str, last: str, margin_seconds: int = 0
) -> Column:
    """Return a predicate matching `first` to `last` intervals that overlap a day in `df`.

    The days come from `timestamp_col` and are padded by `margin_seconds`. They are merged into a
    few ranges across the smallest gaps, which may match extra rows but keeps the predicate small
    enough to push down to Parquet statistics.
    """
    days_df = (
        df.select(floor(unix_seconds(timestamp_col) / _DAY_SECONDS)).dropna().distinct()
    )
    days = sorted(day for (day,) in days_df.collect())
    gaps = [
        (prev_day, next_day)
        for prev_day, next_day in zip(days, days[1:])
        if next_day - prev_day > 1
    ]
    largest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_DATE_RANGES - 1]
    bounds = [
        *days[:1],
        *(day for gap in sorted(largest_gaps) for day in gap),
        *days[-1:],
    ]
    range_filters = (
        (col(last) >= timestamp_seconds(lit(start * _DAY_SECONDS - margin_seconds)))
        & (
            col(first)
            <= timestamp_seconds(lit((end + 1) * _DAY_SECONDS + margin_seconds))
        )
        for start, end in zip(bounds[::2], bounds[1::2])
    )
    return reduce(or_, range_filters, lit(False))
