"""Exact quantiles for groups of any size.

Spark's `percentile` holds all distinct values of a group in one task's memory. This module instead
counts the occurrences of each value, derives each value's rank range from a cumulative count, and
selects the values at the target ranks with a regular aggregation.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, when

from shopcensus.operators.groups import SkewAwareGroups


def rank_values(
    df: DataFrame,
    groups: SkewAwareGroups,
    value_column: str,
    *extra_aggs: Column,
    within: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group and distinct value, as input for `quantile`.

    `weight` is the value's row count (0 for null), `running` is the cumulative weight in ascending
    order and `total` is the group's total weight. `extra_aggs` are computed over each value's rows.
    """
    by_value = groups.gather(df).groupBy(*groups.keys, *within, value_column)
    counts = by_value.agg(count(value_column).alias("weight"), *extra_aggs)
    return groups.running_sum(counts, [value_column], col("weight"), within)


def quantile(value: Column, probability: float) -> Column:
    """Aggregate ranked values to a linearly interpolated quantile, or null if there are none."""
    position = when(value.isNotNull(), (col("total") - 1) * probability)
    lower = F.min(when(col("running") > floor(position), value))
    upper = F.min(when(col("running") > ceil(position), value))
    fraction = F.max(position % 1)
    return when(lower == upper, lower).otherwise(
        lower * (1 - fraction) + upper * fraction
    )


def medians(df: DataFrame, groups: SkewAwareGroups, value_column: str) -> DataFrame:
    """Return one row per group with the exact median of `value_column`, under the same name."""
    ranked = rank_values(df.select(*groups.keys, value_column), groups, value_column)
    return ranked.groupBy(*groups.keys).agg(
        quantile(col(value_column), 0.5).alias(value_column)
    )
