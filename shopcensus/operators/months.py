"""Reshape tables that have one row per key and month."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    lit,
    map_from_entries,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from shopcensus.functions.dates import shift_month


def _value_columns(df: DataFrame, keys: Sequence[str]) -> list[str]:
    return [column for column in df.columns if column not in (*keys, "yearmonth")]


def with_previous_month(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add `previous_<column>` with each column's value in the previous calendar month.

    A key that is missing in the month after an observed one also gets a row for that month, with
    only the previous values set.
    """
    value_columns = _value_columns(df, keys)
    is_shifted = col("_carried")
    month = when(is_shifted, shift_month("yearmonth", 1)).otherwise(col("yearmonth"))
    return (
        df.withColumn("_carried", explode(lit([False, True])))
        .groupBy(*keys, month.alias("yearmonth"))
        .agg(
            *(
                F.max(when(~is_shifted, col(name))).alias(name)
                for name in value_columns
            ),
            *(
                F.max(when(is_shifted, col(name))).alias(f"previous_{name}")
                for name in value_columns
            ),
        )
    )


def fill_months(df: DataFrame, keys: Sequence[str], months: Column) -> DataFrame:
    """Return exactly one row per key and month in the array `months`, zero-filling missing values.

    `months` may be an aggregate. Without keys, the months are returned even if `df` is empty.
    """
    value_columns = _value_columns(df, keys)
    values_by_month = map_from_entries(
        collect_list(struct("yearmonth", struct(*value_columns)))
    )
    month_values = try_element_at("_by_month", "yearmonth")
    return (
        df.groupBy(*keys)
        .agg(values_by_month.alias("_by_month"), months.alias("_months"))
        .withColumn("yearmonth", explode("_months"))
        .select(
            *keys,
            "yearmonth",
            *(zeroifnull(month_values[name]).alias(name) for name in value_columns),
        )
    )
