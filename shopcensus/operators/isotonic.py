"""L1 isotonic regression: the non-decreasing fit that minimizes the sum of absolute errors.

If several fits are optimal, the pointwise maximum is chosen. An unskewed series is fitted in one
pass with a heap. A skewed series is range-partitioned and fitted digit by digit (Stout, 2013):
whether the fit reaches a threshold depends only on which values do, and is determined by the
minimum of a cumulative sum.
"""

import heapq
from collections.abc import Sequence
from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    inline,
    lit,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from shopcensus.operators.groups import SkewAwareGroups
from shopcensus.operators.joins import lookup_join
from shopcensus.sources.scratch import materialize, materialize_chain

_DIGIT_BITS = 3


def _fit_array(values: Column) -> Column:
    """Return the isotonic fit of an array column, or null for a null array."""

    def fit_series(series: list[int]) -> list[int]:
        # The heap holds the breakpoints where the slope of the suffix's cost function increases.
        breakpoints, optimal_starts = [], []
        for value in reversed(series):
            heapq.heappush(breakpoints, value)
            heapq.heappushpop(breakpoints, value)
            optimal_starts.append(breakpoints[0])
        return list(accumulate(reversed(optimal_starts), max))

    @arrow_udf("array<long>")
    def fit_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [series and fit_series(series) for series in batch.to_pylist()],
            pa.list_(pa.int64()),
        )

    return fit_batch(values)


def _fit_single_task(
    rows: DataFrame, series: Sequence[str], order: str, value: str
) -> DataFrame:
    points = sort_array(collect_list(struct(order, value))).alias("points")
    values = col("points")[value]
    # A non-decreasing series is its own fit, so it is not sent to the Python UDF.
    fitted = coalesce(_fit_array(when(values != sort_array(values), values)), values)
    collected = rows.groupBy(*series).agg(points).withColumn("fitted", fitted)
    lagged = F.slice(array_prepend("fitted", None), 1, size("fitted")).alias("before")
    exploded = collected.select(*series, inline(arrays_zip("points", "fitted", lagged)))
    return exploded.select(
        *series, "points.*", "fitted", expr("fitted - before AS rise")
    )


def _fit_next_digit(
    series: Sequence[str], order: str, value: str, unit: int, rows: DataFrame
) -> DataFrame:
    """Add the digit with place value `unit` to `fitted`, which holds the fit's higher digits.

    Rows with the same higher digits form a contiguous block. Within a block, the fit reaches a
    threshold just after the first minimum of a cumulative sum that counts +1 for each value at or
    above the threshold and -1 for each value below it.
    """
    block_keys = [*series, "fitted"]
    candidates = rows.withColumn("digit", explode(lit(list(range(1, 2**_DIGIT_BITS)))))
    meets_threshold = col(value) >= col("fitted") + col("digit").cast("long") * unit
    running_sums = SkewAwareGroups.all_crowded([*block_keys, "digit"]).running_sum(
        candidates, [order], when(meets_threshold, 1).otherwise(-1)
    )
    minimum = F.min(struct("running", order))
    last_below = when(minimum["running"] < 0, minimum[order]).alias("last_below")
    boundaries = running_sums.groupBy(*block_keys, "digit").agg(last_below)
    boundaries = boundaries.groupBy(*block_keys).agg(
        collect_list("last_below").alias("borders")
    )
    num_unmet = size(F.filter("borders", lambda boundary: col(order) <= boundary))
    fitted = col("fitted") + (2**_DIGIT_BITS - 1 - num_unmet).cast("long") * unit
    return (
        lookup_join(rows, boundaries, block_keys)
        .withColumn("fitted", fitted)
        .drop("borders")
    )


def _fit_distributed(
    rows: DataFrame, series: Sequence[str], order: str, value: str
) -> DataFrame:
    rows = materialize(rows.withColumn("fitted", lit(0).cast("long")), "series")
    (max_value,) = rows.agg(zeroifnull(F.max(value))).first()
    steps = {
        f"digit-{shift}": partial(_fit_next_digit, series, order, value, 2**shift)
        for shift in reversed(range(0, max_value.bit_length(), _DIGIT_BITS))
    }
    fitted_df = SkewAwareGroups.all_crowded(series).neighbours(
        materialize_chain(rows, steps), [order], ["fitted"]
    )
    return fitted_df.select(*rows.columns, expr("fitted - previous.fitted AS rise"))


def isotonic_fit(
    rows: DataFrame,
    groups: SkewAwareGroups,
    order: str,
    value: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return the series keys, `order` and `value`, with the L1 isotonic fit as `fitted`.

    `rise` is the increase in `fitted` from the previous row, and is null in a series' first row.

    The columns in `within` divide each group into series. Within a series, `order` must be unique
    and non-null. The values must be non-negative longs.
    """
    series = [*groups.keys, *within]
    return groups.split(
        rows.select(*series, order, value),
        lambda df: _fit_single_task(df, series, order, value),
        lambda df: _fit_distributed(df, series, order, value),
    )
