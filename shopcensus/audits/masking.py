"""Iterative price outlier removal, repeated until no more rows are dropped.

Extreme prices widen the IQR fences and mask smaller outliers, which a single pass would miss.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, max_by, when

from shopcensus.columns import CATEGORY_MONTH_KEY
from shopcensus.functions.logic import all_not_null
from shopcensus.operators.groups import SkewAwareGroups
from shopcensus.operators.joins import compact_small_table, lookup_join, union_all
from shopcensus.operators.outliers import (
    FENCE_TOLERANCE,
    is_outside_fences,
    fence_columns,
    quartile_columns,
)
from shopcensus.settings import DEFAULTS, Settings
from shopcensus.sources.scratch import materialize, materialize_result

_FENCE_RESULT_FIELDS = {
    "rounds": "int",
    "kept_rows": "long",
    "removed_rows": "long",
    "price_low": "double",
    "price_high": "double",
}


def _iterate_fences_in_memory(
    price_counts: DataFrame, iqr_multiplier: float
) -> DataFrame:
    """Run all passes over each group's price counts in memory."""
    result_names = list(_FENCE_RESULT_FIELDS)
    tolerance = FENCE_TOLERANCE

    # Closures are serialized by value, so the executors do not need to import this package.
    def compute_group_fences(group: pa.Table) -> pa.Table:
        group = group.sort_by("price")
        prices = group["price"].to_numpy()
        weights = group["weight"].to_numpy()
        total_rows, rounds = weights.sum(), 0
        while True:
            cum_weights = weights.cumsum()
            positions = (cum_weights[-1] - 1) * np.array([0.25, 0.75])
            lower = prices[cum_weights.searchsorted(np.floor(positions), side="right")]
            upper = prices[cum_weights.searchsorted(np.ceil(positions), side="right")]
            interpolated = lower * (1 - positions % 1) + upper * (positions % 1)
            q1, q3 = np.where(lower == upper, lower, interpolated)
            low_fence = q1 - (q3 - q1) * iqr_multiplier
            high_fence = q3 + (q3 - q1) * iqr_multiplier
            is_inlier = np.maximum(low_fence - prices, prices - high_fence) <= tolerance
            rounds += not is_inlier.all()
            prices = prices[is_inlier]
            weights = weights[is_inlier]
            if is_inlier.all() or not is_inlier.any():
                break
        result_values = [
            np.int32(rounds),
            weights.sum(),
            total_rows - weights.sum(),
            low_fence,
            high_fence,
        ]
        keys = group.drop_columns(["price", "weight"]).slice(0, 1)
        columns = [*keys.columns, *(pa.array([value]) for value in result_values)]
        return pa.table(columns, names=[*keys.column_names, *result_names])

    field_types = dict.fromkeys(CATEGORY_MONTH_KEY, "string") | _FENCE_RESULT_FIELDS
    schema = ", ".join(f"{name} {dtype}" for name, dtype in field_types.items())
    return price_counts.groupBy(*CATEGORY_MONTH_KEY).applyInArrow(
        compute_group_fences, schema
    )


def _iterate_fences_distributed(
    price_counts: DataFrame, iqr_multiplier: float
) -> DataFrame:
    """Run each pass as a Spark job over the groups that had outliers in the previous pass."""
    groups = SkewAwareGroups.all_crowded(CATEGORY_MONTH_KEY)
    price = col("price")
    remaining = materialize(price_counts, "price_counts")
    pass_results = []
    while True:
        cumulative_counts = groups.running_sum(remaining, ["price"], col("weight"))
        quartiles = cumulative_counts.groupBy(*CATEGORY_MONTH_KEY).agg(
            lit(len(pass_results)).alias("pass"),
            F.sum("weight").alias("size"),
            F.min(price).alias("lowest"),
            F.max(price).alias("highest"),
            *quartile_columns("price", price),
        )
        *_, low_fence, high_fence = fence_columns("price", iqr_multiplier)
        pass_results.append(
            materialize(
                compact_small_table(quartiles).select("*", low_fence, high_fence),
                "fences",
            )
        )
        has_outliers = is_outside_fences("lowest", "price") | is_outside_fences(
            "highest", "price"
        )
        unconverged = pass_results[-1].filter(has_outliers)
        if unconverged.isEmpty():
            break
        with_fences = lookup_join(
            cumulative_counts.select(price_counts.columns),
            unconverged,
            CATEGORY_MONTH_KEY,
            "inner",
        )
        remaining = with_fences.filter(~is_outside_fences("price", "price")).select(
            price_counts.columns
        )

    # A group's last pass has outliers only if that pass removed all of its remaining prices.
    kept_rows = when(max_by(has_outliers, "pass"), 0).otherwise(F.min("size"))
    return (
        union_all(pass_results)
        .groupBy(*CATEGORY_MONTH_KEY)
        .agg(
            count_if(has_outliers).cast("int").alias("rounds"),
            kept_rows.alias("kept_rows"),
            (F.max("size") - kept_rows).alias("removed_rows"),
            max_by("price_low", "pass").alias("price_low"),
            max_by("price_high", "pass").alias("price_high"),
        )
    )


def compute_iterated_price_fences(
    sales: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the final price fences and the kept and removed row counts per category and month.

    `rounds` counts the passes that removed at least one row. There is no iteration limit.
    """
    priced_sales = sales.filter(all_not_null("price"))
    price_counts = materialize(
        priced_sales.groupBy(*CATEGORY_MONTH_KEY, "price").agg(
            count("*").alias("weight")
        ),
        "price_counts",
    )
    spark = sales.sparkSession
    iqr_multiplier = settings.fence_iqrs
    return SkewAwareGroups.measure(price_counts, CATEGORY_MONTH_KEY).split(
        price_counts,
        lambda df: _iterate_fences_in_memory(df, iqr_multiplier),
        lambda df: materialize_result(
            spark, "fences", lambda: _iterate_fences_distributed(df, iqr_multiplier)
        ),
    )
