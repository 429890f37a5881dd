"""Rounded ratios and variances that are unaffected by floating-point error.

The filters compare rounded metrics with thresholds, so each metric must round as its exact value
would, with ties away from zero. A double is treated as the decimal value of its string form. Results
are estimated in floating point, falling back to exact integer cross-multiplication near a tie.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    coalesce,
    collect_list,
    concat_ws,
    count,
    floor,
    get,
    greatest,
    lit,
    log10,
    lpad,
    regexp_extract_all,
    rint,
    sequence,
    signum,
    split_part,
    struct,
    substring_index,
    transform,
    try_add,
    try_divide,
    try_multiply,
    try_subtract,
    when,
    zeroifnull,
)

from shopcensus.functions.logic import let

_INTEGER_DECIMAL_TYPE = "decimal(38,0)"
# Doubles at or above this value have no fractional part to round.
_DOUBLE_INTEGER_THRESHOLD = 2.0**52
# Squaring a 36-digit integer overflows Spark's decimals, so use long multiplication on digit groups.
_GROUPS, _GROUP_DIGITS = 9, 4


def _exact_product(*factors: Column | int) -> Column:
    """Multiply integers exactly, returning null if the product exceeds 38 digits."""
    return reduce(
        try_multiply, (lit(factor).cast(_INTEGER_DECIMAL_TYPE) for factor in factors)
    )


def _scale_to_integer(value: Column, max_abs: Column, num_digits: int) -> Column:
    """Scale `value` to an integer by the power of ten that gives `max_abs` `num_digits` digits."""
    value_str = value.cast("string")
    exponent = zeroifnull(split_part(value_str, lit("E"), lit(2)).try_cast("int"))
    new_exponent = exponent + (num_digits - 1) - floor(log10(max_abs))
    return concat_ws("E", substring_index(value_str, "E", 1), new_exponent).try_cast(
        _INTEGER_DECIMAL_TYPE
    )


def _round_exact(
    estimate: Column, places: int, is_at_least: Callable[[Column], Column]
) -> Column:
    """Round a non-negative value; `is_at_least(n)` tests exact value >= n / (2 * 10**places)."""
    scaled = estimate * 10**places
    is_near_tie = (F.abs(scaled % 1 - 0.5) < 1e-6 + scaled * 1e-10) & (
        scaled < _DOUBLE_INTEGER_THRESHOLD
    )
    floored = floor(scaled)
    exact_rounded = when(
        is_near_tie, floored + is_at_least(2 * floored + 1).cast("int")
    )
    return coalesce(exact_rounded, rint(scaled)) / 10**places


def _rounded_share(
    high: Column, low: Column, denominator: Column, multiplier: int, places: int
) -> Column:
    """Return (high - low) / denominator * multiplier, rounded; null if `denominator` is 0."""

    def is_at_least(half_units: Column) -> Column:
        def compare(scaled: Column) -> Column:
            dividend = _exact_product(
                F.abs(scaled[0] - scaled[1]), 2 * multiplier * 10**places
            )
            return dividend >= _exact_product(F.abs(scaled[2]), half_units)

        max_abs = greatest(F.abs(high), F.abs(low), F.abs(denominator))
        scaled = transform(
            array(high, low, denominator),
            lambda value: _scale_to_integer(value, max_abs, 32),
        )
        return let(scaled, compare)

    estimate = try_divide(high - low, denominator) * multiplier
    # Adding 0.0 normalizes -0.0 to 0.0.
    return signum(estimate) * _round_exact(F.abs(estimate), places, is_at_least) + 0.0


def rounded_ratio(numerator: Column, denominator: Column, places: int) -> Column:
    """Return the rounded quotient of two doubles, or null if the denominator is 0."""
    return _rounded_share(numerator, lit(0.0), denominator, 1, places)


def range_percent(low: Column, high: Column) -> Column:
    """Return the price range as a percentage of the highest price, rounded to two decimal places."""
    return _rounded_share(high, low, high, 100, 2)


def _sum_of_squares_at_least(
    months: Column, lhs_factor: Column, rhs_factor: Column
) -> Column:
    """Check whether lhs_factor * sum(weight * value^2) >= rhs_factor * sum(weight * value)^2.

    Both sides are computed by long multiplication, starting at the most significant digit group.
    """
    group_indices = sequence(lit(0), lit(_GROUPS - 1))
    zero = lit(0).cast(_INTEGER_DECIMAL_TYPE)
    max_abs = greatest(array_max(months["value"]), -array_min(months["value"]))

    def add_digit_groups(month: Column) -> Column:
        width = _GROUPS * _GROUP_DIGITS
        digits = lpad(
            _scale_to_integer(F.abs(month["value"]), max_abs, width).cast("string"),
            width,
            "0",
        )
        groups = regexp_extract_all(digits, lit("." * _GROUP_DIGITS), 0).cast(
            "array<long>"
        )
        sign = signum(month["value"]).cast("long")
        return month.withField("groups", transform(groups, lambda group: sign * group))

    def sum_by(elements: Column, term_fn: Callable[[Column], Column]) -> Column:
        return aggregate(elements, zero, lambda acc, x: try_add(acc, term_fn(x)))

    def compare(split_months: Column) -> Column:
        def square_at(
            get_group: Callable[[Column], Column], position: Column
        ) -> Column:
            return sum_by(
                group_indices,
                lambda i: _exact_product(get_group(i), get_group(position - i)),
            )

        def group_getter(month: Column) -> Callable[[Column], Column]:
            return lambda i: coalesce(get(month["groups"], i), lit(0))

        def weighted_sum_at(i: Column) -> Column:
            return sum_by(
                split_months,
                lambda month: _exact_product(month["weight"], group_getter(month)(i)),
            )

        def accumulate_diff(diff: Column, position: Column) -> Column:
            def weighted_square(month: Column) -> Column:
                return _exact_product(
                    month["weight"], square_at(group_getter(month), position)
                )

            lhs = _exact_product(lhs_factor, sum_by(split_months, weighted_square))
            rhs = _exact_product(rhs_factor, square_at(weighted_sum_at, position))
            next_diff = try_add(
                _exact_product(diff, 10**_GROUP_DIGITS), try_subtract(lhs, rhs)
            )
            # Less significant positions cannot change the sign of a difference this large.
            return when(F.abs(diff) > 1e33, diff).otherwise(next_diff)

        return (
            aggregate(sequence(lit(0), lit(2 * _GROUPS - 2)), zero, accumulate_diff)
            >= 0
        )

    return let(transform(months, add_digit_groups), compare)


def index_variance(value: Column, places: int, weight: Column | None = None) -> Column:
    """Aggregate one row per month into the rounded population variance of the seasonal index.

    The index is `value` divided by the mean S / M, where S is the weighted sum of the values and M
    counts all months, including nulls. With N the total weight of the non-null months and Q their
    weighted sum of squares, the variance is M^2 * (NQ - S^2) / (NS)^2. Returns null if S is 0.
    """
    weight = lit(1) if weight is None else weight
    month = when(
        value.isNotNull(), struct(value.alias("value"), weight.alias("weight"))
    )
    total_weight = F.sum(when(value.isNotNull(), weight))
    relative_variance = (
        try_divide(
            total_weight * F.sum(value * value * weight), F.sum(value * weight) ** 2
        )
        - 1
    )
    aggregates = struct(
        (F.abs(relative_variance) * try_divide(count("*"), total_weight) ** 2).alias(
            "estimate"
        ),
        count("*").alias("m"),
        total_weight.alias("n"),
        collect_list(month).alias("months"),
    )

    def round_variance(stats: Column) -> Column:
        def is_at_least(half_units: Column) -> Column:
            scale = _exact_product(stats["m"] * stats["m"], 2 * 10**places)
            rhs_factor = scale + _exact_product(half_units, stats["n"], stats["n"])
            return _sum_of_squares_at_least(
                stats["months"], _exact_product(scale, stats["n"]), rhs_factor
            )

        return _round_exact(stats["estimate"], places, is_at_least)

    return let(aggregates, round_variance)
