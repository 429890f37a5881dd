"""Helpers for building predicates, conditional labels and let bindings."""

import operator
from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, isnotnull, lit, transform, when


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(operator.and_, conditions)


def all_not_null(*columns: str) -> Column:
    """Check that all the given columns are non-null."""
    return all_of(isnotnull(column) for column in columns)


def first_matching_label(
    cases: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the first label whose condition is true; null conditions are treated as false."""
    labels = [when(condition, label) for label, condition in cases.items()]
    return coalesce(*labels, lit(otherwise))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once regardless of how often `body` references it."""
    return transform(array(value), lambda x: body(x))[0]
