"""Expressions for the two sales counters: `sold` (last 30 days) and `sold_historical` (lifetime)."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from shopcensus.columns import SCRAPE_KEY
from shopcensus.functions.logic import first_matching_label, all_not_null


def _is_lifetime_counter_lagging() -> Column:
    return col("sold") > col("sold_historical")


def lifetime_counter() -> Column:
    """Return the lifetime counter, or the 30-day counter if that is higher.

    Avoids `greatest`, which skips nulls: a null lifetime counter must stay null.
    """
    return when(_is_lifetime_counter_lagging(), col("sold")).otherwise(
        col("sold_historical")
    )


def counter_status() -> Column:
    """Classify a scrape's counters; only 'raised' and 'kept' scrapes count as sales."""
    counter = lifetime_counter()
    cases = {
        "no_counter": counter.isNull(),
        "not_positive": counter <= 0,
        "raised": _is_lifetime_counter_lagging(),
    }
    return first_matching_label(cases, otherwise="kept")


def is_usable() -> Column:
    """Check that a scrape has a complete key and a positive lifetime counter. Never null."""
    return all_not_null(*SCRAPE_KEY, "sold_historical") & (lifetime_counter() > 0)


def clip_at_zero(value: Column) -> Column:
    """Replace negative values with 0, preserving nulls."""
    return when(value < 0, 0).otherwise(value)
