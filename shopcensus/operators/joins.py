"""Null-safe joins that tolerate key skew on the left side."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

_MOST_BROADCAST_ROWS = 500_000


def lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `rows` to a lookup table with few rows per key, keeping the key columns of `rows`.

    Spark broadcasts `table` if it finds it small enough. Otherwise adaptive query execution splits
    skewed partitions, but only if the join has its own shuffles: not if `table` comes directly
    from an aggregation on the join keys, and not if a later step reuses the join's partitioning.
    A null-safe join hashes on derived keys, which rules out both cases.

    Prefer a left join even if every row matches: an inner join lets Spark broadcast `rows`
    instead, which sends all rows of a key to the single task that holds that key in `table`.
    """
    renamed = table.withColumnsRenamed({key: f"_table_{key}" for key in keys})
    join_condition = expr(" AND ".join(f"`{key}` <=> `_table_{key}`" for key in keys))
    return rows.join(renamed, join_condition, how).drop(
        *(f"_table_{key}" for key in keys)
    )


def compact_small_table(table: DataFrame) -> DataFrame:
    """Rebalance a small aggregate of a large table before it is written for use as a lookup.

    Spark estimates a stored table's size from its files, and one small file per task would add up
    to more than the broadcast threshold.
    """
    return table.hint("rebalance")


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Broadcast a narrow, materialized table if it has few rows, regardless of its file size."""
    return broadcast(table) if table.count() <= _MOST_BROADCAST_ROWS else table


def repartition_for_compute(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition ahead of a step that costs far more than its input size suggests.

    An explicit partition count stops adaptive query execution from coalescing the partitions.
    """
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def with_keys_of(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key occurs in `other` (null-safe left semi join)."""
    return lookup_join(rows, other.select(*keys).distinct(), keys, "left_semi")


def without_keys_of(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key does not occur in `other` (null-safe left anti join)."""
    return lookup_join(rows, other.select(*keys).distinct(), keys, "left_anti")


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the tables by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )


def outer_join_all(keys: Sequence[str], *tables: DataFrame) -> DataFrame:
    """Full outer join the tables on `keys` in a single shuffle, returning one row per key.

    If a table has duplicate keys, the maximum of each of its columns is used.
    """
    rows = union_all(tables)
    value_columns = [column for column in rows.columns if column not in keys]
    return rows.groupBy(*keys).agg(
        *(F.max(column).alias(column) for column in value_columns)
    )
