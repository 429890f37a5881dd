"""Skew-aware window calculations for groups that may be too large for one task.

A window sends each group to a single task. That is the cheapest plan for nearly all groups, but
does not scale for the few that hold a large share of the table: the null item id, the biggest
category, a listing that the scraper got stuck on. `SkewAwareGroups` detects these skewed groups,
range-partitions them into slices, runs the window per slice and corrects the results across slice
boundaries using per-slice aggregates. Which groups count as skewed affects only the query plan,
never the result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from math import ceil

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)

from shopcensus.operators.joins import lookup_join
from shopcensus.sources.scratch import materialize

Step = Callable[[DataFrame], DataFrame]

MIN_SKEWED_ROWS = 100_000
MAX_ORDINARY_ROWS = 5_000_000
_TASK_ROWS = 750_000
_MOST_NAMED_GROUPS = 50_000
_SAMPLE_ROWS_AT_THRESHOLD = 100


def find_crowded(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate that matches the skewed groups, or None if there are none.

    A group is skewed if it has at least `MIN_SKEWED_ROWS` rows and exceeds either half an average
    shuffle partition or `MAX_ORDINARY_ROWS`. Sizes are estimated from a small sample of the key
    columns. If there are too many skewed groups to list, the predicate matches all groups.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fraction = min(1.0, _SAMPLE_ROWS_AT_THRESHOLD / MIN_SKEWED_ROWS)
    key_hash = xxhash64(*keys)
    # The rollup adds the total sample size as a row with a null fingerprint.
    largest_groups = (
        rows.select(key_hash.alias("fingerprint"))
        .sample(fraction, seed=0)
        .rollup("fingerprint")
        .count()
        .filter(col("count") >= MIN_SKEWED_ROWS * fraction)
        .orderBy(desc("count"))
        .take(_MOST_NAMED_GROUPS + 1)
    )
    group_sizes = dict(largest_groups)
    threshold = min(
        group_sizes.pop(None, 0) / (2 * num_partitions), MAX_ORDINARY_ROWS * fraction
    )
    skewed_hashes = [
        str(group_hash) for group_hash, size in group_sizes.items() if size > threshold
    ]
    if len(skewed_hashes) == _MOST_NAMED_GROUPS:
        return lit(True)
    columns = ", ".join(f"`{key}`" for key in keys)
    return (
        expr(f"xxhash64({columns}) IN ({', '.join(skewed_hashes)})")
        if skewed_hashes
        else None
    )


def _slice(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition the rows by `order` and add the partition id as `_slice`.

    Ties are broken by source partition id, so large runs of duplicates are split too. The range
    boundaries are sampled; materializing the result keeps them stable across readers and retries.
    """
    partitioned = rows.withColumn("_slice", spark_partition_id()).repartitionByRange(
        *order, "_slice"
    )
    return materialize(partitioned.withColumn("_slice", spark_partition_id()), "slices")


def _with_slice_windows(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    build_window_columns: Callable[[Sequence[str]], dict[str, Column]],
    **slice_aggs: Column,
) -> DataFrame:
    """Compute the window columns within each slice and join the per-slice `slice_aggs` to them."""
    slices = _slice(rows, [*keys, *order])
    slice_keys = [*keys, "_slice"]
    summaries = slices.groupBy(*slice_keys).agg(
        *(slice_aggs[name].alias(name) for name in slice_aggs)
    )
    (max_slice_id,) = slices.agg(zeroifnull(F.max("_slice"))).first()
    windowed = slices.repartitionById(max_slice_id + 1, "_slice").withColumns(
        build_window_columns(slice_keys)
    )
    return lookup_join(windowed, summaries, slice_keys).drop("_slice")


def _cumulative_window(
    keys: Sequence[str], order: Sequence[str], frame_end: int = 0
) -> WindowSpec:
    window = Window.partitionBy(*keys).orderBy(*order)
    return window.rowsBetween(Window.unboundedPreceding, frame_end)


@dataclass(frozen=True, eq=False)
class SkewAwareGroups:
    """A null-safe grouping by `keys`, with a `crowded` predicate that matches the skewed groups.

    Every `order` is ascending with nulls first. Rows that tie on it must be interchangeable.
    """

    keys: Sequence[str]
    crowded: Column | None = None
    measured: DataFrame | None = None

    @classmethod
    def measure(cls, rows: DataFrame, keys: Sequence[str]) -> SkewAwareGroups:
        """Detect skewed groups. This triggers a Spark job, so `rows` should be cheap to scan.

        The result can be reused for any table that is derived from `rows` group by group.
        """
        return cls(keys, find_crowded(rows, keys), rows)

    @classmethod
    def all_crowded(cls, keys: Sequence[str] = ()) -> SkewAwareGroups:
        """Treat every group as skewed. Without keys, the whole table is one group."""
        return cls(keys, lit(True))

    @cached_property
    def tasks(self) -> int | None:
        """The task count for the `measured` rows if it exceeds the default parallelism, else None.

        Adaptive query execution sizes tasks by compressed bytes, so it gives each several million
        narrow rows, which every sort and aggregation in the task then buffers again.
        """
        if self.measured is None:
            return None
        num_tasks = ceil(self.measured.count() / _TASK_ROWS)
        return (
            num_tasks
            if num_tasks > self.measured.sparkSession.sparkContext.defaultParallelism
            else None
        )

    @cached_property
    def crowds_fit_a_task(self) -> bool:
        """Whether the skewed groups are known to total at most `MAX_ORDINARY_ROWS` rows."""
        if self.crowded is None or self.measured is None:
            return self.crowded is None
        return self.measured.filter(self.crowded).count() <= MAX_ORDINARY_ROWS

    def deal(self, rows: DataFrame) -> DataFrame:
        """Repartition rows of unskewed groups by key into partitions of bounded size."""
        if self.tasks is None:
            return rows.repartition(*self.keys)
        return rows.repartition(self.tasks, *self.keys)

    def split(
        self, rows: DataFrame, unskewed_step: Step, skewed_step: Step
    ) -> DataFrame:
        """Apply equivalent steps to the unskewed and the skewed groups, and union the results."""
        if self.crowded is None:
            return unskewed_step(rows)
        # Reapplying the predicate lets Catalyst prune the other branch in the next split, so the
        # unskewed groups keep their partitioning through a whole chain of steps.
        skewed_df = skewed_step(rows.filter(self.crowded)).filter(self.crowded)
        return (
            unskewed_step(rows.filter(~self.crowded))
            .filter(~self.crowded)
            .unionByName(skewed_df)
        )

    def gather(self, rows: DataFrame) -> DataFrame:
        """Repartition unskewed groups once for all downstream aggregations and windows.

        Skewed groups are left in place so they can be partially aggregated before any shuffle.
        """
        return self.split(rows, self.deal, lambda df: df)

    def neighbours(
        self, rows: DataFrame, order: Sequence[str], of: Sequence[str]
    ) -> DataFrame:
        """Add the lag and lead of the columns in `of` as the structs `previous` and `following`.

        Each is null where the group has no such row.
        """
        values = struct(*of)

        def build_window_columns(keys: Sequence[str]) -> dict[str, Column]:
            window = Window.partitionBy(*keys).orderBy(*order)
            return {
                "previous": lag(values).over(window),
                "following": lead(values).over(window),
            }

        def compute_skewed(df: DataFrame) -> DataFrame:
            slice_window = Window.partitionBy(*self.keys).orderBy("_slice")
            previous_last = lag(max_by(values, struct(*order))).over(slice_window)
            next_first = lead(min_by(values, struct(*order))).over(slice_window)
            return (
                _with_slice_windows(
                    df,
                    self.keys,
                    order,
                    build_window_columns,
                    _before=previous_last,
                    _after=next_first,
                )
                .withColumn("previous", coalesce("previous", "_before"))
                .withColumn("following", coalesce("following", "_after"))
                .drop("_before", "_after")
            )

        return self.split(
            rows,
            lambda df: df.withColumns(build_window_columns(self.keys)),
            compute_skewed,
        )

    def running_sum(
        self,
        rows: DataFrame,
        order: Sequence[str],
        of: Column,
        within: Sequence[str] = (),
    ) -> DataFrame:
        """Add the cumulative sum (`running`) and group sum (`total`) of the non-null column `of`.

        The columns in `within` are additional partition keys.
        """
        partition_keys = [*self.keys, *within]

        def build_window_columns(keys: Sequence[str]) -> dict[str, Column]:
            running_window = _cumulative_window(keys, order)
            full_window = _cumulative_window(keys, order, Window.unboundedFollowing)
            return {
                "running": F.sum(of).over(running_window),
                "total": F.sum(of).over(full_window),
            }

        def compute_skewed(df: DataFrame) -> DataFrame:
            preceding_sum = F.sum(F.sum(of)).over(
                _cumulative_window(partition_keys, ["_slice"], -1)
            )
            total = F.sum(F.sum(of)).over(
                _cumulative_window(
                    partition_keys, ["_slice"], Window.unboundedFollowing
                )
            )
            return (
                _with_slice_windows(
                    df,
                    partition_keys,
                    order,
                    build_window_columns,
                    _before=preceding_sum,
                    _total=total,
                )
                .withColumn("running", zeroifnull("_before") + col("running"))
                .withColumn("total", col("_total"))
                .drop("_before", "_total")
            )

        return self.split(
            rows,
            lambda df: df.withColumns(build_window_columns(partition_keys)),
            compute_skewed,
        )

    def running_max(self, rows: DataFrame, order: Sequence[str], of: str) -> DataFrame:
        """Replace the column `of` with its cumulative maximum, ignoring nulls."""

        def build_window_columns(keys: Sequence[str]) -> dict[str, Column]:
            return {of: F.max(of).over(_cumulative_window(keys, order))}

        def compute_skewed(df: DataFrame) -> DataFrame:
            preceding_max = F.max(F.max(of)).over(
                _cumulative_window(self.keys, ["_slice"], -1)
            )
            windowed = _with_slice_windows(
                df, self.keys, order, build_window_columns, _before=preceding_max
            )
            return windowed.withColumn(of, greatest("_before", of)).drop("_before")

        return self.split(
            rows,
            lambda df: df.withColumns(build_window_columns(self.keys)),
            compute_skewed,
        )
