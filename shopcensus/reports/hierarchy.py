"""Helpers for hierarchical subtotals that treat null names as regular nodes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, when


def path_to_depth(levels: Sequence[str], depth: Column) -> list[Column]:
    """Return the level columns, with levels deeper than `depth` set to null."""
    return [when(depth > index, col(level)) for index, level in enumerate(levels)]


def explode_hierarchy(df: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Explode each row into one row per node on its path, from the root (`depth` 0) to the leaf."""
    exploded = df.withColumn("depth", explode(lit(list(range(len(levels) + 1)))))
    return exploded.withColumns(dict(zip(levels, path_to_depth(levels, col("depth")))))
