"""Standardization of spelling variants in category and location names.

The census matches strings exactly, so each variant forms a separate group. The mapping table built
here can be joined to an input to standardize the names before a run.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, min_by, struct

from shopcensus.functions.text import spelling_key
from shopcensus.operators.joins import lookup_join
from shopcensus.sources.scratch import materialize


def standardize_spellings(df: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Return each distinct hierarchy path with its `row_count` and `standard_<level>` spellings.

    A name's standard spelling is its most frequent variant under the same ancestors. Ties go to the
    variant that sorts first.
    """
    normalized_cols = {f"_tidy_{level}": spelling_key(level) for level in levels}
    path_counts = df.groupBy(*levels).agg(count("*").alias("row_count"))
    paths = standardized = materialize(
        path_counts.withColumns(normalized_cols), "paths"
    )
    for depth, level in enumerate(levels, start=1):
        join_keys = list(normalized_cols)[:depth]
        spellings = paths.groupBy(*join_keys, level).agg(
            (-F.sum("row_count")).alias("rarity")
        )
        standard_spelling = min_by(level, struct("rarity", level)).alias(
            f"standard_{level}"
        )
        standardized = lookup_join(
            standardized,
            spellings.groupBy(*join_keys).agg(standard_spelling),
            join_keys,
        )
    return standardized.drop(*normalized_cols)
