"""CSV export of the directory for users outside the cluster."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct

from shopcensus.operators.groups import SkewAwareGroups
from shopcensus.operators.joins import lookup_join
from shopcensus.sources.csv_files import read_csv, write_csv

_RANK_COLS = ["annual_turnover", "num_item"]


def with_turnover_rank(directory: DataFrame) -> DataFrame:
    """Add `turnover_rank`, the shop's rank by turnover descending, then listing count ascending.

    Ties share a rank and leave gaps, as in SQL `RANK`. `directory` is scanned several times, so it
    should be materialized.
    """
    shop_counts = directory.groupBy(*_RANK_COLS).agg(
        count_distinct("shop_id").alias("shops")
    )
    cumulative_counts = SkewAwareGroups.all_crowded().running_sum(
        shop_counts.withColumn("descending", -col("annual_turnover")),
        ["descending", "num_item"],
        col("shops"),
    )
    rank = col("running") - col("shops") + 1
    return lookup_join(
        directory,
        cumulative_counts.select(*_RANK_COLS, rank.alias("turnover_rank")),
        _RANK_COLS,
    )


def export_directory(directory: DataFrame, output_path: str) -> DataFrame:
    """Write the ranked directory as CSV, partitioned by size tier, and read it back."""
    ranked_df = with_turnover_rank(directory)
    sorted_df = ranked_df.hint("rebalance", "umkm").sortWithinPartitions(
        "umkm", "turnover_rank"
    )
    write_csv(sorted_df, output_path, partition_by=["umkm"])
    return read_csv(directory.sparkSession, output_path, ranked_df.schema)
