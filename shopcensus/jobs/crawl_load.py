"""Load the scraper's JSON Lines output into a typed snapshot table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from shopcensus.operators.joins import union_all
from shopcensus.sources.json_lines import parse_lines
from shopcensus.sources.schemas import SNAPSHOTS
from shopcensus.sources.scratch import materialize
from shopcensus.sources.tables import append_if_absent

_LINEAGE_COLS = ["line_id", "file_name"]


def load_crawl_lines(lines_df: DataFrame, output_dir: str) -> DataFrame:
    """Append valid lines to `<output_dir>/snapshots` and invalid ones to `<output_dir>/quarantine`.

    The load is idempotent: lines whose `line_id` already exists are skipped. Returns all lines
    loaded so far with their status and parsed values, read back from both tables.
    """
    parallelism = lines_df.sparkSession.sparkContext.defaultParallelism
    if lines_df.rdd.getNumPartitions() < parallelism:
        # Parsing costs far more than reading, so repartition to use all cores even with few files.
        lines_df = lines_df.repartition(parallelism, "line_id")
    parsed_df = materialize(parse_lines(lines_df, SNAPSHOTS), "parsed_lines")
    is_valid = col("status") == "ok"

    def append_and_read(df: DataFrame, table_name: str) -> DataFrame:
        append_if_absent(df, f"{output_dir}/{table_name}", key=["line_id"])
        return lines_df.sparkSession.read.schema(df.schema).parquet(
            f"{output_dir}/{table_name}"
        )

    snapshots_df = append_and_read(
        parsed_df.filter(is_valid).select(*_LINEAGE_COLS, *SNAPSHOTS.names), "snapshots"
    )
    quarantine_df = append_and_read(
        parsed_df.filter(~is_valid).select(*_LINEAGE_COLS, "raw_line", "status"),
        "quarantine",
    )
    loaded_df = union_all([snapshots_df.withColumn("status", lit("ok")), quarantine_df])
    return loaded_df.select(*_LINEAGE_COLS, "status", *SNAPSHOTS.names)
