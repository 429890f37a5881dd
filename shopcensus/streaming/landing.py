"""Ingestion of valid, deduplicated scrapes into a landing table partitioned by month."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from shopcensus.functions.counters import is_usable
from shopcensus.functions.dates import scrape_month
from shopcensus.sources.pruning import day_pruning_filter, month_pruning_filter
from shopcensus.sources.scratch import materialize
from shopcensus.sources.tables import append_if_absent
from shopcensus.streaming.job import StreamJob


class SnapshotLanding(StreamJob):
    """Appends valid rows to the `landed` Parquet directory and invalid rows to `quarantine`.

    Duplicates can arrive at any time, so each batch is deduplicated against the landed rows for the
    same days. `dropDuplicates` would have to keep a second copy of the whole table as state.
    """

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.landed = f"{output}/landed"
        self.quarantine = self.log("quarantine")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.quarantine.append(batch.filter(~is_usable()), batch_id)
        valid_df = (
            batch.filter(is_usable()).distinct().withColumn("yearmonth", scrape_month())
        )
        valid_df = materialize(valid_df, "usable")
        timestamp_col = "scraper_timestamp"
        pruning_filter = month_pruning_filter(valid_df) & day_pruning_filter(
            valid_df, timestamp_col, first=timestamp_col, last=timestamp_col
        )
        append_if_absent(
            valid_df,
            self.landed,
            self.schema.names,
            ["yearmonth"],
            among=pruning_filter,
        )

    def result(self) -> DataFrame:
        schema = StructType([*self.schema, StructField("yearmonth", StringType())])
        return self.spark.read.schema(schema).parquet(self.landed)
