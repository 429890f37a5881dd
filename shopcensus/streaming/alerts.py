"""Streaming alerts raised as soon as a listing would fail one of the census screening rules."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, row_number, when

from shopcensus.columns import LISTING_KEY, SCRAPE_KEY
from shopcensus.functions.exact import range_percent
from shopcensus.functions.logic import all_of, first_matching_label, all_not_null
from shopcensus.operators.joins import lookup_join, with_keys_of
from shopcensus.operators.screening import recycling_thresholds
from shopcensus.settings import DEFAULTS, Settings
from shopcensus.sources import schemas
from shopcensus.sources.scratch import materialize
from shopcensus.streaming.job import StreamJob


class _ListingAlerts(StreamJob):
    """Maintains one row per listing in `alerts`. Conditions are monotonic, so no alert is retracted."""

    def __init__(self, spark: SparkSession, output: str, settings: Settings = DEFAULTS):
        super().__init__(spark, output)
        self.settings = settings
        self.alerts = self.table("alerts", LISTING_KEY, bucket_by=LISTING_KEY)

    def result(self) -> DataFrame:
        return self.alerts.read()


class PriceSwings(_ListingAlerts):
    """Alerts on listings whose price range would get them flagged or dropped.

    The streaming state is the minimum and maximum price of each listing.
    """

    output_mode = "update"

    def prepare(self, stream: DataFrame) -> DataFrame:
        range_pct = col("perc_range")
        severity = first_matching_label(
            {"drop": range_pct > self.settings.price_range_drop}, "flag"
        )
        return (
            stream.filter(all_not_null(*LISTING_KEY) & (col("price") > 0))
            .groupBy(*LISTING_KEY)
            .agg(F.min("price").alias("min_price"), F.max("price").alias("max_price"))
            .withColumn("perc_range", range_percent(col("min_price"), col("max_price")))
            .filter(range_pct >= self.settings.price_range_flag)
            .withColumn("severity", severity)
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.alerts.upsert(batch)


class RecycledListings(_ListingAlerts):
    """Alerts on listings with enough distinct titles and categories to count as recycled.

    A value is logged only if it is new for the listing or predates its logged timestamp, so the log
    grows with distinct values rather than scrapes. A threshold of n is reached when the nth distinct
    value first appears, and `recycled_at` is the time at which the last threshold is reached.
    """

    schema = schemas.CATALOG

    def __init__(self, spark: SparkSession, output: str, settings: Settings = DEFAULTS):
        super().__init__(spark, output, settings)
        self.sightings = self.log("sightings", LISTING_KEY, bucket_by=LISTING_KEY)
        self.limits = {
            field: n for field, n in sorted(recycling_thresholds(settings).items()) if n
        }

    def prepare(self, stream: DataFrame) -> DataFrame:
        values_df = stream.filter(all_not_null(*SCRAPE_KEY)).unpivot(
            SCRAPE_KEY, list(self.limits), "field", "value"
        )
        return values_df.filter(all_not_null("value")).withColumnRenamed(
            "scraper_timestamp", "seen_at"
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        first_seen_df = materialize(self._first_sightings(batch), "sightings")
        logged_df = first_seen_df.limit(0)
        if self.sightings.exists():
            logged_df = materialize(self.sightings.matching(first_seen_df), "logged")
        logged_times_df = logged_df.withColumnRenamed("seen_at", "logged_at")
        joined_df = lookup_join(
            first_seen_df, logged_times_df, [*LISTING_KEY, "field", "value"]
        )
        earliest_df = joined_df.groupBy(*first_seen_df.columns).agg(
            F.min("logged_at").alias("logged_at")
        )
        updates_df = earliest_df.filter(
            "logged_at IS NULL OR seen_at < logged_at"
        ).drop("logged_at")
        appended_df = self.sightings.append(updates_df, batch_id)
        values_df = self._first_sightings(
            with_keys_of(logged_df, appended_df, LISTING_KEY).unionByName(appended_df)
        )
        self.alerts.upsert(
            self._counts(values_df).join(self._times(values_df), LISTING_KEY)
        )

    @staticmethod
    def _first_sightings(values_df: DataFrame) -> DataFrame:
        return values_df.groupBy(*LISTING_KEY, "field", "value").agg(
            F.min("seen_at").alias("seen_at")
        )

    def _counts(self, values_df: DataFrame) -> DataFrame:
        # Count `seen_at` so that this reads the same columns as `_times` and Spark reuses the shuffle.
        seen_at_by_field = {
            field: when(col("field") == field, col("seen_at")) for field in self.limits
        }
        counts_df = values_df.groupBy(*LISTING_KEY).agg(
            *(
                count(seen_at).alias(f"c_{field}")
                for field, seen_at in seen_at_by_field.items()
            )
        )
        return counts_df.filter(
            all_of(col(f"c_{field}") >= n for field, n in self.limits.items())
        )

    def _times(self, values_df: DataFrame) -> DataFrame:
        row_num = row_number().over(
            Window.partitionBy(*LISTING_KEY, "field").orderBy("seen_at")
        )
        # A constant bound on the row number lets Spark apply the limit in each task before the shuffle.
        earliest_df = values_df.withColumn("place", row_num).filter(
            col("place") <= max(self.limits.values())
        )
        threshold = coalesce(
            *(when(col("field") == name, n) for name, n in self.limits.items())
        )
        threshold_reached_at = when(col("place") == threshold, col("seen_at"))
        return earliest_df.groupBy(*LISTING_KEY).agg(
            F.max(threshold_reached_at).alias("recycled_at")
        )
