"""Crawl monitoring: shop visit frequency and coverage per province."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    sequence,
    unix_micros,
    unix_seconds,
    when,
)

from shopcensus.columns import LISTING_KEY, SHOP_KEY
from shopcensus.functions import dates
from shopcensus.functions.logic import all_not_null
from shopcensus.operators.directory import home_provinces
from shopcensus.operators.joins import lookup_join, union_all, with_keys_of
from shopcensus.sources.pruning import day_pruning_filter
from shopcensus.sources.scratch import materialize
from shopcensus.sources.tables import is_bulk
from shopcensus.streaming.job import StreamJob

# Time slots per partition of the partial aggregate log: ten days at the default session gap.
_SLOTS_PER_PARTITION = 480


class CrawlVisits(StreamJob):
    """Sessionizes each shop's scrapes into the `visits` table, splitting on gaps above `gap_minutes`.

    The largest shop may be crawled continuously, so scrapes are never sorted per shop. Instead they
    are pre-aggregated into time slots as long as the session gap. A slot cannot span two visits, so
    only the slots need merging, and their number per shop is bounded by elapsed time.
    """

    def __init__(self, spark: SparkSession, output: str, gap_minutes: int = 30):
        super().__init__(spark, output)
        self.pause_micros = gap_minutes * 60 * dates.MICROS_PER_SECOND
        slot_partition = floor(col("slot") / _SLOTS_PER_PARTITION)
        self.tallies = self.log("tallies", ["slot", *SHOP_KEY], slot_partition)
        month = dates.month_key(dates.utc_date("visit_start"))
        self.visits = self.table("visits", ["visit_start", *SHOP_KEY], month)

    def _slot(self, timestamp_col: str) -> Column:
        return floor(
            unix_seconds(timestamp_col) / (self.pause_micros // dates.MICROS_PER_SECOND)
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        valid_df = stream.filter(all_not_null(*SHOP_KEY, "scraper_timestamp"))
        return valid_df.select(*LISTING_KEY, col("scraper_timestamp").alias("time"))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        partial_aggs_df = batch.groupBy(
            *LISTING_KEY, self._slot("time").alias("slot")
        ).agg(
            F.min("time").alias("first"),
            F.max("time").alias("last"),
            count("*").alias("scrapes"),
        )
        appended_df = self.tallies.append(partial_aggs_df, batch_id, is_bulk(batch))
        intervals_df = materialize(self._affected_spans(appended_df), "spans")
        slot = explode(sequence(self._slot("first"), self._slot("last"))).alias("slot")
        slots_df = intervals_df.select(*SHOP_KEY, "visit_start", slot).distinct()
        counts_df = (
            lookup_join(
                self.tallies.near(slots_df), slots_df, [*SHOP_KEY, "slot"], "inner"
            )
            .groupBy(*SHOP_KEY, "visit_start")
            .agg(
                F.sum("scrapes").alias("scrapes"),
                count_distinct("item_id").alias("listings"),
            )
        )
        # Take end times from the intervals to avoid shuffling timestamps with the many partial aggregates.
        visit_ends_df = intervals_df.groupBy(*SHOP_KEY, "visit_start").agg(
            F.max("last").alias("visit_end")
        )
        visits_df = visit_ends_df.join(counts_df, [*SHOP_KEY, "visit_start"])
        superseded_df = intervals_df.filter("NOT is_new").select(
            *SHOP_KEY, col("first").alias("visit_start")
        )
        self.visits.upsert(visits_df, remove=superseded_df)

    def _affected_spans(self, appended_df: DataFrame) -> DataFrame:
        """Return the new slots and the stored visits they merge with, labelled by merged `visit_start`."""
        intervals_df = appended_df.groupBy(*SHOP_KEY, "slot").agg(
            F.min("first").alias("first"), F.max("last").alias("last")
        )
        if self.visits.exists():
            # A slot ends within one gap of its first scrape, and can merge with visits one gap beyond that.
            margin_seconds = 2 * self.pause_micros // dates.MICROS_PER_SECOND
            pruning_filter = day_pruning_filter(
                appended_df, "first", "visit_start", "visit_end", margin_seconds
            )
            existing_df = with_keys_of(
                self.visits.read().filter(pruning_filter), appended_df, SHOP_KEY
            )
            bound_cols = col("visit_start").alias("first"), col("visit_end").alias(
                "last"
            )
            intervals_df = union_all(
                [intervals_df, existing_df.select(*SHOP_KEY, *bound_cols)]
            )

        shop_window = Window.partitionBy(*SHOP_KEY).orderBy("first")
        prev_max_end = F.max("last").over(
            shop_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_same_visit = (
            unix_micros("first") - unix_micros(prev_max_end) <= self.pause_micros
        )
        return (
            intervals_df.withColumn("is_new", all_not_null("slot"))
            .withColumn("opens", when(is_same_visit, None).otherwise(col("first")))
            .withColumn("visit_start", F.max("opens").over(shop_window))
            .withColumn(
                "affected",
                F.max("is_new").over(Window.partitionBy(*SHOP_KEY, "visit_start")),
            )
            .filter("affected")
        )

    def result(self) -> DataFrame:
        return self.visits.read()


class ProvinceCoverage(StreamJob):
    """Maintains the `coverage` table: scrapes, shops and incomplete scrapes per province and UTC day.

    Each batch is logged as one partial aggregate per shop and day, and the affected days are
    recomputed. This keeps distinct shop counts exact without collecting a province's shops in one place.
    """

    def __init__(self, spark: SparkSession, output: str, profiles: DataFrame):
        super().__init__(spark, output)
        self.provinces = home_provinces(profiles)
        self.tallies = self.log(
            "tallies", ["scrape_date"], dates.month_key("scrape_date")
        )
        self.coverage = self.table(
            "coverage", ["scrape_date"], dates.month_key("scrape_date")
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(
            *SHOP_KEY,
            dates.utc_date("scraper_timestamp").alias("scrape_date"),
            (~all_not_null("sold", "sold_historical", "price")).alias("is_incomplete"),
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        partial_aggs_df = batch.groupBy(*SHOP_KEY, "scrape_date").agg(
            count("*").alias("scrapes"),
            count_if("is_incomplete").alias("incomplete"),
        )
        affected_df = self.tallies.matching(
            self.tallies.append(partial_aggs_df, batch_id)
        )
        self.coverage.upsert(
            lookup_join(affected_df, self.provinces, SHOP_KEY)
            .groupBy("provinsi", "scrape_date")
            .agg(
                F.sum("scrapes").alias("scrapes"),
                count_distinct("shop_id").alias("shops"),
                F.sum("incomplete").alias("incomplete"),
            )
        )

    def result(self) -> DataFrame:
        return self.coverage.read()
