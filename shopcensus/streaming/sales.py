"""Incremental updates of the monthly rollup and sales estimates as scrapes arrive."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import approx_count_distinct, count, xxhash64

from shopcensus.columns import ITEM_KEY, LISTING_MONTH_KEY, MONTHLY_ROW_KEY
from shopcensus.jobs.deliveries import upsert_sales_estimates
from shopcensus.operators import rollup
from shopcensus.operators.groups import SkewAwareGroups
from shopcensus.operators.membership import approx_semi_join
from shopcensus.settings import DEFAULTS, Settings
from shopcensus.sources.tables import is_bulk
from shopcensus.streaming.job import StreamJob


def _merge_if_reduced_by_half(partial_aggs_df: DataFrame) -> DataFrame:
    """Merge partial aggregates only if that removes about half the rows or more, to justify the shuffle."""
    approx_group_count = approx_count_distinct(xxhash64(*MONTHLY_ROW_KEY, "price"))
    (should_merge,) = partial_aggs_df.agg(2 * approx_group_count <= count("*")).first()
    merged_df = rollup.merge_tallies(partial_aggs_df)
    return merged_df if should_merge else partial_aggs_df.to(merged_df.schema)


class _MonthlyPartialAggregates(StreamJob):
    """Logs each batch as partial aggregates per price, so that monthly medians can be computed exactly."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.tallies = self.log(
            "tallies", LISTING_MONTH_KEY, "yearmonth", bucket_by=ITEM_KEY
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return rollup.scrape_tallies(stream)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        in_place = is_bulk(batch)
        partial_aggs_df = (
            _merge_if_reduced_by_half(batch)
            if in_place
            else rollup.merge_tallies(batch)
        )
        appended_df = self.tallies.append(partial_aggs_df, batch_id, in_place)
        affected_df = self.touched_by(appended_df)
        self.publish(
            rollup.roll_up(affected_df, SkewAwareGroups.measure(affected_df, ITEM_KEY)),
            appended_df,
        )

    def touched_by(self, appended_df: DataFrame) -> DataFrame:
        """Return all logged partial aggregates for the listing-months to be recomputed."""
        return self.tallies.matching(appended_df)

    @abstractmethod
    def publish(self, rollup_df: DataFrame, appended_df: DataFrame) -> None:
        """Write the output derived from the recomputed rollup of the listing-months in `appended_df`."""


class MonthlyRollup(_MonthlyPartialAggregates):
    """Maintains the `monthly_rollup` table as the rollup of all scrapes received so far."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.rollup = self.table(
            "monthly_rollup", LISTING_MONTH_KEY, "yearmonth", bucket_by=ITEM_KEY
        )

    def touched_by(self, appended_df: DataFrame) -> DataFrame:
        # False positives are harmless: recomputing an unaffected month upserts identical rows.
        return approx_semi_join(
            self.tallies.near(appended_df), appended_df, LISTING_MONTH_KEY
        )

    def publish(self, rollup_df: DataFrame, appended_df: DataFrame) -> None:
        self.rollup.upsert(rollup_df)

    def result(self) -> DataFrame:
        return self.rollup.read()


class MonthlySales(_MonthlyPartialAggregates):
    """Maintains the `monthly_sales` table with the estimates from all scrapes received so far.

    A scrape affects its own month and the previous and next observed months, however distant. The
    full series of each item id in the batch is therefore re-estimated, combining its recomputed
    months with its other stored months.
    """

    def __init__(self, spark: SparkSession, output: str, settings: Settings = DEFAULTS):
        super().__init__(spark, output)
        self.settings = settings
        self.estimates = self.table("monthly_sales", ITEM_KEY, bucket_by=ITEM_KEY)

    def publish(self, rollup_df: DataFrame, appended_df: DataFrame) -> None:
        upsert_sales_estimates(self.estimates, rollup_df, appended_df, self.settings)

    def result(self) -> DataFrame:
        return self.estimates.read().select(
            *MONTHLY_ROW_KEY, "price", "m_sold", "m_sold_adj", "omset"
        )
