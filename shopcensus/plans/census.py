"""The census pipeline, defining every table from the scraped inputs to the shop directory."""

from __future__ import annotations

from functools import cached_property
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from shopcensus.columns import LISTING_KEY
from shopcensus.operators import (
    directory,
    gaps,
    outliers,
    prices,
    revenue,
    rollup,
    sales,
    screening,
    seasonality,
)
from shopcensus.operators.groups import SkewAwareGroups
from shopcensus.operators.joins import broadcast_if_small
from shopcensus.operators.ledger import UNAUDITED_FILTER, AuditedFilter, RowFilter
from shopcensus.settings import DEFAULTS, Settings
from shopcensus.sources.inputs import Inputs
from shopcensus.sources.scratch import materialize

# Independent stages may be materialized concurrently from multiple threads.
_STORED_LOCK = Lock()


class Census:
    """The tables of one pipeline run, exposed as properties that build only their dependencies.

    Each table is a lazy DataFrame. The few with multiple downstream consumers are materialized
    once, in the shared checkpoint directory, when a dependent table is first accessed.
    """

    def __init__(self, inputs: Inputs, settings: Settings = DEFAULTS):
        self.inputs = inputs
        self.settings = settings
        self._stored: frozenset[str] = frozenset()
        self._ledgers: dict[str, AuditedFilter] = {}

    @classmethod
    def of(
        cls, spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
    ) -> Census:
        """Create a census from the Parquet tables in `input_dir`."""
        return cls(Inputs(spark, input_dir), settings)

    def use_stored(self, table: str, df: DataFrame) -> None:
        """Register `df` as the materialized copy of `table` for downstream tables to read."""
        if not isinstance(getattr(type(self), table, None), cached_property):
            raise ValueError(f"the census has no table {table!r}")
        setattr(self, table, df)
        with _STORED_LOCK:
            self._stored |= {table}

    def stored(self, table: str) -> DataFrame:
        """Return a materialized copy of `table` for repeated reads, computing it now if needed.

        Downstream tables first accessed after this call also read the materialized copy.
        """
        if table not in self._stored:
            self.use_stored(table, materialize(getattr(self, table), table))
        return getattr(self, table)

    def open_ledger(self, table: str) -> AuditedFilter:
        """Enable dropped-row counts for `table`. Must be called before the table is first accessed."""
        if table in vars(self):
            raise ValueError(f"{table} is already planned without a ledger")
        with _STORED_LOCK:
            self._ledgers = self._ledgers | {table: AuditedFilter()}
        return self._ledgers[table]

    def _screen(self, table: str) -> RowFilter:
        return self._ledgers.get(table, UNAUDITED_FILTER)

    # Monthly sales estimation.

    @cached_property
    def items(self) -> SkewAwareGroups:
        """Skew information for item ids, measured on the smallest available table."""
        if "monthly_sales" in self._stored:
            return rollup.item_groups(self.monthly_sales)
        return rollup.item_groups(self.inputs.snapshots)

    @property
    def listings(self) -> SkewAwareGroups:
        """Skew information for listings. A listing is treated as skewed if its item id is."""
        return SkewAwareGroups(LISTING_KEY, self.items.crowded, self.items.measured)

    @cached_property
    def monthly_rollup(self) -> DataFrame:
        tallies = rollup.scrape_tallies(
            self.inputs.snapshots, self._screen("monthly_rollup")
        )
        return rollup.roll_up(tallies, self.items)

    @cached_property
    def monthly_sales(self) -> DataFrame:
        return sales.monthly_sales(self.monthly_rollup, self.items, self.settings)

    @cached_property
    def gap_month_impute(self) -> DataFrame:
        row_filter = self._screen("gap_month_impute")
        return gaps.impute_gap_month(
            self.monthly_sales, self.items, self.settings, row_filter
        )

    # Outlier removal.

    @cached_property
    def sales_growth(self) -> DataFrame:
        if self.items.crowded is not None:
            # Imputation moves rows between item ids, so the skewed/non-skewed split cannot be
            # pushed down through it. Materialize it so that both branches don't recompute it.
            self.stored("gap_month_impute")
        return outliers.sales_growth(self.gap_month_impute, self.items)

    @cached_property
    def category_month_fences(self) -> DataFrame:
        return outliers.category_month_fences(
            self.stored("sales_growth"), self.settings
        )

    @cached_property
    def outlier_flags(self) -> DataFrame:
        return outliers.flag_outliers(
            self.stored("sales_growth"),
            broadcast_if_small(self.stored("category_month_fences")),
        )

    @cached_property
    def outlier_filter(self) -> DataFrame:
        return outliers.drop_outliers(
            self.outlier_flags, self._screen("outlier_filter")
        )

    # Listing and shop screening.

    @cached_property
    def item_seasonal_index(self) -> DataFrame:
        row_filter = self._screen("item_seasonal_index")
        return seasonality.item_seasonal_index(
            self.outlier_filter, self.settings, row_filter
        )

    @cached_property
    def item_seasonal_variance(self) -> DataFrame:
        return seasonality.item_seasonal_variance(self.item_seasonal_index)

    @cached_property
    def item_seasonal_profile(self) -> DataFrame:
        return seasonality.item_seasonal_profile(
            self.item_seasonal_index, self.item_seasonal_variance
        )

    @cached_property
    def item_activity_flags(self) -> DataFrame:
        is_profile_stored = "item_seasonal_profile" in self._stored
        index_df = (
            self.item_seasonal_profile
            if is_profile_stored
            else self.item_seasonal_index
        )
        return screening.item_activity_flags(index_df, self.settings)

    @cached_property
    def shop_activity_score(self) -> DataFrame:
        return screening.shop_activity_score(self.item_activity_flags)

    @cached_property
    def listing_variants(self) -> DataFrame:
        catalog = self.inputs.catalog
        row_filter = self._screen("listing_variants")
        return screening.listing_variants(
            catalog, self.outlier_filter, self.settings, row_filter
        )

    @cached_property
    def recycled_listing_flags(self) -> DataFrame:
        return screening.recycled_listing_flags(self.listing_variants, self.settings)

    @cached_property
    def listing_votes(self) -> DataFrame:
        return screening.listing_votes(self.recycled_listing_flags)

    @cached_property
    def shop_identity_score(self) -> DataFrame:
        has_stored_scores = "listing_votes" in self._stored
        scores = (
            self.listing_votes if has_stored_scores else self.recycled_listing_flags
        )
        return screening.shop_identity_score(scores)

    @cached_property
    def active_shops(self) -> DataFrame:
        return screening.active_shops(
            self.shop_activity_score, self.shop_identity_score
        )

    @cached_property
    def active_items(self) -> DataFrame:
        activity_flags = self.stored("item_activity_flags")
        has_stored_flags = "recycled_listing_flags" in self._stored
        recycled_flags = (
            self.recycled_listing_flags
            if has_stored_flags
            else self.stored("listing_votes")
        )
        return screening.active_items(self.active_shops, activity_flags, recycled_flags)

    @cached_property
    def active_item_months(self) -> DataFrame:
        row_filter = self._screen("active_item_months")
        return screening.active_item_months(
            self.outlier_filter,
            self.active_items,
            self.listings,
            self.settings,
            row_filter,
        )

    # Revenue and price profiling.

    @cached_property
    def shop_monthly_revenue(self) -> DataFrame:
        return revenue.shop_monthly_revenue(self.active_item_months)

    @cached_property
    def shop_seasonal_index(self) -> DataFrame:
        return revenue.shop_seasonal_index(self.shop_monthly_revenue)

    @cached_property
    def shop_revenue_variance(self) -> DataFrame:
        facts = self.stored("active_item_months")
        return revenue.shop_revenue_variance(facts, self.shop_seasonal_index)

    @cached_property
    def item_price_range(self) -> DataFrame:
        row_filter = self._screen("item_price_range")
        return prices.item_price_range(
            self.shop_revenue_variance, self.settings, row_filter
        )

    @cached_property
    def price_anomaly_flags(self) -> DataFrame:
        row_filter = self._screen("price_anomaly_flags")
        return prices.price_anomaly_flags(
            self.item_price_range, self.settings, row_filter
        )

    @cached_property
    def shop_revenue_volatility(self) -> DataFrame:
        return revenue.shop_revenue_volatility(self.stored("price_anomaly_flags"))

    @cached_property
    def clean_item_months(self) -> DataFrame:
        row_filter = self._screen("clean_item_months")
        return prices.clean_item_months(
            self.price_anomaly_flags, self.settings, row_filter
        )

    # Publishing.

    @cached_property
    def counted_months(self) -> DataFrame:
        """`clean_item_months` without the shop variance, which requires a join and filters no rows."""
        if "clean_item_months" in self._stored:
            return self.clean_item_months.drop("variance")
        return prices.filter_price_anomalies(self.active_item_months, self.settings)

    @cached_property
    def shop_turnover(self) -> DataFrame:
        return directory.shop_turnover(self.counted_months, self.settings)

    @cached_property
    def shop_directory(self) -> DataFrame:
        return directory.shop_directory(self.shop_turnover, self.inputs.profiles)
