"""Phantom sales: estimated revenue caused only by a counter dropping and then recovering."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide

from shopcensus.audits.counters import with_repaired_counters
from shopcensus.columns import SHOP_KEY
from shopcensus.functions.dates import in_period
from shopcensus.functions.logic import all_not_null
from shopcensus.operators.joins import outer_join_all
from shopcensus.plans.census import Census
from shopcensus.sources.inputs import Inputs


def compute_phantom_sales(census: Census) -> DataFrame:
    """Compare each shop's unfiltered units and revenue from raw and repaired counters.

    Totals cover the reporting period. `phantom_share` is the fraction of raw revenue removed by the
    repair, or null if there is no raw revenue.
    """

    def compute_shop_totals(source_census: Census, prefix: str) -> DataFrame:
        sales = source_census.monthly_sales.filter(
            all_not_null(*SHOP_KEY) & in_period(census.settings)
        )
        return sales.groupBy(*SHOP_KEY).agg(
            F.sum("m_sold_adj").alias(f"{prefix}_units"),
            F.sum("omset").alias(f"{prefix}_revenue"),
        )

    repaired_snapshots = with_repaired_counters(census.inputs.snapshots)
    repaired_census = Census(
        Inputs(census.inputs.spark, listing_snapshots=repaired_snapshots),
        census.settings,
    )
    comparison = outer_join_all(
        SHOP_KEY,
        compute_shop_totals(census, "raw"),
        compute_shop_totals(repaired_census, "repaired"),
    )
    return comparison.withColumn(
        "phantom_share", 1 - try_divide("repaired_revenue", "raw_revenue")
    )
