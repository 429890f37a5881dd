"""Query entry points that run each audit on a folder of Parquet inputs."""

from pyspark.sql import DataFrame, SparkSession

from shopcensus.audits import backtest, counters, masking, screens
from shopcensus.audits.inputs import (
    compute_key_coverage,
    compute_month_coverage,
    build_quality_report,
)
from shopcensus.audits.phantom_sales import compute_phantom_sales
from shopcensus.audits.spellings import standardize_spellings
from shopcensus.columns import CATEGORY_COLS, LOCATION_COLS
from shopcensus.operators.joins import union_all
from shopcensus.plans.census import Census
from shopcensus.sources.inputs import CENSUS_INPUTS, Inputs


def input_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count nulls, blanks, distinct values and duplicate rows in the three census inputs."""
    inputs = Inputs(spark, folder)
    return build_quality_report({name: inputs.table(name) for name in CENSUS_INPUTS})


def source_key_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count, per shop, the listings and profiles the census would silently drop or duplicate."""
    inputs = Inputs(spark, folder)
    return compute_key_coverage(inputs.snapshots, inputs.catalog, inputs.profiles)


def crawl_month_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of existing listings that were scraped in each month."""
    return compute_month_coverage(Inputs(spark, folder).snapshots)


def category_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Map each category to its standard spelling; variants otherwise get separate outlier fences."""
    inputs = Inputs(spark, folder)
    all_listings = union_all(
        [inputs.snapshots, inputs.catalog, inputs.catalog_delivery]
    )
    return standardize_spellings(all_listings, CATEGORY_COLS)


def place_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Map each profile location to its standard spelling; variants otherwise get separate totals."""
    return standardize_spellings(Inputs(spark, folder).profiles, LOCATION_COLS)


def counter_reset_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each lifetime counter drop as a transient glitch, a reset or still open."""
    return counters.find_counter_drops(Inputs(spark, folder).snapshots)


def counter_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Return each counter reading with its repaired value and units sold since the previous one."""
    return counters.repair_counters(Inputs(spark, folder).snapshots)


def shop_phantom_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each shop's units and revenue from raw and repaired counters."""
    return compute_phantom_sales(Census.of(spark, folder))


def elapsed_time_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly units by prorating counter increases over the time between scrapes."""
    return counters.elapsed_time_sales(Inputs(spark, folder).snapshots)


def gap_split_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the gap split error per top-level category by holding out June 2020."""
    return backtest.backtest_gap_split(Census.of(spark, folder), hidden_month="202006")


def screening_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the rows, listings, shops and revenue remaining after each filter."""
    return screens.screening_funnel(Census.of(spark, folder))


def shop_exclusion_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Report why each scraped shop is included in or excluded from the directory."""
    return screens.get_shop_exclusion_reasons(Census.of(spark, folder))


def listing_exclusion_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Report which filter, if any, excluded each scraped listing from its shop's turnover."""
    return screens.get_listing_exclusion_reasons(Census.of(spark, folder))


def threshold_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Count steady listings and active shops across a grid of activity thresholds."""
    return screens.threshold_sensitivity(Census.of(spark, folder))


def iterated_price_fences(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the price fences after repeating the outlier filter until it converges."""
    return masking.compute_iterated_price_fences(
        Census.of(spark, folder).gap_month_impute
    )
