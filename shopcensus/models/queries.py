"""Entry points that train and apply each model on the Parquet inputs in a folder."""

from pyspark.sql import DataFrame, SparkSession

from shopcensus.models import shops, titles, units
from shopcensus.plans.census import Census
from shopcensus.settings import DEFAULTS
from shopcensus.sources.inputs import Inputs


def title_category_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each listing's top-level category from its title."""
    return titles.predict_categories(Inputs(spark, folder).catalog)


def listing_price_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return each listing's actual price and the price predicted from its title and category."""
    inputs = Inputs(spark, folder)
    return titles.expected_prices(inputs.catalog, inputs.snapshots)


def units_forecast_model(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each listing's 30-day sales for the month after the reporting period."""
    return units.forecast_units(Inputs(spark, folder).snapshots, DEFAULTS.last_month)


def gap_month_model(spark: SparkSession, folder: str) -> DataFrame:
    """Impute units sold for each one-month gap from the scrapes in the adjacent months."""
    return units.impute_units(Inputs(spark, folder).snapshots)


def shop_exit_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict, as of September 2020, the probability that each shop churns by January 2021."""
    return shops.exit_risk(
        Inputs(spark, folder).snapshots, "202009", gone_by_month="202101"
    )


def shop_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster active shops into six segments by their monthly revenue distribution."""
    return shops.revenue_segments(Census.of(spark, folder).counted_months)
