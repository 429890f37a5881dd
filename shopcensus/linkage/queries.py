"""History and linkage queries, each computed from a directory of Parquet inputs."""

from pyspark.sql import DataFrame, SparkSession

from shopcensus.columns import SCRAPE_KEY
from shopcensus.linkage import products, shared_titles
from shopcensus.sources.inputs import Inputs


def relisted_item_families(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the families of listings that a shop relisted under new item ids."""
    return shared_titles.find_relisted_families(Inputs(spark, input_dir).catalog)


def linked_shop_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return groups of shops that share rare titles and may therefore be the same business."""
    return shared_titles.find_linked_shop_groups(Inputs(spark, input_dir).catalog)


def same_product_matching(spark: SparkSession, input_dir: str) -> DataFrame:
    """Match listings to products across shops and compare each price with the product's median."""
    inputs = Inputs(spark, input_dir)
    return products.compare_product_prices(inputs.catalog, inputs.snapshots)
