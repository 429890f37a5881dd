"""Helpers for building small test DataFrames and collecting their values."""

from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shopcensus import Census, Inputs
from shopcensus.settings import DEFAULTS, Settings
from shopcensus.sources import schemas

FACTS_SCHEMA = (
    "shop_id long, item_id long, parent_name string, sub_name string, sub_sub_name string, "
    "yearmonth string, price double, m_sold_adj_final double, omset double"
)
_DEFAULT_VALUES = {
    "shop_id": 1,
    "item_id": 1,
    "parent_name": "Home",
    "sub_name": "Pots",
    "sub_sub_name": "Steel",
    "yearmonth": "202001",
    "price": 1000.0,
}


def at(text: str | None) -> datetime | None:
    """Parse a string like '2020-01-11' or '2020-01-11 08:30' as a UTC timestamp."""
    return text and datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def make_scrape(
    timestamp: str | None, sold: int | None, lifetime_sold: int | None, **other: object
) -> dict:
    return {
        "scraper_timestamp": at(timestamp),
        "sold": sold,
        "sold_historical": lifetime_sold,
        **other,
    }


def make_catalog_entry(
    timestamp: str | None, name: str | None, **other: object
) -> dict:
    return {"scraper_timestamp": at(timestamp), "name": name, **other}


def table(spark: SparkSession, schema: StructType | str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame whose rows default to the same listing, category, month and price."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_table = pa.Table.from_pylist(
        [_DEFAULT_VALUES | row for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(arrow_table, schema)


def make_census(
    spark: SparkSession, *scrapes: dict, settings: Settings = DEFAULTS
) -> Census:
    snapshots_df = table(spark, schemas.SNAPSHOTS, list(scrapes))
    return Census(Inputs(spark, listing_snapshots=snapshots_df), settings)


def values(df: DataFrame, *columns: str) -> list:
    """Collect columns as sorted tuples, or a single column as sorted values, with nulls first."""
    rows = [tuple(row.values()) for row in df.select(*columns).toArrow().to_pylist()]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows
