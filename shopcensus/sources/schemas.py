"""Schemas of the scraper's tables. Keys are not enforced, and all columns are nullable."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from shopcensus.columns import CATEGORY_COLS, LISTING_KEY, PROFILE_COLS, SHOP_KEY


def _fields(data_type: DataType, *names: str) -> list[StructField]:
    return [StructField(name, data_type) for name in names]


_LISTING_FIELDS = _fields(LongType(), *LISTING_KEY) + _fields(
    StringType(), *CATEGORY_COLS
)
_SALES_FIELDS = _fields(LongType(), "sold", "sold_historical") + _fields(
    DoubleType(), "price"
)
_PROFILE_FIELDS = _fields(LongType(), *SHOP_KEY) + _fields(StringType(), *PROFILE_COLS)
_TIME_FIELDS = _fields(TimestampType(), "scraper_timestamp")

SNAPSHOTS = StructType(_LISTING_FIELDS + _SALES_FIELDS + _TIME_FIELDS)
CATALOG = StructType(_LISTING_FIELDS + _fields(StringType(), "name") + _TIME_FIELDS)
PROFILES = StructType(_PROFILE_FIELDS)
RECRAWLS = StructType(_PROFILE_FIELDS + _TIME_FIELDS)
CRAWL_LINES = StructType(
    _fields(LongType(), "line_id") + _fields(StringType(), "file_name", "raw_line")
)
