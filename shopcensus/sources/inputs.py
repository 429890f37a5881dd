"""Input tables from the scraper, validated against their declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, count, isnull, shiftright, xxhash64
from pyspark.sql.types import StructType

from shopcensus.sources import schemas

TABLE_SCHEMAS = {
    "listing_snapshots": schemas.SNAPSHOTS,
    "listing_catalog": schemas.CATALOG,
    "shop_profiles": schemas.PROFILES,
    "snapshot_delivery": schemas.SNAPSHOTS,
    "catalog_delivery": schemas.CATALOG,
    "profile_recrawls": schemas.RECRAWLS,
    "crawl_lines": schemas.CRAWL_LINES,
}
CENSUS_INPUTS = ("listing_snapshots", "listing_catalog", "shop_profiles")


class SchemaError(ValueError):
    """Raised when an input column is missing or has the wrong type."""


def enforce_schema(df: DataFrame, schema: StructType, name: str) -> DataFrame:
    """Select the schema's columns from `df` without casting. Raise `SchemaError` on a mismatch."""
    actual_types = dict(df.dtypes)
    errors = []
    for field in schema:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"{field.name} is missing")
        elif actual_types[field.name] != expected_type:
            errors.append(
                f"{field.name} is {actual_types[field.name]}, not {expected_type}"
            )
    if errors:
        raise SchemaError(f"{name}: {'; '.join(errors)}")
    return df if df.columns == schema.names else df.select(schema.names)


def digest(df: DataFrame) -> str:
    """Compute a checksum that is independent of row order and partitioning. Requires a full scan."""
    df = df.toDF(*(f"_{index}" for index in range(len(df.columns))))
    # xxhash64 skips nulls, so also hash each column's null indicator.
    row_hashes = df.select(
        xxhash64(*df.columns, *map(isnull, df.columns)).alias("hash")
    )
    totals = row_hashes.agg(
        count("*"), bit_xor("hash"), F.sum(shiftright("hash", 44))
    ).first()
    return "-".join(f"{(total or 0) % 2**64:x}" for total in totals)


class Inputs:
    """The input tables of a run, each loaded and validated on first use.

    A table is read from `<folder>/<table name>.parquet`, which may be a file or a folder. To use
    another source, pass a DataFrame under the table's name, such as
    `shop_profiles=spark.table("crm.shops")`.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, **tables: DataFrame
    ):
        if unknown := sorted(tables.keys() - TABLE_SCHEMAS.keys()):
            raise ValueError(f"unknown input tables: {', '.join(unknown)}")
        self.spark = spark
        self._folder = folder
        self._opened = {
            name: enforce_schema(df, TABLE_SCHEMAS[name], name)
            for name, df in tables.items()
        }

    def table(self, name: str) -> DataFrame:
        """Return an input table by name."""
        if name not in self._opened:
            if self._folder is None:
                raise ValueError(
                    f"{name} is needed, but neither it nor a folder was given"
                )
            df = self.spark.read.parquet(f"{self._folder}/{name}.parquet")
            self._opened[name] = enforce_schema(df, TABLE_SCHEMAS[name], name)
        return self._opened[name]

    def check(self, *names: str) -> None:
        """Validate the named tables up front to fail fast rather than hours into a job."""
        for name in names:
            self.table(name)

    def fingerprint(self, name: str) -> str:
        """Return the `digest` of an input table's rows."""
        return digest(self.table(name))

    @property
    def snapshots(self) -> DataFrame:
        """One row per scrape of a listing, with its sales counters and price."""
        return self.table("listing_snapshots")

    @property
    def catalog(self) -> DataFrame:
        """The titles and categories of listings as scraped over time."""
        return self.table("listing_catalog")

    @property
    def profiles(self) -> DataFrame:
        """The name, location and type of each shop."""
        return self.table("shop_profiles")

    @property
    def delivery(self) -> DataFrame:
        """The next batch of snapshots: new, late-arriving and redelivered scrapes."""
        return self.table("snapshot_delivery")

    @property
    def catalog_delivery(self) -> DataFrame:
        """The catalog rows that accompany the delivery."""
        return self.table("catalog_delivery")

    @property
    def recrawls(self) -> DataFrame:
        """Recrawled shop profiles."""
        return self.table("profile_recrawls")

    @property
    def crawl_lines(self) -> DataFrame:
        """The scraper's raw text output, one row per line."""
        return self.table("crawl_lines")
