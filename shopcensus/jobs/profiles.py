"""Upserts of recrawled shop profiles, keeping the latest profile per shop."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct

from shopcensus.columns import PROFILE_COLS, SHOP_KEY
from shopcensus.functions.logic import first_matching_label, all_not_null
from shopcensus.sources.tables import Table, append_if_absent

# Sort order for deduplicating a shop's profiles: the greatest row is kept, and nulls sort lowest.
_PRECEDENCE_COLS = ["recrawled", "scraper_timestamp", *PROFILE_COLS]


def profile_table(spark: SparkSession, store: str) -> Table:
    """Return the shop profile table, which includes each profile's recrawl flag and timestamp."""
    return Table(spark, f"{store}/shop_profiles", SHOP_KEY, bucket_by=SHOP_KEY)


def to_initial_profiles(profiles: DataFrame) -> DataFrame:
    """Convert the original profiles to the profile table's schema."""
    recrawl_defaults = {
        "scraper_timestamp": lit(None).cast("timestamp_ltz"),
        "recrawled": lit(False),
    }
    return profiles.withColumns(recrawl_defaults)


def upsert_profiles(
    table: Table, recrawls: DataFrame, quarantine_path: str
) -> DataFrame:
    """Upsert the latest profile for each shop and quarantine rows with a null shop id.

    Returns the updated table with each shop's `action`: 'insert', 'update' or 'keep'.
    """
    stored = table.read()
    incoming = recrawls.withColumns({"recrawled": lit(True), "incoming": lit(True)})
    candidates = stored.withColumn("incoming", lit(False)).unionByName(incoming)
    null_key_rows = candidates.filter(~all_not_null(*SHOP_KEY)).select(stored.columns)
    append_if_absent(null_key_rows, quarantine_path, key=stored.columns)

    latest_per_shop = (
        candidates.filter(all_not_null(*SHOP_KEY))
        .groupBy(*SHOP_KEY)
        .agg(
            F.max(struct(*_PRECEDENCE_COLS)).alias("winner"),
            count_if("incoming").alias("incoming_rows"),
            count_if(~col("incoming")).alias("stored_rows"),
        )
    )
    updates = latest_per_shop.filter("incoming_rows > 0 OR stored_rows > 1")
    table.upsert(
        updates.select(*SHOP_KEY, "winner.*").select(stored.columns),
        remove=null_key_rows,
    )

    cases = {"insert": col("stored_rows") == 0, "keep": col("incoming_rows") == 0}
    actions = latest_per_shop.select(
        *SHOP_KEY, first_matching_label(cases, otherwise="update").alias("action")
    )
    return table.read().drop("recrawled").join(actions, SHOP_KEY)
