"""Linkage of listings and shops through shared titles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    lit,
    trim,
    when,
    zeroifnull,
)

from shopcensus.columns import LISTING_KEY, SHOP_KEY
from shopcensus.functions.dates import in_period, scrape_month
from shopcensus.functions.logic import all_not_null
from shopcensus.functions.text import normalize_title
from shopcensus.operators.components import connected_components
from shopcensus.operators.joins import lookup_join, outer_join_all
from shopcensus.settings import DEFAULTS, Settings
from shopcensus.sources.scratch import materialize


def find_relisted_families(
    catalog: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Group each shop's listings that ever shared a title, directly or transitively.

    `family_id` is the family's smallest item id, and `family_months` counts the months of the period
    in which any member was scraped. Each listing is linked only to the smallest item id with the
    same title, so the number of edges per title is linear in its listings.
    """
    listings = catalog.filter(all_not_null(*LISTING_KEY))
    normalized_titles = listings.select(
        *LISTING_KEY, normalize_title("name").alias("title")
    ).distinct()
    titles = materialize(normalized_titles.filter(col("title") != ""), "titles")
    shared_titles = (
        titles.groupBy(*SHOP_KEY, "title")
        .agg(F.min("item_id").alias("a"), count("*").alias("listings"))
        .filter("listings > 1")
    )
    linked_listings = lookup_join(titles, shared_titles, [*SHOP_KEY, "title"], "inner")
    edges = linked_listings.select(*SHOP_KEY, "a", col("item_id").alias("b"))
    families = connected_components(edges, within=SHOP_KEY).withColumnRenamed(
        "node", "item_id"
    )

    listing_months = listings.withColumn("yearmonth", scrape_month()).select(
        *LISTING_KEY, when(in_period(settings), col("yearmonth")).alias("yearmonth")
    )
    members = materialize(
        listing_months.distinct()
        .join(families, LISTING_KEY, "left")
        .select(
            *listing_months.columns, coalesce("component", "item_id").alias("family_id")
        ),
        "family_months",
    )
    family_stats = members.groupBy(*SHOP_KEY, "family_id").agg(
        count_distinct("item_id").alias("family_items"),
        count_distinct("yearmonth").alias("family_months"),
    )
    return lookup_join(
        members.drop("yearmonth").distinct(), family_stats, [*SHOP_KEY, "family_id"]
    )


def _build_rare_title_edges(catalog: DataFrame, max_shops: int) -> DataFrame:
    """Return the distinct shop pairs (`a`, `b`) that share a rare title, in both directions.

    Titles are filtered by shop count before `collect_list`, so no array is longer than `max_shops`.
    """
    title_shops = (
        catalog.filter(all_not_null(*SHOP_KEY) & (trim("name") != ""))
        .select("name", *SHOP_KEY)
        .distinct()
    )
    rare_titles = (
        title_shops.groupBy("name").count().filter(col("count").between(2, max_shops))
    )
    shops_by_title = lookup_join(
        title_shops, rare_titles, ["name"], "left_semi"
    ).groupBy("name")
    return (
        shops_by_title.agg(collect_list("shop_id").alias("shops"))
        .withColumn("a", explode("shops"))
        .select("a", explode(array_remove("shops", col("a"))).alias("b"))
        .distinct()
    )


def find_linked_shop_groups(catalog: DataFrame, max_shops: int = 5) -> DataFrame:
    """Group shops connected by rare titles, meaning titles ever used by at most `max_shops` shops.

    `group_id` is the group's smallest shop id, and `linked_shops` counts a shop's direct links.
    """
    edges = materialize(_build_rare_title_edges(catalog, max_shops), "links")
    components = connected_components(edges.filter("a < b")).withColumnRenamed(
        "node", "shop_id"
    )
    component_sizes = components.groupBy("component").agg(count("*").alias("size"))
    degrees = edges.groupBy(col("a").alias("shop_id")).agg(count("*").alias("degree"))
    shops = catalog.filter(all_not_null(*SHOP_KEY)).select(*SHOP_KEY)
    return outer_join_all(
        SHOP_KEY,
        shops,
        lookup_join(components, component_sizes, ["component"]),
        degrees,
    ).select(
        *SHOP_KEY,
        coalesce("component", "shop_id").alias("group_id"),
        coalesce("size", lit(1)).alias("group_shops"),
        zeroifnull("degree").alias("linked_shops"),
    )
