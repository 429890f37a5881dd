"""Shop-level models: churn risk and segmentation by monthly revenue distribution."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    bool_or,
    broadcast,
    col,
    count,
    count_if,
    datediff,
    get,
    last_day,
    lit,
    log1p,
    nanvl,
    sqrt,
    when,
    zip_with,
)

from shopcensus.columns import LISTING_KEY, SHOP_KEY
from shopcensus.functions import dates
from shopcensus.functions.logic import all_not_null
from shopcensus.models.training import (
    feature_array,
    fit_logistic,
    train_test_split,
    training_rows,
)
from shopcensus.settings import DEFAULTS, Settings
from shopcensus.sources.scratch import materialize


def exit_risk(snapshots: DataFrame, as_of_month: str, gone_by_month: str) -> DataFrame:
    """Predict the risk that each shop seen in `as_of_month` has no scrapes from `gone_by_month` on.

    Features use only data up to and including `as_of_month`: shop size and age, number of remaining
    listings, days since the last scrape, and each listing's current sales relative to its history.
    """
    month = col("yearmonth")
    log_sold = when(col("sold") >= 0, log1p("sold"))
    is_current = month == as_of_month
    is_earlier = month < as_of_month
    month_end = last_day(dates.month_start_date(lit(as_of_month)))
    age_days = when(
        is_current | is_earlier,
        datediff(month_end, dates.utc_date("scraper_timestamp")),
    )
    listings = (
        snapshots.filter(all_not_null(*SHOP_KEY, "scraper_timestamp"))
        .withColumn("yearmonth", dates.scrape_month())
        .groupBy(*LISTING_KEY)
        .agg(
            count_if(is_current).alias("scrapes"),
            avg(when(is_current, log_sold)).alias("level"),
            avg(when(is_earlier, log_sold)).alias("earlier_level"),
            F.max(age_days).alias("days_known"),
            F.min(age_days).alias("days_unseen"),
            bool_or(month >= gone_by_month).alias("remains"),
        )
    )
    features = [
        log1p(F.sum("scrapes")),
        log1p(count_if(col("scrapes") > 0)),
        log1p(count("days_known")),
        log1p(F.max("days_known")),
        F.min("days_unseen"),
        avg("level"),
        avg(col("level") - col("earlier_level")),
    ]
    shops = listings.groupBy(*SHOP_KEY).agg(
        train_test_split("shop_id").alias("split"),
        (~bool_or("remains")).alias("exited"),
        feature_array(features),
        F.sum("scrapes").alias("scrapes"),
    )
    examples = materialize(shops.filter("scrapes > 0"), "exit_examples")
    risk = fit_logistic(training_rows(examples), col("exited"))
    return examples.select(*SHOP_KEY, "split", "exited", risk.alias("exit_risk"))


def revenue_segments(
    facts: DataFrame,
    settings: Settings = DEFAULTS,
    num_segments: int = 6,
    seed: int = 0,
) -> DataFrame:
    """Cluster shops with k-means on the share of their revenue earned in each month.

    `distance` is the Euclidean distance from a shop's share vector to its `segment` centroid.
    """
    revenue, months = col("omset"), settings.months
    monthly_revenue = (
        F.sum(when(col("yearmonth") == month, revenue).otherwise(0)) for month in months
    )
    # An extreme price can overflow revenue to infinity, and a single NaN share would fail training.
    shares = (nanvl(amount / F.sum(revenue), lit(0)) for amount in monthly_revenue)
    share_vector = array(*shares).alias("shape")
    shop_shares = (
        facts.filter(revenue > 0)
        .groupBy(*SHOP_KEY)
        .agg(F.sum(revenue).alias("revenue"), share_vector)
    )
    shops = materialize(shop_shares, "shapes")
    # MLlib's k-means fails on fewer than two distinct points.
    if shops.select("shape").distinct().count() < 2:
        clustered = shops.withColumn("segment", lit(0))
    else:
        points = shops.withColumn("features", array_to_vector(col("shape")))
        estimator = KMeans(
            predictionCol="segment", k=num_segments, seed=seed, maxIter=200, tol=1e-3
        )
        clustered = estimator.fit(points).transform(points)

    mean_shares = array(*(avg(get("shape", index)) for index in range(len(months))))
    # Safe to broadcast: at most `num_segments` rows.
    centroids = broadcast(clustered.groupBy("segment").agg(mean_shares.alias("centre")))
    squared_diffs = zip_with("shape", "centre", lambda x, y: (x - y) ** 2)
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    return clustered.join(centroids, "segment").select(
        *SHOP_KEY, "revenue", "segment", distance.alias("distance")
    )
