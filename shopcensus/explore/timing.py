"""Scrape timing queries. Estimates are most accurate with even coverage near the middle of a month."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    day,
    floor,
    month,
    timestamp_seconds,
    trunc,
    unix_seconds,
    year,
)

from shopcensus.columns import LISTING_KEY, SCRAPE_KEY
from shopcensus.functions import dates
from shopcensus.functions.logic import all_not_null
from shopcensus.settings import DEFAULTS
from shopcensus.sources.inputs import Inputs

_TIMESTAMP_COL = "scraper_timestamp"


def _count_scrapes_by(spark: SparkSession, input_dir: str, **keys: Column) -> DataFrame:
    group_cols = (key.alias(name) for name, key in keys.items())
    return (
        Inputs(spark, input_dir)
        .snapshots.groupBy(*group_cols)
        .agg(count("*").alias("scrapes"))
    )


def scrapes_per_month(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count scrapes per UTC month."""
    return _count_scrapes_by(spark, input_dir, yearmonth=dates.scrape_month())


def labelled_months(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count scrapes per month, labelling the months in the reporting period."""
    return scrapes_per_month(spark, input_dir).withColumn(
        "year_month", dates.month_label(DEFAULTS)
    )


def scrapes_per_day(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count scrapes by year, month and day, for a calendar view of the crawl."""
    date = dates.utc_date(_TIMESTAMP_COL)
    return _count_scrapes_by(
        spark, input_dir, year=year(date), month=month(date), day=day(date)
    )


def scrapes_per_week(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count scrapes per week (Monday to Sunday)."""
    monday = trunc(dates.utc_date(_TIMESTAMP_COL), "week")
    return _count_scrapes_by(
        spark, input_dir, monday=monday, sunday=date_add(monday, 6)
    )


def scrapes_by_days_elapsed(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count scrapes by days elapsed since the start of the month."""
    return _count_scrapes_by(
        spark, input_dir, days_elapsed=dates.days_elapsed(_TIMESTAMP_COL)
    )


def scrapes_by_days_left(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count scrapes by days remaining in the month, including the scrape day."""
    days_left = dates.days_in_cur_month(_TIMESTAMP_COL) - dates.days_elapsed(
        _TIMESTAMP_COL
    )
    return _count_scrapes_by(spark, input_dir, days_left=days_left)


def scrapes_by_counter_reach(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count scrapes by the number of earlier calendar months the 30-day counter window overlaps."""
    days_before_month = DEFAULTS.short_counter_days - dates.days_elapsed(_TIMESTAMP_COL)
    earlier_months = (days_before_month > 0).cast("int") + (
        days_before_month > dates.days_in_prev_month(_TIMESTAMP_COL)
    ).cast("int")
    return _count_scrapes_by(spark, input_dir, earlier_months=earlier_months)


def daily_crawl_rate(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the average scrapes per day for each month, to normalize for month length."""
    num_days = dates.days_in_month(dates.month_start_date("yearmonth"))
    return scrapes_per_month(spark, input_dir).withColumns(
        {"days_in_month": num_days, "scrapes_per_day": col("scrapes") / num_days}
    )


def _first_and_last_seen(spark: SparkSession, input_dir: str) -> DataFrame:
    by_listing = (
        Inputs(spark, input_dir)
        .snapshots.filter(all_not_null(*SCRAPE_KEY))
        .groupBy(*LISTING_KEY)
    )
    return by_listing.agg(
        F.min(_TIMESTAMP_COL).alias("first_seen"),
        F.max(_TIMESTAMP_COL).alias("last_seen"),
    )


def listing_lifespans(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the duration in seconds and the midpoint of each listing's observation period."""
    start = unix_seconds("first_seen")
    end = unix_seconds("last_seen")
    midpoint = timestamp_seconds(floor((start + end) / 2))
    return _first_and_last_seen(spark, input_dir).select(
        *LISTING_KEY, (end - start).alias("seconds"), midpoint.alias("midpoint")
    )


def listing_cohorts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each listing's first-seen date and its cohort month as an integer, e.g. 202003."""
    first_date = dates.utc_date("first_seen")
    return _first_and_last_seen(spark, input_dir).select(
        *LISTING_KEY,
        first_date.alias("first_date"),
        dates.month_key(first_date).cast("int").alias("cohort")
    )
