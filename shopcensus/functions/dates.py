"""Date arithmetic in UTC, independent of the session time zone."""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    concat_ws,
    date_from_unix_date,
    dayofmonth,
    expr,
    floor,
    last_day,
    lit,
    lpad,
    make_date,
    monthname,
    sequence,
    substring,
    trunc,
    unix_date,
    unix_seconds,
    when,
)

from shopcensus.settings import Settings

SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = SECONDS_PER_DAY * MICROS_PER_SECOND

_SQL_UTC_DATE = f"date_from_unix_date(int(floor(unix_seconds(t) / {SECONDS_PER_DAY})))"
_SQL_FUNCTIONS = {
    "days_in_month(d DATE)": "day(last_day(d))",
    "days_in_cur_month(t TIMESTAMP)": f"day(last_day({_SQL_UTC_DATE}))",
    "days_in_prev_month(t TIMESTAMP)": f"day(date_sub(trunc({_SQL_UTC_DATE}, 'month'), 1))",
    "days_elapsed(t TIMESTAMP)": f"day({_SQL_UTC_DATE}) - 1",
}


def register_sql_functions(spark: SparkSession) -> None:
    """Register this module's four day-count functions as temporary SQL functions."""
    for signature, body in _SQL_FUNCTIONS.items():
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURNS BIGINT RETURN {body}"
        )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def midnight_epoch_seconds(date: Column | str) -> Column:
    """Return the start of a UTC date in epoch seconds."""
    return unix_date(date).cast("long") * SECONDS_PER_DAY


def month_key(date: Column | str) -> Column:
    """Format a date as a 'YYYYMM' month key."""
    return lpad((F.year(date) * 100 + F.month(date)).cast("string"), 6, "0")


def scrape_month() -> Column:
    """Return the UTC month of `scraper_timestamp` as 'YYYYMM'."""
    return month_key(utc_date("scraper_timestamp"))


def month_start_date(month: Column | str) -> Column:
    """Return the first day of a 'YYYYMM' month."""
    year = substring(month, 1, 4)
    month_number = substring(month, 5, 2)
    return make_date(year.cast("int"), month_number.cast("int"), lit(1))


def shift_month(month: Column | str, offset: int) -> Column:
    """Add `offset` calendar months to a 'YYYYMM' month key."""
    return month_key(add_months(month_start_date(month), offset))


def month_start_sequence(first: Column, last: Column) -> Column:
    """Return the start dates of all months from `first` through the later date `last`, inclusive."""
    return sequence(trunc(first, "month"), last, expr("INTERVAL 1 MONTH"))


def in_period(settings: Settings) -> Column:
    """Check whether `yearmonth` is within the reporting period."""
    return col("yearmonth").between(settings.first_month, settings.last_month)


def month_label(settings: Settings) -> Column:
    """Format `yearmonth` in English, e.g. 'Jan 2020'; null outside the reporting period."""
    month_name = monthname(month_start_date("yearmonth"))
    return when(
        in_period(settings), concat_ws(" ", month_name, substring("yearmonth", 1, 4))
    )


def days_in_month(date: Column | str) -> Column:
    """Return the number of days in a date's month."""
    return dayofmonth(last_day(date)).cast("long")


def days_in_cur_month(timestamp: Column | str) -> Column:
    """Return the number of days in a timestamp's UTC month."""
    return days_in_month(utc_date(timestamp))


def days_in_prev_month(timestamp: Column | str) -> Column:
    """Return the number of days in the month before a timestamp's UTC month."""
    return days_in_month(add_months(utc_date(timestamp), -1))


def days_elapsed(timestamp: Column | str) -> Column:
    """Return the number of full days elapsed since the start of a timestamp's UTC month."""
    return dayofmonth(utc_date(timestamp)).cast("long") - 1
