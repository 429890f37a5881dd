"""Scrape-level analysis of the lifetime counters, used to validate the monthly estimates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    isnull,
    lead,
    least,
    unix_micros,
    when,
)

from shopcensus.columns import LISTING_KEY, SCRAPE_KEY
from shopcensus.functions import dates
from shopcensus.functions.counters import is_usable, lifetime_counter, clip_at_zero
from shopcensus.functions.logic import first_matching_label, all_not_null
from shopcensus.operators.groups import SkewAwareGroups
from shopcensus.operators.isotonic import isotonic_fit
from shopcensus.operators.joins import lookup_join
from shopcensus.sources.scratch import materialize

_TIMESTAMP_COL = "scraper_timestamp"


def _max_counter_per_timestamp(scrapes: DataFrame) -> DataFrame:
    """Deduplicate scrapes by listing and timestamp, keeping the highest counter.

    Uses a window because the downstream windows need the same sort. An aggregation would hold two
    more copies of a task's rows in its two hash tables.
    """
    next_timestamp = lead(_TIMESTAMP_COL).over(
        Window.partitionBy(*LISTING_KEY).orderBy(_TIMESTAMP_COL, "counter")
    )
    flagged = scrapes.withColumn(
        "is_outdone", next_timestamp.eqNullSafe(col(_TIMESTAMP_COL))
    )
    return flagged.filter("NOT is_outdone").drop("is_outdone")


def _readings_with_neighbours(
    snapshots: DataFrame,
) -> tuple[DataFrame, SkewAwareGroups]:
    usable_scrapes = snapshots.filter(is_usable()).select(
        *SCRAPE_KEY, lifetime_counter().alias("counter")
    )
    listing_groups = SkewAwareGroups.measure(usable_scrapes, LISTING_KEY)
    readings = listing_groups.split(
        usable_scrapes,
        lambda df: _max_counter_per_timestamp(listing_groups.deal(df)),
        lambda df: df.groupBy(*SCRAPE_KEY).agg(F.max("counter").alias("counter")),
    )
    return (
        listing_groups.neighbours(
            readings, [_TIMESTAMP_COL], of=[_TIMESTAMP_COL, "counter"]
        ),
        listing_groups,
    )


def get_counter_readings(snapshots: DataFrame) -> DataFrame:
    """Return the max `counter` per listing and timestamp, with `previous` and `following` readings."""
    return _readings_with_neighbours(snapshots)[0]


def repair_counters(snapshots: DataFrame) -> DataFrame:
    """Return each reading with `repaired_counter`, non-decreasing within its run, and `units` sold.

    Differencing raw counters would count the recovery from a temporary drop as sales. Isotonic
    regression replaces each run with the closest non-decreasing sequence, adjusting only the few
    out-of-order readings. A reset starts a new run, numbered by `run_no`. A reset is a drop to half
    the previous value or less, where the next reading does not recover. The first reading of a run
    has no units.
    """
    readings, listing_groups = _readings_with_neighbours(snapshots)
    counter = col("counter")
    previous_counter = col("previous.counter")
    recovers = (col("following.counter") >= previous_counter).eqNullSafe(True)
    is_run_start = previous_counter.isNull() | (
        (counter <= previous_counter - counter) & ~recovers
    )
    runs = listing_groups.running_sum(
        readings, [_TIMESTAMP_COL], is_run_start.cast("int")
    )
    runs = runs.withColumnRenamed("running", "run_no")
    fitted = isotonic_fit(
        runs, listing_groups, _TIMESTAMP_COL, "counter", within=["run_no"]
    )
    return fitted.selectExpr(
        *SCRAPE_KEY, "counter", "run_no", "fitted repaired_counter", "rise units"
    )


def with_repaired_counters(snapshots: DataFrame) -> DataFrame:
    """Apply the lifetime counters from `repair_counters` to the snapshots, for use as census input.

    The 30-day counter is capped at the repaired lifetime counter. Scrapes that need no repair are
    unchanged.
    """
    changed_readings = repair_counters(snapshots).filter("repaired_counter != counter")
    repairs = materialize(
        changed_readings.select(*SCRAPE_KEY, "repaired_counter"), "repairs"
    )
    repaired_counter = when(is_usable(), col("repaired_counter"))
    counter_updates = {
        "sold": when(col("sold") > repaired_counter, repaired_counter).otherwise(
            col("sold")
        ),
        "sold_historical": coalesce(repaired_counter, "sold_historical"),
    }
    return (
        lookup_join(snapshots, repairs, SCRAPE_KEY)
        .withColumns(counter_updates)
        .drop("repaired_counter")
    )


def find_counter_drops(snapshots: DataFrame) -> DataFrame:
    """Return every reading that is lower than the previous one.

    `kind` is 'glitch' if the next reading recovers to at least the previous value, 'reset' if it
    does not, and 'open' if there is no next reading yet.
    """
    previous_counter = col("previous.counter")
    kind_conditions = {
        "open": isnull("following"),
        "glitch": col("following.counter") >= previous_counter,
    }
    drops = get_counter_readings(snapshots).filter(col("counter") < previous_counter)
    return drops.select(
        *SCRAPE_KEY,
        "counter",
        col("previous.scraper_timestamp").alias("previous_timestamp"),
        previous_counter.alias("previous_counter"),
        first_matching_label(kind_conditions, otherwise="reset").alias("kind"),
    )


def elapsed_time_sales(snapshots: DataFrame) -> DataFrame:
    """Compute units per listing and month, prorating each counter increase by elapsed time.

    Unlike the monthly estimate, this covers months without scrapes, and its units sum to the counter
    increases. `covered_days` is the number of days in the month that lie between two readings.
    """
    start_col = "previous.scraper_timestamp"
    end_col = "scraper_timestamp"
    months = dates.month_start_sequence(
        dates.utc_date(start_col), dates.utc_date(end_col)
    )
    intervals = (
        get_counter_readings(snapshots)
        .filter(all_not_null("previous"))
        .select(
            *LISTING_KEY,
            clip_at_zero(col("counter") - col("previous.counter")).alias("increase"),
            unix_micros(start_col).alias("start"),
            unix_micros(end_col).alias("end"),
            explode(months).alias("month"),
        )
    )
    month_start_micros = dates.midnight_epoch_seconds("month") * dates.MICROS_PER_SECOND
    month_end_micros = (
        month_start_micros + dates.days_in_month("month") * dates.MICROS_PER_DAY
    )
    overlap = col("overlap")
    overlap_fraction = overlap / (col("end") - col("start"))
    return (
        intervals.withColumn(
            "overlap",
            least("end", month_end_micros) - greatest("start", month_start_micros),
        )
        .filter(overlap > 0)
        .groupBy(*LISTING_KEY, "month")
        .agg(
            F.sum(col("increase") * overlap_fraction).alias("units"),
            (F.sum(overlap) / dates.MICROS_PER_DAY).alias("covered_days"),
        )
        .select(
            *LISTING_KEY,
            dates.month_key("month").alias("yearmonth"),
            "units",
            "covered_days",
        )
    )
