"""Test streaming jobs across micro-batches, including replay after a crash and late-arriving data."""

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shopcensus import Inputs
from shopcensus.sources.tables import AppendOnlyLog, Table
from shopcensus.streaming.alerts import PriceSwings, RecycledListings
from shopcensus.streaming.crawl import CrawlVisits, ProvinceCoverage
from shopcensus.streaming.landing import SnapshotLanding
from shopcensus.streaming.sales import MonthlyRollup, MonthlySales
from tests.compare import assert_same_rows, run_sql_definition
from tests.plans import physical_plan
from tests.rows import at, make_catalog_entry, make_scrape, table, values


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that appends input rows, runs a job to completion and returns its result."""

    def run_job(job, *rows):
        table(spark, job.schema, list(rows)).write.mode("append").parquet(
            f"{tmp_path}/inbox"
        )
        job.start(f"{tmp_path}/inbox").awaitTermination()
        return job.result()

    return run_job


@pytest.mark.parametrize(
    ("kind", "definition"),
    [
        (SnapshotLanding, "stream_snapshot_landing"),
        (MonthlyRollup, "monthly_rollup"),
        (MonthlySales, "stream_monthly_sales"),
        (PriceSwings, "stream_price_swings"),
        (RecycledListings, "stream_recycled_listings"),
        (CrawlVisits, "stream_crawl_visits"),
        (ProvinceCoverage, "stream_province_coverage"),
    ],
)
def test_batch_replay_after_crash_is_idempotent(spark, odd, tmp_path, kind, definition):
    class CrashingJob(kind):
        def apply(self, batch, batch_id):
            super().apply(batch, batch_id)
            raise InterruptedError("stopped before the progress was saved")

    inputs = Inputs(spark, odd)
    source_dir = f"{tmp_path}/inbox"
    job_args = [
        spark,
        f"{tmp_path}/out",
        *([inputs.profiles] if kind is ProvinceCoverage else []),
    ]
    (inputs.catalog if kind is RecycledListings else inputs.snapshots).write.parquet(
        source_dir
    )
    with pytest.raises(StreamingQueryException, match="stopped before"):
        CrashingJob(*job_args).start(source_dir).awaitTermination()
    restarted_job = kind(*job_args)
    restarted_job.start(source_dir).awaitTermination()
    assert_same_rows(restarted_job.result(), run_sql_definition(definition, odd))


def test_landing_drops_late_duplicates_and_quarantines_invalid_rows(
    spark, tmp_path, deliver
):
    job = SnapshotLanding(spark, f"{tmp_path}/out")
    old_row = make_scrape("2019-12-31 23:00", 1, 1, price=None)
    invalid_row = make_scrape("2020-01-01", 4, None)
    deliver(job, old_row, invalid_row, make_scrape("2021-01-01", 2, 2))
    landed_df = deliver(job, old_row, invalid_row, old_row | {"sold": 0})
    assert values(landed_df, "yearmonth", "sold") == [
        ("201912", 0),
        ("201912", 1),
        ("202101", 2),
    ]
    assert values(job.quarantine.read(), "sold") == [4, 4]


def test_late_month_updates_both_adjacent_months(spark, tmp_path, deliver):
    job = MonthlySales(spark, f"{tmp_path}/out")
    initial_df = deliver(
        job, make_scrape("2020-01-11", 41, 100), make_scrape("2020-03-11", 30, 192)
    )
    assert values(initial_df, "yearmonth", "m_sold_adj") == [
        ("202001", 73),
        ("202003", 102),
    ]
    updated_df = deliver(job, make_scrape("2020-02-11", 60, 162))
    assert values(updated_df, "m_sold_adj") == [33, 40, 53]


def test_late_scrape_merges_two_visits(spark, tmp_path, deliver):
    job = CrawlVisits(spark, f"{tmp_path}/out")
    times = ["10:00", "11:00", "11:30:00.000001"]
    initial_df = deliver(
        job, *(make_scrape(f"2020-01-01 {time}", 1, 1) for time in times)
    )
    assert values(initial_df, "scrapes") == [1, 1, 1]
    merged_df = deliver(
        job,
        *(
            make_scrape("2020-01-01 10:30", 1, 1, item_id=item_id)
            for item_id in (2, None)
        ),
    )
    assert values(merged_df, "visit_start", "visit_end", "scrapes", "listings") == [
        (at("2020-01-01 10:00"), at("2020-01-01 11:00"), 4, 2),
        (at(f"2020-01-01 {times[2]}"), at(f"2020-01-01 {times[2]}"), 1, 1),
    ]


def test_late_row_moves_recycled_at_earlier(spark, tmp_path, deliver):
    def make_product(month, product_number):
        name = str(product_number)
        return make_catalog_entry(
            f"2020-{month:02d}-01", name, sub_name=name, sub_sub_name=name
        )

    job = RecycledListings(spark, f"{tmp_path}/out")
    assert deliver(
        job, make_product(2, 1), make_product(3, 2), make_product(4, 3)
    ).isEmpty()
    assert values(deliver(job, make_product(9, 4)), "c_name", "recycled_at") == [
        (4, at("2020-09-01"))
    ]
    assert values(deliver(job, make_product(1, 4)), "c_name", "recycled_at") == [
        (4, at("2020-04-01"))
    ]


def test_price_alert_is_replaced_when_severity_increases(spark, tmp_path, deliver):
    job = PriceSwings(spark, f"{tmp_path}/out")
    initial_df = deliver(
        job, *(make_scrape(None, None, None, price=price) for price in (100, 2, 0))
    )
    assert values(initial_df, "perc_range", "severity") == [(98, "flag")]
    updated_df = deliver(job, make_scrape(None, None, None, price=1))
    assert values(updated_df, "perc_range", "severity") == [(99, "drop")]


@pytest.fixture
def rows_opened(monkeypatch):
    """Record the number of rows in the partitions read by each table scan."""
    row_counts, original_scan = [], Table._scan

    def counting_scan(*args):
        df = original_scan(*args)
        assert "Filter " not in physical_plan(df)
        row_counts.append(len(df.collect()))
        return df

    for table_cls in (Table, AppendOnlyLog):
        monkeypatch.setattr(table_cls, "_scan", counting_scan)
    return row_counts


@pytest.mark.parametrize("kind", [MonthlySales, ProvinceCoverage])
def test_batch_prunes_unrelated_partitions(spark, tmp_path, deliver, rows_opened, kind):
    extra_args = (
        [table(spark, "shop_id long, provinsi string", [])]
        if kind is ProvinceCoverage
        else []
    )
    job = kind(spark, f"{tmp_path}/out", *extra_args)
    other_buckets_df = spark.range(100).filter(
        "pmod(xxhash64(id), 16) != pmod(xxhash64(1L), 16)"
    )
    other_ids = values(other_buckets_df, "id")
    deliver(
        job, *(make_scrape("2020-01-05", 1, 1, shop_id=n, item_id=n) for n in other_ids)
    )
    table(spark, job.schema, [make_scrape("2020-02-20", 1, 1)]).write.mode(
        "append"
    ).parquet(f"{tmp_path}/inbox")
    rows_opened.clear()
    job.start(f"{tmp_path}/inbox").awaitTermination()
    assert max(rows_opened) == 1
