"""Tests for concurrent partitioned writes in a single Spark session."""

from concurrent.futures import ThreadPoolExecutor
from threading import Event

from pyspark.sql import DataFrameWriter

from shopcensus.sources.parquet import MAX_OPEN_FILES, write_parquet
from tests.plans import spark_settings

MAX_WRITERS_CONFIG_KEY = "spark.sql.maxConcurrentOutputFileWriters"


def test_max_writers_config_is_restored_only_after_last_concurrent_write(
    spark, monkeypatch
):
    df = spark.range(1)
    started = {"earlier": Event(), "later": Event()}
    observed_limits = []

    def fake_write(_, path):
        started[path].set()
        assert started["later"].wait(60)
        if path == "later":
            earlier_future.result(60)
            observed_limits.append(spark.conf.get(MAX_WRITERS_CONFIG_KEY))

    monkeypatch.setattr(DataFrameWriter, "parquet", fake_write)
    with spark_settings(spark, {MAX_WRITERS_CONFIG_KEY: "0"}), ThreadPoolExecutor(
        1
    ) as pool:
        earlier_future = pool.submit(write_parquet, df, "earlier", ["id"])
        assert started["earlier"].wait(60)
        write_parquet(df, "later", ["id"])
        assert [*observed_limits, spark.conf.get(MAX_WRITERS_CONFIG_KEY)] == [
            str(MAX_OPEN_FILES),
            "0",
        ]
