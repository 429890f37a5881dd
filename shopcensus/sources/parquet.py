"""Helpers for writing partitioned and bucketed Parquet."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from threading import Lock
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

# Maximum open partition files per task. A task falls back to sorting its rows above this limit.
MAX_OPEN_FILES = 64
_MAX_OPEN_FILES_KEY = "spark.sql.maxConcurrentOutputFileWriters"
_WRITE_OPTIONS = {
    "compression": "zstd",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
}
# Per-session stack of the previous `_MAX_OPEN_FILES_KEY` values, one for each active write.
_SAVED_SETTINGS: dict[int, list[str]] = {}
_SAVED_SETTINGS_LOCK = Lock()


class BucketSpec(NamedTuple):
    """The hash partitioning produced by a shuffle: by `keys`, into `number` partitions."""

    number: int
    keys: Sequence[str]


@contextmanager
def _concurrent_file_writers(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent output file writers until the session's last overlapping write finishes.

    A write that was planned without a sort fails if the setting is restored before it runs.
    """
    session_id = spark._jsparkSession.hashCode()
    with _SAVED_SETTINGS_LOCK:
        previous_value = spark.conf.get(_MAX_OPEN_FILES_KEY)
        spark.conf.set(_MAX_OPEN_FILES_KEY, int(previous_value) or MAX_OPEN_FILES)
        _SAVED_SETTINGS.setdefault(session_id, []).append(previous_value)
    try:
        yield
    finally:
        with _SAVED_SETTINGS_LOCK:
            spark.conf.set(_MAX_OPEN_FILES_KEY, _SAVED_SETTINGS[session_id].pop())
            if not _SAVED_SETTINGS[session_id]:
                del _SAVED_SETTINGS[session_id]


def write_parquet(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    mode: str = "error",
    options: Mapping[str, int] | None = None,
) -> None:
    """Write `rows` as compressed Parquet without repartitioning."""
    writer = rows.write.options(**_WRITE_OPTIONS, **(options or {}))
    if not partition_by:
        writer.mode(mode).parquet(path)
        return
    with _concurrent_file_writers(rows.sparkSession):
        writer.mode(mode).partitionBy(*partition_by).parquet(path)


def write_bucketed(rows: DataFrame, path: str, bucket_spec: BucketSpec) -> DataFrame:
    """Write bucketed Parquet to a new path and return a scan that needs no shuffle on the bucket keys.

    Input that is not already partitioned by bucket is still written correctly, but produces many
    more files. Spark only writes buckets through the catalog, so a temporary external table is
    created. Dropping it leaves the files in place.
    """
    spark = rows.sparkSession
    table_name = f"shopcensus_buckets_{uuid4().hex}"
    writer = rows.write.options(**_WRITE_OPTIONS).bucketBy(
        bucket_spec.number, *bucket_spec.keys
    )
    writer.saveAsTable(table_name, "parquet", path=path)
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")
