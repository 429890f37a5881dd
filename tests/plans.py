"""Helpers for inspecting physical plans and temporarily overriding Spark configuration."""

import io
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

_STDOUT_LOCK = Lock()


def physical_plan(df: DataFrame) -> str:
    with _STDOUT_LOCK, redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


@contextmanager
def spark_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)
