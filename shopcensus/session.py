"""Spark session configuration for the library's jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Streaming state has one row per listing, which is too large for the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Unlike the default INT96, this type has the statistics needed for timestamp filter pushdown.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A full build generates more classes than fit in the default cache of 100 entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Adaptive query execution regenerates the plan string after every stage.
    "spark.sql.ui.explainMode": "simple",
    # Recording the Python call site of every column expression slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_spark_session(options: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session, with `options` overriding the library defaults.

    The defaults only affect performance: any session produces the same results.
    """
    builder = SparkSession.builder.appName("shopcensus")
    return builder.config(map={**_DEFAULT_SPARK_CONF, **(options or {})}).getOrCreate()
