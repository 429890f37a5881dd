"""DataFrame and Spark configuration helpers shared by several operators."""

import json
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, from_json, inline, lit, xxhash64


def document_key() -> Column:
    """Return a non-null key that distinguishes documents even if ids are null or duplicated."""
    return make_struct(doc_id=col("doc_id"), text_hash=xxhash64("text"))


def temp_column_name(rows: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in `rows`."""
    existing_names = {column.lower() for column in rows.columns}
    return next(
        name
        for suffix in count()
        if (name := f"_passing_{suffix}") not in existing_names
    )


def set_default_conf(spark: SparkSession, setting: str, value: int) -> None:
    """Set a Spark config value unless the session already has one."""
    if spark.conf.get(setting, None) is None:
        spark.conf.set(setting, value)


@contextmanager
def _temporary_conf(
    spark: SparkSession, setting: str, value: int | bool | str
) -> Iterator[None]:
    previous_value = spark.conf.get(setting)
    spark.conf.set(setting, value)
    try:
        yield
    finally:
        spark.conf.set(setting, previous_value)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete each action's shuffle files when it ends, for steps that materialize their results.

    Otherwise the files accumulate on the executors until garbage collection triggers a cleanup.
    """
    return _temporary_conf(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", True
    )


def overflow_checks_disabled(spark: SparkSession) -> AbstractContextManager[None]:
    """Disable ANSI overflow checks in new expressions, for arithmetic that cannot overflow."""
    return _temporary_conf(spark, "spark.sql.ansi.enabled", False)


def allow_subset_key_joins(spark: SparkSession) -> AbstractContextManager[None]:
    """Allow joins without a shuffle when both sides are co-partitioned on a subset of the join keys."""
    return _temporary_conf(
        spark, "spark.sql.requireAllClusterKeysForCoPartition", False
    )


@contextmanager
def large_plans(spark: SparkSession) -> Iterator[None]:
    """Use the simple explain mode, and let plans reuse the compiled code that they share."""
    with (
        _temporary_conf(spark, "spark.sql.ui.explainMode", "simple"),
        _temporary_conf(spark, "spark.sql.codegen.useIdInClassName", False),
    ):
        yield


def with_fields(
    rows: DataFrame, struct: Column, names: Sequence[str] = ()
) -> DataFrame:
    """Add the fields of a struct as columns, replacing any input columns listed in `names`.

    Using a generator makes Spark evaluate the struct only once, even under a filter on a field.
    """
    return rows.drop(*names).select("*", inline(array(struct)))


def make_struct(**fields: Column) -> Column:
    """Build a struct from the named fields, in argument order."""
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def nested_literal(value: object, data_type: str) -> Column:
    """Encode a nested Python value as one literal; `lit` would build it element by element."""
    return from_json(lit(json.dumps(value)), data_type)


def literal_dataframe(
    spark: SparkSession, rows: Sequence[dict], fields: str
) -> DataFrame:
    """Build a small DataFrame that, unlike `createDataFrame`, needs no Python worker to scan."""
    rows_array = nested_literal(list(rows), f"array<struct<{fields}>>")
    return spark.range(1, numPartitions=1).select(inline(rows_array))
