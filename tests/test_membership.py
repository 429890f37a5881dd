"""Tests that splitting rows by key membership is exact and only shuffles in the fallback path."""

import pytest

from shopcensus.operators import joins, membership
from shopcensus.sources.scratch import materialize
from tests.plans import physical_plan, spark_settings
from tests.rows import values

KEYS = ["key", "price"]


@pytest.mark.parametrize("path", ["listed", "filtered", "too many false hits"])
def test_split_by_keys_matches_semi_and_anti_joins(spark, monkeypatch, path):
    if path != "listed":
        monkeypatch.setattr(membership, "_MOST_LISTED_KEYS", 0)
        monkeypatch.setattr(membership, "_MOST_BLOCKS", 2)
    if path == "too many false hits":
        monkeypatch.setattr(joins, "_MOST_BROADCAST_ROWS", 0)
    df = spark.range(600).selectExpr(
        "nullif(id % 500, 0) AS key",
        "posexplode(array(0D, -0D, double('NaN'), NULL, 1D))",
    )
    keys_df = spark.range(300).selectExpr(
        "int(nullif(id % 200, 0)) AS key",
        "explode(array(-0D, double('NaN'), NULL)) AS price",
    )
    df = df.toDF("key", "number", "price")
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        splits = membership.split_by_keys(df, keys_df, KEYS)
        for split_df, join_fn in zip(
            splits, (joins.with_keys_of, joins.without_keys_of)
        ):
            assert split_df.columns == df.columns
            assert values(split_df, "key", "number") == values(
                join_fn(df, keys_df, KEYS), "key", "number"
            )
            assert ("SortMergeJoin" in physical_plan(split_df)) == (
                path == "too many false hits"
            )


def test_materialize_uses_zstd_compression(spark):
    assert all(
        ".zstd." in file for file in materialize(spark.range(3), "numbers").inputFiles()
    )
