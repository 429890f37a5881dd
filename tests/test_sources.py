"""Test input readers, table storage and file I/O."""

import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, explode, expr, lit, timestamp_seconds

from shopcensus import Inputs
from shopcensus.sources import schemas
from shopcensus.sources.csv_files import read_csv, write_csv
from shopcensus.sources.files import HadoopFileSystem
from shopcensus.sources.inputs import SchemaError, digest
from shopcensus.sources.json_lines import parse_lines
from shopcensus.sources.pruning import day_pruning_filter, month_pruning_filter
from shopcensus.sources.scratch import (
    materialize,
    materialize_chain,
    shared_folder,
    short_lived,
)
from shopcensus.sources.tables import (
    BUCKETS_SETTING,
    AppendOnlyLog,
    Table,
    append_if_absent,
)
from tests.compare import assert_same_rows
from tests.plans import physical_plan
from tests.rows import at, table, values


def pairs(spark, *rows):
    return table(
        spark,
        "key long, yearmonth string",
        [{"key": k, "yearmonth": m} for k, m in rows],
    )


def read_stored_rows(stored_table):
    return values(stored_table.read(), "key", "yearmonth")


def test_schema_error_reports_all_mismatches(spark, odd):
    invalid_df = (
        Inputs(spark, odd).snapshots.drop("sold").withColumn("price", lit("cheap"))
    )
    with pytest.raises(
        SchemaError, match="sold is missing; price is string, not double"
    ):
        Inputs(spark, listing_snapshots=invalid_df)


def test_inputs_accept_extra_and_reordered_columns(spark, odd):
    profiles_df = Inputs(spark, odd).profiles
    reordered_df = profiles_df.select(
        lit(1).alias("rating"), *reversed(profiles_df.columns)
    )
    assert (
        Inputs(spark, shop_profiles=reordered_df).profiles.columns
        == profiles_df.columns
    )


def test_digest_depends_on_content_not_row_order_or_column_names(spark):
    rows = [(1, "a"), (2, None)]
    reordered_df = pairs(spark, *reversed(rows)).toDF("a.b", "hash")
    assert digest(reordered_df) == digest(pairs(spark, *rows))
    variants = [rows, [], rows * 2, [(1, "a"), (2, "")], [(2, "a"), (1, None)]]
    assert len({digest(pairs(spark, *variant)) for variant in variants}) == len(
        variants
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    (file,) = materialize(spark.range(3, numPartitions=1), "numbers").inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_short_lived_deletes_only_its_own_scratch_files(spark):
    outer_df = materialize(spark.range(3), "numbers")
    with short_lived(spark):
        (temp_file,) = materialize(outer_df.coalesce(1), "copy").inputFiles()
        assert HadoopFileSystem(spark, temp_file).exists(temp_file)
    assert not HadoopFileSystem(spark, temp_file).exists(temp_file)
    assert materialize(outer_df, "copy").count() == 3


def test_materialize_chain_deletes_intermediate_results(spark):
    files = []

    def double_ids(df):
        files.extend(df.inputFiles())
        return df.selectExpr("id * 2 AS id")

    result_df = materialize_chain(
        spark.range(3, numPartitions=1), dict.fromkeys("abc", double_ids)
    )
    assert values(result_df, "id") == [0, 8, 16]
    assert [HadoopFileSystem(spark, file).exists(file) for file in files] == [
        False,
        False,
    ]


def session_without_checkpoints(master, warehouse):
    context = SimpleNamespace(getCheckpointDir=lambda: None, master=master)
    return SimpleNamespace(
        conf={"spark.sql.warehouse.dir": warehouse}, sparkContext=context
    )


def test_shared_folder_falls_back_to_warehouse_without_checkpoint_dir():
    for master, warehouse in [("yarn", "hdfs:///tables"), ("local[2]", "file:/tables")]:
        session = session_without_checkpoints(master, warehouse)
        assert shared_folder(session) == f"{warehouse}/_scratch"


@pytest.mark.parametrize(
    "warehouse", ["file:/home/me/spark-warehouse", "/home/me/spark-warehouse"]
)
def test_shared_folder_rejects_local_warehouse_on_cluster(warehouse):
    with pytest.raises(ValueError, match="set spark.checkpoint.dir"):
        shared_folder(session_without_checkpoints("yarn", warehouse))


def test_create_fails_if_table_exists(spark, tmp_path):
    target = Table(spark, str(tmp_path / "a table"), partition_by="yearmonth")
    target.create(pairs(spark, (1, "202001"), (2, None)))
    with pytest.raises(FileExistsError):
        target.create(pairs(spark, (3, "202001")))
    assert read_stored_rows(target) == [(1, "202001"), (2, None)]


@pytest.mark.parametrize("bucket_by", [[], ["key"]])
@pytest.mark.parametrize("partition", [None, "concat('50% of a/é: ', key % 2)"])
def test_upsert_replaces_and_deletes_all_rows_for_a_key(
    spark, tmp_path, partition, bucket_by
):
    target = Table(
        spark, str(tmp_path), ["key"], partition and expr(partition), bucket_by
    )
    first_version_df = target.upsert(
        pairs(spark, (1, "a"), (1, "b"), (2, "c"), (None, "d"), *[(5, "e")] * 2)
    )
    target.upsert(
        pairs(spark, (1, "f"), (3, "g")), remove=pairs(spark, (1, ""), (2, ""))
    )
    target.upsert(pairs(spark, (None, "h"), (None, "i")), remove=pairs(spark, (3, "")))
    target.upsert(pairs(spark, (2, "j")))
    expected = [(None, "h"), (None, "i"), (1, "f"), (2, "j"), (5, "e"), (5, "e")]
    assert read_stored_rows(Table(spark, str(tmp_path))) == expected
    assert first_version_df.count() == 6
    assert any(
        folder.startswith(f"{tmp_path}/version=1")
        for folder in target.obsolete_folders()
    )
    assert target.paths().isdisjoint(target.obsolete_folders())
    assert "Exchange" not in physical_plan(target.read())


def test_reads_and_rewrites_only_affected_buckets(spark, tmp_path):
    target = Table(spark, str(tmp_path), ["key"], bucket_by=["key"])
    spark.conf.set(BUCKETS_SETTING, 20)
    try:
        original_files = set(
            target.create(
                pairs(spark, *((key, "a") for key in range(400)))
            ).inputFiles()
        )
    finally:
        spark.conf.unset(BUCKETS_SETTING)
    updates_df = pairs(spark, (0, "b"), (399, "b"))
    pruned_df = target.near(updates_df)
    assert "PartitionFilters: [concat_ws(/, coalesce(bucket" in physical_plan(pruned_df)
    assert 2 < pruned_df.count() < 80
    target.upsert(updates_df)
    assert (
        len(original_files),
        len(original_files & set(target.read().inputFiles())),
    ) == (20, 18)
    assert values(target.matching(updates_df), "key", "yearmonth") == [
        (0, "b"),
        (399, "b"),
    ]
    assert target.read().count() == 400


def test_upsert_drops_empty_partitions(spark, tmp_path):
    target = Table(spark, str(tmp_path), ["key", "yearmonth"], "yearmonth")
    initial_df = target.create(pairs(spark, (1, "a"), (2, None)))
    target.upsert(pairs(spark), remove=initial_df)
    assert read_stored_rows(target) == []
    target.upsert(pairs(spark, (3, None)))
    assert read_stored_rows(target) == [(3, None)]


def test_interrupted_upsert_leaves_table_unchanged(spark, tmp_path, monkeypatch):
    def raise_interrupted(*_):
        raise InterruptedError

    target = Table(spark, str(tmp_path), key=["key"])
    target.create(pairs(spark, (1, "a")))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(HadoopFileSystem, "rename", raise_interrupted)
        target.upsert(pairs(spark, (1, "b"), (2, "c")))
    assert read_stored_rows(target) == [(1, "a")]
    target.upsert(pairs(spark, (3, "d")))
    assert read_stored_rows(target) == [(1, "a"), (3, "d")]
    assert target.obsolete_folders() == [
        f"{tmp_path}/version={version}" for version in (1, 2)
    ]


def test_table_preserves_special_characters_in_column_names(spark, tmp_path):
    stored_df = Table(spark, str(tmp_path)).create(
        pairs(spark, (1, "a")).toDF("a.b", "c`d")
    )
    assert stored_df.first().asDict() == {"a.b": 1, "c`d": "a"}


def test_upsert_rejects_mismatched_key_or_partitioning(spark, tmp_path):
    Table(spark, str(tmp_path), key=["key"]).create(pairs(spark, (1, "a")))
    with pytest.raises(ValueError, match="has the key"):
        Table(spark, str(tmp_path), key=["yearmonth"]).upsert(pairs(spark, (1, "b")))
    with pytest.raises(ValueError, match="is partitioned by"):
        Table(spark, str(tmp_path), ["key"], bucket_by=["key"]).upsert(
            pairs(spark, (1, "b"))
        )


def test_log_append_is_idempotent_per_batch_id(spark, tmp_path):
    log = AppendOnlyLog(spark, str(tmp_path))
    for batch_id in (0, 0, 1, 1):
        assert values(log.append(pairs(spark, (7, "a")), batch_id), "key") == [7]
    assert read_stored_rows(log) == [(7, "a"), (7, "a")]


def test_day_pruning_filter_covers_batch_with_limited_number_of_ranges(spark):
    def make_days_df(*epoch_days):
        return (
            spark.range(1)
            .select(explode(lit(list(epoch_days))).alias("day"))
            .withColumn("time", timestamp_seconds(col("day") * 86_400 + 600))
        )

    batch_days = [-900, *range(0, 90, 3), 500]
    predicate = day_pruning_filter(
        make_days_df(*batch_days), "time", first="time", last="time"
    )
    matched_days = values(
        make_days_df(*batch_days, -901, -1, 200, 501).filter(predicate), "day"
    )
    assert matched_days == batch_days
    assert str(predicate).count(">=") == 16


def test_append_if_absent_skips_existing_keys(spark, tmp_path):
    path = str(tmp_path / "landed")
    initial_df = pairs(spark, (1, "202001"), (2, None))
    for batch_df in (initial_df, initial_df.union(pairs(spark, (3, "202002")))):
        append_if_absent(
            batch_df, path, ["key"], ["yearmonth"], among=month_pruning_filter(batch_df)
        )
    assert values(spark.read.parquet(path), "key") == [1, 2, 3]


def test_append_if_absent_does_not_commit_stale_temporary_files(spark, tmp_path):
    df = pairs(spark, (1, "a"))
    df.write.parquet(f"{tmp_path}/_temporary/0/task_20210101_0001_m_000000")
    append_if_absent(df, str(tmp_path), ["key"])
    assert values(spark.read.parquet(str(tmp_path)), "key") == [1]


def test_csv_round_trip_preserves_special_characters_and_numbers(spark, tmp_path):
    tokens = ["", " ", '"', ",", "\\", "\n", "\r", "\t", "\0", "#", "é🔥", "null", "﻿"]
    texts = [None, *(a + b + c for a in tokens for b in tokens for c in tokens)]
    rows = [
        {"first": text, "number": n / 7 * 1e9, "last": text}
        for n, text in enumerate(texts)
    ]
    source_df = table(spark, "number double, first string, last string", rows)
    write_csv(source_df, str(tmp_path / "out"))
    loaded_df = read_csv(spark, str(tmp_path / "out"), source_df.schema)
    assert values(loaded_df, *source_df.columns) == values(
        source_df, *source_df.columns
    )
    for file in Path(tmp_path / "out").glob("*.csv"):
        assert file.read_bytes().startswith(b"number,first,last\n")


# Synthetic JSON lines keyed by expected parse status. Most are intentionally invalid.
LINES = {
    "ok": [
        "{}",
        ' {"sold": null, "SOLD": "other", "page": {"tags": [1]}}\t',
        '{"shop_id": -9223372036854775808, "item_id": 9223372036854775807}',
        '{"price": 123456789012345678901234567890123456789012}',
        '{"scraper_timestamp": "2020-02-29T23:59:59.123456-03:30"}',
    ],
    "bad_value": [
        '{"item_id": 9223372036854775808}',
        *(f'{{"sold": {value}}}' for value in ("1.0", "1e2", '"1"', "true", "[]")),
        *(f'{{"price": {value}}}' for value in ("1e999", '"1"', "false", "{}")),
        *(f'{{"sub_name": {value}}}' for value in ("5", '["Pots"]')),
        *(
            json.dumps({"scraper_timestamp": timestamp})
            for timestamp in (
                1604188800,
                "2021-02-29T00:00:00Z",
                "2020-11-01T24:00:00Z",
                "2020-11-01T00:00:60Z",
                "2020-11-01T00:00:00",
                "2020-11-01 00:00:00Z",
                "2020-11-01T00:00:00.1234567Z",
                "2020-11-01T00:00:00+07:60",
                "2020-11-01T00:00:00Z\n",
            )
        ),
    ],
    "malformed": [
        *(
            "",
            "  ",
            "null",
            "7",
            '"{}"',
            "[{}]",
            "<html>",
            "{",
            '{"sold": 1',
            '{"sub_name": "a',
        ),
        *(
            "{} x",
            "{}{}",
            "{},{}",
            "{}]",
            "{},0]",
            "{}}",
            "{'sold': 1}",
            '{"sold": 1,}',
        ),
        '{"price": NaN}',
    ],
}


def parse_raw_lines(spark, raw_lines):
    lines_df = table(
        spark, "raw_line string", [{"raw_line": line} for line in raw_lines]
    )
    return parse_lines(lines_df, schemas.SNAPSHOTS)


def test_parse_lines_validates_json_strictly(spark):
    expected = {line: status for status, lines in LINES.items() for line in lines}
    assert (
        dict(values(parse_raw_lines(spark, expected), "raw_line", "status")) == expected
    )


def test_parse_lines_populates_fields_only_for_valid_lines(spark):
    fields = dict.fromkeys(schemas.SNAPSHOTS.names)
    fields |= {
        "shop_id": 2**53 + 1,
        "sub_name": ' Café "🔥"\n',
        "sold": -1,
        "price": 0.1,
    }
    valid_record = fields | {"scraper_timestamp": "2020-11-01T06:00:00.25+07:00"}
    parsed_df = parse_raw_lines(
        spark, [json.dumps(valid_record), json.dumps(valid_record | {"sold": "few"})]
    )
    expected = [
        fields | {"scraper_timestamp": at("2020-10-31 23:00:00.25")},
        dict.fromkeys(fields),
    ]
    assert_same_rows(
        parsed_df.select(*fields), table(spark, schemas.SNAPSHOTS, expected)
    )
