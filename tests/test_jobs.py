"""Tests for batch job outputs, failure recovery and idempotency."""

import csv
from pathlib import Path
from urllib.parse import unquote

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error

from shopcensus import Census, Inputs, Settings
from shopcensus.columns import SCRAPE_KEY
from shopcensus.jobs import build, crawl_load, deliveries, export, publish, store
from shopcensus.sources import schemas
from shopcensus.sources.inputs import SchemaError
from shopcensus.sources.tables import Table
from tests.compare import assert_same_rows, run_sql_definition
from tests.market import write_tables
from tests.plans import physical_plan, spark_settings
from tests.rows import make_census, make_scrape, table, values


def get_parquet_mtimes(directory):
    return {
        file: file.stat().st_mtime_ns for file in Path(directory).rglob("*.parquet")
    }


def test_build_resumes_from_failed_stage(spark, odd, tmp_path):
    output_dir = str(tmp_path)
    catalog_df = Inputs(spark, odd).catalog
    failing_df = catalog_df.withColumn(
        "name", raise_error(lit("the disk is gone")).cast("string")
    )
    with pytest.raises(PySparkException, match="the disk is gone"):
        build.build_directory(
            Inputs(spark, odd, listing_catalog=failing_df), output_dir
        )
    spark.range(1).write.mode("append").parquet(
        f"{output_dir}/listing_variants/version=1"
    )
    mtimes_before = get_parquet_mtimes(output_dir)

    with pytest.raises(FileExistsError, match="monthly_rollup"):
        build.build_directory(Inputs(spark, odd), output_dir)
    with pytest.raises(ValueError, match="other settings"):
        build.build_directory(
            Inputs(spark, odd), output_dir, Settings(min_months=2), resume=True
        )
    filtered_df = Inputs(spark, odd).snapshots.filter("shop_id != 3")
    with pytest.raises(build.StaleTableError, match="other listing_snapshots"):
        build.build_directory(
            Inputs(spark, odd, listing_snapshots=filtered_df), output_dir, resume=True
        )
    assert get_parquet_mtimes(output_dir) == mtimes_before
    assert build.register_stage_views(spark, output_dir) == list(build.STAGES[:9])
    check_sql = "SELECT bool_and(day_1st <=> days_elapsed(scraper_timestamp)) FROM monthly_sales"
    assert spark.sql(check_sql).first() == (True,)

    resumed_run = build.materialize_stages(
        Census.of(spark, odd), output_dir, resume=True
    )
    assert [stage.reused for stage in resumed_run] == [True] * 9 + [False] * 14
    assert get_parquet_mtimes(output_dir).items() > mtimes_before.items()
    for stage in build.STAGES:
        assert_same_rows(
            Table(spark, f"{output_dir}/{stage}").read(), run_sql_definition(stage, odd)
        )
    assert (tmp_path / "outlier_filter" / "version=1" / "yearmonth=202001").is_dir()
    third_run = build.materialize_stages(Census.of(spark, odd), output_dir, resume=True)
    assert all(stage.reused for stage in third_run)


def test_invalid_input_schema_fails_build_before_writing(spark, tmp_path):
    input_dir = write_tables(tmp_path, {})
    spark.range(1).write.mode("overwrite").parquet(f"{input_dir}/shop_profiles.parquet")
    with pytest.raises(SchemaError, match="shop_profiles"):
        build.build_directory(Inputs(spark, input_dir), f"{input_dir}/output")
    assert not (tmp_path / "output").exists()


def test_published_tables_return_same_version_by_name_and_location(
    spark, odd, small, tmp_path
):
    def publish_and_verify(input_dir, **options):
        publish.publish_stages(
            Inputs(spark, input_dir),
            "market",
            f"{tmp_path}/a b",
            stages=stages,
            **options,
        )
        reader_session = spark.newSession()
        for stage in stages:
            table_metadata = dict(
                row[:2]
                for row in reader_session.sql(
                    f"DESCRIBE EXTENDED market.{stage}"
                ).collect()
            )
            for df in (
                reader_session.table(f"market.{stage}"),
                reader_session.read.parquet(unquote(table_metadata["Location"])),
            ):
                assert_same_rows(df, run_sql_definition(stage, input_dir))

    stages = ["monthly_rollup", "outlier_filter"]
    publish_and_verify(small)
    with pytest.raises(FileExistsError, match="market already holds monthly_rollup"):
        publish_and_verify(odd)
    publish_and_verify(odd, replace=True)


def test_export_is_partitioned_by_tier_and_sorted_by_rank(spark, tmp_path):
    shops = [
        (1, 9e9, 5),
        (1, 9e9, 5),
        (2, 7, 1),
        (3, 7, 1),
        (4, 7, 2),
        (5, 8, 9),
        (6, 0, 1),
    ]
    rows = [
        {"shop_id": shop_id, "annual_turnover": turnover, "num_item": item_count}
        | {"umkm": "mikro" if turnover < 3e8 else "menengah"}
        for shop_id, turnover, item_count in shops
    ]
    schema = "shop_id long, num_item long, annual_turnover double, umkm string"
    exported_df = export.export_directory(
        table(spark, schema, rows), str(tmp_path / "csv")
    )
    expected_ranks = [(1, 1), (1, 1), (2, 3), (3, 3), (4, 5), (5, 2), (6, 6)]
    assert values(exported_df, "shop_id", "turnover_rank") == expected_ranks

    files = list(tmp_path.glob("csv/*/*.csv"))
    assert {file.parent.name for file in files} == {"umkm=mikro", "umkm=menengah"}
    for file in files:
        records = csv.DictReader(file.read_text().splitlines())
        file_ranks = [int(record["turnover_rank"]) for record in records]
        assert file_ranks == sorted(file_ranks)


def test_incremental_load_adds_only_new_lines(spark, odd, tmp_path):
    lines_df = Inputs(spark, odd).crawl_lines
    crawl_load.load_crawl_lines(
        lines_df.filter("file_name = 'crawl-0.jsonl'"), str(tmp_path)
    )
    loaded_df = crawl_load.load_crawl_lines(lines_df, str(tmp_path))
    assert_same_rows(loaded_df, run_sql_definition("crawl_file_load", odd))
    invalid_df = lines_df.join(
        loaded_df.filter("status != 'ok'").select("line_id", "status"), "line_id"
    )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/quarantine"), invalid_df)


def test_delivery_merge_replaces_rows_by_scrape_key_and_is_idempotent(spark, tmp_path):
    target_table = deliveries.snapshot_table(spark, str(tmp_path))
    old_rows = [
        make_scrape("2020-01-01", 1, 9),
        make_scrape("2020-02-01", 2, 9),
        make_scrape(None, 3, 9),
    ]
    target_table.create(table(spark, schemas.SNAPSHOTS, old_rows * 2))
    new_rows = [
        make_scrape("2020-02-01", 4, 9),
        make_scrape("2020-02-01", 5, 9),
        make_scrape("2019-01-01", 6, 9),
    ]
    delivery_df = table(
        spark, schemas.SNAPSHOTS, [*new_rows, *new_rows, make_scrape(None, 7, 9)]
    )
    common_rows = [
        *[(1, "stored")] * 2,
        *[(3, "stored")] * 2,
        (4, "replaced"),
        (5, "replaced"),
    ]
    for origin in ("inserted", "replaced"):
        merged_df = deliveries.merge_delivery(
            target_table, delivery_df, f"{tmp_path}/quarantine"
        )
        assert values(merged_df, "sold", "origin") == [*common_rows, (6, origin)]
        assert values(spark.read.parquet(f"{tmp_path}/quarantine"), "sold") == [7]


def test_delivery_merge_does_not_shuffle_or_rewrite_unaffected_partitions(
    spark, tmp_path
):
    def get_partition_months(version):
        file_parents = (Path(file).parents for file in target_table.read().inputFiles())
        return sorted(
            parents[1].name[-2:]
            for parents in file_parents
            if parents[2].name == version
        )

    target_table = deliveries.snapshot_table(spark, str(tmp_path))
    target_table.create(
        table(
            spark,
            schemas.SNAPSHOTS,
            [make_scrape(f"2020-0{n}-09", n, 9) for n in range(1, 7)],
        )
    )
    delivery_df = table(
        spark,
        schemas.SNAPSHOTS,
        [make_scrape("2020-02-09", 7, 9), make_scrape("2020-08-01", 8, 9)],
    )
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = physical_plan(
            deliveries.merge_delivery(
                target_table, delivery_df, f"{tmp_path}/quarantine"
            )
        )
        assert "Exchange" not in physical_plan(target_table.read())
    join_plan, passthrough_plan = plan.rsplit("\n   +- ", 1)
    assert "PartitionFilters: [NOT concat_ws" in passthrough_plan
    assert (
        "PartitionFilters: [concat_ws" in join_plan
        and "[NOT concat_ws" not in join_plan
    )
    assert "Exchange" not in passthrough_plan
    assert get_partition_months("version=2") == ["02", "08"]
    assert get_partition_months("version=1") == ["01", "03", "04", "05", "06"]


def test_late_arriving_scrape_rewrites_only_its_bucket(spark, tmp_path):
    target_table = deliveries.snapshot_table(spark, str(tmp_path))
    february_rows = [
        make_scrape("2020-02-01", 1, 9, item_id=item_id) for item_id in range(20)
    ]
    files_before = set(
        target_table.create(table(spark, schemas.SNAPSHOTS, february_rows)).inputFiles()
    )
    delivery_df = table(spark, schemas.SNAPSHOTS, [make_scrape("2020-02-02", 2, 9)])
    merged_df = deliveries.merge_delivery(
        target_table, delivery_df, f"{tmp_path}/quarantine"
    )
    assert values(merged_df, "sold", "origin") == [
        *[(1, "stored")] * 20,
        (2, "inserted"),
    ]
    assert (
        len(files_before - set(target_table.read().inputFiles()))
        == 1
        < len(files_before)
    )


def test_monthly_sales_refresh_deletes_item_when_its_only_sale_is_retracted(
    spark, tmp_path
):
    census = make_census(
        spark,
        *(make_scrape("2020-01-11", 41, 41, item_id=item_id) for item_id in (1, 2)),
    )
    snapshots_df = census.inputs.snapshots
    target_table = deliveries.sales_table(spark, str(tmp_path))
    target_table.create(census.monthly_sales)
    delivery_df = table(spark, schemas.SNAPSHOTS, [make_scrape("2020-01-11", 0, 0)])
    for expected in ([(1, "delete", 32, None)], []):
        changes_df = deliveries.refresh_monthly_sales(
            target_table, snapshots_df, delivery_df
        )
        assert (
            values(changes_df, "item_id", "change", "old_units", "new_units")
            == expected
        )
        assert values(target_table.read(), "item_id") == [2]


def test_store_update_matches_full_rebuild_and_is_idempotent(spark, odd, tmp_path):
    inputs = Inputs(spark, odd)
    store_path = str(tmp_path / "store")
    merged_inputs = {
        "listing_snapshots": run_sql_definition(
            "snapshot_delivery_merge", odd
        ).drop_columns("origin"),
        "listing_catalog": run_sql_definition("merged_catalog", odd),
        "shop_profiles": run_sql_definition("shop_profile_upsert", odd).drop_columns(
            "action"
        ),
    }
    rebuild_dir = write_tables(
        tmp_path, {name: rows.to_pylist() for name, rows in merged_inputs.items()}
    )
    expected = {
        "listing_snapshots": merged_inputs["listing_snapshots"],
        "shop_profiles": merged_inputs["shop_profiles"],
        "monthly_sales": run_sql_definition("monthly_sales", rebuild_dir),
        "shop_directory": run_sql_definition("shop_directory", rebuild_dir),
    }
    null_key_df = inputs.delivery.exceptAll(inputs.delivery.dropna(subset=SCRAPE_KEY))
    shop_ids = values(inputs.profiles, "shop_id") + values(inputs.recrawls, "shop_id")

    def update_and_verify():
        changes_df = store.update_store(inputs, store_path)
        for name, rows in expected.items():
            assert_same_rows(
                Table(spark, f"{store_path}/{name}").read().drop("recrawled"), rows
            )
        assert_same_rows(
            spark.read.parquet(f"{store_path}/quarantine/snapshots"), null_key_df
        )
        assert (
            spark.read.parquet(f"{store_path}/quarantine/profiles").count()
            == shop_ids.count(None)
            > 0
        )
        return values(changes_df, *changes_df.columns)

    change_report = update_and_verify()
    assert {row[1] for row in change_report} > {"same"}
    assert update_and_verify() == change_report
    with pytest.raises(build.StaleTableError, match="other settings"):
        store.update_store(inputs, store_path, Settings(short_counter_days=7))
