"""Check large-table query plans on small inputs: shuffle behavior and unchanged results."""

import re

import pytest
from pyspark.sql.functions import isnull

from shopcensus import Census, Inputs
from shopcensus.cli import discover_queries
from shopcensus.jobs import build, deliveries
from shopcensus.operators import groups, membership
from shopcensus.sources import tables
from shopcensus.streaming.sales import MonthlyRollup
from tests.compare import assert_same_rows, run_sql_definition
from tests.plans import physical_plan, spark_settings
from tests.rows import make_scrape, table, values


@pytest.fixture(autouse=True)
def as_if_large(spark, monkeypatch):
    monkeypatch.setattr(membership, "_MOST_LISTED_KEYS", 20)
    monkeypatch.setattr(tables, "_BULK_ROWS", 1)
    monkeypatch.setattr(tables, "_LEAST_FILE_ROWS", 0)
    options = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "2",
    }
    with spark_settings(spark, options):
        yield


@pytest.fixture
def written(monkeypatch):
    """Capture the plans of all writes by table name, marking pre-write shuffles as 'regrouped'."""
    plans, original_write = {}, tables._write

    def write_spy(df, path, partition_by, mode, in_place):
        name = re.sub(r"/version=\d+", "", path).rpartition("/")[2]
        plans[name] = (
            plans.get(name, "") + physical_plan(df) + "regrouped" * (not in_place)
        )
        original_write(df, path, partition_by, mode, in_place)

    monkeypatch.setattr(tables, "_write", write_spy)
    return plans


def assert_no_row_shuffle(plan):
    assert not re.search("SortMergeJoin|ShuffledHashJoin|regrouped", plan)


def check_query_and_get_plan(spark, data_dir, name, definition=None):
    """Assert that a query's result matches its SQL definition and return its physical plan."""
    result_df = discover_queries()[name](spark, data_dir)
    plan = physical_plan(result_df)
    assert_same_rows(result_df, run_sql_definition(definition or name, data_dir))
    return plan


def test_task_count_scales_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(groups, "_TASK_ROWS", 10)
    cores = spark.sparkContext.defaultParallelism
    groupings = (
        groups.SkewAwareGroups.measure(spark.range(n * cores), ["id"])
        for n in (10, 20, 60)
    )
    assert [grouping.tasks for grouping in groupings] == [None, 2 * cores, 6 * cores]


def test_outlier_filter_joins_sales_to_fences_without_shuffle(spark, odd):
    assert_no_row_shuffle(physical_plan(Census(Inputs(spark, odd)).outlier_filter))


def test_reading_snapshots_with_delivery_avoids_shuffle(spark, odd):
    inputs = Inputs(spark, odd)
    merged_df = deliveries.with_delivery(inputs.snapshots, inputs.delivery)
    assert "Exchange hashpartitioning" not in physical_plan(merged_df)
    assert_same_rows(
        merged_df,
        run_sql_definition("snapshot_delivery_merge", odd).drop_columns("origin"),
    )


def test_streaming_sales_writes_log_and_table_without_shuffle(spark, odd, written):
    check_query_and_get_plan(spark, odd, "stream_monthly_sales")
    assert_no_row_shuffle(written["tallies"] + written["monthly_sales"])


def test_streaming_rollup_writes_log_and_table_without_shuffle(spark, odd, written):
    check_query_and_get_plan(spark, odd, "stream_monthly_rollup", "monthly_rollup")
    assert_no_row_shuffle(written["tallies"] + written["monthly_rollup"])


@pytest.fixture
def eleven_tasks(monkeypatch):
    """Force 11 tasks for every measured table and return a regex matching that shuffle."""
    tasks = property(lambda self: None if self.measured is None else 11)
    monkeypatch.setattr(groups.SkewAwareGroups, "tasks", tasks)
    return re.compile(r"Exchange hashpartitioning\(shop_id#\w+, item_id#\w+, 11\)")


def test_elapsed_time_sales_uses_bounded_partitions(spark, odd, eleven_tasks):
    plan = check_query_and_get_plan(spark, odd, "elapsed_time_sales")
    assert len(eleven_tasks.findall(plan)) == plan.count("Exchange") == 1


def test_merge_shuffles_only_delivered_rows(spark, odd, written):
    plan = check_query_and_get_plan(spark, odd, "snapshot_delivery_merge")
    _, _, stored_plan, untouched_plan = re.split(r"\n   [:+]- ", plan)
    assert_no_row_shuffle(written["listing_snapshots"] + stored_plan + untouched_plan)


def test_sales_refresh_writes_without_extra_shuffle(spark, odd, written):
    check_query_and_get_plan(spark, odd, "monthly_sales_refresh")
    assert_no_row_shuffle(written["monthly_sales"])


def test_counter_repair_uses_bounded_partitions(spark, odd, eleven_tasks):
    plan = check_query_and_get_plan(spark, odd, "counter_repair")
    assert len(eleven_tasks.findall(plan)) == plan.count("Exchange") == 1


def test_counter_reset_audit_uses_bounded_partitions(spark, odd, eleven_tasks):
    plan = check_query_and_get_plan(spark, odd, "counter_reset_audit")
    assert len(eleven_tasks.findall(plan)) == plan.count("Exchange") == 1


def test_crawl_visits_are_written_without_extra_shuffle(spark, odd, written):
    check_query_and_get_plan(spark, odd, "stream_crawl_visits")
    assert_no_row_shuffle(written["tallies"] + written["visits"])


def test_price_and_growth_fences_share_one_shuffle(spark, odd):
    plan = check_query_and_get_plan(spark, odd, "category_month_fences")
    assert plan.count("REPARTITION_BY") == 1
    assert plan.index("Generate") < plan.index("REPARTITION_BY")


def test_snapshot_landing_does_not_shuffle_existing_rows(spark, odd, written):
    check_query_and_get_plan(spark, odd, "stream_snapshot_landing")
    assert_no_row_shuffle(written["landed"])


def test_resumed_build_writes_filtered_sales_without_shuffle(
    spark, odd, tmp_path, written
):
    build.materialize_stages(
        Census.of(spark, odd), str(tmp_path), build.SALES_STAGES[:1]
    )
    stages = build.materialize_stages(
        Census.of(spark, odd), str(tmp_path), build.SALES_STAGES, True
    )
    assert_same_rows(stages[-1].rows, run_sql_definition("outlier_filter", odd))
    assert_no_row_shuffle(written["outlier_filter"])


def test_chained_price_index_uses_bounded_partitions(spark, odd, eleven_tasks):
    assert eleven_tasks.search(
        check_query_and_get_plan(spark, odd, "chained_price_index")
    )


def test_outliers_are_counted_without_shuffle(spark, odd, tmp_path, written):
    build.materialize_stages(
        Census.of(spark, odd), str(tmp_path), ["outlier_filter"], ledgers=True
    )
    expected_df = spark.createDataFrame(run_sql_definition("stage_drop_ledger", odd))
    ledger_df = build.read_drop_ledger(spark, str(tmp_path))
    assert_same_rows(ledger_df, expected_df.filter("stage = 'outlier_filter'"))
    assert_no_row_shuffle(written["outlier_filter"])


def test_stage_tables_use_zstd_compression(spark, odd, tmp_path):
    (stage,) = build.materialize_stages(
        Census.of(spark, odd), str(tmp_path), ["monthly_rollup"]
    )
    assert {file.split(".")[-2] for file in stage.rows.inputFiles()} == {"zstd"}


@pytest.mark.parametrize("copies", [1, 3])
def test_large_batch_is_preaggregated_only_if_row_count_halves(
    spark, tmp_path, written, copies
):
    job = MonthlyRollup(spark, str(tmp_path))
    scrapes = [
        make_scrape("2020-01-05", 1, 1, item_id=item_id) for item_id in range(10)
    ] * copies
    job.apply(job.prepare(table(spark, job.schema, scrapes)), 0)
    assert ("Exchange" in written["tallies"]) == (copies > 1)
    assert values(job.tallies.read(), "scrapes") == [copies] * 10
    assert dict(job.tallies.read().dtypes)["scrapes"] == "bigint"


def test_recomputing_unaffected_months_preserves_their_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(membership, "_MOST_BLOCKS", 1)
    job = MonthlyRollup(spark, str(tmp_path))
    for batch_id, (num_items, price) in enumerate([(600, 10.0), (300, 20.0)]):
        scrapes = [
            make_scrape("2020-01-05", 1, 1, item_id=item_id, price=price)
            for item_id in range(num_items)
        ]
        batch_df = job.prepare(table(spark, job.schema, scrapes))
        job.apply(batch_df, batch_id)
    assert not job.touched_by(batch_df).filter("item_id >= 300").isEmpty()
    expected = [(item_id, 15 if item_id < 300 else 10) for item_id in range(600)]
    assert values(job.result(), "item_id", "price") == expected


def test_elapsed_time_sales_hash_aggregates_only_monthly_totals(spark, odd):
    plan = check_query_and_get_plan(spark, odd, "elapsed_time_sales")
    assert (plan.count("HashAggregate"), plan.count("Sort [")) == (2, 1)


def test_counter_repair_avoids_hash_aggregating_scrapes(spark, odd):
    assert "max(counter" not in check_query_and_get_plan(spark, odd, "counter_repair")


def test_counter_reset_audit_uses_single_sort(spark, odd):
    plan = check_query_and_get_plan(spark, odd, "counter_reset_audit")
    assert (plan.count("Aggregate"), plan.count("Sort [")) == (0, 1)


REPARTITIONED_STAGES = (
    *("monthly_sales", "gap_month_impute", "item_seasonal_variance"),
    *("item_seasonal_profile", "item_activity_flags", "price_anomaly_flags"),
)


@pytest.fixture
def created(monkeypatch, eleven_tasks):
    """Capture the physical plan of each created table while simulating a large crawl."""
    plans, original_create = {}, tables.Table.create

    def create_spy(self, df, *args):
        plans[self.path.rpartition("/")[2]] = physical_plan(df)
        return original_create(self, df, *args)

    monkeypatch.setattr(tables.Table, "create", create_spy)
    return plans


def test_drop_ledger_preserves_stage_partitioning(spark, odd, created):
    check_query_and_get_plan(spark, odd, "stage_drop_ledger")
    assert [
        stage for stage in REPARTITIONED_STAGES if "Exchange" in created[stage]
    ] == []


def test_bucketed_stages_are_stored_as_regular_tables(spark, odd, tmp_path, created):
    build.build_directory(Inputs(spark, odd), str(tmp_path))
    assert [
        stage for stage in REPARTITIONED_STAGES if "Exchange" in created[stage]
    ] == []
    assert not spark.catalog.listTables(pattern="shopcensus_buckets_*")
    for stage in build.STAGES:
        assert_same_rows(
            tables.Table(spark, f"{tmp_path}/{stage}").read(),
            run_sql_definition(stage, odd),
        )


@pytest.fixture
def crowded_census(spark, odd, monkeypatch):
    """Return a census that treats the null item_id as a skewed key."""

    def fake_find_skewed_keys(df, keys):
        return isnull("item_id") if keys == ["item_id"] else None

    monkeypatch.setattr(groups, "find_crowded", fake_find_skewed_keys)
    return Census(Inputs(spark, odd))


def test_skewed_item_preserves_bucketing_of_other_items(
    crowded_census, odd, tmp_path, created
):
    for stage in build.materialize_stages(crowded_census, str(tmp_path)):
        assert_same_rows(stage.rows, run_sql_definition(stage.name, odd))
    assert [
        stage
        for stage in REPARTITIONED_STAGES
        if "Bucketed: true" not in created[stage]
    ] == []
    assert [
        stage for stage in REPARTITIONED_STAGES[2:] if "Exchange" in created[stage]
    ] == []


def test_item_exceeding_task_row_limit_is_not_bucketed(
    crowded_census, eleven_tasks, monkeypatch
):
    monkeypatch.setattr(groups, "MAX_ORDINARY_ROWS", 1)
    assert set(build._plan_stage_buckets(crowded_census, set(build.STAGES))) == {
        *("item_seasonal_index", "item_seasonal_variance"),
        *("item_seasonal_profile", "item_price_range"),
    }
