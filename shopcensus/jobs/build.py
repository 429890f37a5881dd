"""Run the census pipeline stage by stage, materializing each stage as a table."""

import json
from collections.abc import Sequence, Set
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from dataclasses import dataclass
from functools import partial
from operator import attrgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, lit

from shopcensus.columns import ITEM_KEY, LISTING_KEY
from shopcensus.functions.dates import register_sql_functions
from shopcensus.operators.joins import union_all
from shopcensus.operators.ledger import AuditedFilter
from shopcensus.plans.census import Census
from shopcensus.settings import DEFAULTS, Settings
from shopcensus.sources.inputs import CENSUS_INPUTS, Inputs
from shopcensus.sources.parquet import BucketSpec
from shopcensus.sources.scratch import short_lived
from shopcensus.sources.tables import Table, is_bulk

SALES_STAGES = ("monthly_rollup", "monthly_sales", "gap_month_impute", "outlier_filter")
_ACTIVITY_STAGES = (
    "item_seasonal_index",
    "item_seasonal_variance",
    "item_seasonal_profile",
    "item_activity_flags",
    "shop_activity_score",
)
_IDENTITY_STAGES = ("listing_variants", "recycled_listing_flags", "shop_identity_score")
_SELECTION_STAGES = (
    "active_shops",
    "active_items",
    "active_item_months",
    "shop_monthly_revenue",
    "shop_seasonal_index",
    "shop_revenue_variance",
    "item_price_range",
    "price_anomaly_flags",
)
# Phases run sequentially. Branches within a phase are independent and run concurrently.
_PHASES = (
    (SALES_STAGES,),
    (_ACTIVITY_STAGES, _IDENTITY_STAGES),
    (_SELECTION_STAGES,),
    (("shop_revenue_volatility",), ("clean_item_months", "shop_directory")),
)
STAGES = tuple(stage for phase in _PHASES for branch in phase for stage in branch)
_FIRST_STAGE_BY_INPUT = dict(
    zip(CENSUS_INPUTS, ("monthly_rollup", "listing_variants", "shop_directory"))
)
_PARTITION_COLUMNS = {"outlier_filter": "yearmonth"}
# Maps each stage that drops rows to its source, if that is materialized and so cheap to count.
_LEDGER_SOURCES = {
    "monthly_rollup": "inputs.snapshots",
    "gap_month_impute": None,
    "outlier_filter": "sales_growth",
    "item_seasonal_index": "outlier_filter",
    "listing_variants": "inputs.catalog",
    "active_item_months": "outlier_filter",
    "item_price_range": "shop_revenue_variance",
    "price_anomaly_flags": "item_price_range",
    "clean_item_months": "price_anomaly_flags",
}


class StaleTableError(ValueError):
    """A stored table was made with other settings or from other inputs than the present run's."""


@dataclass(frozen=True)
class StoredStage:
    """A materialized stage as read back from storage, and whether a previous run produced it."""

    name: str
    rows: DataFrame
    reused: bool


def _get_stage_inputs(stage: str) -> list[str]:
    stages_so_far = STAGES[: STAGES.index(stage) + 1]
    return [
        name
        for name, first_stage in _FIRST_STAGE_BY_INPUT.items()
        if first_stage in stages_so_far
    ]


def _plan_stage_buckets(
    census: Census, pending_stages: Set[str]
) -> dict[str, BucketSpec]:
    """Return bucket specs that preserve stage partitioning in large crawls, to save readers a shuffle.

    The first stage of a chain shuffles and the rest inherit its partitioning, so the whole chain
    must be in `pending_stages`. A single task reads each bucket and scans the rows of any skewed
    item id in it, so the sales stages are not bucketed under heavy skew. The later chains are
    unaffected because they contain only listing-month rows.
    """
    if len(pending_stages) < 2 or census.items.tasks is None:
        return {}
    num_partitions = int(census.inputs.spark.conf.get("spark.sql.shuffle.partitions"))
    specs_by_chain = {
        _ACTIVITY_STAGES[:3]: BucketSpec(num_partitions, LISTING_KEY),
        ("item_price_range",): BucketSpec(num_partitions, LISTING_KEY),
    }
    if census.items.crowds_fit_a_task:
        specs_by_chain[SALES_STAGES[:3]] = BucketSpec(census.items.tasks, ITEM_KEY)
    return {
        stage: specs_by_chain[chain]
        for chain in specs_by_chain
        if pending_stages >= set(chain)
        for stage in chain
    }


def materialize_stages(
    census: Census,
    output_dir: str,
    stages: Sequence[str] = STAGES,
    resume: bool = False,
    partitioned: bool = True,
    ledgers: bool = False,
) -> list[StoredStage]:
    """Write each stage to the table `<output_dir>/<stage>`, which downstream stages then read.

    Committed tables are never overwritten. If one exists, the job fails before writing anything,
    unless `resume` is set and the table was built with the same settings and input rows.
    Uncommitted output from an interrupted run is ignored and rebuilt. If `partitioned` is set, the
    clean sales are partitioned by month.

    If `ledgers` is set, stages count their dropped rows during the write. The counts are committed
    atomically with the data, so failures and reruns cannot lose or duplicate them.
    """
    spark = census.inputs.spark
    partition_cols = _PARTITION_COLUMNS if partitioned else {}
    tables = {
        stage: Table(
            spark, f"{output_dir}/{stage}", partition_by=partition_cols.get(stage)
        )
        for stage in stages
    }
    completed_stages = [stage for stage, table in tables.items() if table.exists()]
    audited_stages = _LEDGER_SOURCES if ledgers else {}
    if completed_stages and not resume:
        raise FileExistsError(
            f"{output_dir} already holds {', '.join(completed_stages)}"
        )

    def get_lineage(stage: str) -> dict[str, str]:
        input_fingerprints = {
            name: fingerprint_futures[name].result()
            for name in _get_stage_inputs(stage)
        }
        return {"settings": census.settings.to_json(), **input_fingerprints}

    def build_metadata(
        stage: str, ledger: AuditedFilter | None, written_df: DataFrame
    ) -> str:
        if ledger is None:
            return json.dumps(get_lineage(stage))
        if source := _LEDGER_SOURCES[stage]:
            drop_stats = ledger.account(rows_in=attrgetter(source)(census).count())
        else:
            drop_stats = ledger.account(rows_kept=written_df.count())
        return json.dumps({**get_lineage(stage), "ledger": drop_stats})

    def materialize_branch(branch: Sequence[str]) -> None:
        for stage in branch:
            if stage in completed_stages:
                census.use_stored(stage, tables[stage].read())
            elif stage in tables:
                ledger = census.open_ledger(stage) if stage in audited_stages else None
                df = getattr(census, stage)
                in_place = stage in partition_cols and is_bulk(census.inputs.snapshots)
                bucket_spec = _plan_stage_buckets(
                    census, tables.keys() - completed_stages
                ).get(stage)
                df = tables[stage].create(
                    df, partial(build_metadata, stage, ledger), in_place, bucket_spec
                )
                census.use_stored(stage, df)

    with ThreadPoolExecutor() as pool:
        required_inputs = {
            name for stage in stages for name in _get_stage_inputs(stage)
        }
        fingerprint_futures = {
            name: pool.submit(census.inputs.fingerprint, name)
            for name in required_inputs
        }
        for stage in completed_stages:
            metadata = json.loads(tables[stage].note())
            if changed := [
                name
                for name, value in get_lineage(stage).items()
                if metadata[name] != value
            ]:
                raise StaleTableError(
                    f"{tables[stage].path} was built with other {changed[0]}"
                )
            if stage in audited_stages and "ledger" not in metadata:
                raise StaleTableError(
                    f"{tables[stage].path} was built without a ledger"
                )
        for phase in _PHASES:
            for future in [
                pool.submit(copy_context().run, materialize_branch, branch)
                for branch in phase
            ]:
                future.result()
    return [
        StoredStage(stage, getattr(census, stage), stage in completed_stages)
        for stage in stages
    ]


def build_directory(
    inputs: Inputs,
    output_dir: str,
    settings: Settings = DEFAULTS,
    resume: bool = False,
    keep_stages: bool = True,
    ledgers: bool = False,
) -> DataFrame:
    """Build, write and return the shop directory; `keep_stages` also writes intermediate stages."""
    inputs.check(*CENSUS_INPUTS)
    stages = STAGES if keep_stages else STAGES[-1:]
    with short_lived(inputs.spark):
        census = Census(inputs, settings)
        return materialize_stages(census, output_dir, stages, resume, ledgers=ledgers)[
            -1
        ].rows


def estimate_sales(
    inputs: Inputs, output_dir: str, settings: Settings = DEFAULTS, resume: bool = False
) -> DataFrame:
    """Materialize the stages through the clean monthly sales and return totals per month."""
    with short_lived(inputs.spark):
        clean_sales = materialize_stages(
            Census(inputs, settings), output_dir, SALES_STAGES, resume
        )[-1].rows
    return clean_sales.groupBy("yearmonth").agg(
        F.count("*").alias("item_rows"),
        count_distinct("shop_id").alias("shops"),
        F.sum("m_sold_adj_final").alias("units"),
        F.sum("omset").alias("revenue"),
    )


def register_stage_views(spark: SparkSession, output_dir: str) -> list[str]:
    """Register the SQL date functions and a temp view per completed stage; return the view names."""
    register_sql_functions(spark)
    tables = {stage: Table(spark, f"{output_dir}/{stage}") for stage in STAGES}
    completed_stages = [stage for stage, table in tables.items() if table.exists()]
    for stage in completed_stages:
        tables[stage].read().createOrReplaceTempView(stage)
    return completed_stages


def read_drop_ledger(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the dropped-row counts of a build's completed stages, one row per `stage` and `rule`.

    `rows_in` is the row count of the stage's source. `rows_dropped` counts the rows for which this
    rule was the first to fail.
    """
    records = []
    for stage in _LEDGER_SOURCES:
        table = Table(spark, f"{output_dir}/{stage}")
        if table.exists() and (drop_stats := json.loads(table.note()).get("ledger")):
            drop_counts = drop_stats["dropped"].items()
            records += [
                (stage, rule, drop_stats["rows_in"], count)
                for rule, count in drop_counts
            ]
    schema = "stage string, rule string, rows_in long, rows_dropped long"
    return spark.createDataFrame(records, schema)


def build_stage_report(stored_stages: Sequence[StoredStage]) -> DataFrame:
    """Return one row per stage with its number, name, row count and whether it was reused."""
    return union_all(
        stage.rows.agg(
            lit(stage_no).alias("stage_no"),
            lit(stage.name).alias("stage"),
            F.count("*").alias("row_count"),
            lit(stage.reused).alias("reused"),
        )
        for stage_no, stage in enumerate(stored_stages, start=1)
    )
