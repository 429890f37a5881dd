"""Publishing of the stages as plain catalog tables that can be read without this library."""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from shopcensus.jobs.build import STAGES, materialize_stages
from shopcensus.operators.joins import union_all
from shopcensus.plans.census import Census
from shopcensus.settings import DEFAULTS, Settings
from shopcensus.sources.inputs import CENSUS_INPUTS, Inputs
from shopcensus.sources.scratch import short_lived
from shopcensus.sources.tables import Table


def qualified(*parts: str) -> str:
    """Return a backtick-quoted SQL identifier for a database or table."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def check_target_tables(
    spark: SparkSession,
    database: str,
    location: str,
    table_names: Sequence[str],
    replace: bool = False,
) -> list[str]:
    """Create the database if needed and return existing target tables; raise if any without `replace`."""
    statement = f"CREATE DATABASE IF NOT EXISTS {qualified(database)} LOCATION :path"
    spark.sql(statement, {"path": location})
    existing_tables = [
        name
        for name in table_names
        if spark.catalog.tableExists(qualified(database, name))
    ]
    if existing_tables and not replace:
        raise FileExistsError(f"{database} already holds {', '.join(existing_tables)}")
    return existing_tables


def publish_stages(
    inputs: Inputs,
    database: str,
    output: str,
    settings: Settings = DEFAULTS,
    replace: bool = False,
    stages: Sequence[str] = STAGES,
) -> None:
    """Write a new version of the stages under `output` and register them as tables in `database`.

    Tables are pointed at the new version only after it is fully written, and each location is a
    directory containing only Parquet data. Previous versions are retained for in-flight readers.
    If a target table exists, the job fails before writing anything unless `replace` is set.
    """
    spark = inputs.spark
    inputs.check(*CENSUS_INPUTS)
    existing_tables = check_target_tables(spark, database, output, stages, replace)

    version_path = f"{output}/edition-{uuid4().hex[:12]}"
    with short_lived(spark):
        stored_stages = materialize_stages(
            Census(inputs, settings), version_path, stages, partitioned=False
        )
    for stage in stored_stages:
        table_name = qualified(database, stage.name)
        if (
            stage.name in existing_tables
            and spark.table(table_name).dtypes != stage.rows.dtypes
        ):
            raise FileExistsError(
                f"{database}.{stage.name} is a table with other columns"
            )
    for stage in stored_stages:
        table_name = qualified(database, stage.name)
        path = Table(spark, f"{version_path}/{stage.name}").plain_folder()
        if stage.name in existing_tables:
            spark.sql(f"ALTER TABLE {table_name} SET LOCATION :path", {"path": path})
        else:
            spark.catalog.createTable(table_name, path, "parquet", stage.rows.schema)


def count_published_rows(spark: SparkSession, database: str) -> DataFrame:
    """Count the rows and distinct shops of each published stage, reading it by table name."""
    return union_all(
        spark.table(qualified(database, stage)).agg(
            lit(stage_no).alias("stage_no"),
            lit(stage).alias("stage"),
            count("*").alias("row_count"),
            count_distinct("shop_id").alias("shops"),
        )
        for stage_no, stage in enumerate(STAGES, start=1)
    )
