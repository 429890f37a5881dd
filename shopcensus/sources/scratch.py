"""Materialization of intermediate results in the cluster's shared checkpoint directory."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from urllib.parse import urlsplit
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from shopcensus.sources.files import TempFolder
from shopcensus.sources.parquet import write_parquet

_APPLICATION_FOLDERS: dict[tuple[str, str], TempFolder] = {}
_BLOCK_FOLDER: ContextVar[TempFolder | None] = ContextVar("block_folder", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a scratch directory in the warehouse.

    Spark's default warehouse is local to the submitting machine. Executors on a cluster cannot
    access it, so that case raises a `ValueError`.
    """
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    is_local = urlsplit(warehouse_dir).scheme in ("", "file")
    if is_local and not spark.sparkContext.master.startswith("local"):
        raise ValueError(
            f"set spark.checkpoint.dir: executors cannot share {warehouse_dir}"
        )
    return f"{warehouse_dir.rstrip('/')}/_scratch"


def _application_folder(spark: SparkSession) -> TempFolder:
    shared_dir = shared_folder(spark)
    cache_key = (spark.sparkContext.applicationId, shared_dir)
    if cache_key not in _APPLICATION_FOLDERS:
        _APPLICATION_FOLDERS[cache_key] = TempFolder(spark, shared_dir)
    return _APPLICATION_FOLDERS[cache_key]


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path, valid until the application or enclosing `short_lived` block ends."""
    folder = _BLOCK_FOLDER.get() or _application_folder(spark)
    return f"{folder.path}/{label}-{uuid4().hex[:12]}"


@contextmanager
def short_lived(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit. Results must be written elsewhere to outlive it."""
    folder = TempFolder(spark, _application_folder(spark).path)
    token = _BLOCK_FOLDER.set(folder)
    try:
        yield
    finally:
        _BLOCK_FOLDER.reset(token)
        folder.free()


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    write_parquet(rows, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Eagerly write `rows` to shared storage and return a DataFrame that reads them back.

    The result survives executor loss. Parquet also enables column pruning and gives Spark accurate
    size statistics for choosing join strategies.
    """
    return _write_and_reload(rows, scratch_path(rows.sparkSession, label))


def materialize_result(
    spark: SparkSession, label: str, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build_df` and delete its intermediate scratch data."""
    path = scratch_path(spark, label)
    with short_lived(spark):
        return _write_and_reload(build_df(), path)


def materialize_chain(
    rows: DataFrame, steps: Mapping[str, Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply the labelled steps in order, materializing each result and then deleting the previous."""
    spark, previous_folder = rows.sparkSession, None
    for label, step in steps.items():
        folder = TempFolder(
            spark, (_BLOCK_FOLDER.get() or _application_folder(spark)).path
        )
        with short_lived(spark):
            rows = _write_and_reload(step(rows), f"{folder.path}/{label}")
        if previous_folder:
            previous_folder.free()
        previous_folder = folder
    return rows
