"""Partitioned Parquet tables with atomic commits.

Each write goes to a new version directory and becomes visible only once a commit marker references
it. Updates are copy-on-write: the affected partitions are rewritten, and the marker records which
directory holds each partition. Partition pruning is left to Spark.
"""

import json
import secrets
from collections.abc import Callable, Collection, Sequence
from math import ceil
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, ifnull, lit, pmod, xxhash64
from pyspark.sql.types import StringType, StructField, StructType

from shopcensus.operators.joins import union_all
from shopcensus.operators.membership import semi_join, anti_join
from shopcensus.sources.files import HadoopFileSystem
from shopcensus.sources.parquet import (
    MAX_OPEN_FILES,
    BucketSpec,
    write_bucketed,
    write_parquet,
)
from shopcensus.sources.scratch import materialize

# Session config key for the number of hash buckets. A table's bucket count is fixed at creation.
BUCKETS_SETTING = "spark.shopcensus.buckets"
_DEFAULT_BUCKETS = 16
# Tables that are also partitioned by period divide the bucket count across a year of periods.
_PERIODS_SHARING_BUCKETS = 12
_NULL_IN_FOLDER_NAMES = "__HIVE_DEFAULT_PARTITION__"
# Below these row counts (total and per file), writes are shuffled into one file per partition.
_BULK_ROWS, _LEAST_FILE_ROWS = 500_000, 4_000


class _Commit(NamedTuple):
    number: int
    schema: dict
    key: list[str]
    partition_columns: list[str]
    buckets: int
    note: str
    folders: list[str]


def is_bulk(rows: DataFrame) -> bool:
    """Return whether `rows` is large enough to write it, or data derived from it, `in_place`.

    An `in_place` write avoids a shuffle by having each task write its own file in each partition.
    """
    return rows.count() >= _BULK_ROWS


def _write(
    rows: DataFrame, path: str, partition_by: Sequence[str], mode: str, in_place: bool
) -> None:
    if partition_by and not in_place:
        # Rebalance to get a few evenly sized files per partition, even if partitions are skewed.
        rows = rows.hint("rebalance", *partition_by)
    # With the default attempt id, Hadoop would also commit task output left by a killed append.
    attempt_options = {"mapreduce.job.application.attempt.id": secrets.randbelow(2**31)}
    write_parquet(rows, path, partition_by, mode, attempt_options)


def _partition_name_column(columns: Collection[str]) -> Column:
    """Return each row's partition name: its partition column values joined by slashes."""
    return concat_ws(
        "/", *(ifnull(col(name).cast("string"), lit("")) for name in columns)
    )


def _partition_name_from_folder(folder: str) -> str:
    values = (segment.partition("=")[2] for segment in folder.split("/")[1:])
    return "/".join(
        "" if value == _NULL_IN_FOLDER_NAMES else unquote(value) for value in values
    )


class _CommittedDataset:
    """A versioned dataset at `path` that supports one writer at a time. Readers only need the path.

    Data is partitioned by `partition_by`, a column or expression such as the month, and by a hash
    bucket of the `bucket_by` columns. Both must be derivable from `key`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        partition_by: str | Column | None = None,
        bucket_by: Sequence[str] = (),
    ):
        self.path = path
        self._spark = spark
        self._key = list(key)
        self._partition_by = partition_by
        self._bucket_by = bucket_by
        self._files = HadoopFileSystem(spark, path)

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._latest() is not None

    def note(self) -> str:
        """Return the commit note set at table creation or by the latest append."""
        return self._current().note

    def read(
        self, include: Collection[str] | None = None, without: Collection[str] = ()
    ) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame.

        `include` limits the read to the named partitions, and `without` excludes partitions.
        """
        return self._scan(self._current(), include, without)

    def partitions_of(self, keys_df: DataFrame) -> set[str]:
        """Return the names of the partitions that the keys map to."""
        partitioning = self._partitioning(self._current().buckets)
        names_df = (
            keys_df.withColumns(partitioning)
            .select(_partition_name_column(partitioning))
            .distinct()
        )
        return {name for (name,) in names_df.collect()}

    def near(self, keys_df: DataFrame) -> DataFrame:
        """Read all rows in the partitions that the keys map to."""
        return self.read(self.partitions_of(keys_df))

    def matching(self, keys_df: DataFrame) -> DataFrame:
        """Read the rows whose key appears in `keys_df`."""
        return semi_join(self.near(keys_df), keys_df, self._key)

    def paths(self) -> set[str]:
        """Return the commit marker and directory paths needed to read the current snapshot."""
        if not (commit := self._latest()):
            return set()
        folders = {
            *commit.folders,
            *(folder.partition("/")[0] for folder in commit.folders),
        }
        return {
            self._marker(commit.number),
            *(f"{self.path}/{folder}" for folder in folders),
        }

    def _marker(self, number: int) -> str:
        return f"{self.path}/_commits/{number}.json"

    def _latest(self) -> _Commit | None:
        file_names = self._files.names_in(f"{self.path}/_commits")
        versions = [
            int(name.removesuffix(".json"))
            for name in file_names
            if name.endswith(".json")
        ]
        if not versions:
            return None
        commit = _Commit(
            **json.loads(self._files.read_text(self._marker(max(versions))))
        )
        if self._key and commit.key != self._key:
            raise ValueError(f"{self.path} has the key {commit.key}, not {self._key}")
        if self._key and commit.partition_columns != list(
            self._partitioning(commit.buckets)
        ):
            raise ValueError(
                f"{self.path} is partitioned by {commit.partition_columns}"
            )
        return commit

    def _current(self) -> _Commit:
        if commit := self._latest():
            return commit
        raise FileNotFoundError(f"{self.path} holds no finished table")

    def _partitioning(self, num_buckets: int) -> dict[str, Column]:
        columns = {}
        if isinstance(self._partition_by, str):
            columns[self._partition_by] = col(self._partition_by)
        elif self._partition_by is not None:
            columns["period"] = self._partition_by
        if self._bucket_by:
            columns["bucket"] = pmod(xxhash64(*self._bucket_by), lit(num_buckets))
        return columns

    def _buckets_at_first(self) -> int:
        num_buckets = int(self._spark.conf.get(BUCKETS_SETTING, str(_DEFAULT_BUCKETS)))
        return (
            num_buckets
            if self._partition_by is None
            else ceil(num_buckets / _PERIODS_SHARING_BUCKETS)
        )

    def _planned(self, prev_commit: _Commit | None, rows: DataFrame) -> _Commit:
        """Build a pending commit covering only `rows`, in the next unused version directory."""
        version = prev_commit.number + 1 if prev_commit else 1
        while self._files.exists(f"{self.path}/version={version}"):
            version += 1
        num_buckets = prev_commit.buckets if prev_commit else self._buckets_at_first()
        columns = list(self._partitioning(num_buckets))
        folder = f"version={version}"
        return _Commit(
            version,
            rows.schema.jsonValue(),
            self._key,
            columns,
            num_buckets,
            "",
            [folder],
        )

    def _draft(
        self, prev_commit: _Commit | None, rows: DataFrame, in_place: bool
    ) -> _Commit:
        """Stage `rows` in a new version directory and return a pending commit covering only them."""
        pending = self._planned(prev_commit, rows)
        partitioning = self._partitioning(pending.buckets)
        path = f"{self.path}/{pending.folders[0]}"
        num_periods = 1 if self._partition_by is None else _PERIODS_SHARING_BUCKETS
        in_place &= (
            not self._bucket_by or num_periods * pending.buckets <= MAX_OPEN_FILES
        )
        _write(
            rows.withColumns(partitioning),
            path,
            pending.partition_columns,
            "error",
            in_place,
        )
        return pending

    def _commit(self, pending: _Commit, folders: list[str], note: str) -> None:
        commit = pending._replace(folders=folders, note=note)
        self._files.publish_text(
            self._marker(commit.number), json.dumps(commit._asdict())
        )

    def _scan(
        self,
        commit: _Commit,
        include: Collection[str] | None = None,
        without: Collection[str] = (),
    ) -> DataFrame:
        schema = StructType.fromJson(commit.schema)
        derived_cols = [
            name for name in commit.partition_columns if name not in schema.names
        ]
        read_schema = StructType(
            [*schema, *(StructField(name, StringType()) for name in derived_cols)]
        )
        reader = self._spark.read.schema(read_schema).option("basePath", self.path)
        df = reader.parquet(*(f"{self.path}/{folder}" for folder in commit.folders))
        if include is not None:
            df = df.filter(
                _partition_name_column(commit.partition_columns).isin(list(include))
            )
        if without:
            df = df.filter(
                ~_partition_name_column(commit.partition_columns).isin(list(without))
            )
        quoted_cols = [f"`{name.replace('`', '``')}`" for name in schema.names]
        return df if df.columns == schema.names else df.select(quoted_cols)


class Table(_CommittedDataset):
    """A table that is created once and updated by replacing whole partitions."""

    def create(
        self,
        rows: DataFrame,
        note: str | Callable[[DataFrame], str] = "",
        in_place: bool = False,
        bucket_spec: BucketSpec | None = None,
    ) -> DataFrame:
        """Create the table and return a DataFrame that reads it. Fails if the table already exists.

        `note` may be a function of the written rows, and is committed atomically with them.
        See `is_bulk` for `in_place` writes. For an unpartitioned table, pass the input's hash
        partitioning as `bucket_spec` to group and join the result on those keys without a shuffle.
        """
        if self.exists():
            raise FileExistsError(f"{self.path} already holds a table")
        if bucket_spec and self._partition_by is None and not self._bucket_by:
            pending = self._planned(None, rows)
            path = self._files.qualified(f"{self.path}/{pending.folders[0]}")
            written_df = write_bucketed(rows, path, bucket_spec)
        else:
            pending = self._draft(None, rows, in_place)
            written_df = self._scan(pending)
        self._commit(
            pending,
            self._partitions_in(pending),
            note(written_df) if callable(note) else note,
        )
        return written_df

    def upsert(self, rows: DataFrame, remove: DataFrame | None = None) -> DataFrame:
        """Atomically delete all rows whose key is in `remove` or `rows`, and insert `rows`.

        Keys need not be unique, and key matching is null-safe. Returns a materialized copy of `rows`.
        The affected partitions are shuffled only when needed to avoid small files.
        """
        if not self._key:
            raise ValueError("an upsert needs a key")
        rows = materialize(rows, "upserted")
        if not (prev_commit := self._latest()):
            self.create(rows, in_place=is_bulk(rows))
            return rows
        keys_df = union_all(
            df.select(self._key) for df in (rows, remove) if df is not None
        )
        if affected_partitions := self.partitions_of(keys_df):
            existing_df = self._scan(prev_commit, affected_partitions)
            unchanged_df = anti_join(existing_df, keys_df, self._key)
            estimated_files = len(existing_df.inputFiles()) + len(
                rows.inputFiles()
            ) * len(affected_partitions)
            row_count = existing_df.select().union(rows.select()).count()
            in_place = row_count >= max(_BULK_ROWS, estimated_files * _LEAST_FILE_ROWS)
            pending = self._draft(prev_commit, unchanged_df.unionByName(rows), in_place)
            unchanged_folders = [
                folder
                for folder in prev_commit.folders
                if _partition_name_from_folder(folder) not in affected_partitions
            ]
            self._commit(
                pending,
                unchanged_folders + self._partitions_in(pending),
                prev_commit.note,
            )
        return rows

    def plain_folder(self) -> str:
        """Return the table's plain Parquet directory. Fails unless all data is in the latest version."""
        commit = self._current()
        if any(
            folder.partition("/")[0] != f"version={commit.number}"
            for folder in commit.folders
        ):
            raise ValueError(f"{self.path} lies in several folders")
        return f"{self.path}/version={commit.number}"

    def obsolete_folders(self) -> list[str]:
        """List superseded and orphaned partitions, which can be deleted once no reader uses them."""
        commit = self._current()
        older_versions = {f"version={version}" for version in range(commit.number)}
        existing_versions = sorted(
            older_versions.intersection(self._files.names_in(self.path))
        )
        unreferenced = set(
            self._partitions_in(commit._replace(folders=existing_versions))
        ) - set(commit.folders)
        return [f"{self.path}/{folder}" for folder in sorted(unreferenced)]

    def _partitions_in(self, commit: _Commit) -> list[str]:
        folders = commit.folders
        for column in commit.partition_columns:
            folders = [
                f"{folder}/{name}"
                for folder in folders
                for name in self._files.names_in(f"{self.path}/{folder}")
                if name.startswith(f"{column}=")
            ]
        return folders


class AppendOnlyLog(_CommittedDataset):
    """An append-only table of streaming micro-batches. Existing rows are never rewritten."""

    def append(
        self, rows: DataFrame, batch_id: int, in_place: bool = False
    ) -> DataFrame:
        """Append a batch, unless it is a retry of the last committed one. Returns the stored batch."""
        note = f"batch {batch_id}"
        prev_commit = self._latest()
        if prev_commit and prev_commit.note == note:
            return self._scan(prev_commit._replace(folders=prev_commit.folders[-1:]))
        pending = self._draft(prev_commit, rows, in_place)
        self._commit(
            pending,
            (prev_commit.folders if prev_commit else []) + pending.folders,
            note,
        )
        return self._scan(pending)


def append_if_absent(
    rows: DataFrame,
    path: str,
    key: Sequence[str],
    partition_by: Sequence[str] = (),
    among: Column | None = None,
) -> None:
    """Idempotently append to a plain Parquet directory, skipping rows whose key already exists.

    `rows` is evaluated several times. Only existing rows matching the `among` predicate are checked.
    """
    spark = rows.sparkSession
    in_place = bool(partition_by) and is_bulk(rows)
    if HadoopFileSystem(spark, path).exists(path):
        existing_df = spark.read.schema(rows.schema).parquet(path)
        candidates_df = existing_df if among is None else existing_df.filter(among)
        # Narrow the existing keys with a semi join first to avoid shuffling them.
        duplicate_keys_df = materialize(
            semi_join(candidates_df, rows, key).select(*key), "repeats"
        )
        rows = anti_join(rows, duplicate_keys_df, key)
    _write(rows, path, partition_by, "append", in_place)
