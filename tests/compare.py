"""Helpers for comparing Spark results with their reference SQL definitions, run in DuckDB."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shopcensus import sqlspec
from shopcensus.settings import DEFAULTS, Settings


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for file in Path(data_dir).glob("*.parquet"):
            if file.stem in sql:
                connection.execute(f"CREATE VIEW {file.stem} AS FROM '{file}'")
        return pa.table(connection.sql(sql))


def run_sql_definition(
    name: str, data_dir: str, settings: Settings = DEFAULTS
) -> pa.Table:
    """Run the reference SQL definition of the named query."""
    return run_sql(sqlspec.build_statement(name, settings), data_dir)


def _normalize_column(column: pa.ChunkedArray) -> pa.ChunkedArray:
    if pa.types.is_timestamp(column.type):
        return column.cast(pa.timestamp("us"))
    if pa.types.is_large_string(column.type) or pa.types.is_string_view(column.type):
        return column.cast(pa.string())
    return column


def _sort_rows(data: DataFrame | pa.Table) -> pa.Table:
    """Sort by the non-float columns, then by the float columns rounded to ignore numeric noise."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    table = pa.table(
        {name: _normalize_column(table[name]) for name in table.column_names}
    )
    exact_cols = [
        column for column in table.columns if not pa.types.is_floating(column.type)
    ]
    float_cols = [
        column for column in table.columns if pa.types.is_floating(column.type)
    ]
    keys = exact_cols + [
        pc.add(pc.round(column, 7), 0.0).cast(pa.float32()) for column in float_cols
    ]
    key_table = pa.table({f"key_{index}": key for index, key in enumerate(keys)})
    sort_order = [(name, "ascending") for name in key_table.column_names]
    return table.take(pc.sort_indices(key_table, sort_order))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order, with a 1e-9 float tolerance."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        if pa.types.is_floating(left.type):
            is_equal = np.isclose(
                left.to_numpy(), right.to_numpy(), rtol=1e-9, atol=1e-9
            )
        else:
            is_equal = pc.equal(left, right).fill_null(False).to_numpy()
        mismatches = np.flatnonzero(
            ~(is_equal | pc.and_(left.is_null(), right.is_null()).to_numpy())
        )
        assert not mismatches.size, (
            f"{name} differs in {mismatches.size} rows, such as\n"
            f"{actual.take(mismatches[:1]).to_pylist()}\n{expected.take(mismatches[:1]).to_pylist()}"
        )
