"""Helpers for running vectorized Python over text in size-limited Arrow batches."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from shopcensus.llm.frames import set_default_conf, with_fields

_BATCH_BYTES = 2 * 2**20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the Arrow batch size, since derived arrays use tens of bytes per character."""
    set_default_conf(spark, "spark.sql.execution.arrow.maxBytesPerBatch", _BATCH_BYTES)


def utf8_bytes(text: Column | str = "text") -> Column:
    """Cast text to binary, treating null as empty. Binary passes malformed UTF-8 safely to Python."""
    return coalesce(text, lit("")).cast("binary")


def map_texts(
    docs: DataFrame,
    batch_fn: Callable[[Iterator[pa.Array]], Iterator[list]],
    schema_ddl: str,
    text: Column | str = "text",
) -> DataFrame:
    """Add the `schema_ddl` columns; `batch_fn` yields a list of them per batch of UTF-8 texts.

    Only the text column is sent to Python; the other columns stay in the JVM.
    """
    limit_arrow_batch_size(docs.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(schema)

    @arrow_udf(schema)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for columns in batch_fn(batches):
            arrays = [
                pa.array(values, field.type)
                for values, field in zip(columns, arrow_type)
            ]
            yield pa.StructArray.from_arrays(arrays, fields=list(arrow_type))

    return with_fields(docs, apply(utf8_bytes(text)), schema.names)


def expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges into parallel arrays of (range index, value)."""
    sizes = stops - starts
    range_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_indices,
        np.arange(len(range_indices)) + (stops - np.cumsum(sizes))[range_indices],
    )


def find_sorted(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in the sorted `keys`, or -1 if it is not found."""
    if not len(keys):
        return np.full(len(values), -1)
    indices = np.minimum(np.searchsorted(keys, values), len(keys) - 1)
    return np.where(keys[indices] == values, indices, -1)
