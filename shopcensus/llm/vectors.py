"""Helpers for validating embedding columns and converting them to NumPy matrices."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import array, arrays_overlap, col, lit


def is_finite(vector_col: str = "embedding") -> Column:
    """Return a predicate matching non-null vectors with no null, NaN or infinite component."""
    non_finite_values = array(*map(lit, (math.nan, math.inf, -math.inf)))
    return ~arrays_overlap(col(vector_col).cast("array<double>"), non_finite_values)


def longest(vectors: pa.Array | pa.ChunkedArray) -> int:
    """Return the maximum vector length, or 0 if there are no vectors."""
    return pc.max(pc.list_value_length(vectors)).as_py() or 0


def as_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert vectors to rows of doubles, zero-padded to `width`. Longer vectors raise an error."""
    lengths = np.asarray(pc.list_value_length(vectors))
    if longest(vectors) > width:
        raise ValueError(
            f"a vector has {longest(vectors)} components, more than {width}"
        )
    matrix = np.zeros((len(vectors), width))
    matrix[np.arange(width) < lengths[:, None]] = np.asarray(pc.list_flatten(vectors))
    return matrix
