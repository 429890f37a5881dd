"""Product quantisation (Jégou et al., 2011): compress vectors to one byte per subvector.

All arithmetic uses integers, so codebooks and codes are bit-for-bit reproducible across clusters,
partitionings and task retries. Each training iteration is a single scan: every task assigns its
vectors to centroids and emits only per-centroid partial sums. The vectors are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    concat,
    conv,
    lit,
    size,
    substring,
    zeroifnull,
)

from shopcensus.llm.exact_products import find_nearest_entries
from shopcensus.llm.frames import nested_literal, with_fields
from shopcensus.llm.vectors import as_matrix, is_finite

# Number of vectors compared with a codebook at once. Their scaled values must sum within an int64.
_VECTORS_PER_CHUNK = 1024
_MAX_SCALED_VALUE = 2**52
_MAX_ERROR = 2**63 - 1


def _to_integer_subvectors(
    vectors: pa.Array, scale: int, parts: int, subvector_dim: int
) -> np.ndarray:
    """Scale and floor the vectors into an integer array indexed by (part, vector, dimension)."""
    limit = _MAX_SCALED_VALUE / scale
    floored = np.floor(
        as_matrix(vectors, parts * subvector_dim).clip(-limit, limit) * scale
    )
    return (
        floored.astype(np.int64)
        .reshape(len(vectors), parts, subvector_dim)
        .swapaxes(0, 1)
    )


@dataclass(frozen=True, eq=False)
class ProductQuantizer:
    """Integer `codebooks` indexed by (part, centroid, dimension), in units of 1 / `scale`."""

    codebooks: np.ndarray
    scale: int

    def digest(self) -> str:
        """Return the SHA-256 of the codebook values, written as comma-separated decimals."""
        return sha256(
            ",".join(map(str, self.codebooks.ravel().tolist())).encode()
        ).hexdigest()

    def encode(self, vectors: DataFrame) -> DataFrame:
        """Add each `embedding`'s `code` (one byte per subvector) and squared integer `error`.

        Rows are dropped if the vector is null or has a null or non-finite component. Shorter
        vectors are zero-padded; vectors longer than the trained dimension raise an error. Ties
        between centroids go to the lowest index. `error` is null if it overflows a long. Duplicate
        rows get identical codes, and empty input gives an empty result. Other columns pass through,
        except that existing `code` and `error` columns are overwritten.
        """
        parts, num_centroids, _ = self.codebooks.shape

        @arrow_udf("code binary, error long")
        def encode_batch(batch: pa.Array) -> pa.Array:
            codes = np.zeros((len(batch), parts), np.uint8)
            errors = np.zeros(len(batch), object)
            for rows, part, _, centroid_ids, distances in self._assignments(batch):
                codes[rows, part] = centroid_ids
                errors[rows] += distances.astype(object)
            errors[errors > _MAX_ERROR] = None
            columns = pa.array(map(bytes, codes), pa.binary()), pa.array(
                errors, pa.int64()
            )
            return pa.StructArray.from_arrays(columns, ["code", "error"])

        valid_vectors = vectors.filter(is_finite() & lit(num_centroids > 0))
        return with_fields(valid_vectors, encode_batch("embedding"), ["code", "error"])

    def decoded(self, code: str = "code") -> Column:
        """Reconstruct a vector from its code, using the midpoint of each quantisation step."""
        midpoints = (self.codebooks + 0.5) / self.scale

        def decode_subvector(part: int) -> Column:
            centroid_id = conv(F.hex(substring(code, part + 1, 1)), 16, 10).cast("int")
            return nested_literal(midpoints[part].tolist(), "array<array<double>>")[
                centroid_id
            ]

        return concat(*map(decode_subvector, range(len(midpoints))))

    def refined(self, vectors: DataFrame) -> ProductQuantizer:
        """Return the quantizer after one k-means iteration.

        Each centroid moves to the floored mean of its subvectors. Unused centroids are unchanged.
        """
        schema = "slot long, total decimal(38, 0), members long"
        partial_sums = (
            vectors.filter(is_finite())
            .select("embedding")
            .mapInArrow(self._sums, schema)
        )
        codebooks = self.codebooks.copy()
        for slot, total, count in (
            partial_sums.groupBy("slot").sum("total", "members").collect()
        ):
            codebooks.flat[slot] = int(total) // count
        return replace(self, codebooks=codebooks)

    def _assignments(self, vectors: pa.Array) -> Iterator[tuple]:
        """Yield (row slice, part, subvectors, centroid ids, distances) for each chunk and part."""
        parts, _, subvector_dim = self.codebooks.shape
        for start in range(0, len(vectors), _VECTORS_PER_CHUNK):
            rows = slice(start, start + _VECTORS_PER_CHUNK)
            for part, subvectors in enumerate(
                _to_integer_subvectors(vectors[rows], self.scale, parts, subvector_dim)
            ):
                yield rows, part, subvectors, *find_nearest_entries(
                    subvectors, self.codebooks[part]
                )

    def _sums(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield a partition's `total` and `members` per used `slot` of the flattened codebooks."""
        totals, counts = (
            np.zeros(self.codebooks.shape, dtype) for dtype in (object, np.int64)
        )
        for batch in batches:
            for _, part, subvectors, centroid_ids, _ in self._assignments(
                batch["embedding"]
            ):
                chunk_sums = np.zeros(self.codebooks.shape[1:], np.int64)
                np.add.at(chunk_sums, centroid_ids, subvectors)
                totals[part] += chunk_sums.astype(object)
                counts[part] += np.bincount(centroid_ids, minlength=len(chunk_sums))[
                    :, None
                ]
        used_slots = np.flatnonzero(counts)
        slot_totals = pa.array(
            totals.ravel()[used_slots].tolist(), pa.decimal128(38, 0)
        )
        yield pa.record_batch(
            {
                "slot": used_slots,
                "total": slot_totals,
                "members": counts.ravel()[used_slots],
            }
        )


def train_quantizer(
    vectors: DataFrame,
    parts: int = 4,
    entries: int = 256,
    rounds: int = 4,
    scale: int = 1024,
) -> ProductQuantizer:
    """Split `embedding` into `parts` equal, contiguous subvectors and train a codebook for each.

    Each component x is converted to floor(scale * x) and clipped to ±2^52. Vectors are zero-padded
    to the maximum length, rounded up to a multiple of `parts`. Vectors that `encode` would drop are
    excluded. Centroids are initialised from the vectors with the smallest `vec_id`, with null ids
    last and ties broken by vector value. Rows are not deduplicated. With fewer vectors than
    `entries`, each codebook has one centroid per vector; with none, `encode` returns no rows.
    """
    if not (1 <= entries <= 256 and parts >= 1):
        raise ValueError("need at least one part, and 1 to 256 entries")
    valid_vectors = vectors.filter(is_finite()).select("vec_id", "embedding")
    (max_dim,) = valid_vectors.agg(zeroifnull(F.max(size("embedding")))).first()
    seeds = (
        valid_vectors.orderBy(asc_nulls_last("vec_id"), "embedding")
        .limit(entries)
        .toArrow()
    )
    codebooks = _to_integer_subvectors(
        seeds["embedding"], scale, parts, -(-max_dim // parts)
    )
    quantizer = ProductQuantizer(codebooks.copy(), scale)
    for _ in range(rounds):
        quantizer = quantizer.refined(vectors)
    return quantizer
