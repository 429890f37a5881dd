"""Top-k inner product search between two blocks of vectors, pruned using int8 quantization.

Each vector is its code times a step size, plus a residual. By Cauchy-Schwarz, the quantized inner
product is off by at most |residual of a| |b| + |quantized a| |residual of b|. A pair is pruned if
its upper bound is below the lower bounds of k others. Only the rest are rescored in float64.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_TILE_QUERIES, _TILE_CANDIDATES = 128, 2048
_INT8_MAX = 127
# Up to this many dimensions, inner products of codes are exact in float32.
_MAX_EXACT_FLOAT32_DIMS = 2**24 // _INT8_MAX**2
# Residuals are inflated by this fraction of the norm to cover all float64 rounding error.
_ROUNDING_TOLERANCE = 1e-9


class QuantizedBlock(NamedTuple):
    """Vectors with their `ids`, int8 `codes`, and the terms that bound the quantization error."""

    ids: np.ndarray
    vectors: np.ndarray
    codes: np.ndarray
    steps: np.ndarray
    norms: np.ndarray
    residuals: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray) -> QuantizedBlock:
        """Quantize each vector, scaled by its largest absolute component. Vectors must be nonzero."""
        max_abs = np.abs(vectors).max(axis=1)
        scaled = vectors / max_abs[:, None] * _INT8_MAX
        steps = max_abs / _INT8_MAX
        codes = np.rint(scaled).astype(np.int8)
        norms = np.linalg.norm(scaled, axis=1)
        residuals = np.linalg.norm(scaled - codes, axis=1) + _ROUNDING_TOLERANCE * norms
        return cls(
            ids, vectors, codes, steps, (norms + residuals) * steps, residuals * steps
        )

    def tiles(self, size: int) -> Iterator[QuantizedBlock]:
        for start in range(0, len(self.ids), size):
            yield QuantizedBlock(*(values[start : start + size] for values in self))


class ScoredPairs(NamedTuple):
    """Candidate `ids` and their exact `scores`, for the queries in the given `rows` of a tile."""

    rows: np.ndarray
    ids: np.ndarray
    scores: np.ndarray


def inner_product_bounds(
    queries: QuantizedBlock, candidates: QuantizedBlock
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on each inner product, using only the quantized data."""
    dtype = (
        np.float32 if queries.codes.shape[1] <= _MAX_EXACT_FLOAT32_DIMS else np.float64
    )
    products = queries.codes.astype(dtype) @ candidates.codes.astype(dtype).T
    estimates = products * queries.steps[:, None] * candidates.steps
    errors = np.column_stack([queries.residuals, queries.norms]) @ np.vstack(
        [candidates.norms, candidates.residuals]
    )
    return estimates - errors, estimates + errors


def _exact(
    queries: QuantizedBlock,
    candidates: QuantizedBlock,
    rows: np.ndarray,
    columns: np.ndarray,
) -> ScoredPairs:
    """Score pairs in a fixed summation order, so identical vectors tie regardless of position."""
    scores = np.zeros(len(rows))
    for left, right in zip(queries.vectors.T, candidates.vectors.T):
        scores += left[rows] * right[columns]
    return ScoredPairs(rows, candidates.ids[columns], scores)


def positions_within_runs(sorted_values: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each sorted value within its run of equal values."""
    return np.arange(len(sorted_values)) - np.searchsorted(sorted_values, sorted_values)


def _top_k_pairs(
    queries: QuantizedBlock, candidates: QuantizedBlock, k: int
) -> ScoredPairs:
    top_k = ScoredPairs(np.empty(0, np.intp), np.empty(0, np.int64), np.empty(0))
    thresholds = np.full(len(queries.ids), -np.inf)
    for tile in candidates.tiles(_TILE_CANDIDATES):
        (lower, upper), is_self_match = (
            inner_product_bounds(queries, tile),
            queries.ids[:, None] == tile.ids,
        )
        if len(tile.ids) >= k and np.isneginf(thresholds).any():
            lower[is_self_match] = -np.inf
            thresholds = np.maximum(thresholds, np.partition(lower, -k, axis=1)[:, -k])
        rescored = _exact(
            queries, tile, *np.nonzero((upper >= thresholds[:, None]) & ~is_self_match)
        )
        merged = ScoredPairs(*map(np.concatenate, zip(top_k, rescored)))
        order = np.lexsort((merged.ids, -merged.scores, merged.rows))
        ranks = positions_within_runs(merged.rows[order])
        top_k = ScoredPairs(*(values[order[ranks < k]] for values in merged))
        kth_indices = order[ranks == k - 1]
        thresholds[merged.rows[kth_indices]] = merged.scores[kth_indices]
    return top_k


def search_block(
    queries: QuantizedBlock, candidates: QuantizedBlock, k: int
) -> tuple[np.ndarray, ...]:
    """Return each query's ranked top-k candidates as (counts, ids, scores), excluding its own id."""
    results = []
    for tile in queries.tiles(_TILE_QUERIES):
        top_k = _top_k_pairs(tile, candidates, k)
        results.append(
            (np.bincount(top_k.rows, minlength=len(tile.ids)), top_k.ids, top_k.scores)
        )
    return tuple(map(np.concatenate, zip(*results)))
