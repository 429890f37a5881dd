"""Inverted index with block-max WAND search (Ding and Suel, 2011), vectorised across queries.

Each query keeps a cursor in the posting list of each of its terms. With the cursors sorted by item,
the pivot is the first item at which the cumulative sum of the lists' maximum weights reaches the
threshold, so no earlier item can qualify. The maximum weights of the blocks around the pivot give a
tighter upper bound. If that also reaches the threshold, the pivot is scored; otherwise the cursors
skip those blocks.
"""

import numpy as np

# Upper bounds and scores are summed in different orders, so allow for floating-point error.
_ROUNDING_TOLERANCE = 1e-6


def _run_starts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(values, prepend=-1))


class BlockMaxIndex:
    """Index over sorted (term, item, weight) postings. Term ids must be contiguous from 0."""

    def __init__(
        self, terms: np.ndarray, items: np.ndarray, weights: np.ndarray, block_size: int
    ):
        self._items, self._weights = items, weights
        self._no_item = int(items.max(initial=0)) + 1
        self._keys = terms * self._no_item + items
        list_starts = _run_starts(terms)
        self._list_ends = np.append(list_starts[1:], len(terms))
        self._list_max = np.maximum.reduceat(weights, list_starts)
        is_block_start = (np.arange(len(terms)) - list_starts[terms]) % block_size == 0
        self._block_of = np.cumsum(is_block_start) - 1
        self._block_max = np.maximum.reduceat(weights, np.flatnonzero(is_block_start))
        self._block_last = np.maximum.reduceat(items, np.flatnonzero(is_block_start))

    def _seek(
        self, terms: np.ndarray, items: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the offset of each term's first posting at or after the item, and a found mask."""
        offsets = np.searchsorted(self._keys, terms * self._no_item + items)
        return (
            np.minimum(offsets, len(self._keys) - 1),
            offsets < self._list_ends[terms],
        )

    def search(
        self, queries: np.ndarray, terms: np.ndarray, threshold: float
    ) -> list[tuple[int, int, float]]:
        """Return every (query, item, score) with a score of at least `threshold`.

        The input (query, term) pairs must be distinct.
        """
        results = []
        prune_threshold = threshold - _ROUNDING_TOLERANCE
        cursors, active = self._seek(terms, 0)
        while active.any():
            order = np.flatnonzero(active)
            order = order[
                np.argsort(queries[order] * self._no_item + self._items[cursors[order]])
            ]
            queries = queries[order]
            terms = terms[order]
            cursors = cursors[order]
            items = self._items[cursors]
            starts = _run_starts(queries)
            query_idx = np.repeat(
                np.arange(len(starts)), np.diff(starts, append=len(queries))
            )

            upper_bounds = np.cumsum(self._list_max[terms])
            upper_bounds -= np.append(0, upper_bounds)[starts][query_idx]
            pivots = np.minimum.reduceat(
                np.where(upper_bounds >= prune_threshold, items, self._no_item), starts
            )
            cursor_pivots = pivots[query_idx]

            cursors, active = self._seek(terms, np.maximum(items, cursor_pivots))
            in_prefix = active & (items <= cursor_pivots)
            blocks = self._block_of[cursors]
            is_candidate = (
                np.add.reduceat(self._block_max[blocks] * in_prefix, starts)
                >= prune_threshold
            )
            should_score = (
                is_candidate[query_idx]
                & active
                & (self._items[cursors] == cursor_pivots)
            )
            scores = np.bincount(
                query_idx[should_score],
                self._weights[cursors[should_score]],
                len(starts),
            )
            is_hit = is_candidate & (scores >= threshold)
            hits = queries[starts[is_hit]], pivots[is_hit], scores[is_hit]
            results.extend(zip(*(column.tolist() for column in hits)))

            # The block-max bound is valid until a current block ends or another list contributes.
            boundaries = np.where(in_prefix, self._block_last[blocks] + 1, items)
            skip_targets = np.minimum.reduceat(
                np.where(active, boundaries, self._no_item), starts
            )
            targets = np.where(is_candidate, pivots + 1, skip_targets)
            cursors, active = self._seek(terms, np.maximum(items, targets[query_idx]))
        return results
