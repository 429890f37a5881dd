"""Batched BK-trees over 64-bit fingerprints (Burkhard and Keller, 1973).

Each edge is labeled with the Hamming distance between parent and child. By the triangle inequality,
a query at distance d from a node can only find matches within radius r along edges d - r to d + r.
All trees in a batch are built and searched level by level in shared arrays.
"""

from collections.abc import Iterator

import numpy as np

from shopcensus.llm.batches import expand_ranges

_FINGERPRINT_BITS = 64
# Maximum number of (query, node) pairs expanded in one step.
_VISITS_AT_ONCE = 2**16


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


def _edge_key(
    fingerprints: np.ndarray, parent: np.ndarray, child: np.ndarray
) -> np.ndarray:
    return parent * (_FINGERPRINT_BITS + 1) + _hamming_distance(
        fingerprints[parent], fingerprints[child]
    )


def build_trees(fingerprints: np.ndarray, roots: np.ndarray) -> np.ndarray:
    """Return each node's parent index, given its root index in `roots`. A root is its own parent."""
    parents = roots.copy()
    pending = np.flatnonzero(roots != np.arange(len(roots)))
    while len(pending):
        # The first node with each edge key becomes the child; the rest are inserted below it.
        edge_keys = _edge_key(fingerprints, parents[pending], pending)
        _, first_idx, inverse_idx = np.unique(
            edge_keys, return_index=True, return_inverse=True
        )
        new_parents = np.delete(pending[first_idx][inverse_idx], first_idx)
        pending = np.delete(pending, first_idx)
        parents[pending] = new_parents
    return parents


class BKForest:
    """A forest of BK-trees defined by `parents`, with edges sorted by parent and distance."""

    def __init__(self, fingerprints: np.ndarray, parents: np.ndarray):
        children = np.flatnonzero(parents != np.arange(len(parents)))
        edges = _edge_key(fingerprints, parents[children], children)
        order = np.argsort(edges)
        self._fingerprints = fingerprints
        self._edges = edges[order]
        self._children = children[order]

    def search(
        self, queries: np.ndarray, roots: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the (query, node) indices within `radius`, searching from each query's root."""
        stack = [(np.arange(len(queries)), roots)]
        while stack:
            query_idx, node_idx = stack.pop()
            if len(query_idx) > _VISITS_AT_ONCE:
                stack.extend(
                    zip(np.array_split(query_idx, 2), np.array_split(node_idx, 2))
                )
                continue
            distance = _hamming_distance(
                queries[query_idx], self._fingerprints[node_idx]
            )
            if (is_match := distance <= radius).any():
                yield query_idx[is_match], node_idx[is_match]
            min_key = node_idx * (_FINGERPRINT_BITS + 1) + np.maximum(
                distance - radius, 0
            )
            max_key = node_idx * (_FINGERPRINT_BITS + 1) + np.minimum(
                distance + radius, _FINGERPRINT_BITS
            )
            visit_idx, edge_idx = expand_ranges(
                *np.searchsorted(self._edges, [min_key, max_key + 1])
            )
            if len(edge_idx):
                stack.append((query_idx[visit_idx], self._children[edge_idx]))


def find_spanning_edges(
    nodes: np.ndarray,
    parents: np.ndarray,
    queries: np.ndarray,
    roots: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return fingerprint pairs that form the same connected components as the query matches.

    Matches are merged with union-find, so there are fewer pairs than fingerprints, however dense
    the match graph is.
    """
    fingerprints, vertex_ids = np.unique(
        np.concatenate([nodes, queries]), return_inverse=True
    )
    labels = np.arange(len(fingerprints))
    for query_idx, node_idx in BKForest(nodes, parents).search(queries, roots, radius):
        a = vertex_ids[len(nodes) + query_idx]
        b = vertex_ids[node_idx]
        while (is_unmerged := labels[a] != labels[b]).any():
            a = labels[a[is_unmerged]]
            b = labels[b[is_unmerged]]
            np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
            while (labels != labels[labels]).any():
                labels = labels[labels]
    is_non_root = labels != np.arange(len(fingerprints))
    return fingerprints[labels[is_non_root]], fingerprints[is_non_root]
