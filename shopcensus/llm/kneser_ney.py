"""A character language model with interpolated Kneser-Ney smoothing (Chen and Goodman, 1998)."""

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

from shopcensus.llm.batches import find_sorted
from shopcensus.llm.characters import hash_rows

# The base case of the model is a uniform distribution over all Unicode code points.
ALPHABET_SIZE = 0x110000


class NgramLevel(NamedTuple):
    """The n-grams of one order and their contexts, as sorted hashes with parallel value arrays.

    Each value array has one extra trailing entry, the default for hashes that are not found.
    """

    grams: np.ndarray
    discounted: np.ndarray
    contexts: np.ndarray
    backoff: np.ndarray


def estimate_discount(num_singletons: int, num_doubletons: int) -> float:
    """Return Ney's discount estimate, with pseudocounts that keep it strictly between 0 and 1."""
    return (num_singletons + 6) / (num_singletons + 6 + 2 * (num_doubletons + 1))


def _discount_from_counts(counts: np.ndarray) -> float:
    return estimate_discount(np.sum(counts == 1), np.sum(counts == 2))


def _build_level(ngrams: np.ndarray, counts: np.ndarray, discount: float) -> NgramLevel:
    hashes = hash_rows(ngrams)
    contexts, context_indices, num_successors = np.unique(
        hash_rows(ngrams[:, :-1]), return_inverse=True, return_counts=True
    )
    context_totals = np.bincount(context_indices, counts)
    sort_indices = np.argsort(hashes)
    discounted = ((counts - discount) / context_totals[context_indices])[sort_indices]
    backoff = discount * num_successors / context_totals
    return NgramLevel(
        hashes[sort_indices],
        np.append(discounted, 0).astype(np.float32),
        contexts,
        np.append(backoff, 1).astype(np.float32),
    )


def estimate(
    ngrams: np.ndarray, counts: np.ndarray, discounts: Mapping[int, float] | None = None
) -> list[NgramLevel]:
    """Fit a model to distinct n-grams (rows of code points) and their counts, unigram level first.

    Lower orders use continuation counts: the number of distinct characters preceding an n-gram. If
    `ngrams` is only a subset of a language's n-grams, pass the full set's `discounts`, by length.
    """
    levels = []
    while ngrams.shape[1]:
        discount = (
            discounts[ngrams.shape[1]] if discounts else _discount_from_counts(counts)
        )
        levels.append(_build_level(ngrams, counts, discount))
        _, first_indices, counts = np.unique(
            hash_rows(ngrams[:, 1:]), return_index=True, return_counts=True
        )
        ngrams = ngrams[first_indices, 1:]
    return levels[::-1]


def surprisal(model: list[NgramLevel], ngrams: np.ndarray) -> np.ndarray:
    """Return the surprisal, in bits, of each n-gram's last character given its context."""
    probability = np.full(len(ngrams), 1 / ALPHABET_SIZE)
    for length, level in enumerate(model, start=1):
        suffixes = ngrams[:, -length:]
        discounted = level.discounted[find_sorted(level.grams, hash_rows(suffixes))]
        backoff = level.backoff[
            find_sorted(level.contexts, hash_rows(suffixes[:, :-1]))
        ]
        probability = discounted + backoff * probability
    return -np.log2(probability)
