"""Exact integer matrix products at the speed of floating-point BLAS.

NumPy multiplies integer matrices with plain loops. Doubles represent every integer below 2^53, so a
float64 product is exact, in any summation order, if no partial sum can reach that bound. Larger
integers are split into limbs that stay within it, and the limb products are recombined as integers.
"""

import numpy as np

_EXACT_BITS = 53


def max_limb_bits(num_terms: int) -> int:
    """Return the largest limb width for which a sum of `num_terms` products stays below 2^53."""
    return (_EXACT_BITS - num_terms.bit_length()) // 2


def _max_abs(integers: np.ndarray) -> int:
    return int(np.abs(integers).max(initial=0))


def split_limbs(integers: np.ndarray, limb_bits: int) -> list[np.ndarray]:
    """Split integers into float64 limbs, least significant first. The last limb carries the sign."""
    num_limbs = max(1, -(-_max_abs(integers).bit_length() // limb_bits))
    limbs = [
        (integers >> limb_bits * i) & (2**limb_bits - 1) for i in range(num_limbs - 1)
    ]
    return [
        limb.astype(np.float64)
        for limb in (*limbs, integers >> limb_bits * (num_limbs - 1))
    ]


def exact_dot_products(
    left: np.ndarray, right: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Compute `left @ right.T`, exact wherever it fits `dtype`: int64, or `object` for any size."""
    limb_bits = max_limb_bits(left.shape[1])
    products = np.zeros((len(left), len(right)), dtype)
    right_limbs = split_limbs(right, limb_bits)
    for left_index, left_limb in enumerate(split_limbs(left, limb_bits)):
        for right_index, right_limb in enumerate(right_limbs):
            partial = (
                (left_limb @ right_limb.T).astype(np.int64).astype(dtype, copy=False)
            )
            products += partial << limb_bits * (left_index + right_index)
    return products


def find_nearest_entries(
    points: np.ndarray, entries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each point's nearest entry and the squared distance to it.

    Ties go to the first entry. Distances are int64, or Python integers if any could overflow int64.
    """
    max_squared_distance = points.shape[1] * (_max_abs(points) + _max_abs(entries)) ** 2
    dtype = np.int64 if max_squared_distance < 2**63 else object

    def squared_norms(vectors: np.ndarray) -> np.ndarray:
        return (vectors.astype(dtype) ** 2).sum(axis=1)

    partial_distances = squared_norms(entries) - 2 * exact_dot_products(
        points, entries, dtype
    )
    nearest = partial_distances.argmin(axis=1)
    return (
        nearest,
        squared_norms(points) + partial_distances[np.arange(len(points)), nearest],
    )
