"""Test product quantisation against a reference k-means that uses exact integer arithmetic."""

import math
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from shopcensus.llm import queries
from shopcensus.llm.exact_products import (
    exact_dot_products,
    max_limb_bits,
    find_nearest_entries,
    split_limbs,
)
from shopcensus.llm.vector_codes import train_quantizer
from tests.llm.corpus import collect_by_id, create_df, with_conflicting_columns
from tests.plans import physical_plan

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def reference_quantise(vectors, parts, entries, rounds, dtype=object):
    """Return the codebooks and each vector's (code, error). Vectors must be sorted by ID."""
    fixed_point = np.array(
        [[math.floor(1024 * x) for x in vector] for vector in vectors], dtype
    )
    codebooks, codes, errors = [], [], 0
    for subvectors in np.split(fixed_point, parts, axis=1):
        codebook = subvectors[:entries].copy()
        for iteration in range(rounds + 1):
            distances = ((subvectors[:, None] - codebook) ** 2).sum(axis=2)
            nearest = distances.argmin(axis=1)
            for entry in set(nearest) if iteration < rounds else ():
                codebook[entry] = subvectors[nearest == entry].sum(axis=0) // int(
                    (nearest == entry).sum()
                )
        codebooks.append(codebook.tolist())
        codes.append(nearest.tolist())
        errors = errors + distances.min(axis=1)
    return codebooks, list(zip(map(bytes, zip(*codes)), errors.tolist()))


@pytest.mark.parametrize("bits, kind", [(10, np.int64), (29, np.int64), (52, object)])
def test_limb_dot_products_are_exact_beyond_double_precision(bits, kind):
    left, right = np.random.default_rng(bits).integers(-(2**bits), 2**bits, (2, 40, 16))
    left[0], right[0] = -(2**bits), 2**bits - 1
    expected = left.astype(object) @ right.astype(object).T
    assert exact_dot_products(left, right, kind).tolist() == expected.tolist()
    assert (
        (left.astype(float) @ right.astype(float).T).tolist() == expected.tolist()
    ) == (bits == 10)
    assert all(
        16 * np.abs(limb).max() ** 2 < 2**53
        for limb in split_limbs(left, max_limb_bits(16))
    )


def test_nearest_entry_is_exact_at_large_distances_and_breaks_ties_by_index():
    offset = 2**29
    points = np.array([[offset, 0]])
    entries = np.array([[-offset, 1], [-offset, 0], [-offset, 0]])
    assert [result.tolist() for result in find_nearest_entries(points, entries)] == [
        [1],
        [2**60],
    ]


@pytest.mark.parametrize(
    "size", [0.002, 1, 2e5], ids=["many ties", "one limb", "two limbs"]
)
def test_codebooks_and_codes_match_reference(spark, size):
    vectors = (
        (np.random.default_rng(1).uniform(-1, 1, (1300, 6)) * size)
        .astype("f4")
        .tolist()
    )
    vectors_df = create_df(spark, list(enumerate(vectors))[::-1], VECTORS_SCHEMA)
    codebooks, expected = reference_quantise(vectors, parts=3, entries=20, rounds=2)
    quantizer = train_quantizer(
        vectors_df.repartition(3), parts=3, entries=20, rounds=2
    )
    encoded_df = quantizer.encode(vectors_df)
    assert quantizer.codebooks.tolist() == codebooks
    assert [(row.code, row.error) for row in sorted(encoded_df.collect())] == expected
    assert "Exchange" not in physical_plan(encoded_df)


def test_quantizer_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [1, None, 0],
        [math.nan, 0, 0],
        [0, math.inf, 0],
        [0, 0, -math.inf],
    ]
    valid_rows = [
        (1, [0.5, -0.0001, 2]),
        (1, [0.5, -0.0001, 2]),
        (2, []),
        (3, [3e38]),
        (None, [7]),
    ]
    vectors_df = create_df(
        spark, valid_rows + [(0, vector) for vector in invalid_vectors], VECTORS_SCHEMA
    )
    vectors_df = with_conflicting_columns(vectors_df, "Code", "error", "slot", "total")
    quantizer = train_quantizer(vectors_df, parts=2, entries=4, rounds=0)
    assert quantizer.codebooks[0].tolist() == [[512, -1], [512, -1], [0, 0], [2**52, 0]]
    actual = (
        quantizer.encode(vectors_df).withColumn("back", quantizer.decoded()).collect()
    )
    codes = [(row.code.hex(), row.error) for row in actual]
    assert codes == [
        ("0000", 0),
        ("0000", 0),
        ("0202", 0),
        ("0302", 0),
        ("0002", 6656**2 + 1),
    ]
    assert actual[0].back == pytest.approx([0.5, -0.0001, 2, 0], abs=1 / 2048)
    assert {(row.slot, row["a.b"]) for row in actual} == {("own", "own")}
    assert (
        quantizer.encode(create_df(spark, [(1, [-3e38])], VECTORS_SCHEMA)).first().error
        is None
    )
    assert quantizer.refined(vectors_df).codebooks[0, :2].tolist() == [
        [2730, -1],
        [512, -1],
    ]

    untrained = train_quantizer(create_df(spark, [], VECTORS_SCHEMA))
    assert untrained.encode(vectors_df).collect() == []
    assert untrained.digest() == sha256(b"").hexdigest()


def test_embedding_codes_query_returns_codes_label_errors_and_digest(spark, small):
    rows = sorted(queries.read_table(spark, small, "embeddings").collect())
    codebooks, expected = reference_quantise(
        [row.embedding for row in rows], 4, 256, 4, np.int64
    )
    digest = sha256(",".join(map(str, np.ravel(codebooks))).encode()).hexdigest()
    error_by_label = Counter()
    for row, (_, error) in zip(rows, expected):
        error_by_label[row.label] += error
    assert collect_by_id(queries.embedding_codes(spark, small), "vec_id") == {
        row.vec_id: (row.vec_id, code.hex(), error, error_by_label[row.label], digest)
        for row, (code, error) in zip(rows, expected)
    }
