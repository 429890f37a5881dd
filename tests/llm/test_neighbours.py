"""Test the nearest-neighbour block join against brute-force scoring."""

import math
from functools import reduce
from operator import add, mul

import numpy as np
import pytest

from shopcensus.llm import int8_tiles, queries
from shopcensus.llm.int8_tiles import QuantizedBlock, inner_product_bounds, search_block
from shopcensus.llm.neighbours import nearest_neighbours
from tests.compare import assert_same_rows, run_sql_definition
from tests.llm.corpus import create_df, with_conflicting_columns
from tests.plans import physical_plan

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def find_neighbours_brute_force(query_rows, corpus_rows, k):
    for query_id, query in query_rows:
        candidates = (row for row in corpus_rows if row[0] != query_id)
        scored = sorted(
            (-reduce(add, map(mul, query, vector)), vec_id)
            for vec_id, vector in candidates
        )
        for rank, (neg_score, vec_id) in enumerate(scored[:k], start=1):
            yield query_id, rank, vec_id, -neg_score


@pytest.mark.parametrize("width", [1, 7, 64, 1500])
def test_inner_product_bounds_are_valid_and_tight(width):
    rng = np.random.default_rng(width)
    vectors = rng.standard_t(2, (300, width)) * 10.0 ** rng.integers(-30, 30, (300, 1))
    block = QuantizedBlock.of(np.arange(300), vectors)
    lower, upper = inner_product_bounds(block, block)
    products = vectors @ vectors.T
    norms = np.linalg.norm(vectors, axis=1)
    assert block.codes.dtype == np.int8
    assert ((lower <= products) & (products <= upper)).all()
    assert np.median((upper - lower) / np.outer(norms, norms)) < 0.01 * math.sqrt(width)


def test_few_pairs_need_exact_rescoring(monkeypatch):
    rescored_counts = []
    original_exact = int8_tiles._exact

    def count_and_rescore(query_block, corpus_block, rows, columns):
        rescored_counts.append(len(rows))
        return original_exact(query_block, corpus_block, rows, columns)

    monkeypatch.setattr(int8_tiles, "_exact", count_and_rescore)
    vectors = np.random.default_rng(1).normal(size=(20_000, 64))
    query_block = QuantizedBlock.of(np.arange(200), vectors[:200])
    corpus_block = QuantizedBlock.of(np.arange(20_000), vectors)
    _, ids, _ = search_block(query_block, corpus_block, 20)
    products = vectors[:200] @ vectors.T
    np.fill_diagonal(products, -np.inf)
    assert ids.tolist() == np.argsort(-products)[:, :20].ravel().tolist()
    assert sum(rescored_counts) < 0.01 * products.size


@pytest.mark.parametrize(
    "block_components", [10**6, 400], ids=["one block", "many blocks"]
)
def test_nearest_neighbours_match_brute_force(spark, block_components):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(900, 8)) * rng.choice([0.01, 1, 3], (900, 1))
    vectors[::3] = vectors[0] * 9
    vectors[1:300:3] = vectors[1] + rng.normal(size=(100, 8)) * 1e-5
    corpus_rows = list(
        zip(rng.permutation(900).tolist(), vectors.astype("f4").tolist())
    )
    query_rows = corpus_rows[:120]
    result_df = nearest_neighbours(
        create_df(spark, query_rows, VECTORS_SCHEMA),
        create_df(spark, corpus_rows, VECTORS_SCHEMA),
        7,
        block_components,
    )
    assert sorted(map(tuple, result_df.collect())) == sorted(
        find_neighbours_brute_force(query_rows, corpus_rows, 7)
    )
    assert not any(
        operator in physical_plan(result_df) for operator in ("Broadcast", "Cartesian")
    )


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [None, [], [0, -0.0], [1, None], [math.nan, 1], [math.inf, 1]]
    rows = [
        (1, [1, 2]),
        (1, [1, 2]),
        (2, [-1]),
        (3, [1, 1, 5]),
        (3, [0, 1]),
        (None, [9, 9]),
    ]
    vectors_df = create_df(
        spark, rows + list(enumerate(invalid_vectors, start=10)), VECTORS_SCHEMA
    )
    vectors_df = with_conflicting_columns(
        vectors_df, "rank", "score", "query_id", "fingerprint", "task"
    )
    result_df = nearest_neighbours(
        vectors_df.filter("vec_id IS NULL OR vec_id != 3"), vectors_df
    )
    assert sorted(map(tuple, result_df.collect())) == [
        *[(1, 1, 3, 3), (1, 2, 3, 2), (1, 3, 2, -1)],
        *[(2, 1, 3, 0), (2, 2, 1, -1), (2, 3, 3, -1)],
    ]
    empty_df = create_df(spark, [], VECTORS_SCHEMA)
    assert nearest_neighbours(empty_df, vectors_df).collect() == []
    assert nearest_neighbours(vectors_df, empty_df).collect() == []


def test_embedding_neighbours_matches_sql_definition(spark, small):
    expected = run_sql_definition("embedding_neighbours", small)
    assert expected.num_rows > 0
    assert_same_rows(queries.embedding_neighbours(spark, small), expected)
