"""Test SimHash fingerprints, BK-trees and clustering against a brute-force Python reference."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from shopcensus.llm import bk_trees, simhash
from shopcensus.llm.simhash import SimHashConfig
from tests.llm.corpus import create_df, prose, with_conflicting_columns
from tests.plans import physical_plan, spark_settings


def reference_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = np.array(
        [xxhash.xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.sum(hashes >> np.uint64(bit) & 1) > len(hashes)
    )


def reference_clusters(fingerprints):
    clusters = [{fingerprint} for fingerprint in set(fingerprints)]
    for a, b in combinations(set(fingerprints), 2):
        if (a ^ b).bit_count() <= 4:
            to_merge = [cluster for cluster in clusters if cluster & {a, b}]
            clusters = [cluster for cluster in clusters if cluster not in to_merge] + [
                set().union(*to_merge)
            ]
    return clusters


def make_corpus():
    rng, rows = random.Random(3), []
    for seed in range(6):
        words = prose(seed, 300).split()
        for _ in range(25):
            words[rng.randrange(300)] = prose(rng.random(), 1)
            rows.append((rng.randrange(10**9), " ".join(words)))
    rows += [
        (1, None),
        (2, ""),
        (3, " \t\x0b"),
        (4, "Two WÖRDS"),
        (5, "two\nwÖrds"),
        (6, "two wörds"),
    ]
    rows += [
        (7, prose("long", 70_000)),
        (8, "a\xa0b c d e"),
        (8, "other"),
        (9, "same"),
        (9, "same"),
    ]
    return rows + [(None, "same"), (None, "only nulls")]


def test_bk_forest_search_matches_brute_force(monkeypatch):
    monkeypatch.setattr(bk_trees, "_VISITS_AT_ONCE", 50)
    rng = np.random.default_rng(0)
    nodes, queries = (rng.integers(-(2**11), 2**11, size) for size in (300, 90))
    node_roots = np.repeat([0, 1, 100], [1, 99, 200])
    query_roots = np.repeat([0, 1, 100], 30)
    forest = bk_trees.BKForest(nodes, bk_trees.build_trees(nodes, node_roots))
    actual = [
        pair for batch in forest.search(queries, query_roots, 3) for pair in zip(*batch)
    ]
    within_radius = np.bitwise_count((queries[:, None] ^ nodes).view(np.uint64)) <= 3
    assert sorted(actual) == list(
        zip(*np.nonzero(within_radius & (query_roots[:, None] == node_roots)))
    )


def test_dense_cluster_produces_fewer_edges_than_fingerprints():
    fingerprints = np.arange(1024)
    roots = np.zeros(1024, np.int64)
    leaders, members = bk_trees.find_spanning_edges(
        fingerprints, bk_trees.build_trees(fingerprints, roots), fingerprints, roots, 4
    )
    assert (leaders.tolist(), members.tolist()) == ([0] * 1023, list(range(1, 1024)))


@pytest.mark.parametrize(
    ("fingerprints", "shards"), [(0, 5), (10**7, 15), (10**10, 35)]
)
def test_similar_fingerprints_share_a_shard_at_any_corpus_size(fingerprints, shards):
    rng = random.Random(0)
    masks = simhash.shard_masks(fingerprints, 4)
    assert len(masks) == shards
    for _ in range(2000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(flipped_bits & mask == 0 for mask in masks)


@pytest.mark.parametrize(
    "likeness",
    [
        SimHashConfig(),
        SimHashConfig(tree_size=2),
        SimHashConfig(tree_size=2, broadcast_size=0),
    ],
    ids=["whole shards", "broadcast trees", "shuffled trees"],
)
def test_clusters_match_brute_force(spark, likeness):
    rows = [(doc_id, reference_fingerprint(text)) for doc_id, text in make_corpus()]
    clusters = reference_clusters([fingerprint for _, fingerprint in rows])
    expected = []
    for cluster in clusters:
        members = [
            (doc_id, fingerprint)
            for doc_id, fingerprint in rows
            if fingerprint in cluster
        ]
        min_doc_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        expected += [
            (doc_id, f"{fingerprint:016x}", min_doc_id)
            for doc_id, fingerprint in members
        ]
    assert any(
        (a ^ b).bit_count() > 4
        for cluster in clusters
        for a, b in combinations(cluster, 2)
    )
    docs_df = with_conflicting_columns(
        create_df(spark, make_corpus()), "fingerprint", "doc", "component"
    )
    actual = simhash.near_duplicate_clusters(docs_df, likeness).collect()
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    docs_df = with_conflicting_columns(
        create_df(spark, make_corpus()[-13:]), "fingerprint", "first"
    )
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduplicated_df = simhash.drop_near_duplicates(docs_df)
        assert (
            physical_plan(deduplicated_df).partition("Coalesce")[0].count("Exchange")
            == 1
        )
    assert deduplicated_df.columns == docs_df.columns
    assert sorted((row.doc_id for row in deduplicated_df.collect()), key=str) == [
        1,
        4,
        6,
        7,
        8,
        8,
        9,
        None,
    ]


def test_empty_input_returns_no_clusters(spark):
    assert simhash.near_duplicate_clusters(create_df(spark, [])).collect() == []
