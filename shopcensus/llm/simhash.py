"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and BK-trees.

A single tree over the whole corpus would not fit on one machine, and sending every query to every
shard would be quadratic. Instead, the bits are split into blocks and shards are keyed by all but
`max_distance` of them: two similar fingerprints agree on at least one such key and so share a shard
(Manku et al., 2007). Each shard's tree is queried with that shard's fingerprints. A shard too large
for one tree is partitioned into several trees, which are joined to the shard's other partitions by
broadcast if they are small enough in total, and by shuffle otherwise.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, islice, repeat
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    lower,
    lpad,
    pmod,
    size,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from shopcensus.llm.batches import limit_arrow_batch_size, map_texts
from shopcensus.llm.bk_trees import build_trees, find_spanning_edges
from shopcensus.llm.frames import document_key, temp_column_name
from shopcensus.operators.components import connected_components
from shopcensus.operators.joins import lookup_join, repartition_for_compute
from shopcensus.sources.scratch import materialize

_BITS = 64
_SEED = 42
_SHINGLE_BATCH_SIZE = 2**16
# Longer keys give smaller shards, but replicate each fingerprint to more of them.
_TARGET_SHARD_SIZE = 256
_MAX_SHARDS_PER_FINGERPRINT = 128


@dataclass(frozen=True)
class SimHashConfig:
    """SimHash settings. Documents match if their Hamming distance is at most `max_distance`.

    `tree_size` is the approximate maximum number of fingerprints per tree, and `broadcast_size` is
    the maximum across all broadcast trees. Both affect only the execution plan, not the result.
    """

    shingle_words: int = 4
    max_distance: int = 4
    tree_size: int = 1024
    broadcast_size: int = 1_000_000

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.tree_size) < 1
            or not 0 <= self.max_distance < _BITS
        ):
            raise ValueError("sizes must be positive and max_distance between 0 and 63")


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxh64_intdigest, shingles, repeat(_SEED))
    bit_votes = np.zeros(_BITS, np.int64)
    while len(
        hash_batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)
    ):
        bits = np.unpackbits(hash_batch.view(np.uint8)).reshape(-1, _BITS)
        bit_votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(hash_batch)
    return int(np.packbits(bit_votes > 0).view(np.int64)[0])


def with_fingerprints(
    docs: DataFrame, shingle_words: int = SimHashConfig.shingle_words
) -> DataFrame:
    """Add the 64-bit SimHash `fingerprint` of each full `text` as a signed long.

    Text is split into words on ASCII whitespace, with A to Z lowercased. A bit is set if it is set
    in the XXH64 hash of more than half the shingles, counting duplicates. A text with fewer than
    `shingle_words` words is a single shingle. A text that is null or has no words has fingerprint 0.
    """

    def compute_fingerprints(batches: Iterator[pa.Array]) -> Iterator[list]:
        for texts in batches:
            yield [[_fingerprint(text, shingle_words) for text in texts.to_pylist()]]

    return map_texts(docs, compute_fingerprints, "fingerprint long")


def shard_masks(n_fingerprints: int, max_distance: int) -> list[int]:
    """Return bit masks such that fingerprints within `max_distance` agree under at least one."""
    n_blocks = max_distance + 1
    while (
        n_fingerprints
        > _TARGET_SHARD_SIZE * 2 ** (_BITS * (n_blocks - max_distance) / n_blocks)
        and comb(n_blocks + 1, max_distance) <= _MAX_SHARDS_PER_FINGERPRINT
    ):
        n_blocks += 1
    block_masks = [
        sum(1 << bit for bit in range(block, _BITS, n_blocks))
        for block in range(n_blocks)
    ]
    masks = [
        sum(subset) for subset in combinations(block_masks, n_blocks - max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _root_offsets(lists: pa.ListArray) -> np.ndarray:
    return lists.offsets.to_numpy()[:-1].astype(np.int64)


def _build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes = batch["nodes"]
        node_roots = _root_offsets(nodes)[nodes.value_parent_indices()]
        parents = (
            build_trees(nodes.values.to_numpy(), node_roots) - node_roots
        ).astype(np.int32)
        yield batch.append_column(
            "parents", pa.ListArray.from_arrays(nodes.offsets, parents)
        )


def _build_shard_trees(fingerprints: DataFrame, config: SimHashConfig) -> DataFrame:
    """Return one bounded-size row per tree, with its `shard`, `part` (of `parts`) and `nodes`."""
    masks = shard_masks(fingerprints.count(), config.max_distance)
    fingerprint = col("fingerprint")
    shard_keys = array(
        *(xxhash64(lit(mask), fingerprint.bitwiseAND(mask)) for mask in masks)
    )
    sharded = fingerprints.select(fingerprint, explode(shard_keys).alias("shard"))
    n_parts = ceil(count("*") / config.tree_size).alias("parts")
    large_shards = sharded.groupBy("shard").agg(n_parts).filter("parts > 1")
    trees = (
        lookup_join(sharded, materialize(large_shards, "large-shards"), ["shard"])
        .fillna({"parts": 1})
        .groupBy("shard", "parts", pmod(xxhash64(fingerprint), "parts").alias("part"))
        .agg(collect_list(fingerprint).alias("nodes"))
    )
    limit_arrow_batch_size(fingerprints.sparkSession)
    schema = "shard long, parts long, part long, nodes array<long>, parents array<int>"
    return materialize(trees.mapInArrow(_build_trees, schema), "trees")


def _with_tree_queries(trees: DataFrame, config: SimHashConfig) -> DataFrame:
    """Pair each tree with `queries`: its own fingerprints and those of its shard's later parts."""
    self_searches = trees.selectExpr("nodes", "parents", "nodes AS queries")
    split_trees = trees.filter("parts > 1")
    if not (n_nodes := split_trees.agg(F.sum(size("nodes"))).first()[0]):
        return self_searches
    earlier_parts = "explode(sequence(0, part - 1)) AS part"
    queries = split_trees.filter("part > 0").selectExpr(
        "shard", earlier_parts, "nodes AS queries"
    )
    if n_nodes <= config.broadcast_size:
        queries = repartition_for_compute(queries, "part", "queries")
        split_trees = broadcast(split_trees)
    return self_searches.unionByName(
        queries.join(split_trees, ["shard", "part"]).select(self_searches.columns)
    )


def _find_edges(searches: DataFrame, radius: int) -> DataFrame:
    def search_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for nodes, parents, queries in (batch.columns for batch in batches):
            roots = _root_offsets(nodes)
            endpoints = find_spanning_edges(
                nodes.values.to_numpy(),
                parents.values.to_numpy() + roots[nodes.value_parent_indices()],
                queries.values.to_numpy(),
                roots[queries.value_parent_indices()],
                radius,
            )
            yield pa.record_batch(list(endpoints), ["a", "b"])

    return searches.mapInArrow(search_trees, "a long, b long")


def _cluster_documents(
    docs: DataFrame, config: SimHashConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each row's `doc`, `fingerprint` and `component`, and each component's `first` doc."""
    keyed = docs.select(document_key().alias("doc"), "text")
    rows = materialize(
        with_fingerprints(keyed, config.shingle_words).drop("text"), "simhashes"
    )
    fingerprints = materialize(
        rows.select("fingerprint").distinct(), "distinct-simhashes"
    )
    edges = _find_edges(
        _with_tree_queries(_build_shard_trees(fingerprints, config), config),
        config.max_distance,
    )
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    rows = lookup_join(rows, components, ["fingerprint"])
    component = coalesce("component", "fingerprint")
    rows = materialize(rows.withColumn("component", component), "classes")
    representative = F.min(struct(col("doc.doc_id").isNull(), "doc"))["doc"]
    return rows, rows.groupBy("component").agg(representative.alias("first"))


def near_duplicate_clusters(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` (16 hex digits) and `component_id`.

    `component_id` is the smallest `doc_id` in the row's connected component, including its own, or
    null if all of them are null. Texts with no words have fingerprint 0 and are matched like any
    others. Duplicate rows are preserved, other columns are ignored, and empty input gives an empty
    result.
    """
    rows, representatives = _cluster_documents(docs, config)
    return lookup_join(rows, representatives, ["component"]).select(
        "doc.doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        col("first.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep only the row with the smallest `doc_id` in each cluster, with all its columns.

    Null ids sort last, and ties are broken by a hash of the text. Among rows with the same id and
    text, an arbitrary one is kept. Empty input gives an empty result.
    """
    key_column = temp_column_name(docs)
    representatives = _cluster_documents(docs, config)[1].select(
        col("first").alias(key_column)
    )
    # Cast to the exact materialized type so the join can reuse the deduplication shuffle.
    key = document_key().cast(representatives.schema[key_column].dataType)
    keyed = docs.withColumn(key_column, key).dropDuplicates([key_column])
    return keyed.join(representatives, key_column, "left_semi").drop(key_column)
