"""Nearest neighbour search by inner product, as a block join of queries and candidates.

Both sides are hash-partitioned into blocks of bounded size and each block pair runs in one task, so
nothing is broadcast regardless of the number of queries. `int8_tiles` finds each query's top k per
block, and a heap per query merges those lists. The error bounds are strict, so recall is 1.
"""

import heapq
from collections.abc import Iterator
from functools import partial
from itertools import groupby, islice
from math import ceil
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    arrays_zip,
    col,
    count,
    explode,
    isnotnull,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    xxhash64,
    zeroifnull,
)

from shopcensus.llm.int8_tiles import (
    QuantizedBlock,
    positions_within_runs,
    search_block,
)
from shopcensus.llm.vectors import as_matrix, is_finite, longest
from shopcensus.operators.joins import repartition_for_compute
from shopcensus.sources.scratch import materialize

_QUERY_KEYS = ("query_id", "fingerprint")
_BLOCK_PAIR_KEYS = ("task", "query_block", "candidate_block")
_TOP_K_SCHEMA = "query_id long, fingerprint long, ids array<long>, scores array<double>"
_MERGED_SCHEMA = "query_id long, ids array<long>, scores array<double>"
# Blocks are shrunk to increase parallelism, but not below this size.
_MIN_BLOCK_VECTORS = 1024
_QUERY_BATCH_SIZE = 1024


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    """The distinct rows that take part, each with a `fingerprint` that deals it to a block."""
    is_nonzero = (array_max("embedding") != 0) | (array_min("embedding") != 0)
    valid = vectors.filter(isnotnull("vec_id") & is_finite() & is_nonzero)
    distinct = valid.select(col("vec_id").cast("long"), "embedding").distinct()
    return materialize(distinct.withColumn("fingerprint", xxhash64("*")), "vectors")


def _drop_excess_duplicates(
    ids: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Keep only the k + 1 smallest ids among identical vectors.

    Ties are broken by smallest id, and one of the ids may be the query's own.
    """
    as_bytes = vectors.view(f"V{vectors.strides[0]}").ravel()
    _, group_ids = np.unique(as_bytes, return_inverse=True)
    order = np.lexsort((ids, group_ids))
    keep_indices = np.sort(order[positions_within_runs(group_ids[order]) <= k])
    return ids[keep_indices], vectors[keep_indices]


def _top_k_in_block(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    counts = np.zeros(len(queries), int)
    ids = np.empty(0, np.int64)
    scores = np.empty(0)
    if len(queries) and len(candidates):
        dim = max(longest(table["embedding"]) for table in (queries, candidates))
        query_arrays, candidate_arrays = (
            (table["vec_id"].to_numpy(), as_matrix(table["embedding"], dim))
            for table in (queries, candidates)
        )
        candidate_arrays = _drop_excess_duplicates(*candidate_arrays, k)
        counts, ids, scores = search_block(
            QuantizedBlock.of(*query_arrays), QuantizedBlock.of(*candidate_arrays), k
        )
    to_list_array = partial(
        pa.ListArray.from_arrays, pa.array(np.append(0, counts.cumsum()), pa.int32())
    )
    keys = dict(zip(_QUERY_KEYS, queries.select(["vec_id", "fingerprint"]).columns))
    return pa.table(keys | {"ids": to_list_array(ids), "scores": to_list_array(scores)})


def _merge_top_k(block_results: Iterator[dict], k: int) -> dict[str, list]:
    """Merge sorted per-block results into the overall top k, using a min-heap of size k."""
    heap = []
    for result in block_results:
        for score, vec_id in zip(result["scores"], result["ids"]):
            if len(heap) < k:
                heapq.heappush(heap, (score, -vec_id))
            elif (score, -vec_id) > heap[0]:
                heapq.heapreplace(heap, (score, -vec_id))
            else:
                break
    heap.sort(reverse=True)
    return {
        "ids": [-neg_id for _, neg_id in heap],
        "scores": [score for score, _ in heap],
    }


def _merge_batches(
    batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    """Merge a stream of per-block results sorted by query, holding one heap at a time."""
    fields = {
        "query_id": pa.int64(),
        "ids": pa.list_(pa.int64()),
        "scores": pa.list_(pa.float64()),
    }
    block_results = (row for batch in batches for row in batch.to_pylist())
    merged = (
        {"query_id": query_id, **_merge_top_k(query_results, k)}
        for (query_id, _), query_results in groupby(
            block_results, itemgetter(*_QUERY_KEYS)
        )
    )
    while rows := list(islice(merged, _QUERY_BATCH_SIZE)):
        yield pa.RecordBatch.from_pylist(rows, pa.schema(fields))


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 20,
    block_components: int = 2**22,
) -> DataFrame:
    """Return each query's top k candidates by inner product, or all of them if there are fewer.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. The result has `query_id`,
    a one-based `rank`, the neighbour's `vec_id` and `score`, the double-precision inner product of
    the original vectors. Ties are broken by smaller id, and a query never matches its own id.
    A block holds about `block_components` values; this does not affect the result.

    Rows are dropped if their id or vector is null, or if the vector is empty, all zeros or has a
    null or non-finite component. Shorter vectors are zero-padded. Duplicate rows count once, while
    different vectors with the same id count separately. If either input is empty, so is the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = _prepare_vectors(queries)
    candidates = _prepare_vectors(candidates)
    num_tasks = int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def choose_num_blocks(df: DataFrame, target_blocks: int) -> int:
        num_rows, dim = df.agg(count("*"), zeroifnull(F.max(size("embedding")))).first()
        min_blocks = max(1, ceil(num_rows * dim / block_components))
        return max(min_blocks, min(target_blocks, num_rows // _MIN_BLOCK_VECTORS))

    num_query_blocks = choose_num_blocks(queries, 1)
    num_candidate_blocks = choose_num_blocks(candidates, num_tasks // num_query_blocks)
    num_tasks = min(num_tasks, num_query_blocks * num_candidate_blocks)

    def hash_to_block(num_blocks: int) -> Column:
        return pmod("fingerprint", lit(num_blocks))

    def explode_blocks(num_blocks: int) -> Column:
        return explode(sequence(lit(0), lit(num_blocks - 1).cast("long")))

    def group_by_block_pair(
        df: DataFrame, query_block: Column, candidate_block: Column
    ) -> GroupedData:
        pairs = df.withColumns(
            {"query_block": query_block, "candidate_block": candidate_block}
        )
        task = (
            col("query_block") * num_candidate_blocks + col("candidate_block")
        ) % num_tasks
        pairs = pairs.withColumn("task", task.cast("int")).repartitionById(
            num_tasks, "task"
        )
        return pairs.groupBy(*_BLOCK_PAIR_KEYS)

    query_groups = group_by_block_pair(
        queries, hash_to_block(num_query_blocks), explode_blocks(num_candidate_blocks)
    )
    candidate_groups = group_by_block_pair(
        candidates,
        explode_blocks(num_query_blocks),
        hash_to_block(num_candidate_blocks),
    )
    block_results = query_groups.cogroup(candidate_groups).applyInArrow(
        lambda a, b: _top_k_in_block(a, b, k), _TOP_K_SCHEMA
    )
    by_query = repartition_for_compute(
        block_results, *_QUERY_KEYS
    ).sortWithinPartitions(*_QUERY_KEYS)
    merged = by_query.mapInArrow(partial(_merge_batches, k=k), _MERGED_SCHEMA)
    ranked = merged.select("query_id", posexplode(arrays_zip("ids", "scores")))
    return ranked.selectExpr(
        "query_id", "pos + 1 rank", "col.ids vec_id", "col.scores score"
    )
