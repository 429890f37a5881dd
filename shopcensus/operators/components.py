"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each iteration relabels every node with the lowest-hash node it is known to reach, then drops
self-loops. Using direct neighbours alone would shrink the graph by a constant factor per iteration,
so a path of any length converges in a logarithmic number of progressively cheaper iterations. Each
task also runs union-find on its own edges, which eliminates most of those iterations.
"""

from collections.abc import Iterator, Sequence
from itertools import count, islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from shopcensus.operators.joins import lookup_join
from shopcensus.sources.scratch import materialize, materialize_result

# Maximum number of Arrow batches of edges that a task holds in memory at once.
_BATCHES_AT_ONCE = 100


def _local_roots(edges: DataFrame, within: Sequence[str], seed: int) -> DataFrame:
    """Map each `node` to its `root`, the lowest-hash node that any task can connect it to."""
    group_cols = list(within)
    batches_per_chunk = _BATCHES_AT_ONCE

    def node_hash(column: str) -> Column:
        return xxhash64(lit(seed), column)

    # Closures are serialised by value, so executors do not need to import this package.
    def find_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, batches_per_chunk)):
            table, key_cols = pa.Table.from_batches(chunk), ["lot", *group_cols, "node"]
            sides = [table.select([f"lot_{end}", *group_cols, end]) for end in "ab"]
            endpoints = pa.concat_tables(
                side.rename_columns(key_cols) for side in sides
            )
            # Nodes are indexed in hash order, so the lowest index in a component is its root.
            endpoints_pdf = endpoints.to_pandas(types_mapper=pd.ArrowDtype)
            node_indices = (
                endpoints_pdf.groupby(key_cols, dropna=False).ngroup().to_numpy()
            )
            nodes = endpoints.take(
                np.unique(node_indices, return_index=True)[1]
            ).drop_columns("lot")
            a, b = node_indices.reshape(2, -1)
            roots = np.arange(len(nodes))
            while (roots[a] != roots[b]).any():
                np.minimum.at(
                    roots,
                    np.maximum(roots[a], roots[b]),
                    np.minimum(roots[a], roots[b]),
                )
                while (roots != roots[roots]).any():
                    roots = roots[roots]
            yield from nodes.append_column(
                "root", nodes["node"].take(roots)
            ).to_batches()

    schema = edges.select(
        *group_cols, col("a").alias("node"), col("b").alias("root")
    ).schema
    partition_roots = edges.withColumns(
        {"lot_a": node_hash("a"), "lot_b": node_hash("b")}
    ).mapInArrow(find_roots, schema)
    return partition_roots.groupBy(*group_cols, "node").agg(
        min_by("root", node_hash("root")).alias("root")
    )


def _contract_edges(
    edges: DataFrame, roots: DataFrame, within: Sequence[str]
) -> DataFrame:
    for end in ("a", "b"):
        joined = lookup_join(
            edges, roots.withColumnRenamed("node", end), [*within, end]
        )
        edges = joined.withColumn(end, col("root")).drop("root")
    sorted_endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
    return edges.filter("a != b").select(*within, *sorted_endpoints).distinct()


def _label_components(edges: DataFrame, within: Sequence[str]) -> DataFrame:
    root_mappings = []
    edges = materialize(edges, "edges")
    for iteration in count():
        root_mappings.append(
            materialize(_local_roots(edges, within, iteration), "roots")
        )
        edges = materialize(_contract_edges(edges, root_mappings[-1], within), "edges")
        if edges.isEmpty():
            break

    # Compose the mappings from smallest to largest, so the largest is joined only once.
    roots = root_mappings.pop()
    for mapping in reversed(root_mappings):
        final_roots = roots.select(
            *within, col("node").alias("root"), col("root").alias("final")
        )
        joined = lookup_join(mapping, final_roots, [*within, "root"])
        roots = joined.select(*within, "node", coalesce("final", "root").alias("root"))

    roots = materialize(roots, "roots")
    component_ids = roots.groupBy(*within, "root").agg(F.min("node").alias("component"))
    return lookup_join(roots, component_ids, [*within, "root"]).drop("root")


def connected_components(edges: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Label each `node` in the edges (`a`, `b`) with its `component`, the smallest reachable node.

    The `within` columns partition the edges into independent graphs, whose node ids may overlap.
    """
    return materialize_result(
        edges.sparkSession, "components", lambda: _label_components(edges, within)
    )
