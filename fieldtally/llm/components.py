"""Connected components by iterative graph contraction.

In each pass, every task runs union-find on its own edges and assigns each node a local root. If a
node gets several roots, those roots are connected in the next pass; non-root nodes are dropped.
Roots are chosen in hash order, so even a chain of consecutive ids converges in a few passes. A node
costs one row per task regardless of its degree.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtally.llm.batches import Batches, Columns, map_batches
from fieldtally.workspace import materialize_with_metrics

Edges = tuple[np.ndarray, np.ndarray]

MAX_EDGES_IN_MEMORY = 1 << 20

# Multiplying by an odd number permutes the 64-bit integers. This one comes from the golden ratio.
_HASH_MULTIPLIER = np.int64(0x61C8864680B583EB)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``root`` for every node that has an edge to another node.

    ``edges`` has long columns ``a`` and ``b``. Nodes share a root if and only if a path joins them.
    """
    roots_by_pass = []
    while True:
        # The result is correct for any partitioning, so Spark may split a high-degree node's edges.
        rebalanced = edges.filter("a != b").hint("rebalance", "b")
        local_roots = map_batches(
            rebalanced, _find_local_roots, "node long, root long, rank long"
        )
        merged, metrics = materialize_with_metrics(
            local_roots.groupBy("node").agg(
                F.min_by("root", "rank").alias("root"),
                F.collect_set("root").alias("roots"),
            ),
            unsettled=F.count_if(F.size("roots") > 1),
        )
        roots_by_pass.append(merged.select("node", "root"))
        if not metrics["unsettled"]:
            break
        edges = merged.select(F.explode("roots").alias("a"), F.col("root").alias("b"))

    components = roots_by_pass.pop()
    for pass_roots in reversed(roots_by_pass):
        final_roots = components.select(
            F.col("node").alias("root"), F.col("root").alias("final")
        )
        components = pass_roots.join(final_roots, "root", "left").select(
            "node", F.coalesce("final", "root").alias("root")
        )
    return components


def contract_to_stars(edge_batches: Iterable[Edges]) -> Iterator[Edges]:
    """Contract edges into (node, root) edges with the same connectivity, in bounded memory."""
    buffer: list[Edges] = []
    num_edges = 0
    for batch in edge_batches:
        buffer.append(batch)
        num_edges += len(batch[0])
        if num_edges >= MAX_EDGES_IN_MEMORY:
            yield _union_find(buffer)
            buffer, num_edges = [], 0
    if num_edges:
        yield _union_find(buffer)


def _find_local_roots(batches: Batches) -> Iterator[Columns]:
    for nodes, roots in contract_to_stars(
        (batch["a"].to_numpy(), batch["b"].to_numpy()) for batch in batches
    ):
        yield nodes, roots, roots * _HASH_MULTIPLIER


def _union_find(edge_batches: list[Edges]) -> Edges:
    """Run vectorized union-find: link roots to their smallest neighbour, compress paths, repeat."""
    endpoints = np.concatenate(
        [a for a, _ in edge_batches] + [b for _, b in edge_batches]
    )
    _, first_idx, node_idx = np.unique(
        endpoints * _HASH_MULTIPLIER, return_index=True, return_inverse=True
    )
    a, b = np.split(node_idx, 2)
    parent = np.arange(len(first_idx))
    while len(a):
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        a, b = parent[a], parent[b]
        a, b = a[a != b], b[a != b]
    nodes = endpoints[first_idx]
    return nodes, nodes[parent]
