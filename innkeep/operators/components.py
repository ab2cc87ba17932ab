"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innkeep.operators.joins import lookup_join
from innkeep.sources.scratch import materialize

# Once at most this many edges remain, stop contracting and finish with union-find in a single task.
MAX_UNION_FIND_EDGES = 100_000


def connected_components(
    edges: DataFrame, remainder_edges: int = MAX_UNION_FIND_EDGES
) -> DataFrame:
    """Label each node in the edge list (`a`, `b`) with its connected `component`.

    The label is one of the component's node ids. Nodes with no edge to another node are omitted.
    Each iteration contracts every node into a neighbour, shrinking any graph by a constant factor,
    so the number of iterations is logarithmic in the graph's size, regardless of its diameter.
    """
    node_mappings = []
    for seed in count():
        edges = materialize(
            edges.filter(F.col("a") != F.col("b"))
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
            .distinct()
        )
        if edges.count() <= remainder_edges:
            break
        node_mappings.append(materialize(_choose_neighbours(edges, seed)))
        edges = _relabel_edges(edges, node_mappings[-1])

    labels = edges.repartition(1).mapInArrow(
        _union_find, "node bigint, component bigint"
    )
    labels = materialize(labels)
    for node_mapping in reversed(node_mappings):
        joined = lookup_join(
            node_mapping, labels.withColumnRenamed("node", "into"), "into"
        )
        component = F.coalesce("component", "into").alias("component")
        labels = materialize(joined.select("node", component))
    return labels


def _choose_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest hash among itself and its neighbours."""
    adjacency = edges.selectExpr(
        "stack(4, a, a, a, b, b, a, b, b) AS (node, neighbour)"
    )
    representative = F.min_by("neighbour", F.xxhash64("neighbour", F.lit(seed)))
    return adjacency.groupBy("node").agg(representative.alias("into"))


def _relabel_edges(edges: DataFrame, node_mapping: DataFrame) -> DataFrame:
    relabelled = lookup_join(edges, node_mapping.toDF("a", "new_a"), "a", "inner")
    relabelled = lookup_join(
        relabelled, node_mapping.toDF("b", "new_b"), "b", "inner", like=edges
    )
    return relabelled.select(F.col("new_a").alias("a"), F.col("new_b").alias("b"))


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parent: dict[int, int] = {}

    def find_root(node: int) -> int:
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for batch in batches:
        for a, b in zip(*batch.to_pydict().values()):
            low, high = sorted((find_root(a), find_root(b)))
            parent[high] = low
    if parent:
        yield pa.record_batch(
            {"node": list(parent), "component": [find_root(n) for n in parent]}
        )
