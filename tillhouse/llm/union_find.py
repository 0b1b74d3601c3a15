"""Distributed union-find for edge lists too large for one machine."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, isnotnull, least, lit

from tillhouse.llm.arrays import run_start_mask
from tillhouse.llm.tasks import map_batches, map_groups
from tillhouse.operators.joins import lookup_join
from tillhouse.session import MaterializedSteps

_EDGE_BATCH_SIZE = 1_000_000
_FOREST_SCHEMA = "node long, parent long, moved boolean"


def build_star_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return an edge from each non-root node to the smallest node in its connected component."""
    nodes, indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    left = indices[: len(src)]
    right = indices[len(src) :]
    parents = np.arange(len(nodes))
    while len(left):
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        roots_differ = parents[left] != parents[right]
        left = parents[left[roots_differ]]
        right = parents[right[roots_differ]]
    is_child = nodes != nodes[parents]
    return nodes[is_child], nodes[parents[is_child]]


def find_roots(edges: DataFrame, steps: MaterializedSteps) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` has two columns of 64-bit node ids. Each iteration points nodes at their grandparents
    (pointer jumping) and runs a local union-find in every task, so paths shrink geometrically.
    The local union-find also runs before the shuffle, leaving a high-degree node with only a few
    edges per task. The result is materialized in ``steps``.
    """
    oriented_edges = edges.select(
        greatest(*edges.columns), least(*edges.columns), lit(True)
    )
    forest = steps.store(
        oriented_edges.toDF("node", "parent", "moved").where("node != parent")
    )
    while not forest.where("moved").isEmpty():
        grandparents = (
            forest.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
        )
        compressed = lookup_join(forest, grandparents, ["parent"], "left").select(
            "node",
            coalesce("grandparent", "parent").alias("parent"),
            isnotnull("grandparent").alias("moved"),
        )
        # Sort for determinism, so a retried task emits exactly the same edges.
        compressed = _union_within_partitions(
            compressed.sortWithinPartitions(*compressed.columns)
        )
        merged = map_groups(
            compressed, "node", _union_edges, _FOREST_SCHEMA, together=_EDGE_BATCH_SIZE
        )
        previous_forest = forest
        forest = steps.store(merged)
        steps.release(previous_forest)
    return forest.select("node", col("parent").alias("root"))


def _union_within_partitions(edges: DataFrame) -> DataFrame:
    def union_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= _EDGE_BATCH_SIZE:
                yield from _union_edges(pa.Table.from_batches(buffer))
                buffer = []
        if buffer:
            yield from _union_edges(pa.Table.from_batches(buffer))

    return map_batches(edges, union_batches, _FOREST_SCHEMA)


def _union_edges(edges: pa.Table) -> Iterator[tuple]:
    """Yield star edges, flagged as moved if any input edge was or a node had multiple parents."""
    nodes, parents, moved = (column.to_numpy() for column in edges.columns)
    children, roots = build_star_edges(nodes, parents)
    merged = len(children) != run_start_mask(np.sort(nodes)).sum()
    yield children, roots, np.full(len(children), merged or moved.any())
