"""Connected components of a document graph."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lockstep.llm.tasks import batch_by_size
from lockstep.operators.partitioning import salted_join
from lockstep.sources.scratch import IterationStore


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge new edges into the union-find array `roots` and return the smallest index in each node's component."""
    while not np.array_equal(roots[left], roots[right]):
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    return roots


def _contract_edges(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Contract edges in chunks of about `limit`, pointing each node to the smallest node in its local component."""
    for chunk in batch_by_size(batches, len, limit):
        endpoints = [
            column.to_numpy() for column in pa.Table.from_batches(chunk).columns
        ]
        nodes, indices = np.unique(np.concatenate(endpoints), return_inverse=True)
        roots = merge_roots(np.arange(len(nodes)), *indices.reshape(2, -1))
        is_child = nodes != nodes[roots]
        yield pa.record_batch(
            [nodes[is_child], nodes[roots][is_child]], ["node", "parent"]
        )


def _has_converged(edges: DataFrame) -> bool:
    """Check that every child node has exactly one parent and that this parent is a root."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (id, is_child)"
    )
    return (
        endpoints.groupBy("id")
        .agg(F.expr("bool_or(is_child) AND count(*) > 1 AS open"))
        .filter("open")
        .count()
        == 0
    )


def connected_components(
    links: DataFrame, links_per_task: int = 1_000_000
) -> DataFrame:
    """Return each `node` with its `component`, the smallest id reachable from it. Component roots are omitted.

    `links` is an edge list with two id columns. Each iteration contracts edges within tasks, then runs one large-star
    and one small-star step (Kiveris et al., 2014), which shorten chains geometrically. No step builds adjacency lists.
    """
    edge_store = IterationStore()
    min_parent_store = IterationStore()

    def get_min_parents(edges: DataFrame) -> DataFrame:
        return min_parent_store.store(
            edges.groupBy("node").agg(F.min("parent").alias("lowest"))
        )

    pairs = links.toDF("one", "other").filter("one != other")
    edges = edge_store.store(
        pairs.selectExpr("greatest(one, other) AS node", "least(one, other) AS parent")
    )
    while True:
        coalesced = edges.coalesce(edges.count() // links_per_task + 1)
        edges = edge_store.store(
            coalesced.mapInArrow(
                partial(_contract_edges, limit=links_per_task), "node long, parent long"
            )
        )
        if _has_converged(edges):
            return edges.withColumnRenamed("parent", "component")
        grandparents = get_min_parents(edges).withColumnRenamed("node", "parent")
        with_grandparent = salted_join(
            edges, grandparents, ["parent"], "node", how="left"
        )
        edges = edge_store.store(
            with_grandparent.selectExpr("node", "coalesce(lowest, parent) AS parent")
        )
        with_min_parent = salted_join(edges, get_min_parents(edges), ["node"], "parent")
        edges = edge_store.store(
            with_min_parent.selectExpr(
                "IF(parent = lowest, node, parent) AS node", "lowest AS parent"
            ).distinct()
        )
