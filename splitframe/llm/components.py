"""Distributed connected components for graphs that do not fit on a single machine."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from splitframe.distributed.checkpoints import stored

_CONTRACTION_BATCH_SIZE = 2**20


def find_local_roots(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Map each node (0 to ``num_nodes`` - 1) of an in-memory graph to the smallest node in its component."""
    roots = np.arange(num_nodes)
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract edges, in bounded batches, into star graphs with the same connectivity."""

    def flush_buffer() -> pa.RecordBatch:
        edges = pa.concat_batches(buffer)
        buffer.clear()
        nodes, endpoints = np.unique(
            [edges["node"].to_numpy(), edges["target"].to_numpy()], return_inverse=True
        )
        roots = nodes[find_local_roots(len(nodes), *endpoints.reshape(2, -1))]
        return pa.record_batch(
            {"node": nodes[nodes != roots], "target": roots[nodes != roots]}
        )

    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _CONTRACTION_BATCH_SIZE:
            yield flush_buffer()
    if buffer:
        yield flush_buffer()


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each non-root ``node`` of a two-column edge list to its ``root``, the smallest ID in its component.

    In each iteration, every node links its smaller neighbours to the smallest one, followed by pointer
    jumping, until only star graphs remain (Liu and Tarjan, 2019). Edges are keyed by their larger endpoint,
    and adaptive query execution can split the skewed join on the smaller endpoint, so a giant component
    never ends up in a single task.
    """
    edges = edge_list.select(
        greatest(*edge_list.columns).alias("node"),
        least(*edge_list.columns).alias("target"),
    )
    while True:
        edges = stored(
            edges.filter("node != target")
            .distinct()
            .mapInArrow(_contract_edges, "node bigint, target bigint")
        )
        parents = stored(edges.groupBy("node").agg(F.min("target").alias("parent")))
        with_ancestors = stored(
            edges.join(parents, "node").join(
                parents.toDF("parent", "grandparent"), "parent", "left"
            )
        )
        if with_ancestors.filter(
            "target != parent or grandparent is not null"
        ).isEmpty():
            return parents.toDF("node", "root")
        relinked_node = when(col("target") == col("parent"), col("node")).otherwise(
            col("target")
        )
        edges = with_ancestors.select(
            relinked_node.alias("node"),
            coalesce("grandparent", "parent").alias("target"),
        )
