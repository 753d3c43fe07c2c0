"""Distributed connected components for graphs too large for a single machine.

Edges always point from a node to a smaller one. Each iteration repoints nodes to their smallest
grandparent, repartitions the edges by node and contracts them within each task, until only stars
remain. This is the large-star/small-star algorithm of Kiveris et al. (SoCC 2014) with union-find
as its second phase. The edge count never grows, and the children of a high-degree node never have
to be shuffled to a single task.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtide.llm.batches import rebatch_by_key
from gridtide.llm.tables import materialize, stored_step

EDGE_SCHEMA = "node LONG, parent LONG"

_EDGES_PER_BATCH = 500_000


class SpanningForest(NamedTuple):
    """Non-root nodes, their roots (each component's smallest node), and spanning edge indices."""

    nodes: np.ndarray
    roots: np.ndarray
    spanning: np.ndarray

    def stars(self) -> pa.RecordBatch:
        """Return the node-to-root edges as a record batch matching `EDGE_SCHEMA`."""
        return pa.record_batch({"node": self.nodes, "parent": self.roots})


@stored_step
def connected_components(links: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``links`` has two non-null long columns. Direction, duplicate edges and self-loops are ignored.
    """
    edges = _contract_edges(links.toDF("node", "parent").hint("rebalance", "parent"))
    while not (unconverged := _find_unconverged_nodes(edges)).isEmpty():
        reparented = edges.join(unconverged, "parent", "left").select(
            "node", F.coalesce("grandparent", "parent").alias("parent")
        )
        edges = _contract_edges(reparented.repartition("node"))
    return edges.withColumnRenamed("parent", "root")


def with_roots(
    df: DataFrame, components: DataFrame, node_col: str, root_col: str
) -> DataFrame:
    """Add ``root_col`` with the component root of ``node_col``. An isolated node is its own root."""
    joined = df.join(components.toDF(node_col, root_col), node_col, "left")
    return joined.withColumn(root_col, F.coalesce(root_col, node_col))


def build_local_forest(src: np.ndarray, dst: np.ndarray) -> SpanningForest:
    """Build a spanning forest in memory by repeatedly hooking trees onto their smallest neighbor."""
    n_edges = len(src)
    ids, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, n_edges)
    edge_ids = np.arange(n_edges)
    roots = np.arange(len(ids))
    spanning_edges = [edge_ids[:0]]
    while (crosses_trees := endpoints[0] != endpoints[1]).any():
        endpoints = endpoints[:, crosses_trees]
        edge_ids = edge_ids[crosses_trees]
        min_edge_keys = np.full(len(ids), len(ids) * n_edges)
        np.minimum.at(
            min_edge_keys,
            endpoints.max(axis=0),
            endpoints.min(axis=0) * n_edges + edge_ids,
        )
        is_hooked = min_edge_keys < len(ids) * n_edges
        roots[is_hooked], selected_edges = np.divmod(min_edge_keys[is_hooked], n_edges)
        spanning_edges.append(selected_edges)
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        endpoints = roots[endpoints]
    is_non_root = roots != np.arange(len(ids))
    return SpanningForest(
        ids[is_non_root], ids[roots[is_non_root]], np.concatenate(spanning_edges)
    )


def _contract_edges(edges: DataFrame) -> DataFrame:
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "node", _EDGES_PER_BATCH):
            yield build_local_forest(batch["node"], batch["parent"]).stars()

    return materialize(
        edges.sortWithinPartitions("node").mapInArrow(contract_partition, EDGE_SCHEMA)
    )


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return the nodes that have multiple parents, or both a parent and children."""
    endpoints = edges.select(
        F.expr("stack(2, node, parent, parent, NULL) AS (parent, above)")
    )
    return materialize(
        endpoints.groupBy("parent")
        .agg(F.min("above").alias("grandparent"), F.count("*").alias("n_edges"))
        .filter("grandparent IS NOT NULL AND n_edges > 1")
        .drop("n_edges")
    )
