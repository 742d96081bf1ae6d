"""Connected components for similarity graphs, whose edges form dense clusters.

Each task first contracts its local edges to a spanning forest, which avoids shuffling all pairs in
a cluster. The forests are then merged by alternating large-star and small-star steps (Kiveris et
al., "Connected components in MapReduce and beyond", 2014).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyflow.operators.joins import join_null_safe
from studyflow.session import materialize, release

EDGE_SCHEMA = "node bigint, parent bigint"


def union_edges(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge edges into a union-find forest where each index points to its component's minimum."""
    while True:
        left, right = roots[left], roots[right]
        roots_differ = left != right
        if not roots_differ.any():
            return roots
        left = left[roots_differ]
        right = right[roots_differ]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents


def spanning_forest_edges(edges: np.ndarray) -> np.ndarray:
    """Reduce a 2 x N edge array to one edge from each non-root node to its component's minimum."""
    nodes, node_indices = np.unique(edges.ravel(), return_inverse=True)
    roots = nodes[
        union_edges(np.arange(len(nodes)), *node_indices.reshape(edges.shape))
    ]
    return np.stack([nodes, roots])[:, nodes != roots]


def edges_to_batch(edges: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"node": edges[0], "parent": edges[1]})


def label_connected_components(node_names: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``node`` that has an edge with the minimum ``name`` in its component.

    ``node_names`` has one row per node. Each edge points from a ``node`` to a smaller ``parent``.
    """
    members_df = _find_component_roots(edges).join(node_names, "node")
    labels_df = members_df.groupBy("root").agg(F.min("name").alias("name"))
    return join_null_safe(members_df.drop("name"), labels_df, ["root"]).select(
        "node", "name"
    )


def _find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` that has an edge to its ``root``, the smallest node in its component."""
    edges = materialize(edges)
    while True:
        parents_df = edges.select(F.col("parent").alias("node"))
        nodes_df = materialize(
            edges.unionByName(parents_df, allowMissingColumns=True)
            .groupBy("node")
            .agg(
                F.min("parent").alias("lowest"),
                F.max("parent").alias("highest"),
                F.bool_or(F.col("parent").isNull()).alias("has_child"),
            )
        )
        if (
            nodes_df.filter(
                "lowest < highest OR (has_child AND lowest IS NOT NULL)"
            ).count()
            == 0
        ):
            release(edges)
            return nodes_df.select("node", F.coalesce("lowest", "node").alias("root"))
        internal_nodes_df = nodes_df.filter("has_child AND lowest IS NOT NULL")
        with_grandparent_df = edges.join(
            internal_nodes_df.select(F.col("node").alias("parent"), "lowest"),
            "parent",
            "left",
        )
        contracted_df = materialize(
            with_grandparent_df.select(
                "node", F.coalesce("lowest", "parent").alias("parent")
            )
            .repartition("node")
            .sortWithinPartitions("node")
            .mapInArrow(_contract_edges, EDGE_SCHEMA)
        )
        release(edges, nodes_df)
        edges = contracted_df


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract edges sorted by node.

    A batch's last node may continue in the next batch, so its edge is carried over.
    """
    carryover = np.empty((2, 0), np.int64)
    for batch in batches:
        batch_edges = np.stack([column.to_numpy() for column in batch.columns])
        edges = spanning_forest_edges(np.hstack([carryover, batch_edges]))
        is_last_node = edges[0] == batch_edges[0, -1]
        carryover = edges[:, is_last_node]
        yield edges_to_batch(edges[:, ~is_last_node])
    yield edges_to_batch(carryover)
