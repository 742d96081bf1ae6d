"""Transitive lineage reports over the aliquot derivation graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyflow.operators.graph import find_cyclic_components, trace_origins
from studyflow.plans.lab_rules import CANCELLED
from studyflow.session import materialize_temporarily


def find_roots(aliquots: DataFrame, formulations: DataFrame) -> DataFrame:
    """Return one row per aliquot and root ancestor, with the shortest-path depth.

    An aliquot with no parent is its own root. One that descends only from a cycle has a null root.
    """
    nodes = aliquots.select(F.col("aliquot_id").alias("node"))
    edges = _build_edges(formulations, nodes, nodes).filter(
        F.col("parent") != F.col("child")
    )
    with materialize_temporarily(edges) as edges:
        child_nodes = edges.select(F.col("child").alias("node")).distinct()
        paths = trace_origins(edges, nodes.join(child_nodes, "node", "left_anti"))
    unreachable = nodes.join(paths.select("node").distinct(), "node", "left_anti")
    return paths.unionByName(unreachable, allowMissingColumns=True).select(
        F.col("node").alias("aliquot_id"),
        F.col("origin").alias("root_id"),
        F.col("distance").cast("int").alias("depth"),
    )


def find_recalled_aliquots(aliquots: DataFrame, formulations: DataFrame) -> DataFrame:
    """List descendants of cancelled aliquots with their location and nearest cancelled ancestor."""
    nodes = aliquots.withColumnRenamed("aliquot_id", "node")
    is_cancelled = F.col("status").eqNullSafe(CANCELLED)
    active_nodes = nodes.filter(~is_cancelled)
    # The path from the nearest cancelled ancestor never passes through another cancelled aliquot.
    edges = _build_edges(formulations, parents=nodes, children=active_nodes)
    paths = trace_origins(
        edges, nodes.filter(is_cancelled).select("node"), nearest_only=True
    )
    return active_nodes.join(paths, "node").select(
        F.col("node").alias("aliquot_id"),
        F.col("origin").alias("cancelled_id"),
        F.col("distance").cast("int"),
        "location_id",
    )


def find_cycles(formulations: DataFrame) -> DataFrame:
    """List the ids recorded as their own ancestors, grouped by strongly connected component."""
    edges = formulations.select("parent_aliquot_id", "child_aliquot_id").toDF(
        "parent", "child"
    )
    return find_cyclic_components(edges).toDF("aliquot_id", "cycle_id", "cycle_size")


def _build_edges(
    formulations: DataFrame, parents: DataFrame, children: DataFrame
) -> DataFrame:
    """Return the edges whose parent is in ``parents`` and whose child is in ``children``."""
    edges = formulations.select("parent_aliquot_id", "child_aliquot_id").toDF(
        "parent", "child"
    )
    for endpoint, nodes in (("parent", parents), ("child", children)):
        edges = edges.join(
            nodes.select(F.col("node").alias(endpoint)), endpoint, "left_semi"
        )
    return edges
