"""Graph algorithms over an edge table with the integer columns ``parent`` and ``child``.

None has a depth limit. Long chains are traversed by pointer jumping, so the number of iterations is
logarithmic in their length. Each iteration is materialized, so losing an executor recomputes only
that iteration. Neighbours are only combined by aggregation, so the edges of a high-degree node
never have to fit into one task.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studyflow.operators.joins import join_null_safe
from studyflow.operators.rows import union_all
from studyflow.session import materialize, release

_EDGE_COLUMNS = ("parent", "child")

# Pointer jumps per iteration. Each iteration multiplies the distance covered by this value plus one.
_JUMPS_PER_PASS = 3

# If the search over merge nodes has not converged after this many iterations, it switches to path
# doubling for the nodes with at most _MAX_FAN_IN incoming shortcuts.
_PASSES_BEFORE_DOUBLING = 3
_MAX_FAN_IN = 64
# Each iteration materializes its improved paths as a delta. Deltas are compacted at this count.
_MAX_DELTAS = 8


def trace_origins(
    edges: DataFrame, origins: DataFrame, nearest_only: bool = False
) -> DataFrame:
    """Return each ``node``'s shortest ``distance``, in edges, from each ``origin`` that reaches it.

    ``origins`` has the single column ``node``, and its nodes must have no incoming edges. With
    ``nearest_only``, each node keeps only its nearest origin, with ties going to the smallest.

    Chains of single-parent nodes are contracted first, so the search covers only merge nodes (those
    with multiple parents). It uses path doubling as long as the fan-in allows.

    The origins and paths are also materialized. Otherwise Spark would fuse the joins before and
    after the search, which share a join key, into tasks that hold all their sorts and hash tables
    at once.
    """
    edges = materialize(edges.filter(F.col("parent") != F.col("child")))
    chains = _find_chain_heads(edges)
    # Rewrite each edge into a merge node to start at the head of its parent's chain.
    merge_edges = edges.join(
        chains.select(F.col("node").alias("child")), "child", "left_anti"
    )
    contracted = merge_edges.join(
        chains.withColumnRenamed("node", "parent"), "parent", "left"
    ).select(
        F.col("child").alias("node"),
        F.coalesce("top", "parent").alias("top"),
        (F.coalesce("steps", F.lit(0)) + 1).alias("steps"),
    )
    shortcuts = materialize(
        contracted.groupBy("node", "top").agg(F.min("steps").alias("steps"))
    )
    release(edges)
    origins = materialize(origins)
    initial_paths = origins.select(
        "node", F.col("node").alias("origin"), F.lit(0).cast("bigint").alias("distance")
    )
    keys = ["node"] if nearest_only else ["node", "origin"]
    head_paths = initial_paths.unionByName(
        _shortest_paths(initial_paths, shortcuts, keys)
    )
    paths = materialize(head_paths.unionByName(_expand_chains(head_paths, chains)))
    release(origins, chains)
    return paths


def cluster_by_shared_keys(node_keys: DataFrame) -> DataFrame:
    """Return each ``node``'s ``component`` and its ``size``, linking transitively by shared ``key``.

    Each node is linked to the smallest node with the same key, which needs one edge per node rather
    than one per pair. Null keys create no links.
    """
    node_keys = materialize(node_keys.select("node", "key").distinct())
    keyed = node_keys.filter(F.col("key").isNotNull())
    key_stats = keyed.groupBy("key").agg(
        F.min("node").alias("parent"), F.count("*").alias("holders")
    )
    linked = join_null_safe(keyed, key_stats.filter(F.col("holders") > 1), ["key"])
    edges = linked.select("parent", F.col("node").alias("child"))
    components = connected_components(
        edges.filter(F.col("parent") != F.col("child")).distinct()
    )
    nodes = node_keys.select("node").distinct().join(components, "node", "left")
    return nodes.select(
        "node",
        F.coalesce("component", "node").alias("component"),
        F.coalesce("size", F.lit(1)).alias("size"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of an undirected graph with its ``component``: the smallest node in it.

    Each iteration maps every node to the first of itself and its neighbours in a new pseudo-random
    order, then contracts the graph. This shrinks any topology by a constant fraction (Bögeholz,
    Brand and Todor, "In-database connected component analysis", 2020).
    """
    intermediates = [materialize(edges)]
    edges = intermediates[0].select(*_EDGE_COLUMNS)
    members = _symmetrize_edges(edges).select(F.col("child").alias("node")).distinct()
    members = members.withColumn("leader", F.col("node"))
    for iteration in count():
        if edges.isEmpty():
            break
        seed = F.lit(iteration)
        ranked = [
            F.struct(F.xxhash64(seed, col), F.col(col).alias("id"))
            for col in _EDGE_COLUMNS
        ]
        leader = F.min(F.least(*ranked))["id"].alias("joins")
        mapping = materialize(
            _symmetrize_edges(edges).groupBy(F.col("child").alias("from")).agg(leader)
        )
        previous = edges
        relabelled = _relabel_nodes(
            _relabel_nodes(edges, "parent", mapping), "child", mapping
        )
        edges = materialize(
            relabelled.filter(F.col("parent") != F.col("child")).distinct()
        )
        release(previous)
        intermediates.append(mapping)
        members = _relabel_nodes(members, "leader", mapping)
    components = _label_by_min_node(members)
    release(*intermediates)
    return components


def find_cyclic_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` on a cycle with its strongly connected ``component``'s smallest node.

    Every node is labelled with its lowest-ranked ancestor and descendant in a pseudo-random order.
    If both are the same node, it belongs to that node's component. Nodes within any other component
    share both labels, so only edges between such nodes are kept for the next iteration.
    """
    is_self_loop = F.col("parent") == F.col("child")
    self_loops = (
        edges.filter(is_self_loop).select(F.col("child").alias("node")).distinct()
    )
    resolved = [self_loops.limit(0).withColumn("leader", F.lit(0).cast("bigint"))]
    edges = materialize(edges.filter(~is_self_loop))
    while not edges.isEmpty():
        edges = _trim_acyclic_edges(edges)
        labels = _min_reachable_ranks(edges)
        is_resolved = F.col("ancestor") == F.col("descendant")
        resolved.append(
            labels.filter(is_resolved).select("node", F.col("ancestor").alias("leader"))
        )
        unresolved = labels.filter(~is_resolved)
        parents, children = (
            unresolved.withColumnRenamed("node", col) for col in _EDGE_COLUMNS
        )
        edges = join_null_safe(
            join_null_safe(edges, parents, ["parent"]), children, children.columns
        )
        edges = materialize(edges.select(*_EDGE_COLUMNS))
    components = _label_by_min_node(union_all(resolved)).filter(F.col("size") > 1)
    singletons = self_loops.join(components, "node", "left_anti")
    return components.unionByName(
        singletons.withColumns({"component": F.col("node"), "size": F.lit(1)})
    )


def _reverse_edges(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("child").alias("parent"), F.col("parent").alias("child"))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.unionByName(_reverse_edges(edges))


def _find_chain_heads(edges: DataFrame) -> DataFrame:
    """Map each single-parent ``node`` to ``top``, its nearest ancestor with no or multiple parents.

    A node descending from a cycle of single-parent nodes has no such ancestor and is left pointing
    into the cycle. Depths are contiguous, so the search stops once no resolved chain reaches the
    maximum depth covered so far.
    """
    parents = edges.groupBy(F.col("child").alias("node")).agg(
        F.min("parent").alias("top"), F.max("parent").alias("other")
    )
    chains = parents.filter(F.col("top") == F.col("other")).select(
        "node",
        "top",
        F.lit(1).cast("bigint").alias("steps"),
        F.lit(False).alias("settled"),
    )
    for iteration in count(1):
        pointers = chains.toDF("top", "next_top", "next_steps", "next_settled")
        active = chains.filter(~F.col("settled"))
        for _ in range(_JUMPS_PER_PASS):
            active = join_null_safe(active, pointers, ["top"], "left").select(
                "node",
                F.coalesce("next_top", "top").alias("top"),
                (F.col("steps") + F.coalesce("next_steps", F.lit(0))).alias("steps"),
                F.coalesce("next_settled", F.lit(True)).alias("settled"),
            )
        previous = chains
        chains = materialize(chains.filter("settled").unionByName(active))
        release(previous)
        max_depth = (_JUMPS_PER_PASS + 1) ** iteration - 1
        if chains.filter(F.col("settled") & (F.col("steps") == max_depth)).isEmpty():
            break
    return chains.drop("settled")


def _expand_chains(paths: DataFrame, chains: DataFrame) -> DataFrame:
    """Extend paths ending at a ``top`` to its descendants, adding ``steps`` to the distance."""
    extended = join_null_safe(chains, paths.withColumnRenamed("node", "top"), ["top"])
    return extended.select(
        "node", "origin", (F.col("distance") + F.col("steps")).alias("distance")
    )


def _shortest_paths(
    initial_paths: DataFrame, shortcuts: DataFrame, keys: list[str]
) -> DataFrame:
    """Find shortest paths over the shortcut edges, materializing only each iteration's improvements.

    Once all known paths have been extended by one shortcut, any undiscovered path lies two
    shortcuts beyond another path, so the shortcuts can then be composed in pairs (path doubling).
    """
    deltas = [initial_paths.limit(0)]
    frontier = initial_paths
    can_double = True

    def keep_shortest(paths: DataFrame) -> DataFrame:
        shortest = F.min(F.struct("distance", "origin", *paths.columns[3:])).alias(
            "best"
        )
        return (
            paths.groupBy(*keys)
            .agg(shortest)
            .select("node", "best.*")
            .select(*paths.columns)
        )

    for iteration in count(1):
        candidates = _expand_chains(frontier, shortcuts).withColumn(
            "is_new", F.lit(True)
        )
        existing = union_all(deltas).join(
            candidates.select("node").distinct(), "node", "left_semi"
        )
        best_paths = keep_shortest(
            candidates.unionByName(existing.withColumn("is_new", F.lit(False)))
        )
        frontier = materialize(best_paths.filter("is_new").drop("is_new"))
        if frontier.isEmpty():
            release(frontier, shortcuts)
            return keep_shortest(union_all(deltas))
        if len(deltas) == _MAX_DELTAS:
            compacted = materialize(keep_shortest(union_all(deltas)))
            release(*deltas)
            deltas = [compacted]
        deltas.append(frontier)
        if can_double and iteration >= _PASSES_BEFORE_DOUBLING:
            doubled = _double_shortcuts(shortcuts)
            can_double = doubled is not None
            if can_double:
                release(shortcuts)
                shortcuts, frontier = doubled, union_all(deltas)


def _double_shortcuts(shortcuts: DataFrame) -> DataFrame | None:
    """Compose each shortcut with its predecessors, unless an endpoint exceeds the fan-in limit.

    Return None if no shortcut can be extended.
    """
    high_fan_in = shortcuts.groupBy("node").count().filter(F.col("count") > _MAX_FAN_IN)
    flagged = shortcuts
    for col in ("node", "top"):
        flagged = join_null_safe(
            flagged, high_fan_in.toDF(col, f"{col}_fan_in"), [col], "left"
        )
    is_eligible = F.coalesce("node_fan_in", "top_fan_in").isNull()
    extended = flagged.filter(is_eligible).join(
        shortcuts.toDF("top", "next_top", "next_steps"), "top"
    )
    if extended.isEmpty():
        return None
    doubled = extended.select("node", "next_top", F.col("steps") + F.col("next_steps"))
    combined = (
        flagged.filter(~is_eligible)
        .select(*shortcuts.columns)
        .union(doubled)
        .filter("node != top")
    )
    return materialize(
        combined.groupBy("node", "top").agg(F.min("steps").alias("steps"))
    )


def _relabel_nodes(rows: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` according to ``mapping``, leaving unmapped nodes unchanged."""
    joined = join_null_safe(
        rows, mapping.withColumnRenamed("from", column), [column], "left"
    )
    return joined.withColumn(column, F.coalesce("joins", column)).select(*rows.columns)


def _label_by_min_node(members: DataFrame) -> DataFrame:
    """Replace each ``node``'s ``leader`` with its group's smallest node and ``size``."""
    members = materialize(members)
    components = members.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return join_null_safe(members, components, ["leader"]).drop("leader")


def _trim_acyclic_edges(edges: DataFrame) -> DataFrame:
    """Drop edges that cannot be on a cycle: those leaving a tree under a root or entering a leaf."""
    non_roots = edges.select(F.col("child").alias("top")).distinct()
    non_leaves = edges.select(F.col("parent").alias("child")).distinct()
    heads = _find_chain_heads(edges).select(F.col("node").alias("parent"), "top")
    with_heads = edges.join(heads, "parent", "left").withColumn(
        "top", F.coalesce("top", "parent")
    )
    unrooted = join_null_safe(with_heads, non_roots, ["top"], "left_semi").drop("top")
    return materialize(join_null_safe(unrooted, non_leaves, ["child"], "left_semi"))


def _min_reachable_ranks(edges: DataFrame) -> DataFrame:
    """Return each ``node``'s minimum ``ancestor`` and ``descendant`` rank, including its own.

    Labels propagate in both directions at once. In each iteration a node reads the labels of its
    neighbours and of the node its own label refers to, which gives pointer jumping along chains.
    """
    directions = {"ancestor": edges, "descendant": _reverse_edges(edges)}
    neighbours = union_all(
        directed.select(F.lit(direction), "child", _hash_rank("parent")).toDF(
            "side", "node", "label"
        )
        for direction, directed in directions.items()
    )
    nodes = neighbours.select("node", _hash_rank("node").alias("label")).distinct()
    labels = nodes.withColumn("side", F.explode(F.lit([*directions])))
    previous = labels
    while True:
        current = labels.withColumn("held", F.col("label"))
        pointers = neighbours.unionByName(current, allowMissingColumns=True)
        lookup = labels.select(
            "side", _hash_rank("node").alias("label"), F.col("label").alias("heard")
        )
        updated = materialize(
            pointers.join(lookup, ["side", "label"])
            .groupBy("side", "node")
            .agg(F.min("heard").alias("label"), F.min("held").alias("held"))
        )
        release(previous)
        previous, labels = updated, updated.drop("held")
        if updated.filter(F.col("label") < F.col("held")).isEmpty():
            return labels.groupBy("node").pivot("side", [*directions]).min("label")


def _hash_rank(node: str) -> Column:
    """Rank nodes pseudo-randomly. The hash is injective on 64-bit integers, so there are no ties."""
    return F.xxhash64(F.col(node).cast("bigint"))
