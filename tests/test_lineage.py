import random
from collections import defaultdict

import pytest

from studyflow.operators import graph
from studyflow.reports import lineage
from tests.helpers import row_multiset, make_df


def make_mixed_topology_graph():
    """Build a graph with a long chain, bridged cycles with tails, fan-out, fan-in and random edges."""
    rng = random.Random(5)
    edges = [(n, n + 1) for n in range(300)]
    for start, length in [(400, 2), (410, 3), (420, 70)]:
        edges += [(start + n, start + (n + 1) % length) for n in range(length)]
    edges += [(401, 405), (405, 410), (412, 415), (415, 416), (10, 430)]
    edges += [(500, n) for n in range(501, 560)] + [(n, 560) for n in range(540, 560)]
    edges += [(rng.randrange(600, 640), rng.randrange(600, 640)) for _ in range(55)]
    edges += [
        (650, 650),
        (5, 5),
        (400, 400),
        (0, 1),
        (None, 651),
        (652, None),
        (9999, 653),
    ]
    node_ids = rng.sample(range(1 << 33, (1 << 33) + 10_000), 10_000)
    remapped_edges = [
        tuple(None if node is None else node_ids[node] for node in edge)
        for edge in edges
    ]
    return (
        node_ids[:660],
        remapped_edges,
        {node_ids[n] for n in (0, 150, 411, 541, 542, 600, 601)},
    )


NODES, EDGES, CANCELLED = make_mixed_topology_graph()


def compute_distances(origin, edges):
    children = defaultdict(set)
    for parent, child in edges:
        children[parent].add(child)
    distances, frontier, depth = {origin: 0}, {origin}, 0
    while frontier:
        depth += 1
        frontier = {
            child for node in frontier for child in children[node]
        } - distances.keys()
        distances |= dict.fromkeys(frontier, depth)
    return distances


@pytest.fixture(scope="module")
def tables(spark):
    aliquots = [
        {
            "aliquot_id": n,
            "status": "X" if n in CANCELLED else None,
            "location_id": n % 7,
        }
        for n in NODES
    ]
    return make_df(spark, "aliquot", aliquots), make_df(
        spark, "aliquot_formulation", EDGES
    )


def get_valid_edges():
    return [(a, b) for a, b in EDGES if a != b and a in NODES and b in NODES]


def test_roots_match_breadth_first_search(tables):
    edges = get_valid_edges()
    roots = set(NODES) - {child for _, child in edges}
    expected = [
        (n, root, d)
        for root in roots
        for n, d in compute_distances(root, edges).items()
    ]
    expected += [(n, None, None) for n in set(NODES) - {row[0] for row in expected}]
    assert row_multiset(lineage.find_roots(*tables)) == row_multiset(expected)


def test_recalled_aliquots_match_breadth_first_search(tables):
    candidates_by_node = defaultdict(list)
    for origin in CANCELLED:
        for node, distance in compute_distances(origin, get_valid_edges()).items():
            candidates_by_node[node].append((distance, origin))
    expected = [
        (n, *min(candidates)[::-1], n % 7)
        for n, candidates in candidates_by_node.items()
        if n not in CANCELLED
    ]
    assert row_multiset(lineage.find_recalled_aliquots(*tables)) == row_multiset(
        expected
    )


def test_long_multi_parent_chain_bounds_materializations_and_releases_them(
    spark, monkeypatch
):
    edges = [
        (n - offset, n) for n in range(1, 1000) for offset in (1, 2) if n >= offset
    ] + [(700, 300)]
    materialized = []
    released = []
    original_materialize = graph.materialize
    original_release = graph.release
    monkeypatch.setattr(
        graph,
        "materialize",
        lambda df: materialized.append(original_materialize(df)) or materialized[-1],
    )
    monkeypatch.setattr(
        graph, "release", lambda *dfs: released.extend(dfs) or original_release(*dfs)
    )
    origins_df = make_df(spark, "node long", [(0,)])
    paths_df = graph.trace_origins(
        make_df(spark, "parent long, child long", edges), origins_df
    )
    assert row_multiset(paths_df) == row_multiset(
        [(n, 0, distance) for n, distance in compute_distances(0, edges).items()]
    )
    assert len(materialized) < 40 and len(set(materialized) - set(released)) < 10


def test_cycles_match_strongly_connected_components(tables):
    edges = [edge for edge in EDGES if None not in edge]
    reachable = {
        node: compute_distances(node, edges)
        for node in {endpoint for e in edges for endpoint in e}
    }
    components = {
        node: [other for other in reachable[node] if node in reachable[other]]
        for node in reachable
    }
    expected = [
        (n, min(members), len(members))
        for n, members in components.items()
        if len(members) > 1 or (n, n) in edges
    ]
    assert row_multiset(lineage.find_cycles(tables[1])) == row_multiset(expected)


def test_clustering_by_shared_keys_is_transitive(spark):
    node_keys = [(n, f"k{n + offset}") for n in range(60) for offset in (0, 1)]
    node_keys += [(n, "hub") for n in range(100, 400)] + [
        (500, None),
        (501, None),
        (502, "own"),
    ]
    expected = [(n, 0, 60) for n in range(60)] + [
        (n, 100, 300) for n in range(100, 400)
    ]
    expected += [(n, n, 1) for n in (500, 501, 502)]
    result_df = graph.cluster_by_shared_keys(
        make_df(spark, "node int, key string", node_keys * 2)
    )
    assert row_multiset(result_df) == row_multiset(expected)


def test_every_aliquot_is_a_root_when_there_are_no_edges(spark):
    aliquots_df = make_df(spark, "aliquot", [{"aliquot_id": 1, "status": "X"}])
    empty_edges_df = make_df(spark, "aliquot_formulation", [])
    assert row_multiset(
        lineage.find_roots(aliquots_df, empty_edges_df)
    ) == row_multiset([(1, 1, 0)])
    assert lineage.find_cycles(empty_edges_df).isEmpty()
