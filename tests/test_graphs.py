"""Test graph operators against brute-force results, using both in-task and join-based execution."""

import random
from itertools import product
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from runledger import workspace
from runledger.operators.graphs.components import connected_components
from runledger.operators.graphs.cycles import find_cyclic_components
from runledger.operators.graphs.levels import compute_node_levels
from runledger.operators.graphs.pointers import follow_pointers
from runledger.operators.graphs.reach import find_nearest_starts, find_reachable_nodes
from runledger.operators.graphs.searches import paths_from_nearest
from tests.compare import sorted_rows
from tests.samples import frame

EDGES_SCHEMA = "graph long, src string, dst string"
NODES = "abcdefghi"
PAIRS = list(product(NODES, NODES))
GRAPHS = {
    graph: set(random.Random(graph).sample(PAIRS, 2 + graph % 13))
    for graph in range(40)
}

pytestmark = pytest.mark.usefixtures("spark", "either_way")


def all_edges():
    return frame(
        EDGES_SCHEMA,
        [(graph, *edge) for graph, edges in GRAPHS.items() for edge in edges],
    )


def walk_lengths(edges):
    """Map each reachable node pair to its walk lengths in ascending order, up to the number of nodes."""
    lengths, walks = {}, edges
    for length in range(1, len(NODES) + 1):
        for pair in walks:
            lengths.setdefault(pair, []).append(length)
        walks = {
            (start, dst) for start, end in walks for src, dst in edges if src == end
        }
    return lengths


def chain(length):
    return [(1, f"n{i}", f"n{i + 1}") for i in range(length)]


def test_reachability_excludes_paths_through_barriers():
    starts = frame(
        "graph long, walk long, node string", list(product(GRAPHS, (0, 1), NODES))
    )
    barriers = frame(
        "graph long, walk long, node string", [(graph, 1, "e") for graph in GRAPHS]
    )
    expected = [
        (graph, walk, origin, node, lengths[0])
        for (graph, edges), walk in product(GRAPHS.items(), (0, 1))
        for (origin, node), lengths in walk_lengths(
            {edge for edge in edges if not walk or edge[1] != "e"}
        ).items()
        if origin != node
    ]
    assert sorted_rows(find_reachable_nodes(all_edges(), starts, barriers)) == sorted(
        expected
    )


def test_nearest_starts_aggregates_paths_from_all_start_nodes():
    starts, barriers, expected = [], [], []
    for (graph, edges), walk in product(GRAPHS.items(), range(4)):
        blocked = random.Random(f"{graph}/{walk}").sample(NODES, walk + 2)
        starts += [(graph, walk, node) for node in blocked[1:]]
        barriers += [(graph, walk, node) for node in blocked]
        lengths = walk_lengths({edge for edge in edges if edge[1] not in blocked})
        for node in NODES:
            if paths := [
                (lengths[origin, node][0], origin)
                for origin in blocked[1:]
                if (origin, node) in lengths
            ]:
                expected.append(
                    (graph, walk, min(paths)[1], node, min(paths)[0], len(paths))
                )
    input_dfs = (
        frame("graph long, walk long, node string", rows) for rows in (starts, barriers)
    )
    assert sorted_rows(find_nearest_starts(all_edges(), *input_dfs)) == sorted(expected)


def test_counts_many_starts_on_long_chain_without_enumerating_pairs():
    origins = [f"start{i:05d}" for i in range(20_000)]
    successors = {src: [dst] for _, src, dst in chain(20_000)} | {
        origin: ["n0"] for origin in origins
    }
    paths = paths_from_nearest(successors, origins[::-1], set(origins))
    assert list(paths) == [
        ("start00000", f"n{i}", i + 1, 20_000) for i in range(20_001)
    ]


def test_graph_with_many_walks_is_sharded():
    starts = frame(
        "graph long, walk long, node string", [(1, walk, "n0") for walk in range(1000)]
    )
    barriers = frame(
        "graph long, walk long, node string",
        [(1, walk, "n2") for walk in range(0, 1000, 2)],
    )
    counts = (
        find_reachable_nodes(frame(EDGES_SCHEMA, chain(3)), starts, barriers)
        .groupBy("walk")
        .count()
    )
    assert sorted_rows(counts) == [(walk, 3 if walk % 2 else 1) for walk in range(1000)]


def test_long_chain_is_traversed_in_logarithmic_iterations():
    starts = frame("graph long, walk long, node string", [(1, 0, "n0"), (1, 1, "n10")])
    barriers = frame(
        "graph long, walk long, node string",
        [(1, 1, "n5"), (1, 1, "n500"), (1, 1, "n700")],
    )
    with patch.object(
        workspace, "new_folder", side_effect=workspace.new_folder
    ) as new_folder_spy:
        reached = find_reachable_nodes(
            frame(EDGES_SCHEMA, chain(1000)), starts, barriers
        ).select("walk", "hops", "node")
    assert new_folder_spy.call_count <= 17
    expected = [
        *((0, n, f"n{n}") for n in range(1, 1001)),
        *((1, n - 10, f"n{n}") for n in range(11, 500)),
    ]
    assert sorted_rows(reached) == expected


def test_level_is_longest_path_length_or_null_if_reachable_from_cycle():
    expected = []
    for graph, edges in GRAPHS.items():
        lengths = walk_lengths(edges)
        for node in {endpoint for edge in edges for endpoint in edge}:
            ancestors = [start for start in NODES if (start, node) in lengths]
            has_upstream_cycle = any((start, start) in lengths for start in ancestors)
            level = max((lengths[start, node][-1] for start in ancestors), default=0)
            expected.append((graph, node, None if has_upstream_cycle else level))
    assert sorted_rows(compute_node_levels(all_edges())) == sorted(expected)


def test_cyclic_components_contain_mutually_reachable_nodes():
    expected = []
    for graph, edges in GRAPHS.items():
        lengths = walk_lengths(edges)
        for node in NODES:
            if component := [
                other
                for other in NODES
                if (node, other) in lengths and (other, node) in lengths
            ]:
                expected.append((graph, node, min(component), len(component)))
    assert sorted_rows(find_cyclic_components(all_edges())) == sorted(expected)


def test_depth_is_not_limited():
    assert (
        compute_node_levels(frame(EDGES_SCHEMA, chain(1500)))
        .filter(F.col("node") == "n1500")
        .first()
        .level
        == 1500
    )
    pointers = frame(EDGES_SCHEMA, [*chain(1500), (1, None, "n100")])
    assert sorted_rows(follow_pointers(pointers)) == sorted(
        (1, f"n{i}") for i in range(100, 1501)
    )
    components = find_cyclic_components(
        frame(EDGES_SCHEMA, [*chain(1500), (1, "n1500", "n0")])
    )
    assert sorted_rows(components.groupBy("least_node", "size").count()) == [
        ("n0", 1501, 1501)
    ]


def test_connected_components_handles_chains_of_any_length():
    nodes = random.Random(5).sample(range(10_000), 300)
    components = [nodes[:200], nodes[200:298], nodes[298:]]
    path, star, pair = components
    edges = [
        *zip(path, path[1:]),
        *((star[0], node) for node in star),
        pair,
        pair,
        (-1, -1),
    ]
    result = (
        connected_components(frame("src long, dst long", edges))
        .groupBy("component")
        .agg(F.collect_list("node"))
    )
    assert sorted(sorted(row[1]) for row in result.collect()) == sorted(
        map(sorted, components)
    )
