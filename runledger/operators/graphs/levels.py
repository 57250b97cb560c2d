"""Compute each node's topological level: the length of the longest path that ends at it."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.operators.graphs.shortcuts import shortcut_arcs, find_sole_incoming_arcs
from runledger.operators.graphs.sizing import GraphSizes, distinct_nodes
from runledger.operators.grouped import map_groups
from runledger.operators.joins import skew_aware_join
from runledger.workspace import materialized


def compute_node_levels(edges: DataFrame) -> DataFrame:
    """Return `(graph, node, level)` rows. The level is null for nodes on or downstream of a cycle."""
    sizes = GraphSizes(edges)
    levels = map_groups(
        sizes.small(edges), ["graph"], [], _levels_in_task, "node string, level int"
    )
    return (
        levels.unionByName(_levels_by_joins(sizes.large(edges)))
        if sizes.has_large
        else levels
    )


def _levels_in_task(edges: Iterator[tuple]) -> Iterator[tuple]:
    successors = defaultdict(list)
    in_degree = Counter()
    for edge in edges:
        successors[edge.src].append(edge.dst)
        in_degree[edge.dst] += 1
    frontier, level = successors.keys() - in_degree.keys(), 0
    while frontier:
        yield from ((node, level) for node in frontier)
        targets = [dst for src in frontier for dst in successors[src]]
        in_degree.subtract(targets)
        frontier, level = {node for node in targets if not in_degree[node]}, level + 1
    yield from ((node, None) for node in +in_degree)


def _levels_by_joins(edges: DataFrame) -> DataFrame:
    """Compute levels by connecting source nodes to a virtual null root and shortcutting arcs back towards it.

    A node is resolved once its only incoming arc is from the root, and that arc's length is its level. Each iteration
    resolves at least one more level, so when progress stops, the remaining nodes are on or downstream of a cycle.
    """
    edges = materialized(edges, "edges")
    nodes = distinct_nodes(edges, "graph").withColumnRenamed("node", "dst")
    source_nodes = skew_aware_join(
        nodes, edges.select("graph", "dst").distinct(), ["graph", "dst"], "left_anti"
    )
    root_arcs = source_nodes.withColumn("length", F.lit(0))
    arcs = edges.withColumn("length", F.lit(1)).unionByName(
        root_arcs, allowMissingColumns=True
    )
    prev_resolved_count = None
    while True:
        arcs = materialized(shortcut_arcs(arcs, ["graph"]), "arcs")
        resolved_nodes = (
            find_sole_incoming_arcs(arcs, ["graph"])
            .filter(F.col("src").isNull())
            .drop("src")
        )
        if (resolved_count := resolved_nodes.count()) == prev_resolved_count:
            return skew_aware_join(nodes, resolved_nodes, ["graph", "dst"]).toDF(
                "graph", "node", "level"
            )
        prev_resolved_count = resolved_count
