"""Cycle detection using strongly connected components (SCCs)."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.operators.graphs.shortcuts import shortcut_arcs
from runledger.operators.graphs.sizing import GraphSizes, distinct_nodes
from runledger.operators.grouped import map_groups
from runledger.operators.joins import skew_aware_join
from runledger.workspace import materialized


def find_cyclic_components(edges: DataFrame) -> DataFrame:
    """Return `(graph, node, least_node, size)` for every node on a cycle. A self-loop counts as a cycle of size one."""
    sizes = GraphSizes(edges)
    components = map_groups(
        sizes.small(edges),
        ["graph"],
        [],
        _find_sccs_in_task,
        "node string, least_node string, size int",
    )
    return (
        components.unionByName(_find_sccs_by_joins(sizes.large(edges)))
        if sizes.has_large
        else components
    )


def _find_sccs_in_task(edges: Iterator[tuple]) -> Iterator[tuple]:
    """Run Kosaraju's algorithm: in reverse postorder, the unassigned nodes that reach each root form its SCC."""
    successors = defaultdict(list)
    predecessors = defaultdict(list)
    for edge in edges:
        successors[edge.src].append(edge.dst)
        predecessors[edge.dst].append(edge.src)
    assigned = set()
    for root in reversed(dfs_postorder(successors, successors, set())):
        component = dfs_postorder([root], predecessors, assigned)
        if len(component) > 1 or (component and root in successors.get(root, ())):
            min_node = min(component)
            yield from ((node, min_node, len(component)) for node in component)


def dfs_postorder(
    roots: Iterable[str], neighbours: Mapping[str, list[str]], visited: set[str]
) -> list[str]:
    """Return the unvisited nodes reachable from `roots` in depth-first postorder, updating `visited` in place."""
    order, stack = [], [(None, iter(roots))]
    while stack:
        node = next(
            (candidate for candidate in stack[-1][1] if candidate not in visited), None
        )
        if node is None:
            order.append(stack.pop()[0])
        else:
            visited.add(node)
            stack.append((node, iter(neighbours.get(node, ()))))
    return order[:-1]


def _find_sccs_by_joins(edges: DataFrame) -> DataFrame:
    """Find SCCs by assigning each node its minimum upstream and downstream labels.

    Nodes in the same SCC share both labels, so edges between nodes with different labels are dropped. An SCC is
    complete when its two labels are equal. The process repeats on the remaining, smaller subgraphs.
    """
    remaining_edges = materialized(edges, "edges")
    member_dfs = []
    while not remaining_edges.isEmpty():
        labels = _propagate_min_labels(remaining_edges, seed=len(member_dfs))
        labelled_edges = skew_aware_join(
            remaining_edges, labels.withColumnRenamed("node", "src"), ["graph", "src"]
        )
        same_label_edges = skew_aware_join(
            labelled_edges,
            labels.withColumnRenamed("node", "dst"),
            ["graph", "dst", "above", "below"],
            "left_semi",
        )
        internal_edges = materialized(same_label_edges, "edges")
        is_complete = F.col("above") == F.col("below")
        member_dfs.append(
            internal_edges.filter(is_complete).select(
                "graph", F.col("src").alias("node"), "above"
            )
        )
        remaining_edges = internal_edges.filter(~is_complete).select(
            "graph", "src", "dst"
        )
    members = reduce(DataFrame.unionByName, member_dfs).distinct()
    component_stats = members.groupBy("graph", "above").agg(
        F.min("node").alias("least_node"), F.count("*").cast("int").alias("size")
    )
    return skew_aware_join(members, component_stats, ["graph", "above"]).drop("above")


def _propagate_min_labels(edges: DataFrame, seed: int) -> DataFrame:
    """Return `(graph, node, above, below)` rows. Labels are hashed so that a chain tends to split near its middle."""
    both_directions = F.array(
        F.struct(F.lit(True).alias("forward"), "src", "dst"),
        F.struct(
            F.lit(False).alias("forward"),
            F.col("dst").alias("src"),
            F.col("src").alias("dst"),
        ),
    )
    arcs = edges.select("graph", F.inline(both_directions), F.lit(1).alias("length"))
    key_cols = ["graph", "forward", "node"]
    initial_label = F.struct(F.xxhash64(F.lit(seed), "node").alias("rank"), "node")
    labels = distinct_nodes(arcs, "graph", "forward").withColumn("label", initial_label)
    while True:
        candidates = skew_aware_join(
            arcs.withColumnRenamed("src", "node"), labels, key_cols, "inner"
        ).withColumn("node", F.col("dst"))
        current_labels = labels.select(*key_cols, "label", F.col("label").alias("held"))
        all_labels = current_labels.unionByName(
            candidates.select(*key_cols, "label"), allowMissingColumns=True
        )
        min_labels = all_labels.groupBy(*key_cols).agg(
            F.min("label").alias("label"), F.min("held").alias("held")
        )
        labels = materialized(min_labels, "labels")
        if labels.filter(F.col("label") < F.col("held")).isEmpty():
            break
        arcs = materialized(shortcut_arcs(arcs, ["graph", "forward"]), "arcs")
    return labels.groupBy("graph", "node").agg(
        F.min(F.when(F.col("forward"), F.col("label"))).alias("above"),
        F.min(F.when(~F.col("forward"), F.col("label"))).alias("below"),
    )
