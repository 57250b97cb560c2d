"""Path traversal for acyclic graphs in which each node has at most one successor."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.operators.graphs.sizing import GraphSizes
from runledger.operators.grouped import map_groups
from runledger.operators.joins import skew_aware_join
from runledger.workspace import materialized


def follow_pointers(pointers: DataFrame) -> DataFrame:
    """Return `(graph, node)` for every node on each graph's path, starting from the edge whose `src` is null."""
    sizes = GraphSizes(pointers)
    path = map_groups(
        sizes.small(pointers), ["graph"], [], _follow_in_task, "node string"
    )
    return (
        path.unionByName(_follow_by_joins(sizes.large(pointers)))
        if sizes.has_large
        else path
    )


def _follow_in_task(pointers: Iterator[tuple]) -> Iterator[tuple]:
    successors = {pointer.src: pointer.dst for pointer in pointers}
    node = None
    while (node := successors.pop(node, None)) is not None:
        yield (node,)


def _follow_by_joins(pointers: DataFrame) -> DataFrame:
    """Traverse the path by pointer jumping. Each iteration doubles both the known path length and the jump distance."""
    jumps = materialized(pointers.toDF("graph", "node", "dst"), "jumps")
    path = jumps.filter(F.col("node").isNull()).select(
        "graph", F.col("dst").alias("node")
    )
    while not jumps.isEmpty():
        next_nodes = skew_aware_join(path, jumps, ["graph", "node"], "inner").select(
            "graph", "dst"
        )
        path = materialized(path.union(next_nodes), "path")
        doubled_jumps = skew_aware_join(
            jumps, jumps.toDF("graph", "dst", "further"), ["graph", "dst"], "inner"
        )
        jumps = materialized(
            doubled_jumps.select("graph", "node", F.col("further").alias("dst")),
            "jumps",
        )
    return path
