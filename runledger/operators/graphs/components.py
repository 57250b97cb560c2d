"""Connected components of a single undirected graph of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.operators.joins import skew_aware_join
from runledger.workspace import materialized


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `(node, component)` rows for the edges `(src, dst)`. A component's ID is one of its nodes.

    Nodes with no edge to another node are omitted. Each iteration contracts every node into its highest-degree
    neighbour, so a star collapses in one iteration. Ties are broken in a new pseudo-random order each time, which
    shrinks a chain by a constant fraction on average, so it takes O(log n) iterations (Bögeholz, Brand and Todor,
    "In-database connected component analysis", 2020).
    """
    edges = _normalize_edges(edges, "src", "dst")
    leader_mappings = []
    while not edges.isEmpty():
        mapping = materialized(
            _select_leaders(edges, seed=len(leader_mappings)), "merges"
        )
        leader_mappings.append(mapping)
        contracted_edges = skew_aware_join(
            skew_aware_join(edges, mapping.toDF("src", "left"), ["src"]),
            mapping.toDF("dst", "right"),
            ["dst"],
        )
        edges = _normalize_edges(contracted_edges, "left", "right")

    components = (
        leader_mappings.pop() if leader_mappings else edges.toDF("node", "component")
    )
    for mapping in reversed(leader_mappings):
        resolved = skew_aware_join(
            mapping, components.toDF("component", "final"), ["component"]
        )
        components = resolved.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return components


def _normalize_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    non_loop_edges = edges.filter(F.col(src_col) != F.col(dst_col))
    undirected_edges = non_loop_edges.select(
        F.least(src_col, dst_col).alias("src"),
        F.greatest(src_col, dst_col).alias("dst"),
    )
    return materialized(undirected_edges.distinct(), "links")


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the highest-degree node among itself and its neighbours."""
    neighbours = edges.toDF("node", "leader").union(edges.select("dst", "src"))
    degrees = neighbours.groupBy("leader").count()
    candidates = skew_aware_join(neighbours, degrees, ["leader"]).unionByName(
        degrees.withColumn("node", F.col("leader"))
    )
    rank = F.struct("count", F.xxhash64(F.lit(seed), "leader"), "leader")
    return candidates.groupBy("node").agg(F.max(rank)["leader"].alias("component"))
