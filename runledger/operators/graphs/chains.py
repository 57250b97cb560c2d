"""Decompose a graph into chains (non-branching paths) so that a search can traverse each chain in one step."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.operators.graphs.sizing import distinct_nodes
from runledger.operators.joins import skew_aware_join
from runledger.workspace import materialized


def compute_chain_positions(edges: DataFrame) -> DataFrame:
    """Return `(graph, node, chain, pos)` rows. A chain's ID is its head, the only node that other chains can link to.

    Uses pointer jumping: each node points to an earlier node in its chain, and each iteration doubles the distance.
    An isolated cycle has no head, so each of its nodes becomes a single-node chain.
    """
    single_in_edges = (
        edges.groupBy("graph", "dst")
        .agg(F.count("*").alias("ways"), F.max("src").alias("src"))
        .filter("ways = 1")
    )
    single_out_nodes = edges.groupBy("graph", "src").count().filter("count = 1")
    chain_edges = skew_aware_join(
        single_in_edges, single_out_nodes, ["graph", "src"], "left_semi"
    ).select("graph", F.col("dst").alias("node"), "src")
    positions = skew_aware_join(
        distinct_nodes(edges, "graph"), chain_edges, ["graph", "node"]
    ).select(
        "graph",
        "node",
        F.coalesce("src", "node").alias("chain"),
        F.isnotnull("src").cast("long").alias("pos"),
        F.isnull("src").alias("is_placed"),
    )
    prev_unresolved_count = None
    while True:
        positions = materialized(positions, "places")
        if (unresolved_count := positions.filter("NOT is_placed").count()) in (
            0,
            prev_unresolved_count,
        ):
            return positions.selectExpr(
                "graph",
                "node",
                "if(is_placed, chain, node) chain",
                "if(is_placed, pos, 0) pos",
            )
        with_ancestors = skew_aware_join(
            positions,
            positions.toDF("graph", "chain", "first", "more", "arrives"),
            ["graph", "chain"],
        )
        positions = with_ancestors.select(
            "graph", "node", "first", F.col("pos") + F.col("more"), "arrives"
        ).toDF(*positions.columns)
        prev_unresolved_count = unresolved_count
