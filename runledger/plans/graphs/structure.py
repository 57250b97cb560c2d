"""Static analysis of the declared task dependency graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.operators.graphs.cycles import find_cyclic_components
from runledger.operators.graphs.levels import compute_node_levels
from runledger.operators.graphs.reach import find_reachable_nodes
from runledger.sources.tables import read_table


def build_workflow_graphs(task_edges: DataFrame) -> DataFrame:
    """Return the distinct dependencies as `(graph, src, dst)` edges, with one graph per workflow."""
    return (
        task_edges.select("workflow_id", "src_task", "dst_task")
        .distinct()
        .toDF("graph", "src", "dst")
    )


def task_graph_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each task's topological level. Tasks in or downstream of a cycle get a null level and are not runnable."""
    edges = build_workflow_graphs(read_table(spark, data_dir, "task_edges"))
    levels = compute_node_levels(edges).toDF("workflow_id", "task_id", "level")
    return levels.withColumn("runnable", F.col("level").isNotNull())


def task_graph_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tasks in cycles, each labelled with the smallest task ID in its strongly connected component."""
    edges = build_workflow_graphs(read_table(spark, data_dir, "task_edges"))
    return find_cyclic_components(edges).toDF(
        "workflow_id", "task_id", "group_task", "group_size"
    )


def task_downstream_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each task's transitive downstream tasks, which must be rerun whenever that task is rerun."""
    edges = build_workflow_graphs(read_table(spark, data_dir, "task_edges"))
    start_nodes = edges.select(
        "graph", F.xxhash64("src").alias("walk"), F.col("src").alias("node")
    ).distinct()
    reachable = find_reachable_nodes(edges, start_nodes).select(
        "graph", "origin", "node", "hops"
    )
    return reachable.toDF("workflow_id", "task_id", "downstream_task", "hops")
