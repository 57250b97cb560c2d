"""Run analysis over workflow graphs: dependency wait times, failure propagation and critical paths."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runledger.functions.times import epoch_micros, seconds_between
from runledger.operators.graphs.pointers import follow_pointers
from runledger.operators.graphs.reach import find_nearest_starts
from runledger.operators.joins import skew_aware_join, filter_by_keys
from runledger.operators.ordered import OrderedGroups, previous_value, row_number
from runledger.plans.graphs.structure import build_workflow_graphs
from runledger.plans.runs.attempts import TASK_KEY, get_final_task_states
from runledger.session import MIN_SLICE_ROWS, SHUFFLE_PARTITIONS
from runledger.sources.tables import read_table
from runledger.workspace import checkpointed, materialized

# Tasks whose in-degree exceeds this threshold are treated as hubs.
HUB_DEGREE_THRESHOLD = 256


def _read_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_workflow_graphs(read_table(spark, data_dir, "task_edges"))


def _with_run_graph(tasks: DataFrame, spark: SparkSession, data_dir: str) -> DataFrame:
    """Add `graph` and `run_started_at` from each task's run, dropping tasks with no matching run."""
    runs = read_table(spark, data_dir, "workflow_runs").select(
        "run_id", "workflow_id", "started_at"
    )
    return skew_aware_join(
        tasks, runs.toDF("run_id", "graph", "run_started_at"), ["run_id"], "inner"
    )


def _join_upstream_times(
    tasks: DataFrame, edges: DataFrame, task_times: DataFrame
) -> DataFrame:
    """Join each task to its direct upstream tasks (`src`) and their timestamps (`upstream`) in the same run.

    Rows with a null timestamp represent the remaining upstream tasks; `edge_count` sums to each task's in-degree.
    Hub edges are joined from the upstream tasks that actually ran, to avoid replicating them for every run.
    `tasks` must also have the timestamp column of `task_times`, so small graphs without hubs can skip that join.
    """
    node_key = ["graph", "task_id"]
    non_loop_edges = edges.filter(F.col("src") != F.col("dst")).withColumnRenamed(
        "dst", "task_id"
    )
    upstream_times = task_times.toDF("run_id", "src", "upstream")

    def join_from_tasks(counted_edges: DataFrame) -> DataFrame:
        return skew_aware_join(
            skew_aware_join(tasks, counted_edges, node_key, "inner"),
            upstream_times,
            ["run_id", "src"],
        )

    endpoints = non_loop_edges.withColumn(
        "task_id", F.explode(F.array("src", "task_id"))
    )
    edge_count = F.count_if(F.col("src") != F.col("task_id")).alias("edge_count")
    in_degrees = materialized(endpoints.groupBy(*node_key).agg(edge_count), "degrees")
    if _are_small_graphs(in_degrees):
        roots = in_degrees.filter(F.col("edge_count") == 0).select(*node_key)
        dependencies = skew_aware_join(
            tasks,
            non_loop_edges.unionByName(roots, allowMissingColumns=True),
            node_key,
            "inner",
        )
        return _lookup_upstream_within_runs(
            dependencies, task_times.columns[-1]
        ).withColumn("edge_count", F.lit(1))
    hubs = in_degrees.filter(F.col("edge_count") > HUB_DEGREE_THRESHOLD)
    if hubs.isEmpty():
        return join_from_tasks(non_loop_edges.withColumn("edge_count", F.lit(1)))
    non_hub_edges = skew_aware_join(
        non_loop_edges, hubs, node_key, "left_anti"
    ).withColumn("edge_count", F.lit(1))
    hub_edges = skew_aware_join(non_loop_edges, hubs, node_key, "left_semi").withColumn(
        "edge_count", F.lit(0)
    )
    executed_tasks = skew_aware_join(
        upstream_times, tasks.select("run_id", "graph").distinct(), ["run_id"], "inner"
    )
    hub_dependencies = skew_aware_join(
        skew_aware_join(executed_tasks, hub_edges, ["graph", "src"], "inner"),
        tasks,
        ["run_id", *node_key],
        "inner",
    )
    return join_from_tasks(
        non_hub_edges.unionByName(hubs, allowMissingColumns=True)
    ).unionByName(hub_dependencies)


def _are_small_graphs(in_degrees: DataFrame) -> bool:
    """Return True if no graph has a hub or enough edges for a single run to become a hot key."""
    is_large = (F.max("edge_count") > HUB_DEGREE_THRESHOLD) | (
        F.sum("edge_count") > MIN_SLICE_ROWS.value(in_degrees.sparkSession)
    )
    return (
        in_degrees.groupBy("graph")
        .agg(is_large.alias("is_large"))
        .filter("is_large")
        .isEmpty()
    )


def _lookup_upstream_within_runs(dependencies: DataFrame, time_col: str) -> DataFrame:
    """Return the `dependencies` with a non-null `src`, adding that task's `time_col` in the same run as `upstream`.

    Each task also gets a self-referencing row, so its dependents can read its timestamp through a window. This doubles
    the row count, so the partition count is doubled too. Partitioning by run avoids another shuffle when grouping by task.
    """
    partitioned = dependencies.repartition(
        2 * SHUFFLE_PARTITIONS.value(dependencies.sparkSession), "run_id"
    )
    exploded = partitioned.withColumn(
        "src", F.explode(F.array("src", "task_id"))
    ).filter(F.col("src").isNotNull())
    is_self_row = F.col("src") == F.col("task_id")
    upstream_time = F.min(F.when(is_self_row, F.col(time_col))).over(
        Window.partitionBy("run_id", "src")
    )
    return exploded.withColumn("upstream", upstream_time).filter(~is_self_row)


def dependency_wait_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each task's wait time after its last upstream task succeeded, or count the dependencies unmet at its start."""
    attempts = read_table(spark, data_dir, "task_attempts")
    is_success = F.col("state") == "success"
    succeeded_at = F.min(F.when(is_success, F.col("ended_at"))).alias("succeeded_at")
    start_times = attempts.groupBy(*TASK_KEY).agg(
        F.min("started_at").alias("started_at"), succeeded_at
    )
    success_times = attempts.filter(is_success).groupBy(*TASK_KEY).agg(succeeded_at)
    dependencies = _join_upstream_times(
        _with_run_graph(start_times, spark, data_dir),
        _read_edges(spark, data_dir),
        success_times,
    )
    met_count = F.count_if(F.col("upstream") <= F.col("started_at"))
    dependency_stats = dependencies.groupBy(*TASK_KEY, "started_at").agg(
        F.sum("edge_count").cast("int").alias("upstream_count"),
        (F.sum("edge_count") - met_count).cast("int").alias("unmet_count"),
        F.max("upstream").alias("ready_at"),
    )
    wait_seconds = F.when(
        F.col("unmet_count") == 0,
        seconds_between("ready_at", "started_at").cast("double"),
    )
    return dependency_stats.withColumn("wait_seconds", wait_seconds).drop("ready_at")


def failure_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each task that never started, find the nearest upstream failure that blocked it.

    Each run traverses the shared workflow graph from its failed tasks, treating started tasks as barriers, so the
    graph is never replicated per run.
    """
    tasks = _with_run_graph(
        get_final_task_states(read_table(spark, data_dir, "task_attempts")),
        spark,
        data_dir,
    )
    started_tasks = tasks.select("graph", "run_id", "task_id", "state").toDF(
        "graph", "walk", "node", "state"
    )
    failed_tasks = checkpointed(
        started_tasks.filter(F.col("state") == "failed").drop("state")
    )
    barriers = filter_by_keys(started_tasks.drop("state"), failed_tasks, ["walk"])
    blocked_tasks = find_nearest_starts(
        _read_edges(spark, data_dir), failed_tasks, barriers
    )
    return blocked_tasks.select("walk", "node", "origin", "hops", "origins").toDF(
        *TASK_KEY, "cause_task", "hops", "cause_count"
    )


def run_critical_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's critical path and the time that each task on it added.

    Each task points to the last upstream task to finish before it did. The path is traced by following these
    predecessor pointers back from the run's last task.
    """
    ended_attempts = read_table(spark, data_dir, "task_attempts").filter(
        F.col("ended_at").isNotNull()
    )
    tasks = checkpointed(
        _with_run_graph(
            ended_attempts.groupBy(*TASK_KEY).agg(
                F.max("ended_at").alias("finished_at")
            ),
            spark,
            data_dir,
        )
    )
    dependencies = _join_upstream_times(
        tasks, _read_edges(spark, data_dir), tasks.select(*TASK_KEY, "finished_at")
    )
    predecessors = dependencies.filter(F.col("upstream") < F.col("finished_at")).select(
        *TASK_KEY, "src", "upstream"
    )
    virtual_sink_edges = tasks.select("run_id", F.lit(None), "task_id", "finished_at")
    latest_predecessor = F.min(F.struct(-epoch_micros("upstream"), "src"))["src"]
    pointers = checkpointed(
        predecessors.union(virtual_sink_edges)
        .groupBy(*TASK_KEY)
        .agg(latest_predecessor)
        .toDF("graph", "src", "dst")
    )
    critical_path = skew_aware_join(
        tasks, follow_pointers(pointers).toDF(*TASK_KEY), TASK_KEY, "left_semi"
    )

    run_groups = OrderedGroups(tasks, ["run_id"], ["finished_at"])
    added_seconds = seconds_between(
        F.coalesce("before", "run_started_at"), "finished_at"
    ).cast("double")
    return run_groups.annotate(
        critical_path, number=row_number(), before=previous_value("finished_at")
    ).select(
        "run_id",
        (F.col("number") - 1).cast("int").alias("pos"),
        "task_id",
        "finished_at",
        added_seconds.alias("added_seconds"),
    )
