"""Task dependency chains implied by cluster requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.functions.columns import or_default
from runledger.operators.joins import skew_aware_join
from runledger.plans.clusters.specs import filter_cluster_runs
from runledger.plans.task_names import CLOSING_TASKS, JOB_TASKS, OPENING_TASKS
from runledger.sources.tables import read_table

_EDGE = ("workflow_id", "src_task", "dst_task")


def build_task_chain(jobs: Column) -> Column:
    """Build a cluster run's ordered task names: three setup tasks, three tasks per job and one teardown task."""
    job_tasks = F.transform(
        jobs,
        lambda _, pos: F.array(
            *(F.concat_ws("_", F.lit(task), pos) for task in JOB_TASKS)
        ),
    )
    return F.concat(
        F.lit(list(OPENING_TASKS)),
        F.coalesce(F.flatten(job_tasks), F.array()),
        F.lit(list(CLOSING_TASKS)),
    )


def cluster_task_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dependencies implied by each cluster run's request and whether its workflow declares them.

    An undeclared edge means the workflow's dependencies were set manually or are out of sync with its job list.
    """
    runs = filter_cluster_runs(read_table(spark, data_dir, "workflow_runs")).withColumn(
        "chain", build_task_chain(F.col("jobs"))
    )
    edge_count = F.size("chain") - 1
    adjacent_pairs = F.arrays_zip(
        F.slice("chain", 1, edge_count), F.slice("chain", 2, edge_count)
    )
    exploded = runs.select(
        "run_id", "workflow_id", F.posexplode(adjacent_pairs).alias("pos", "edge")
    )
    implied_edges = exploded.select("run_id", "pos", "workflow_id", "edge.*").toDF(
        "run_id", "pos", *_EDGE
    )
    declared_edges = (
        read_table(spark, data_dir, "task_edges")
        .distinct()
        .withColumn("is_declared", F.lit(True))
    )
    return skew_aware_join(implied_edges, declared_edges, _EDGE).withColumn(
        "is_declared", or_default("is_declared", False)
    )
