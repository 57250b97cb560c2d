"""Group workflows that can overwrite each other's scripts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.operators.graphs.components import connected_components
from runledger.operators.joins import skew_aware_join
from runledger.plans.clusters.specs import run_jobs
from runledger.plans.objects.pairs import OBJECT_KEY_COLUMNS
from runledger.sources.tables import read_table
from runledger.workspace import checkpointed


def shared_object_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group workflows into connected components, linked directly or transitively by shared script keys.

    Each workflow is linked only to the minimum workflow ID using the same object, which avoids a quadratic
    number of edges for widely shared keys.
    """
    jobs = run_jobs(read_table(spark, data_dir, "workflow_runs")).filter(
        F.col("job_key").isNotNull()
    )
    object_refs = jobs.select(*OBJECT_KEY_COLUMNS, "workflow_id").distinct()
    hubs = object_refs.groupBy(*OBJECT_KEY_COLUMNS).agg(
        F.min("workflow_id").alias("hub")
    )
    edges = checkpointed(
        skew_aware_join(object_refs, hubs, OBJECT_KEY_COLUMNS)
        .groupBy("workflow_id", "hub")
        .agg(F.count("*").alias("objects"))
    )
    components = connected_components(
        edges.select(F.col("workflow_id").alias("src"), F.col("hub").alias("dst"))
    )

    hub_object_count = F.sum(
        F.when(F.col("hub") == F.col("workflow_id"), F.col("objects"))
    )
    workflows = edges.groupBy("workflow_id").agg(hub_object_count.alias("objects"))
    members = checkpointed(
        workflows.join(
            components.withColumnRenamed("node", "workflow_id"), "workflow_id", "left"
        ).withColumn("component", F.coalesce("component", "workflow_id"))
    )
    groups = members.groupBy("component").agg(
        F.min("workflow_id").alias("group_id"),
        F.count("*").alias("group_size"),
        F.sum("objects").alias("object_count"),
    )
    return skew_aware_join(members, groups, ["component"]).drop("component", "objects")
