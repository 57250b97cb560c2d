"""Cluster lifetime reports: instance hours, leaked clusters and premature termination."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.functions.columns import element, or_default
from runledger.functions.times import DAY, as_date, timestamp_literal, seconds_between
from runledger.operators.intervals import split_weighted
from runledger.operators.joins import as_of_join, skew_aware_join
from runledger.operators.keyed import RETURN_VALUE
from runledger.operators.polls import STEP_KEY, classify_polls, earliest_poll_where
from runledger.plans.clusters.specs import (
    SPEC_DEFAULTS,
    filter_cluster_runs,
    spec_field_or_default,
)
from runledger.plans.period import LAST_DAY
from runledger.plans.steps.submissions import submissions
from runledger.plans.task_names import CREATE_TASK, REMOVE_TASK
from runledger.sources.tables import read_table
from runledger.workspace import checkpointed


def _succeeded(task_id: str) -> Column:
    return (F.col("task_id") == task_id) & (F.col("state") == "success")


def _last_activity() -> Column:
    return F.max(F.greatest("started_at", "ended_at"))


def cluster_instance_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum instance hours by day, owner and instance type, from cluster creation to the run's last activity."""
    lifetimes = (
        read_table(spark, data_dir, "task_attempts")
        .groupBy("run_id")
        .agg(
            F.min(F.when(_succeeded(CREATE_TASK), F.col("started_at"))).alias("since"),
            _last_activity().alias("until"),
        )
    )
    master_type = spec_field_or_default("master_type")
    worker_type = spec_field_or_default("worker_type")
    instance_count = F.greatest(spec_field_or_default("instance_count"), F.lit(1))
    counts_by_type = F.when(
        (master_type == worker_type) | (instance_count == 1),
        F.create_map(master_type, instance_count),
    ).otherwise(F.create_map(master_type, F.lit(1), worker_type, instance_count - 1))
    requests = filter_cluster_runs(read_table(spark, data_dir, "workflow_runs"))
    runs = requests.select("run_id", "workflow_id", counts_by_type.alias("fleet"))
    owners = read_table(spark, data_dir, "workflows").select("workflow_id", "owner")
    clusters = skew_aware_join(runs.join(lifetimes, "run_id"), owners, ["workflow_id"])
    instance_groups = clusters.select(
        "owner",
        "since",
        "until",
        F.lit(1).alias("runs"),
        F.explode("fleet").alias("machine_type", "machines"),
    )
    daily_usage = split_weighted(
        checkpointed(instance_groups),
        "since",
        "until",
        DAY,
        "day",
        ["machines", "runs"],
    )
    instance_seconds = F.sum(F.col("machines") * seconds_between("since", "until"))
    return daily_usage.groupBy(as_date("day").alias("ds"), "owner", "machine_type").agg(
        (instance_seconds.cast("double") / 3600).alias("instance_hours"),
        F.sum("runs").alias("run_count"),
    )


def unremoved_clusters(
    spark: SparkSession, data_dir: str, end_date: date = LAST_DAY
) -> DataFrame:
    """Find clusters their run never terminated, with their instance count and idle hours through `end_date`.

    A removal task terminates only its run's most recently created cluster, so retrying creation leaks a cluster.
    """
    attempts = read_table(spark, data_dir, "task_attempts")
    creations = (
        read_table(spark, data_dir, "task_results")
        .filter(
            (F.col("task_id") == CREATE_TASK) & (F.col("result_key") == RETURN_VALUE)
        )
        .select(
            "run_id",
            "written_at",
            "result_id",
            element("result_values", 0).alias("cluster_id"),
        )
        .filter(F.col("cluster_id").isNotNull())
    )
    removals = (
        attempts.filter(_succeeded(REMOVE_TASK))
        .select("run_id", "started_at")
        .distinct()
    )
    removed = as_of_join(
        removals, creations, ["run_id"], "started_at", ("written_at", "result_id")
    )

    cluster_key = ["run_id", "cluster_id"]
    created = creations.groupBy(*cluster_key).agg(
        F.min("written_at").alias("created_at")
    )
    leaked = skew_aware_join(
        created, removed.select(*cluster_key).distinct(), cluster_key, "left_anti"
    )
    instance_counts = read_table(spark, data_dir, "workflow_runs").select(
        "run_id", "cluster_spec.instance_count"
    )
    run_activity = attempts.groupBy("run_id").agg(
        _last_activity().alias("last_attempt_at")
    )
    last_activity = F.greatest("created_at", "last_attempt_at")
    idle_hours = (
        seconds_between(last_activity, timestamp_literal(end_date + DAY)).cast("double")
        / 3600
    )
    return skew_aware_join(
        skew_aware_join(leaked, instance_counts, ["run_id"]), run_activity, ["run_id"]
    ).select(
        *cluster_key,
        "created_at",
        or_default("instance_count", SPEC_DEFAULTS["instance_count"]).alias(
            "instance_count"
        ),
        last_activity.alias("last_activity_at"),
        F.greatest(idle_hours, F.lit(0.0)).alias("idle_hours"),
    )


def early_cluster_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find jobs whose cluster was terminated before any poll reported a terminal state.

    This can happen when only the copy step is monitored.
    """
    removals = read_table(spark, data_dir, "task_attempts").filter(
        _succeeded(REMOVE_TASK)
    )
    removed_at = F.col("removed_at")
    first_removals = removals.groupBy("run_id").agg(
        F.min("started_at").alias("removed_at")
    )
    submitted_steps = (
        skew_aware_join(
            submissions(read_table(spark, data_dir, "task_results")),
            first_removals,
            ["run_id"],
            "inner",
        )
        .filter(F.col("step_id").isNotNull() & (F.col("written_at") <= removed_at))
        .select(*STEP_KEY, removed_at)
        .distinct()
    )
    poll_summary = (
        classify_polls(read_table(spark, data_dir, "step_polls"))
        .groupBy(*STEP_KEY)
        .agg(
            F.min("ts").alias("first_polled_at"),
            earliest_poll_where(F.col("end_state").isNotNull(), "end_state").alias(
                "end"
            ),
        )
    )
    return (
        submitted_steps.join(poll_summary, list(STEP_KEY), "left")
        .filter(F.col("end").isNull() | (F.col("end.ts") > removed_at))
        .select(
            *STEP_KEY,
            removed_at,
            or_default(F.col("first_polled_at") <= removed_at, False).alias(
                "was_polled"
            ),
            F.col("end.end_state").alias("later_state"),
        )
    )
