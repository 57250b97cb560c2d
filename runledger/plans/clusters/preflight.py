"""Preflight validation of cluster requests before any instances are provisioned."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.functions.columns import ColumnOrName, as_column
from runledger.functions.object_keys import is_unsafe, object_path
from runledger.operators.joins import skew_aware_join
from runledger.plans.clusters.requests import assign_subnets
from runledger.plans.clusters.specs import (
    FAILURE_ACTIONS,
    filter_cluster_runs,
    run_jobs,
)
from runledger.sources.tables import read_table


def cluster_request_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate cluster requests, returning each `problem`, the offending value (`subject`) and, for jobs, `job_pos`.

    Cluster problems are `no_machines`, `unknown_subnet`, `unresolved_subnet` (the network has no subnet at the index),
    `conflicting_pins` and, for the bootstrap script, `absent_file` or `unreadable_file` (not valid UTF-8).
    Job problems are `absent_file`, `unsafe_key` and `unknown_failure_action`.
    """
    runs = filter_cluster_runs(read_table(spark, data_dir, "workflow_runs"))
    null_job_pos = F.lit(None).cast("int")
    clusters = runs.select("run_id", null_job_pos.alias("job_pos"), "cluster_spec.*")
    jobs = run_jobs(runs)

    def find_violations(
        df: DataFrame, problem: str, subject: ColumnOrName, condition: Column
    ) -> DataFrame:
        subject_str = as_column(subject).cast("string")
        return df.filter(condition).select(
            "run_id",
            "job_pos",
            F.lit(problem).alias("problem"),
            subject_str.alias("subject"),
        )

    def filter_unmatched(candidates: DataFrame, table: str, column: str) -> DataFrame:
        known_values = read_table(spark, data_dir, table).select(
            F.col(column).alias("subject")
        )
        return skew_aware_join(candidates, known_values, ["subject"], "left_anti")

    pins = clusters.select("run_id", "job_pos", F.inline("pinned")).dropna(
        subset=["name"]
    )
    packages = pins.groupBy("run_id", "job_pos", "name").agg(
        (F.min("version") != F.max("version")).alias("differs")
    )
    has_unsafe_key = F.col("job_key").isNull() | is_unsafe(
        object_path("bucket", "object_key")
    )
    bootstrap_files = find_violations(
        clusters,
        "absent_file",
        "bootstrap_script",
        F.col("bootstrap_script").isNotNull(),
    )
    job_files = find_violations(jobs, "absent_file", "local_file", F.lit(True))
    explicit_subnets = find_violations(
        clusters, "unknown_subnet", "subnet_id", F.col("subnet_id").isNotNull()
    )
    run_subnets = assign_subnets(
        runs, read_table(spark, data_dir, "subnets")
    ).withColumn("job_pos", null_job_pos)
    is_utf8 = F.is_valid_utf8(F.col("content").cast("string"))
    non_utf8_files = (
        read_table(spark, data_dir, "local_files")
        .filter(~is_utf8)
        .select(F.col("path").alias("subject"))
    )
    violations = (
        find_violations(
            run_subnets, "unresolved_subnet", "network", F.col("subnet_id").isNull()
        ),
        skew_aware_join(
            bootstrap_files, non_utf8_files, ["subject"], "left_semi"
        ).withColumn("problem", F.lit("unreadable_file")),
        find_violations(
            clusters, "no_machines", "instance_count", F.col("instance_count") < 1
        ),
        find_violations(packages, "conflicting_pins", "name", F.col("differs")),
        find_violations(jobs, "unsafe_key", "job_key", has_unsafe_key),
        find_violations(
            jobs,
            "unknown_failure_action",
            "action_on_failure",
            ~jobs.action_on_failure.isin(*FAILURE_ACTIONS),
        ),
        filter_unmatched(bootstrap_files.union(job_files), "local_files", "path"),
        filter_unmatched(explicit_subnets, "subnets", "subnet_id"),
    )
    return reduce(DataFrame.union, violations)
