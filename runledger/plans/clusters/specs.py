"""Helpers for reading a run's cluster spec and jobs with defaults applied."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runledger.functions.columns import or_default
from runledger.operators.contents import with_path_columns

# Default values for fields omitted from a cluster spec.
SPEC_DEFAULTS = {
    "instance_count": 1,
    "master_type": "m4.xlarge",
    "worker_type": "m4.xlarge",
    "bucket": "jobs-main",
    "subnet_index": 0,
}
# Supported values and the default for a job's `action_on_failure`.
TERMINATE_ACTIONS = ("TERMINATE_JOB_FLOW", "TERMINATE_CLUSTER")
CANCEL_ACTION = "CANCEL_AND_WAIT"
FAILURE_ACTIONS = (*TERMINATE_ACTIONS, CANCEL_ACTION, "CONTINUE")
DEFAULT_FAILURE_ACTION = "TERMINATE_CLUSTER"
# Object key layout for job scripts and bootstrap scripts.
JOB_FOLDER = "tasks/"
BOOTSTRAP_FOLDER = "bootstrap_scripts/"
BOOTSTRAP_SUFFIX = ".sh"


def spec_field_or_default(field: str) -> Column:
    """Return a `cluster_spec` field, falling back to its default when null."""
    return or_default(f"cluster_spec.{field}", SPEC_DEFAULTS[field]).alias(field)


def filter_cluster_runs(runs: DataFrame) -> DataFrame:
    return runs.filter(F.col("cluster_spec").isNotNull())


def run_jobs(runs: DataFrame) -> DataFrame:
    """Explode each run's `jobs` into one row per job, with its `job_pos` and its script's object store location."""
    exploded = runs.select(
        "run_id",
        "workflow_id",
        "started_at",
        spec_field_or_default("bucket"),
        F.posexplode("jobs").alias("job_pos", "job"),
    )
    return with_path_columns(
        exploded.select("*", "job.*").drop("job"), "bucket", JOB_FOLDER, "job_key"
    )
