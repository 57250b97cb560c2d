"""Job script deployment: staging in the object store, copying to the master node and submission."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.functions.columns import or_default
from runledger.functions.object_keys import object_path
from runledger.functions.templates import render
from runledger.operators.joins import skew_aware_join
from runledger.operators.keyed import latest_per_key
from runledger.plans.clusters.specs import DEFAULT_FAILURE_ACTION, run_jobs
from runledger.sources.objects import publish_objects
from runledger.sources.tables import read_table
from runledger.workspace import materialized, new_folder, overwrite_table

# Name and command templates for a job's copy and submit steps.
COPY_STEP_NAME = "setup - copy files_{local_file}"
COPY_COMMAND = ("aws", "s3", "cp", "{object_uri}", "/home/hadoop/")
SUBMIT_STEP_NAME = "Run_Spark_{job_key}"
SUBMIT_COMMAND = ("spark-submit", "/home/hadoop/{base_name}")

_JOB_FIELDS = {
    name: name for name in ("local_file", "job_key", "object_uri", "base_name")
}


def _render_command(arg_templates: tuple[str, ...]) -> Column:
    return F.array(*(render(template, **_JOB_FIELDS) for template in arg_templates))


def _submit_args() -> Column:
    return F.concat(_render_command(SUBMIT_COMMAND), F.coalesce("args", F.array()))


def build_job_steps(jobs: DataFrame) -> DataFrame:
    """Build the copy and submit steps for each job. `jobs` must have a `script_sha1` column."""
    steps = F.array(
        F.struct(
            render(COPY_STEP_NAME, **_JOB_FIELDS).alias("step_name"),
            _render_command(COPY_COMMAND).alias("args"),
        ),
        F.struct(
            render(SUBMIT_STEP_NAME, **_JOB_FIELDS).alias("step_name"),
            _submit_args().alias("args"),
        ),
    )
    failure_action = or_default("action_on_failure", DEFAULT_FAILURE_ACTION).alias(
        "action_on_failure"
    )
    exploded = jobs.select("*", F.posexplode(steps).alias("step_pos", "step"))
    return exploded.select(
        "run_id", "job_pos", "step_pos", "step.*", failure_action, "script_sha1"
    )


def job_script_staging(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    store: str | None = None,
) -> DataFrame:
    """Stage the most recently requested script for each object key under `store` and return the job steps.

    Writes the tables `steps`, `staged` (which also reports unsafe keys) and `set_aside` (jobs with a missing file
    name, key or file).
    """
    output_dir = output_dir or new_folder(spark, "job-scripts")
    files = read_table(spark, data_dir, "local_files").select(
        F.col("path").alias("local_file"), "content"
    )
    digests = files.select("local_file", F.sha1("content").alias("script_sha1"))
    problem = (
        F.when(F.col("local_file").isNull(), "no_file_name")
        .when(F.col("job_key").isNull(), "no_key")
        .when(F.col("script_sha1").isNull(), "absent_file")
    )
    requested_jobs = run_jobs(read_table(spark, data_dir, "workflow_runs"))
    jobs = materialized(
        skew_aware_join(requested_jobs, digests, ["local_file"]).withColumn(
            "problem", problem
        ),
        "jobs",
    )

    order_cols = ["started_at", "run_id", "job_pos"]
    valid_jobs = jobs.filter(F.col("problem").isNull()).select(
        "bucket", "object_key", "local_file", *order_cols
    )
    with_destination = valid_jobs.withColumn(
        "destination", object_path("bucket", "object_key")
    )
    latest_jobs = latest_per_key(with_destination, ["destination"], order_cols).drop(
        "destination", "started_at"
    )
    staged = publish_objects(
        skew_aware_join(latest_jobs, files, ["local_file"], "inner"),
        store or f"{output_dir}/store",
    )
    overwrite_table(staged, f"{output_dir}/staged")
    rejected_jobs = jobs.filter(F.col("problem").isNotNull()).select(
        "run_id", "job_pos", "local_file", "job_key", "problem"
    )
    overwrite_table(rejected_jobs, f"{output_dir}/set_aside")
    return overwrite_table(
        build_job_steps(jobs.dropna(subset=["local_file", "job_key"])),
        f"{output_dir}/steps",
    )


def _read_jobs_with_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_jobs(read_table(spark, data_dir, "workflow_runs")).filter(
        F.col("job_key").isNotNull()
    )


def path_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job script's object key, URI and file name on the cluster."""
    return _read_jobs_with_key(spark, data_dir).select(
        "run_id", "job_pos", "object_key", "object_uri", "base_name"
    )


def template_column(
    spark: SparkSession,
    data_dir: str,
    template: str = "run {run_id}, job {job_pos}: {command}",
) -> DataFrame:
    """Render `template` for each job using its `run_id`, `job_pos`, `bucket`, `job_key` and submit `command`."""
    fields = {name: name for name in ("run_id", "job_pos", "bucket", "job_key")}
    line = render(
        template,
        **fields,
        command=F.array_join(_submit_args(), " ", null_replacement=""),
    )
    return _read_jobs_with_key(spark, data_dir).select(
        "run_id", "job_pos", line.alias("line")
    )


def base_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs where different script keys share a base name, so a later copy overwrites an earlier one."""
    keys_by_base_name = (
        _read_jobs_with_key(spark, data_dir)
        .groupBy("run_id", "base_name")
        .agg(
            F.sort_array(F.collect_set("job_key")).alias("job_keys"),
            F.count("*").cast("int").alias("job_count"),
            F.max_by("job_key", "job_pos").alias("last_key"),
        )
    )
    return keys_by_base_name.filter(F.size("job_keys") > 1)
