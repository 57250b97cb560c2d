"""Cluster bootstrap scripts and the packages they install."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.functions.object_keys import content_address, fingerprint, object_uri
from runledger.functions.templates import render, requirement_texts
from runledger.operators.joins import skew_aware_join
from runledger.operators.ordered import previous_value, with_running_columns
from runledger.plans.clusters.specs import (
    BOOTSTRAP_FOLDER,
    BOOTSTRAP_SUFFIX,
    filter_cluster_runs,
    spec_field_or_default,
)
from runledger.plans.task_names import CREATE_TASK, UPLOAD_BOOTSTRAP_TASK
from runledger.sources.objects import publish_objects
from runledger.sources.tables import read_table
from runledger.workspace import materialized, new_folder, overwrite_table

# Bootstrap script fragments, in order. Object keys are content hashes, so even a whitespace edit changes them.
DEFAULT_SCRIPT_HEADER = "#!/bin/bash\nset -e\nset -x\n"
YUM_COMMAND = "\nsudo yum -y install {packages}\n"
PIP_COMMAND = "\nsudo pip-3.6 install -U \\\nawscli \\\nboto3 \\"
PIP_LINE = "\n{packages} \\"
PIN_SEPARATOR = " \\ \n"


def _package_commands(spec: Column) -> Column:
    """Build the install commands that follow the header. A null package list omits its line; an empty one keeps it."""
    yum_packages = F.array_join(spec["yum"], " ")
    pinned_packages = F.array_join(requirement_texts(spec["pinned"]), PIN_SEPARATOR)
    pip_lines = F.array_compact(
        F.array_prepend(F.coalesce(spec["unpinned"], F.array()), pinned_packages)
    )
    return F.concat_ws(
        "",
        F.when(yum_packages.isNotNull(), render(YUM_COMMAND, packages=yum_packages)),
        F.lit(PIP_COMMAND),
        F.transform(pip_lines, lambda packages: render(PIP_LINE, packages=packages)),
    )


def build_bootstrap_scripts(runs: DataFrame, files: DataFrame) -> DataFrame:
    """Build each cluster run's bootstrap `script` and `object_key`, or report a `problem` with its custom header file."""
    cluster_runs = filter_cluster_runs(runs).select(
        "run_id", "cluster_spec", F.col("cluster_spec.bootstrap_script").alias("path")
    )
    # Materialize the small set of paths so Spark knows its size and can filter files without shuffling their contents.
    paths = materialized(cluster_runs.select("path").distinct(), "script-paths")
    header_files = files.join(paths, "path", "left_semi")
    text = F.regexp_replace(
        F.try_validate_utf8(F.col("content").cast("string")), r"\r\n?", "\n"
    )
    joined = skew_aware_join(
        cluster_runs,
        header_files.select("path", text.alias("text"), F.lit(True).alias("is_found")),
        ["path"],
    )
    header = F.when(F.col("path").isNull(), DEFAULT_SCRIPT_HEADER).otherwise(
        F.col("text")
    )
    problem = F.when(
        header.isNull(), F.when(F.col("is_found"), "not_utf8").otherwise("absent_file")
    )
    return joined.withColumn(
        "script", F.concat(header, _package_commands(F.col("cluster_spec")))
    ).select(
        "run_id",
        spec_field_or_default("bucket"),
        content_address("script", BOOTSTRAP_FOLDER, BOOTSTRAP_SUFFIX).alias(
            "object_key"
        ),
        "script",
        problem.alias("problem"),
    )


def bootstrap_script_publish(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    store: str | None = None,
) -> DataFrame:
    """Return each cluster run's bootstrap script, publishing each distinct script once per bucket under `store`.

    Writes the tables `scripts`, `published` and `set_aside` (runs whose header file is missing or not valid UTF-8).
    """
    output_dir = output_dir or new_folder(spark, "bootstrap")
    runs = read_table(spark, data_dir, "workflow_runs")
    files = read_table(spark, data_dir, "local_files")
    built_scripts = build_bootstrap_scripts(runs, files)
    scripts = overwrite_table(built_scripts, f"{output_dir}/scripts")
    has_problem = F.col("problem").isNotNull()
    overwrite_table(
        scripts.filter(has_problem).select("run_id", "problem"),
        f"{output_dir}/set_aside",
    )
    objects = (
        scripts.filter(~has_problem)
        .select("bucket", "object_key", F.col("script").alias("content"))
        .distinct()
    )
    overwrite_table(
        publish_objects(objects, store or f"{output_dir}/store"),
        f"{output_dir}/published",
    )
    return scripts.drop("problem")


def cluster_bootstrap_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster request's `script_uri` and whether the script was in the object store at cluster creation.

    `status` is the first match of: `no_script` (could not be built), `uploaded` (by any run, no later than creation),
    `stored` (already present), `damaged` (present with a checksum mismatch) or `missing`.
    """
    scripts = build_bootstrap_scripts(
        read_table(spark, data_dir, "workflow_runs"),
        read_table(spark, data_dir, "local_files"),
    )
    is_upload = (F.col("task_id") == UPLOAD_BOOTSTRAP_TASK) & (
        F.col("state") == "success"
    )
    is_creation = F.col("task_id") == CREATE_TASK
    run_times = (
        read_table(spark, data_dir, "task_attempts")
        .filter(is_upload | is_creation)
        .groupBy("run_id")
        .agg(
            F.min(F.when(is_upload, F.col("ended_at"))).alias("uploaded_at"),
            F.min(F.when(is_creation, F.col("started_at"))).alias("created_at"),
        )
    )
    location_cols = ["bucket", "object_key"]
    digests = scripts.select(
        "run_id", *location_cols, fingerprint("script").alias("digest")
    )
    run_scripts = materialized(
        digests.join(run_times, "run_id", "left"), "script-links"
    )
    first_uploads = run_scripts.groupBy(*location_cols).agg(
        F.min("uploaded_at").alias("first_upload_at")
    )
    stored_scripts = read_table(spark, data_dir, "stored_objects").filter(
        F.col("object_key").startswith(BOOTSTRAP_FOLDER)
    )
    object_states = first_uploads.join(
        stored_scripts.select(
            *location_cols, fingerprint("content").alias("stored_digest")
        ),
        location_cols,
        "left",
    )
    status = (
        F.when(F.col("digest").isNull(), "no_script")
        .when(
            F.col("first_upload_at") <= F.coalesce("created_at", "first_upload_at"),
            "uploaded",
        )
        .when(F.col("stored_digest") == F.col("digest"), "stored")
        .when(F.col("stored_digest").isNotNull(), "damaged")
        .otherwise("missing")
    )
    script_uri = object_uri(*location_cols).alias("script_uri")
    return skew_aware_join(run_scripts, object_states, location_cols).select(
        "run_id", script_uri, status.alias("status")
    )


def package_pin_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pinned packages `added`, `removed` or `changed` between consecutive cluster runs of a workflow."""
    valid_pins = F.filter(
        "cluster_spec.pinned",
        lambda pin: pin["name"].isNotNull() & pin["version"].isNotNull(),
    )
    runs = filter_cluster_runs(read_table(spark, data_dir, "workflow_runs")).select(
        "workflow_id",
        "started_at",
        "run_id",
        F.coalesce(valid_pins, F.array()).alias("pins"),
    )
    runs_with_previous = with_running_columns(
        runs,
        ["workflow_id"],
        ["started_at", "run_id"],
        previous_run_id=previous_value("run_id"),
        old_pins=previous_value("pins"),
    )
    changed_runs = runs_with_previous.filter(F.col("old_pins") != F.col("pins")).select(
        "*",
        F.size("old_pins").alias("old_count"),
        F.concat("old_pins", "pins").alias("both"),
    )
    exploded = changed_runs.select("*", F.posexplode("both").alias("pos", "pin"))
    is_old = F.col("pos") < F.col("old_count")
    versions = exploded.groupBy(
        "run_id", F.col("pin.name").alias("package"), "workflow_id", "previous_run_id"
    ).agg(
        F.max_by("pin.version", F.when(is_old, F.col("pos"))).alias("old_version"),
        F.max_by("pin.version", F.when(~is_old, F.col("pos"))).alias("new_version"),
    )
    old_version = F.col("old_version")
    new_version = F.col("new_version")
    change_type = (
        F.when(old_version.isNull(), "added")
        .when(new_version.isNull(), "removed")
        .otherwise("changed")
    )
    return versions.filter(~old_version.eqNullSafe(new_version)).withColumn(
        "change", change_type
    )
