"""Object store inventory reports. Hashes and sizes are computed map-side, so contents are never shuffled."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.functions.object_keys import (
    content_address,
    fingerprint,
    extract_folder,
    folders_above,
)
from runledger.operators.contents import dedup_contents
from runledger.operators.joins import skew_aware_join
from runledger.plans.clusters.specs import (
    BOOTSTRAP_FOLDER,
    BOOTSTRAP_SUFFIX,
    JOB_FOLDER,
    run_jobs,
)
from runledger.plans.objects.pairs import OBJECT_KEY_COLUMNS
from runledger.sources.tables import read_table


def content_key(
    spark: SparkSession, data_dir: str, prefix: str = "by_content/", suffix: str = ""
) -> DataFrame:
    """Compute the content-addressed key for each local file. Identical files get the same key."""
    files = read_table(spark, data_dir, "local_files")
    return files.select(
        "path", content_address("content", prefix, suffix).alias("content_key")
    )


def content_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate stored objects by content, returning the object to keep and the bytes wasted by its duplicates."""
    contents = dedup_contents(
        read_table(spark, data_dir, "stored_objects"), "content", OBJECT_KEY_COLUMNS
    )
    return contents.withColumn(
        "wasted_bytes", F.col("size_bytes") * (F.col("copy_count") - 1)
    )


def content_address_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each bootstrap script as `ok`, `damaged` (content hash does not match its key) or `misnamed`."""
    key = F.col("object_key")
    scripts = read_table(spark, data_dir, "stored_objects").filter(
        key.startswith(BOOTSTRAP_FOLDER)
    )
    is_content_key = key.rlike(
        rf"\A{re.escape(BOOTSTRAP_FOLDER)}[0-9a-f]{{40}}{re.escape(BOOTSTRAP_SUFFIX)}\z"
    )
    status = (
        F.when(key == F.col("expected_key"), "ok")
        .when(is_content_key, "damaged")
        .otherwise("misnamed")
    )
    expected_key = content_address("content", BOOTSTRAP_FOLDER, BOOTSTRAP_SUFFIX)
    return scripts.select(
        *OBJECT_KEY_COLUMNS, expected_key.alias("expected_key")
    ).withColumn("status", status)


def prefix_storage_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count objects and bytes per bucket and prefix, pre-aggregating by folder before rolling up to parents."""
    objects = read_table(spark, data_dir, "stored_objects")
    folders = objects.groupBy(
        "bucket", extract_folder("object_key").alias("folder")
    ).agg(
        F.count("*").alias("objects"),
        F.sum(F.octet_length("content")).alias("bytes"),
        F.max("modified_at").alias("modified_at"),
    )
    return (
        folders.select(
            "*", F.posexplode(folders_above("folder")).alias("depth", "prefix")
        )
        .groupBy("bucket", "prefix", "depth")
        .agg(
            F.sum("objects").alias("object_count"),
            F.sum("bytes").alias("total_bytes"),
            F.max("modified_at").alias("last_modified_at"),
        )
    )


def store_sync_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dry-run plan for syncing the scripts of each workflow's latest run to the object store.

    `action` is `create`, `update`, `keep`, `no_source` (the file is missing) or `unused` (no job references it).
    """
    runs = read_table(spark, data_dir, "workflow_runs")
    latest_runs = runs.groupBy("workflow_id").agg(
        F.max_by("run_id", F.struct("started_at", "run_id")).alias("run_id")
    )
    jobs = run_jobs(
        runs.join(latest_runs.select("run_id"), "run_id", "left_semi")
    ).dropna(subset=["local_file", "job_key"])
    required_objects = jobs.groupBy(*OBJECT_KEY_COLUMNS).agg(
        F.max_by("local_file", F.struct("started_at", "run_id", "job_pos")).alias(
            "source_path"
        )
    )
    sources = read_table(spark, data_dir, "local_files").select(
        F.col("path").alias("source_path"), fingerprint("content").alias("source_bytes")
    )
    key = F.col("object_key")
    stored = read_table(spark, data_dir, "stored_objects").filter(
        key.startswith(JOB_FOLDER) | key.startswith("/")
    )
    action = (
        F.when(F.col("source_path").isNull(), "unused")
        .when(F.col("source_bytes").isNull(), "no_source")
        .when(F.col("stored_bytes").isNull(), "create")
        .when(F.col("stored_bytes") == F.col("source_bytes"), "keep")
        .otherwise("update")
    )
    return (
        skew_aware_join(required_objects, sources, ["source_path"])
        .join(
            stored.select(
                *OBJECT_KEY_COLUMNS, fingerprint("content").alias("stored_bytes")
            ),
            list(OBJECT_KEY_COLUMNS),
            "full",
        )
        .filter(F.col("source_path").isNotNull() | key.startswith(JOB_FOLDER))
        .select(*OBJECT_KEY_COLUMNS, "source_path", action.alias("action"))
    )
