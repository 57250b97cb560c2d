"""Reports on task attempt ordering, retries and related run activity."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.functions.columns import or_default
from runledger.operators import keyed, sequences
from runledger.sources.tables import read_table

TASK_KEY = ("run_id", "task_id")
ATTEMPT_ORDER = ("started_at", "attempt_id")
DEFAULT_RETRIES = 1

_ACTIVITY_COLUMNS = ("source_id", "run_id", "ts", "label")
# Sources of the activity table in union order, mapped to their ID, timestamp and label columns.
_ACTIVITY_SOURCES = {
    "task_attempts": ("attempt_id", "started_at", "task_id"),
    "task_results": ("result_id", "written_at", "task_id"),
    "upload_requests": ("upload_id", "ts", "bucket"),
    "step_polls": ("poll_id", "ts", "step_id"),
}


def get_final_task_states(attempts: DataFrame) -> DataFrame:
    """Return the `state` of the latest attempt for each run and task."""
    return attempts.groupBy(*TASK_KEY).agg(
        F.max_by("state", F.struct(*ATTEMPT_ORDER)).alias("state")
    )


def keyed_lookup(
    spark: SparkSession,
    data_dir: str,
    task_id: str = "create_cluster",
    result_key: str = keyed.RETURN_VALUE,
) -> DataFrame:
    """Join each attempt to the result that `task_id` wrote in the same run (the cluster ID by default)."""
    attempts = read_table(spark, data_dir, "task_attempts").select(
        "attempt_id", *TASK_KEY
    )
    return keyed.keyed_lookup(
        attempts, read_table(spark, data_dir, "task_results"), task_id, result_key
    )


def sequence_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges between consecutive attempts in each run, ordered by start time."""
    attempts = read_table(spark, data_dir, "task_attempts")
    edges = sequences.sequence_edges(
        attempts, ["run_id"], ATTEMPT_ORDER, F.struct("attempt_id", "task_id")
    )
    return edges.select(
        "run_id",
        F.col("pos").cast("int"),
        F.col("src.attempt_id").alias("src_attempt_id"),
        F.col("src.task_id").alias("src_task"),
        F.col("dst.attempt_id").alias("dst_attempt_id"),
        F.col("dst.task_id").alias("dst_task"),
    )


def retry_audit(
    spark: SparkSession, data_dir: str, delay_minutes: int = 5
) -> DataFrame:
    """Number the attempts and flag those that exceeded the retry limit or started before the retry delay elapsed."""
    attempts = read_table(spark, data_dir, "task_attempts")
    max_retries = or_default("retries", DEFAULT_RETRIES)
    retry_delay = timedelta(minutes=delay_minutes)
    audited = sequences.audit_retries(
        attempts, TASK_KEY, ATTEMPT_ORDER, max_retries, retry_delay
    )
    return audited.select(
        "attempt_id",
        *TASK_KEY,
        F.col("try_number").cast("int"),
        "gap_seconds",
        "over_limit",
        "too_soon",
    )


def nth_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first, latest and second-latest attempt for each workflow and task."""
    attempts = read_table(spark, data_dir, "task_attempts")
    selected = sequences.nth_per_group(
        attempts, ["workflow_id", "task_id"], ATTEMPT_ORDER, (0, -1, -2)
    )
    return selected.select(
        "workflow_id",
        "task_id",
        "pick_index",
        "attempt_id",
        "run_id",
        "started_at",
        "state",
    )


def ordered_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union attempts, results, uploads and polls into one activity table; `segment` indexes them in that order."""
    source_dfs = (
        read_table(spark, data_dir, table)
        .select(id_col, "run_id", ts_col, label_col)
        .toDF(*_ACTIVITY_COLUMNS)
        for table, (id_col, ts_col, label_col) in _ACTIVITY_SOURCES.items()
    )
    return sequences.ordered_union(*source_dfs)
