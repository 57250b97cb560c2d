"""Task and run concurrency compared with the scheduler's limits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.functions.times import DAY, HOUR, seconds_between
from runledger.operators.intervals import (
    count_active_intervals,
    split_at_slots,
    split_weighted,
)
from runledger.sources.tables import read_table
from runledger.workspace import checkpointed

# Scheduler concurrency limits: active runs and tasks per workflow, and active tasks overall.
MAX_ACTIVE_RUNS_PER_WORKFLOW = 16
MAX_ACTIVE_TASKS_PER_WORKFLOW = 16
MAX_ACTIVE_TASKS = 32


def _seconds_over(limit: int) -> Column:
    excess_seconds = F.when(
        F.col("active") > limit, seconds_between("since", "until")
    ).otherwise(0)
    return F.sum(excess_seconds).cast("double").alias("seconds_over_limit")


def _workflow_peaks(intervals: DataFrame, peak_col: str, limit: int) -> DataFrame:
    concurrency = count_active_intervals(
        intervals, ["workflow_id"], "started_at", "ended_at"
    )
    return concurrency.groupBy("workflow_id").agg(
        F.max("active").alias(peak_col),
        F.min(F.struct(-F.col("active"), "since"))["since"].alias("peak_at"),
        _seconds_over(limit),
    )


def workflow_concurrency_peaks(
    spark: SparkSession, data_dir: str, limit: int = MAX_ACTIVE_TASKS_PER_WORKFLOW
) -> DataFrame:
    """Return each workflow's peak task concurrency, when it was first reached, and the time spent above `limit`."""
    return _workflow_peaks(
        read_table(spark, data_dir, "task_attempts"), "peak_tasks", limit
    )


def active_run_peaks(
    spark: SparkSession, data_dir: str, limit: int = MAX_ACTIVE_RUNS_PER_WORKFLOW
) -> DataFrame:
    """Return each workflow's peak run concurrency (e.g. during catch-up) and the time spent above `limit`.

    A run is active from its start until the latest start or end time of its attempts.
    """
    attempts = read_table(spark, data_dir, "task_attempts")
    end_times = attempts.groupBy("run_id").agg(
        F.max(F.greatest("started_at", "ended_at")).alias("ended_at")
    )
    runs = read_table(spark, data_dir, "workflow_runs").join(end_times, "run_id")
    return _workflow_peaks(
        checkpointed(runs.select("workflow_id", "started_at", "ended_at")),
        "peak_runs",
        limit,
    )


def overall_concurrency_by_hour(
    spark: SparkSession, data_dir: str, limit: int = MAX_ACTIVE_TASKS
) -> DataFrame:
    """Return peak and mean task concurrency, and the time spent above `limit`, for each hour with active tasks.

    Attempts are split at midnight, so the sweep line processes each day independently.
    """
    attempts = read_table(spark, data_dir, "task_attempts").select(
        "started_at", "ended_at", F.lit(1).alias("tasks")
    )
    daily_intervals = split_weighted(
        attempts, "started_at", "ended_at", DAY, "day", ["tasks"]
    )
    concurrency = count_active_intervals(
        daily_intervals, ["day"], "started_at", "ended_at", "tasks"
    )
    task_seconds = F.sum(
        F.col("active").cast("decimal(12,0)") * seconds_between("since", "until")
    )
    return (
        split_at_slots(concurrency, "since", "until", HOUR, "hour_start")
        .groupBy("hour_start")
        .agg(
            F.max("active").alias("peak_tasks"),
            (task_seconds.cast("double") / 3600).alias("mean_tasks"),
            _seconds_over(limit),
        )
    )
