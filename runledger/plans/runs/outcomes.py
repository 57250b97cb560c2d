"""Workflow success rates, failure streaks and recovery times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runledger.functions.columns import or_default
from runledger.functions.times import as_date, seconds_between
from runledger.operators.ordered import OrderedGroups, running_sum
from runledger.plans.runs.attempts import get_final_task_states
from runledger.sources.tables import read_table


def classify_runs(runs: DataFrame, attempts: DataFrame) -> DataFrame:
    """Derive each run's `outcome` from final task states: `failed` if any failed, `succeeded` if all succeeded, else `open`."""
    state = F.col("state")
    outcome = F.when(F.bool_or(state == "failed"), "failed").when(
        F.bool_and(state.eqNullSafe("success")), "succeeded"
    )
    outcomes = (
        get_final_task_states(attempts).groupBy("run_id").agg(outcome.alias("outcome"))
    )
    classified_runs = runs.select("run_id", "workflow_id", "started_at").join(
        outcomes, "run_id", "left"
    )
    return classified_runs.withColumn("outcome", or_default("outcome", "open"))


def workflow_success_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count run outcomes per workflow and day, with a rolling seven-day success rate that includes that day."""
    classified_runs = classify_runs(
        read_table(spark, data_dir, "workflow_runs"),
        read_table(spark, data_dir, "task_attempts"),
    )
    daily_counts = classified_runs.groupBy(
        "workflow_id", as_date("started_at").alias("ds")
    ).agg(
        *(
            F.count_if(F.col("outcome") == outcome).alias(f"{outcome}_runs")
            for outcome in ("succeeded", "failed", "open")
        )
    )
    # After aggregation, each window partition has at most one row per day, regardless of the number of runs.
    window_7d = (
        Window.partitionBy("workflow_id").orderBy(F.unix_date("ds")).rangeBetween(-6, 0)
    )
    succeeded = F.sum("succeeded_runs").over(window_7d)
    failed = F.sum("failed_runs").over(window_7d)
    return daily_counts.withColumn(
        "success_rate_7d", F.try_divide(succeeded, succeeded + failed)
    )


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each workflow's streaks of consecutive failed runs, with the time to recovery."""
    runs = read_table(spark, data_dir, "workflow_runs")
    finished_runs = classify_runs(
        runs, read_table(spark, data_dir, "task_attempts")
    ).filter(F.col("outcome") != "open")
    has_failed = F.col("outcome") == "failed"
    success_flag = (~has_failed).cast("int")
    runs_by_workflow = OrderedGroups(runs, ["workflow_id"], ["started_at", "run_id"])
    with_success_count = runs_by_workflow.annotate(
        finished_runs, successes=running_sum(success_flag)
    )
    # Group by the number of prior successes, which is the same for a streak and the success that ends it.
    streaks = with_success_count.groupBy(
        "workflow_id", F.col("successes") - success_flag
    ).agg(
        F.min(F.struct("started_at", "run_id")).alias("first"),
        F.count_if(has_failed).alias("run_count"),
        F.max(F.when(~has_failed, F.col("started_at"))).alias("recovered_at"),
    )
    return streaks.filter(F.col("run_count") > 0).select(
        "workflow_id",
        F.col("first.run_id").alias("first_run_id"),
        F.col("first.started_at").alias("began_at"),
        "run_count",
        "recovered_at",
        seconds_between("first.started_at", "recovered_at")
        .cast("double")
        .alias("recovery_seconds"),
    )
