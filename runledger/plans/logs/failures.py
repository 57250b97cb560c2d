"""Failure causes extracted from the logs of failed task attempts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.functions.columns import or_default
from runledger.functions.log_lines import extract_last_error_line, build_log_path
from runledger.operators.joins import skew_aware_join
from runledger.operators.ordered import row_number, with_running_columns
from runledger.plans.runs.attempts import ATTEMPT_ORDER, TASK_KEY
from runledger.sources.tables import read_table


def failure_cause_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each failed attempt with the last error in its log. Logs are reduced to that line before the join."""
    attempts = read_table(spark, data_dir, "task_attempts").select(
        *TASK_KEY, *ATTEMPT_ORDER, "state"
    )
    failed = with_running_columns(
        attempts, TASK_KEY, ATTEMPT_ORDER, try_number=row_number()
    ).filter(F.col("state") == "failed")
    runs = read_table(spark, data_dir, "workflow_runs").select(
        "run_id", "workflow_id", "logical_ts"
    )
    workflows = read_table(spark, data_dir, "workflows").select("workflow_id", "name")
    failed_with_paths = skew_aware_join(
        skew_aware_join(failed, runs, ["run_id"]), workflows, ["workflow_id"]
    ).withColumn("path", build_log_path("name", "task_id", "logical_ts", "try_number"))
    errors = read_table(spark, data_dir, "task_logs").select(
        "path",
        F.lit(True).alias("log_found"),
        extract_last_error_line("content").alias("error"),
    )
    return skew_aware_join(failed_with_paths, errors, ["path"]).select(
        "attempt_id",
        *TASK_KEY,
        or_default("log_found", False).alias("log_found"),
        F.substring_index("error", ": ", 1).alias("error_type"),
        F.substr("error", F.instr("error", ": ") + 2).alias("error_message"),
    )
