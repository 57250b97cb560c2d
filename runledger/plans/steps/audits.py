"""Reconcile the scheduler's step records with the polled step states."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.functions.columns import or_default
from runledger.functions.verdicts import COMPLETED_STATE
from runledger.operators.joins import as_of_join, skew_aware_join
from runledger.operators.ordered import running_sum, with_running_columns
from runledger.operators.polls import (
    POLL_ORDER,
    STEP_KEY,
    classify_polls,
    earliest_poll_where,
)
from runledger.plans.clusters.specs import (
    CANCEL_ACTION,
    DEFAULT_FAILURE_ACTION,
    FAILURE_ACTIONS,
    TERMINATE_ACTIONS,
    run_jobs,
)
from runledger.plans.steps.submissions import RESULT_ORDER, submissions
from runledger.plans.task_names import SUBMIT_TASK, WATCH_TASK
from runledger.sources.tables import read_table
from runledger.workspace import materialized

# Expected scheduler state of a watcher task for each poll verdict.
STATE_BY_VERDICT = {"done": "success", "failed": "failed", "waiting": "running"}
# Terminal states of steps that were executed rather than cancelled.
EXECUTED_STATES = (COMPLETED_STATE, "FAILED")

_CLUSTER_KEY = ("run_id", "cluster_id")


def watched_step_audit(
    spark: SparkSession,
    data_dir: str,
    step_index: int = -1,
    hand_wired_step_index: int = 0,
) -> DataFrame:
    """Check whether each watcher attempt's recorded state `agrees` with the polls of its assigned step.

    `step_index` selects the step from the submit task's latest result as of the watcher's start (negative values
    count from the end). Watchers in manually defined workflows have no job number and use `hand_wired_step_index`.
    """
    watchers = read_table(spark, data_dir, "task_attempts").filter(
        F.col("task_id").startswith(WATCH_TASK)
    )
    submitter = F.concat(
        F.lit(SUBMIT_TASK), F.substr("task_id", F.lit(len(WATCH_TASK) + 1))
    ).alias("submitter")
    attempt_cols = ["attempt_id", "run_id", "task_id", "state"]
    watchers = watchers.select(*attempt_cols, "started_at", "ended_at", submitter)

    index = F.when(F.col("task_id") == SUBMIT_TASK, hand_wired_step_index).otherwise(
        step_index
    )
    submitted_steps = submissions(
        read_table(spark, data_dir, "task_results"), index
    ).withColumnRenamed("task_id", "submitter")
    with_step = as_of_join(
        watchers, submitted_steps, ["run_id", "submitter"], "started_at", RESULT_ORDER
    )

    terminal_polls = classify_polls(read_table(spark, data_dir, "step_polls")).filter(
        F.col("verdict") != "waiting"
    )
    with_poll = as_of_join(
        with_step,
        terminal_polls.select(*STEP_KEY, *POLL_ORDER, "verdict"),
        STEP_KEY,
        "started_at",
        POLL_ORDER,
        True,
    )
    is_within_attempt = F.col("ended_at").isNull() | (F.col("ts") <= F.col("ended_at"))
    verdict = or_default(F.when(is_within_attempt, F.col("verdict")), "waiting")
    expected_state = F.create_map(
        *(F.lit(item) for pair in STATE_BY_VERDICT.items() for item in pair)
    )[verdict]
    return with_poll.select(
        *attempt_cols,
        "step_id",
        verdict.alias("verdict"),
        F.when(is_within_attempt, F.col("ts")).alias("decided_at"),
        F.col("state").eqNullSafe(expected_state).alias("agrees"),
    )


def failure_action_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unsuccessful job with the later jobs that ran on its cluster in violation of its failure `action`.

    Terminate actions forbid all later jobs; the cancel action forbids those already submitted. `forbidden_steps` is null
    for an unknown action. Executed jobs get sequence numbers, so each failure joins only to its range, not to every job.
    """
    ended_jobs = materialized(_read_ended_jobs(spark, data_dir), "ended-jobs")
    was_executed = F.col("end_state").isin(*EXECUTED_STATES)
    numbered_jobs = with_running_columns(
        ended_jobs,
        _CLUSTER_KEY,
        RESULT_ORDER,
        turn=running_sum(was_executed.cast("int")),
    )
    executed_jobs = numbered_jobs.filter(was_executed)
    failures = skew_aware_join(
        numbered_jobs.filter(F.col("end_state") != COMPLETED_STATE).drop(*RESULT_ORDER),
        executed_jobs.groupBy(*_CLUSTER_KEY).agg(F.count("*").alias("turns")),
        _CLUSTER_KEY,
    )
    queued_jobs = executed_jobs.select(
        *_CLUSTER_KEY, *RESULT_ORDER, F.col("turn").alias("last_queued")
    )
    action = F.col("action")
    range_end = F.when(action.isin(*TERMINATE_ACTIONS), F.col("turns")).when(
        action == CANCEL_ACTION, F.col("last_queued")
    )
    exploded_ranges = as_of_join(
        failures, queued_jobs, _CLUSTER_KEY, "ts", RESULT_ORDER
    ).withColumns(
        {
            "ran_after": or_default("turns", 0) - F.col("turn"),
            "turn": F.explode_outer(
                F.when(
                    range_end > F.col("turn"), F.sequence(F.col("turn") + 1, range_end)
                )
            ),
        }
    )
    join_keys = [*_CLUSTER_KEY, "turn"]
    with_violations = skew_aware_join(
        exploded_ranges,
        executed_jobs.select(*join_keys, F.struct("turn", "step_id").alias("job")),
        join_keys,
    )
    forbidden_steps = F.when(
        action.isin(*FAILURE_ACTIONS), F.sort_array(F.collect_list("job"))["step_id"]
    )
    by_failure = with_violations.groupBy(
        *STEP_KEY, "job_pos", F.col("ts").alias("failed_at"), "action", "ran_after"
    )
    return by_failure.agg(forbidden_steps.alias("forbidden_steps"))


def _read_ended_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each step's first submission that matches a job in its run, with the `action` and first end-state poll."""
    job_number = F.regexp_extract(
        "task_id", rf"\A{SUBMIT_TASK}_(0|[1-9][0-9]*)\z", 1
    ).try_cast("int")
    job_pos = F.when(F.col("task_id") == SUBMIT_TASK, 0).otherwise(job_number)
    submitted_steps = submissions(
        read_table(spark, data_dir, "task_results")
    ).withColumn("job_pos", job_pos)
    action = or_default("action_on_failure", DEFAULT_FAILURE_ACTION).alias("action")
    jobs = run_jobs(read_table(spark, data_dir, "workflow_runs")).select(
        "run_id", "job_pos", action
    )
    matched_submissions = skew_aware_join(
        submitted_steps, jobs, ["run_id", "job_pos"], "inner"
    )
    first_submissions = matched_submissions.groupBy(*STEP_KEY).agg(
        F.min(F.struct(*RESULT_ORDER, "job_pos", "action")).alias("first")
    )

    has_end_state = F.col("end_state").isNotNull()
    end_polls = classify_polls(read_table(spark, data_dir, "step_polls")).filter(
        has_end_state
    )
    first_end_polls = end_polls.groupBy(*STEP_KEY).agg(
        earliest_poll_where(has_end_state, "end_state", "cluster_id").alias("end")
    )
    return first_submissions.join(first_end_polls, list(STEP_KEY)).select(
        *STEP_KEY, "first.*", "end.*"
    )
