"""Resolve submitted jobs to their verdicts using the step watcher's logic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.functions.columns import element, or_default
from runledger.functions.times import as_date
from runledger.functions.verdicts import VERDICT_FIELDS, is_answered, verdict
from runledger.operators.joins import skew_aware_join
from runledger.operators.keyed import RETURN_VALUE, latest_per_key
from runledger.operators.ordered import OrderedGroups, row_number
from runledger.operators.polls import (
    POLL_ORDER,
    STEP_KEY,
    classify_polls,
    earliest_poll_where,
    parse_responses,
)
from runledger.operators.sequences import flag_blocked_rows
from runledger.plans.task_names import SUBMIT_TASK
from runledger.sources.day_table import DayTable
from runledger.sources.tables import read_table
from runledger.workspace import materialized, new_folder, overwrite_table

RESULT_ORDER = ("written_at", "result_id")


def submissions(results: DataFrame, step_index: int | Column = -1) -> DataFrame:
    """Select submit tasks' return values, with the `step_id` at signed `step_index` (default: the job's own step)."""
    return_values = results.filter(
        F.col("task_id").startswith(SUBMIT_TASK) & (F.col("result_key") == RETURN_VALUE)
    )
    return return_values.select(
        "run_id",
        "task_id",
        *RESULT_ORDER,
        element("result_values", step_index).alias("step_id"),
    )


def get_latest_submissions(results: DataFrame, step_index: int = -1) -> DataFrame:
    """Return the latest submission for each task, since a retry supersedes earlier results."""
    return latest_per_key(
        submissions(results, step_index), ["run_id", "task_id"], RESULT_ORDER
    )


def _get_deciding_polls(classified_polls: DataFrame) -> DataFrame:
    """Return each step's first terminal poll as `deciding`, omitting steps that have none."""
    is_terminal = F.col("verdict") != "waiting"
    return (
        classified_polls.filter(is_terminal)
        .groupBy(*STEP_KEY)
        .agg(earliest_poll_where(is_terminal, "verdict").alias("deciding"))
    )


def get_submission_verdicts(
    results: DataFrame, classified_polls: DataFrame, step_index: int = -1
) -> DataFrame:
    """Return each task's latest submission with the `verdict`, time and poll count as of its first terminal poll."""
    step_groups = OrderedGroups(classified_polls, STEP_KEY, POLL_ORDER)
    distinct_polls = step_groups.clustered(
        classified_polls.select(*STEP_KEY, *POLL_ORDER, "verdict")
    ).distinct()
    is_terminal = F.col("verdict") != "waiting"
    polls_through_terminal = flag_blocked_rows(
        distinct_polls, step_groups, is_terminal
    ).filter(~F.col("blocked"))
    step_verdicts = polls_through_terminal.groupBy(*STEP_KEY).agg(
        earliest_poll_where(is_terminal, "verdict").alias("deciding"),
        F.count("*").alias("polls"),
    )
    return skew_aware_join(
        get_latest_submissions(results, step_index), step_verdicts, STEP_KEY
    ).select(
        "run_id",
        "task_id",
        "step_id",
        or_default("deciding.verdict", "waiting").alias("verdict"),
        F.col("deciding.ts").alias("decided_at"),
        or_default("polls", 0).alias("poll_count"),
    )


def classify_responses(polls: DataFrame) -> DataFrame:
    """Return each poll's `verdict` and an `is_unreadable` flag (no client error, but a required field is missing).

    The raw `response` is retained only for unreadable polls.
    """
    has_missing_field = F.col("http_status").isNull() | (
        is_answered() & ~F.col("has_state")
    )
    is_unreadable = F.col("client_error").isNull() & has_missing_field
    return parse_responses(polls, *VERDICT_FIELDS).select(
        *STEP_KEY,
        *POLL_ORDER,
        verdict().alias("verdict"),
        is_unreadable.alias("is_unreadable"),
        F.when(is_unreadable, F.col("response")).alias("response"),
    )


def step_watch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    step_index: int = -1,
) -> DataFrame:
    """Return the verdict, decision time and poll count for each submission.

    The signed `step_index` selects which of a submission's steps to watch.
    Writes the results to the `verdicts` table and the raw text of unreadable responses to the `unreadable` table.
    """
    output_dir = output_dir or new_folder(spark, "step-watch")
    results = read_table(spark, data_dir, "task_results")
    polls = materialized(
        classify_responses(read_table(spark, data_dir, "step_polls")), "polls"
    )
    unreadable_polls = (
        polls.filter("is_unreadable")
        .select(*STEP_KEY, *POLL_ORDER, "response")
        .distinct()
    )
    overwrite_table(unreadable_polls, f"{output_dir}/unreadable")
    return overwrite_table(
        get_submission_verdicts(results, polls, step_index), f"{output_dir}/verdicts"
    )


def run_outcome_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each run's outcome, its first failed or waiting submission, and the number of submissions blocked.

    Writes to the `run_outcomes` table. A rerun overwrites the date partitions it covers.
    """
    results = read_table(spark, data_dir, "task_results")
    run_groups = OrderedGroups(submissions(results), ["run_id"], RESULT_ORDER)
    ranked_submissions = run_groups.annotate(
        get_latest_submissions(results), turn=row_number()
    )
    with_verdicts = skew_aware_join(
        ranked_submissions,
        _get_deciding_polls(classify_polls(read_table(spark, data_dir, "step_polls"))),
        STEP_KEY,
    )
    step_verdict = or_default("deciding.verdict", "waiting")
    outcomes = with_verdicts.groupBy("run_id").agg(
        F.count("*").alias("submission_count"),
        F.min(
            F.when(
                step_verdict != "done",
                F.struct("turn", "task_id", step_verdict.alias("verdict")),
            )
        ).alias("cause"),
    )
    report = (
        read_table(spark, data_dir, "workflow_runs")
        .join(outcomes, "run_id")
        .select(
            "run_id",
            "workflow_id",
            as_date("logical_ts").alias("ds"),
            "submission_count",
            or_default("cause.verdict", "done").alias("outcome"),
            F.col("cause.task_id").alias("cause_task"),
            or_default(F.col("submission_count") - F.col("cause.turn"), 0).alias(
                "blocked_count"
            ),
        )
    )
    table = DayTable(
        spark,
        f"{output_dir or new_folder(spark, 'run-outcomes')}/run_outcomes",
        report.schema,
    )
    table.write(report)
    return table.read()
