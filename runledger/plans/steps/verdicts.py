"""Poll, step and run verdicts derived from poll data only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.operators import polls
from runledger.operators.ordered import OrderedGroups
from runledger.operators.polls import (
    STEP_KEY,
    classify_polls,
    earliest_poll_where,
    parse_responses,
)
from runledger.operators.sequences import flag_blocked_rows
from runledger.sources.tables import read_table
from runledger.workspace import checkpointed


def response_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten poll responses into typed columns, flagging those missing a status code or state as `malformed`."""
    fields = ("http_status", "request_id", "state", "failure_reason")
    parsed_polls = parse_responses(
        read_table(spark, data_dir, "step_polls"), *fields
    ).select("poll_id", *fields)
    return parsed_polls.distinct().withColumn(
        "malformed", F.col("http_status").isNull() | F.col("state").isNull()
    )


def status_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each poll's watcher verdict and a strict verdict that never treats an ambiguous response as success."""
    classified_polls = classify_polls(read_table(spark, data_dir, "step_polls"))
    return classified_polls.select(
        "poll_id", *STEP_KEY, "verdict", "strict_verdict"
    ).distinct()


def first_terminal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each polled step's verdict from its first terminal (non-waiting) poll."""
    return polls.first_terminal(
        classify_polls(read_table(spark, data_dir, "step_polls"))
    ).drop("first_poll_id")


def run_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each step's outcome: its verdict, or `blocked` after the run's root cause (its first step not `done`)."""
    steps = checkpointed(
        polls.first_terminal(classify_polls(read_table(spark, data_dir, "step_polls")))
    )
    run_groups = OrderedGroups(steps, ["run_id"], ["first_polled_at", "first_poll_id"])
    outcome = F.when(F.col("blocked"), "blocked").otherwise(F.col("verdict"))
    return flag_blocked_rows(steps, run_groups, F.col("verdict") != "done").select(
        *STEP_KEY,
        F.col("seq").cast("int").alias("step_seq"),
        "verdict",
        outcome.alias("outcome"),
    )


def false_success_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find steps marked done only because of a client error or unknown state, and report their actual end state."""
    is_terminal = F.col("verdict") != "waiting"
    false_success_reason = F.when(
        F.col("client_error").isNotNull(), "client_error"
    ).when(F.col("strict_verdict") == "unknown", "unknown_state")
    terminal_polls = classify_polls(read_table(spark, data_dir, "step_polls")).filter(
        is_terminal
    )
    steps = terminal_polls.groupBy(*STEP_KEY).agg(
        earliest_poll_where(is_terminal, false_success_reason.alias("reason")).alias(
            "deciding"
        ),
        earliest_poll_where(F.col("end_state").isNotNull(), "end_state").alias("end"),
    )
    return steps.filter(F.col("deciding.reason").isNotNull()).select(
        *STEP_KEY,
        "deciding.reason",
        F.col("deciding.ts").alias("decided_at"),
        F.col("end.end_state").alias("real_state"),
        F.col("end.ts").alias("real_state_at"),
    )
