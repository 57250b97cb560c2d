"""Derive verdicts from raw status polls. Parsing and classification support batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runledger.functions.columns import ColumnOrName, or_default
from runledger.functions.verdicts import (
    VERDICT_FIELDS,
    end_state,
    may_be_terminal,
    verdict,
)
from runledger.operators.json_fields import JsonField, flatten_json

STEP_KEY = ("run_id", "step_id")
POLL_ORDER = ("ts", "poll_id")

# The declared schema of a status response.
RESPONSE_FIELDS = {
    "http_status": JsonField("ResponseMetadata.HTTPStatusCode", "int"),
    "request_id": JsonField("ResponseMetadata.RequestId", "string"),
    "state": JsonField("Step.Status.State", "string"),
    "has_state": JsonField("Step.Status.State", "present"),
    "failure_reason": JsonField("Step.Status.FailureDetails.Reason", "string"),
}


def parse_responses(polls: DataFrame, *fields: str) -> DataFrame:
    """Extract `fields` (default: all) from each poll's `response` into columns."""
    return flatten_json(
        polls,
        "response",
        {name: RESPONSE_FIELDS[name] for name in fields or RESPONSE_FIELDS},
    )


def classify_polls(polls: DataFrame) -> DataFrame:
    """Add the watcher's `verdict`, the `strict_verdict`, and the `end_state` if the poll reports a terminal state.

    Most responses clearly show that the step is still in progress. Parsing is skipped for these, since their
    verdict would be `waiting` even if they were malformed.
    """
    response_to_parse = F.when(may_be_terminal("response"), F.col("response"))
    parsed = flatten_json(
        polls,
        response_to_parse,
        {name: RESPONSE_FIELDS[name] for name in VERDICT_FIELDS},
    )
    return parsed.select(
        *polls.columns,
        verdict().alias("verdict"),
        verdict(strict=True).alias("strict_verdict"),
        end_state().alias("end_state"),
    )


def earliest_poll_where(condition: Column, *values: ColumnOrName) -> Column:
    """Aggregate to the `ts`, `poll_id` and `values` of the earliest poll matching `condition`, or null if none."""
    return F.min(F.when(condition, F.struct(*POLL_ORDER, *values)))


def first_terminal(
    classified_polls: DataFrame, by: Sequence[str] = STEP_KEY
) -> DataFrame:
    """Return each step's `verdict`, with the `poll_id` and `decided_at` of its first non-waiting poll.

    Later polls are ignored, since the watcher would have stopped. `first_polled_at` and `first_poll_id` identify
    the step's first poll of any kind. Polls are partially aggregated before the shuffle, however many a step has.
    """
    steps = classified_polls.groupBy(*by).agg(
        earliest_poll_where(F.col("verdict") != "waiting", "verdict").alias("deciding"),
        earliest_poll_where(F.lit(True)).alias("first"),
    )
    return steps.select(
        *by,
        or_default("deciding.verdict", "waiting").alias("verdict"),
        F.col("deciding.poll_id").alias("poll_id"),
        F.col("deciding.ts").alias("decided_at"),
        F.col("first.ts").alias("first_polled_at"),
        F.col("first.poll_id").alias("first_poll_id"),
    )
