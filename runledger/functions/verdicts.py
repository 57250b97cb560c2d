"""Column expressions that derive a step's status from a status poll.

The expressions read the column `client_error` and the response fields named in `VERDICT_FIELDS`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Step states as reported by the cluster service. Matching is exact.
WAITING_STATES = ("PENDING", "RUNNING", "CONTINUE", "CANCEL_PENDING")
FAILED_STATES = ("CANCELLED", "FAILED", "INTERRUPTED")
COMPLETED_STATE = "COMPLETED"

HTTP_OK = 200
VERDICT_FIELDS = ("http_status", "state", "has_state")


def may_be_terminal(response_col: str) -> Column:
    """Return false only if every `"State"` in the raw response is a waiting state and no escape could hide another."""
    non_waiting_pattern = rf'"State"(?!\s*:\s*"(?:{"|".join(WAITING_STATES)})")'
    return F.col(response_col).contains("\\") | F.col(response_col).rlike(
        non_waiting_pattern
    )


def is_answered() -> Column:
    """Check whether the status request itself succeeded. Never null."""
    return F.col("client_error").isNull() & F.col("http_status").eqNullSafe(HTTP_OK)


def reported_state() -> Column:
    """Return the step's state if the request succeeded, otherwise null."""
    return F.when(is_answered(), F.col("state"))


def end_state() -> Column:
    """Return the state if the request succeeded and the state is terminal, otherwise null."""
    return F.when(
        is_answered() & F.col("state").isin(COMPLETED_STATE, *FAILED_STATES),
        F.col("state"),
    )


def verdict(strict: bool = False) -> Column:
    """Classify a poll as `done`, `waiting` or `failed`, following the step watcher's logic.

    A watcher stops on a client error or an unrecognized state and reports `done`. With `strict`, those
    polls are classified as `unknown`; use this when reporting success rates.
    """
    fallback_verdict = "unknown" if strict else "done"
    state = F.col("state")
    return (
        F.when(F.col("client_error").isNotNull(), fallback_verdict)
        .when(
            ~(is_answered() & F.col("has_state")) | state.isin(*WAITING_STATES),
            "waiting",
        )
        .when(state.isin(*FAILED_STATES), "failed")
        .when(state == COMPLETED_STATE, "done")
        .otherwise(fallback_verdict)
    )
