"""Poll time series analysis: step state transitions, polling gaps and status service outages."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.functions.columns import or_default
from runledger.functions.times import seconds_between, slot_start
from runledger.functions.verdicts import is_answered, reported_state
from runledger.operators.joins import skew_aware_join
from runledger.operators.ordered import (
    OrderedGroups,
    first_non_null,
    next_value,
    previous_value,
    row_number,
    running_sum,
    with_running_columns,
)
from runledger.operators.polls import (
    POLL_ORDER,
    STEP_KEY,
    classify_polls,
    parse_responses,
)
from runledger.sources.tables import read_table
from runledger.workspace import checkpointed

POLL_INTERVAL_SECONDS = 90


def step_state_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse each step's consecutive polls with the same state into spans and compute their durations."""
    polls = read_table(spark, data_dir, "step_polls")
    step_groups = OrderedGroups(polls, STEP_KEY, POLL_ORDER)
    states = parse_responses(polls, "http_status", "state").select(
        *STEP_KEY, *POLL_ORDER, reported_state().alias("state")
    )
    annotated_polls = step_groups.annotate(
        step_groups.clustered(states.filter(F.col("state").isNotNull())).distinct(),
        polls_so_far=row_number(),
        first_at=first_non_null("ts"),
        next_at=next_value("ts"),
        next_state=next_value("state"),
    )
    # Represent each span by its last poll. A span starts where the previous one ends.
    spans = step_groups.annotate(
        annotated_polls.filter(~F.col("next_state").eqNullSafe(F.col("state"))),
        span_no=row_number(),
        polls_before=previous_value("polls_so_far"),
        changed_at=previous_value("next_at"),
    )
    started_at = F.coalesce("changed_at", "first_at")
    return spans.select(
        *STEP_KEY,
        F.col("span_no").cast("int"),
        "state",
        started_at.alias("started_at"),
        (F.col("polls_so_far") - or_default("polls_before", 0)).alias("poll_count"),
        "next_state",
        seconds_between(started_at, "next_at").cast("double").alias("seconds_in_state"),
    )


def poll_gap_audit(
    spark: SparkSession, data_dir: str, interval_seconds: int = POLL_INTERVAL_SECONDS
) -> DataFrame:
    """Summarize polling gaps per workflow, up to and including each step's first end-state poll.

    A gap is long if it exceeds two intervals, and counts as `gap // interval_seconds - 1` missed polls.
    """
    polls = read_table(spark, data_dir, "step_polls")
    group_keys = ("workflow_id", *STEP_KEY)
    step_groups = OrderedGroups(polls, group_keys, POLL_ORDER)
    flagged_polls = classify_polls(polls).select(
        *group_keys,
        *POLL_ORDER,
        F.col("end_state").isNotNull().cast("int").alias("ends"),
    )
    distinct_polls = step_groups.clustered(flagged_polls).distinct()
    annotated_polls = step_groups.annotate(
        distinct_polls, ends_so_far=running_sum("ends"), before=previous_value("ts")
    )
    poll_gaps = annotated_polls.filter(
        F.col("ends_so_far") == F.col("ends")
    ).withColumn("gap", seconds_between("before", "ts"))
    is_long_gap = F.col("gap") > 2 * interval_seconds
    missed_polls = F.when(
        is_long_gap, F.call_function("div", F.col("gap"), F.lit(interval_seconds)) - 1
    ).otherwise(0)
    return poll_gaps.groupBy("workflow_id").agg(
        F.count_if(F.col("before").isNull()).alias("step_count"),
        F.count("*").alias("poll_count"),
        F.count_if(is_long_gap).alias("long_gaps"),
        F.sum(missed_polls).alias("missed_polls"),
        F.max("gap").cast("double").alias("max_gap_seconds"),
    )


def api_outage_windows(
    spark: SparkSession,
    data_dir: str,
    slot_minutes: int = 5,
    min_failure_percent: int = 20,
) -> DataFrame:
    """Find consecutive time slots where at least `min_failure_percent` of polls failed, and count affected runs."""
    slot_duration = timedelta(minutes=slot_minutes)
    polls = parse_responses(read_table(spark, data_dir, "step_polls"), "http_status")
    poll_counts = checkpointed(
        polls.groupBy(
            slot_start("ts", slot_duration).alias("slot"),
            F.when(~is_answered(), F.col("run_id")).alias("hit_run"),
        )
        .agg(F.count_distinct("poll_id").alias("polls"))
        .withColumn(
            "bad_polls",
            F.when(F.col("hit_run").isNotNull(), F.col("polls")).otherwise(0),
        )
    )
    is_down = F.sum("bad_polls") * 100 >= F.sum("polls") * min_failure_percent
    outage_slots = (
        poll_counts.groupBy("slot").agg(is_down.alias("is_down")).filter("is_down")
    )
    # Gaps and islands: slot minus rank is constant for consecutive slots. Only slots are ranked (288/day by default).
    islands = with_running_columns(
        outage_slots, [], ["slot"], rank=row_number()
    ).select(
        "slot", (F.col("slot") - F.col("rank") * F.lit(slot_duration)).alias("series")
    )
    outage_windows = (
        skew_aware_join(poll_counts, islands, ["slot"], "inner")
        .groupBy("series")
        .agg(
            F.min("slot").alias("window_start"),
            (F.max("slot") + F.lit(slot_duration)).alias("window_end"),
            F.sum("polls").alias("poll_count"),
            F.sum("bad_polls").alias("bad_count"),
            F.count_distinct("hit_run").alias("run_count"),
        )
    )
    return outage_windows.drop("series")
