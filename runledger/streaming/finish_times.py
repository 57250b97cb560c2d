"""Step finish times, computed by joining the submission and poll streams."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.functions.times import DAY, expand_days, on_days, seconds_between
from runledger.operators.joins import as_of_join, filter_by_keys
from runledger.operators.polls import POLL_ORDER, STEP_KEY, classify_polls
from runledger.plans.steps.submissions import submissions
from runledger.sources.batch_table import BatchTable, BatchBounds
from runledger.sources.keyed_table import KeyedTable, partition_by_id_range
from runledger.streaming.runner import cached, for_each_batch

_FINISHES_SCHEMA = "result_id bigint, run_id bigint, step_id string, end_state string, elapsed_seconds double"


def track_finish_times(
    results: DataFrame, polls: DataFrame, output_dir: str, within_days: int = 1
) -> DataFrame:
    """Upsert each submission's end state and elapsed time into `finishes`; both are null until a terminal poll matches.

    Either stream may be arbitrarily far ahead, so no watermark could bound the state of a stream-stream join.
    Instead, submissions and terminal polls are logged by day in `events`, and each batch recomputes the join for
    the steps it affects, reading only its own run ID range on nearby days.
    """
    spark = polls.sparkSession
    with_step = submissions(results).filter(F.col("step_id").isNotNull())
    submission_events = with_step.select(
        *STEP_KEY, F.col("written_at").alias("ts"), "result_id"
    )
    terminal_polls = (
        classify_polls(polls)
        .filter(F.col("end_state").isNotNull())
        .select(*STEP_KEY, *POLL_ORDER, "end_state")
    )
    event_stream = submission_events.unionByName(
        terminal_polls, allowMissingColumns=True
    )
    events_table = BatchTable(
        spark, f"{output_dir}/events", event_stream.schema, "ts", sort_by="run_id"
    )
    finishes_table = KeyedTable(
        spark,
        f"{output_dir}/finishes",
        _FINISHES_SCHEMA,
        ["result_id"],
        partition_by_id_range("result_id"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df.distinct()) as new_events:
            events_table.append(new_events, batch_id)
            bounds = BatchBounds.of(new_events, "ts", "run_id")
            submit_days = expand_days(bounds.days, before=within_days)
            candidate_events = events_table.read(
                expand_days(submit_days, after=within_days)
            ).filter(bounds.covers())
            step_events = filter_by_keys(candidate_events, new_events, STEP_KEY)
            affected_submissions = step_events.filter(
                F.col("result_id").isNotNull() & on_days("ts", submit_days)
            )
            finishes_table.put(
                _join_first_terminal_polls(
                    affected_submissions,
                    step_events.filter(F.col("poll_id").isNotNull()),
                    within_days * DAY,
                )
            )

    for_each_batch(event_stream, process_batch, output_dir)
    return finishes_table.read()


def _join_first_terminal_polls(
    submission_events: DataFrame, terminal_polls: DataFrame, tolerance: timedelta
) -> DataFrame:
    submit_times = submission_events.select(
        "result_id", *STEP_KEY, F.col("ts").alias("written_at")
    )
    joined = as_of_join(
        submit_times,
        terminal_polls.drop("result_id"),
        STEP_KEY,
        "written_at",
        POLL_ORDER,
        forward=True,
    )
    within_tolerance = F.col("ts") <= F.col("written_at") + F.lit(tolerance)
    return joined.select(
        "result_id",
        *STEP_KEY,
        F.when(within_tolerance, F.col("end_state")).alias("end_state"),
        F.when(
            within_tolerance, seconds_between("written_at", "ts").cast("double")
        ).alias("elapsed_seconds"),
    )
