"""Streaming ingestion of raw status polls."""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.functions.times import HOUR, seconds_between, slot_start
from runledger.functions.verdicts import HTTP_OK
from runledger.operators.polls import parse_responses
from runledger.plans.steps.timelines import POLL_INTERVAL_SECONDS
from runledger.sources.batch_table import BatchTable
from runledger.sources.keyed_table import KeyedTable, partition_by_month
from runledger.streaming.arrivals import deduplicate_across_batches
from runledger.streaming.runner import cached, for_each_batch
from runledger.streaming.totals import add_to_totals

_POLL_SCHEMA = """
    poll_id bigint, ts timestamp_ntz, received_at timestamp_ntz, workflow_id bigint, run_id bigint, cluster_id string,
    step_id string"""
_ACCEPTED_SCHEMA = (
    f"{_POLL_SCHEMA}, request_id string, state string, failure_reason string"
)
_QUARANTINE_SCHEMA = (
    f"{_POLL_SCHEMA}, route string, client_error string, response string"
)
_HEALTH_SCHEMA = (
    "hour_start timestamp_ntz, route string, poll_count bigint, delayed_count bigint"
)


def route_polls(polls: DataFrame) -> DataFrame:
    """Parse polls and add a `route` column. The raw response is kept only for polls that are not `accepted`."""
    route = (
        F.when(F.col("client_error").isNotNull(), "client_error")
        .when(F.col("http_status").isNull(), "malformed")
        .when(F.col("http_status") != HTTP_OK, "bad_status")
        .when(F.col("state").isNull(), "malformed")
        .otherwise("accepted")
    )
    raw_response = F.when(route != "accepted", F.col("response"))
    parsed = parse_responses(
        polls, "http_status", "request_id", "state", "failure_reason"
    )
    return parsed.withColumns({"route": route, "response": raw_response})


def _hourly_counts(routed_polls: DataFrame) -> DataFrame:
    is_delayed = seconds_between("ts", "received_at") > POLL_INTERVAL_SECONDS
    return routed_polls.groupBy(
        slot_start("ts", HOUR).alias("hour_start"), "route"
    ).agg(
        F.count("*").alias("poll_count"), F.count_if(is_delayed).alias("delayed_count")
    )


def ingest_polls(polls: DataFrame, output_dir: str) -> DataFrame:
    """Append each poll once to `accepted` or `quarantine`, and return the hourly counts from the `health` table.

    Deduplicating against stored IDs catches duplicates however late they arrive, and avoids unbounded
    streaming state.
    """
    spark = polls.sparkSession
    accepted_table = BatchTable(spark, f"{output_dir}/accepted", _ACCEPTED_SCHEMA, "ts")
    quarantine_table = BatchTable(
        spark, f"{output_dir}/quarantine", _QUARANTINE_SCHEMA, "ts"
    )
    health_table = KeyedTable(
        spark,
        f"{output_dir}/health",
        _HEALTH_SCHEMA,
        ["hour_start", "route"],
        partition_by_month("hour_start"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Without caching, each use of `batch_df` would rescan its files with no column pruning.
        with cached(
            route_polls(batch_df).distinct()
        ) as routed_polls, ExitStack() as caches:
            new_polls = deduplicate_across_batches(
                routed_polls,
                batch_id,
                f"{output_dir}/seen",
                "poll_id",
                "received_at",
                is_distinct=True,
                caches=caches,
            )
            accepted_table.append(
                new_polls.filter(F.col("route") == "accepted"), batch_id
            )
            quarantine_table.append(
                new_polls.filter(F.col("route") != "accepted"), batch_id
            )
            add_to_totals(health_table, _hourly_counts(new_polls), batch_id)

    for_each_batch(polls, process_batch, output_dir)
    return health_table.read()
