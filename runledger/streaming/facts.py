"""Streaming ingestion and aggregation of fact writes from the source."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.functions.columns import sum_money
from runledger.functions.times import DAY, start_of_day
from runledger.operators.daily import daily_rollup
from runledger.plans.loads.jobs import facts_by_day, with_day
from runledger.sources.keyed_table import KeyedTable, partition_by_month
from runledger.streaming.arrivals import deduplicate_across_batches
from runledger.streaming.runner import for_each_batch, run_until_caught_up
from runledger.streaming.totals import add_to_totals

_TOTALS_SCHEMA = (
    "ds date, fact_type string, row_count bigint, total_amount decimal(38,2)"
)


def load_incrementally(facts: DataFrame, output_dir: str) -> DataFrame:
    """Append every arriving row, unchanged and exactly once, to the table `facts`, partitioned by day."""
    table = facts_by_day(facts.sparkSession, f"{output_dir}/facts")
    by_day = with_day(facts).hint("rebalance", "ds")
    run_until_caught_up(
        by_day.writeStream.format("parquet")
        .partitionBy("ds")
        .option("path", table.path),
        output_dir,
    )
    return table.read()


def aggregate_daily_totals(
    facts: DataFrame, output_dir: str, grace_period: timedelta = DAY
) -> DataFrame:
    """Maintain row counts and amounts per day and fact type in the `totals` table. Writes may arrive in any order.

    A day accepts writes until `grace_period` after it ends. Lateness is based on each write's own timestamps and
    duplicates are detected from stored IDs, so the result is independent of arrival order and batch boundaries.
    """
    on_time_facts = facts.filter(
        F.col("updated_at") < start_of_day("ts") + F.lit(DAY + grace_period)
    )
    table = KeyedTable(
        facts.sparkSession,
        f"{output_dir}/totals",
        _TOTALS_SCHEMA,
        ["ds", "fact_type"],
        partition_by_month("ds"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        writes = deduplicate_across_batches(
            batch_df, batch_id, f"{output_dir}/seen", "write_seq", "updated_at"
        ).distinct()
        increments = daily_rollup(
            writes,
            "ts",
            ["fact_type"],
            row_count=F.count("*"),
            total_amount=sum_money("amount"),
        )
        add_to_totals(table, increments, batch_id)

    for_each_batch(
        on_time_facts.select("write_seq", "updated_at", "ts", "fact_type", "amount"),
        process_batch,
        output_dir,
    )
    return table.read()
