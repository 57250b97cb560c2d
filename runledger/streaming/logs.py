"""Streaming aggregation of log files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.functions.times import HOUR, slot_start
from runledger.plans.logs.lines import parse_lines
from runledger.sources.keyed_table import KeyedTable, partition_by_month
from runledger.streaming.runner import for_each_batch
from runledger.streaming.totals import add_to_totals

_COUNTS_SCHEMA = "folder string, hour_start timestamp_ntz, line_count bigint, warning_count bigint, error_count bigint"


def hourly_log_counts(logs: DataFrame) -> DataFrame:
    """Count header lines, warnings and errors per workflow folder and hour."""
    lines = parse_lines(
        logs.select(F.substring_index("path", "/", 1).alias("folder"), "content")
    )
    return (
        lines.filter(F.col("logged_at").isNotNull())
        .groupBy("folder", slot_start("logged_at", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(F.col("level") == "WARNING").alias("warning_count"),
            F.count_if(F.col("level").isin("ERROR", "CRITICAL")).alias("error_count"),
        )
    )


def count_log_errors(logs: DataFrame, output_dir: str) -> DataFrame:
    """Maintain hourly counts for a stream of log files in the `counts` table. Late files are never dropped."""
    key_cols = ["folder", "hour_start"]
    table = KeyedTable(
        logs.sparkSession,
        f"{output_dir}/counts",
        _COUNTS_SCHEMA,
        key_cols,
        partition_by_month("hour_start"),
    )
    for_each_batch(
        logs,
        lambda batch_df, batch_id: add_to_totals(
            table, hourly_log_counts(batch_df), batch_id
        ),
        output_dir,
    )
    return table.read()
