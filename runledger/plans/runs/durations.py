"""Task duration reports: slowest tasks, percentiles and regressions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.functions.columns import once
from runledger.functions.times import as_date, epoch_micros, seconds_between
from runledger.operators.ordered import previous_values, with_running_columns
from runledger.operators.sequences import top_n_per_group
from runledger.plans.runs.attempts import ATTEMPT_ORDER
from runledger.sources.tables import read_table

_PERCENTILES = {"p50_seconds": 0.5, "p95_seconds": 0.95, "p99_seconds": 0.99}
# The relative rank error of each percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 10_000


def _read_attempt_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read attempts that ended at or after their start, adding the exact duration as `seconds`."""
    attempts = read_table(spark, data_dir, "task_attempts").filter(
        F.col("ended_at") >= F.col("started_at")
    )
    return attempts.withColumn("seconds", seconds_between("started_at", "ended_at"))


def slowest_tasks_per_day(
    spark: SparkSession, data_dir: str, top_n: int = 10
) -> DataFrame:
    """Return each day's `top_n` workflow tasks by total duration, with their share of the daily total."""
    attempts = _read_attempt_durations(spark, data_dir).withColumn(
        "ds", as_date("started_at")
    )
    daily_totals = attempts.groupBy("ds").agg(
        F.sum("seconds").cast("double").alias("day_seconds")
    )
    task_totals = attempts.groupBy("ds", "workflow_id", "task_id").agg(
        F.count("*").alias("attempt_count"), F.sum("seconds").alias("seconds")
    )
    slowest_first = [F.desc("seconds"), F.asc("workflow_id"), F.asc("task_id")]
    slowest_tasks = top_n_per_group(
        task_totals, ["ds"], slowest_first, top_n, "day_rank"
    )
    total_seconds = F.col("seconds").cast("double")
    return slowest_tasks.join(daily_totals, "ds").select(
        "ds",
        "day_rank",
        "workflow_id",
        "task_id",
        "attempt_count",
        total_seconds.alias("total_seconds"),
        F.try_divide(total_seconds, "day_seconds").alias("day_share"),
    )


def task_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate duration percentiles of successful attempts per `task_kind` (the task ID without its job number)."""
    successes = _read_attempt_durations(spark, data_dir).filter(
        F.col("state") == "success"
    )
    percentiles = F.percentile_approx(
        F.col("seconds").cast("double"),
        list(_PERCENTILES.values()),
        _PERCENTILE_ACCURACY,
    )
    return successes.groupBy(
        F.regexp_replace("task_id", r"_[0-9]+\z", "").alias("task_kind")
    ).agg(
        F.count("*").alias("attempt_count"),
        *(percentiles[index].alias(name) for index, name in enumerate(_PERCENTILES)),
    )


def task_duration_regressions(
    spark: SparkSession,
    data_dir: str,
    factor: int = 3,
    history_size: int = 10,
    min_history: int = 3,
) -> DataFrame:
    """Find successful attempts slower than `factor` times the median of the task's previous `history_size` successes."""
    successes = _read_attempt_durations(spark, data_dir).filter(
        F.col("state") == "success"
    )
    partition_cols = ["workflow_id", "task_id"]
    duration_micros = (epoch_micros("ended_at") - epoch_micros("started_at")).alias(
        "micros"
    )
    with_history = with_running_columns(
        successes.select(*partition_cols, *ATTEMPT_ORDER, duration_micros),
        partition_cols,
        ATTEMPT_ORDER,
        before=previous_values("micros", history_size),
    )
    history_count = F.size("history")
    twice_median = F.get("history", F.shiftright(history_count - 1, 1)) + F.get(
        "history", F.shiftright(history_count, 1)
    )
    with_sorted_history = with_history.withColumn(
        "history", once(F.sort_array("before"))
    )
    return with_sorted_history.filter(
        (history_count >= min_history) & (2 * F.col("micros") > factor * twice_median)
    ).select(
        "attempt_id",
        *partition_cols,
        (F.col("micros") / 1e6).alias("duration_seconds"),
        (twice_median / 2e6).alias("median_seconds"),
        history_count.alias("history_count"),
    )
