"""Logical run dates and the date arguments actually passed to jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.functions.columns import element
from runledger.functions.times import day_from_parts, as_date
from runledger.operators.daily import with_date_columns
from runledger.sources.tables import read_table


def date_columns(spark: SparkSession, data_dir: str, offset_days: int = 7) -> DataFrame:
    """Return each run's date template variables: its logical date, an offset date and a formatted timestamp."""
    runs = read_table(spark, data_dir, "workflow_runs").select("run_id", "logical_ts")
    return with_date_columns(runs, "logical_ts", offset_days)


def job_date_args_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each job's year, month and day arguments with its run's logical date.

    `status` is `match`, `other_day` or `invalid`. Only jobs whose first argument is numeric are checked.
    """
    runs = read_table(spark, data_dir, "workflow_runs")
    jobs = runs.select(
        "run_id", "logical_ts", F.posexplode("jobs.args").alias("job_pos", "args")
    )
    dated_jobs = jobs.filter(element("args", 0).rlike(r"\A[0-9]+\z")).withColumn(
        "arg_day", day_from_parts(*(element("args", index) for index in range(3)))
    )
    days_behind = F.datediff(as_date("logical_ts"), "arg_day")
    status = (
        F.when(F.col("arg_day").isNull(), "invalid")
        .when(days_behind == 0, "match")
        .otherwise("other_day")
    )
    return dated_jobs.select(
        "run_id",
        "job_pos",
        "arg_day",
        days_behind.alias("days_behind"),
        status.alias("status"),
    )
