"""Due dates of daily workflows, with their rendered commands and missed runs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.functions.columns import or_default
from runledger.functions.templates import render
from runledger.functions.times import (
    validate_date_range,
    as_date,
    start_of_day,
    within_days,
)
from runledger.operators.daily import explode_day_ranges
from runledger.plans.period import FIRST_DAY, LAST_DUE_DAY
from runledger.sources.tables import read_table

# The daily shell command is this template repeated COMMAND_REPEATS times.
COMMAND_TEMPLATE = 'echo "{ds}"\necho "{ds_plus_7}"\necho "{my_param}"\n'
COMMAND_REPEATS = 5


def get_due_workflows(
    workflows: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return the daily workflows due within an inclusive date range, with their `first_due` and `last_due` dates."""
    validate_date_range(first_day, last_day)
    clipped = workflows.filter(F.col("schedule") == "@daily").withColumns(
        {
            "first_due": F.greatest("start_date", F.lit(first_day)),
            "last_due": F.least("end_date", F.lit(last_day)),
        }
    )
    return clipped.filter(F.col("first_due") <= F.col("last_due"))


def daily_command_render(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DUE_DAY,
) -> DataFrame:
    """Render the command for each active daily workflow and due date. Commands are returned as text, never executed.

    A workflow with `catchup` disabled is rendered only for its last due date.
    """
    active_workflows = get_due_workflows(
        read_table(spark, data_dir, "workflows"), first_day, last_day
    ).filter(~F.col("is_paused"))
    start_day = F.when(or_default("catchup", True), F.col("first_due")).otherwise(
        F.col("last_due")
    )
    due_days = active_workflows.select(
        "workflow_id",
        F.try_element_at("params", F.lit("my_param")).alias("my_param"),
        F.explode(F.sequence(start_day, "last_due")).alias("ds"),
    )
    ds_plus_7 = F.date_add("ds", 7)
    command = render(
        COMMAND_TEMPLATE,
        COMMAND_REPEATS,
        ds="ds",
        ds_plus_7=ds_plus_7,
        my_param="my_param",
    )
    return due_days.select(
        "workflow_id", "ds", ds_plus_7.alias("ds_plus_7"), command.alias("command")
    )


def missed_schedule_ranges(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DUE_DAY,
) -> DataFrame:
    """Return consecutive due dates with no scheduled run, as ranges to backfill.

    A run counts as scheduled only if its `logical_ts` is exactly midnight. Runs are pre-aggregated to a set of dates
    per workflow before the shuffle, and the size of that set is bounded by the date range.
    """
    runs = read_table(spark, data_dir, "workflow_runs")
    scheduled_runs = runs.filter(
        within_days("logical_ts", first_day, last_day)
        & (F.col("logical_ts") == start_of_day("logical_ts"))
    )
    run_days = scheduled_runs.groupBy("workflow_id").agg(
        F.collect_set(as_date("logical_ts")).alias("run_days")
    )
    due_workflows = get_due_workflows(
        read_table(spark, data_dir, "workflows"), first_day, last_day
    ).join(run_days, "workflow_id", "left")
    missed_days = F.array_except(
        F.sequence("first_due", "last_due"), F.coalesce("run_days", F.array())
    )
    missed_ranges = explode_day_ranges(
        due_workflows.select(
            "workflow_id", "is_paused", F.sort_array(missed_days).alias("missed")
        ),
        "missed",
    )
    day_count = F.datediff("last_day", "first_day") + 1
    return missed_ranges.select(
        "workflow_id",
        "first_day",
        "last_day",
        day_count.alias("day_count"),
        "is_paused",
    )
