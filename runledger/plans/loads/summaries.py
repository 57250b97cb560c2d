"""Daily aggregates of the source facts and events."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.functions.columns import MONEY_TOTAL_TYPE, sum_money
from runledger.operators import daily
from runledger.plans.period import FIRST_DAY, LAST_DAY
from runledger.sources.day_table import DayTable
from runledger.sources.tables import read_table
from runledger.workspace import new_folder

# A HyperLogLog (HLL) sketch with 2**14 registers uses at most 16 KB and has a relative error of about 0.8%.
_SKETCH_PRECISION = 14


def day_summary_entry(
    spark: SparkSession,
    data_dir: str,
    year: str = "2024",
    month: str = "1",
    day: str = "8",
) -> DataFrame:
    """Return the event count and total value per event type for one day.

    Values are rounded to cents and summed as decimals, so the total does not depend on row order.
    Invalid monetary values (NaN, or a magnitude of 1e16 or more) are excluded from the total.
    """
    events = daily.day_slice(
        read_table(spark, data_dir, "events"), "ts", year, month, day
    )
    decimal_value = F.when(F.abs("value") < 1e16, F.col("value").cast(MONEY_TOTAL_TYPE))
    return events.groupBy("event_type").agg(
        F.count("*").alias("event_count"),
        F.sum(decimal_value).cast("double").alias("total_value"),
    )


def day_slice(
    spark: SparkSession,
    data_dir: str,
    year: str = "2019",
    month: str = "4",
    day: str = "8",
) -> DataFrame:
    """Return the raw source writes for one event date, as read by a job run with these arguments."""
    return daily.day_slice(
        read_table(spark, data_dir, "daily_facts"), "ts", year, month, day
    )


def daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate writes, accounts and amounts by day and fact type, dropping duplicates but counting every revision."""
    writes = read_table(spark, data_dir, "daily_facts").select(
        "write_seq", "ts", "fact_type", "account_id", "amount"
    )
    return daily.daily_rollup(
        writes.distinct(),
        "ts",
        ["fact_type"],
        row_count=F.count("*"),
        account_count=F.count_distinct("account_id"),
        total_amount=sum_money("amount"),
        min_amount=F.min("amount"),
        max_amount=F.max("amount"),
    )


def missing_days(
    spark: SparkSession, data_dir: str, first: date = FIRST_DAY, last: date = LAST_DAY
) -> DataFrame:
    """Return the days with no data for each account, from `first` to `last` inclusive."""
    facts = read_table(spark, data_dir, "daily_facts").filter(
        F.col("account_id").isNotNull()
    )
    return daily.missing_days(facts, ["account_id"], "ts", first, last)


def active_accounts_estimate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate daily and trailing 7-day distinct account counts from one stored HLL sketch per day."""
    path = f"{output_dir or new_folder(spark, 'active-accounts')}/account_sketches"
    return estimate_rolling_active_accounts(
        write_account_sketches(read_table(spark, data_dir, "daily_facts"), path)
    )


def write_account_sketches(facts: DataFrame, path: str) -> DataFrame:
    """Overwrite the sketches for the days in `facts`, and return the sketches for all stored days."""
    table = DayTable(facts.sparkSession, path, "ds date, accounts binary")
    account_facts = facts.filter(F.col("account_id").isNotNull())
    table.write(
        daily.daily_rollup(
            account_facts,
            "ts",
            [],
            accounts=F.hll_sketch_agg("account_id", _SKETCH_PRECISION),
        )
    )
    return table.read()


def estimate_rolling_active_accounts(sketches: DataFrame) -> DataFrame:
    """Estimate 1- and 7-day active accounts by exploding each sketch into its seven windows and merging per window."""
    exploded = sketches.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(6))))
    estimates = exploded.groupBy(F.date_add("ds", "age").alias("ds")).agg(
        F.max(F.when(F.col("age") == 0, F.hll_sketch_estimate("accounts"))).alias(
            "accounts_1d"
        ),
        F.hll_sketch_estimate(F.hll_union_agg("accounts")).alias("accounts_7d"),
    )
    return estimates.filter(F.col("accounts_1d").isNotNull())
