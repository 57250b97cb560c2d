"""Daily account balances computed by a sequential, user-defined Python function."""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.operators import grouped
from runledger.operators.joins import skew_aware_join
from runledger.operators.ordered import SLICE_COLUMN, OrderedGroups
from runledger.plans.loads.jobs import with_day
from runledger.sources.tables import read_table
from runledger.workspace import materialized

BALANCE_SCHEMA = "row_count bigint, closing_balance decimal(18,2), clamp_count bigint"

_GROUP = ("ds", "account_id")
_ORDER = ("ts", "write_seq")
_SLICE_SUMMARY_SCHEMA = "shift decimal(38,2), from_zero decimal(18,2), from_low decimal(18,2), from_high decimal(18,2)"


def bounded_balance(
    rows: Iterator[tuple], lower: str, upper: str, balance: Decimal = Decimal(0)
) -> Iterator[tuple]:
    """Accumulate amounts in order, clamping the running balance to `[lower, upper]` after each row."""
    low, high = Decimal(lower), Decimal(upper)
    row_count = clamp_count = 0
    for row in rows:
        row_count += 1
        balance += row.amount or 0
        if not low <= balance <= high:
            balance = min(max(balance, low), high)
            clamp_count += 1
    yield row_count, balance, clamp_count


def per_day_job(
    spark: SparkSession, data_dir: str, lower: str = "0", upper: str = "500"
) -> DataFrame:
    """Compute the bounded closing balance per account and day.

    Each account-day group is streamed through `bounded_balance` in a single task, regardless of its size.
    """
    return _compute_balances_per_group(
        _read_dated_writes(spark, data_dir, lower, upper), lower, upper
    )


def sliced_daily_balances(
    spark: SparkSession, data_dir: str, lower: str = "0", upper: str = "500"
) -> DataFrame:
    """Compute the same balances as `per_day_job` on skewed data, splitting hot account-day groups across tasks."""
    writes = _read_dated_writes(spark, data_dir, lower, upper)
    groups = OrderedGroups(writes, _GROUP, _ORDER)
    balances = _compute_balances_per_group(
        writes.filter(~groups.is_hot()), lower, upper
    )
    if not groups.has_hot_groups:
        return balances
    sliced_writes = materialized(
        groups.sliced(writes.filter(groups.is_hot()).distinct()), "hot-accounts"
    )
    return balances.unionByName(_compute_balances_by_slice(sliced_writes, lower, upper))


def _read_dated_writes(
    spark: SparkSession, data_dir: str, lower: str, upper: str
) -> DataFrame:
    if Decimal(lower) > Decimal(upper):
        raise ValueError(f"the lower bound {lower} lies above the upper bound {upper}")
    facts = read_table(spark, data_dir, "daily_facts").dropna(subset=["ts"])
    return with_day(facts.select(*_ORDER, "account_id", "amount"))


def _compute_balances_per_group(writes: DataFrame, lower: str, upper: str) -> DataFrame:
    deduplicated = writes.distinct()
    return grouped.per_day_job(
        deduplicated,
        "ts",
        ["account_id"],
        bounded_balance,
        BALANCE_SCHEMA,
        (lower, upper),
        ["write_seq"],
        ["amount"],
    )


def _compute_balances_by_slice(
    sliced_writes: DataFrame, lower: str, upper: str
) -> DataFrame:
    """Compute each slice's opening balance, then process all slices in parallel.

    A slice's closing balance is its opening balance plus the sum of its amounts, clamped between the results of
    starting from the lower and upper bounds. Only these small per-slice summaries must be combined sequentially.
    """
    low, high = Decimal(lower), Decimal(upper)

    def summarize_slice(rows: Iterator[tuple]) -> Iterator[tuple]:
        net_change, balances = Decimal(0), (Decimal(0), low, high)
        for amount in (row.amount or 0 for row in rows):
            net_change += amount
            balances = [min(max(balance + amount, low), high) for balance in balances]
        yield net_change, *balances

    def compute_opening_balances(summary_rows: Iterator[tuple]) -> Iterator[tuple]:
        first_summary = next(summary_rows)
        yield first_summary.part, Decimal(0)
        balance = first_summary.from_zero
        for summary in summary_rows:
            yield summary.part, balance
            balance = min(
                max(balance + summary.shift, summary.from_low), summary.from_high
            )

    def compute_slice_balance(rows: Iterator[tuple]) -> Iterator[tuple]:
        first_row = next(rows)
        return bounded_balance(
            chain([first_row], rows), lower, upper, first_row.opening
        )

    slices = sliced_writes.withColumnRenamed(SLICE_COLUMN, "part")
    slice_key = (*_GROUP, "part")
    summaries = grouped.map_groups(
        slices,
        slice_key,
        _ORDER,
        summarize_slice,
        _SLICE_SUMMARY_SCHEMA,
        columns=["amount"],
    )
    opening_balances = grouped.map_groups(
        summaries,
        _GROUP,
        ["part"],
        compute_opening_balances,
        "part int, opening decimal(18,2)",
    )
    joined = skew_aware_join(
        slices, materialized(opening_balances, "opening-balances"), slice_key
    )
    slice_balances = grouped.map_groups(
        joined,
        slice_key,
        _ORDER,
        compute_slice_balance,
        BALANCE_SCHEMA,
        columns=["amount", "opening"],
    )
    return slice_balances.groupBy(*_GROUP).agg(
        F.sum("row_count").alias("row_count"),
        F.max_by("closing_balance", "part").alias("closing_balance"),
        F.sum("clamp_count").alias("clamp_count"),
    )
