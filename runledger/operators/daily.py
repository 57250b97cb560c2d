"""Operators for filtering, aggregating and finding gaps by UTC date."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.functions.times import (
    validate_date_range,
    as_date,
    parse_day,
    time_label,
    within_days,
)


def day_slice(df: DataFrame, ts_col: str, year: str, month: str, day: str) -> DataFrame:
    """Filter to the day given by the job arguments, with predicate pushdown. Raises if the date is invalid."""
    target_date = parse_day(year, month, day)
    return df.filter(within_days(ts_col, target_date, target_date))


def daily_rollup(
    df: DataFrame, ts_col: str, group_cols: Sequence[str], **measures: Column
) -> DataFrame:
    """Aggregate a batch or streaming DataFrame by date `ds` and `group_cols`, dropping rows with a null timestamp."""
    dated_df = df.filter(F.col(ts_col).isNotNull()).withColumn("ds", as_date(ts_col))
    return dated_df.groupBy("ds", *group_cols).agg(
        *(measure.alias(name) for name, measure in measures.items())
    )


def build_date_spine(
    spark: SparkSession, start_date: date, end_date: date
) -> DataFrame:
    """Return one row per date `ds` from `start_date` to `end_date`, inclusive."""
    validate_date_range(start_date, end_date)
    offsets = spark.range(0, (end_date - start_date).days + 1, numPartitions=1)
    return offsets.select(
        F.date_add(F.lit(start_date), F.col("id").cast("int")).alias("ds")
    )


def collect_distinct_days(df: DataFrame, ts_col: str) -> set[date]:
    """Collect the distinct dates in `df` to the driver. The result is bounded by the date range, not the row count."""
    return {day for (day,) in df.select(as_date(ts_col)).dropna().distinct().collect()}


def missing_days(
    df: DataFrame,
    group_cols: Sequence[str],
    ts_col: str,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Return, per group, the dates `ds` in the inclusive range that have no rows.

    Each group is partially aggregated to a set of dates before the shuffle, and the range bounds that set's size.
    """
    observed_days = df.groupBy(*group_cols).agg(
        F.collect_set(
            F.when(within_days(ts_col, start_date, end_date), as_date(ts_col))
        ).alias("_days")
    )
    return observed_days.select(
        *group_cols,
        F.explode(
            F.array_except(F.sequence(F.lit(start_date), F.lit(end_date)), "_days")
        ).alias("ds"),
    )


def explode_day_ranges(df: DataFrame, days_col: str) -> DataFrame:
    """Explode an ascending array of distinct dates into one `(first_day, last_day)` row per consecutive range."""
    range_starts = F.filter(
        days_col, lambda day, i: ~F.get(days_col, i - 1).eqNullSafe(F.date_sub(day, 1))
    )
    range_ends = F.filter(
        days_col, lambda day, i: ~F.get(days_col, i + 1).eqNullSafe(F.date_add(day, 1))
    )
    return df.select(
        "*",
        F.inline(F.arrays_zip(range_starts, range_ends)).alias("first_day", "last_day"),
    ).drop(days_col)


def with_date_columns(df: DataFrame, ts_col: str, offset_days: int = 7) -> DataFrame:
    """Add the columns used to name daily jobs: `ds`, `shifted_ds` and the sortable `time_label`."""
    return df.withColumns(
        {
            "ds": as_date(ts_col),
            "shifted_ds": F.date_add(as_date(ts_col), offset_days),
            "time_label": time_label(ts_col, "_"),
        }
    )
