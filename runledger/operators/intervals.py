"""Split half-open time intervals at slot boundaries and count overlapping intervals."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.functions.times import MICROSECOND, slot_start
from runledger.operators.ordered import OrderedGroups, next_value, running_sum


def split_at_slots(
    df: DataFrame, start: str, end: str, width: timedelta, slot_col: str
) -> DataFrame:
    """Split each interval into one row per slot it overlaps, given in `slot_col`. Empty intervals are dropped."""
    slots = F.sequence(
        slot_start(start, width), F.col(end) - F.lit(MICROSECOND), F.lit(width)
    )
    exploded = df.filter(F.col(end) > F.col(start)).withColumn(
        slot_col, F.explode(slots)
    )
    return exploded.withColumns(
        {
            start: F.greatest(start, slot_col),
            end: F.least(end, F.col(slot_col) + F.lit(width)),
        }
    )


def split_weighted(
    df: DataFrame,
    start: str,
    end: str,
    width: timedelta,
    slot_col: str,
    weight_cols: Sequence[str],
) -> DataFrame:
    """Variant of `split_at_slots` for when only the sums of `weight_cols` are needed.

    Intervals that cover the same full slots and match on all other columns are pre-aggregated before that range is
    split, so a million intervals ending years in the future cost no more than a few.
    """
    middle_start = slot_start(start, width) + F.lit(width)
    middle_end = slot_start(end, width)
    head = F.struct(F.col(start).alias(start), F.least(end, middle_start).alias(end))
    tail = F.struct(
        F.greatest(middle_start, middle_end).alias(start), F.col(end).alias(end)
    )
    group_cols = [name for name in df.columns if name not in (start, end, *weight_cols)]
    non_empty = df.filter(F.col(end) > F.col(start))
    boundary_segments = non_empty.select(
        *group_cols, F.inline(F.array(head, tail)), *weight_cols
    )
    middle_segments = (
        non_empty.filter(middle_start < middle_end)
        .groupBy(*group_cols, middle_start.alias(start), middle_end.alias(end))
        .agg(*(F.sum(name).alias(name) for name in weight_cols))
    )
    return split_at_slots(
        boundary_segments.unionByName(middle_segments), start, end, width, slot_col
    )


def count_active_intervals(
    df: DataFrame,
    by: Sequence[str],
    start: str,
    end: str,
    weight_col: str | None = None,
) -> DataFrame:
    """Return each group's time ranges, `since` to `until`, with a constant, positive count of `active` intervals.

    Uses a sweep line over start and end events, so the cost does not grow with the number of overlaps. Each row
    counts as `weight_col` intervals, or as one if no weight column is given.
    """
    delta = F.col(weight_col) if weight_col else F.lit(1)
    deltas = F.array(
        F.struct(F.col(start).alias("since"), delta.alias("step")),
        F.struct(F.col(end).alias("since"), (-delta).alias("step")),
    )
    events = df.filter(F.col(end) > F.col(start)).select(*by, F.inline(deltas))
    groups = OrderedGroups(events, by, ["since"])
    net_deltas = (
        groups.clustered(events).groupBy(*by, "since").agg(F.sum("step").alias("step"))
    )
    running_counts = groups.annotate(
        net_deltas, active=running_sum("step"), until=next_value("since")
    )
    return running_counts.filter(F.col("active") > 0).select(
        *by, "since", "until", "active"
    )
