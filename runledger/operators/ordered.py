"""Window calculations over ordered groups that stay parallel under data skew.

A standard window processes each group in a single task. This module detects hot groups by sampling and uses a
standard window only for the rest. Each hot group is range-partitioned into slices, the window runs per slice, and
one summary row per slice propagates state to the other slices. The sample provides candidate boundaries, and the
row counts between them determine which give balanced slices. The result is exact for any choice of boundaries.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from runledger.functions.columns import ColumnOrName, or_default
from runledger.session import MIN_SLICE_ROWS, SHUFFLE_PARTITIONS
from runledger.workspace import materialized

log = logging.getLogger(__name__)

SLICE_COLUMN = "_slice"

# Approximate cap on the boundaries collected and the slice summaries broadcast, regardless of input size.
MAX_SLICES = 8192
_SAMPLES_PER_SLICE = 16
# A group is hot if it fills this many slices, which is at least the size of an average shuffle partition.
_SLICES_PER_PARTITION = 4
_OPENS_SLICE = "_opens_slice"
_CLOSES_SLICE = "_closes_slice"


@dataclass(frozen=True)
class RunningColumn:
    """A window column that can be computed slice by slice.

    `local` computes the column within a slice, and `summary` is evaluated at the slice's last row. `carry`
    aggregates the other slices' summaries over a window of slices. `combine` merges `local` with that carry value,
    which may be null.
    """

    local: Callable[[WindowSpec], Column]
    summary: Callable[[WindowSpec], Column]
    carry: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def row_number() -> RunningColumn:
    """Return the 1-based row number within the group."""
    return _additive_running_column(
        lambda window: F.row_number().over(window).cast("long")
    )


def running_sum(value: ColumnOrName) -> RunningColumn:
    """Return the sum of an integer column up to and including the current row, treating nulls as 0."""
    return _additive_running_column(
        lambda window: or_default(F.sum(value).over(_cumulative_window(window)), 0)
    )


def first_non_null(value: ColumnOrName) -> RunningColumn:
    """Return the first non-null value up to and including the current row."""
    return _non_null_running_column(
        F.first, value, combine=lambda local, carried: F.coalesce(carried, local)
    )


def last_non_null(value: ColumnOrName) -> RunningColumn:
    """Return the last non-null value up to and including the current row."""
    return _non_null_running_column(F.last, value, combine=F.coalesce)


def previous_value(value: ColumnOrName) -> RunningColumn:
    """Return the previous row's value, or null for a group's first row."""
    return RunningColumn(
        local=lambda window: F.lag(value).over(window),
        summary=lambda window: F.last(value).over(_cumulative_window(window)),
        carry=lambda summary, summary_window: F.lag(summary).over(summary_window),
        combine=lambda local, carried: F.when(F.col(_OPENS_SLICE), carried).otherwise(
            local
        ),
    )


def next_value(value: ColumnOrName) -> RunningColumn:
    """Return the next row's value, or null for a group's last row."""
    return RunningColumn(
        local=lambda window: F.lead(value).over(window),
        summary=lambda window: F.first(value).over(_cumulative_window(window)),
        carry=lambda summary, summary_window: F.lead(summary).over(summary_window),
        combine=lambda local, carried: F.when(F.col(_CLOSES_SLICE), carried).otherwise(
            local
        ),
    )


def previous_values(value: ColumnOrName, count: int) -> RunningColumn:
    """Return the values of up to `count` preceding rows, nearest first. The column must not contain nulls."""

    def collect_lags(window: WindowSpec, start_offset: int) -> Column:
        return F.array_compact(
            F.array(
                *(F.lag(value, start_offset + i).over(window) for i in range(count))
            )
        )

    def compute_carry(summary: Column, summary_window: WindowSpec) -> Column:
        preceding = F.collect_list(summary).over(summary_window.rowsBetween(-count, -1))
        return F.slice(F.flatten(F.reverse(preceding)), 1, count)

    return RunningColumn(
        local=lambda window: collect_lags(window, 1),
        summary=lambda window: collect_lags(window, 0),
        carry=compute_carry,
        combine=lambda local, carried: F.coalesce(
            F.slice(F.concat(local, carried), 1, count), local
        ),
    )


class OrderedGroups:
    """Groups of rows in a fixed ascending order, with hot groups split into slices.

    `df` is scanned eagerly and used only to measure skew. It can be any cheap DataFrame with the `by` and `order`
    columns whose groups are at least as large as those annotated later, such as the table before parsing. Pass
    `detect_skew=False` to skip that job when the groups are known to be small.
    """

    def __init__(
        self,
        df: DataFrame,
        by: Sequence[str],
        order: Sequence[str],
        detect_skew: bool = True,
    ):
        self._by, self._order = list(by), list(order)
        self._group = F.xxhash64(F.lit(0), *by).alias("_group")
        positions = df.select(self._group, *order)
        rows_per_slice = _max_rows_per_slice(positions) if detect_skew else None
        sample = (
            _sample_hot_groups(positions, rows_per_slice) if rows_per_slice else None
        )
        sample_sizes = (
            dict(sample.groupBy("_group").count().collect())
            if sample is not None
            else {}
        )
        self._hot_groups = sorted(sample_sizes)
        if self.has_hot_groups:
            hot_positions = positions.filter(F.col("_group").isin(self._hot_groups))
            self._cuts, self._cut_count = _compute_slice_boundaries(
                hot_positions, sample, sum(sample_sizes.values()), rows_per_slice
            )
            log.info(
                "cutting the hot groups of %s in %d places", self._by, self._cut_count
            )

    @property
    def has_hot_groups(self) -> bool:
        return bool(self._hot_groups)

    def is_hot(self) -> Column:
        """Return whether a row belongs to a hot group."""
        return self._group.isin(self._hot_groups)

    def annotate(self, df: DataFrame, **columns: RunningColumn) -> DataFrame:
        """Add running columns to `df`. The order of rows that tie on `order` is nondeterministic."""
        window = Window.partitionBy(*self._by).orderBy(*self._order)
        windowed = df.select(
            "*", *(column.local(window).alias(name) for name, column in columns.items())
        )
        if not self.has_hot_groups:
            return windowed
        return windowed.filter(~self.is_hot()).unionByName(
            self._annotate_slices(df.filter(self.is_hot()), columns)
        )

    def clustered(self, df: DataFrame) -> DataFrame:
        """Repartition `df` by group if no group is hot, so that deduplication and windows share one shuffle."""
        return df if self.has_hot_groups else df.repartition(*self._by)

    def sliced(self, df: DataFrame) -> DataFrame:
        """Add `SLICE_COLUMN`, which is non-decreasing in each group's sort order and 0 outside hot groups."""
        if not self.has_hot_groups:
            return df.withColumn(SLICE_COLUMN, F.lit(0))
        position = F.when(self.is_hot(), F.struct(self._group, *self._order))
        return _with_slice(df, position, self._cuts, self._cut_count)

    def _annotate_slices(
        self, df: DataFrame, columns: dict[str, RunningColumn]
    ) -> DataFrame:
        """Add running columns by slice, materializing the window output so the summaries do not recompute `df`."""
        window = Window.partitionBy(*self._by, SLICE_COLUMN).orderBy(*self._order)
        is_last_row = F.lead(F.lit(True)).over(window).isNull()
        summary = F.struct(
            *(column.summary(window).alias(name) for name, column in columns.items())
        )
        # Assign slices round-robin: hash partitioning so few would give some tasks several and leave others idle.
        num_partitions = min(
            self._cut_count + 1, SHUFFLE_PARTITIONS.value(df.sparkSession)
        )
        windowed = (
            self.sliced(df)
            .repartitionById(num_partitions, SLICE_COLUMN)
            .select(
                "*",
                *(column.local(window).alias(name) for name, column in columns.items()),
                F.lag(F.lit(True)).over(window).isNull().alias(_OPENS_SLICE),
                is_last_row.alias(_CLOSES_SLICE),
                F.when(is_last_row, summary).alias("_summary"),
            )
        )
        windowed = materialized(windowed, "slices").withColumn(
            "_key", F.struct(*self._by, SLICE_COLUMN)
        )

        summary_window = Window.partitionBy(*self._by).orderBy(SLICE_COLUMN)
        carry_cols = (
            column.carry(F.col("_summary")[name], summary_window).alias(name)
            for name, column in columns.items()
        )
        carry_df = windowed.filter(_CLOSES_SLICE).select(
            "_key", F.struct(*carry_cols).alias("_carry")
        )
        combined_cols = (
            column.combine(F.col(name), F.col("_carry")[name]).alias(name)
            for name, column in columns.items()
        )
        return windowed.join(F.broadcast(carry_df), "_key", "left").select(
            *df.columns, *combined_cols
        )


def with_running_columns(
    df: DataFrame, by: Sequence[str], order: Sequence[str], **columns: RunningColumn
) -> DataFrame:
    """Add running columns to `df`. It is also scanned to detect skew, so it should be cheap to recompute."""
    return OrderedGroups(df, by, order).annotate(df, **columns)


def _max_rows_per_slice(positions: DataFrame) -> int | None:
    """Return the row limit per slice, or None if the input is too small to contain a hot group."""
    spark = positions.sparkSession
    total = positions.count()
    slice_count = min(
        _SLICES_PER_PARTITION * SHUFFLE_PARTITIONS.value(spark), MAX_SLICES
    )
    rows_per_slice = max(MIN_SLICE_ROWS.value(spark), total // slice_count)
    return rows_per_slice if total >= _SLICES_PER_PARTITION * rows_per_slice else None


def _sample_hot_groups(positions: DataFrame, rows_per_slice: int) -> DataFrame:
    """Return a materialized random sample of positions from each hot group.

    Slice size grows with the input, so the sample is capped at about `_SAMPLES_PER_SLICE * MAX_SLICES` rows.
    """
    samples_per_slice = min(_SAMPLES_PER_SLICE, rows_per_slice)
    sample = (
        positions.sample(samples_per_slice / rows_per_slice, seed=0)
        .groupBy("_group")
        .agg(F.collect_list(F.struct(*positions.columns)).alias("sample"))
        .filter(F.size("sample") >= _SLICES_PER_PARTITION * samples_per_slice)
        .select(F.inline("sample"))
    )
    return materialized(sample, "sample")


def _compute_slice_boundaries(
    positions: DataFrame, sample: DataFrame, sample_size: int, rows_per_slice: int
) -> tuple[DataFrame, int]:
    """Choose slice upper boundaries from the sample and return them, materialized, with their count.

    The buckets between sampled positions vary widely in size, so their rows are counted. A slice exceeds
    `rows_per_slice` only if a single bucket does, for example when that many rows share a sort key.
    """
    bucket_counts = (
        _with_slice(positions, F.struct(*positions.columns), sample, sample_size)
        .groupBy(SLICE_COLUMN)
        .count()
    )
    boundary_indexes, slice_size = [], 0
    for bucket, row_count in sorted(bucket_counts.collect()):
        if slice_size and slice_size + row_count > rows_per_slice:
            boundary_indexes.append(bucket - 1)
            slice_size = 0
        slice_size += row_count
    boundaries = F.transform(
        F.lit(boundary_indexes).cast("array<int>"),
        lambda index: F.get("positions", index),
    )
    return materialized(
        _collect_sorted_positions(sample).select(F.inline(boundaries)), "cuts"
    ), len(boundary_indexes)


def _with_slice(
    df: DataFrame, position: Column, boundaries: DataFrame, boundary_count: int
) -> DataFrame:
    sorted_boundaries = _collect_sorted_positions(boundaries).scalar()
    df = df.withColumns({SLICE_COLUMN: F.lit(0), "_position": position})
    # Count the boundaries before each row by binary search, using one projection per step.
    for bit in reversed(range(boundary_count.bit_length())):
        candidate_slice = F.col(SLICE_COLUMN) + (1 << bit)
        is_past_boundary = F.col("_position") > F.get(
            sorted_boundaries, candidate_slice - 1
        )
        df = df.withColumn(
            SLICE_COLUMN,
            F.when(is_past_boundary, candidate_slice).otherwise(F.col(SLICE_COLUMN)),
        )
    return df.drop("_position")


def _collect_sorted_positions(positions: DataFrame) -> DataFrame:
    return positions.agg(F.sort_array(F.collect_list(F.struct("*"))).alias("positions"))


def _additive_running_column(total: Callable[[WindowSpec], Column]) -> RunningColumn:
    return RunningColumn(
        local=total,
        summary=total,
        carry=lambda summary, summary_window: F.sum(summary).over(
            _before(summary_window)
        ),
        combine=lambda local, carried: local + or_default(carried, 0),
    )


def _non_null_running_column(
    agg_func: Callable[..., Column],
    value: ColumnOrName,
    combine: Callable[[Column, Column], Column],
) -> RunningColumn:
    def running_agg(window: WindowSpec) -> Column:
        return agg_func(value, ignorenulls=True).over(_cumulative_window(window))

    return RunningColumn(
        running_agg,
        running_agg,
        lambda summary, summary_window: agg_func(summary, ignorenulls=True).over(
            _before(summary_window)
        ),
        combine,
    )


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _before(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
