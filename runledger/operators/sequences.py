"""Positional operators that treat each group as a list. They require an explicit sort order with no ties."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runledger.functions.times import seconds_between
from runledger.operators.joins import skew_aware_join
from runledger.operators.ordered import (
    SLICE_COLUMN,
    OrderedGroups,
    previous_value,
    row_number,
    running_sum,
    with_running_columns,
)

# Up to this rank, Spark applies the window group limit before the shuffle.
_MAP_SIDE_RANK_LIMIT = 1000


def ordered_union(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates. `segment` is the index of each row's source DataFrame."""
    numbered = (
        df.select(F.lit(segment).alias("segment"), "*")
        for segment, df in enumerate(dfs)
    )
    return reduce(DataFrame.unionByName, numbered)


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[Column], n: int, rank_col: str
) -> DataFrame:
    """Return each group's first `n` rows, numbered from 1 in `rank_col`. Only the top rows are shuffled."""
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    )
    return ranked.filter(F.col(rank_col) <= n)


def nth_per_group(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    indexes: Sequence[int] = (0,),
) -> DataFrame:
    """Return each group's rows at Python-style `indexes`, labelled with `pick_index`, skipping any out of range."""
    if not indexes:
        raise ValueError("give at least one index")
    if max(abs(index) for index in indexes) >= _MAP_SIDE_RANK_LIMIT:
        return with_signed_index(df, by, order, "pick_index").filter(
            F.col("pick_index").isin(*indexes)
        )
    candidates = []
    if max(indexes) >= 0:
        leading = top_n_per_group(
            df, by, [F.asc(name) for name in order], max(indexes) + 1, "pick_index"
        )
        candidates.append(leading.withColumn("pick_index", F.col("pick_index") - 1))
    if min(indexes) < 0:
        trailing = top_n_per_group(
            df, by, [F.desc(name) for name in order], -min(indexes), "pick_index"
        )
        candidates.append(trailing.withColumn("pick_index", -F.col("pick_index")))
    return reduce(DataFrame.unionByName, candidates).filter(
        F.col("pick_index").isin(*indexes)
    )


def with_signed_index(
    df: DataFrame, by: Sequence[str], order: Sequence[str], index_col: str
) -> DataFrame:
    """Emit each row twice: with its 0-based index in the group, and with its negative index from the end."""
    group_sizes = df.groupBy(*by).agg(F.count("*").alias("_size"))
    numbered = skew_aware_join(
        with_running_columns(df, by, order, _number=row_number()), group_sizes, by
    )
    index = F.col("_number") - 1
    return numbered.select(
        *df.columns, F.explode(F.array(index, index - F.col("_size"))).alias(index_col)
    )


def sequence_edges(
    df: DataFrame, by: Sequence[str], order: Sequence[str], node: Column
) -> DataFrame:
    """Build `src` to `dst` edges between each group's consecutive rows; `pos` is the 0-based position of `dst`."""
    linked = with_running_columns(
        df, by, order, _number=row_number(), src=previous_value(node)
    )
    return linked.filter(F.col("_number") > 1).select(
        *by, (F.col("_number") - 1).alias("pos"), "src", node.alias("dst")
    )


def explode_zipped_arrays(df: DataFrame, **array_cols: str) -> DataFrame:
    """Zip array columns and explode them into one row per position `pos`, truncating to the shortest array.

    Each keyword maps an output column name to its source array column. The source columns are dropped.
    """
    min_length = F.least(
        *(F.coalesce(F.array_size(name), F.lit(0)) for name in array_cols.values())
    )
    zipped = F.slice(F.arrays_zip(*array_cols.values()), 1, min_length)
    other_cols = [name for name in df.columns if name not in array_cols.values()]
    elements = (
        F.col("_elements")[source].alias(name) for name, source in array_cols.items()
    )
    return df.select(
        *other_cols, F.posexplode(zipped).alias("pos", "_elements")
    ).select(*other_cols, "pos", *elements)


def join_by_position(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    left_order: Sequence[str],
    right_order: Sequence[str],
) -> DataFrame:
    """Join two DataFrames on group and row position `pos`, dropping unmatched rows from the longer side."""
    left, right = (
        with_running_columns(side, by, order, pos=row_number()).withColumn(
            "pos", F.col("pos") - 1
        )
        for side, order in ((left, left_order), (right, right_order))
    )
    return skew_aware_join(left, right, [*by, "pos"], "inner")


def ordered_concat(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    items: Column,
    separator: str,
    prefix: str = "",
    suffix: str = "",
) -> DataFrame:
    """Concatenate the non-null elements of the `items` arrays into one `text` per group, with an `item_count`.

    Rows are deduplicated on `by`, `order` and `items`. Hot groups are sorted and concatenated slice by slice,
    so the final task only appends the partial results.
    """

    def concat_in_order(
        rows: DataFrame, keys: Sequence[str], sort_cols: Sequence[str]
    ) -> DataFrame:
        fragment = F.when(F.col("item_count") > 0, F.struct(*sort_cols, "text"))
        text = F.array_join(F.sort_array(F.collect_list(fragment))["text"], separator)
        return rows.groupBy(*keys).agg(
            F.sum("item_count").alias("item_count"), text.alias("text")
        )

    groups = OrderedGroups(df, by, order)
    item_count = F.coalesce(F.array_size(F.array_compact(items)), F.lit(0))
    fragments = df.select(
        *by,
        *order,
        item_count.alias("item_count"),
        F.array_join(items, separator).alias("text"),
    )
    slices = concat_in_order(
        groups.sliced(groups.clustered(fragments).distinct()),
        [*by, SLICE_COLUMN],
        order,
    )
    return concat_in_order(slices, by, [SLICE_COLUMN]).withColumn(
        "text", F.concat(F.lit(prefix), "text", F.lit(suffix))
    )


def flag_blocked_rows(
    df: DataFrame, groups: OrderedGroups, is_open: Column
) -> DataFrame:
    """Number each group's rows from 0 in `seq`, and flag the rows after its first open row as `blocked`."""
    open_flag = is_open.cast("int")
    annotated = groups.annotate(df, seq=row_number(), _opened=running_sum(open_flag))
    return annotated.select(
        *df.columns,
        (F.col("seq") - 1).alias("seq"),
        (F.col("_opened") > open_flag).alias("blocked"),
    )


def audit_retries(
    attempts: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    max_retries: int | Column = 1,
    min_delay: timedelta = timedelta(minutes=5),
    start: str = "started_at",
    end: str = "ended_at",
) -> DataFrame:
    """Add `try_number`, `gap_seconds` since the previous attempt, and the flags `over_limit` and `too_soon`.

    The gap is measured from the previous attempt's end, or from its start if it never ended.
    """
    numbered = with_running_columns(
        attempts,
        by,
        order,
        try_number=row_number(),
        _until=previous_value(F.coalesce(end, start)),
    )
    return numbered.select(
        *attempts.columns,
        "try_number",
        seconds_between("_until", start).cast("double").alias("gap_seconds"),
        (F.col("try_number") - 1 > max_retries).alias("over_limit"),
        F.coalesce(
            F.col(start) - F.col("_until") < F.lit(min_delay), F.lit(False)
        ).alias("too_soon"),
    )
