"""Deduplication, lookups and upserts by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runledger.errors import AlreadyExistsError
from runledger.functions.columns import ColumnOrName
from runledger.operators.joins import skew_aware_join, filter_by_keys
from runledger.operators.sequences import with_signed_index

RETURN_VALUE = "return_value"


def latest_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the full row with the greatest `order` for each key, using partial aggregation before the shuffle."""
    values = F.struct(*(name for name in df.columns if name not in key))
    latest = df.groupBy(*key).agg(F.max_by(values, F.struct(*order)).alias("_row"))
    return latest.select(*key, "_row.*").select(*df.columns)


def keyed_lookup(
    df: DataFrame, results: DataFrame, task_id: str, result_key: str = RETURN_VALUE
) -> DataFrame:
    """Add the latest `result_id` and `result_values` written by `task_id` in each row's run, or nulls if none."""
    task_results = results.filter(
        (F.col("task_id") == task_id) & (F.col("result_key") == result_key)
    )
    latest = latest_per_key(
        task_results.select("run_id", "written_at", "result_id", "result_values"),
        ["run_id"],
        ["written_at", "result_id"],
    )
    return skew_aware_join(df, latest.drop("written_at"), ["run_id"])


def fill_from_candidates(
    df: DataFrame,
    column: str,
    candidates: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    index: int | Column = 0,
    required: bool = True,
) -> DataFrame:
    """Fill nulls in `column` from the group's candidate at `index` (0 is the first, -1 the last).

    Non-null values are kept, even if empty. A missing candidate raises an error if `required`, else yields null.
    """
    indexed = with_signed_index(candidates.dropna(subset=list(by)), by, order, "_index")
    lookup_df = indexed.select(*by, "_index", F.col(column).alias("_candidate"))
    missing_error = F.raise_error(
        F.concat_ws(" ", F.lit(f"no candidate for {column} in group"), *by)
    )
    filled = F.coalesce(
        column, "_candidate", missing_error if required else F.lit(None)
    )
    probe_rows = df.withColumn("_index", F.lit(index).cast("long"))
    return (
        skew_aware_join(probe_rows, lookup_df, [*by, "_index"])
        .withColumn(column, filled)
        .select(*df.columns)
    )


def select_effective_updates(
    target: DataFrame,
    updates: DataFrame,
    key: Sequence[str],
    order: Sequence[ColumnOrName],
    replace: bool = True,
) -> DataFrame:
    """Return each key's latest update by `order`, if the key is new or the update is newer than the `target` row.

    If `replace` is False, eagerly raise AlreadyExistsError when an update matches an existing key.
    """
    existing = filter_by_keys(target, updates, key)
    if not replace and (conflict := existing.select(*key).first()):
        raise AlreadyExistsError(f"the key {conflict.asDict()} is already stored")
    version = F.struct(*order)
    joined = skew_aware_join(
        latest_per_key(updates, key, order),
        existing.select(*key, version.alias("_stored")),
        key,
    )
    return joined.filter(
        F.col("_stored").isNull() | (version > F.col("_stored"))
    ).select(*target.columns)


def overwrite_by_key(
    target: DataFrame, updates: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return all rows of `updates`, plus the rows of `target` whose key is not in `updates`."""
    return skew_aware_join(target, updates.select(*key), key, "left_anti").unionByName(
        updates
    )


def keyed_upsert(
    target: DataFrame,
    updates: DataFrame,
    key: Sequence[str],
    order: Sequence[ColumnOrName],
    replace: bool = True,
) -> DataFrame:
    """Upsert into a `target` with unique keys, keeping the full row with the greatest `order`, nulls included."""
    return overwrite_by_key(
        target, select_effective_updates(target, updates, key, order, replace), key
    )


def label_changes(
    before: DataFrame, after: DataFrame, key: Sequence[str], version_col: str
) -> DataFrame:
    """Add a `change` column to `after` that labels each row as `inserted`, `updated` or `kept`."""
    previous_versions = before.select(*key, F.struct(version_col).alias("_before"))
    change_type = (
        F.when(F.col("_before").isNull(), "inserted")
        .when(F.col("_before") == F.struct(version_col), "kept")
        .otherwise("updated")
    )
    return skew_aware_join(after, previous_versions, key).select(
        *after.columns, change_type.alias("change")
    )
