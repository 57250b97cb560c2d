"""Joins that tolerate heavily skewed keys."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runledger.functions.times import epoch_micros
from runledger.operators.ordered import last_non_null, with_running_columns
from runledger.workspace import checkpointed

_join_counter = count()


def skew_aware_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform a null-safe join that lets adaptive query execution (AQE) split a hot key.

    Spark splits a skewed join only if both sides come directly from shuffles and nothing downstream relies on its
    partitioning, so an aggregation or another join on the same key, before or after, would pin a hot key to one
    task. Also joining on a hash of the keys, with a new seed for each join, prevents that and is fast to sort.
    `how` is `left`, `inner`, `left_semi` or `left_anti`.
    """
    key_aliases = {name: f"_other_{name}" for name in on}
    same_type_keys = [
        name for name, dtype in left.select(*on).dtypes if (name, dtype) in right.dtypes
    ]
    seed = F.lit(next(_join_counter))
    hash_condition = F.xxhash64(seed, *same_type_keys) == F.xxhash64(
        seed, *(key_aliases[name] for name in same_type_keys)
    )
    key_conditions = (
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in key_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(key_aliases), [hash_condition, *key_conditions], how
    ).drop(*key_aliases.values())


def filter_by_keys(df: DataFrame, keys_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows of `df` whose join key occurs in `keys_df`.

    If `keys_df` is small enough for Spark to broadcast, `df` is filtered without a shuffle. An outer or anti join
    against all of `df` would shuffle it no matter how few keys are looked up.
    """
    return skew_aware_join(df, keys_df.select(*on).distinct(), on, "left_semi")


def as_of_join(
    df: DataFrame,
    events: DataFrame,
    on: Sequence[str],
    row_time: str,
    event_order: tuple[str, str],
    forward: bool = False,
) -> DataFrame:
    """Join each row to its key's latest event at or before `row_time`, or the earliest at or after if `forward`.

    `event_order` names the event timestamp column and an integer tie-breaker. Event columns are null for unmatched
    rows. Rows and events are unioned into one timeline per key, which avoids a many-to-many join.
    """
    event_time, event_id = event_order
    value_cols = [name for name in events.columns if name not in on]

    def to_sort_key(value: Column) -> Column:
        return F.bitwise_not(value) if forward else value

    event_rows = events.select(
        *on,
        to_sort_key(epoch_micros(event_time)).alias("_time"),
        F.lit(False).alias("_is_row"),
        to_sort_key(F.col(event_id)).alias("_tie"),
        F.struct(*value_cols).alias("_offered"),
    )
    # Order is irrelevant among rows with the same key and time; a hash lets many such rows be split across slices.
    tie_breaker = F.xxhash64(*df.columns)
    probe_rows = df.withColumns(
        {
            "_time": to_sort_key(epoch_micros(row_time)),
            "_is_row": F.lit(True),
            "_tie": tie_breaker,
        }
    )
    timeline = checkpointed(
        probe_rows.unionByName(
            event_rows.filter(F.col("_time").isNotNull()), allowMissingColumns=True
        )
    )
    matched = with_running_columns(
        timeline, on, ["_time", "_is_row", "_tie"], _event=last_non_null("_offered")
    )
    return matched.filter("_is_row").select(*df.columns, "_event.*")
